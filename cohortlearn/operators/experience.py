"""Experience logs of learning agents: validation, transitions and learned models.

An observation log holds, per episode and position ``seq``, the state an
agent observed, the reward earned on arriving there and the action it took
next. Pairing position ``k`` with ``k + 1`` of the same episode gives a
transition ``(state, action, reward, next_state)``. From transitions we learn
the agent's model: counts, transition probabilities (both normalised and as
last refreshed by a tabular learner), an exponentially weighted reward model
and the most likely successor of every state and action.

Every operator is keyed either per agent (``by=["agent_id"]``) or pooled over
all agents (``by=[]``); the order of an agent's transitions is
``(episode_id, seq)`` and the pooled order is the arrival time of the
following observation, then ``agent_id, episode_id, seq``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Defaults of the tabular learner: number of states and actions, learning
# rate, discount, and the small count added to every transition cell.
N_STATES = 100
N_ACTIONS = 4
ALPHA = 0.2
GAMMA = 0.9
EPSILON = 1e-9

AGENT_ORDER = ["episode_id", "seq"]
POOLED_ORDER = ["arrived_at", "agent_id", "episode_id", "seq"]


class Checked(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


def distinct_observations(log: DataFrame) -> DataFrame:
    """One row per ``(episode_id, seq)``; redelivered copies collapse.

    The shuffle is on the pair, not the episode, so a very long episode is
    spread over many tasks.
    """
    return log.dropDuplicates(["episode_id", "seq"])


def _in_range(c: Column, n: int) -> Column:
    return c.isNotNull() & (c >= 0) & (c < n)


def validate_observations(log: DataFrame, n_states: int = N_STATES,
                          n_actions: int = N_ACTIONS) -> Checked:
    """Valid observations, and the invalid ones once each with the first failing reason."""
    obs = distinct_observations(log)
    reason = (F.when(~_in_range(F.col("state"), n_states), "state_out_of_range")
              .when(F.col("action").isNull(), "missing_action")
              .when(~_in_range(F.col("action"), n_actions), "action_out_of_range")
              .when(F.col("reward").isNull() & (F.col("seq") != 0), "missing_reward"))
    flagged = obs.withColumn("reason", reason)
    cols = ["agent_id", "episode_id", "seq", "observed_at", "state", "reward", "action"]
    rows = flagged.where(F.col("reason").isNull()).select(*cols)
    quarantine = flagged.where(F.col("reason").isNotNull()).select(*cols, "received_at", "reason")
    return Checked(rows, quarantine)


def transitions(log: DataFrame, n_states: int = N_STATES,
                n_actions: int = N_ACTIONS) -> DataFrame:
    """Experience rows from consecutive observations of an episode.

    A transition is kept when both states and the action are in range and the
    reward of the arriving observation is present. A gap in ``seq`` gives no
    transition. ``arrived_at`` is the time of the arriving observation (the
    pooled order key). Observations are paired by an equi-join of position
    ``k`` with ``k + 1``; its keys are unique, so no episode, however long,
    lands in a single task.
    """
    obs = distinct_observations(log)
    arriving = obs.select(
        "episode_id", (F.col("seq") - 1).alias("seq"), F.col("state").alias("next_state"),
        "reward", F.col("observed_at").alias("arrived_at"))
    pairs = obs.select("agent_id", "episode_id", "seq", "state", "action").join(
        arriving, ["episode_id", "seq"])
    keep = (_in_range(F.col("state"), n_states) & _in_range(F.col("next_state"), n_states)
            & _in_range(F.col("action"), n_actions) & F.col("reward").isNotNull())
    return pairs.where(keep).select("agent_id", "episode_id", "seq", "state", "action",
                                    "reward", "next_state", "arrived_at")


def episode_returns(log: DataFrame, gamma: float = GAMMA) -> DataFrame:
    """Number, total and discounted sum of each episode's rewards.

    Rewards count where ``seq`` is above 0; lost observations shift no
    exponent. ``episode_no`` numbers an agent's episodes by start, then id.
    Episodes are ranked within the day they start and days are counted up, so
    that an agent with most episodes does not fill one task.
    """
    reward = F.when(F.col("seq") > 0, F.col("reward"))
    episodes = distinct_observations(log).groupBy("episode_id").agg(
        F.min("agent_id").alias("agent_id"), F.min("observed_at").alias("started_at"),
        F.count(reward).alias("n_rewards"), F.coalesce(F.sum(reward), F.lit(0.0)).alias("total_reward"),
        F.coalesce(F.sum(F.pow(F.lit(gamma), F.col("seq") - 1) * reward), F.lit(0.0)).alias("discounted_return")
    ).withColumn("_day", F.to_date("started_at"))
    earlier = Window.partitionBy("agent_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = episodes.groupBy("agent_id", "_day").agg(F.count(F.lit(1)).alias("_n")).select(
        "agent_id", "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("agent_id", "_day").orderBy("started_at", "episode_id"))
    return episodes.withColumn("_place", within).join(days, ["agent_id", "_day"]).select(
        "agent_id", "episode_id", (F.col("_before") + F.col("_place")).cast("int").alias("episode_no"),
        "started_at", "n_rewards", "total_reward", "discounted_return")


def order_of(by: list[str]) -> list[str]:
    """Replay order of transitions: per agent, or pooled over all agents."""
    return AGENT_ORDER if by else POOLED_ORDER


def transition_counts(trans: DataFrame, by: list[str]) -> DataFrame:
    """``n`` per ``(by, state, action, next_state)``; pooled also counts distinct agents."""
    keys = [*by, "state", "action", "next_state"]
    aggs = [F.count(F.lit(1)).alias("n")]
    if not by:
        aggs.append(F.count_distinct("agent_id").alias("n_agents"))
    return trans.groupBy(*keys).agg(*aggs)


# Positions inside a (state, action) group are counted per bucket of the
# replay order, so a group holding a large share of all transitions is split
# over many tasks. Buckets follow the order: an hour of arrival for the pooled
# order, a block of episode ids for an agent's order.
POOLED_BUCKET = "hour"
EPISODES_PER_BUCKET = 1024


def _order_bucket(by: list[str]) -> Column:
    if by:
        return F.floor(F.col("episode_id") / EPISODES_PER_BUCKET)
    return F.date_trunc(POOLED_BUCKET, F.col("arrived_at"))


def _bucket_positions(trans: DataFrame, by: list[str]) -> DataFrame:
    """Transitions with their bucket and 1-based position from the end,
    ``_back``, inside ``(by, state, action, bucket)``.

    This is the only pass over the rows: one window per group and bucket,
    so even a group holding a large share of all transitions is split over
    many tasks. Everything after it works on per-bucket aggregates.
    """
    cell = [*by, "state", "action"]
    backwards = [F.col(c).desc() for c in order_of(by)]
    part = Window.partitionBy(*cell, "_bucket").orderBy(*backwards)
    return (trans.withColumn("_bucket", _order_bucket(by))
            .withColumn("_back", F.row_number().over(part)))


def _bucket_offsets(sizes: DataFrame, cell: list[str]) -> DataFrame:
    """Per group and bucket: rows in earlier buckets (``_offset``), in later
    buckets (``_after``) and in the whole group (``_N``).

    Later rows are what the others leave of the group: a window frame that
    ends with the group is summed anew for every bucket.
    """
    upto = Window.partitionBy(*cell).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sizes.select(
        *cell, "_bucket", "_c", F.sum("_c").over(upto).alias("_upto"),
        F.sum("_c").over(Window.partitionBy(*cell)).alias("_N")).select(
        *cell, "_bucket", "_c", (F.col("_upto") - F.col("_c")).alias("_offset"),
        (F.col("_N") - F.col("_upto")).alias("_after"), "_N")


def transition_probs(trans: DataFrame, by: list[str], n_states: int = N_STATES,
                     eps: float = EPSILON) -> DataFrame:
    """Normalised ``p`` and last-refreshed ``p_last_seen`` of each successor.

    ``p_last_seen`` is ``(n + eps) / (m + S * eps)`` with ``m`` the visits of
    ``(state, action)`` up to and including the last one that led to that
    successor: what a tabular learner stores when it refreshes only the
    observed cell. ``m`` is the offset of the bucket holding that last visit
    plus the visit's position inside the bucket.
    """
    cell = [*by, "state", "action"]
    per = _bucket_positions(trans, by).groupBy(*cell, "_bucket", "next_state").agg(
        F.count(F.lit(1)).alias("n"), F.min("_back").alias("_back"))
    sizes = per.groupBy(*cell, "_bucket").agg(F.sum("n").alias("_c"))
    placed = per.join(_bucket_offsets(sizes, cell), [*cell, "_bucket"])
    last = F.col("_offset") + F.col("_c") - F.col("_back") + 1
    summed = placed.groupBy(*cell, "next_state").agg(
        F.sum("n").alias("n"), F.max(last).alias("_m"), F.max("_N").alias("_N"))
    s_eps = n_states * eps
    return summed.select(
        *cell, "next_state", "n",
        ((F.col("n") + eps) / (F.col("_N") + s_eps)).alias("p"),
        ((F.col("n") + eps) / (F.col("_m") + s_eps)).alias("p_last_seen"))


def reward_model(trans: DataFrame, by: list[str], alpha: float = ALPHA) -> DataFrame:
    """Exponentially weighted reward per ``(by, state, action)``, starting from 0.

    Unrolling ``R <- (1 - alpha) R + alpha r`` gives
    ``R = sum(alpha * (1 - alpha) ** (N - k) * r_k)`` over the group's
    transitions in replay order. Each bucket's part is summed with weights
    from positions inside the bucket, then scaled by ``(1 - alpha)`` to the
    number of rows in later buckets.
    """
    cell = [*by, "state", "action"]
    keep = F.lit(1.0 - alpha)
    weight = F.lit(alpha) * F.pow(keep, F.col("_back") - 1)
    parts = _bucket_positions(trans, by).groupBy(*cell, "_bucket").agg(
        F.count(F.lit(1)).alias("_c"), F.sum(weight * F.col("reward")).alias("_r"))
    placed = _bucket_offsets(parts.select(*cell, "_bucket", "_c"), cell).join(
        parts.select(*cell, "_bucket", "_r"), [*cell, "_bucket"])
    return placed.groupBy(*cell).agg(
        F.sum("_c").alias("n"),
        F.sum(F.col("_r") * F.pow(keep, F.col("_after"))).alias("r_model"))


def successors(probs: DataFrame, by: list[str]) -> DataFrame:
    """Most likely successor by ``p_last_seen`` and by ``p``; ties to the lowest state."""
    def best(score: str) -> Column:
        top = F.max(F.struct(F.col(score).alias("score"), (-F.col("next_state")).alias("neg")))
        return (-top["neg"]).cast("int")
    return probs.groupBy(*by, "state", "action").agg(
        best("p_last_seen").alias("successor"), best("p").alias("successor_normalised"))
