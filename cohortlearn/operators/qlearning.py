"""Tabular Q-learning from recorded experience: replay, planning and policies.

Replay applies the one-step update
``Q[s,a] <- (1 - alpha) Q[s,a] + alpha (r + gamma max_a' Q[s', a'])`` to an
agent's transitions in order. Each update reads values written by earlier
ones, so replay is sequential within a learner and parallel across learners:
the log is hash-partitioned by agent, sorted inside each partition, and
folded by ``mapInPandas`` one Arrow batch at a time, holding one agent's
400-cell table at a time. A single pooled learner is folded over range
partitions of the pooled order one partition after the other, carrying only
its table between them.

Planning runs synchronous sweeps of the same update over the learned model
(reward model and most likely successor; an unseen cell means reward 0
leading to state 0) as DataFrame joins and aggregates over the
``agents x states x actions`` grid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlearn.operators.experience import ALPHA, GAMMA, N_ACTIONS, N_STATES, order_of
from cohortlearn.session import cut_lineage, ship_package

_Q_SCHEMA = "agent_id long, state int, action int, q double"
_STEP_SCHEMA = "agent_id long, episode_id long, seq int, state int, action int, " \
    "q_after double, next_action int"


def learn(table: np.ndarray, states, actions, rewards, next_states, alpha: float,
          gamma: float) -> tuple[np.ndarray, np.ndarray]:
    """Apply one learner's transitions to its ``table``, in order.

    Returns the updated cell's value after each step, and the greedy action
    (lowest on ties) in the state it led to.
    """
    keep = 1.0 - alpha
    q_after, next_action = [], []
    # Lists of a few numbers are much faster to read one by one than arrays, but
    # their maximum is only defined for numbers that can be ordered.
    finite = np.isfinite(table).all() and np.isfinite(rewards).all()
    largest, place = (max, list.index) if finite else (np.max, lambda row, _: int(np.argmax(row)))
    cells = table.tolist()
    for s, a, r, s2 in zip(states.tolist(), actions.tolist(), rewards.tolist(), next_states.tolist()):
        row, following = cells[s], cells[s2]
        row[a] = keep * row[a] + alpha * (r + gamma * largest(following))
        q_after.append(row[a])
        next_action.append(place(following, largest(following)))
    table[:] = cells
    return np.array(q_after, "float64"), np.array(next_action, "int32")


def _fold(batches: Iterator[pd.DataFrame], alpha: float, gamma: float, n_states: int,
          n_actions: int, steps: bool, start: np.ndarray | None = None,
          start_touched: np.ndarray | None = None) -> Iterator[pd.DataFrame]:
    """Apply transitions (sorted by agent, then replay order) batch by batch.

    With ``steps`` it yields one row per transition (value after the update
    and the greedy action in the next state); otherwise the final value of
    every cell each agent updated, emitted as soon as the agent's rows end.
    ``start`` and ``start_touched`` optionally give the table (and the cells
    already updated) every learner starts from. Rows marked ``saved`` hold, as
    their reward, a cell of the table that their agent starts from.
    """
    current, table, touched = None, None, None

    def final(agent):
        state, action = np.nonzero(touched)
        return pd.DataFrame({"agent_id": np.full(len(state), agent, dtype="int64"),
                             "state": state.astype("int32"), "action": action.astype("int32"),
                             "q": table[state, action]})

    for pdf in batches:
        saved = pdf["saved"].to_numpy() if "saved" in pdf else np.zeros(len(pdf), bool)
        agents = pdf["agent_id"].to_numpy()
        states = pdf["state"].to_numpy()
        actions = pdf["action"].to_numpy()
        rewards = pdf["reward"].to_numpy()
        nexts = pdf["next_state"].to_numpy()
        q_after, next_action = np.empty(len(pdf)), np.empty(len(pdf), dtype="int32")
        done = []
        starts = np.flatnonzero(np.append(True, agents[1:] != agents[:-1]))[:len(agents)]
        for first, last in zip(starts, np.append(starts[1:], len(agents))):
            if agents[first] != current:
                if current is not None and not steps:
                    done.append(final(current))
                current = agents[first]
                table = np.zeros((n_states, n_actions))
                touched = np.zeros((n_states, n_actions), bool)
                if start is not None:
                    table[:] = start
                    touched |= start_touched
            begin = first + int(saved[first:last].sum())
            table[states[first:begin], actions[first:begin]] = rewards[first:begin]
            part = slice(begin, last)
            q_after[part], next_action[part] = learn(table, states[part], actions[part], rewards[part],
                                                     nexts[part], alpha, gamma)
            touched[states[part], actions[part]] = True
        if steps:
            yield pd.DataFrame({"agent_id": agents.astype("int64"),
                                "episode_id": pdf["episode_id"].to_numpy().astype("int64"),
                                "seq": pdf["seq"].to_numpy().astype("int32"),
                                "state": states.astype("int32"), "action": actions.astype("int32"),
                                "q_after": q_after, "next_action": next_action})[~saved]
        for part in done:
            yield part
    if current is not None and not steps:
        yield final(current)


def _agent_sorted(trans: DataFrame) -> DataFrame:
    cols = ["agent_id", "episode_id", "seq", "state", "action", "reward", "next_state"]
    return (trans.select(*cols).repartition("agent_id")
            .sortWithinPartitions("agent_id", *order_of(["agent_id"])))


def replay_q(trans: DataFrame, alpha: float = ALPHA, gamma: float = GAMMA,
             n_states: int = N_STATES, n_actions: int = N_ACTIONS) -> DataFrame:
    """Final Q of every ``(agent, state, action)`` updated at least once."""
    def run(batches):
        return _fold(batches, alpha, gamma, n_states, n_actions, steps=False)
    ship_package(trans.sparkSession)
    return _agent_sorted(trans).mapInPandas(run, _Q_SCHEMA)


def replay_steps(trans: DataFrame, alpha: float = ALPHA, gamma: float = GAMMA,
                 n_states: int = N_STATES, n_actions: int = N_ACTIONS) -> DataFrame:
    """Per transition: Q of the updated cell right after the update, and the
    greedy action (lowest on ties) the learner would return in the next state."""
    def run(batches):
        return _fold(batches, alpha, gamma, n_states, n_actions, steps=True)
    ship_package(trans.sparkSession)
    return _agent_sorted(trans).mapInPandas(run, _STEP_SCHEMA).drop("state", "action")


def continue_steps(trans: DataFrame, q: DataFrame, alpha: float = ALPHA, gamma: float = GAMMA,
                   n_states: int = N_STATES, n_actions: int = N_ACTIONS) -> DataFrame:
    """Like :func:`replay_steps`, with the updated cell, for agents that start from their cells in ``q``.

    An agent's cells come before its steps in one sorted stream, so a task
    holds one batch of rows and one table, however many steps an agent has.
    """
    def run(batches):
        return _fold(batches, alpha, gamma, n_states, n_actions, steps=True)
    ship_package(trans.sparkSession)
    steps = trans.select("agent_id", "episode_id", "seq", "state", "action", "reward", "next_state",
                         F.lit(False).alias("saved"))
    cells = q.select("agent_id", F.lit(0).cast("long").alias("episode_id"), F.lit(0).alias("seq"), "state", "action",
                     F.col("q").alias("reward"), F.lit(0).alias("next_state"), F.lit(True).alias("saved"))
    return (steps.unionByName(cells).repartition("agent_id")
            .sortWithinPartitions("agent_id", F.desc("saved"), *order_of(["agent_id"]))
            .mapInPandas(run, _STEP_SCHEMA))


_PACKED = {"state": "int32", "action": "int32", "reward": "float64", "next_state": "int32"}


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each batch of steps: its place in the partition, and every column as bytes."""
    for place, pdf in enumerate(batches):
        yield pd.DataFrame({"place": [place], **{c: [pdf[c].to_numpy(kind).tobytes()] for c, kind in _PACKED.items()}})


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches of steps that :func:`_pack` was given, as steps of one learner."""
    for pdf in batches:
        for row in pdf.itertuples():
            yield pd.DataFrame({"agent_id": 0, **{c: np.frombuffer(getattr(row, c), kind)
                                                  for c, kind in _PACKED.items()}})


def replay_pooled_q(spark: SparkSession, trans: DataFrame, work_dir: str,
                    alpha: float = ALPHA, gamma: float = GAMMA, n_states: int = N_STATES,
                    n_actions: int = N_ACTIONS, rows_per_part: int = 1_000_000) -> DataFrame:
    """Final Q of one learner replaying all transitions in pooled order.

    The transitions are range-sorted into ordered part files under
    ``work_dir``; each part is then folded by one task starting from the
    table the previous part ended with, so no task reads more than one part
    and only the 400-cell table passes between parts. Parts are folded one
    after the other, so all else is done before, for all parts at once: the
    files hold sorted batches of steps, ready to be learned from.
    """
    ship_package(spark)
    order = order_of([])
    n = trans.count()
    parts = max(1, -(-n // rows_per_part))
    sorted_dir = f"{work_dir}/pooled_order"
    (trans.select(*order, "state", "action", "reward", "next_state")
     .repartitionByRange(parts, *order).sortWithinPartitions(*order)
     .mapInPandas(_pack, "place int, state binary, action binary, reward binary, next_state binary")
     .write.mode("overwrite").parquet(sorted_dir))
    from cohortlearn.sources.svmlight import part_files
    table = np.zeros((n_states, n_actions))
    touched = np.zeros((n_states, n_actions), bool)
    for path in part_files(spark, sorted_dir):
        part = spark.read.parquet(path).coalesce(1).sortWithinPartitions("place")
        def run(batches, start=table.copy(), start_touched=touched.copy()):
            return _fold(_unpack(batches), alpha, gamma, n_states, n_actions, steps=False,
                         start=start, start_touched=start_touched)
        cells = part.mapInPandas(run, _Q_SCHEMA).collect()
        for row in cells:
            table[row.state, row.action] = row.q
            touched[row.state, row.action] = True
    rows = [(int(s), int(a), float(table[s, a])) for s, a in np.argwhere(touched)]
    return spark.createDataFrame(rows, "state int, action int, q double")


def spark_of(df: DataFrame | None) -> SparkSession:
    return df.sparkSession if df is not None else SparkSession.getActiveSession()


def grid(keys: DataFrame | None, by: list[str], n_states: int = N_STATES,
         n_actions: int = N_ACTIONS) -> DataFrame:
    """Every ``(state, action)`` cell for each row of ``keys`` (generated, not joined)."""
    cell = F.explode(F.sequence(F.lit(0), F.lit(n_states * n_actions - 1))).alias("_cell")
    base = keys.select(*by, cell) if by else spark_of(keys).range(1).select(cell)
    return base.select(*by, (F.col("_cell") / n_actions).cast("int").alias("state"),
                       (F.col("_cell") % n_actions).cast("int").alias("action"))


def greedy_policy(q: DataFrame, keys: DataFrame, by: list[str], n_states: int = N_STATES,
                  n_actions: int = N_ACTIONS) -> DataFrame:
    """Greedy action and value of every state; missing cells are 0, ties go to the lowest action."""
    full = grid(keys, by, n_states, n_actions).join(q, [*by, "state", "action"], "left") \
        .withColumn("q", F.coalesce("q", F.lit(0.0)))
    best = F.max(F.struct(F.col("q").alias("value"), (-F.col("action")).alias("neg")))
    return full.groupBy(*by, "state").agg(best.alias("_b")).select(
        *by, "state", (-F.col("_b.neg")).cast("int").alias("action"), F.col("_b.value").alias("value"))


def recommend(requests: DataFrame, policy: DataFrame, by: list[str],
              n_states: int = N_STATES) -> DataFrame:
    """Greedy action for each request; a learner without experience answers 0,
    a state out of range gets NULL."""
    chosen = requests.join(policy.select(*by, "state", F.col("action").alias("_a")),
                           [*by, "state"], "left")
    in_range = (F.col("state") >= 0) & (F.col("state") < n_states)
    return chosen.select("request_id",
                         F.when(in_range, F.coalesce("_a", F.lit(0))).cast("int").alias("action"))


def plan_sweeps(q: DataFrame, rewards: DataFrame, succ: DataFrame, keys: DataFrame,
                by: list[str], sweeps: int, alpha: float = ALPHA, gamma: float = GAMMA,
                n_states: int = N_STATES, n_actions: int = N_ACTIONS,
                checkpoint_every: int = 4) -> DataFrame:
    """``sweeps`` synchronous planning updates of every cell over the learned model.

    Each sweep takes the state values ``V = max_a Q`` (one aggregate) and
    joins them to the cells by successor. The lineage is cut with a reliable
    checkpoint every ``checkpoint_every`` sweeps.
    """
    cells = [*by, "state", "action"]
    table = (grid(keys, by, n_states, n_actions)
             .join(q.select(*cells, "q"), cells, "left")
             .join(rewards.select(*cells, "r_model"), cells, "left")
             .join(succ.select(*cells, "successor"), cells, "left")
             .select(*cells, F.coalesce("q", F.lit(0.0)).alias("q"),
                     F.coalesce("r_model", F.lit(0.0)).alias("_r"),
                     F.coalesce("successor", F.lit(0)).alias("_succ")))
    for i in range(sweeps):
        values = table.groupBy(*by, "state").agg(F.max("q").alias("_v")) \
            .withColumnRenamed("state", "_succ")
        table = table.join(values, [*by, "_succ"], "left").select(
            *cells, ((1 - alpha) * F.col("q")
                     + alpha * (F.col("_r") + gamma * F.col("_v"))).alias("q"), "_r", "_succ")
        if (i + 1) % checkpoint_every == 0 and i + 1 < sweeps:
            table = cut_lineage(table)
    return table.select(*cells, "q")


def plan_to_fixed_point(rewards: DataFrame, succ: DataFrame, keys: DataFrame, by: list[str],
                        gamma: float = GAMMA, n_states: int = N_STATES,
                        n_actions: int = N_ACTIONS, tol: float = 1e-7,
                        max_sweeps: int = 100_000) -> DataFrame:
    """The fixed point ``Q* = R + gamma * max_a Q*[succ]`` of each learner's model.

    Each learner's model is one group of exactly ``states x actions`` cells,
    so the value iteration of a group runs in one Arrow batch; sweeps stop
    when a sweep changes no cell by more than ``tol * (1 - gamma) / gamma``
    relative to ``max(1, |Q|)``, which bounds the distance to ``Q*`` by ``tol``.
    """
    cells = [*by, "state", "action"]
    model = (grid(keys, by, n_states, n_actions)
             .join(rewards.select(*cells, "r_model"), cells, "left")
             .join(succ.select(*cells, "successor"), cells, "left")
             .select(*cells, F.coalesce("r_model", F.lit(0.0)).alias("r"),
                     F.coalesce("successor", F.lit(0)).alias("succ")))
    key_fields = [f for f in model.schema.fields if f.name in by]
    out_schema = T.StructType(key_fields + [
        T.StructField("state", T.IntegerType()), T.StructField("action", T.IntegerType()),
        T.StructField("q", T.DoubleType()), T.StructField("sweeps", T.IntegerType())])
    bound = tol * (1 - gamma) / gamma

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["state", "action"])
        r = pdf["r"].to_numpy().reshape(n_states, n_actions)
        succ_ = pdf["succ"].to_numpy().reshape(n_states, n_actions)
        q = np.zeros((n_states, n_actions))
        sweeps = 0
        while sweeps < max_sweeps:
            new = r + gamma * q.max(axis=1)[succ_]
            sweeps += 1
            change = np.abs(new - q) / np.maximum(1.0, np.abs(new))
            q = new
            if change.max() <= bound:
                break
        else:
            raise RuntimeError(f"no fixed point after {max_sweeps} sweeps")
        out = pdf[by + ["state", "action"]].copy()
        out["q"] = q.reshape(-1)
        out["sweeps"] = sweeps
        return out

    ship_package(model.sparkSession)
    if by:
        return model.groupBy(*by).applyInPandas(solve, out_schema)
    return model.groupBy().applyInPandas(solve, out_schema)
