"""Learning jobs over the agents' observation log (``agent_observations``)
and action requests (``policy_requests``).

Per-agent jobs key every table by ``agent_id``; pooled jobs treat all agents'
experience as one shared learner in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlearn.operators import experience as ex
from cohortlearn.operators import qlearning as ql
from cohortlearn.session import job_dir, materialise, write_checked
from cohortlearn.sources.tables import read_table

AGENT = ["agent_id"]
POOLED: list[str] = []
PLANNING_SWEEPS = 3


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "agent_observations")


def _transitions(spark: SparkSession, root: str) -> DataFrame:
    return ex.transitions(_log(spark, root))


def _shared_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Transitions written once to the shared folder, for jobs that read them
    several times (replay, reward model, successors, agent keys)."""
    return materialise(_transitions(spark, root), "transitions")


def experience_validated(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Valid, de-duplicated observations.

    They are written to ``rows`` and invalid ones, with a reason, to ``quarantine`` below ``out_dir``.
    """
    return write_checked(ex.validate_observations(_log(spark, root)), "observations", out_dir)


def rl_episode_returns(spark: SparkSession, root: str) -> DataFrame:
    """Total and discounted reward of every episode, numbered in time order per agent."""
    return ex.episode_returns(_log(spark, root))


def rl_transitions(spark: SparkSession, root: str) -> DataFrame:
    return _transitions(spark, root).drop("arrived_at")


def _counts(spark, root, by):
    return ex.transition_counts(_transitions(spark, root), by)


def _probs(spark, root, by):
    return ex.transition_probs(_transitions(spark, root), by)


def _rewards(spark, root, by):
    return ex.reward_model(_transitions(spark, root), by)


def _successors(spark, root, by):
    return ex.successors(_probs(spark, root, by), by)


def _keys(spark, root):
    return _transitions(spark, root).select("agent_id").distinct()


def rl_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    return _counts(spark, root, AGENT)


def rl_transition_probs(spark: SparkSession, root: str) -> DataFrame:
    return _probs(spark, root, AGENT)


def rl_reward_model(spark: SparkSession, root: str) -> DataFrame:
    return _rewards(spark, root, AGENT)


def rl_successors(spark: SparkSession, root: str) -> DataFrame:
    return _successors(spark, root, AGENT)


def rl_q_values(spark: SparkSession, root: str) -> DataFrame:
    """Each agent's Q-table learned by replaying its transitions in order."""
    return ql.replay_q(_transitions(spark, root))


def rl_greedy_actions(spark: SparkSession, root: str) -> DataFrame:
    return ql.replay_steps(_transitions(spark, root)).drop("agent_id")


def rl_planned_q(spark: SparkSession, root: str, sweeps: int = PLANNING_SWEEPS) -> DataFrame:
    trans = _shared_transitions(spark, root)
    return ql.plan_sweeps(ql.replay_q(trans), ex.reward_model(trans, AGENT),
                          ex.successors(ex.transition_probs(trans, AGENT), AGENT),
                          trans.select("agent_id").distinct(), AGENT, sweeps)


def rl_planned_q_converged(spark: SparkSession, root: str) -> DataFrame:
    trans = _shared_transitions(spark, root)
    return ql.plan_to_fixed_point(ex.reward_model(trans, AGENT),
                                  ex.successors(ex.transition_probs(trans, AGENT), AGENT),
                                  trans.select("agent_id").distinct(), AGENT)


def rl_policy(spark: SparkSession, root: str) -> DataFrame:
    trans = _shared_transitions(spark, root)
    return ql.greedy_policy(ql.replay_q(trans), trans.select("agent_id").distinct(), AGENT)


def rl_recommend(spark: SparkSession, root: str) -> DataFrame:
    requests = read_table(spark, root, "policy_requests")
    return ql.recommend(requests, rl_policy(spark, root), AGENT)


def rl_pooled_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    return _counts(spark, root, POOLED)


def rl_pooled_transition_probs(spark: SparkSession, root: str) -> DataFrame:
    return _probs(spark, root, POOLED)


def rl_pooled_reward_model(spark: SparkSession, root: str) -> DataFrame:
    return _rewards(spark, root, POOLED)


def rl_pooled_q_values(spark: SparkSession, root: str) -> DataFrame:
    """One shared Q-table learned by replaying all transitions in pooled order."""
    return ql.replay_pooled_q(spark, _transitions(spark, root), job_dir(spark, "pooled-q"))


def rl_pooled_planned_q(spark: SparkSession, root: str,
                        sweeps: int = PLANNING_SWEEPS) -> DataFrame:
    trans = _shared_transitions(spark, root)
    q = ql.replay_pooled_q(spark, trans, job_dir(spark, "pooled-q"))
    return ql.plan_sweeps(q, ex.reward_model(trans, POOLED),
                          ex.successors(ex.transition_probs(trans, POOLED), POOLED),
                          None, POOLED, sweeps)


def rl_pooled_policy(spark: SparkSession, root: str) -> DataFrame:
    q = rl_pooled_q_values(spark, root)
    return ql.greedy_policy(q, None, POOLED)


def rl_shared_plan(spark: SparkSession, root: str) -> DataFrame:
    """Best action values under one model of all agents' experience, and each state's greedy action.

    Counts and rewards are learned in parallel; only the 400 cells of the
    model reach the task that solves it.
    """
    trans = _shared_transitions(spark, root)
    q = ql.plan_to_fixed_point(ex.reward_model(trans, POOLED),
                               ex.successors(ex.transition_probs(trans, POOLED), POOLED), None, POOLED)
    best = Window.partitionBy("state").orderBy(F.desc("q"), "action")
    return q.select("state", "action", "q", (F.row_number().over(best) == 1).alias("greedy"))


def rl_shared_recommend(spark: SparkSession, root: str) -> DataFrame:
    """Greedy action of the shared plan and its value for each request, whatever agent asks.

    A state out of range gets NULLs.
    """
    requests = read_table(spark, root, "policy_requests")
    policy = rl_shared_plan(spark, root).where("greedy").select("state", "action", F.col("q").alias("value"))
    # One row per state of the model.
    return requests.join(F.broadcast(policy), "state", "left").select("request_id", "action", "value")


def rl_pooled_recommend(spark: SparkSession, root: str) -> DataFrame:
    requests = read_table(spark, root, "policy_requests")
    return ql.recommend(requests, rl_pooled_policy(spark, root), POOLED)
