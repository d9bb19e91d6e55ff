"""Experience logs and Q-learning: a hand-built trace with known Q-values,
models and policy, brute-force replays over the sf0.001 log, and the model
jobs against SQL."""

from __future__ import annotations

import datetime as dt
import re
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlearn.operators import experience as ex
from cohortlearn.operators import qlearning as ql
from cohortlearn.plans import agents as ag
from cohortlearn.plans import agents_sql as sql
from cohortlearn.sources.tables import RAW_SCHEMAS
from conftest import assert_same, duck, sf_dir, write_tables

T0 = dt.datetime(2020, 1, 1)

# (seq, state, reward on arrival, action taken next): the greedy trace of one
# agent, made up for the test.
TRACE = [(0, 0, None, 0), (1, 1, -1.0, 0), (2, 0, 10.0, 1), (3, 1, 0.0, 0), (4, 2, 5.0, 0),
         (5, 1, 0.0, 0), (6, 2, 5.0, 0)]


def observations(agent=7, episode=70, trace=TRACE, copies=()):
    rows = [(agent, episode, seq, T0 + dt.timedelta(seconds=seq), state, reward, action,
             T0 + dt.timedelta(seconds=seq)) for seq, state, reward, action in trace]
    return rows + [rows[i] for i in copies]


@pytest.fixture
def trace_root(spark, folder):
    requests = [(1, 7, 0, T0), (2, 7, 1, T0), (3, 7, 2, T0), (4, 8, 5, T0), (5, 7, 100, T0)]
    return write_tables(spark, folder, {
        "agent_observations": observations(copies=(2, 2, 5)),
        "policy_requests": requests})


def cells(df):
    return {(r.state, r.action): r.q for r in df.collect()}


def test_q_values_of_the_trace(spark, trace_root):
    got = cells(ag.rl_q_values(spark, trace_root))
    assert got == pytest.approx({(0, 0): -0.2, (0, 1): 0.36, (1, 0): 3.16424, (2, 0): 0.468})


def test_greedy_actions_after_each_step(spark, trace_root):
    steps = sorted((r.seq, r.next_action, r.q_after)
                   for r in ag.rl_greedy_actions(spark, trace_root).collect())
    assert [s[1] for s in steps] == [0, 1, 0, 0, 0, 0]
    assert [s[2] for s in steps] == pytest.approx([-0.2, 2.0, 0.36, 2.6, 0.468, 3.16424])


def test_models_of_the_trace(spark, trace_root):
    rewards = {(r.state, r.action): r.r_model for r in ag.rl_reward_model(spark, trace_root).collect()}
    assert rewards == pytest.approx({(0, 0): -0.2, (1, 0): 3.08, (0, 1): 0.0, (2, 0): 0.0})
    probs = {r.next_state: (r.p, r.p_last_seen) for r in ag.rl_transition_probs(spark, trace_root)
             .collect() if (r.state, r.action) == (1, 0)}
    assert probs[0][0] == pytest.approx(1 / 3, abs=1e-3) and probs[2][0] == pytest.approx(2 / 3, abs=1e-3)
    succ = {(r.state, r.action): (r.successor, r.successor_normalised)
            for r in ag.rl_successors(spark, trace_root).collect()}
    assert succ[(1, 0)] == (0, 2)


def test_policy_and_recommendations(spark, trace_root):
    policy = {r.state: r.action for r in ag.rl_policy(spark, trace_root).collect()}
    assert (policy[0], policy[1], policy[2]) == (1, 0, 0)
    answers = {r.request_id: r.action for r in ag.rl_recommend(spark, trace_root).collect()}
    assert answers == {1: 1, 2: 0, 3: 0, 4: 0, 5: None}


def test_one_planning_sweep(spark, trace_root):
    trans = ex.transitions(ag._log(spark, trace_root))
    keys = trans.select("agent_id").distinct()
    q = ql.plan_sweeps(ql.replay_q(trans), ex.reward_model(trans, ["agent_id"]),
                       ex.successors(ex.transition_probs(trans, ["agent_id"]), ["agent_id"]),
                       keys, ["agent_id"], sweeps=1)
    got = {k: v for k, v in cells(q).items() if k[0] < 3 and k[1] < 2}
    assert got == pytest.approx({(0, 0): 0.3695632, (0, 1): 0.8575632, (1, 0): 3.212192,
                                 (1, 1): 0.0648, (2, 0): 0.9439632, (2, 1): 0.0648})


def brute_replay(trans: pd.DataFrame, order: list[str], alpha=0.2, gamma=0.9):
    q, touched = np.zeros((100, 4)), set()
    for r in trans.sort_values(order).itertuples():
        q[r.state, r.action] = (1 - alpha) * q[r.state, r.action] + alpha * (
            r.reward + gamma * q[r.next_state].max())
        touched.add((r.state, r.action))
    return {c: q[c] for c in touched}


def test_replay_matches_brute_force(spark):
    root = sf_dir("0.001")
    trans = ex.transitions(ag._log(spark, root)).toPandas()
    got = {}
    for r in ag.rl_q_values(spark, root).collect():
        got.setdefault(r.agent_id, {})[(r.state, r.action)] = r.q
    for agent, group in trans.groupby("agent_id"):
        assert got[agent] == pytest.approx(brute_replay(group, ["episode_id", "seq"]))
    pooled = cells(ag.rl_pooled_q_values(spark, root))
    assert pooled == pytest.approx(brute_replay(trans, ex.order_of([])))


def test_pooled_replay_keeps_the_order_across_parts_and_batches(spark, folder):
    trans = ex.transitions(ag._log(spark, sf_dir("0.001"))).cache()
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        got = cells(ql.replay_pooled_q(spark, trans, folder, rows_per_part=600))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == pytest.approx(brute_replay(trans.toPandas(), ex.order_of([])))


def test_rewards_of_a_long_history_are_not_summed_anew_for_every_hour(spark):
    trans = ex.transitions(ag._log(spark, sf_dir("0.001")))
    for by in ([], ["agent_id"]):
        plan = ex.reward_model(trans, by)._jdf.queryExecution().optimizedPlan().toString()
        to_the_end = re.findall(r"specifiedwindowframe\(RowFrame, ([^,]+), unboundedfollowing", plan)
        assert "specifiedwindowframe" in plan and set(to_the_end) <= {"unboundedpreceding$()"}


def test_converged_planning_is_a_fixed_point(spark):
    root = sf_dir("0.001")
    q = ag.rl_planned_q_converged(spark, root).toPandas()
    again = ql.plan_sweeps(
        ag.rl_planned_q_converged(spark, root).drop("sweeps"),
        ag.rl_reward_model(spark, root), ag.rl_successors(spark, root),
        ag._keys(spark, root), ["agent_id"], sweeps=1, alpha=1.0).toPandas()
    merged = q.merge(again, on=["agent_id", "state", "action"], suffixes=("", "_next"))
    assert len(merged) == len(q)
    assert np.allclose(merged["q"], merged["q_next"], atol=1e-6)


CHECKS = ["experience_validated", "rl_transitions", "rl_transition_counts", "rl_transition_probs",
          "rl_reward_model", "rl_successors", "rl_pooled_transition_counts",
          "rl_pooled_transition_probs", "rl_pooled_reward_model"]


@pytest.mark.parametrize("job", CHECKS)
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, data):
    root = f"{sf_dir('0.01')}/../{data}"
    assert_same(getattr(ag, job)(spark, root), duck(root, getattr(sql, job.upper() + "_SQL")))


def test_positions_of_a_hot_group_split_over_buckets(spark):
    from pyspark.sql import functions as F
    rng = np.random.default_rng(5)
    n = 6000
    # transitions made up for the test: most rows in one (state, action) cell
    hot = rng.random(n) < 0.8
    pdf = pd.DataFrame({
        "agent_id": rng.integers(1, 4, n), "episode_id": np.arange(n) // 20,
        "seq": np.arange(n) % 20,
        "state": np.where(hot, 3, rng.integers(0, 100, n)),
        "action": np.where(hot, 1, rng.integers(0, 4, n)),
        "reward": rng.normal(size=n), "next_state": rng.integers(0, 100, n),
        "arrived_at": pd.Timestamp("2020-01-01") + pd.to_timedelta(rng.permutation(n), "min")})
    trans = spark.createDataFrame(pdf)
    buckets = trans.where("state = 3 AND action = 1").select(
        F.date_trunc(ex.POOLED_BUCKET, "arrived_at")).distinct().count()
    assert buckets > 10
    check_hot_group(spark, trans, pdf, n)


def check_hot_group(spark, trans, pdf, n):
    cell = pdf[(pdf.state == 3) & (pdf.action == 1)].sort_values(
        ["arrived_at", "agent_id", "episode_id", "seq"])
    rewards = {(r.state, r.action): (r.n, r.r_model) for r in ex.reward_model(trans, []).collect()}
    r = 0.0
    for value in cell["reward"]:
        r = 0.8 * r + 0.2 * value
    assert rewards[(3, 1)][0] == len(cell)
    assert rewards[(3, 1)][1] == pytest.approx(r)
    assert sum(v[0] for v in rewards.values()) == n
    probs = {r.next_state: (r.n, r.p, r.p_last_seen)
             for r in ex.transition_probs(trans, []).where("state = 3 AND action = 1").collect()}
    successors = cell["next_state"].to_numpy()
    eps, total = ex.EPSILON, len(successors)
    for s2 in set(successors):
        hits = np.flatnonzero(successors == s2)
        m = hits[-1] + 1
        got = probs[s2]
        assert got[0] == len(hits)
        assert got[1] == pytest.approx((len(hits) + eps) / (total + 100 * eps))
        assert got[2] == pytest.approx((len(hits) + eps) / (m + 100 * eps))


def test_shared_plan_is_a_fixed_point_and_answers_requests(spark):
    root = sf_dir("0.001")
    plan = ag.rl_shared_plan(spark, root).toPandas()
    q = plan.pivot(index="state", columns="action", values="q").to_numpy()
    assert q.shape == (100, 4)
    rewards = {(r.state, r.action): r.r_model for r in ag.rl_pooled_reward_model(spark, root).collect()}
    following = {}
    for r in ag.rl_pooled_transition_probs(spark, root).collect():
        option = (-r.p_last_seen, r.next_state)
        following[r.state, r.action] = min(option, following.get((r.state, r.action), option))
    for s in range(100):
        for a in range(4):
            succ = following.get((s, a), (0, 0))[1]
            assert q[s, a] == pytest.approx(rewards.get((s, a), 0.0) + 0.9 * q[succ].max(), rel=1e-6, abs=1e-6)
    greedy = {r.state: r.action for r in plan[plan["greedy"]].itertuples()}
    assert greedy == {s: int(q[s].argmax()) for s in range(100)}
    requests = spark.read.parquet(f"{root}/policy_requests.parquet").toPandas().set_index("request_id")
    answers = ag.rl_shared_recommend(spark, root).collect()
    assert len(answers) == len(requests)
    for r in answers:
        assert r.action == greedy.get(requests.loc[r.request_id, "state"])


def test_episode_returns(spark):
    # Made-up log: one episode with lost observations and a repeated one, one without rewards.
    at = dt.datetime(2020, 1, 1)
    log = [(1, 5, seq, at + dt.timedelta(hours=seq), 0, reward, 0, at)
           for seq, reward in ((0, 99.0), (1, 10.0), (2, -1.0), (2, -1.0), (4, 5.0))]
    log += [(1, 4, 0, at + dt.timedelta(days=3), 0, None, 0, at), (1, 6, 0, at, 0, None, 0, at)]
    rows = ex.episode_returns(spark.createDataFrame(log, RAW_SCHEMAS["agent_observations"])).collect()
    got = {r.episode_id: (r.episode_no, r.n_rewards, r.total_reward, round(r.discounted_return, 9)) for r in rows}
    assert got == {5: (1, 3, 14.0, 12.745), 6: (2, 0, 0.0, 0.0), 4: (3, 0, 0.0, 0.0)}


def test_invalid_observations_are_written(spark, folder):
    root = sf_dir("0.01")
    valid = ag.experience_validated(spark, root, f"{folder}/checked").count()
    rejected = spark.read.parquet(f"{folder}/checked/quarantine")
    distinct = spark.read.parquet(f"{root}/agent_observations.parquet").select("episode_id", "seq").distinct()
    assert rejected.where("reason IS NULL").count() == 0
    assert valid + rejected.count() == distinct.count()


def test_a_replayed_step_is_cheap_and_exact():
    rng = np.random.default_rng(1)
    n = 100_000
    steps = rng.integers(0, 100, n), rng.integers(0, 4, n), rng.normal(size=n), rng.integers(0, 100, n)
    for rewards in (steps[2], np.where(np.arange(n) == 500, np.nan, steps[2])):
        want, values, actions = np.zeros((100, 4)), [], []
        start = time.perf_counter()
        for s, a, r, s2 in zip(steps[0], steps[1], rewards, steps[3]):
            want[s, a] = 0.8 * want[s, a] + 0.2 * (r + 0.9 * want[s2].max())
            values.append(want[s, a])
            actions.append(want[s2].argmax())
        plain = time.perf_counter() - start
        table, start = np.zeros((100, 4)), time.perf_counter()
        q_after, next_action = ql.learn(table, steps[0], steps[1], rewards, steps[3], 0.2, 0.9)
        taken = time.perf_counter() - start
        np.testing.assert_allclose(table, want, rtol=1e-12)
        np.testing.assert_allclose(q_after, values, rtol=1e-12)
        assert next_action.tolist() == actions
        assert np.isnan(rewards).any() or taken < plain / 2


def test_steps_continue_from_saved_cells_across_small_batches(spark):
    trans = ex.transitions(spark.read.parquet(f"{sf_dir('0.001')}/agent_observations.parquet")).cache()
    early = F.col("episode_id") < trans.approxQuantile("episode_id", [0.5], 0)[0]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        late = ql.continue_steps(trans.where(~early), ql.replay_q(trans.where(early)))
        assert "CoGroups" not in late._jdf.queryExecution().toString()  # no agent's steps are held at once
        got = {(r.episode_id, r.seq): (r.q_after, r.next_action) for r in late.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    want = {(r.episode_id, r.seq): (r.q_after, r.next_action) for r in ql.replay_steps(trans).where(~early).collect()}
    assert got == want and len(got) > 100
