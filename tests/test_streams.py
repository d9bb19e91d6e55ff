"""Streaming jobs and keyed tables: the input arrives as several files over
two runs of the same query (a stop and a restart), and the final tables must
equal the batch results."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cohortlearn.plans import agents as ag
from cohortlearn.plans import featurisation as fz
from cohortlearn.plans import outcomes as oc
from cohortlearn.sources.tables import read_table
from cohortlearn.streaming import jobs, steps
from conftest import as_rows, sf_dir

ROOT = sf_dir("0.001")


def arrival_files(table: str, order: str, parts: int, folder: str) -> list[str]:
    """The table cut into ``parts`` files in ``order``, as a feed would deliver it."""
    os.makedirs(folder, exist_ok=True)
    data = pq.read_table(f"{ROOT}/{table}.parquet")
    data = data.take(pc.sort_indices(data, [(order, "ascending")]))
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{table}-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        paths.append(path)
    return paths


def deliver(paths: list[str], source: str) -> None:
    os.makedirs(source, exist_ok=True)
    for path in paths:
        os.link(path, os.path.join(source, os.path.basename(path)))


def same(a, b) -> None:
    left, right = a.toPandas(), b.toPandas()
    assert list(left.columns) == list(right.columns)
    assert as_rows(left) == as_rows(right)


def test_event_ingest_survives_a_restart(spark, folder):
    files = arrival_files("patient_events", "recorded_at", 4, f"{folder}/files")
    source, out = f"{folder}/feed", f"{folder}/out"
    deliver(files[:2], source)
    jobs.ingest_events(spark, source, out, max_files_per_trigger=1)
    deliver(files[2:], source)
    got = jobs.ingest_events(spark, source, out, max_files_per_trigger=1)
    same(got, fz.typed_events(spark, ROOT).distinct())
    raw = read_table(spark, ROOT, "patient_events")
    assert spark.read.parquet(f"{out}/quarantine").count() == \
        fz.Cohort(spark, ROOT).typed_events.quarantine.count()
    assert raw.count() > got.count()


def test_index_dates_stream_survives_a_restart(spark, folder):
    events = arrival_files("patient_events", "recorded_at", 3, f"{folder}/files")
    deaths = arrival_files("mortality_events", "patient_id", 2, f"{folder}/files")
    ev_src, de_src, out = f"{folder}/events", f"{folder}/deaths", f"{folder}/out"
    deliver(events[:1], ev_src)
    deliver(deaths[:1], de_src)
    jobs.maintain_index_dates(spark, ev_src, de_src, out, max_files_per_trigger=1)
    deliver(events[1:], ev_src)
    deliver(deaths[1:], de_src)
    got = jobs.maintain_index_dates(spark, ev_src, de_src, out, max_files_per_trigger=1)
    same(got, fz.index_dates(spark, ROOT))


def test_agent_models_stream(spark, folder):
    files = arrival_files("agent_observations", "received_at", 4, f"{folder}/files")
    source, out = f"{folder}/feed", f"{folder}/out"
    deliver(files[:3], source)
    jobs.maintain_agent_models(spark, source, out, max_files_per_trigger=2)
    deliver(files[3:], source)
    got = jobs.maintain_agent_models(spark, source, out, max_files_per_trigger=2)
    rewards = ag.rl_reward_model(spark, ROOT)
    succ = ag.rl_successors(spark, ROOT).select("agent_id", "state", "action", "successor")
    same(got, rewards.join(succ, ["agent_id", "state", "action"]))


@pytest.mark.parametrize("parts,first", [(3, 1), (6, 4)])
def test_q_stream(spark, folder, parts, first):
    files = arrival_files("agent_observations", "received_at", parts, f"{folder}/files")
    source, out = f"{folder}/feed", f"{folder}/out"
    deliver(files[:first], source)
    jobs.maintain_q_tables(spark, source, out, max_files_per_trigger=1)
    deliver(files[first:], source)
    got = jobs.maintain_q_tables(spark, source, out, max_files_per_trigger=1)
    same(got, ag.rl_q_values(spark, ROOT))
    # every applied step has its greedy next action written
    steps = spark.read.parquet(f"{out}/steps")
    assert steps.where("next_action IS NULL OR q_after IS NULL").count() == 0
    assert steps.select("episode_id", "seq").distinct().count() == \
        ag.rl_transitions(spark, ROOT).count()


def test_learner_continues_from_saved_cells(spark):
    import numpy as np
    import pandas as pd
    from cohortlearn.operators.qlearning import continue_steps
    # steps of one agent, made up for the test: (episode, seq, s, a, r, s')
    trace = [(1, 0, 0, 0, -1.0, 1), (1, 1, 1, 0, 10.0, 0), (1, 2, 0, 1, 0.0, 1),
             (1, 3, 1, 0, 5.0, 2), (1, 4, 2, 0, 0.0, 1), (1, 5, 1, 0, 5.0, 2)]
    steps = pd.DataFrame(trace, columns=["episode_id", "seq", "state", "action", "reward",
                                         "next_state"]).assign(agent_id=7)

    def run(steps, saved):
        cells = [(7, int(c.state), int(c.action), float(c.q)) for c in saved.itertuples()]
        q = spark.createDataFrame(cells, "agent_id long, state int, action int, q double")
        return continue_steps(spark.createDataFrame(steps), q, 0.2, 0.9, 3, 2).toPandas()

    empty = pd.DataFrame({"state": [], "action": [], "q": []})
    whole = run(steps, empty)
    head = run(steps.iloc[:3], empty)
    saved = head.groupby(["state", "action"]).last().reset_index().rename(columns={"q_after": "q"})
    tail = run(steps.iloc[3:], saved[["state", "action", "q"]])
    assert np.allclose(tail["q_after"], whole["q_after"].iloc[3:])
    assert list(tail["next_action"]) == list(whole["next_action"].iloc[3:])
    assert np.isclose(whole["q_after"].iloc[-1], 3.16424)


def test_outcome_merges_are_order_free_and_repeatable(spark, folder):
    deaths = read_table(spark, ROOT, "mortality_events")
    first, second = deaths.randomSplit([0.5, 0.5], seed=11)
    table = oc.outcome_table(spark, f"{folder}/outcomes")
    oc.merge_deaths(table, second)
    oc.merge_deaths(table, first)
    oc.merge_deaths(table, first)
    once = oc.outcome_upsert(spark, ROOT, f"{folder}/once")
    same(table.read().select("patient_id", "outcome_date"), once)
    assert once.count() == once.select("patient_id").distinct().count()


def test_rerunning_a_batch_leaves_the_table_unchanged(spark, folder):
    deaths = read_table(spark, ROOT, "mortality_events")
    table = oc.outcome_table(spark, f"{folder}/outcomes")
    oc.merge_deaths(table, deaths, version=0)
    before = table.read().toPandas()
    oc.merge_deaths(table, deaths, version=0)
    assert table.versions() == [0]
    assert as_rows(before) == as_rows(table.read().toPandas())


def test_row_digest_equals_exactly_when_rows_are_equal(spark):
    # rows made up for the test
    rows = [(1, "A", None, 0.0), (1, None, "A", 0.0), (1, "A", None, -0.0), (1, "A", None, 1e-300)]
    df = spark.createDataFrame(rows, "p long, a string, b string, value double")
    digests = [r.d for r in df.select(jobs.row_digest(["p", "a", "b", "value"], ("value",))
                                      .alias("d")).collect()]
    assert digests[0] == digests[2]
    assert len({digests[0], digests[1], digests[3]}) == 3


def test_row_digest_tells_microseconds_apart(spark):
    times = spark.sql("SELECT stack(2, TIMESTAMP_NTZ'2016-01-01 00:00:00.000001', "
                      "TIMESTAMP_NTZ'2016-01-01 00:00:00.000002') AS t")
    for kind in ("timestamp_ntz", "timestamp"):
        typed = times.select(times.t.cast(kind).alias("t"))
        assert typed.select(jobs.row_digest(["t"])).distinct().count() == 2


@pytest.mark.parametrize("block", [1024, 3])
def test_current_steps_equal_a_replay_in_order(spark, folder, block):
    files = arrival_files("agent_observations", "received_at", 4, f"{folder}/files")
    source, out = f"{folder}/feed", f"{folder}/out"
    deliver(files[:2], source)
    steps.maintain_steps(spark, source, out, max_files_per_trigger=1, block=block)
    deliver(files[2:], source)
    got = steps.maintain_steps(spark, source, out, max_files_per_trigger=1, block=block)
    same(got.drop("agent_id"), ag.rl_greedy_actions(spark, ROOT))
