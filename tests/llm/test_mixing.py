from __future__ import annotations

from collections import defaultdict

import pytest
from .corpus_rows import clashing
from pyspark.sql import functions as F

from cohortlearn.llm.mixing import letter_share, mixed_counts, mixed_documents, sampling_key, share_targets


def test_targets_share_everything_and_respect_the_limit():
    plan = {s.name: s.target for s in share_targets({"a": 100, "b": 10, "c": 1000, None: 5, "z": 0})}
    assert plan[None] == 15 and plan["b"] == 30 and plan["z"] == 0
    # "a" and "c" share the rest 1 to 3, within their limits.
    assert plan["a"] == pytest.approx(1070 / 4) and plan["c"] == pytest.approx(1070 * 3 / 4)
    assert sum(plan.values()) == pytest.approx(1115)


def test_targets_by_hand():
    # Total 60, weights 1, 2, 3: 10, 20, 30; "c" stops at 15, and 45 is shared 15 to 30; "b" is then at 3 times 10.
    plan = {s.name: s.target for s in share_targets({"a": 45, "b": 10, "c": 5})}
    assert plan == {"a": 15.0, "b": 30.0, "c": 15.0}


def test_mix_meets_budgets_with_whole_passes_first(documents):
    texts = [None, "", *("word " * (i % 50 + 1) for i in range(4000))]
    sources = [None, "b"] + [("a", "a", "a", "b", None)[i % 5] for i in range(4000)]
    docs = clashing(documents(texts, sources))
    rows = mixed_counts(docs, weight=letter_share("text")).collect()
    again = mixed_counts(docs.repartition(5), weight=letter_share("text")).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)
    assert len(rows) == len(texts)
    by = defaultdict(list)
    for r in rows:
        assert r["size"] == len((texts[r.doc_id - 1] or "").split())
        by[sources[r.doc_id - 1]].append(r)
    for members in by.values():
        size, target = sum(r["size"] for r in members), members[0].target
        assert members[0].source_size == size
        assert abs(sum(r["size"] * r.times for r in members) - target) <= 50
        times = {r.times for r in members if r["size"]}
        assert times <= {int(target // size), int(target // size) + 1} and max(times) <= 3
    mix = mixed_documents(docs, weight=letter_share("text"))
    assert mix.columns == docs.columns
    assert mix.count() == sum(r.times for r in rows)


def test_heavier_documents_are_drawn_first_in_proportion(spark):
    keys = spark.range(20_000).select("id", F.when(F.col("id") % 2 == 0, 3.0).otherwise(1.0).alias("w"))
    first = keys.orderBy(sampling_key("id", F.col("w"), 7)).limit(1000)
    share = first.where("w = 3").count() / 1000
    assert 0.70 < share < 0.80  # three in four expected


def test_empty_table_one_source_and_long_text(documents):
    docs = documents(["w " * 100_000, "x"])
    assert mixed_counts(docs.where("false")).count() == 0
    rows = {r.doc_id: (r["size"], r.times) for r in mixed_counts(docs).collect()}
    assert rows == {1: (100_000, 1), 2: (1, 1)}
