from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
from .corpus_rows import clashing

from cohortlearn.llm.exact_dedup import duplicate_groups, golomb_decode, golomb_encode, without_duplicates

TEXTS = [None, "", " \t\n", "a b", "ab", "a  b ", " ab", "é" * 50_000, " " + "é" * 50_000, "x", "x", "x",
         "A b", "\x1cab", "tail\x00", "tail", "ab "]


def brute_force(texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i + 1))
    return {(i, min(members)[1], len(members), min(members)[1] == i, hashlib.sha256(bare.encode()).hexdigest())
            for bare, members in groups.items() for _, i in members}


def test_groups_match_brute_force(documents):
    texts = TEXTS + [f"row {i % 40}" + " " * (i % 3) for i in range(300)]
    docs = clashing(documents(texts)).repartition(7)
    assert {tuple(r) for r in duplicate_groups(docs).collect()} == brute_force(texts)


def test_stage_keeps_one_of_each_with_all_columns(documents):
    docs = clashing(documents(TEXTS))
    kept = without_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[1] for r in brute_force(TEXTS)}


def test_empty_table_and_missing_keys(spark, documents):
    assert duplicate_groups(documents(["a"]).where("false")).count() == 0
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (1, "a"), (2, "a")], "doc_id long, text string")
    rows = sorted(duplicate_groups(docs).collect(), key=lambda r: r.doc_id or 0)
    assert [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows] == [
        (None, None, 1, True), (None, None, 1, True), (1, 1, 2, True), (2, 1, 2, False)]
    assert without_duplicates(docs).count() == 3


def test_golomb_round_trip():
    random = np.random.default_rng(3)
    for size in (0, 1, 2, 7, 1000):
        values = np.unique(random.integers(0, 1 << 48, size))
        assert golomb_decode(len(values), *golomb_encode(values)).tolist() == values.tolist()
    dense = np.arange(100)
    assert golomb_decode(100, *golomb_encode(dense)).tolist() == dense.tolist()
