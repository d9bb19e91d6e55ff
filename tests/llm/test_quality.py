from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
from .corpus_rows import clashing

from cohortlearn.llm import jobs, quality
from cohortlearn.llm.text import find_words, hash_words, utf8


def test_held_out_labels_are_predicted(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = jobs.quality_scores(spark, folder)
    known = spark.read.parquet(folder + "/labels.parquet").where("quality is not null")
    rows = scores.where("held_out").join(known, "doc_id").select("score", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    auc = np.mean([(g > b) + 0.5 * (g == b) for g in good for b in bad])
    assert auc > 0.99
    assert np.mean([s >= 0.5 for s in good]) > 0.98


def test_scores_are_defined_for_odd_rows_and_do_not_depend_on_neighbours(spark, documents):
    rng = random.Random(1)
    good = [" ".join(rng.choice(["red", "green", "blue"]) for _ in range(20)) for _ in range(60)]
    bad = [" ".join(rng.choice(["@@", "##", "%%"]) for _ in range(20)) for _ in range(60)]
    train = spark.createDataFrame([(1, t) for t in good] + [(0, t) for t in bad], "label int, text string")
    model = quality.fit(train)
    texts = [None, "", " ", "red blue green red " * 5, "## %% @@ ## " * 5, "red blue " * 400_000, "red blue green red " * 5]
    docs = clashing(documents(texts))
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs, model).collect()}
    assert scores[4] > 0.9 > 0.1 > scores[5]
    assert scores[1] == scores[2] == scores[3] and scores[4] == scores[7] and scores[6] > 0.9
    kept = quality.good_documents(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.5}
    assert quality.quality_scores(docs.where("false"), model).count() == 0


def test_no_labels_give_a_score(spark, documents):
    model = quality.fit(spark.createDataFrame([], "label int, text string"))
    assert [r.score for r in quality.quality_scores(documents(["a b"]), model).collect()] == [0.5]


def test_words_are_found_and_hashed_apart():
    texts = ["ab", "ab cd", None, " x\x0b\ty ", "", "é" * 3, "a" * 3_000_000]
    data, offsets = utf8(pa.array(texts))
    words = find_words(data, offsets)
    split = [(t or "").encode().split() for t in texts]
    assert np.diff(words.first).tolist() == [len(s) for s in split]
    flat = [w for s in split for w in s]
    assert [data[a:a + n].tobytes() for a, n in zip(words.start, words.length)] == flat
    hashes = hash_words(data, words).tolist()
    assert len(set(hashes)) == len(set(flat)) and hashes[0] == hashes[1]
