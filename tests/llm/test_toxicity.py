from __future__ import annotations

import itertools
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cohortlearn.llm import jobs, toxicity as tx
from cohortlearn.llm.text import utf8
from .corpus_rows import clashing

HARMLESS = ["river", "table", "green", "window", "letter", "music", "garden", "stone", "paper", "cloud"]


def letters(word):
    return bytes(ord(c) - 96 for c in word)


def spelled(*texts):
    words = tx.spell(*utf8(pa.array(texts)))
    flat = "".join(chr(96 + c) for c in words.letters)
    return [(t, flat[a:a + n]) for t, a, n in zip(words.text, words.start, words.length)]


def plain_likeness(a, b):
    """Cosine of all weighted subsequences, counted one by one."""
    def vector(word):
        found = Counter()
        for i, j, k in itertools.combinations(range(len(word)), 3):
            if k - i < tx.SPAN:
                found[word[i] + word[j] + word[k]] += tx.DECAY ** (k - i)
        return found
    x, y = vector(f"[{a}]"), vector(f"[{b}]")
    size = np.sqrt(sum(v * v for v in x.values()) * sum(v * v for v in y.values()))
    return sum(v * y[k] for k, v in x.items()) / size if size else 0.0


def test_words_are_put_together_from_their_letters():
    # Made-up insults with signs and letters inserted, as a test of the spelling.
    assert [w for _, w in spelled("You i-d-i-o-t! i d i o t, id*iot")] == ["you", "idiot", "idiot", "idiot"]
    assert spelled(None, "", "a b", "c d", "one two") == [(2, "ab"), (3, "cd"), (4, "one"), (4, "two")]
    assert [w for _, w in spelled("“the end” — a new day")] == ["the", "end", "a", "new", "day"]
    long = tx.spell(*utf8(pa.array(["word " * 60 + ". end", "next"])))
    assert np.bincount(long.sentence).tolist() == [25, 25, 10, 1, 1]


def test_likeness_equals_a_plain_version():
    random.seed(5)
    words = ["".join(random.choice("abcd") for _ in range(random.randint(1, 12))) for _ in range(400)]
    landmarks = ["abcdab", "aaaa", "dcbabc"]
    spelling = tx.spell(*utf8(pa.array([" xyzxyz ".join(words)])))
    values, found, row = tx.likeness(spelling, tx.landmark_table([letters(w) for w in landmarks]))
    got = dict(zip(found.tolist(), values[row]))
    seen = [w for _, w in spelled(" xyzxyz ".join(words))]
    for i, word in enumerate(seen):
        want = [plain_likeness(word, mark) for mark in landmarks]
        want = [v ** tx.POWER if v >= tx.LEAST and len(word) > 2 else 0 for v in want]
        assert got.get(i, np.zeros(3)) == pytest.approx(want, abs=1e-4)


@pytest.fixture(scope="module")
def model(spark):
    random.seed(2)

    def text(*insults):  # made up for the test
        words = [random.choice(HARMLESS) for _ in range(60)]
        for insult in insults:
            words.insert(random.randrange(60), insult)
        return " ".join(words) + "."

    rows = [(0, text()) for _ in range(300)] + [(1, text(random.choice(["idiot", "moron"]))) for _ in range(60)]
    return tx.fit(spark.createDataFrame(rows, "label int, text string"))


def test_altered_insults_are_found_and_odd_rows_score(spark, documents, model):
    toxic = ["You idiot", "what an id-iot", "i d i o t", "idiiot", "morxon", "IDIOT!!", "m.o.r.o.n", "river " * 200_000 + "moron"]
    clean = [None, "", " ", "river table", "this edition is in motion", "!!! ???", "green window. " * 100_000]
    docs = clashing(documents(toxic + clean + ["You idiot"]))
    scores = {r.doc_id: r.score for r in tx.toxicity_scores(docs, model).collect()}
    assert len(scores) == len(toxic) + len(clean) + 1
    assert min(scores[i + 1] for i in range(len(toxic))) > 0.5
    assert max(scores[i + 1 + len(toxic)] for i in range(len(clean))) < 0.1
    assert scores[1] == scores[len(scores)]
    assert tx.toxicity_scores(docs.where("false"), model).count() == 0


def test_rare_forms_of_insults_are_found_by_their_beginning(spark, documents):
    random.seed(4)

    def text(forms, words=60):  # made up for the test: two insults with invented endings, one form in a sentence
        out = [random.choice(HARMLESS) for _ in range(words)]
        for i in range(forms):
            ending = "".join(random.choice("aeioulmnrst") for _ in range(random.randint(3, 7)))
            out.insert(random.randrange(len(out)), random.choice(["grobkl", "fiesü"]) + ending + ".")
        return " ".join(out)

    rows = [(0, text(i % 8 == 0)) for i in range(400)] + [(1, text(random.randint(3, 6))) for _ in range(60)]
    model = tx.fit(spark.createDataFrame(rows, "label int, text string"))
    toxic, clean = [text(4) for _ in range(20)], [text(0), text(1), text(3, 20_000), "grobklung " * 50, "", None]
    scores = {r.doc_id: r.score for r in tx.toxicity_scores(documents(toxic + clean), model).collect()}
    assert min(scores[i + 1] for i in range(20)) > 0.5
    assert max(scores[i + 21] for i in range(len(clean))) < 0.5


@pytest.mark.parametrize("rows, score", [([], 0.5), ([(0, "a"), (0, "b c d")], 0.25), ([(1, "word")], 2 / 3)])
def test_training_without_two_classes(spark, documents, rows, score):
    model = tx.fit(spark.createDataFrame(rows, "label int, text string"))
    assert [r.score for r in tx.toxicity_scores(documents(["some text"]), model).collect()] == [pytest.approx(score)]


def test_held_out_documents(spark):
    """Marked texts that hold no insult at all bound what can be found of them."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(folder + "/labels.parquet").where("toxic is not null")
    rows = jobs.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    caught = [r for r in rows if r.predicted]
    assert np.mean([r.toxic for r in caught]) > 0.9
    assert len([r for r in caught if r.toxic]) > 0.85 * len([r for r in rows if r.toxic])
