from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from .corpus_rows import clashing

from cohortlearn.llm import language_model as lm
from cohortlearn.llm.language_model import (Model, count_words, expected_counts, forward, score_texts, train,
                                            vocabulary)
from cohortlearn.session import materialise


def random_model(states, classes, seed=3):
    rng = np.random.default_rng(seed)
    return Model(rng.dirichlet(np.ones(states)), rng.dirichlet(np.ones(states), states),
                 rng.dirichlet(np.ones(classes), states))


def paths(model, sequence):
    """Every state path of a sequence with its joint probability."""
    for path in itertools.product(range(len(model.start)), repeat=len(sequence)):
        p = model.start[path[0]] * model.emit[path[0], sequence[0]]
        for a, b, c in zip(path, path[1:], sequence[1:]):
            p *= model.move[a, b] * model.emit[b, c]
        yield path, p


def test_forward_and_expected_counts_match_all_paths():
    model = random_model(3, 4)
    sequences = [[0, 1, 2, 3, 1], [2], [3, 3], [1, 0, 2, 2, 1, 0]]
    classes = np.array(sum(sequences, []), np.int32)
    first = np.cumsum([0] + [len(s) for s in sequences])
    start, move, emit = np.zeros(3), np.zeros((3, 3)), np.zeros((3, 4))
    for s, got in zip(sequences, forward(model, classes, first)):
        every = list(paths(model, s))
        total = sum(p for _, p in every)
        assert math.isclose(got, math.log(total), rel_tol=1e-9)
        for path, p in every:
            start[path[0]] += p / total
            for a, b in zip(path, path[1:]):
                move[a, b] += p / total
            for a, c in zip(path, s):
                emit[a, c] += p / total
    found = expected_counts(model, classes, first)
    assert np.allclose(found.start, start) and np.allclose(found.move, move) and np.allclose(found.emit, emit)


def test_a_part_that_goes_on_from_another_counts_no_start():
    model = random_model(3, 4)
    classes = np.array([0, 1, 2, 3, 1, 2, 0], np.int32)
    whole, rest = expected_counts(model, classes, np.array([0, 4])), np.array([True, False])
    both = expected_counts(model, classes, np.array([0, 4, 7]), rest)
    assert np.allclose(both.start, whole.start) and math.isclose(both.emit.sum(), 7) and math.isclose(both.move.sum(), 5)


def test_stored_sequences_are_read_as_bytes_and_cut_into_parts():
    texts = [[1, 2, 60_000], [7], list(range(1200)), [5, 6]]
    for width, size in ((65_536, 2), (65_537, 4)):
        kind = lm._class_type(width)
        assert kind.itemsize == size
        column = pa.array([np.array(t, kind).tobytes() for t in [[9, 9], *texts]], pa.binary())
        batch = pa.RecordBatch.from_arrays([column], ["classes"]).slice(1)
        groups = list(lm._sequences([batch.slice(0, 0), batch], kind, tokens=600))
        parts = [(bool(new), values[a:b].tolist()) for values, first, begins in groups
                 for a, b, new in zip(first, first[1:], begins)]
        assert len(groups) > 1 and max(len(part) for _, part in parts) <= lm.PART_TOKENS
        joined = []
        for new, part in parts:
            joined.append(part) if new else joined[-1].extend(part)
        assert joined == texts


def corpus():
    """Texts in one of two made-up languages, so a model with states can do better than single counts."""
    rng = random.Random(1)
    tongues = [[f"{end}{i}{end}" for i in range(60)] for end in "xz"]
    return [" ".join(rng.choice(tongues[i % 2]) for _ in range(40)) for i in range(400)]


def test_counts_base_score_and_gain(spark, documents):
    seen = corpus()[:300]
    odd = [None, "", " \n", "never seen before", "X1X x1x", "x1x " * 50_000]
    texts = corpus()[300:] + odd
    counts = materialise(count_words(documents(seen)), "test-counts")
    for frequent in (20_000, 5):
        words = vocabulary(counts, frequent)
        model = train(documents(seen), words, states=2, iterations=8)
        rows = {r.doc_id: r for r in score_texts(clashing(documents(texts)), counts, words, model).collect()}
        tally = Counter(w for t in seen for w in [*t.lower().split(), None])
        total = sum(tally.values())
        assert (words.tokens, words.words) == (total, len(tally))
        for i, text in enumerate(texts):
            tokens = [*(text or "").lower().split(), None]
            base = sum(math.log10((tally[t] + 0.1) / (total + 0.1 * (len(tally) + 1))) for t in tokens)
            row = rows[i + 1]
            assert (row.n_tokens, row.n_known) == (len(tokens), sum(tally[t] > 0 for t in tokens))
            assert math.isclose(row.base_score, base, rel_tol=1e-9)
            assert row.score < 0
        if frequent == 20_000:
            gain = [rows[i + 1].score - rows[i + 1].base_score for i in range(100)]
            assert min(gain) > 5  # knowing the language is worth 0.3 a word; 40 words each
    assert score_texts(documents(["a"]).where("false"), counts, words, model).count() == 0


def test_training_goes_on_until_it_has_converged(documents):
    seen, fresh = documents(corpus()[:300]), documents(corpus()[300:])
    counts = materialise(count_words(seen), "test-counts")
    words = vocabulary(counts)
    rows = score_texts(fresh, counts, words, train(seen, words, states=2)).collect()
    # Telling two tongues apart is worth 0.3 a word, in texts of 40 words.
    assert len(rows) == 100 and min(r.score - r.base_score for r in rows) > 5


def test_training_on_nothing_still_scores(documents):
    docs = documents(["a b"])
    counts = materialise(count_words(docs.where("false")), "test-counts")
    words = vocabulary(counts)
    model = train(docs.where("false"), words, states=2)
    row = score_texts(docs, counts, words, model).first()
    assert row.n_tokens == 3 and row.n_known == 0 and row.base_score == 0 and math.isfinite(row.score)


def test_every_row_gets_its_own_score_and_no_task_gets_a_row_of_each(spark, documents):
    seen = documents(corpus()[:100])
    counts = materialise(count_words(seen), "test-counts")
    words = vocabulary(counts, 5)
    model = train(seen, words, states=2, iterations=2)
    rows = spark.createDataFrame([(1, "x1x"), (1, "x1x x2x"), (None, "new"), (None, None)] + [(2, "")] * 300,
                                 "doc_id long, text string")
    scores = score_texts(materialise(rows, "test-rows"), counts, words, model).collect()
    tokens = Counter((r.doc_id, r.n_tokens) for r in scores)
    assert tokens == {(1, 2): 1, (1, 3): 1, (None, 2): 1, (None, 1): 1, (2, 1): 300}
