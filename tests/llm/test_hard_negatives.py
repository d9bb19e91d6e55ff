from __future__ import annotations

import math
import random

import numpy as np
import pytest

from cohortlearn.llm import hard_negatives as hn
from .corpus_rows import clashing


def plain_version(rows, step):
    """Every score computed, anchor by anchor."""
    usable = [(i, y, [math.floor(256 * x) for x in v]) for i, v, y in rows
              if None not in (i, v, y) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, vector in usable:
        if a % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, y) for i, y, v in usable if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:5]:
            fits = [r for r in scored if r[2] != label and 80 * -s <= 100 * -r[0] <= 100 * -s]
            out += [(a, p, n + 1, i, -s, -t) for n, (t, i, _) in enumerate(fits[:5])]
    return sorted(out)


def frame(spark, rows):
    return clashing(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))


def mined(spark, rows, step=10, **settings):
    result = hn.hard_negatives(frame(spark, rows), f"id % {step} = 0", **settings)
    assert result.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return sorted(tuple(r) for r in result.collect())


@pytest.mark.parametrize("block", [10_000, 7])
def test_equals_all_scores_with_ties_and_odd_rows(spark, monkeypatch, block):
    random.seed(3)
    centres = [[random.gauss(0, 0.2) for _ in range(6)] for _ in range(4)]

    def near(c):
        return [float(np.float32(x + random.gauss(0, 0.05))) for x in centres[c]]

    rows = [(i, near(random.randrange(4)), random.randrange(3)) for i in range(600)]
    rows += [(i, [0.25] * 6, i % 3) for i in range(600, 800)]  # a large group of equal vectors
    rows += [(800, None, 1), (810, [0.1] * 6, None), (820, [0.1, None] * 3, 1), (830, [math.nan] * 6, 1),
             (840, [math.inf] + [0.0] * 5, 1), (850, [0.0] * 6, 2), (860, [0.3, 0.3], 1), (870, [], 1),
             (None, [0.1] * 6, 1)]
    assert mined(spark, rows, block=block) == plain_version(rows, 10)


def test_small_and_empty_tables(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(0, [1.0], 1)]) == []
    assert mined(spark, [(0, [1.0], 1), (1, [1.0], 1), (2, [0.9], 2)]) == [(0, 1, 1, 2, 65536, 58880)]
    assert mined(spark, [(1, [1.0], 1), (2, [1.0], 1)]) == []  # no anchors


def test_far_boxes_are_skipped():
    near, far = np.full((512, 2), 10.0), np.full((5120, 2), -10.0)
    tree = hn.build_tree(np.arange(5632), np.concatenate([near, far]))
    search = hn.Search(np.array([-1]), np.array([1]), np.array([[1.0, 1.0]]), np.array([[-np.inf]]),
                       np.array([[np.inf]]), True, 5)
    read = []
    search._read = lambda page, anchors, read_page=search._read: (
        read.append(page.ids.min()) if len(anchors) else None, read_page(page, anchors))
    search.visit(1, tree)
    assert search.found[0, 0].tolist() == [0, 1, 2, 3, 4] and max(read) < 512
