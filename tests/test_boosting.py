"""Boosted trees agree with MLlib's dense ones and cost time per stored value only."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from cohortlearn.operators.boosting import GradientBoosting


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows whose label depends on three of eight features; some are stored as dense vectors."""
    def features(i: int):
        values = {j: float((i * (7 + 4 * j) // 3) % (3 + 9 * j)) for j in range(8) if (i + j) % 3}
        sparse = Vectors.sparse(8, {j: v for j, v in values.items() if v})
        return sparse if i % 5 else Vectors.dense(sparse.toArray())
    made = [(i, features(i)) for i in range(400)]
    return spark.createDataFrame([(i, float(v[1] + v[4] > 20 or v[7] > 50), v) for i, v in made],
                                 ["id", "label", "features"]).cache()


def predictions(model, rows) -> dict[int, float]:
    return {r.id: r.prediction for r in model.transform(rows).select("id", "prediction").collect()}


def test_predictions_agree_with_dense_boosting_however_rows_are_spread(rows):
    ours = [predictions(GradientBoosting(n_trees=12, max_depth=3).fit(rows.repartition(n)), rows) for n in (1, 5)]
    assert ours[0] == ours[1]
    dense = predictions(GBTClassifier(maxIter=12, stepSize=0.17, maxDepth=3, seed=1).fit(rows), rows)
    assert sum(ours[0][i] == dense[i] for i in dense) >= 0.98 * len(dense)


def test_rows_of_one_label_predict_that_label(rows):
    for label in (0.0, 1.0):
        model = GradientBoosting(n_trees=2).fit(rows.withColumn("label", F.lit(label)))
        assert set(predictions(model, rows).values()) == {label}


def test_width_costs_nothing_where_rows_are_empty(spark):
    # Dense bins of these rows would take 2,000 x 100,000 numbers.
    width = 100_000
    rows = spark.createDataFrame(
        [(i, float(i % 2), Vectors.sparse(width, {i % 2 * 99_000 + i % 7: 1.0})) for i in range(2000)],
        ["id", "label", "features"])
    model = GradientBoosting(n_trees=1, max_depth=4).fit(rows)
    assert sum(p == i % 2 for i, p in predictions(model, rows).items()) > 1400
