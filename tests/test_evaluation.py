"""Hold-out metrics: hand-built confusion tables and the jobs against SQL."""

from __future__ import annotations

import pytest

from cohortlearn.operators import metrics as mx
from cohortlearn.plans import evaluation as ev
from cohortlearn.plans import evaluation_sql as sql
from conftest import assert_same, duck, sf_dir


def predictions(spark, tp, fn, fp, tn):
    """Hard predictions made up for the test, with the given confusion counts."""
    rows = [(1, 1)] * tp + [(1, 0)] * fn + [(0, 1)] * fp + [(0, 0)] * tn
    keyed = [(i, label, pred) for i, (label, pred) in enumerate(rows)]
    return spark.createDataFrame(keyed, "patient_id long, label int, prediction int")


@pytest.mark.parametrize("counts,expected", [
    ((3, 1, 2, 4), (0.7, 0.708333, 0.6, 0.75, 0.666667)),
    ((0, 4, 0, 6), (0.6, 0.5, 0.0, 0.0, 0.0)),
    ((0, 0, 1, 3), (0.75, None, 0.0, 0.0, 0.0)),
])
def test_metrics_of_known_tables(spark, counts, expected):
    row = mx.classification_metrics(predictions(spark, *counts)).first()
    got = (row.accuracy, row.auc, row.precision, row.recall, row.f1)
    for g, e in zip(got, expected):
        assert (g is None and e is None) or g == pytest.approx(e, abs=1e-6)


def test_roc_points_of_known_table(spark):
    df = predictions(spark, 3, 1, 2, 4).selectExpr("'m' AS model", "*")
    points = sorted((r.fpr, r.tpr) for r in mx.roc_points(mx.scored_rows(df)).collect())
    assert points == [(0.0, 0.0), pytest.approx((1 / 3, 0.75)), (1.0, 1.0)]


def test_a_model_without_usable_rows_has_a_row(spark):
    rows = [("a", 1, 1, 1), ("a", 2, 0, 0), ("b", 1, None, 1), ("b", 2, 1, None)]  # made up for the test
    df = spark.createDataFrame(rows, "model string, patient_id long, label int, prediction int")
    assert {r.model: r.n for r in mx.metrics_by(df).collect()} == {"a": 2, "b": 0}


@pytest.mark.parametrize("job,reference", [
    ("classification_metrics", "CLASSIFICATION_METRICS_SQL"),
    ("confusion_counts", "CONFUSION_COUNTS_SQL"), ("roc_points", "ROC_POINTS_SQL"),
    ("metrics_by_model", "METRICS_BY_MODEL_SQL")])
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, reference, data):
    root = f"{sf_dir('0.01')}/../{data}"
    assert_same(getattr(ev, job)(spark, root), duck(root, getattr(sql, reference)))
