"""Classifiers: every model scores every good validation line, beats the
majority class on the hold-out file, and the metric report obeys its laws."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import functions as F

from cohortlearn.operators import metrics as mx
from cohortlearn.operators import classify
from cohortlearn.operators.classify import MODEL_NAMES
from cohortlearn.plans import modelling
from cohortlearn.plans.featurisation import Cohort
from cohortlearn.plans.modelling import Study, fit, laid_out, model_comparison, model_cross_validation
from conftest import sf_dir, write_tables
from test_featurisation import cohort_tables


@pytest.fixture(scope="module")
def study(spark):
    return Study(spark, sf_dir("0.01"))


@pytest.mark.parametrize("name", ["Logistic Regression", "SVM", "Decision Tree", "Gradient Boosting"])
def test_model_scores_every_line_and_beats_the_majority(study, name):
    scored = study.predict(name)
    n = study.test.count()
    assert scored.count() == n
    positives = study.test.where(F.col("label") == 1).count()
    majority = max(positives, n - positives) / n
    m = mx.classification_metrics(scored.select("line_no", "label", "prediction")).first()
    assert m.accuracy > majority
    for value in (m.accuracy, m.auc, m.precision, m.recall, m.f1):
        assert 0.0 <= value <= 1.0
    if m.precision + m.recall > 0:
        assert m.f1 == pytest.approx(2 * m.precision * m.recall / (m.precision + m.recall))


def test_training_rows_are_spread_and_released(spark, study):
    assert study.train.first().features.size == 3190
    for trees in (False, True):
        with laid_out(study.train, trees) as (held, n):
            assert n == held.count() == study.train.count() > 0 and held.is_cached
        assert not held.is_cached


def test_a_linear_fit_that_has_not_converged_is_refused(study, monkeypatch):
    monkeypatch.setattr(classify, "MAX_ITERATIONS", 3)
    with pytest.raises(classify.NotConverged):
        study.predict("Logistic Regression")


def test_cross_validation_equals_separate_fits(spark, monkeypatch):
    monkeypatch.setattr(classify, "MODEL_NAMES", ("Logistic Regression", "Decision Tree"))
    report = {(r.model, r.fold): r for r in model_cross_validation(spark, sf_dir("0.001")).collect()}
    assert set(report) == {(m, f) for m in classify.MODEL_NAMES for f in range(5)}
    design = Cohort(spark, sf_dir("0.001")).design.cache()
    for model in classify.MODEL_NAMES:
        assert sum(report[model, f].n for f in range(5)) == design.count()
    for model, held_out in (("Logistic Regression", 1), ("Decision Tree", 4)):
        test = design.where(F.col("patient_id") % 5 == held_out)
        scored = classify.predict(fit(model, design.where(F.col("patient_id") % 5 != held_out)), test, "patient_id")
        row, want = report[model, held_out], mx.classification_metrics(scored).first()
        assert (row.n, row.n_positive) == (test.count(), test.where("label = 1").count())
        assert [row.accuracy, row.precision, row.recall, row.f1] == pytest.approx(
            [want.accuracy, want.precision, want.recall, want.f1])


def test_folds_of_one_label_predict_that_label(spark, folder, monkeypatch):
    tables = cohort_tables()  # made-up patients of whom nobody has died
    monkeypatch.setattr(classify, "MODEL_NAMES", ("SVM",))
    report = model_cross_validation(spark, write_tables(spark, folder, {**tables, "mortality_events": []})).collect()
    assert report and all(r.accuracy == 1 and r.n_positive == 0 and r.auc is None for r in report)


def test_comparison_reports_every_model(spark):
    report = {r.model: r for r in model_comparison(spark, sf_dir("0.001")).collect()}
    assert set(report) == set(MODEL_NAMES)
    for r in report.values():
        assert all(0.0 <= value <= 1.0 for value in (r.accuracy, r.auc, r.precision, r.recall, r.f1))


def test_comparison_fits_its_models_at_the_same_time(spark, monkeypatch):
    all_started = threading.Barrier(len(MODEL_NAMES), timeout=60)

    def fit_together(name, design):
        all_started.wait()
        return fit("Decision Tree", design)

    monkeypatch.setattr(modelling, "fit", fit_together)
    assert {r.model for r in model_comparison(spark, sf_dir("0.001")).collect()} == set(MODEL_NAMES)
