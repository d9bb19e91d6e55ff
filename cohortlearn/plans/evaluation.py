"""Evaluation jobs over stored hard predictions (``holdout_predictions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlearn.operators import metrics as mx
from cohortlearn.sources.tables import read_table

DEFAULT_MODEL = "Logistic Regression"


def _predictions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "holdout_predictions")


def classification_metrics(spark: SparkSession, root: str,
                           model: str = DEFAULT_MODEL) -> DataFrame:
    """The five hold-out metrics of one model's stored predictions."""
    rows = _predictions(spark, root).where(F.col("model") == model)
    return mx.classification_metrics(rows)


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    scored = mx.scored_rows(_predictions(spark, root))
    return mx.confusion_counts(scored, ["model"]).drop("n")


def roc_points(spark: SparkSession, root: str) -> DataFrame:
    return mx.roc_points(mx.scored_rows(_predictions(spark, root)))


def metrics_by_model(spark: SparkSession, root: str) -> DataFrame:
    return mx.metrics_by(_predictions(spark, root))
