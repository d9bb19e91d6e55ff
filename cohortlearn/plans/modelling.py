"""Mortality modelling jobs: train on the featurised patients, score the
validation file or the patients left out of training.

The design matrix is stored once per job. A fit holds the rows it trains on in
memory, since every MLlib optimiser passes over them many times, and releases
them when it is done.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlearn.operators import classify
from cohortlearn.operators import metrics as mx
from cohortlearn.plans.featurisation import Cohort
from cohortlearn.session import materialise
from cohortlearn.sources.svmlight import parse_svmlight
from cohortlearn.sources.tables import read_table

# Training rows per partition. A linear model passes over all rows once per
# iteration, so its partitions are large enough that task start-up does not
# dominate. Boosting passes over sparse rows as often and needs even less time for
# one. The single tree's histograms cost time per row and feature, and are spread more.
LINEAR_ROWS = 20_000
BOOSTING_ROWS = 100_000
TREE_ROWS = 1_000
# Merging tree histograms, one per partition, stays cheap up to this many partitions a core.
PARTITIONS_PER_CORE = 4

FOLDS = 5
# A fit is many short jobs and leaves cores idle between them, so several run at once.
FITS_AT_ONCE = 5


@contextmanager
def laid_out(design: DataFrame, trees: bool = False, rows: int = LINEAR_ROWS) -> Iterator[tuple[DataFrame, int]]:
    """Training rows held in memory in evenly filled partitions, and their number."""
    n = design.count()
    parts = math.ceil(n / rows)
    cores = design.sparkSession.sparkContext.defaultParallelism
    if trees:
        parts = max(parts, min(math.ceil(n / TREE_ROWS), PARTITIONS_PER_CORE * cores))
    elif parts > 1:
        parts = max(parts, min(math.ceil(n / LINEAR_ROWS), cores))
    held = design.repartition(max(1, parts)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield held, n
    finally:
        held.unpersist()


def fit(name: str, design: DataFrame):
    """Model ``name`` trained on the ``label`` and ``features`` of ``design``."""
    rows = BOOSTING_ROWS if name == "Gradient Boosting" else LINEAR_ROWS
    with laid_out(design.select("label", "features"), name == "Decision Tree", rows) as (train, n):
        return classify.fit(name, train, n)


class Study:
    """Shared training and validation sets of one folder of tables."""

    def __init__(self, spark: SparkSession, root: str):
        cohort = Cohort(spark, root)
        self.train = materialise(cohort.design.select("label", "features"), "design-matrix")
        self.test = parse_svmlight(read_table(spark, root, "validation_lines"), cohort.width).rows

    def predict(self, name: str) -> DataFrame:
        return classify.predict(fit(name, self.train), self.test, "line_no")


def _predictions(spark: SparkSession, root: str, name: str) -> DataFrame:
    return Study(spark, root).predict(name).select("line_no", "prediction")


def predict_logistic(spark: SparkSession, root: str) -> DataFrame:
    return _predictions(spark, root, "Logistic Regression")


def predict_svm(spark: SparkSession, root: str) -> DataFrame:
    return _predictions(spark, root, "SVM")


def predict_tree(spark: SparkSession, root: str) -> DataFrame:
    return _predictions(spark, root, "Decision Tree")


def predict_gbt(spark: SparkSession, root: str) -> DataFrame:
    return _predictions(spark, root, "Gradient Boosting")


def _at_once(spark: SparkSession, task: Callable, inputs: Iterable) -> list:
    """Results of ``task`` for all ``inputs``, ``FITS_AT_ONCE`` at a time."""
    with ThreadPool(FITS_AT_ONCE) as pool:
        return pool.map(inheritable_thread_target(spark)(task), inputs, chunksize=1)


def _union(parts: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, parts)


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """All four models trained on the same rows and scored on the same lines."""
    study = Study(spark, root)
    lines = materialise(study.test, "validation-rows")
    models = _at_once(spark, lambda name: fit(name, study.train), classify.MODEL_NAMES)
    scored = _union([classify.predict(model, lines, "line_no").select(F.lit(name).alias("model"), "label", "prediction")
                     for name, model in zip(classify.MODEL_NAMES, models)])
    counts = mx.confusion_counts(scored, ["model"])
    return counts.select("model", *mx.metric_columns())


def model_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of the four models on each of five folds of patients, trained on the other folds.

    A patient's fold is the id modulo ``FOLDS``. All fits read one stored
    matrix. When the other folds hold one label only, that label is predicted.
    """
    design = Cohort(spark, root).design
    fold = F.pmod("patient_id", F.lit(FOLDS)).cast("int")
    matrix = materialise(design.select("patient_id", fold.alias("fold"), "label", "features"), "folds")
    labels = {r["fold"]: r["labels"] for r in
              matrix.groupBy("fold").agg(F.collect_set("label").alias("labels")).collect()}

    def predicted(task: tuple[str, int]) -> DataFrame:
        name, held_out = task
        test = matrix.where(F.col("fold") == held_out)
        known = {label for other, found in labels.items() if other != held_out for label in found}
        if len(known) == 2:
            scored = classify.predict(fit(name, matrix.where(F.col("fold") != held_out)), test, "fold")
        else:
            only = F.lit(known.pop()) if known else F.lit(None)
            scored = test.select("fold", "label", only.cast("double").alias("prediction"))
        return scored.select(F.lit(name).alias("model"), "fold", "label", "prediction")

    tasks = [(name, held_out) for name in classify.MODEL_NAMES for held_out in sorted(labels)]
    counts = mx.confusion_counts(_union(_at_once(spark, predicted, tasks)), ["model", "fold"])
    return counts.select("model", "fold", "n", (F.col("tp") + F.col("fn")).alias("n_positive"), *mx.metric_columns())
