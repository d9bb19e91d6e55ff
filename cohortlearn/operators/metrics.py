"""Binary classification metrics of hard 0/1 predictions, for class 1.

Everything reduces to the four confusion counts, computed with one grouped
aggregate (partial aggregation on the map side), so the metrics of any number
of models cost one shuffle of a few rows per model and partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scored_rows(predictions: DataFrame, label: str = "label",
                prediction: str = "prediction") -> DataFrame:
    """Rows with both a label and a prediction; exact repeated rows count once."""
    return predictions.where(F.col(label).isNotNull() & F.col(prediction).isNotNull()).distinct()


def confusion_counts(scored: DataFrame, by: list[str] | None = None,
                     label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``tp, fp, fn, tn`` (and ``n``) per group of ``by`` (one row when ``by`` is empty)."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    counts = [
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if(y.isNotNull() & p.isNotNull()).alias("n"),
    ]
    grouped = scored.groupBy(*by) if by else scored.groupBy()
    return grouped.agg(*counts)


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def metric_columns() -> list[Column]:
    """Accuracy, ROC area of hard labels, precision, recall and F1 from confusion counts.

    The ROC area of hard predictions is the mean of recall and specificity;
    it is NULL when the labels hold only one class.
    """
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    positives, negatives = tp + fn, tn + fp
    auc = F.when((positives > 0) & (negatives > 0),
                 (tp.cast("double") / positives + tn.cast("double") / negatives) / 2)
    return [
        _ratio(tp + tn, n).alias("accuracy"),
        auc.alias("auc"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def classification_metrics(predictions: DataFrame, label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """One row of the five metrics over all of ``predictions``."""
    counts = confusion_counts(scored_rows(predictions, label, prediction),
                              label=label, prediction=prediction)
    return counts.select(*metric_columns())


def metrics_by(predictions: DataFrame, by: str = "model", label: str = "label",
               prediction: str = "prediction") -> DataFrame:
    """``by, n`` and the five metrics for every group of ``by``.

    Rows without a label or prediction do not count, but their group still has a row.
    """
    counts = confusion_counts(predictions.distinct(), [by],
                              label=label, prediction=prediction)
    return counts.select(by, "n", *metric_columns())


def roc_points(scored: DataFrame, by: str = "model", label: str = "label",
               score: str = "prediction") -> DataFrame:
    """ROC points per group: (0, 0), then one point per distinct score, highest first.

    Each point gives the share of negatives (``fpr``) and positives (``tpr``)
    scored at or above that value. Scores are first reduced to per-value
    counts, so the running sums run over one row per distinct score.
    """
    y = F.col(label).cast("double")
    per_value = scored.groupBy(by, score).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg"))
    from pyspark.sql import Window
    ordered = Window.partitionBy(by).orderBy(F.col(score).desc())
    running = Window.partitionBy(by).orderBy(F.col(score).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = Window.partitionBy(by)
    points = per_value.select(
        by, F.row_number().over(ordered).alias("point"),
        F.sum("_neg").over(running).alias("_fp"), F.sum("_pos").over(running).alias("_tp"),
        F.sum("_neg").over(totals).alias("_n"), F.sum("_pos").over(totals).alias("_p"))
    origin = per_value.groupBy(by).agg(
        F.sum("_neg").alias("_n"), F.sum("_pos").alias("_p")).select(
        by, F.lit(0).alias("point"), F.lit(0).cast("bigint").alias("_fp"),
        F.lit(0).cast("bigint").alias("_tp"), "_n", "_p")
    both = points.unionByName(origin)
    return both.select(
        by, F.col("point").cast("int"),
        F.when(F.col("_n") > 0, F.col("_fp") / F.col("_n")).alias("fpr"),
        F.when(F.col("_p") > 0, F.col("_tp") / F.col("_p")).alias("tpr"))
