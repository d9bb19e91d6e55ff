"""Jobs of the correlation-and-median regression tree over
``tree_training_rows`` (features ``x0`` .. ``x5``, target ``y``) and
``tree_query_points``.

Feature summaries are one global aggregate with partial aggregation; exact
medians are narrowed group-wise (see :mod:`cohortlearn.operators.medians`),
so no job gathers a feature's values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlearn.operators import tree as tr
from cohortlearn.operators.medians import exact_medians
from cohortlearn.session import job_dir
from cohortlearn.sources.tables import read_table

FEATURES = [f"x{i}" for i in range(6)]
TARGET = "y"
# Rank error allowed to approximate medians, as a fraction of the rows.
APPROX_RANK_ERROR = 0.01


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tree_training_rows").select(*tr.missing_as_null(FEATURES), TARGET)


def _long_form(rows: DataFrame) -> DataFrame:
    """``feature, _v`` with one row per training row and feature."""
    pairs = F.array(*[F.struct(F.lit(i).alias("feature"), F.col(f).alias("_v"))
                      for i, f in enumerate(FEATURES)])
    return rows.select(F.inline(pairs))


def _summary(rows: DataFrame) -> DataFrame:
    """One row per feature: null count, maximum and correlation with the target."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(FEATURES):
        aggs += [F.count_if(F.col(f).isNull()).alias(f"nulls{i}"), F.max(f).alias(f"max{i}"),
                 tr.correlation(f, TARGET).alias(f"corr{i}")]
    wide = rows.agg(*aggs)
    per_feature = F.array(*[F.struct(F.lit(i).alias("feature"), F.col(f"nulls{i}").alias("nulls"),
                                     F.col(f"max{i}").alias("max_value"),
                                     F.col(f"corr{i}").alias("correlation"))
                            for i in range(len(FEATURES))])
    return wide.select("n", F.inline(per_feature))


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each feature with ``y``, ranked by rounded magnitude.

    A feature with a missing value, or a constant feature, has no correlation
    and ranks after all others.
    """
    s = _summary(_rows(spark, root))
    corr = F.when(F.col("nulls") == 0, F.col("correlation"))
    ranked = s.select("feature", corr.alias("correlation"))
    order = Window.orderBy(F.col("correlation").isNull(),
                           F.round(F.abs("correlation"), 9).desc(), "feature")
    return ranked.select("feature", "correlation",
                         F.row_number().over(order).cast("int").alias("rank"))


def feature_medians(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and maximum of each feature, and whether the median separates the rows."""
    rows = _rows(spark, root)
    s = _summary(rows)
    med = exact_medians(_long_form(rows), ["feature"]).select("feature", "median")
    joined = s.join(med, "feature", "left")
    complete = F.col("nulls") == 0
    median = F.when(complete, F.col("median"))
    max_value = F.when(complete, F.col("max_value"))
    return joined.select(
        "feature", median.alias("median"), max_value.alias("max_value"),
        F.coalesce(median < max_value, F.lit(False)).alias("separates"))


def feature_medians_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median (a value of the feature within the stated rank error) per feature.

    ``percentile_approx`` keeps a fixed-size sketch per feature, so its memory
    does not grow with the rows; its accuracy is set ten times finer than the
    error allowed.
    """
    accuracy = int(10 / APPROX_RANK_ERROR)
    return (_long_form(_rows(spark, root)).where(F.col("_v").isNotNull())
            .groupBy("feature")
            .agg(F.percentile_approx("_v", 0.5, accuracy).alias("approx_median"),
                 F.count(F.lit(1)).alias("n_values")))


def best_split(spark: SparkSession, root: str) -> DataFrame:
    """The root decision of the tree and the row counts on both sides, or no row at a leaf."""
    rows = _rows(spark, root).select(F.lit("").alias("path"), *FEATURES, TARGET)
    decided = tr.decide(rows, FEATURES, TARGET, tr.LEAF_SIZE, tr.EXACT_ROWS, None) \
        .where(F.col("feature").isNotNull())
    goes_left = tr.go_left(FEATURES)
    sides = rows.join(decided.select("path", "feature", "split"), "path").groupBy("path").agg(
        F.count_if(goes_left).alias("n_left"), F.count_if(~goes_left).alias("n_right"))
    return decided.join(sides, "path").select(
        "feature", "split", "correlation", "n_left", "n_right")


def _fitted(spark: SparkSession, root: str, approx: bool = False,
            max_depth: int | None = None) -> DataFrame:
    return tr.fit_tree(spark, _rows(spark, root), job_dir(spark, "tree"), FEATURES, TARGET,
                       max_depth=max_depth, approx=approx)


_NODE_COLUMNS = ["path", "feature", "split", "prediction", "n"]


def tree_fit(spark: SparkSession, root: str) -> DataFrame:
    """Grow the tree over all training rows; one row per node keyed by its path."""
    return _fitted(spark, root).select(_NODE_COLUMNS)


def tree_fit_depth_limited(spark: SparkSession, root: str, max_depth: int = 5) -> DataFrame:
    """The same tree grown to ``max_depth`` only: a model of bounded size, whatever the rows."""
    return _fitted(spark, root, max_depth=max_depth).select(_NODE_COLUMNS)


def tree_fit_approx(spark: SparkSession, root: str) -> DataFrame:
    """The same tree grown with approximate medians as split thresholds."""
    return _fitted(spark, root, approx=True).select(_NODE_COLUMNS)


def tree_node_table(spark: SparkSession, root: str) -> DataFrame:
    """The fitted tree in pre-order with relative child offsets."""
    return tr.node_table(_fitted(spark, root))


def tree_predict(spark: SparkSession, root: str) -> DataFrame:
    """Prediction of the fitted tree for every query point."""
    nodes = _fitted(spark, root)
    points = read_table(spark, root, "tree_query_points")
    return tr.predict_tree(points, nodes, FEATURES, "point_id")


# Leaf sizes that are compared, and the share of rows held out to compare them: one in so many.
LEAF_SIZES = [1, 5, 10, 50, 250]
HELD_OUT = 5


def tree_leaf_size_study(spark: SparkSession, root: str) -> DataFrame:
    """Error of the tree on training and held-out rows for several leaf sizes, and which size does best.

    The tree is grown once, to the smallest size; the others are prunings of
    it. Rows are held out by ``row_id``.
    """
    rows = read_table(spark, root, "tree_training_rows").select("row_id", *tr.missing_as_null(FEATURES), TARGET)
    held_out = F.col("row_id") % HELD_OUT == 0
    nodes = tr.fit_tree(spark, rows.where(~held_out), job_dir(spark, "tree"), FEATURES, TARGET, min(LEAF_SIZES))
    keyed = rows.withColumn("_row", F.struct(held_out.alias("held_out"), F.col(TARGET).alias("y")))
    errors = tr.predict_pruned(keyed, nodes, FEATURES, "_row", LEAF_SIZES).select(
        "_row.held_out", F.posexplode(F.transform("predictions", lambda p: F.pow(p - F.col("_row.y"), 2))))
    leaves = tr.leaf_counts(nodes, LEAF_SIZES)
    sizes = spark.createDataFrame([(i, size, leaves[size]) for i, size in enumerate(LEAF_SIZES)],
                                  "pos int, leaf_size int, n_leaves long")

    def rmse(chosen):
        return F.sqrt(F.avg(F.when(chosen, F.col("col"))))

    report = errors.groupBy("pos").agg(rmse(~F.col("held_out")).alias("rmse_train"),
                                       rmse(F.col("held_out")).alias("rmse_holdout")).join(F.broadcast(sizes), "pos")
    first = F.row_number().over(Window.orderBy(F.col("rmse_holdout").asc_nulls_last(), F.desc("leaf_size"))) == 1
    best = first & F.col("rmse_holdout").isNotNull()
    return report.select("leaf_size", "n_leaves", "rmse_train", "rmse_holdout", best.alias("best"))
