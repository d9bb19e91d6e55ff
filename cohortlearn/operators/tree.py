"""A regression tree that splits on the feature best correlated with the
target, at that feature's exact median.

A node is a leaf when it holds at most ``leaf_size`` rows (predicting their
mean), when its targets are all equal (that value), or when no feature
qualifies (the mean). A feature qualifies when it has no missing value in the
node and its median is below its maximum, so that rows fall on both sides;
the chosen one has the largest absolute Pearson correlation with the target
(rounded to 9 decimals, lowest feature number on ties). Rows at or below the
split go left.

The tree grows level by level: every open node of a level is summarised by
one grouped aggregate, its decision is made from that summary, and its rows
are relabelled with the child path (``L``/``R`` appended) and written to the
shared folder, which cuts the lineage and lets a lost executor's work be
recomputed from the last level only. Finished rows are dropped every level.
Nodes small enough for the exact ``median`` aggregate (``exact_rows``) take
their medians in that same aggregate; larger ones choose the feature first
(its median is below its maximum exactly when at most half the rows equal
the maximum) and then take one narrowed exact median per node. Below the
root, once every open node holds at most ``LOCAL_ROWS`` rows, each node's
remaining subtree is grown by the same rules inside one task (a grouped
pandas function per node), which replaces the many small levels at the
bottom of the tree with one pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlearn.functions import is_finite, nan_to_null
from cohortlearn.operators.medians import exact_medians
from cohortlearn.session import cut_lineage, job_dir, ship_package

LEAF_SIZE = 10
EXACT_ROWS = 200_000
# percentile_approx accuracy of the approximate tree (rank error n / accuracy).
APPROX_ACCURACY = 10_000
# Levels of point routing between lineage cuts.
ROUTE_LEVELS_PER_CUT = 8
# Once every open node below the root holds at most this many rows, each
# node's remaining subtree is grown inside one task (rows x features doubles,
# a few megabytes), instead of one distributed pass per level.
LOCAL_ROWS = 100_000
# Trees of up to this many nodes (some 60 bytes each) are sent to every task that predicts.
SENT_NODES = 1_000_000
NODE_SCHEMA = ("path string, n long, feature int, split double, correlation double, "
               "prediction double, mean double")


def correlation(x: str, y: str) -> Column:
    """Pearson correlation, NULL when either side is constant or holds an infinite value."""
    ratio = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(is_finite(ratio), ratio)


def missing_as_null(features: list[str]) -> list[Column]:
    """The feature columns with NaN as NULL, so that one test finds a missing value."""
    return [nan_to_null(F.col(f)).alias(f) for f in features]


def _stats(rows: DataFrame, features: list[str], target: str, with_medians: bool,
           approx: bool = False) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(target).alias("_mean"),
            F.min(target).alias("_ymin"), F.max(target).alias("_ymax")]
    for i, f in enumerate(features):
        aggs += [F.count_if(F.col(f).isNull()).alias(f"_null{i}"), F.max(f).alias(f"_max{i}"),
                 correlation(f, target).alias(f"_corr{i}")]
        if approx:
            aggs.append(F.percentile_approx(f, 0.5, APPROX_ACCURACY).cast("double")
                        .alias(f"_med{i}"))
        elif with_medians:
            aggs.append(F.median(f).alias(f"_med{i}"))
    return rows.groupBy("path").agg(*aggs)


def _choice(features: list[str], qualifies) -> Column:
    """Struct (score, -feature) of the best qualifying feature, NULL when none qualifies."""
    options = []
    for i in range(len(features)):
        score = F.round(F.abs(F.col(f"_corr{i}")), 9)
        ok = (F.col(f"_null{i}") == 0) & F.col(f"_corr{i}").isNotNull() & qualifies(i)
        options.append(F.when(ok, F.struct(score.alias("score"), F.lit(-i).alias("neg"))))
    return F.array_max(F.filter(F.array(*options), lambda o: o.isNotNull()))


def _leaf_rule(leaf_size: int) -> Column:
    return (F.col("n") <= leaf_size) | (F.col("_ymin") == F.col("_ymax"))


def _pick(col_prefix: str, n_features: int, feature: Column) -> Column:
    out = F.lit(None).cast("double")
    for i in range(n_features):
        out = F.when(feature == i, F.col(f"{col_prefix}{i}")).otherwise(out)
    return out


def _decide_small(stats: DataFrame, features: list[str], leaf_size: int) -> DataFrame:
    k = len(features)
    best = _choice(features, lambda i: F.col(f"_med{i}") < F.col(f"_max{i}"))
    staged = stats.withColumn("_best", F.when(~_leaf_rule(leaf_size), best))
    feature = (-F.col("_best.neg")).cast("int")
    return staged.select(
        "path", "n", "_mean", "_ymin", "_ymax", feature.alias("feature"),
        _pick("_med", k, feature).alias("split"), _pick("_corr", k, feature).alias("correlation"))


def _decide_large(rows: DataFrame, stats: DataFrame, features: list[str], target: str,
                  leaf_size: int) -> DataFrame:
    k = len(features)
    maxima = stats.select("path", *[f"_max{i}" for i in range(k)])
    at_max = rows.join(maxima, "path").groupBy("path").agg(
        *[F.count_if(F.col(f) == F.col(f"_max{i}")).alias(f"_atmax{i}")
          for i, f in enumerate(features)])
    staged = stats.join(at_max, "path")
    best = _choice(features, lambda i: 2 * F.col(f"_atmax{i}") <= F.col("n"))
    staged = staged.withColumn("_best", F.when(~_leaf_rule(leaf_size), best))
    feature = (-F.col("_best.neg")).cast("int")
    # One row per node, fixed once so that the median pass and the result
    # agree on the feature even if floating sums differ between evaluations.
    chosen = cut_lineage(staged.select("path", "n", "_mean", "_ymin", "_ymax",
                                       feature.alias("feature"),
                                       _pick("_corr", k, feature).alias("correlation")))
    value = F.lit(None).cast("double")
    for i, f in enumerate(features):
        value = F.when(F.col("feature") == i, F.col(f)).otherwise(value)
    values = rows.join(chosen.where(F.col("feature").isNotNull()).select("path", "feature"),
                       "path").select("path", value.alias("_v"))
    medians = exact_medians(values, ["path"]).select("path", F.col("median").alias("split"))
    return chosen.join(medians, "path", "left")


def decide(rows: DataFrame, features: list[str], target: str, leaf_size: int,
           exact_rows: int, largest_node: int | None, approx: bool = False,
           leaves_only: bool = False) -> DataFrame:
    """One row per open node: ``path, n, feature, split, correlation, prediction, mean``.

    ``mean`` is what the node would predict as a leaf.

    ``largest_node`` is the row count of the largest open node when known
    (after the root level); it decides whether exact medians fit in one
    aggregate. With ``approx`` every node takes sketch medians in that aggregate.
    With ``leaves_only`` (the depth limit is reached) every node is a leaf.
    """
    small = approx or (largest_node is not None and largest_node <= exact_rows)
    stats = _stats(rows, features, target, with_medians=small, approx=approx)
    if small:
        decided = _decide_small(stats, features, leaf_size)
    else:
        decided = _decide_large(rows, stats, features, target, leaf_size)
    if leaves_only:
        decided = decided.withColumn("feature", F.lit(None).cast("int"))
    leaf_value = F.when(F.col("_ymin") == F.col("_ymax"), F.col("_ymin")).otherwise(F.col("_mean"))
    return decided.select(
        "path", "n", "feature", F.when(F.col("feature").isNotNull(), F.col("split")).alias("split"),
        "correlation",
        F.when(F.col("feature").isNull(), leaf_value).alias("prediction"), leaf_value.alias("mean"))


def go_left(features: list[str]) -> Column:
    """True when the row's value of ``feature`` is at most ``split`` (NULL goes right)."""
    value = F.lit(None).cast("double")
    for i, f in enumerate(features):
        value = F.when(F.col("feature") == i, F.col(f)).otherwise(value)
    return F.coalesce(value <= F.col("split"), F.lit(False))


def _median(x: np.ndarray, approx: bool) -> float:
    """Exact median as Spark's ``median`` computes it, or the lower middle value."""
    v = np.sort(x)
    n = len(v)
    if approx:
        return float(v[max(0, -(-n // 2) - 1)])
    if n % 2:
        return float(v[n // 2])
    lo, hi = float(v[n // 2 - 1]), float(v[n // 2])
    return lo + 0.5 * (hi - lo)


def _correlation(x: np.ndarray, y: np.ndarray) -> float | None:
    if x.min() == x.max() or y.min() == y.max():
        return None
    with np.errstate(all="ignore"):
        dx, dy = x - x.mean(), y - y.mean()
        ratio = float((dx * dy).mean() / (np.sqrt((dx * dx).mean()) * np.sqrt((dy * dy).mean())))
    return ratio if np.isfinite(ratio) else None


def grow_subtree(pdf: pd.DataFrame, features: list[str], target: str, leaf_size: int,
                 max_depth: int | None, approx: bool) -> pd.DataFrame:
    """All nodes of the subtree rooted at the one ``path`` of ``pdf``, by the same rules."""
    X = pdf[features].to_numpy(dtype="float64", na_value=np.nan)
    y = pdf[target].to_numpy(dtype="float64")
    out = []
    stack = [(pdf["path"].iloc[0], np.arange(len(y)))]
    while stack:
        path, idx = stack.pop()
        yy = y[idx]
        n = len(idx)
        constant = yy.min() == yy.max()
        leaf_value = float(yy[0]) if constant else float(yy.mean())
        best = None
        if not (n <= leaf_size or constant or (max_depth is not None and len(path) >= max_depth)):
            for i in range(len(features)):
                x = X[idx, i]
                if np.isnan(x).any():
                    continue
                corr = _correlation(x, yy)
                if corr is None:
                    continue
                median = _median(x, approx)
                if not median < x.max():
                    continue
                score = round(abs(corr), 9)
                if best is None or score > best[0]:
                    best = (score, i, median, corr)
        if best is None:
            out.append((path, n, None, None, None, leaf_value, leaf_value))
            continue
        _, i, median, corr = best
        out.append((path, n, i, median, corr, None, leaf_value))
        left = X[idx, i] <= median
        stack.append((path + "R", idx[~left]))
        stack.append((path + "L", idx[left]))
    return pd.DataFrame(out, columns=["path", "n", "feature", "split", "correlation", "prediction",
                                      "mean"]).astype({"n": "int64", "feature": "Int32"})


def fit_tree(spark: SparkSession, rows: DataFrame, work_dir: str, features: list[str],
             target: str = "y", leaf_size: int = LEAF_SIZE, max_depth: int | None = None,
             exact_rows: int = EXACT_ROWS, approx: bool = False,
             local_rows: int = LOCAL_ROWS) -> DataFrame:
    """Grow the tree over ``rows``; returns ``path, feature, split, prediction, n, mean``.

    ``work_dir`` receives one folder of node rows and one of relabelled
    training rows per distributed level; the returned node table is read
    from there. Below the root, once the largest open node holds at most
    ``local_rows`` rows, the open nodes' subtrees are finished one node per
    group with :func:`grow_subtree`.
    """
    current = rows.select(F.lit("").alias("path"), *missing_as_null(features), target)
    largest = current.count()
    if not largest:
        raise ValueError("cannot fit a tree on no rows")
    depth = 0
    nodes_dir = f"{work_dir}/nodes"
    while True:
        if depth > 0 and largest <= local_rows:
            ship_package(spark)

            def finish(pdf: pd.DataFrame) -> pd.DataFrame:
                return grow_subtree(pdf, features, target, leaf_size, max_depth, approx)

            (current.groupBy("path").applyInPandas(finish, NODE_SCHEMA)
             .write.mode("overwrite").parquet(f"{nodes_dir}/depth={depth}"))
            break
        leaves_only = max_depth is not None and depth >= max_depth
        decided = decide(current, features, target, leaf_size, exact_rows, largest, approx,
                         leaves_only)
        level_dir = f"{nodes_dir}/depth={depth}"
        decided.write.mode("overwrite").parquet(level_dir)
        decided = spark.read.parquet(level_dir)
        splits = decided.where(F.col("feature").isNotNull()).select("path", "feature", "split")
        child = F.concat(F.col("path"), F.when(go_left(features), "L").otherwise("R"))
        relabelled = current.join(splits, "path").select(child.alias("path"), *features, target)
        rows_dir = f"{work_dir}/rows/depth={depth + 1}"
        relabelled.write.mode("overwrite").parquet(rows_dir)
        current = spark.read.parquet(rows_dir)
        sizes = current.groupBy("path").count().agg(F.max("count").alias("m")).first()
        if sizes["m"] is None:
            break
        largest = sizes["m"]
        depth += 1
    return spark.read.parquet(nodes_dir).select(
        "path", "feature", "split", "prediction", "n", "mean")


def node_table(nodes: DataFrame) -> DataFrame:
    """The tree in pre-order with relative child offsets.

    With ``L`` before ``R``, a node's pre-order position is its depth plus,
    for every ``R`` step on its path, the size of the left sibling subtree it
    passed. Subtree sizes come from one aggregate over every node's non-empty
    path prefixes, and positions from one join of the ``R`` steps with those
    sizes, so the table is built without ordering all nodes in one task.
    """
    prefix_ends = F.sequence(F.lit(1), F.greatest(F.length("path"), F.lit(1)))
    sizes = (nodes.where(F.length("path") > 0)
             .select(F.explode(F.transform(prefix_ends, lambda i: F.substring("path", 1, i)))
                     .alias("prefix"))
             .groupBy("prefix").agg(F.count(F.lit(1)).alias("size")))
    steps = nodes.select("path", F.posexplode(F.split("path", "")).alias("_i", "_step")) \
        .where(F.col("_step") == "R")
    left_sibling = F.concat(F.substring("path", 1, F.col("_i")), F.lit("L"))
    skipped = (steps.join(sizes, left_sibling == F.col("prefix"))
               .groupBy("path").agg(F.sum("size").alias("_skipped")))
    left = sizes.select(F.col("prefix").alias("_lp"), F.col("size").alias("_lsize"))
    is_leaf = F.col("feature").isNull()
    return (nodes.join(skipped, "path", "left")
            .join(left, F.concat(F.col("path"), F.lit("L")) == F.col("_lp"), "left")
            .select((F.length("path") + F.coalesce("_skipped", F.lit(0))).cast("int")
                    .alias("position"),
                    "feature",
                    F.when(is_leaf, F.col("prediction")).otherwise(F.col("split")).alias("value"),
                    F.when(~is_leaf, F.lit(1)).alias("left_offset"),
                    F.when(~is_leaf, (F.col("_lsize") + 1).cast("int")).alias("right_offset")))


def _flat(nodes: DataFrame, sizes: list[int]) -> dict[str, np.ndarray]:
    """The tree as arrays, one place per node: its decision, its children's places and its mean.

    ``ends`` says for every leaf size whether a walk ends there.
    """
    table = nodes.select("path", "feature", "split", "n", "mean").toPandas().sort_values("path")
    places = pd.Index(table["path"])
    leaf, n = table["feature"].isna().to_numpy(), table["n"].to_numpy()
    return {"feature": table["feature"].fillna(-1).to_numpy("int64"), "split": table["split"].to_numpy("float64"),
            "left": places.get_indexer(table["path"] + "L"), "right": places.get_indexer(table["path"] + "R"),
            "mean": table["mean"].to_numpy("float64"), "ends": leaf[:, None] | (n[:, None] <= np.array(sizes))}


def walk(tree: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Predictions (point, leaf size) of many points that go down the tree side by side."""
    out = np.full((len(x), tree["ends"].shape[1]), np.nan)
    open_ = np.ones(out.shape, bool)
    point, at = np.arange(len(x)), np.zeros(len(x), "int64")
    while len(point):
        ends = tree["ends"][at] & open_[point]
        row, size = np.nonzero(ends)
        out[point[row], size] = tree["mean"][at[row]]
        open_[point[row], size] = False
        on = tree["feature"][at] >= 0
        on &= open_[point].any(axis=1)
        point, at = point[on], at[on]
        left = x[point, tree["feature"][at]] <= tree["split"][at]  # a missing value goes right
        at = np.where(left, tree["left"][at], tree["right"][at])
    return out


def predict_pruned(points: DataFrame, nodes: DataFrame, features: list[str], key: str, sizes: list[int],
                   sent_nodes: int = SENT_NODES) -> DataFrame:
    """``key, predictions``: what the tree predicts with each leaf size in ``sizes``.

    A split does not depend on the leaf size, so a tree with larger leaves is
    this one, ended at the first node of at most that many rows; size 0 ends
    at its own leaves. A tree of up to ``sent_nodes`` nodes is sent to the
    tasks, where whole batches of points walk it. A larger one is joined level
    by level.
    """
    rows = points.select(F.col(key), *(F.col(f).cast("double").alias(f) for f in features))
    if nodes.count() > sent_nodes:
        return _predict_by_joins(rows, nodes, features, key, sizes)
    ship_package(points.sparkSession)
    tree = points.sparkSession.sparkContext.broadcast(_flat(nodes, sizes))

    def run(batches):
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]])
            found = walk(tree.value, x.astype("float64"))
            ends = np.arange(len(x) + 1, dtype="int32") * len(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))],
                [key, "predictions"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, predictions array<double>")


def _predict_by_joins(rows: DataFrame, nodes: DataFrame, features: list[str], key: str,
                      sizes: list[int]) -> DataFrame:
    """:func:`predict_pruned` with one equi-join per level; the lineage is cut every few levels."""
    depth = nodes.agg(F.max(F.length("path"))).first()[0] or 0
    found = [f"_found{i}" for i in range(len(sizes))]
    walk_ = rows.select(key, *features, F.lit("").alias("path"), *(F.lit(None).cast("double").alias(c) for c in found))
    decisions = nodes.select("path", "feature", "split", "n", "mean")
    for level in range(depth + 1):
        child = F.concat(F.col("path"), F.when(go_left(features), "L").otherwise("R"))
        # Past a leaf the path is NULL and matches no node, so that its mean is NULL too.
        ended = [F.when(F.col("feature").isNull() | (F.col("n") <= size), F.col("mean")) for size in sizes]
        walk_ = walk_.join(decisions, "path", "left").select(
            key, *features, F.when(F.col("feature").isNotNull(), child).alias("path"),
            *(F.coalesce(c, end).alias(c) for c, end in zip(found, ended)))
        if (level + 1) % ROUTE_LEVELS_PER_CUT == 0:
            walk_ = cut_lineage(walk_)
    return walk_.select(key, F.array(*found).alias("predictions"))


def predict_tree(points: DataFrame, nodes: DataFrame, features: list[str],
                 key: str) -> DataFrame:
    """Route every point from the root: ``<= split`` left, greater or NULL right."""
    return predict_pruned(points, nodes, features, key, [0]).select(key, F.col("predictions")[0].alias("prediction"))


def leaf_counts(nodes: DataFrame, sizes: list[int]) -> dict[int, int]:
    """Number of leaves the tree has with each leaf size: ended nodes whose parent goes on."""
    parents = nodes.select(F.col("path").alias("_parent"), F.col("n").alias("_above"))
    parent = F.when(F.length("path") > 0, F.expr("left(path, length(path) - 1)"))
    family = nodes.withColumn("_parent", parent).join(parents, "_parent", "left")
    counted = family.agg(*(F.count_if(
        (F.col("feature").isNull() | (F.col("n") <= size)) & (F.col("_above").isNull() | (F.col("_above") > size))
    ).alias(str(size)) for size in sizes)).first()
    return {size: counted[str(size)] for size in sizes}


class CorrelationTreeModel:
    """A fitted tree: its node table, pre-order table and predictions."""

    def __init__(self, nodes: DataFrame, features: list[str]):
        self.nodes = nodes
        self.features = list(features)

    def table(self) -> DataFrame:
        """Pre-order rows with relative child offsets."""
        return node_table(self.nodes)

    def transform(self, points: DataFrame, key: str) -> DataFrame:
        """``key, prediction`` for every row of ``points``."""
        return predict_tree(points, self.nodes, self.features, key)


class CorrelationTree:
    """Estimator of the correlation-and-median regression tree.

    Each ``fit`` grows a new tree in a fresh folder below the shared folder
    (or in ``work_dir``); refitting replaces nothing in place.
    """

    def __init__(self, features: list[str], target: str = "y", leaf_size: int = LEAF_SIZE,
                 max_depth: int | None = None, approx: bool = False):
        self.features = list(features)
        self.target = target
        self.leaf_size = leaf_size
        self.max_depth = max_depth
        self.approx = approx

    def fit(self, rows: DataFrame, work_dir: str | None = None) -> CorrelationTreeModel:
        spark = rows.sparkSession
        nodes = fit_tree(spark, rows, work_dir or job_dir(spark, "tree"), self.features,
                         self.target, self.leaf_size, self.max_depth, approx=self.approx)
        return CorrelationTreeModel(nodes, self.features)
