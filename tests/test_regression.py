"""Correlation-and-median regression tree: hand-built trees with known
nodes, exact medians under forced narrowing, and the fitted tree against a
brute-force tree over the sf0.001 rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlearn.operators import tree as tr
from cohortlearn.operators.medians import exact_medians
from cohortlearn.plans import regression as rg
from cohortlearn.plans import regression_sql as sql
from conftest import assert_same, duck, sf_dir

FEATURES = ["x0", "x1"]


def frame(spark, columns: dict):
    pdf = pd.DataFrame(columns)
    return spark.createDataFrame(pdf)


def fit(spark, folder, columns, leaf_size, features=FEATURES, **kw):
    rows = frame(spark, columns)
    return tr.fit_tree(spark, rows, f"{folder}/tree", features, "y", leaf_size=leaf_size, **kw)


def nodes_of(df):
    return {r.path: (r.feature, r.split, r.prediction, r.n) for r in df.collect()}


BASIC = {"x0": [1.0, 2, 3, 4, 5, 6, 7, 8], "x1": [5.0, 3, 8, 1, 7, 2, 6, 4],
         "y": [1.0, 2, 3, 4, 10, 10, 10, 10]}


def test_basic_tree(spark, folder):
    nodes = nodes_of(fit(spark, folder, BASIC, 2))
    assert nodes == {"": (0, 4.5, None, 8), "L": (0, 2.5, None, 4),
                     "LL": (None, None, 1.5, 2), "LR": (None, None, 3.5, 2),
                     "R": (None, None, 10.0, 4)}


def test_basic_tree_with_approximate_medians(spark, folder):
    # the sketch median is a value of the feature (4, then 2), giving the same partition
    nodes = nodes_of(fit(spark, folder, BASIC, 2, approx=True))
    assert nodes == {"": (0, 4.0, None, 8), "L": (0, 2.0, None, 4),
                     "LL": (None, None, 1.5, 2), "LR": (None, None, 3.5, 2),
                     "R": (None, None, 10.0, 4)}


def test_depth_limit(spark, folder):
    nodes = nodes_of(fit(spark, folder, BASIC, 2, max_depth=1))
    assert nodes == {"": (0, 4.5, None, 8), "L": (None, None, 2.5, 4), "R": (None, None, 10.0, 4)}


def test_nan_is_missing_at_every_node_size(spark, folder):
    rng = np.random.default_rng(3)
    x0 = np.arange(60.0)
    # The best feature misses one value below the root, so that only the other one may split there.
    data = {"x0": np.where(x0 == 40, np.nan, x0), "x1": x0 + rng.normal(0, 20, 60), "y": x0}
    spread = nodes_of(fit(spark, f"{folder}/spread", data, 5, local_rows=0))
    local = nodes_of(fit(spark, f"{folder}/local", data, 5))
    assert spread.keys() == local.keys()
    assert spread[""][0] == local[""][0] == 1
    for path, (feature, split, prediction, n) in spread.items():
        assert local[path][0] == feature and local[path][3] == n
        assert local[path][1] == (split and pytest.approx(split))
        assert local[path][2] == (prediction and pytest.approx(prediction))


def test_node_table_and_predictions(spark, folder):
    nodes = fit(spark, folder, BASIC, 2)
    table = sorted((r.position, r.feature, r.value, r.left_offset, r.right_offset)
                   for r in tr.node_table(nodes).collect())
    assert table == [(0, 0, 4.5, 1, 4), (1, 0, 2.5, 1, 2), (2, None, 1.5, None, None),
                     (3, None, 3.5, None, None), (4, None, 10.0, None, None)]
    points = spark.createDataFrame([(1, 2.5, 0.0), (2, 4.5, 0.0), (3, 4.6, 0.0), (4, None, 0.0)],
                                   "point_id long, x0 double, x1 double")
    got = {r.point_id: r.prediction for r in tr.predict_tree(points, nodes, FEATURES, "point_id")
           .collect()}
    assert got == {1: 1.5, 2: 3.5, 3: 10.0, 4: 10.0}


def test_falls_back_to_a_feature_whose_median_separates(spark, folder):
    cols = {"x0": [0.0, 1, 1, 1], "x1": [1.0, 2, 3, 4], "y": [0.0, 10, 11, 12]}
    nodes = nodes_of(fit(spark, folder, cols, 2))
    assert nodes[""][:2] == (1, 2.5)
    assert nodes["L"][2] == 5.0 and nodes["R"][2] == 11.5
    # a constant column changes nothing
    cols3 = dict(cols, x2=[7.0] * 4)
    nodes3 = nodes_of(fit(spark, f"{folder}/c", cols3, 2, features=["x0", "x1", "x2"]))
    assert nodes3 == nodes


def test_nothing_separates(spark, folder):
    cols = {"x0": [0.0, 1, 1], "x1": [0.0, 0, 0], "y": [0.0, 3, 6]}
    assert nodes_of(fit(spark, folder, cols, 1)) == {"": (None, None, 3.0, 3)}


def test_local_levels_and_narrowed_medians_agree(spark, folder):
    rng = np.random.default_rng(7)
    n = 3000
    cols = {"x0": rng.integers(0, 40, n).astype(float), "x1": rng.normal(size=n),
            "y": rng.normal(size=n)}
    cols["y"] = cols["y"] + cols["x0"] / 10
    local = nodes_of(fit(spark, f"{folder}/a", cols, 10))
    for name, settings in {"levels": dict(local_rows=0),
                           "narrowed": dict(exact_rows=100, local_rows=0)}.items():
        other = nodes_of(fit(spark, f"{folder}/{name}", cols, 10, **settings))
        assert local.keys() == other.keys()
        for path in local:
            a, b = local[path], other[path]
            assert a[0] == b[0] and a[3] == b[3]
            assert (a[1] is None and b[1] is None) or a[1] == pytest.approx(b[1])
            assert (a[2] is None and b[2] is None) or a[2] == pytest.approx(b[2])


def test_exact_medians_with_forced_narrowing(spark):
    rng = np.random.default_rng(3)
    # one hot group holding most rows, many ties, and a small group
    hot = rng.integers(0, 5000, 40_001).astype(float)
    cold = np.array([1.0, 2.0, 3.0, 10.0])
    pdf = pd.DataFrame({"g": ["hot"] * len(hot) + ["cold"] * len(cold),
                        "_v": np.concatenate([hot, cold])})
    got = {r.g: (r.n, r.median) for r in
           exact_medians(spark.createDataFrame(pdf), ["g"], distinct_limit=50).collect()}
    assert got["cold"] == (4, 2.5)
    assert got["hot"] == (len(hot), float(np.median(hot)))


@pytest.mark.parametrize("job,reference", [
    ("feature_correlations", "FEATURE_CORRELATIONS_SQL"),
    ("feature_medians", "FEATURE_MEDIANS_SQL"), ("best_split", "BEST_SPLIT_SQL")])
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, reference, data):
    root = f"{sf_dir('0.01')}/../{data}"
    assert_same(getattr(rg, job)(spark, root), duck(root, getattr(sql, reference)))


def test_approximate_medians_within_rank_error(spark):
    root = sf_dir("0.01")
    rows = pd.read_parquet(f"{root}/tree_training_rows.parquet")
    for r in rg.feature_medians_approx(spark, root).collect():
        values = np.sort(rows[f"x{r.feature}"].dropna().to_numpy())
        n = len(values)
        assert r.n_values == n
        lo = np.searchsorted(values, r.approx_median, "left") + 1
        hi = np.searchsorted(values, r.approx_median, "right")
        assert lo <= hi and lo - 0.01 * n <= n / 2 <= hi + 0.01 * n


def brute_tree(X, Y, leaf=10):
    out = {}

    def grow(X, Y, path):
        n = len(Y)
        if n <= leaf or Y.min() == Y.max():
            out[path] = (None, None, float(Y[0]) if Y.min() == Y.max() else float(Y.mean()), n)
            return
        best = None
        for i in range(X.shape[1]):
            x = X[:, i]
            if np.isnan(x).any() or x.std() == 0 or Y.std() == 0:
                continue
            m = float(np.median(x))
            if not m < x.max():
                continue
            c = ((x - x.mean()) * (Y - Y.mean())).mean() / (x.std() * Y.std())
            score = round(abs(c), 9)
            if best is None or score > best[0]:
                best = (score, i, m)
        if best is None:
            out[path] = (None, None, float(Y.mean()), n)
            return
        _, i, m = best
        out[path] = (i, m, None, n)
        left = X[:, i] <= m
        grow(X[left], Y[left], path + "L")
        grow(X[~left], Y[~left], path + "R")

    grow(X, Y, "")
    return out


def test_tree_matches_brute_force(spark):
    root = sf_dir("0.001")
    rows = pd.read_parquet(f"{root}/tree_training_rows.parquet")
    X = rows[rg.FEATURES].to_numpy()
    want = brute_tree(X, rows["y"].to_numpy())
    got = nodes_of(rg.tree_fit(spark, root))
    assert got.keys() == want.keys()
    for path, (f, split, pred, n) in got.items():
        wf, wsplit, wpred, wn = want[path]
        assert (f, n) == (wf, wn)
        assert (split is None and wsplit is None) or split == pytest.approx(wsplit)
        assert (pred is None and wpred is None) or pred == pytest.approx(wpred)
    points = pd.read_parquet(f"{root}/tree_query_points.parquet")
    predicted = {r.point_id: r.prediction for r in rg.tree_predict(spark, root).collect()}
    for p in points.itertuples():
        path = ""
        while want[path][0] is not None:
            value = getattr(p, f"x{want[path][0]}")
            path += "L" if (not pd.isna(value) and value <= want[path][1]) else "R"
        assert predicted[p.point_id] == pytest.approx(want[path][2])
    assert len(predicted) == len(points)


def test_estimator_fit_transform_and_depth_limit(spark):
    rows = frame(spark, BASIC)
    model = tr.CorrelationTree(FEATURES, leaf_size=2).fit(rows)
    points = spark.createDataFrame([(1, 2.5, 0.0), (2, 4.6, 0.0)], "point_id long, x0 double, x1 double")
    assert {r.point_id: r.prediction for r in model.transform(points, "point_id").collect()} == \
        {1: 1.5, 2: 10.0}
    assert model.table().count() == 5
    shallow = nodes_of(tr.CorrelationTree(FEATURES, leaf_size=2, max_depth=1).fit(rows).nodes)
    assert shallow == {"": (0, 4.5, None, 8), "L": (None, None, 2.5, 4), "R": (None, None, 10.0, 4)}
    flat = nodes_of(tr.CorrelationTree(FEATURES, leaf_size=2, max_depth=0).fit(rows).nodes)
    assert flat == {"": (None, None, 6.25, 8)}


def test_infinite_values_give_the_same_tree_at_every_node_size(spark, folder):
    rng = np.random.default_rng(8)
    x0, x1 = rng.normal(size=200).round(3), rng.normal(size=200).round(3)
    y = 2 * x0 + x1
    x0[[3, 50]] = np.inf  # made-up rows with values beyond any number
    columns = {"x0": x0, "x1": x1, "y": y}
    trees = [nodes_of(fit(spark, f"{folder}/{n}", columns, 40, local_rows=n)) for n in (0, 100_000)]
    assert trees[0].keys() == trees[1].keys() and len(trees[0]) > 5
    assert trees[0][""][0] == 1
    for path, node in trees[0].items():
        assert node == pytest.approx(trees[1][path])


def test_leaf_sizes_equal_separate_trees(spark):
    root = sf_dir("0.001")
    report = {r.leaf_size: r for r in rg.tree_leaf_size_study(spark, root).collect()}
    rows = spark.read.parquet(f"{root}/tree_training_rows.parquet")
    train = rows.where("row_id % 5 <> 0")
    y = {r.row_id: r.y for r in rows.collect()}
    assert sorted(report) == rg.LEAF_SIZES
    for size in (1, 10, 250):
        model = tr.CorrelationTree(rg.FEATURES, leaf_size=size).fit(train)
        errors = {True: [], False: []}
        for r in model.transform(rows, "row_id").collect():
            errors[r.row_id % 5 == 0].append((r.prediction - y[r.row_id]) ** 2)
        got = report[size]
        assert got.n_leaves == model.nodes.where("feature IS NULL").count()
        assert got.rmse_train == pytest.approx(np.sqrt(np.mean(errors[False])))
        assert got.rmse_holdout == pytest.approx(np.sqrt(np.mean(errors[True])))
    best = min(report.values(), key=lambda r: (r.rmse_holdout, -r.leaf_size))
    assert [r.leaf_size for r in report.values() if r.best] == [best.leaf_size]


def test_walking_and_joining_predict_alike(spark):
    root = sf_dir("0.001")
    nodes = tr.CorrelationTree(rg.FEATURES).fit(spark.read.parquet(f"{root}/tree_training_rows.parquet")).nodes
    points = spark.read.parquet(f"{root}/tree_query_points.parquet")
    sent, joined = ({r.point_id: r.predictions for r in tr.predict_pruned(
        points, nodes, rg.FEATURES, "point_id", [0, 50], sent_nodes=n).collect()} for n in (10 ** 6, 0))
    assert sent == joined and len(sent) == points.count()
