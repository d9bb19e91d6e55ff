"""Gradient-boosted regression trees for wide, sparse feature rows.

Most features of a row are zero, so the split statistics of a tree level are
summed over the stored values only, and what is missing from a node's total is
the share of the zeros. A level then costs time per stored value, where a dense
histogram costs time per row and feature.

Rows are kept in binned blocks, one per partition. For each level, tasks sum
residuals by node, feature and bin; the sums are shuffled by ranges of features,
and each range returns its best split of every node, so that only splits reach
the driver. Residuals are whole multiples of ``1 / SCALE``: their sums do not
depend on the order of the rows, and a second fit gives the same trees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlearn.session import shared_root, ship_package

SCALE = 2.0 ** 24
# Rows whose values give the thresholds of the bins; fewer rows are all used.
THRESHOLD_ROWS = 10_000
# Bins in one range of features.
RANGE_BINS = 16_384
# Trees between two checkpoints of the rows' scores.
CHECKPOINT_EVERY = 10


class Bins(NamedTuple):
    """Thresholds of all features; feature ``f`` owns the bins from ``first[f]`` up to ``first[f + 1]``."""

    thresholds: np.ndarray  # one less per feature than it has bins
    first: np.ndarray
    zero: np.ndarray  # the bin of the value zero, per feature

    def of(self, feature: int, values: np.ndarray) -> np.ndarray:
        """The bins of ``values`` of ``feature``."""
        start, end = self.first[feature] - feature, self.first[feature + 1] - feature - 1
        return self.first[feature] + np.searchsorted(self.thresholds[start:end], values)


class Block(NamedTuple):
    """Rows of one partition: stored values as (bin, row) pairs in order of the bins."""

    bins: np.ndarray
    rows: np.ndarray
    labels: np.ndarray  # -1 or 1
    scores: np.ndarray


class Split(NamedTuple):
    """Rows of ``node`` whose bin of ``feature`` is above ``bin`` go to the second child."""

    node: int
    feature: int
    bin: int


class Tree(NamedTuple):
    """Splits by level, and the value of each node; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    levels: list[list[Split]]
    values: np.ndarray


def thresholds_of(values: Iterable[float], n_rows: int, max_bins: int) -> np.ndarray:
    """Thresholds between the values of one feature, evenly filled when there are too many values.

    ``values`` are the feature's values other than zero in ``n_rows`` rows.
    """
    found, counts = np.unique(np.fromiter(values, "float64"), return_counts=True)
    zeros = n_rows - counts.sum()
    if zeros > 0:
        at = np.searchsorted(found, 0.0)
        found, counts = np.insert(found, at, 0.0), np.insert(counts, at, zeros)
    between = (found[:-1] + found[1:]) / 2
    if len(between) < max_bins:
        return between
    below, stride = np.cumsum(counts), n_rows / max_bins
    target, chosen = stride, []
    for i in range(len(between)):
        if abs(below[i] - target) < abs(below[i + 1] - target):
            chosen.append(between[i])
            target += stride
    return np.array(chosen)


def find_bins(vectors: RDD, n_rows: int, width: int, max_bins: int, seed: int) -> Bins:
    """Bins of every feature from the values of at most about ``THRESHOLD_ROWS`` rows."""
    if n_rows > THRESHOLD_ROWS:
        vectors = vectors.sample(False, THRESHOLD_ROWS / n_rows, seed).cache()
        n_rows = vectors.count()
    most = min(max_bins, n_rows)
    found = (vectors.flatMap(lambda v: [(int(i), float(x)) for i, x in zip(*_stored(v)) if x != 0])
             .groupByKey().mapValues(lambda values: thresholds_of(values, n_rows, most)).collectAsMap())
    vectors.unpersist()
    sizes = np.ones(width, "int64")
    zero = np.zeros(width, "int64")
    for f, thresholds in found.items():
        sizes[f] += len(thresholds)
        zero[f] = np.searchsorted(thresholds, 0.0)
    first = np.concatenate([[0], np.cumsum(sizes)])
    return Bins(np.concatenate([np.array([]), *(found[f] for f in sorted(found))]), first, first[:-1] + zero)


def _stored(vector) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values that a sparse or dense vector stores."""
    values = vector.values
    return (vector.indices if hasattr(vector, "indices") else np.arange(len(values))), values


def to_block(indices: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, bins: Bins) -> Block:
    """Binned rows; values that share a bin with zero are left out."""
    rows = np.repeat(np.arange(len(indices), dtype="int32"), [len(i) for i in indices])
    features = np.concatenate([np.array([], "int64"), *indices]).astype("int64")
    stored = np.concatenate([np.array([], "float64"), *values])
    order = np.argsort(features, kind="stable")
    features, stored, rows = features[order], stored[order], rows[order]
    codes = np.empty(len(features), "int32")
    present, starts = np.unique(features, return_index=True)
    for f, start, end in zip(present, starts, np.append(starts[1:], len(features))):
        codes[start:end] = bins.of(f, stored[start:end])
    other = codes != bins.zero[features]
    codes, rows = codes[other], rows[other]
    order = np.argsort(codes, kind="stable")
    return Block(codes[order], rows[order], labels, np.zeros(len(indices)))


def nodes_of(block: Block, levels: list[list[Split]], bins: Bins) -> np.ndarray:
    """The node that each row has reached after ``levels``."""
    nodes = np.zeros(len(block.labels), "int32")
    for splits in levels:
        before = nodes.copy()
        second = np.zeros(len(nodes), bool)
        moved = np.zeros(2 * max((s.node for s in splits), default=0) + 3, bool)
        zeros_second = moved.copy()
        for s in splits:
            moved[s.node], zeros_second[s.node] = True, bins.zero[s.feature] > s.bin
        split = before < len(moved)
        split[split] = moved[before[split]]
        second[split] = zeros_second[before[split]]
        for s in splits:
            start, middle, end = np.searchsorted(block.bins, [bins.first[s.feature], s.bin + 1,
                                                              bins.first[s.feature + 1]])
            for part, above in ((block.rows[start:middle], False), (block.rows[middle:end], True)):
                second[part[before[part] == s.node]] = above
        nodes[split] = 2 * before[split] + 1 + second[split]
    return nodes


def residuals(block: Block, first_tree: bool) -> np.ndarray:
    """What the next tree learns: the labels at first, then the negative gradient of the logistic loss."""
    wanted = block.labels if first_tree else 4 * block.labels / (1 + np.exp(2 * block.labels * block.scores))
    return np.rint(wanted * SCALE)


def level_sums(block: Block, levels: list[list[Split]], open_nodes: np.ndarray, first_tree: bool, bins: Bins,
               ranges: np.ndarray) -> Iterator[tuple[int, tuple]]:
    """Per range of features: rows and residuals of each open node, in all and by bin."""
    wanted = residuals(block, first_tree)
    place = np.full(max(open_nodes) + 1, -1)
    place[open_nodes] = np.arange(len(open_nodes))
    nodes = nodes_of(block, levels, bins)
    at = np.where(nodes < len(place), place[np.minimum(nodes, len(place) - 1)], -1)
    inside, n = at >= 0, len(open_nodes)
    totals = np.bincount(at[inside], minlength=n), np.bincount(at[inside], wanted[inside], n)
    ends = np.searchsorted(block.bins, bins.first[ranges])
    for k, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
        low, width = bins.first[ranges[k]], bins.first[ranges[k + 1]] - bins.first[ranges[k]]
        rows = block.rows[start:end]
        kept = inside[rows]
        rows = rows[kept]
        cells = at[rows] * width + block.bins[start:end][kept] - low
        counts, sums = np.bincount(cells), np.bincount(cells, wanted[rows])
        filled = np.flatnonzero(counts)
        yield k, (*totals, filled, counts[filled], sums[filled])


def best_splits(parts: Iterable[tuple[int, tuple]], open_nodes: np.ndarray, bins: Bins,
                ranges: np.ndarray) -> Iterator[tuple]:
    """The best split of each node within one range of features, from the sums of all blocks.

    Yields ``node, gain, feature, bin`` and the rows and residuals of both children.
    """
    n, total, by_bin = len(open_nodes), None, None
    for k, (rows, wanted, cells, counts, sums) in parts:
        if total is None:
            first = bins.first[ranges[k]:ranges[k + 1] + 1]
            zero, starts = bins.zero[ranges[k]:ranges[k + 1]] - first[0], first[:-1] - first[0]
            total, by_bin = np.zeros((2, n), "int64"), np.zeros((2, n * (first[-1] - first[0])), "int64")
        total += np.stack([rows, wanted]).astype("int64")
        by_bin[0, cells] += counts
        by_bin[1, cells] += sums.astype("int64")
    if total is None:
        return
    by_bin = by_bin.reshape(2, n, -1)
    by_bin[:, :, zero] += total[:, :, None] - np.add.reduceat(by_bin, starts, axis=2)
    # Every feature's bins add up to the node's total, which the features before it have added as well.
    left = np.cumsum(by_bin, axis=2) - total[:, :, None] * np.repeat(np.arange(len(starts)), np.diff(first))
    right = total[:, :, None] - left
    possible = (left[0] > 0) & (right[0] > 0)
    parent = (total[1] / SCALE) ** 2 / np.maximum(total[0], 1)
    gains = np.where(possible, (left[1] / SCALE) ** 2 / np.maximum(left[0], 1)
                     + (right[1] / SCALE) ** 2 / np.maximum(right[0], 1) - parent[:, None], -1.0)
    for i, b in enumerate(gains.argmax(axis=1)):
        if gains[i, b] > 1e-9 * max(1.0, parent[i]):
            feature = ranges[k] + np.searchsorted(starts, b, "right") - 1
            yield (int(open_nodes[i]), float(gains[i, b]), int(feature), int(b + first[0]),
                   left[:, i, b].tolist(), right[:, i, b].tolist())


def grow_levels(best_of: Callable, max_depth: int) -> Tree:
    """A tree grown a level at a time; ``best_of(levels, open_nodes)`` finds what :func:`best_splits` yields."""
    levels, values, open_nodes = [], np.zeros(2 ** (max_depth + 1) - 1), np.array([0])
    for _ in range(max_depth):
        best: dict[int, tuple] = {}
        for found in sorted(best_of(levels, open_nodes), key=lambda s: (-s[1], s[2], s[3])):
            best.setdefault(found[0], found)
        if not best:
            break
        levels = [*levels, [Split(node, feature, b) for node, _, feature, b, _, _ in best.values()]]
        for node, *_, left, right in best.values():
            for child, (rows, wanted) in ((2 * node + 1, left), (2 * node + 2, right)):
                values[child] = wanted / SCALE / rows
        open_nodes = np.array(sorted(c for node in best for c in (2 * node + 1, 2 * node + 2)))
    return Tree(levels, values)


def grow(blocks: RDD, first_tree: bool, max_depth: int, bins: Bins, ranges: np.ndarray) -> Tree:
    """One regression tree on the residuals of ``blocks``: a job for each level, or one in all for a single block."""
    shared = blocks.context.broadcast((bins, ranges))

    def of_one_block(block):
        def best_of(levels, nodes):
            for part in level_sums(block, levels, nodes, first_tree, *shared.value):
                yield from best_splits([part], nodes, *shared.value)
        return grow_levels(best_of, max_depth)

    def of_all_blocks(levels, nodes):
        return (blocks.flatMap(lambda block: level_sums(block, levels, nodes, first_tree, *shared.value))
                .partitionBy(len(ranges) - 1, int)
                .mapPartitions(lambda parts: best_splits(parts, nodes, *shared.value)).collect())

    if blocks.getNumPartitions() == 1:
        tree = blocks.map(of_one_block).collect()[0]
    else:
        tree = grow_levels(of_all_blocks, max_depth)
    if not tree.levels:
        wanted, rows = blocks.map(lambda b: (residuals(b, first_tree).sum(), len(b.labels))) \
            .reduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))
        tree.values[0] = wanted / SCALE / rows
    shared.unpersist()
    return tree


def advance(block: Block, tree: Tree, weight: float, bins: Bins) -> Block:
    """``block`` with the values of ``tree`` added to its scores."""
    return block._replace(scores=block.scores + weight * tree.values[nodes_of(block, tree.levels, bins)])


class BoostedTrees:
    """Fitted trees; a row is of class 1 when the weighted sum of their values is above 0."""

    def __init__(self, trees: list[Tree], weights: list[float], bins: Bins):
        self.trees, self.weights, self.bins = trees, weights, bins

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their ``prediction``."""
        ship_package(rows.sparkSession)
        model = rows.sparkSession.sparkContext.broadcast((self.trees, self.weights, self.bins))

        @F.pandas_udf("double")
        def predicted(vectors: pd.DataFrame) -> pd.Series:
            trees, weights, bins = model.value
            indices = [np.arange(len(v)) if i is None else i for i, v in zip(vectors["indices"], vectors["values"])]
            block = to_block(indices, list(vectors["values"]), np.ones(len(vectors)), bins)
            for tree, weight in zip(trees, weights):
                block = advance(block, tree, weight, bins)
            return pd.Series((block.scores > 0).astype("float64"))

        return rows.withColumn("prediction", predicted(F.unwrap_udt("features")))


class GradientBoosting(NamedTuple):
    """Boosted regression trees on the logistic loss; every tree after the first counts ``rate`` times."""

    n_trees: int = 50
    rate: float = 0.17
    max_depth: int = 6
    max_bins: int = 32
    seed: int = 1

    def fit(self, train: DataFrame) -> BoostedTrees:
        """Trees on the ``label`` (0 or 1) and ``features`` of ``train``, which is read a few times."""
        ship_package(train.sparkSession)
        shared_root(train.sparkSession)
        rows = train.select("label", "features").rdd
        width = rows.first().features.size
        bins = find_bins(rows.map(lambda r: r.features), train.count(), width, self.max_bins, self.seed)
        ranges = np.unique(np.append(np.searchsorted(bins.first, np.arange(0, bins.first[-1], RANGE_BINS)), width))
        shared = train.sparkSession.sparkContext.broadcast(bins)

        def binned(part):
            part = [(row.label, *_stored(row.features)) for row in part]
            if part:
                labels, indices, values = zip(*part)
                yield to_block(indices, values, 2 * np.array(labels) - 1, shared.value)

        blocks, before = rows.mapPartitions(binned).persist(StorageLevel.MEMORY_AND_DISK), None
        trees, weights = [], [1.0] + [self.rate] * (self.n_trees - 1)
        try:
            for weight in weights:
                tree = grow(blocks, not trees, self.max_depth, bins, ranges)
                trees.append(tree)
                if before:
                    before.unpersist()
                before, blocks = blocks, blocks.map(
                    lambda block, tree=tree, weight=weight: advance(block, tree, weight, shared.value)) \
                    .persist(StorageLevel.MEMORY_AND_DISK)
                if len(trees) % CHECKPOINT_EVERY == 0:
                    blocks.checkpoint()
        finally:
            for held in (before, blocks):
                if held:
                    held.unpersist()
        return BoostedTrees(trees, weights, bins)
