"""Hard negatives for contrastive training, found exactly with packed R-trees.

Vectors are quantised to whole numbers, so scores (inner products) are exact
and ties are real. Spark sorts the rows by label and first component; every
slab of them is then cut, along the components that vary most, into pages of
near vectors of one label (sort-tile-recursive packing) below bounding boxes.
A box bounds each component's share of an inner product, hence the scores of
all vectors in it.

Anchors are searched in blocks of bounded size against all rows. A search opens
boxes best first. It skips a box outside the wanted scores, or strictly below
the worst of the best rows found so far, which carry over from slab to slab.
"""

from __future__ import annotations

import functools
import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlearn.session import materialise

SCALE = 256             # a component x becomes floor(SCALE * x)
BEST = 5                # positives per anchor, and negatives per positive
LOW, HIGH = 80, 100     # a negative scores from LOW to HIGH percent of its positive
PAGE_ROWS = 256         # vectors in a page
FAN_OUT = 16            # boxes below one box
AXES = 3                # components that a slab is cut along
ANCHOR_BLOCK = 10_000   # anchors searched at once, about; what is broadcast depends on it alone


def quantised(rows: DataFrame, key: str, vector: str, label: str, scale: int = SCALE) -> DataFrame:
    """``id, label, vector`` with whole numbers, without rows that cannot take part.

    Left out are rows with a NULL key, label or vector, and those with a NULL,
    NaN or infinite component.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))


def _matrix(column, dims: int) -> np.ndarray:
    """List column as a matrix; vectors shorter than ``dims`` end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), dims))
    out[np.arange(dims) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class Node(NamedTuple):
    """A box of the tree: a page of vectors, or the boxes below it (``ids`` is None)."""

    low: np.ndarray
    high: np.ndarray
    ids: np.ndarray | None
    below: object  # vectors of a page, or a list of nodes


def _tiles(vectors: np.ndarray, rows: np.ndarray, axes: list[int]):
    """Row numbers of each page: slabs along the first axis, each cut along the next ones."""
    pages = math.ceil(len(rows) / PAGE_ROWS)
    if pages <= 1 or not axes:
        yield from (rows[at:at + PAGE_ROWS] for at in range(0, len(rows), PAGE_ROWS))
        return
    rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")]
    size = PAGE_ROWS * math.ceil(pages / math.ceil(pages ** (1 / len(axes))))
    for at in range(0, len(rows), size):
        yield from _tiles(vectors, rows[at:at + size], axes[1:])


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> list[Node]:
    """The top boxes over some vectors, at most ``FAN_OUT`` of them."""
    axes = np.argsort(-vectors.var(axis=0), kind="stable")[:AXES].tolist()
    nodes = [Node(vectors[page].min(axis=0), vectors[page].max(axis=0), ids[page], vectors[page])
             for page in _tiles(vectors, np.arange(len(ids)), axes)]
    while len(nodes) > FAN_OUT:
        groups = [nodes[i:i + FAN_OUT] for i in range(0, len(nodes), FAN_OUT)]
        nodes = [Node(np.min([n.low for n in g], axis=0), np.max([n.high for n in g], axis=0), None, g)
                 for g in groups]
    return nodes


class Search:
    """The best rows so far for a block of anchors, each with some windows of wanted scores.

    ``least`` and ``most`` are matrices (anchor, window). Of equal scores the
    smaller id comes first. ``same`` says whether rows must share the anchor's
    label or must not; a row with the anchor's own id never counts.
    """

    def __init__(self, ids, labels, vectors, least, most, same: bool, best: int):
        self.ids, self.labels, self.vectors, self.same, self.best = ids, labels, vectors, same, best
        self.least, self.most = least, most
        self.positive, self.negative = np.maximum(vectors, 0), np.minimum(vectors, 0)
        self.scores = np.full((*least.shape, best), -np.inf)
        self.found = np.full((*least.shape, best), -1, np.int64)

    def visit(self, label: int, roots: list[Node]) -> None:
        """Search the rows of one label, the most promising box first."""
        queue, number = [], 0
        todo = [(roots, np.flatnonzero((self.labels == label) == self.same))]
        while todo or queue:
            for nodes, anchors in todo:
                for node in nodes:
                    wanting, reach = self._wanting(node, anchors)
                    if len(wanting):
                        number += 1  # breaks ties, so that nodes are never compared
                        heapq.heappush(queue, (-reach, number, node, wanting))
            todo = []
            if queue:
                _, _, node, anchors = heapq.heappop(queue)
                if node.ids is None:
                    todo = [(node.below, anchors)]
                else:  # the best may have improved since the page was queued
                    self._read(node, self._wanting(node, anchors)[0])

    def _wanting(self, node: Node, anchors: np.ndarray) -> tuple[np.ndarray, float]:
        """The anchors that may find rows in a box, and the best score any of them may find there."""
        top = self.positive[anchors] @ node.high + self.negative[anchors] @ node.low
        bottom = self.positive[anchors] @ node.low + self.negative[anchors] @ node.high
        reach = np.minimum(top[:, None], self.most[anchors])
        wanted = ((reach >= np.maximum(self.least[anchors], self.scores[anchors, :, -1]))
                  & (bottom[:, None] <= self.most[anchors]))
        return anchors[wanted.any(axis=1)], reach[wanted].max(initial=-np.inf)

    def _read(self, page: Node, anchors: np.ndarray) -> None:
        scores = self.vectors[anchors] @ page.below.T
        other = page.ids != self.ids[anchors][:, None]
        for window in range(self.least.shape[1]):
            least = np.maximum(self.least[anchors, window], self.scores[anchors, window, -1])
            row, column = np.nonzero(
                other & (scores >= least[:, None]) & (scores <= self.most[anchors, window][:, None]))
            if len(row):
                self._keep(anchors[row], window, scores[row, column], page.ids[column])

    def _keep(self, anchor: np.ndarray, window: int, score: np.ndarray, id_: np.ndarray) -> None:
        changed = np.unique(anchor)
        anchor = np.concatenate([np.repeat(changed, self.best), anchor])
        score = np.concatenate([self.scores[changed, window].ravel(), score])
        id_ = np.concatenate([self.found[changed, window].ravel(), id_])
        order = np.lexsort((id_, -score, anchor))
        chosen = order[np.searchsorted(anchor[order], changed)[:, None] + np.arange(self.best)]
        self.scores[changed, window], self.found[changed, window] = score[chosen], id_[chosen]


def _best_rows(rows: DataFrame, block: dict, least: np.ndarray, most: np.ndarray, same: bool,
               best: int) -> DataFrame:
    """``anchor, window, place, score, id``: the best of all rows for a block of anchors, place from 1."""
    shared = rows.sparkSession.sparkContext.broadcast({**block, "least": least, "most": most})

    def run(batches):
        search = Search(**shared.value, same=same, best=best)
        for batch in batches:
            ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
            vectors = _matrix(batch.column("vector"), search.vectors.shape[1])
            for label in np.unique(labels):
                search.visit(label, build_tree(ids[labels == label], vectors[labels == label]))
        anchor, window, place = np.nonzero(np.isfinite(search.scores))
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor), pa.array(window), pa.array(search.scores[anchor, window, place].astype(np.int64)),
             pa.array(search.found[anchor, window, place])], ["anchor", "window", "score", "id"])

    found = rows.mapInArrow(run, "anchor long, window long, score long, id long")
    order = Window.partitionBy("anchor", "window").orderBy(F.col("score").desc(), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= best)


def _mine_block(rows: DataFrame, anchors: pa.Table, dims: int, best: int, low: int, high: int) -> DataFrame:
    anchors = anchors.combine_chunks()
    n = anchors.num_rows
    block = {"ids": anchors["id"].to_numpy(), "labels": anchors["label"].to_numpy(),
             "vectors": _matrix(anchors["vector"].combine_chunks(), dims)}
    everything = np.full((n, 1), np.inf)
    positives = _best_rows(rows, block, -everything, everything, True, best).toArrow()
    anchor, window = positives["anchor"].to_numpy(), positives["place"].to_numpy() - 1
    score = positives["score"].to_numpy()
    least, most = np.full((n, best), np.inf), np.full((n, best), -np.inf)  # no positive: nothing is wanted
    least[anchor, window], most[anchor, window] = -(-low * score // 100), high * score // 100
    names = pa.table({"anchor": anchor, "window": window.astype(np.int64), "anchor_id": block["ids"][anchor],
                      "positive_id": positives["id"], "positive_score": score})
    negatives = _best_rows(rows, block, least, most, False, best)
    return negatives.join(F.broadcast(rows.sparkSession.createDataFrame(names)), ["anchor", "window"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def hard_negatives(rows: DataFrame, is_anchor: str, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label", best: int = BEST, low: int = LOW, high: int = HIGH,
                   scale: int = SCALE, block: int = ANCHOR_BLOCK) -> DataFrame:
    """For each anchor and each of its positives, the hardest rows of other labels.

    Anchors are the rows that meet the SQL condition ``is_anchor`` on ``id``
    and ``label``. An anchor's positives are the ``best`` rows of its label
    with the highest scores. Its negatives are the ``best`` rows of other
    labels that score from ``low`` to ``high`` percent of the positive.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.

    Equal scores are ordered by the smaller key. Rows that repeat a key are
    rows of their own, but never partners of each other; a repeated anchor
    gives its rows again. Missing components at the end of a vector count as
    zero. Rows with anything missing or not finite take no part. Scores are
    exact below 2^53.
    """
    slabs = quantised(rows, key, vector, label, scale).withColumn("first", F.get("vector", F.lit(0)))
    slabs = materialise(slabs.repartitionByRange("label", "first", "id").sortWithinPartitions("label", "first"),
                        "vector-slabs")
    anchors = materialise(slabs.where(is_anchor).select(
        "id", "label", "vector", F.monotonically_increasing_id().alias("number")), "anchors")
    size = slabs.agg(F.max(F.size("vector"))).first()[0] or 0
    blocks = math.ceil(anchors.count() / block) or 1
    number = F.pmod(F.xxhash64("number"), F.lit(blocks))
    found = [_mine_block(slabs, anchors.where(number == i).toArrow(), size, best, low, high) for i in range(blocks)]
    if blocks > 1:
        found = [materialise(part, "hard-negatives") for part in found]
    return functools.reduce(DataFrame.unionByName, found)
