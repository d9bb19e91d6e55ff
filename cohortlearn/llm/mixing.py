"""Mixing of sources to target weights, by words.

Each source gets a budget of words. A budget above the source's size is filled
by complete passes first. The rest is drawn by weighted sampling without
replacement (Efraimidis and Spirakis): every document gets an exponential key
divided by its quality weight, and the documents with the smallest keys are
taken while their running total fits. Keys are hashes of the document's key,
so every run draws the same documents.

The running total is cut in two steps: word counts per source and key range
find the range in which a budget ends, and only that range is sorted.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlearn.llm.tables import WORD
from cohortlearn.session import materialise

SOURCE_WEIGHTS = (1, 2, 3)
MAX_PASSES = 3
# A key range holds about this many documents of the whole table.
RANGE_ROWS = 5_000


class Source(NamedTuple):
    name: str | None
    size: int
    target: float


def share_targets(sizes: dict[str | None, int], weights=SOURCE_WEIGHTS, max_passes: int = MAX_PASSES) -> list[Source]:
    """Split the total size over the sources by weight.

    Sources in code-point order (NULL last) take the weights in turn. No
    target exceeds ``max_passes`` times its source; the excess is shared by
    weight among the others until none is above.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets = {name: 0.0 for name in names}
    free, left = [n for n in names if sizes[n]], float(sum(sizes.values()))
    while free:
        unit = left / sum(weight[n] for n in free)
        above = [n for n in free if weight[n] * unit > max_passes * sizes[n]]
        for n in above or free:
            targets[n] = float(max_passes * sizes[n]) if above else weight[n] * unit
            left -= targets[n]
        free = [n for n in free if n not in above] if above else []
    return [Source(n, sizes[n], targets[n]) for n in names]


def sampling_key(key: str, weight: Column, seed: int) -> Column:
    """Exponential variate of rate ``weight``, a function of the row's key."""
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) + 0.5) / float(1 << 53)
    return -F.log(unit) / weight


def letter_share(text: str) -> Column:
    """A quality weight from 0.05 to 1: the share of a text that is letters or white space."""
    kept = F.length(F.regexp_replace(text, r"[^\p{L}\s]+", ""))
    return F.greatest(F.try_divide(kept, F.length(text)), F.lit(0.05))


def _drawn(docs: DataFrame, key: str, text: str, source: str, weight: Column | None, seed: int) -> DataFrame:
    """``docs`` as one column ``row``, beside the ``id, source, size, draw`` that decide on it."""
    quality = F.lit(1.0) if weight is None else F.coalesce(weight.cast("double"), F.lit(1.0))
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")
    return docs.select(F.struct("*").alias("row"), F.col(key).alias("id"),
                       F.col(source).cast("string").alias("source"), words.alias("size"),
                       sampling_key(key, quality, seed).alias("draw"))


def _by_source(rows: DataFrame, table: list[tuple], schema: str) -> DataFrame:
    """``rows`` with the columns of a table that has one row per source (NULL is a source)."""
    small = rows.sparkSession.createDataFrame(table, "_source string, " + schema)
    return rows.join(F.broadcast(small), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def _times(drawn: DataFrame, weights, max_passes: int) -> DataFrame:
    """``drawn`` with ``source_size, target, times``, decided row by row from a few numbers per source."""
    rows = materialise(drawn.select("id", "source", "size", "draw"), "document-sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    plan = share_targets({r["source"]: r["size"] for r in totals}, weights, max_passes)
    passes = {s.name: int(s.target // s.size) if s.size else 0 for s in plan}
    rest = {s.name: s.target - passes[s.name] * s.size for s in plan}
    ranges = max(1, sum(r["n"] for r in totals) // RANGE_ROWS)
    in_range = F.floor((1 - F.exp(-F.col("draw"))) * ranges)

    # The key range in which each source's budget ends, and the words before it.
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    sums = (_by_source(rows, list(rest.items()), "rest double").withColumn("range", in_range)
            .groupBy("source", "rest", "range").agg(F.sum("size").alias("words"))
            .withColumn("before", upto - F.col("words")).where("before < rest"))
    last = {r["source"]: (r["last"]["range"], r["last"]["before"]) for r in
            sums.groupBy("source").agg(F.max(F.struct("range", "before")).alias("last")).collect()}

    # The last document drawn from that range: the one whose middle word still fits.
    running = F.sum("size").over(Window.partitionBy("source").orderBy("draw", "id", "size")
                                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    edge = (_by_source(rows, [(n, *at, rest[n]) for n, at in last.items()],
                       "last_range long, before long, rest double")
            .where(in_range == F.col("last_range")).withColumn("running", running)
            .where(F.col("before") + F.col("running") - F.col("size") / 2 <= F.col("rest")))
    cut = {r["source"]: r["cut"]["draw"] for r in
           edge.groupBy("source").agg(F.max(F.struct("draw", "id")).alias("cut")).collect()}

    table = [(s.name, s.size, s.target, passes[s.name], last.get(s.name, (-1, 0))[0], cut.get(s.name))
             for s in plan]
    decided = _by_source(drawn, table, "source_size long, target double, passes int, last_range long, cut double")
    taken = (in_range < F.col("last_range")) | ((in_range == F.col("last_range")) & (F.col("draw") <= F.col("cut")))
    return decided.withColumn("times", F.col("passes") + F.coalesce(
        taken & (F.col("size") > 0), F.lit(False)).cast("int"))


def mixed_counts(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                 weight: Column | None = None, seed: int = 7, weights=SOURCE_WEIGHTS,
                 max_passes: int = MAX_PASSES) -> DataFrame:
    """How often the mix takes each document.

    Returns ``key, size, source_size, target, times``: the text's words (NULL:
    0), the words and budget of its source, and the number of times the
    document is taken. ``weight`` is a positive quality weight of each row; NULL
    or none counts as 1. Sources must be few enough to list: one row each
    reaches the driver. Documents without words are taken only by complete
    passes. Rows that share a key are taken or left together.
    """
    drawn = _drawn(docs, key, text, source, weight, seed)
    return _times(drawn, weights, max_passes).select(
        F.col("id").alias(key), "size", "source_size", "target", "times")


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                    weight: Column | None = None, seed: int = 7, weights=SOURCE_WEIGHTS,
                    max_passes: int = MAX_PASSES) -> DataFrame:
    """The mix itself: every document as many times as it is taken, with all its columns."""
    drawn = _drawn(docs, key, text, source, weight, seed)
    taken = _times(drawn, weights, max_passes).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")
