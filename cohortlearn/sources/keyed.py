"""Keyed tables on plain Parquet with idempotent, order-free merges.

A keyed table is a folder of versions ``v=<number>``; each version is a
complete Parquet snapshot with one row per key, and a version counts once
Spark's ``_SUCCESS`` marker is in it. A merge reads the newest complete
version below the one it writes, combines it with the batch by a grouped
aggregate of commutative, idempotent functions (``min``, ``max``) per key,
and writes the new version. Merging the same batch twice, or a batch split
into parts in any order, therefore gives the same rows, and a merge that
is interrupted leaves the previous version readable.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMBINE = {"min": F.min, "max": F.max}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


class KeyedTable:
    """Versioned table with one row per ``keys``; other columns combine by ``rules``."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str],
                 rules: Mapping[str, str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.rules = dict(rules)

    def versions(self) -> list[int]:
        """Complete versions, oldest first."""
        fs, hpath = _fs(self.spark, self.path)
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(
                    self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                        status.getPath(), "_SUCCESS")):
                found.append(int(name[2:]))
        return sorted(found)

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def read(self, below: int | None = None) -> DataFrame | None:
        """The newest complete version (below ``below`` when given), or None."""
        versions = [v for v in self.versions() if below is None or v < below]
        if not versions:
            return None
        return self.spark.read.parquet(self._version_path(versions[-1]))

    def merge(self, batch: DataFrame, version: int | None = None) -> int:
        """Merge ``batch`` (keys and rule columns) into a new version and return it.

        With ``version`` (a stream's batch id, say) the merge is repeatable:
        running it again reads the same base version and rewrites the same
        snapshot.
        """
        if version is None:
            existing = self.versions()
            version = existing[-1] + 1 if existing else 0
        cols = [*self.keys, *self.rules]
        rows = batch.select(*cols)
        base = self.read(below=version)
        if base is not None:
            rows = base.select(*cols).unionByName(rows)
        merged = rows.groupBy(*self.keys).agg(
            *[_COMBINE[rule](c).alias(c) for c, rule in self.rules.items()])
        merged.write.mode("overwrite").parquet(self._version_path(version))
        return version
