"""Joins of many rows to a table with one row per key, safe for hot keys.

A key that holds a large share of the rows would send them all to one task of
a shuffled join. How many such keys there can be is known: at most
``HEAVY_KEYS`` keys can each hold more than ``1 / HEAVY_KEYS`` of all rows.
Those rows of the table are therefore small whatever the data size, and are
broadcast; the remaining keys are joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlearn.session import materialise

HEAVY_KEYS = 20_000


def join_counted(rows: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """:func:`join_by_key` for a ``table`` without row counts, which are taken and stored with it first."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    stored = materialise(table.join(counts, key), "counted-keys")
    total = stored.agg(F.sum("_rows")).first()[0] or 0
    return join_by_key(rows, stored, key, "_rows", total, how)


def join_by_key(rows: DataFrame, table: DataFrame, key: str, count: str, total: int,
                how: str = "inner") -> DataFrame:
    """``rows`` joined to ``table`` on ``key``, with hot keys joined by broadcast.

    ``table`` has one row per key, and its column ``count`` says how many of
    the ``total`` rows the key has; the column is dropped from the result.
    ``how`` is ``inner`` or ``left``. A NULL key matches nothing. Both inputs
    are read twice, so pass stored tables.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"join_by_key does not support {how!r}")
    is_heavy = F.col(count) * HEAVY_KEYS > total
    heavy = F.broadcast(table.where(is_heavy).drop(count))
    light = table.where(~is_heavy).drop(count)
    rest = rows.join(heavy.select(key), key, "left_anti")
    return rows.join(heavy, key, "inner").unionByName(rest.join(light, key, how))
