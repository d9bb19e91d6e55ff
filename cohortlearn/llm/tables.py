"""Small steps that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to so many ids (8 bytes each) are broadcast; longer lists are joined by shuffle.
BROADCAST_IDS = 2_000_000

# A word: a run of anything but space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def select_ids(rows: DataFrame, ids: DataFrame, key: str, keep: bool) -> DataFrame:
    """Rows whose ``key`` is (``keep``) or is not among ``ids``, a stored one-column table.

    Rows with a NULL key count as not among them.
    """
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return rows.join(ids, key, "left_semi" if keep else "left_anti")
