"""Typing and validation of the raw clinical tables.

Each function returns the typed rows and a quarantine holding the rejected
input rows unchanged, so that nothing is lost without a trace.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlearn.functions import nan_to_null, parse_day


class Checked(NamedTuple):
    """Rows that passed validation and the rejected rows, kept as they came."""

    rows: DataFrame
    quarantine: DataFrame


def type_events(raw: DataFrame) -> Checked:
    """Typed clinical events; rows whose ``event_date`` is not a real day go to quarantine.

    Text columns are kept exactly (no trimming, no case change); NaN values
    become NULL; repeated rows stay repeated.
    """
    day = parse_day(F.col("event_date"))
    flagged = raw.withColumn("_day", day)
    rows = flagged.where(F.col("_day").isNotNull()).select(
        "patient_id", "event_id", "event_description",
        F.col("_day").alias("event_date"),
        nan_to_null(F.col("value")).alias("value"),
        "recorded_at",
    )
    quarantine = flagged.where(F.col("_day").isNull()).drop("_day")
    return Checked(rows, quarantine)


def type_outcomes(raw: DataFrame) -> Checked:
    """Typed death records; rows whose ``death_date`` is not a real day go to quarantine."""
    flagged = raw.withColumn("_day", parse_day(F.col("death_date")))
    rows = flagged.where(F.col("_day").isNotNull()).select(
        "patient_id", F.col("_day").alias("death_date"), F.col("label").cast("int"))
    quarantine = flagged.where(F.col("_day").isNull()).drop("_day")
    return Checked(rows, quarantine)


class DictionaryError(ValueError):
    """The code dictionary has a missing or repeated index or code."""


def check_feature_map(raw: DataFrame) -> DataFrame:
    """The code dictionary with ``idx`` as int, refused when any key is missing or repeated."""
    return check_feature_map_counted(raw)[0]


def check_feature_map_counted(raw: DataFrame) -> tuple[DataFrame, int]:
    """:func:`check_feature_map` plus the number of dictionary rows.

    One aggregate over the dictionary counts rows, NULLs and distinct values
    of both columns; the job fails before any feature is encoded with a bad
    dictionary. Codes are kept exactly as written.
    """
    typed = raw.select(F.col("idx").cast("int").alias("idx"), F.col("event_id"))
    stats = typed.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("idx").isNull()).alias("null_idx"),
        F.count_if(F.col("event_id").isNull()).alias("null_code"),
        F.count_distinct("idx").alias("distinct_idx"),
        F.count_distinct("event_id").alias("distinct_code"),
    ).first()
    problems = []
    if stats["null_idx"] or stats["null_code"]:
        problems.append(f"{stats['null_idx']} missing idx, {stats['null_code']} missing event_id")
    non_null_idx = stats["n"] - stats["null_idx"]
    non_null_code = stats["n"] - stats["null_code"]
    if stats["distinct_idx"] != non_null_idx:
        problems.append(f"{non_null_idx - stats['distinct_idx']} repeated idx")
    if stats["distinct_code"] != non_null_code:
        problems.append(f"{non_null_code - stats['distinct_code']} repeated event_id")
    if problems:
        raise DictionaryError("event feature map refused: " + "; ".join(problems))
    return typed, int(stats["n"])
