"""The keyed outcome table: one row per deceased patient with the earliest
valid death day, kept current by merging reported deaths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlearn.session import job_dir
from cohortlearn.sources.keyed import KeyedTable
from cohortlearn.sources.tables import read_table
from cohortlearn.sources.typed import type_outcomes


def outcome_table(spark: SparkSession, path: str) -> KeyedTable:
    """The outcome table stored at ``path``."""
    return KeyedTable(spark, path, ["patient_id"], {"outcome_date": "min"})


def merge_deaths(table: KeyedTable, raw_deaths: DataFrame, version: int | None = None) -> int:
    """Merge raw death rows; rows whose day is not valid are ignored, labels too."""
    valid = type_outcomes(raw_deaths).rows
    return table.merge(valid.select("patient_id", F.col("death_date").alias("outcome_date")),
                       version)


def outcome_upsert(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Merge every reported death of ``root`` into the outcome table and return it.

    Without ``table_path`` a fresh table below the shared folder is used.
    """
    table = outcome_table(spark, table_path or job_dir(spark, "outcomes"))
    merge_deaths(table, read_table(spark, root, "mortality_events"))
    return table.read().select("patient_id", "outcome_date")
