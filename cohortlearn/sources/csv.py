"""CSV files of the featurisation job: events, deaths and the code dictionary.

Files have a header row. Their fields are read as text and typed by the rules
of :mod:`cohortlearn.sources.csv_records`, which hold for exports kept as
tables too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlearn.sources import csv_records


def _fields(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """The named columns of a CSV file as text, whatever their order, and whether each record is ``complete``.

    Quotation marks inside quoted fields are doubled, and quoted fields may
    span lines.
    """
    reader = spark.read.options(header=True, escape='"', multiLine=True, maxCharsPerColumn=-1)
    names = reader.csv(path).columns
    absent = [c for c in columns if c not in names]
    if absent:
        raise ValueError(f"{path} has no column {', '.join(absent)}")
    layout = ", ".join([*(f"c{i} string" for i in range(len(names))), "misfit string"])
    rows = reader.schema(layout).option("columnNameOfCorruptRecord", "misfit").csv(path)
    return rows.select(F.col("misfit").isNull().alias("complete"),
                       *(F.col(f"c{names.index(c)}").alias(c) for c in columns))


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """``events.csv`` as the raw event table (text day, numeric value)."""
    return csv_records.type_events(_fields(spark, path, *csv_records.EVENT_FIELDS))


def read_deaths_csv(spark: SparkSession, path: str) -> DataFrame:
    """``mortality_events.csv`` as the raw death table (text day)."""
    return csv_records.type_deaths(_fields(spark, path, *csv_records.DEATH_FIELDS))


def read_feature_map_csv(spark: SparkSession, path: str) -> DataFrame:
    """``event_feature_map.csv`` as the raw dictionary table."""
    return csv_records.type_feature_map(_fields(spark, path, *csv_records.DICTIONARY_FIELDS))
