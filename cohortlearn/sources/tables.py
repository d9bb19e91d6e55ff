"""Explicit schemas of the raw tables and a reader that enforces them.

Raw tables keep their text dates; typing and validation happen in
:mod:`cohortlearn.sources.typed`, so that bad rows can be quarantined rather
than silently turned into NULLs by the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, T.StructType] = {
    "patient_events": T.StructType([
        T.StructField("patient_id", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_description", T.StringType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]),
    "mortality_events": T.StructType([
        T.StructField("patient_id", T.LongType()),
        T.StructField("death_date", T.StringType()),
        T.StructField("label", T.IntegerType()),
    ]),
    "event_feature_map": T.StructType([
        T.StructField("idx", T.IntegerType()),
        T.StructField("event_id", T.StringType()),
    ]),
    # CSV exports as tables: one record per row, the first by number being the header.
    **{name: T.StructType([
        T.StructField("record_no", T.LongType()),
        T.StructField("record", T.StringType()),
    ]) for name in ("events_csv", "mortality_csv", "feature_map_csv")},
    "validation_lines": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "holdout_predictions": T.StructType([
        T.StructField("model", T.StringType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]),
    "tree_training_rows": T.StructType(
        [T.StructField("row_id", T.LongType())]
        + [T.StructField(f"x{i}", T.DoubleType()) for i in range(6)]
        + [T.StructField("y", T.DoubleType())]),
    "tree_query_points": T.StructType(
        [T.StructField("point_id", T.LongType())]
        + [T.StructField(f"x{i}", T.DoubleType()) for i in range(6)]),
    "agent_observations": T.StructType([
        T.StructField("agent_id", T.LongType()),
        T.StructField("episode_id", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("state", T.IntegerType()),
        T.StructField("reward", T.DoubleType()),
        T.StructField("action", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
    "policy_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("agent_id", T.LongType()),
        T.StructField("state", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its explicit schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))
