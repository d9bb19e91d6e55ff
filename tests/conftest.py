"""Shared fixtures: one local Spark session, the test-data folders, table
writers for small hand-built inputs and a DuckDB runner for reference SQL."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from cohortlearn.session import DEFAULT_CONF, ship_package
from cohortlearn.sources.tables import RAW_SCHEMAS, table_path

DATA_DIR = os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(DATA_DIR, f"sf{scale}")


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="cohortlearn-tests-")
    builder = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.checkpoint.dir", os.path.join(shared, "checkpoints")))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    ship_package(session)
    yield session
    session.stop()


@pytest.fixture
def folder():
    """A fresh folder for one test's tables and outputs."""
    return tempfile.mkdtemp(prefix="cohortlearn-case-")


def write_tables(spark: SparkSession, root: str, tables: dict[str, list[tuple]]) -> str:
    """Write hand-built rows as ``<root>/<name>.parquet`` with the raw schemas."""
    for name, rows in tables.items():
        (spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1)
         .write.mode("overwrite").parquet(table_path(root, name)))
    return root


TABLES = ["patient_events", "mortality_events", "event_feature_map", "validation_lines",
          "holdout_predictions", "tree_training_rows", "tree_query_points",
          "agent_observations", "policy_requests"]


def duck(root: str, sql: str):
    """Run reference SQL over the tables of ``root`` registered as views."""
    con = duckdb.connect()
    for name in TABLES:
        path = table_path(root, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None:
        return None
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        value = value.item()
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "isoformat"):
        import pandas as pd
        return pd.Timestamp(value).isoformat()
    return value


def as_rows(pdf) -> list[tuple]:
    """Rows of a pandas frame, normalised (NaN to None, floats to 6 places) and sorted."""
    out = [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False)]
    return sorted(out, key=lambda t: tuple((v is None, str(type(v)), v if v is not None else 0)
                                           for v in t))


def assert_same(result, expected) -> None:
    """A Spark result equals a DuckDB result: same columns, same multiset of rows."""
    got = result.toPandas()
    assert list(got.columns) == list(expected.columns)
    assert as_rows(got) == as_rows(expected)
