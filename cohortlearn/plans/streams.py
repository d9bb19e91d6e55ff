"""Streaming jobs over a folder of tables: each reads its tables as streams,
processes everything that has arrived, and returns the resulting table.

Every run writes below a fresh folder of the shared root; to resume a
stopped stream, call the functions of :mod:`cohortlearn.streaming.jobs` with
the same output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlearn.session import job_dir
from cohortlearn.sources.tables import table_path
from cohortlearn.streaming import jobs, steps


def event_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Distinct typed events of the clinical feed, ingested as a stream."""
    return jobs.ingest_events(spark, table_path(root, "patient_events"),
                              job_dir(spark, "event-ingest"))


def index_date_stream(spark: SparkSession, root: str) -> DataFrame:
    """Index dates kept current from the event and death streams."""
    return jobs.maintain_index_dates(spark, table_path(root, "patient_events"),
                                     table_path(root, "mortality_events"),
                                     job_dir(spark, "index-dates"))


def rl_model_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-agent transition and reward models kept current from the observation stream."""
    return jobs.maintain_agent_models(spark, table_path(root, "agent_observations"),
                                      job_dir(spark, "agent-models"))


def rl_q_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-agent Q-tables kept current from the observation stream."""
    return jobs.maintain_q_tables(spark, table_path(root, "agent_observations"),
                                  job_dir(spark, "q-tables"))


def rl_q_stream_steps(spark: SparkSession, root: str) -> DataFrame:
    """The value and the greedy next action after every step, kept current from the observation stream."""
    return steps.maintain_steps(spark, table_path(root, "agent_observations"), job_dir(spark, "q-steps"))
