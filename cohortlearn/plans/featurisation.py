"""Mortality featurisation jobs over a folder holding the raw clinical tables.

``root`` is a folder with ``patient_events``, ``mortality_events`` and
``event_feature_map`` stored as ``<name>.parquet``. Every job reads the raw
tables with explicit schemas and types them with the same validation, so a
day that is not a real date is treated alike everywhere.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortlearn.operators import features as fx
from cohortlearn.session import materialise, write_checked
from cohortlearn.sources.tables import read_table
from cohortlearn.sources.typed import check_feature_map_counted, type_events, type_outcomes


class Cohort:
    """The featurisation chain of one folder of raw tables, built lazily."""

    def __init__(self, spark: SparkSession, root: str,
                 observation_days: int = fx.OBSERVATION_DAYS,
                 horizon_days: int = fx.HORIZON_DAYS,
                 width: int = fx.FEATURE_WIDTH, known_maxima: DataFrame | None = None):
        """``known_maxima`` scales features by the maxima of other patients, those a model was trained on."""
        self.spark = spark
        self.root = root
        self.observation_days = observation_days
        self.horizon_days = horizon_days
        self.width = width
        self.known_maxima = known_maxima

    @classmethod
    def from_frames(cls, spark: SparkSession, raw_events: DataFrame, raw_outcomes: DataFrame,
                    raw_feature_map: DataFrame, **settings) -> "Cohort":
        """The chain over raw tables given as DataFrames (CSV files, say)."""
        cohort = cls(spark, "", **settings)
        cohort.raw_events = raw_events
        cohort.raw_outcomes = raw_outcomes
        cohort.checked_map = check_feature_map_counted(raw_feature_map)
        return cohort

    @cached_property
    def raw_events(self) -> DataFrame:
        return read_table(self.spark, self.root, "patient_events")

    @cached_property
    def raw_outcomes(self) -> DataFrame:
        return read_table(self.spark, self.root, "mortality_events")

    @cached_property
    def typed_events(self):
        return type_events(self.raw_events)

    @cached_property
    def typed_outcomes(self):
        return type_outcomes(self.raw_outcomes)

    @property
    def events(self) -> DataFrame:
        return self.typed_events.rows

    @cached_property
    def outcomes(self) -> DataFrame:
        return fx.outcome_dates(self.typed_outcomes.rows)

    @cached_property
    def checked_map(self):
        return check_feature_map_counted(read_table(self.spark, self.root, "event_feature_map"))

    @property
    def feature_map(self) -> DataFrame:
        return self.checked_map[0]

    @property
    def dictionary_rows(self) -> int:
        return self.checked_map[1]

    @cached_property
    def index_dates(self) -> DataFrame:
        return fx.index_dates(self.events, self.outcomes, self.horizon_days)

    @cached_property
    def observed(self) -> DataFrame:
        """Events inside each patient's window."""
        return fx.observed_events(self.events, self.index_dates, self.observation_days)

    @cached_property
    def encoded(self) -> DataFrame:
        return fx.encoded_features(self.observed, self.feature_map, self.dictionary_rows)

    @cached_property
    def encoded_once(self) -> DataFrame:
        """The encoded features, stored for the steps that read them again."""
        self.encoded = materialise(self.encoded, "encoded-features")
        return self.encoded

    @cached_property
    def maxima(self) -> DataFrame:
        return fx.feature_maxima(self.encoded)

    @cached_property
    def scaled(self) -> DataFrame:
        """Encoded values divided by their feature's maximum.

        The encoded features are written once to the shared folder first:
        the maxima and the division both read them, and without the cut the
        event scan, window filter and aggregate would run once for each.
        Scaled by known maxima, values may exceed 1, and features without a
        maximum other than 0 are left out.
        """
        if self.known_maxima is not None:
            usable = self.known_maxima.where("max_value <> 0")
            return fx.scale_features(self.encoded, usable, self.dictionary_rows)
        return fx.scale_features(self.encoded_once, self.maxima, self.dictionary_rows)

    @cached_property
    def labels(self) -> DataFrame:
        return fx.patient_labels(self.raw_events, self.outcomes)

    @cached_property
    def rows(self) -> DataFrame:
        return fx.feature_rows(self.scaled, self.labels)

    @cached_property
    def design(self) -> DataFrame:
        return fx.design_matrix(self.rows, self.width)


def typed_events(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed events with valid days, written to ``rows`` below ``out_dir``; the others go to ``quarantine``."""
    return write_checked(Cohort(spark, root).typed_events, "typed-events", out_dir)


def typed_outcomes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed death records with valid days, written like :func:`typed_events`."""
    return write_checked(Cohort(spark, root).typed_outcomes, "typed-outcomes", out_dir)


def checked_feature_map(spark: SparkSession, root: str) -> DataFrame:
    """The code dictionary, refused when an index or code is missing or repeated."""
    return Cohort(spark, root).feature_map


def index_dates(spark: SparkSession, root: str) -> DataFrame:
    return Cohort(spark, root).index_dates


def last_event_dates(spark: SparkSession, root: str) -> DataFrame:
    c = Cohort(spark, root)
    return fx.last_event_dates(c.events, c.outcomes)


def observed_events(spark: SparkSession, root: str) -> DataFrame:
    return Cohort(spark, root).observed


def event_families(spark: SparkSession, root: str) -> DataFrame:
    return fx.event_families(Cohort(spark, root).raw_events)


def outcome_cohort_events(spark: SparkSession, root: str) -> DataFrame:
    c = Cohort(spark, root)
    return fx.outcome_cohort(c.events, c.outcomes)


def censored_cohort_events(spark: SparkSession, root: str) -> DataFrame:
    c = Cohort(spark, root)
    return fx.censored_cohort(c.events, c.outcomes)


def censored_patient_ids(spark: SparkSession, root: str) -> DataFrame:
    c = Cohort(spark, root)
    return fx.censored_ids(c.raw_events, c.outcomes)


def event_sums(spark: SparkSession, root: str) -> DataFrame:
    return fx.event_sums(Cohort(spark, root).observed)


def event_counts(spark: SparkSession, root: str) -> DataFrame:
    return fx.event_counts(Cohort(spark, root).observed)


def encoded_features(spark: SparkSession, root: str) -> DataFrame:
    return Cohort(spark, root).encoded


def feature_maxima(spark: SparkSession, root: str) -> DataFrame:
    return Cohort(spark, root).maxima


def patient_features(spark: SparkSession, root: str) -> DataFrame:
    """Scaled long features: the summed or counted, encoded features of each
    patient's observation window divided by each feature's maximum."""
    return Cohort(spark, root).scaled


def patient_labels(spark: SparkSession, root: str) -> DataFrame:
    return Cohort(spark, root).labels


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    return Cohort(spark, root).rows


def training_design_matrix(spark: SparkSession, root: str) -> DataFrame:
    return Cohort(spark, root).design


def event_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw event rows counted by the first reason they do not become a feature."""
    c = Cohort(spark, root)
    return fx.event_loss_reasons(c.raw_events, c.index_dates, c.feature_map,
                                 c.dictionary_rows, c.observation_days)
