"""Featurisation of dated, coded events over per-patient observation windows.

The chain is: typed events and outcomes -> index dates -> events inside the
observation window -> per-code sums (diagnoses, medications) or counts (labs)
-> dictionary encoding -> division by each feature's maximum -> one sorted,
labelled sparse row per patient.

Every step is a built-in DataFrame expression. Aggregates run with map-side
partial aggregation, so a patient holding a large share of all events is
combined before the shuffle. The code dictionary and the per-feature maxima
are bounded by the feature width and are broadcast; everything keyed by
patient is joined by shuffle (or broadcast when Catalyst measures it small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlearn.functions import sparse_vector, fixed6
from cohortlearn.operators.skew import join_counted

# Defaults of the mortality featurisation: days of history before the index
# date, days between the index date and the death, width of the feature space.
OBSERVATION_DAYS = 2000
HORIZON_DAYS = 30
FEATURE_WIDTH = 3190

# Case-sensitive substrings that put an event code in a family: codes holding
# either of the first are summed, codes holding the last (and neither of the
# first) are counted.
SUM_MARKERS = ("DIAG", "DRUG")
COUNT_MARKERS = ("LAB",)

# Dictionaries up to this many rows are broadcast to every executor.
DICTIONARY_BROADCAST_ROWS = 1_000_000


def event_family(code: Column) -> Column:
    """'sum', 'count' or NULL for an event code, by case-sensitive substring."""
    is_sum = None
    for marker in SUM_MARKERS:
        test = code.contains(marker)
        is_sum = test if is_sum is None else (is_sum | test)
    is_count = None
    for marker in COUNT_MARKERS:
        test = code.contains(marker)
        is_count = test if is_count is None else (is_count | test)
    return F.when(is_sum, F.lit("sum")).when(is_count, F.lit("count"))


def event_families(raw_events: DataFrame) -> DataFrame:
    """Every distinct code text with its family and its number of rows."""
    return (raw_events.groupBy("event_id").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("event_id", event_family(F.col("event_id")).alias("family"), "n_rows"))


def outcome_dates(outcomes: DataFrame) -> DataFrame:
    """Earliest valid death day per patient, from typed outcomes."""
    return outcomes.groupBy("patient_id").agg(F.min("death_date").alias("outcome_date"))


def last_event_dates(events: DataFrame, outcomes_by_patient: DataFrame) -> DataFrame:
    """Latest event day of each patient without an outcome, over all typed events.

    The maximum is taken before any code or value filter, and aggregated before
    the anti join so that only one row per patient crosses the shuffle.
    """
    latest = events.groupBy("patient_id").agg(F.max("event_date").alias("last_event_date"))
    return latest.join(outcomes_by_patient.select("patient_id"), "patient_id", "left_anti")


def index_dates(events: DataFrame, outcomes_by_patient: DataFrame,
                horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Index date per patient: outcome minus the horizon, else the last event day.

    Outcome patients without events keep their index date. The two sets are
    disjoint, so a union replaces a full outer join.
    """
    deceased = outcomes_by_patient.select(
        "patient_id", F.date_sub("outcome_date", horizon_days).alias("index_date"))
    censored = last_event_dates(events, outcomes_by_patient).select(
        "patient_id", F.col("last_event_date").alias("index_date"))
    return deceased.unionByName(censored)


def observed_events(events: DataFrame, index_by_patient: DataFrame,
                    observation_days: int = OBSERVATION_DAYS) -> DataFrame:
    """Events inside ``[index - observation_days, index]``, both ends inclusive.

    A patient holding a large share of all events is joined by broadcast and
    never fills one task.
    """
    joined = join_counted(events, index_by_patient, "patient_id")
    inside = F.col("event_date").between(
        F.date_sub("index_date", observation_days), F.col("index_date"))
    return joined.where(inside).select("patient_id", "event_id", "value")


# Sums are taken in decimal: a double sum depends on the order rows arrive
# from the shuffle, and its last bits decide how a written six-decimal value
# rounds. Values outside this range, infinities among them, are summed as
# doubles and added at the end.
EXACT_SUM = "decimal(38,18)"
EXACT_RANGE = (1e-3, 1e9)


def exact_sum(value: Column) -> Column:
    """Sum of any doubles, independent of row order for values of ordinary size."""
    usual = (value == 0) | F.abs(value).between(*EXACT_RANGE)
    within = F.sum(F.when(usual, value.cast(EXACT_SUM))).cast("double")
    beyond = F.sum(F.when(~usual, value))
    return F.coalesce(within + beyond, within, beyond)


def _family_aggregates(observed: DataFrame) -> DataFrame:
    """One fused group-by giving each (patient, code) its family aggregate."""
    family = event_family(F.col("event_id"))
    return (observed.where(F.col("value").isNotNull())
            .withColumn("family", family)
            .where(F.col("family").isNotNull())
            .groupBy("patient_id", "event_id", "family")
            .agg(exact_sum(F.when(F.col("family") == "sum", F.col("value"))).alias("value_sum"),
                 F.count("value").alias("n_values")))


def event_sums(observed: DataFrame) -> DataFrame:
    """Sum of non-missing values per patient and summed-family code."""
    return (observed.where(F.col("value").isNotNull()
                           & (event_family(F.col("event_id")) == "sum"))
            .groupBy("patient_id", "event_id").agg(exact_sum(F.col("value")).alias("value_sum")))


def event_counts(observed: DataFrame) -> DataFrame:
    """Number of non-missing values per patient and counted-family code."""
    return (observed.where(F.col("value").isNotNull()
                           & (event_family(F.col("event_id")) == "count"))
            .groupBy("patient_id", "event_id").agg(F.count("value").alias("n_values")))


def _dictionary(feature_map: DataFrame, rows: int | None) -> DataFrame:
    return _small_table(feature_map.select(F.col("event_id"), F.col("idx").alias("feature_id")), rows)


def encoded_features(observed: DataFrame, feature_map: DataFrame,
                     dictionary_rows: int | None = None) -> DataFrame:
    """Unscaled long features ``(patient_id, feature_id, value)``.

    Sums and counts come from one group-by; codes are encoded after the
    aggregate (fewer rows to look up) by an exact-text inner join with the
    dictionary, which drops unmapped codes. ``dictionary_rows`` is the checked
    size of the dictionary; when it is known and small the dictionary is
    broadcast.
    """
    aggregated = _family_aggregates(observed).select(
        "patient_id", "event_id",
        F.when(F.col("family") == "sum", F.col("value_sum"))
         .otherwise(F.col("n_values").cast("double")).alias("value"))
    return (aggregated.join(_dictionary(feature_map, dictionary_rows), "event_id", "inner")
            .select("patient_id", F.col("feature_id").cast("int"), "value"))


def feature_maxima(encoded: DataFrame) -> DataFrame:
    """Largest unscaled value of every feature; at most one row per dictionary index."""
    return encoded.groupBy("feature_id").agg(F.max("value").alias("max_value"))


def _small_table(table: DataFrame, rows: int | None) -> DataFrame:
    """``table``, broadcast when its known number of rows is small."""
    return F.broadcast(table) if rows is not None and rows <= DICTIONARY_BROADCAST_ROWS else table


def scale_features(encoded: DataFrame, maxima: DataFrame, dictionary_rows: int | None = None) -> DataFrame:
    """Divide each value by its feature's maximum (not min-max scaling).

    A zero maximum gives NULL. ``maxima`` holds at most one row per feature of
    the dictionary, whose checked size decides on a broadcast.
    """
    return (encoded.join(_small_table(maxima, dictionary_rows), "feature_id", "inner")
            .select("patient_id", "feature_id",
                    F.try_divide(F.col("value"), F.col("max_value")).alias("feature_value")))


def patient_labels(raw_events: DataFrame, outcomes_by_patient: DataFrame) -> DataFrame:
    """Label 1 or 0 for every patient on any event row, by presence of an outcome."""
    patients = raw_events.select("patient_id").distinct()
    dead = outcomes_by_patient.select("patient_id", F.lit(1).alias("_dead"))
    return (patients.join(dead, "patient_id", "left")
            .select("patient_id", F.coalesce("_dead", F.lit(0)).cast("int").alias("label")))


def censored_ids(raw_events: DataFrame, outcomes_by_patient: DataFrame) -> DataFrame:
    """Distinct patients with events and no outcome."""
    return (raw_events.select("patient_id").distinct()
            .join(outcomes_by_patient.select("patient_id"), "patient_id", "left_anti"))


def outcome_cohort(events: DataFrame, outcomes_by_patient: DataFrame) -> DataFrame:
    """Events of patients with an outcome."""
    return join_counted(events, outcomes_by_patient.select("patient_id"), "patient_id")


def censored_cohort(events: DataFrame, outcomes_by_patient: DataFrame) -> DataFrame:
    """Events of patients without an outcome, and events without a patient."""
    known = join_counted(events, censored_ids(events, outcomes_by_patient), "patient_id")
    return known.unionByName(events.where(F.col("patient_id").isNull()))


def feature_rows(scaled: DataFrame, labels: DataFrame) -> DataFrame:
    """One labelled row per patient with its ``(feature_id, feature_value)`` pairs sorted.

    Pairs with a NULL value are left out. A patient's list holds at most one
    pair per dictionary index, so the collected group is bounded by the
    feature width whatever the number of events.
    """
    pairs = (scaled.where(F.col("feature_value").isNotNull())
             .groupBy("patient_id")
             .agg(F.array_sort(F.collect_list(F.struct("feature_id", "feature_value")))
                  .alias("features")))
    return pairs.join(labels, "patient_id", "inner").select("patient_id", "label", "features")


def design_matrix(rows: DataFrame, width: int = FEATURE_WIDTH) -> DataFrame:
    """``(patient_id, label double, features vector)`` with value ``v`` of feature ``i`` at ``i - 1``."""
    indices = F.transform("features", lambda p: p["feature_id"] - 1)
    values = F.transform("features", lambda p: p["feature_value"])
    return rows.select("patient_id", F.col("label").cast("double").alias("label"),
                       sparse_vector(width, indices, values).alias("features"))


def svmlight_line(label: Column, features: Column) -> Column:
    """``label idx:value ... `` with six-decimal values and one trailing space."""
    pairs = F.transform(features, lambda p: F.concat(
        p["feature_id"].cast("string"), F.lit(":"), fixed6(p["feature_value"])))
    return F.concat(label.cast("bigint").cast("string"), F.lit(" "),
                    F.array_join(pairs, " "), F.lit(" "))


def svmlight_lines(rows: DataFrame, keyed: bool = False) -> DataFrame:
    """``(patient_id, line)`` for each feature row; ``keyed`` prefixes the patient id."""
    line = svmlight_line(F.col("label"), F.col("features"))
    if keyed:
        line = F.concat(F.col("patient_id").cast("string"), F.lit(" "), line)
    return rows.select("patient_id", line.alias("line"))


# Reasons an event row does not become a feature, in the order they are tested.
LOSS_REASONS = ("invalid_date", "too_early", "too_late", "missing_value",
                "no_family", "unmapped", "used")


def event_loss_reasons(raw_events: DataFrame, index_by_patient: DataFrame,
                       feature_map: DataFrame, dictionary_rows: int | None = None,
                       observation_days: int = OBSERVATION_DAYS) -> DataFrame:
    """Count raw event rows by the first reason they cannot become a feature.

    A patient without an index date has no valid event day, so every one of
    its rows is already ``invalid_date``. The per-reason counts sum to the
    number of raw rows.
    """
    from cohortlearn.functions import parse_day
    codes = _dictionary(feature_map, dictionary_rows).select(
        "event_id", F.lit(True).alias("_mapped"))
    day = parse_day(F.col("event_date"))
    typed = raw_events.select("patient_id", "event_id", "value", day.alias("_day"))
    dated = join_counted(typed.where(F.col("_day").isNotNull()), index_by_patient, "patient_id", "left")
    undated = typed.where(F.col("_day").isNull())
    rows = dated.unionByName(undated, allowMissingColumns=True).join(codes, "event_id", "left")
    reason = (F.when(F.col("_day").isNull(), "invalid_date")
              .when(F.col("_day") < F.date_sub("index_date", observation_days), "too_early")
              .when(F.col("_day") > F.col("index_date"), "too_late")
              .when(F.col("value").isNull() | F.isnan("value"), "missing_value")
              .when(event_family(F.col("event_id")).isNull(), "no_family")
              .when(F.col("_mapped").isNull(), "unmapped")
              .otherwise("used"))
    return rows.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("n_rows"))
