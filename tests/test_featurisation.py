"""Featurisation: a hand-built cohort with known features, and every job
against its reference SQL over the sf0.01 tables."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortlearn.operators import features
from cohortlearn.operators.skew import join_by_key
from cohortlearn.plans import featurisation as fz
from cohortlearn.plans import featurisation_sql as sql
from cohortlearn.sources.typed import DictionaryError, check_feature_map
from conftest import assert_same, duck, sf_dir, write_tables

T0 = dt.datetime(2016, 1, 1)


def cohort_tables():
    # Invented patients, codes and days, made up for the test.
    events = [
        (1, "DIAG1", None, "2009-07-10", 1.0, T0),
        (1, "DIAG1", None, "2009-07-11", 1.0, T0),
        (1, "DIAG1", None, "2015-01-01", 1.0, T0),
        (1, "DRUG1", None, "2015-01-02", 5.0, T0),
        (1, "LAB1", None, "2014-06-01", 7.5, T0),
        (1, "LAB1", None, "2014-06-02", None, T0),
        (2, "DIAG1", None, "2014-01-01", 1.0, T0),
        (2, "DRUG1", None, "2014-02-01", 3.0, T0),
        (2, "LAB1", None, "2014-03-01", 0.0, T0),
        (2, "LAB1", None, "2014-03-02", 99.0, T0),
        (2, "LAB1", None, "2014-03-03", 4.0, T0),
        (2, "PROC1", None, "2014-04-01", 1.0, T0),
        (2, "DIAG9", None, "2014-05-01", 1.0, T0),
        (2, "DRUG1", None, "2014-12-31", None, T0),
        (3, "DIAG1", None, "2013-02-15", 1.0, T0),
        # odd rows: a day that does not exist, an unpadded day, NaN value
        (2, "DIAG1", None, "2014-02-30", 1.0, T0),
        (5, "DIAG1", None, "2014-3-7", float("nan"), T0),
    ]
    deaths = [(1, "2015-01-31", 1), (3, "2013-03-01", 1), (4, "2012-03-30", 1),
              (4, "2012-03-30", 1), (4, "not a day", 1)]
    dictionary = [(1, "DIAG1"), (2, "DRUG1"), (3, "LAB1"), (4, "PROC1")]
    return {"patient_events": events, "mortality_events": deaths, "event_feature_map": dictionary}


@pytest.fixture
def cohort_root(spark, folder):
    return write_tables(spark, folder, cohort_tables())


def test_index_dates(spark, cohort_root):
    got = {r.patient_id: r.index_date for r in fz.index_dates(spark, cohort_root).collect()}
    assert got == {1: dt.date(2015, 1, 1), 2: dt.date(2014, 12, 31), 3: dt.date(2013, 1, 30),
                   4: dt.date(2012, 2, 29), 5: dt.date(2014, 3, 7)}


def test_encoded_and_scaled_features(spark, cohort_root):
    encoded = {(r.patient_id, r.feature_id, r.value)
               for r in fz.encoded_features(spark, cohort_root).collect()}
    assert {e for e in encoded if e[0] in (1, 2)} == {
        (1, 1, 2.0), (1, 3, 1.0), (2, 1, 1.0), (2, 2, 3.0), (2, 3, 3.0)}
    scaled = {(r.patient_id, r.feature_id): r.feature_value
              for r in fz.patient_features(spark, cohort_root).collect()}
    assert scaled[(2, 1)] == pytest.approx(0.5)
    assert scaled[(1, 3)] == pytest.approx(1 / 3)


def test_event_without_a_patient_is_in_one_cohort(spark, folder):
    tables = cohort_tables()
    tables["patient_events"].append((None, "LAB1", None, "2014-03-02", 1.0, T0))
    root = write_tables(spark, folder, tables)
    censored = fz.censored_cohort_events(spark, root)
    assert censored.where("patient_id is null").count() == 1
    both = censored.unionByName(fz.outcome_cohort_events(spark, root))
    assert sorted(map(str, both.collect())) == sorted(map(str, fz.typed_events(spark, root).collect()))
    expected = duck(root, sql.CENSORED_COHORT_EVENTS_SQL)["patient_id"]
    assert (len(expected), expected.isna().sum()) == (censored.count(), 1)


def test_labels(spark, cohort_root):
    got = {r.patient_id: r.label for r in fz.patient_labels(spark, cohort_root).collect()}
    assert got == {1: 1, 2: 0, 3: 1, 5: 0}


def test_invalid_days_are_quarantined(spark, cohort_root):
    typed = fz.Cohort(spark, cohort_root).typed_events
    assert typed.quarantine.count() == 1
    assert typed.rows.count() == 16


def test_dictionary_with_repeat_is_refused(spark, folder):
    root = write_tables(spark, folder, {"event_feature_map": [(1, "DIAG1"), (1, "DRUG1")]})
    from cohortlearn.sources.tables import read_table
    with pytest.raises(DictionaryError):
        check_feature_map(read_table(spark, root, "event_feature_map"))


CHECKS = [
    ("typed_events", "TYPED_EVENTS_SQL"), ("typed_outcomes", "TYPED_OUTCOMES_SQL"),
    ("checked_feature_map", "CHECKED_FEATURE_MAP_SQL"), ("index_dates", "INDEX_DATES_SQL"),
    ("last_event_dates", "LAST_EVENT_DATES_SQL"), ("observed_events", "OBSERVED_EVENTS_SQL"),
    ("event_families", "EVENT_FAMILIES_SQL"),
    ("outcome_cohort_events", "OUTCOME_COHORT_EVENTS_SQL"),
    ("censored_cohort_events", "CENSORED_COHORT_EVENTS_SQL"),
    ("censored_patient_ids", "CENSORED_PATIENT_IDS_SQL"), ("event_sums", "EVENT_SUMS_SQL"),
    ("event_counts", "EVENT_COUNTS_SQL"), ("encoded_features", "ENCODED_FEATURES_SQL"),
    ("feature_maxima", "FEATURE_MAXIMA_SQL"), ("patient_features", "PATIENT_FEATURES_SQL"),
    ("patient_labels", "PATIENT_LABELS_SQL"), ("event_quality_report", "EVENT_QUALITY_REPORT_SQL"),
]


@pytest.mark.parametrize("job,reference", CHECKS)
def test_matches_reference_sql(spark, job, reference):
    root = sf_dir("0.01")
    assert_same(getattr(fz, job)(spark, root), duck(root, getattr(sql, reference)))


@pytest.mark.parametrize("job,reference", [("index_dates", "INDEX_DATES_SQL"),
                                           ("event_sums", "EVENT_SUMS_SQL"),
                                           ("patient_features", "PATIENT_FEATURES_SQL")])
def test_matches_reference_sql_on_odd_rows(spark, job, reference):
    root = f"{sf_dir('0.01')}/../odd"
    assert_same(getattr(fz, job)(spark, root), duck(root, getattr(sql, reference)))


def test_feature_rows_match_pairs(spark):
    root = sf_dir("0.01")
    rows = fz.feature_rows(spark, root).collect()
    pairs = duck(root, sql.FEATURE_ROW_PAIRS_SQL)
    expected = {}
    for r in pairs.itertuples(index=False):
        expected.setdefault((r.patient_id, r.label), []).append((r.feature_id, round(r.feature_value, 9)))
    got = {(r.patient_id, r.label): [(p.feature_id, round(p.feature_value, 9)) for p in r.features]
           for r in rows}
    assert got == expected


def test_sums_take_any_number(spark):
    rows = [(1, "DIAG1", v) for v in (1e21, 1.0)] + [(2, "DIAG1", 1e-19)] + [(3, "DIAG1", float("inf"))]
    rows += [(4, "DIAG1", 0.1), (4, "DIAG1", 0.2), (5, "LAB1", 1e300), (5, "LAB1", 2.0)]
    observed = spark.createDataFrame(rows, "patient_id long, event_id string, value double")
    sums = {r.patient_id: r.value_sum for r in features.event_sums(observed).collect()}
    assert sums == {1: 1e21 + 1, 2: 1e-19, 3: float("inf"), 4: 0.3}


def test_hot_keys_join_like_the_rest(spark):
    rows = spark.createDataFrame([(1, i) for i in range(500)] + [(k, k) for k in range(2, 40)] + [(None, 0)],
                                 "k long, v long")
    table = spark.createDataFrame([(1, 500, "hot")] + [(k, 1, "cold") for k in range(2, 30)], "k long, n long, w string")
    for total in (528, 10_000_000):  # all keys heavy, and one heavy
        assert join_by_key(rows, table, "k", "n", total).count() == 528
        left = join_by_key(rows, table, "k", "n", total, "left")
        assert left.count() == 539 and left.where("w is null").count() == 11


@pytest.mark.parametrize("job, table", [("typed_events", "patient_events"), ("typed_outcomes", "mortality_events")])
def test_rows_with_invalid_days_are_written(spark, folder, job, table):
    root = sf_dir("0.01")
    kept = getattr(fz, job)(spark, root, folder + "/checked").count()
    rejected = spark.read.parquet(folder + "/checked/quarantine")
    raw = spark.read.parquet(f"{root}/{table}.parquet")
    assert rejected.columns == raw.columns
    assert kept + rejected.count() == raw.count()
