"""Patients outside the training set: scaling by stored maxima, and a stored model on raw events."""

from __future__ import annotations

import os

import pytest

from cohortlearn.plans import unseen
from cohortlearn.plans.featurisation import Cohort
from conftest import write_tables
from test_featurisation import cohort_tables


def exports(events, deaths):
    def records(header, rows):
        return list(enumerate([header, *(",".join(map(str, row)) for row in rows)]))

    return {"events_csv": records("patient_id,event_id,event_description,timestamp,value", events),
            "mortality_csv": records("timestamp,patient_id,label", deaths)}


def test_other_patients_are_scaled_by_the_training_maxima(spark, folder):
    # Made-up patients. Training maxima: DIAG1 2, DRUG1 3, LAB1 3; no PROC or DIAG9 feature.
    events = [(11, "DIAG1", "", "2015-01-01", 5), (11, "DRUG1", "", "2015-01-01", 1.5), (11, "DIAG9", "", "2015-01-01", 1),
              (12, "LAB1", "", "2015-01-01", 7), (12, "DRUG1", "", "2015-03-01", 9), (13, "PROC1", "", "2015-01-01", 1)]
    root = write_tables(spark, folder, {**cohort_tables(), **exports(events, [("2015-02-01", 12, 1)])})
    alone = {r.feature_id: r.max_value for r in Cohort(spark, root).maxima.collect()}
    out = os.path.join(folder, "out")
    rows = {r.patient_id: (r.label, r.line) for r in unseen.holdout_features_export(spark, root, out).collect()}
    assert rows == {11: (0, f"0 1:{5 / alone[1]:.6f} 2:{1.5 / alone[2]:.6f} "), 12: (1, f"1 3:{1 / alone[3]:.6f} ")}
    assert open(f"{out}/{unseen.HOLDOUT_FILE}").read() == "".join(line + "\n" for _, (_, line) in sorted(rows.items()))
    stored = spark.read.parquet(f"{out}/feature_maxima").collect()
    assert {r.feature_id: r.max_value for r in stored} == alone
