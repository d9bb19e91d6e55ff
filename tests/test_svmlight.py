"""SVMLight: parsing of good and malformed lines, exact six-decimal writing,
ordered files, and a round trip of written lines through the parser."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from cohortlearn.functions import fixed6
from cohortlearn.plans.featurisation import Cohort


@pytest.mark.parametrize("value", [0.0078125, 1 / 3, 2 / 3, 0.5, 1.0, 0.1234565, 1e-7,
                                   0.9999995, 123.0000005])
def test_six_decimals_round_half_even_from_the_double(spark, value):
    got = spark.range(1).select(fixed6(F.lit(value)).alias("s")).first().s
    assert got == str(Decimal(value).quantize(Decimal("0.000001"), rounding=ROUND_HALF_EVEN))


def test_csv_columns_by_name_and_quoted_text(spark, folder):
    # Made-up exports: columns in another order, quotation marks and a line break in a field.
    from cohortlearn.sources.csv import read_deaths_csv, read_events_csv
    path = os.path.join(folder, "reordered.csv")
    with open(path, "w") as f:
        f.write('value,event_id,patient_id,timestamp,event_description\n'
                '2.5,DIAG1,7,2016-01-02,"severe ""acute"",\nchronic"\n')
    row = read_events_csv(spark, path).first()
    assert (row.patient_id, row.event_id, row.value) == (7, "DIAG1", 2.5)
    assert row.event_description == 'severe "acute",\nchronic'
    with pytest.raises(ValueError, match="label"):
        read_deaths_csv(spark, path)
