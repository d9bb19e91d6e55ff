"""Numeric helpers: missing values and fixed-point text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is unchanged."""
    return F.when(~F.isnan(value), value)


def is_finite(value: Column) -> Column:
    """True for a number that is neither NULL, NaN nor infinite."""
    return (value.isNotNull() & ~F.isnan(value)
            & (F.abs(value) != F.lit(float("inf"))))


def fixed6(value: Column) -> Column:
    """``value`` with exactly six decimals, as C's ``%.6f`` writes it.

    ``format_number`` with an explicit pattern rounds the exact binary value
    half-to-even and writes no grouping separators, so 0.0078125 gives
    0.007812 and 1/3 gives 0.333333.
    """
    return F.call_function("format_number", value, F.lit("0.000000"))
