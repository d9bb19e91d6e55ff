"""Column expressions shared by the operators (all JVM-side built-ins)."""

from cohortlearn.functions.dates import parse_day
from cohortlearn.functions.numbers import nan_to_null, fixed6, is_finite
from cohortlearn.functions.vectors import sparse_vector

__all__ = ["parse_day", "nan_to_null", "fixed6", "is_finite", "sparse_vector"]
