"""Helpers of the corpus tests."""

from __future__ import annotations

from pyspark.sql import functions as F


def clashing(docs):
    """Extra columns named like those the operators work with or return."""
    names = ("id", "fp", "size", "row", "times", "score", "length", "offset", "digest", "part", "key")
    return docs.withColumns({n: F.lit("x") for n in names})
