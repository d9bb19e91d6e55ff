"""Small document tables with odd rows, shared by the corpus tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts, sources=None):
    """Documents numbered from 1 in the given order."""
    rows = [(i + 1, t, "en", sources[i] if sources else "web", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def documents(spark):
    return lambda texts, sources=None: table(spark, texts, sources)
