"""cohortlearn: learning from dated event logs on Spark.

The package turns coded, dated events into labelled sparse features over
per-entity observation windows, reads and writes SVMLight text, trains and
scores binary classifiers with MLlib, grows a correlation-and-median
regression tree level by level, and learns Q-values, transition models and
greedy policies from recorded experience in batch or as a stream.

Every operator is a function from DataFrames to DataFrames built on Spark's
public DataFrame API, so Catalyst plans the joins, aggregates and scans.
"""

__version__ = "0.1.0"
