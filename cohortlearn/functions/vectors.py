"""Sparse MLlib vectors built inside the JVM."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VECTOR_HOLDER = T.StructType([T.StructField("v", VectorUDT())])


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """A sparse ``VectorUDT`` of ``size`` from zero-based ``indices`` and ``values``.

    The vector type's public JSON form (type 0 = sparse, size, indices,
    values) is parsed by ``from_json``, so no row leaves the JVM. ``indices``
    must be ascending and distinct.
    """
    body = F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(size).alias("size"),
        indices.cast("array<int>").alias("indices"),
        values.cast("array<double>").alias("values"),
    )
    return F.from_json(F.to_json(F.struct(body.alias("v"))), _VECTOR_HOLDER)["v"]
