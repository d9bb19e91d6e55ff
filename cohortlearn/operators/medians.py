"""Exact medians per group that do not hold a large group in one task.

Spark's exact ``median`` keeps every distinct value of a group in memory.
Here a group is narrowed by rounds of ``percentile_approx`` on a fixed grid of
quantiles until the values around the middle ranks are few, and only then are
those values counted one by one. Every round is a grouped aggregate with
partial aggregation, so one huge group costs passes over the data, not memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlearn.session import cut_lineage

# Quantile grid asked of percentile_approx in a narrowing round, and its
# accuracy (rank error at most rows / accuracy, well inside one grid step).
GRID_STEPS = 1000
ACCURACY = 20_000


def _resolve(values: DataFrame, state: DataFrame, keys: list[str]) -> DataFrame:
    """Median of groups whose bracket holds few distinct values, by running counts."""
    inside = values.join(state, keys).where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
    per_value = inside.groupBy(*keys, "_v", "_k1", "_k2", "_below", "n").agg(
        F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding,
                                                            Window.currentRow)
    ranked = per_value.withColumn("_cum", F.sum("_c").over(w) + F.col("_below"))
    first = F.col("_cum") - F.col("_c")
    hit1 = (first <= F.col("_k1")) & (F.col("_k1") < F.col("_cum"))
    hit2 = (first <= F.col("_k2")) & (F.col("_k2") < F.col("_cum"))
    return ranked.groupBy(*keys, "n").agg(
        F.max(F.when(hit1, F.col("_v"))).alias("_v1"),
        F.max(F.when(hit2, F.col("_v"))).alias("_v2")).select(
        *keys, "n", (F.col("_v1") + (F.col("_v2") - F.col("_v1")) * 0.5).alias("median"))


def exact_medians(values: DataFrame, keys: list[str], distinct_limit: int = 50_000,
                  max_rounds: int = 12) -> DataFrame:
    """``(keys, n, median)`` of the non-NULL column ``_v`` of ``values`` per group.

    The median is the middle value, or the mean of the two middle values when
    ``n`` is even. A group whose (approximate) number of distinct values in
    its current bracket is within ``distinct_limit`` is resolved exactly;
    larger ones are narrowed first.
    """
    vals = values.where(F.col("_v").isNotNull()).select(*keys, "_v")
    state = cut_lineage(vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                    F.approx_count_distinct("_v").alias("_nd")).select(
        *keys, "n", ((F.col("n") - 1) / 2).cast("long").alias("_k1"),
        (F.col("n") / 2).cast("long").alias("_k2"),
        F.lit(float("-inf")).alias("_lo"), F.lit(float("inf")).alias("_hi"),
        F.lit(0).cast("long").alias("_below"), "_nd"))
    done = []
    grid = [i / GRID_STEPS for i in range(GRID_STEPS + 1)]
    for _ in range(max_rounds):
        small = state.where(F.col("_nd") <= distinct_limit)
        done.append(_resolve(vals, small.drop("_nd"), keys))
        big = state.where(F.col("_nd") > distinct_limit).drop("_nd")
        if big.isEmpty():
            break
        inside = vals.join(big, keys).where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
        cols = [*keys, "n", "_k1", "_k2", "_below"]
        quant = inside.groupBy(*cols).agg(
            F.count(F.lit(1)).alias("_m"),
            F.percentile_approx("_v", grid, ACCURACY).alias("_q"))
        t1 = (F.col("_k1") - F.col("_below")) / F.col("_m") * GRID_STEPS
        t2 = (F.col("_k2") - F.col("_below")) / F.col("_m") * GRID_STEPS
        lo_i = F.greatest(F.floor(t1) - 1, F.lit(0)).cast("int")
        hi_i = F.least(F.ceil(t2) + 1, F.lit(GRID_STEPS)).cast("int")
        bracket = quant.select(*cols, F.element_at("_q", lo_i + 1).alias("_nlo"),
                               F.element_at("_q", hi_i + 1).alias("_nhi"),
                               (lo_i == 0).alias("_open_lo"), (hi_i == GRID_STEPS).alias("_open_hi"))
        # One row per group, fixed once: sketch merges need not repeat exactly,
        # and both the counts below and the new state must use the same bracket.
        bracket = cut_lineage(bracket.select(
            *cols, F.when(F.col("_open_lo"), F.lit(float("-inf"))).otherwise(F.col("_nlo")).alias("_lo"),
            F.when(F.col("_open_hi"), F.lit(float("inf"))).otherwise(F.col("_nhi")).alias("_hi")))
        moved = vals.join(bracket.select(*keys, "_lo", "_hi"), keys).groupBy(*keys).agg(
            F.count_if(F.col("_v") < F.col("_lo")).alias("_newly_below"),
            F.approx_count_distinct(F.when(F.col("_v").between(F.col("_lo"), F.col("_hi")),
                                           F.col("_v"))).alias("_nd"))
        state = cut_lineage(bracket.join(moved, keys).select(
            *keys, "n", "_k1", "_k2", "_lo", "_hi",
            F.col("_newly_below").alias("_below"), "_nd"))
    else:
        done.append(_resolve(vals, state.drop("_nd"), keys))
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result
