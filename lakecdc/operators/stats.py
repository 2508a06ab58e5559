"""Exact and approximate order statistics that scale with skewed groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(df: DataFrame, group_cols: list[str], value_col: str,
                             percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles per group: the smallest value v with at least p% of the
    group's values at or below v.

    Rows are first combined into (group, value) counts (map-side, so a hot group costs one row
    per distinct value and task), then a running sum over each group's distinct values finds
    the ranks. No group's rows are ever collected in memory. Also returns each group's row
    count (``_total``) and smallest and largest value (``_min``, ``_max``).
    """
    counts = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group_cols).orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = Window.partitionBy(*group_cols)
    ranked = (counts.withColumn("_cum", F.sum("_n").over(w))
              .withColumn("_total", F.sum("_n").over(totals)))
    aggs = [F.min(F.when(F.col("_cum") * 100 >= F.col("_total") * p, F.col(value_col))).alias(name)
            for name, p in percents.items()]
    return ranked.groupBy(*group_cols).agg(F.first("_total").alias("_total"), F.min(value_col).alias("_min"),
                                           F.max(value_col).alias("_max"), *aggs)


def interpolated_percentiles(df: DataFrame, group_cols: list[str], value_col: str, shares: dict[str, float]) -> DataFrame:
    """Exact percentiles per group, interpolated linearly between neighbouring values, and the group's row count ``_total``.

    Works on (group, value) counts like :func:`nearest_rank_percentiles`: with n values, the percentile p lies at position
    p * (n - 1), counted from 0. Null values don't count.
    """
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    in_order = Window.partitionBy(*group_cols).orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumns({"_cum": F.sum("_n").over(in_order), "_total": F.sum("_n").over(Window.partitionBy(*group_cols))})
    at = lambda position: F.min(F.when(F.col("_cum") > position, F.col(value_col)))
    results = []
    for name, share in shares.items():
        place = F.lit(share) * (F.col("_total") - 1)
        results += [at(F.floor(place)).alias(f"_lo_{name}"), at(F.ceil(place)).alias(f"_hi_{name}")]
    found = ranked.groupBy(*group_cols).agg(F.first("_total").alias("_total"), *results)
    between = lambda name, share: F.col(f"_lo_{name}") + (F.col(f"_hi_{name}") - F.col(f"_lo_{name}")) * (
        F.lit(share) * (F.col("_total") - 1) - F.floor(F.lit(share) * (F.col("_total") - 1)))
    return found.select(*group_cols, "_total", *[between(name, share).cast("double").alias(name) for name, share in shares.items()])
