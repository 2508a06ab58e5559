"""Batch reads of the landed tables (one Parquet dataset per table under a base folder)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecdc.session import use_utc
from lakecdc.table.files import exists


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an under-split scan over every core.

    A small file with one or two row groups scans in one or two tasks, leaving the rest of the
    cluster idle during JSON parsing. When the scan has fewer partitions than the default
    parallelism, rows are dealt round-robin; a large input already has enough splits and is
    returned as it is, with no shuffle.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet`` (a file or a folder of files)."""
    use_utc(spark)
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def key_ranges(lower: int, upper: int, count: int) -> list[tuple[int, int]]:
    """At most ``count`` ranges [from, to) of equal width that cover ``lower`` to ``upper`` without overlap."""
    width = -(-(upper + 1 - lower) // count)
    return [(start, min(start + width, upper + 1)) for start in range(lower, upper + 1, width)]


def in_key_ranges(table: DataFrame, key: str, count: int = 8) -> DataFrame:
    """``table`` read as parallel scans of ``count`` key ranges; each range is a filter that reaches the scan.

    Rows without a key belong to the first range.
    """
    lower, upper = table.agg(F.min(key), F.max(key)).collect()[0]
    if lower is None:
        return table
    column = F.col(key)
    scans = [table.where((column >= a) & (column < b) | (column.isNull() if a == lower else F.lit(False)))
             for a, b in key_ranges(lower, upper, count)]
    return reduce(DataFrame.unionAll, scans)


def landed_path(spark: SparkSession, base: str, name: str) -> str:
    """Path pattern for streaming table ``name``, stored as one file or as a folder of files; an error if it is missing."""
    if not exists(spark, f"{base.rstrip('/')}/{name}.parquet"):
        raise FileNotFoundError(f"no table {name}.parquet under {base}")
    return f"{base.rstrip('/')}/{name}[.]parquet"


def change_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "change_messages")


def feed_responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_responses")


def bus_status(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "bus_status")


def bus_status_prev(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "bus_status_prev")
