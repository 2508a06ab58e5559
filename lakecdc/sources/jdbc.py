"""The operational table over JDBC: a parallel snapshot read and appends.

The snapshot is read in ``partitions`` key ranges of ``key`` between ``lower`` and ``upper``,
one query per task, so a large table is read by the whole cluster rather than one connection.
Needs the database's JDBC driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table_snapshot(spark: SparkSession, url: str, table: str, *, key: str = "record_id",
                        lower: int | None = None, upper: int | None = None, partitions: int = 8,
                        properties: dict | None = None) -> DataFrame:
    """Read ``table`` as a snapshot. Without bounds, they are fetched first with one query."""
    props = dict(properties or {})
    if lower is None or upper is None:
        bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                                  properties=props).collect()[0])
        lower, upper = bounds["lo"] or 0, bounds["hi"] or 0
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper + 1,
                           numPartitions=partitions, properties=props)


def append_rows(rows: DataFrame, url: str, table: str, *, properties: dict | None = None,
                batch_size: int = 10_000) -> None:
    """Append rows to ``table`` (created from the DataFrame's schema if missing)."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    rows.write.jdbc(url, table, mode="append", properties=props)
