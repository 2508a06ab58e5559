"""Intermediate results kept as Parquet in the cluster's shared folder, so that lost executors cost one read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakecdc.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of this run and return it read back (the lineage ends there).

    What Spark shuffled for it is removed from the executors' disks at once, not when the driver next collects garbage.
    """
    spark, key = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    path, before = run_dir(spark, name), spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
