"""Multi-batch table jobs: touched-route rewrites, version retention, streaming feed ingest and
the feed-to-lake pipeline end to end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecdc.operators.capture import capture_changes, publish_changes, write_topic
from lakecdc.operators.ingest import poll_elements
from lakecdc.operators.merge import DEFAULT_POLICY, UpsertPolicy, change_rows
from lakecdc.plans.feed import ingest_feed, read_status_table
from lakecdc.operators.envelope import decode_changes
from lakecdc.plans.lake import topic_messages
from lakecdc.schemas import FEED_RESPONSE_SCHEMA, STATUS_SCHEMA
from lakecdc.session import run_dir, use_utc
from lakecdc.sources.change_topic import read_change_stream
from lakecdc.sources.tables import landed_path
from lakecdc.streaming.topic_to_lake import start_topic_to_lake
from lakecdc.table.daily_commits import change_day
from lakecdc.table.lake_table import LakeTable

TASKS_PER_CORE = 4


def apply_in_daily_batches(spark: SparkSession, base: str, table: LakeTable) -> list[dt.date]:
    """Apply the change topic to ``table`` one UTC day of broker time per commit.

    The day list is collected from the raw topic (one value per day). The topic is read and decoded once, by the first
    commit, and kept until the last one; each commit takes its day's changes from there.

    Decoding takes most of the time, so it is dealt out evenly in several tasks per core: a scan with a few more splits than
    cores would leave most cores idle in its second wave. The tasks follow broker time, so a commit only reads the kept
    rows of its day.
    """
    use_utc(spark)
    messages = topic_messages(spark, base)
    days = sorted(r[0] for r in messages.select(F.to_date("timestamp")).distinct().collect())
    tasks = max(TASKS_PER_CORE * spark.sparkContext.defaultParallelism, messages.rdd.getNumPartitions())
    in_order = messages.repartitionByRange(tasks, "timestamp", "partition", "offset")
    changes = change_rows(decode_changes(in_order), table.policy).withColumn("_day", change_day()).persist()
    try:
        for version, day in enumerate(days):
            table.apply(changes.where(F.col("_day") == F.lit(day)).drop("_day"), version)
    finally:
        changes.unpersist()
    return days


def rewrite_report(table: LakeTable) -> DataFrame:
    """Per commit, route and key range written: rows and files. Partitions a commit did not
    touch are absent: their data stayed where an earlier commit wrote it."""
    stored = (table.spark.read.option("basePath", table.data_path).parquet(table.data_path)
              .withColumn("_file", F.input_file_name()))
    return (stored.groupBy(F.split(F.col("v"), "_")[0].cast("bigint").alias("version"), "routeId", "key_range")
            .agg(F.count(F.lit(1)).alias("rows_written"), F.countDistinct("_file").alias("files_written")))


def partitioned_rewrite_touched_routes(spark: SparkSession, base: str, write_parallelism: int = 4) -> DataFrame:
    """Apply the topic in daily commits at a fixed write parallelism and report, per commit,
    which route partitions were rewritten (rows and files); untouched routes keep their data."""
    use_utc(spark)
    table = LakeTable(spark, f"{run_dir(spark, 'touched_routes')}/lake", DEFAULT_POLICY,
                      write_parallelism=write_parallelism)
    apply_in_daily_batches(spark, base, table)
    return rewrite_report(table)


def retain_versions(spark: SparkSession, base: str, keep: int = 2) -> DataFrame:
    """Apply the topic in daily commits, then keep only what the last ``keep`` commits read.

    Returns, per route folder, the commit that wrote it and whether it was kept or expired.
    """
    use_utc(spark)
    table = LakeTable(spark, f"{run_dir(spark, 'retention')}/lake", DEFAULT_POLICY)
    apply_in_daily_batches(spark, base, table)
    return table.retain(keep)


def start_feed_ingest(spark: SparkSession, responses: DataFrame, work: str, query_name: str,
                      available_now: bool = False):
    """Streaming feed ingestion: each micro-batch is validated, keyed and appended as one batch
    of the operational table; polls seen in earlier batches are skipped."""
    def write(batch: DataFrame, batch_id: int) -> None:
        ingest_feed(spark, poll_elements(batch), f"{work}/bus_status", f"{work}/feed_rejects",
                    batch_id=batch_id, ledger_path=f"{work}/polls")

    writer = (responses.writeStream.queryName(query_name)
              .option("checkpointLocation", f"{work}/checkpoint").foreachBatch(write))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_feed_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ingest landed feed responses as a stream; return the operational table it built."""
    use_utc(spark)
    work = run_dir(spark, "feed_stream")
    stream = spark.readStream.schema(FEED_RESPONSE_SCHEMA).parquet(landed_path(spark, base, "feed_responses"))
    start_feed_ingest(spark, stream, work, f"feed_stream_{work[-12:]}", available_now=True).awaitTermination()
    return read_status_table(spark, f"{work}/bus_status")


def feed_to_lake_end_to_end(spark: SparkSession, base: str) -> DataFrame:
    """Feed -> operational table -> captured inserts on the topic -> lake table (defaults)."""
    use_utc(spark)
    work = run_dir(spark, "feed_to_lake")
    polls = poll_elements(spark.read.parquet(f"{base}/feed_responses.parquet"))
    ingest_feed(spark, polls, f"{work}/bus_status", f"{work}/feed_rejects")
    table_now = read_status_table(spark, f"{work}/bus_status")
    empty = spark.createDataFrame([], STATUS_SCHEMA)
    write_topic(publish_changes(capture_changes(empty, table_now), dt.datetime.now(dt.timezone.utc)), f"{work}/topic")
    lake = LakeTable(spark, f"{work}/lake", DEFAULT_POLICY)
    stream = read_change_stream(spark, path=f"{work}/topic", file_glob="*.parquet")
    start_topic_to_lake(stream, lake, f"{work}/checkpoint", query_name=f"feed_to_lake_{work[-12:]}",
                        quarantine_path=f"{work}/quarantine", available_now=True).awaitTermination()
    return lake.read()
