"""Jobs on the lake table's commits: the production stream, commit statistics, compaction, repair and report history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecdc.operators.history import commit_stats, report_versions
from lakecdc.operators.merge import DEFAULT_POLICY, UpsertPolicy, change_rows
from lakecdc.plans.lake import decoded_topic, stream_to_lake
from lakecdc.plans.table_ops import apply_in_daily_batches
from lakecdc.session import run_dir, use_utc
from lakecdc.sources.change_topic import read_change_stream
from lakecdc.sources.tables import landed_path
from lakecdc.streaming.pipeline import cdc_pipeline
from lakecdc.streaming.replay import replay_quarantine
from lakecdc.table.daily_commits import DailyCommits, change_day
from lakecdc.table.lake_table import LakeTable


def production_lake_stream(spark: SparkSession, base: str, upsert_parallelism: int = 100, keep: int = 2) -> DataFrame:
    """Stream the topic into the lake with one commit per UTC day; the table as of each of the last ``keep`` days."""
    use_utc(spark)
    work = run_dir(spark, "production")
    lake = DailyCommits(LakeTable(spark, f"{work}/lake", DEFAULT_POLICY), keep)
    stream = read_change_stream(spark, path=landed_path(spark, base, "change_messages"), file_glob=None)
    cdc_pipeline(stream, "prod", table=lake, checkpoint=f"{work}/checkpoint", query_name=f"production_{work[-12:]}",
                 quarantine_path=f"{work}/quarantine", available_now=True,
                 upsert_parallelism=upsert_parallelism).awaitTermination()
    return lake.read()


def report_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every report with the time it was valid, deletes included."""
    return report_versions(change_rows(decoded_topic(spark, base), UpsertPolicy(key_scope="global", deletes="apply")))


def replay_quarantined_messages(spark: SparkSession, base: str) -> DataFrame:
    """Stream the topic into the lake, then repair and replay what the stream quarantined."""
    table, work = stream_to_lake(spark, base, DEFAULT_POLICY, "replay")
    return replay_quarantine(table, spark.read.parquet(f"{work}/quarantine"))


def lake_compaction(spark: SparkSession, base: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Build the lake in daily commits, merge its small files, and return the rows with the file that holds each."""
    table = LakeTable(spark, f"{run_dir(spark, 'compaction')}/lake", DEFAULT_POLICY)
    apply_in_daily_batches(spark, base, table)
    table.compact(target_bytes)
    table.expire(keep=2)
    return table.read(file_col="file")


def upsert_batch_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per daily commit, rows inserted, replaced, deleted and rewritten unchanged, and the routes rewritten."""
    changes = change_rows(decoded_topic(spark, base), UpsertPolicy(deletes="apply"))
    return commit_stats(changes.withColumn("commit_day", change_day()), "commit_day")
