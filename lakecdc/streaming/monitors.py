"""Streaming monitors over the change topic: dedup, live counts, sessions, lateness, latest state.

Each monitor is a Structured Streaming query with a checkpoint. Aggregations run in complete
or update mode and their state is keyed by what they report (route and window, vehicle and
session, route and hour, vehicle), so it grows with the number of groups, not with the
messages. No message is dropped for arriving late. Monitors with stable group keys write only
the groups each micro-batch changed; session monitors publish their whole result anew. The number of
state partitions is fixed when a checkpoint is new (by default the session's shuffle partitions).

A record that lands again more than ``DEDUP_HORIZON`` after its first landing is counted again: that is the
price of bounded state. The batch audits count each record once, whenever its copies land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakecdc.operators.envelope import decode_changes
from lakecdc.schemas import DEFAULT_TOPIC
from lakecdc.session import shuffle_partitions
from lakecdc.sources.change_topic import for_topic
from lakecdc.table import files

LATE_MS = 600_000
SESSION_GAP_MS = 600_000

# How long after its first landing a record's key is remembered to drop a second landing.
DEDUP_HORIZON = "1 day"


def dedup_landings(messages: DataFrame, horizon: str = DEDUP_HORIZON) -> DataFrame:
    """Drop repeated landings of a (topic, partition, offset) within ``horizon`` of the first.

    The watermark runs on the time each record is taken in, not on broker time: a key's state
    is evicted ``horizon`` after its first landing, so state stays bounded, while no record is
    ever dropped as late, whatever order partitions or landed files arrive in.
    """
    return (messages.withColumn("_landed_at", F.current_timestamp())
            .withWatermark("_landed_at", horizon)
            .dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
            .drop("_landed_at"))


def valid_changes(messages: DataFrame, ops: list[str], topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Deduplicated, decoded records of ``topic`` that are valid upserts with an op in ``ops``."""
    d = decode_changes(dedup_landings(for_topic(messages, topic)))
    return d.filter((F.col("reason") == "ok") & F.col("op").isin(ops))


def route_window_counts(messages: DataFrame, minutes: int = 5) -> DataFrame:
    d = valid_changes(messages, ["r", "c"]).withColumn("_et", F.timestamp_millis("event_time"))
    g = d.groupBy("routeId", F.window("_et", f"{minutes} minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("reports"), F.size(F.collect_set("id")).cast("bigint").alias("vehicles"))
    return g.select("routeId", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "reports", "vehicles")


def vehicle_sessions(messages: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions per vehicle: a report more than ``gap_ms`` after the previous one opens a new one.

    A session window of ``gap_ms + 1`` milliseconds joins reports at most ``gap_ms`` apart.
    """
    d = (valid_changes(messages, ["r", "c"]).filter(F.col("id").isNotNull())
         .withColumn("_et", F.timestamp_millis("event_time")))
    g = d.groupBy("id", F.session_window("_et", f"{gap_ms + 1} milliseconds").alias("s")).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_last"),
        F.count(F.lit(1)).alias("reports"))
    return g.select("id", "session_start", "session_last", "reports")


def late_alerts(messages: DataFrame, late_ms: int = LATE_MS) -> DataFrame:
    d = valid_changes(messages, ["c"]).withColumn("lateness_ms", F.unix_millis("timestamp") - F.col("event_time"))
    return (d.filter(F.col("lateness_ms") > late_ms)
            .groupBy("routeId", F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("late_messages"), F.max("lateness_ms").alias("max_lateness_ms")))


def latest_vehicle_state(messages: DataFrame) -> DataFrame:
    cols = ["record_id", "routeId", "lat", "lon", "kph"]
    d = valid_changes(messages, ["r", "c", "u"]).filter(F.col("id").isNotNull())
    g = d.groupBy("id").agg(F.max(F.struct("event_time", "timestamp", "partition", "offset", *cols)).alias("b"))
    return g.select("id", *[F.col(f"b.{c}").alias(c) for c in cols], F.col("b.event_time").alias("event_time"))


def start_table_query(result: DataFrame, path: str, checkpoint: str, query_name: str,
                      keys: list[str] | None = None, available_now: bool = False,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Maintain the monitor's result table at ``path``.

    With ``keys`` (groups whose key never changes, such as a route and a fixed window) the query
    runs in update mode: each micro-batch writes only the groups it changed, as its own folder,
    and :func:`read_result_table` takes the newest row per key. Without keys (session windows,
    whose key changes when sessions merge) each micro-batch writes the complete result as a new
    folder, readers take the newest finished one, and this query removes those it wrote before the
    last two. Either way a replayed micro-batch overwrites its own output.
    """
    mode, written = ("update" if keys else "complete"), []

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{path}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        if not keys:
            written.append(folder)
            while len(written) > 2:
                files.remove_tree(result.sparkSession, written.pop(0))

    writer = (result.writeStream.queryName(query_name).outputMode(mode)
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    if available_now:
        writer = writer.trigger(availableNow=True)
    spark = result.sparkSession
    with shuffle_partitions(spark, state_partitions):
        return writer.start()


def read_result_table(spark, path: str, keys: list[str] | None = None) -> DataFrame:
    """The current result of a monitor written by :func:`start_table_query`."""
    if not keys:
        done = [int(d.split("=")[1]) for d in files.list_subdirs(spark, path)
                if d.startswith("batch_id=") and files.exists(spark, f"{path}/{d}/_SUCCESS")]
        return spark.read.parquet(f"{path}/batch_id={max(done)}")
    df = spark.read.parquet(path)
    cols = [c for c in df.columns if c != "batch_id"]
    others = [c for c in cols if c not in keys]
    newest = df.groupBy(*keys).agg(F.max(F.struct("batch_id", *others)).alias("_n"))
    return newest.select(*keys, *[F.col(f"_n.{c}").alias(c) for c in others]).select(*cols)


def start_dedup_query(messages: DataFrame, path: str, checkpoint: str, query_name: str,
                      available_now: bool = False, state_partitions: int | None = None) -> StreamingQuery:
    """Append each record once to Parquet files at ``path`` (exactly once through the sink log)."""
    out = dedup_landings(messages).select("topic", "partition", "offset", "key", "value", "timestamp")
    writer = (out.writeStream.queryName(query_name).format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    spark = messages.sparkSession
    with shuffle_partitions(spark, state_partitions):
        return writer.start()
