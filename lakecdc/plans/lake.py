"""Lake-table jobs over the change topic: streaming upserts, batch state, time travel, serving."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecdc.functions.times import millis_to_date
from lakecdc.operators.envelope import decode_changes
from lakecdc.operators.merge import (DEFAULT_POLICY, STRICT_POLICY, UpsertPolicy, change_rows,
                                     current_state, latest_per_key)
from lakecdc.schemas import DEFAULT_TOPIC, REPORT_COLUMNS, SERVING_COLUMNS
from lakecdc.session import run_dir, use_utc
from lakecdc.sources.change_topic import for_topic, read_change_stream
from lakecdc.sources.tables import change_messages, landed_path, spread
from lakecdc.streaming.topic_to_lake import start_topic_to_lake
from lakecdc.table.lake_table import LakeTable

UTC = dt.timezone.utc


def topic_messages(spark: SparkSession, base: str, topic: str | None = DEFAULT_TOPIC,
                   until=None, after=None) -> DataFrame:
    """Landed records of one topic (all topics if None), optionally bounded by broker time.

    The bounds are plain column filters, so they reach the Parquet scan.
    """
    msgs = for_topic(change_messages(spark, base), topic)
    if until is not None:
        msgs = msgs.filter(F.col("timestamp") <= F.lit(until))
    if after is not None:
        msgs = msgs.filter(F.col("timestamp") > F.lit(after))
    return spread(msgs)


def decoded_topic(spark: SparkSession, base: str, topic: str | None = DEFAULT_TOPIC,
                  until=None, after=None) -> DataFrame:
    """Decoded and classified change records of one topic."""
    return decode_changes(topic_messages(spark, base, topic, until, after))


def lake_state(spark: SparkSession, base: str, policy: UpsertPolicy = DEFAULT_POLICY,
               until=None, columns: list[str] | None = None) -> DataFrame:
    """The lake table after every change up to ``until`` (broker time, inclusive), batch form;
    with ``columns``, only those columns and the key."""
    return current_state(decoded_topic(spark, base, DEFAULT_TOPIC, until=until), policy, columns)


def stream_to_lake(spark: SparkSession, base: str, policy: UpsertPolicy = DEFAULT_POLICY,
                   name: str = "topic_to_lake", start_position="earliest") -> tuple[LakeTable, str]:
    """Run the topic-to-lake stream over the landed topic until it is drained; return the table."""
    use_utc(spark)
    work = run_dir(spark, name)
    table = LakeTable(spark, f"{work}/lake", policy)
    stream = read_change_stream(spark, path=landed_path(spark, base, "change_messages"), file_glob=None)
    query = start_topic_to_lake(stream, table, f"{work}/checkpoint", query_name=f"{name}_{work[-12:]}",
                                quarantine_path=f"{work}/quarantine", available_now=True,
                                start_position=start_position)
    query.awaitTermination()
    return table, work


def topic_to_lake_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the topic into a route-partitioned lake table (defaults) and return the table."""
    table, _ = stream_to_lake(spark, base, DEFAULT_POLICY, "topic_to_lake")
    return table.read()


def lake_upsert_event_time_order(spark: SparkSession, base: str) -> DataFrame:
    """Upsert where the greatest event_time wins per (routeId, record_id)."""
    table, _ = stream_to_lake(spark, base, UpsertPolicy(ordering="event_time"), "upsert_event_time")
    return table.read()


def lake_upsert_global_keys(spark: SparkSession, base: str) -> DataFrame:
    """Upsert with record_id as a table-wide key: a moved row leaves its old route."""
    table, _ = stream_to_lake(spark, base, UpsertPolicy(key_scope="global"), "upsert_global")
    return table.read()


def lake_upsert_apply_deletes(spark: SparkSession, base: str) -> DataFrame:
    """Upsert that applies delete events, keyed by (routeId, record_id)."""
    table, _ = stream_to_lake(spark, base, UpsertPolicy(deletes="apply"), "upsert_deletes")
    return table.read()


def lake_upsert_strict(spark: SparkSession, base: str) -> DataFrame:
    """Table-wide keys, newest event time wins, deletes applied."""
    table, _ = stream_to_lake(spark, base, STRICT_POLICY, "upsert_strict")
    return table.read()


# ----- serving ---------------------------------------------------------------------------------

def route_summary(lake: DataFrame) -> DataFrame:
    """Reports, vehicles, summed speed and latest insert time per route of a lake table."""
    return lake.groupBy("routeId").agg(
        F.count(F.lit(1)).alias("reports"),
        F.countDistinct("id").alias("vehicles"),
        F.sum("kph").cast("bigint").alias("sum_kph"),
        F.max("event_time").alias("last_event_time"),
    )


def lake_route_summary(spark: SparkSession, base: str) -> DataFrame:
    """Flagship serving query over the lake table the topic yields."""
    return route_summary(lake_state(spark, base, columns=["id", "kph", "event_time"]))


def serving_projection(lake: DataFrame) -> DataFrame:
    """Serving column order, with the insert time as a UTC calendar date."""
    return lake.select(*[millis_to_date(F.col(c)).alias(c) if c == "event_time" else F.col(c)
                         for c in SERVING_COLUMNS])


def register_serving_view(spark: SparkSession, table: LakeTable, name: str = "bus_status_serving") -> DataFrame:
    """Register the newest committed table data as a SQL view in serving form."""
    view = serving_projection(table.read())
    view.createOrReplaceTempView(name)
    return spark.table(name)


def lake_serving_view(spark: SparkSession, base: str) -> DataFrame:
    table, _ = stream_to_lake(spark, base, DEFAULT_POLICY, "serving")
    return register_serving_view(spark, table)


def lake_sql_access(spark: SparkSession, base: str) -> DataFrame:
    """Expose the lake table as a SQL view and answer a dashboard question with SQL over it."""
    table, _ = stream_to_lake(spark, base, DEFAULT_POLICY, "sql_access")
    table.read().createOrReplaceTempView("bus_lake")
    return spark.sql(DASHBOARD_ROUTE_DIRECTION_SQL)


# Dashboard query: per route and direction, live reports, vehicles, mean speed and last insert.
DASHBOARD_ROUTE_DIRECTION_SQL = """
SELECT routeId, directionId,
       count(*) AS reports,
       count(DISTINCT id) AS vehicles,
       avg(kph) AS avg_kph,
       timestamp_millis(max(event_time)) AS last_report
FROM bus_lake
GROUP BY routeId, directionId
"""


# ----- time travel and incremental reads --------------------------------------------------------

AS_OF_T = dt.datetime(2026, 4, 9, 12, 0, 0, tzinfo=UTC)
SINCE_T1 = dt.datetime(2026, 4, 9, 0, 0, 0, tzinfo=UTC)
SINCE_T2 = dt.datetime(2026, 4, 10, 0, 0, 0, tzinfo=UTC)
START_LATEST_T = dt.datetime(2026, 4, 10, 0, 0, 0, tzinfo=UTC)


def state_as_of(spark: SparkSession, base: str, at: dt.datetime, policy: UpsertPolicy = DEFAULT_POLICY) -> DataFrame:
    """The lake table as it stood at ``at``: only records that had landed by then count.

    The time bound is a plain filter on broker time, so it reaches the Parquet scan.
    """
    return lake_state(spark, base, policy, until=at)


def state_as_of_time(spark: SparkSession, base: str) -> DataFrame:
    return state_as_of(spark, base, AS_OF_T)


def changes_between(spark: SparkSession, base: str, t1: dt.datetime, t2: dt.datetime,
                    policy: UpsertPolicy = DEFAULT_POLICY) -> DataFrame:
    """Rows of the table at ``t2`` that were inserted or changed since ``t1``.

    One scan up to ``t2`` and one grouped pass compute both states: the winner over all records
    and the winner over records landed by ``t1``.
    """
    rows = change_rows(decoded_topic(spark, base, DEFAULT_TOPIC, until=t2), policy)
    keys = policy.identity
    payload = [c for c in rows.columns if c not in keys]
    best = F.struct(*[F.col(c) for c in ["_order"] + [p for p in payload if p != "_order"]])
    early = F.when(F.col("_order.ts") <= F.lit(t1), best)
    agg = rows.groupBy(*keys).agg(F.max(best).alias("s2"), F.max(early).alias("s1"))
    live2 = agg.filter(~F.col("s2._deleted"))
    s1_live = F.col("s1").isNotNull() & ~F.col("s1._deleted")
    differs = F.lit(False)
    for c in REPORT_COLUMNS:
        if c in keys:
            continue
        differs = differs | ~F.col(f"s2.{c}").eqNullSafe(F.col(f"s1.{c}"))
    change = F.when(~s1_live, "insert").when(differs, "update")
    return (live2.withColumn("change", change).filter(F.col("change").isNotNull())
            .select(F.col("s2.routeId").alias("routeId") if "routeId" not in keys else F.col("routeId"),
                    "record_id", "change",
                    F.col("s2.id").alias("id"), F.col("s2.kph").alias("kph"),
                    F.col("s2.event_time").alias("event_time")))


def changes_since_time(spark: SparkSession, base: str) -> DataFrame:
    return changes_between(spark, base, SINCE_T1, SINCE_T2)


def start_position_latest(spark: SparkSession, base: str) -> DataFrame:
    """A new topic-to-lake stream started at 'latest' at a fixed moment: only records landing
    after it are applied."""
    table, _ = stream_to_lake(spark, base, DEFAULT_POLICY, "start_latest", start_position=START_LATEST_T)
    return table.read()


def lake_state_after(spark: SparkSession, base: str, start: dt.datetime,
                     policy: UpsertPolicy = DEFAULT_POLICY) -> DataFrame:
    return current_state(decoded_topic(spark, base, DEFAULT_TOPIC, after=start), policy)


def latest_per_key_in_batch(spark: SparkSession, base: str) -> DataFrame:
    """Per hourly micro-batch, one change per (routeId, record_id): the greatest event_time."""
    rows = decoded_topic(spark, base).filter(F.col("reason") == "ok").select(
        F.date_trunc("hour", "timestamp").alias("batch_start"), "record_id", "routeId", "id", "kph",
        "event_time", "partition", "offset",
        F.struct("event_time", "timestamp", "partition", "offset").alias("_order"))
    best = latest_per_key(rows, ["batch_start", "routeId", "record_id"])
    return best.select("batch_start", "record_id", "routeId", "id", "kph", "event_time", "partition", "offset")
