"""Audits of the landed change topic: classification, delivery, lateness, drift and hot keys.

Each audit decodes the topic once and reduces it with grouped aggregations. Duplicate landings
of a record (same topic, partition and offset) are removed on narrow projections, after
decoding, so the raw values are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecdc.functions.json_types import probe, probed_value
from lakecdc.operators.envelope import decode_changes
from lakecdc.operators.stats import nearest_rank_percentiles
from lakecdc.plans.lake import decoded_topic, topic_messages
from lakecdc.schemas import DEFAULT_DATABASES, DEFAULT_TOPIC, REPORT_COLUMNS, REPORT_FIELDS
from lakecdc.session import run_dir

RECORD_KEY = ["topic", "partition", "offset"]
LATE_MS = 600_000


def once_per_record(df: DataFrame) -> DataFrame:
    """One row per landed record: copies of a (topic, partition, offset) are identical."""
    return df.dropDuplicates(RECORD_KEY)


def classify_change_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every landed record of every topic with its op, key and first failing check.

    The records that are not ``ok`` are also written, with their raw key and value, as a quarantine table."""
    return classify_to(decoded_topic(spark, base, topic=None), run_dir(spark, "classified"))


def classify_to(decoded: DataFrame, path: str) -> DataFrame:
    """Write the class of each decoded record to ``path``, split by ``quarantined``, and return the classes.

    The folder ``quarantined=true`` is the quarantine table: every record that is not ``ok``, with its raw value."""
    record_id = F.when(F.col("op") == "d", F.col("before_record_id")).otherwise(F.col("record_id"))
    bad = F.col("reason") != "ok"
    records = once_per_record(decoded.select(
        "topic", "partition", "offset", "op", record_id.alias("record_id"), "reason", F.when(bad, F.col("key")).alias("key"),
        F.when(bad, F.col("value")).alias("value"), bad.alias("quarantined")))
    records.write.partitionBy("quarantined").parquet(path)
    return (decoded.sparkSession.read.schema(records.schema).parquet(path)
            .select("topic", "partition", "offset", "op", "record_id", "reason"))


def partition_offset_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: landings, distinct offsets, duplicate rows and offset gaps."""
    m = topic_messages(spark, base, topic=None)
    agg = m.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("landed"),
        F.countDistinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    return agg.select(
        "topic", "partition", "landed", "distinct_offsets",
        (F.col("landed") - F.col("distinct_offsets")).alias("duplicate_rows"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing_offsets"),
        "first_ts", "last_ts")


def _payload_fingerprint() -> F.Column:
    """Canonical text of the payload without ts_ms: variant objects keep keys sorted, so two
    payloads equal as JSON (key order ignored) give the same text."""
    fields = F.try_variant_get(F.col("envelope"), "$.payload", "map<string,variant>")
    kept = F.map_filter(fields, lambda k, v: k != "ts_ms")
    entries = F.array_sort(F.map_entries(F.transform_values(kept, lambda k, v: F.to_json(v))))
    return F.to_json(entries)


def redelivered_messages(spark: SparkSession, base: str) -> DataFrame:
    """Envelopes re-sent under new offsets: same topic and payload apart from ts_ms."""
    d = decoded_topic(spark, base, topic=None)
    is_payload = F.try_variant_get(F.col("envelope"), "$.payload", "struct<op:variant>").isNotNull()
    recs = (d.filter(F.col("envelope_is_object") & is_payload)
            .select("topic", "partition", "offset", "timestamp", F.sha2(_payload_fingerprint(), 256).alias("fp")))
    recs = once_per_record(recs)
    groups = recs.groupBy("topic", "fp").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    return groups.filter(F.col("copies") >= 2).select(
        "topic", F.col("first.partition").alias("first_partition"), F.col("first.offset").alias("first_offset"),
        "copies", "first_ts", "last_ts")


def _main_topic_changes(spark: SparkSession, base: str) -> DataFrame:
    return decoded_topic(spark, base, DEFAULT_TOPIC)


def key_change_counts(spark: SparkSession, base: str, top: int = 100) -> DataFrame:
    """The most frequently changed report keys (hot keys that skew upserts), ranked."""
    d = _main_topic_changes(spark, base).filter(F.col("reason").isin("ok", "delete"))
    key = F.when(F.col("op") == "d", F.col("before_record_id")).otherwise(F.col("record_id"))
    recs = once_per_record(d.select("topic", "partition", "offset", "timestamp", "op", key.alias("record_id")))
    per_key = (recs.filter(F.col("record_id").isNotNull()).groupBy("record_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("op") == "u", 1)).alias("updates"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")))
    best = per_key.orderBy(F.desc("changes"), F.asc("record_id")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("changes"), F.asc("record_id")))
    return best.select(rank.cast("int").alias("rank"), "record_id", "changes", "updates", "first_ts", "last_ts")


def _valid_inserts(spark: SparkSession, base: str) -> DataFrame:
    d = _main_topic_changes(spark, base).filter((F.col("reason") == "ok") & (F.col("op") == "c"))
    lag = F.unix_millis("timestamp") - F.col("event_time")
    return once_per_record(d.select("topic", "partition", "offset", "timestamp", "record_id", "routeId",
                                    lag.alias("lag_ms")))


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Inserts that reached the topic more than ten minutes after their row's insert time."""
    return (_valid_inserts(spark, base).filter(F.col("lag_ms") > LATE_MS)
            .select("topic", "partition", "offset", "record_id", "routeId", F.col("lag_ms").alias("lateness_ms")))


def capture_lag_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Per broker hour: insert count and min, median, 95th percentile and max capture delay,
    all from one pass of (hour, delay) counts."""
    ins = _valid_inserts(spark, base).withColumn("hour", F.date_trunc("hour", "timestamp"))
    pct = nearest_rank_percentiles(ins, ["hour"], "lag_ms", {"p50_lag_ms": 50, "p95_lag_ms": 95})
    return pct.select("hour", F.col("_total").alias("messages"), F.col("_min").alias("min_lag_ms"),
                      "p50_lag_ms", "p95_lag_ms", F.col("_max").alias("max_lag_ms"))


def stale_update_detection(spark: SparkSession, base: str) -> DataFrame:
    """Updates carrying an event_time older than one the key already had when they arrived.

    The running maximum per key is split by broker hour: a window inside each (key, hour), and
    a prefix maximum over the key's hourly maxima joined back. A key with a huge share of the
    traffic is spread over many tasks and the result stays exact. Both branches start from the
    same shuffle, which Spark computes once.
    """
    d = _main_topic_changes(spark, base).filter(F.col("reason") == "ok")
    recs = once_per_record(d.select("topic", "partition", "offset", "timestamp", "op", "record_id", "event_time"))
    recs = recs.withColumn("_hour", F.date_trunc("hour", "timestamp"))
    in_hour = Window.partitionBy("record_id", "_hour")
    running = in_hour.orderBy("timestamp", "partition", "offset").rowsBetween(Window.unboundedPreceding, -1)
    timed = (recs.withColumn("_in_hour", F.max("event_time").over(running))
             .withColumn("_hour_max", F.max("event_time").over(in_hour)))
    hourly = timed.groupBy("record_id", "_hour").agg(F.max("_hour_max").alias("_hmax"))
    earlier = Window.partitionBy("record_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hourly = hourly.withColumn("_before_hour", F.max("_hmax").over(earlier)).drop("_hmax")
    flagged = (timed.join(hourly, ["record_id", "_hour"])
               .withColumn("prior_max_event_time", F.greatest("_before_hour", "_in_hour")))
    return (flagged.filter((F.col("op") == "u") & F.col("prior_max_event_time").isNotNull()
                           & (F.col("event_time") < F.col("prior_max_event_time")))
            .select("partition", "offset", "record_id", "event_time", "prior_max_event_time"))


def route_moves(spark: SparkSession, base: str) -> DataFrame:
    """Updates that move a report to another route partition."""
    d = _main_topic_changes(spark, base).filter(
        (F.col("reason") == "ok") & (F.col("op") == "u") & F.col("before_routeId").isNotNull()
        & (F.col("before_routeId") != F.col("routeId")))
    return once_per_record(d.select("topic", "partition", "offset", "record_id",
                                    F.col("before_routeId").alias("from_route"), F.col("routeId").alias("to_route"),
                                    "timestamp")).drop("topic")


def delete_audit(spark: SparkSession, base: str) -> DataFrame:
    """Each delete: is a tombstone for its key behind it, and is the key re-inserted later?

    One decode of the topic and two windows over its narrow rows: the last tombstone offset
    per (topic, partition, message key), then the last valid upsert per record key.
    """
    d = _main_topic_changes(spark, base)
    is_delete = (F.col("reason") == "delete") & F.col("before_record_id").isNotNull()
    is_tomb = F.col("value").isNull() & F.col("key").isNotNull()
    is_upsert = F.col("reason") == "ok"
    rows = once_per_record(
        d.filter(is_delete | is_tomb | is_upsert)
        .select("topic", "partition", "offset", "timestamp", "key", is_delete.alias("_del"), is_tomb.alias("_tomb"),
                is_upsert.alias("_up"),
                F.when(is_delete, F.col("before_record_id")).otherwise(F.col("record_id")).alias("record_id")))
    by_key = Window.partitionBy("topic", "partition", "key")
    by_record = Window.partitionBy("record_id")
    order = F.struct("timestamp", "partition", "offset")
    marked = (rows.withColumn("_last_tomb", F.max(F.when(F.col("_tomb"), F.col("offset"))).over(by_key))
              .filter(~F.col("_tomb"))  # tombstones carry no record id and would share one window
              .withColumn("_last_up", F.max(F.when(F.col("_up"), order)).over(by_record)))
    return marked.filter("_del").select(
        "partition", "offset", "record_id",
        F.coalesce(F.col("key").isNotNull() & (F.col("_last_tomb") > F.col("offset")), F.lit(False)).alias("has_tombstone"),
        F.coalesce(F.col("_last_up") > order, F.lit(False)).alias("reinserted"))


def envelope_field_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Schema drift of the row image: unknown, missing and wrongly typed fields."""
    d = decoded_topic(spark, base, topic=None)
    after = F.try_variant_get(F.col("envelope"), "$.payload.after", "map<string,variant>")
    declared = F.array(*[F.lit(n) for n in REPORT_COLUMNS])
    recs = d.filter(F.col("envelope_is_object")).select("topic", "partition", "offset", "timestamp",
                                                         "envelope", after.alias("after"))
    recs = recs.filter(F.col("after").isNotNull())
    unknown = F.transform(F.array_except(F.map_keys("after"), declared),
                          lambda k: F.struct(F.lit("unknown_field").alias("anomaly"), k.alias("field")))
    per_field = []
    for n, t in REPORT_FIELDS:
        p = probe(F.col("after").getItem(n), t)
        tag = p.getField("tag")
        wrong = tag.isNotNull() & (tag != "VOID") & probed_value(p, t).isNull()
        per_field.append(F.when(tag.isNull(), F.struct(F.lit("missing_field").alias("anomaly"), F.lit(n).alias("field")))
                         .when(wrong, F.struct(F.lit("wrong_type").alias("anomaly"), F.lit(n).alias("field"))))
    anomalies = F.concat(unknown, F.filter(F.array(*per_field), lambda x: x.isNotNull()))
    exploded = recs.select("topic", "partition", "offset", "timestamp", F.explode(anomalies).alias("a"))
    return (exploded.groupBy(F.col("a.anomaly").alias("anomaly"), F.col("a.field").alias("field"))
            .agg(F.countDistinct("topic", "partition", "offset").alias("records"),
                 F.min("timestamp").alias("first_ts")))


def route_changes(decoded: DataFrame, databases: list[str] = DEFAULT_DATABASES) -> DataFrame:
    """Keep records whose source database is included and name their topic server.database.table."""
    env = F.col("envelope")
    src = F.try_variant_get(env, "$.payload.source", "struct<name:variant,db:variant,table:variant>")
    name = probed_value(probe(src.getField("name"), "string"), "string")
    db = probed_value(probe(src.getField("db"), "string"), "string")
    table = probed_value(probe(src.getField("table"), "string"), "string")
    keep = F.col("envelope_is_object") & src.isNotNull() & db.isin(databases)
    return decoded.filter(keep).select("topic", "partition", "offset",
                                       F.concat(name, F.lit("."), db, F.lit("."), table).alias("routed_topic"), "op")


def route_change_topics(spark: SparkSession, base: str) -> DataFrame:
    return once_per_record(route_changes(decoded_topic(spark, base, topic=None)))


def approx_heavy_routes(spark: SparkSession, base: str, threshold: float = 0.05, rsd: float = 0.01) -> DataFrame:
    """Routes carrying at least ``threshold`` of the change traffic, from mergeable sketches.

    Distinct records per route are estimated with HyperLogLog++ (relative error ``rsd``), built
    map-side: no row, not even a record key, is shuffled, and a hot route costs one sketch per
    task. Routes are reported from a cut-off a tenth below ``threshold`` so estimation error
    cannot hide a heavy route.
    """
    d = _main_topic_changes(spark, base).filter(F.col("reason") == "ok")
    per_route = d.groupBy("routeId").agg(
        F.approx_count_distinct(F.struct("partition", "offset"), rsd).alias("n"))
    total = Window.partitionBy()
    shares = per_route.withColumn("share_est", F.col("n") / F.sum("n").over(total))
    return shares.filter(F.col("share_est") >= threshold * 0.9).select("routeId", "share_est")
