"""Change capture by snapshot comparison, and publication of change envelopes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecdc.schemas import CHANGE_MESSAGE_SCHEMA, DEFAULT_TOPIC, STATUS_COLUMNS
from lakecdc.table.files import exists


def capture_changes(old: DataFrame, new: DataFrame, key: str = "record_id",
                    columns: list[str] = STATUS_COLUMNS) -> DataFrame:
    """Row changes between two snapshots of a keyed table.

    One row per key whose rows differ: ``op`` is c (only in ``new``), d (only in ``old``) or u
    (in both with any column different, nulls comparing equal). ``changed_columns`` names the
    differing columns of an update in table order (empty for c and d); ``before`` and ``after``
    are the row images. Comparing two snapshots sees net changes only.
    """
    o = old.select(F.col(key).alias("_k"), F.struct(*columns).alias("before"))
    n = new.select(F.col(key).alias("_k"), F.struct(*columns).alias("after"))
    j = o.join(n, "_k", "full_outer")
    diffs = F.filter(F.array(*[F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c))
                               for c in columns]), lambda x: x.isNotNull())
    op = (F.when(F.col("before").isNull(), "c").when(F.col("after").isNull(), "d")
          .when(F.size(diffs) > 0, "u"))
    out = j.select(F.col("_k").alias(key), op.alias("op"),
                   F.when(op == "u", diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
                   "before", "after")
    return out.filter(F.col("op").isNotNull())


def envelope_image(image: Column) -> Column:
    """A table row as the envelope carries it: booleans as 0/1, times as epoch milliseconds."""
    fields = []
    for c in STATUS_COLUMNS:
        v = image.getField(c)
        if c == "predictable":
            v = v.cast("int")
        elif c == "event_time":
            v = F.unix_millis(v)
        fields.append(v.alias(c))
    return F.when(image.isNotNull(), F.struct(*fields))


def publish_changes(changes: DataFrame, captured_at: dt.datetime, *, server: str = "dbserver1", database: str = "demo",
                    table: str = "bus_status", partitions: int = 6, first_offset: int = 0, topic: str | None = None) -> DataFrame:
    """Wrap each change in a JSON envelope, as rows with the columns of the Kafka source/sink.

    Null fields are written explicitly. ``captured_at`` is when the changes were found: it orders a
    delete after the insert that an earlier capture published. Offsets increase within each
    output task from ``first_offset`` (:func:`next_offset` of a topic that already holds records);
    a Kafka sink assigns its own.
    """
    topic = topic or f"{server}.{database}.{table}"
    capture_ms = F.lit(int(captured_at.timestamp() * 1000)).cast("bigint")
    payload = F.struct(
        envelope_image(F.col("before")).alias("before"),
        envelope_image(F.col("after")).alias("after"),
        F.struct(F.lit(server).alias("name"), F.lit(database).alias("db"), F.lit(table).alias("table")).alias("source"),
        F.col("op").alias("op"),
        capture_ms.alias("ts_ms"),
        F.lit(None).cast("string").alias("transaction"))
    value = F.to_json(F.struct(payload.alias("payload")), {"ignoreNullFields": "false"})
    key = F.to_json(F.struct(F.col("record_id")))
    return changes.select(
        key.cast("binary").alias("key"), value.cast("binary").alias("value"), F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64("record_id"), F.lit(partitions)).cast("int").alias("partition"),
        (F.lit(first_offset) + F.monotonically_increasing_id()).alias("offset"),
        F.timestamp_millis(capture_ms).alias("timestamp"), F.lit(0).alias("timestampType"))


def next_offset(spark: SparkSession, path: str) -> int:
    """The first offset above all those landed at ``path`` (0 for a new topic)."""
    if not exists(spark, path):
        return 0
    last = spark.read.schema(CHANGE_MESSAGE_SCHEMA).parquet(path).agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def write_topic(messages: DataFrame, path: str | None = None, *, bootstrap_servers: str | None = None,
                topic: str = DEFAULT_TOPIC) -> None:
    """Land messages: to Kafka when servers are given, else append as Parquet files at ``path``."""
    if bootstrap_servers:
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
    else:
        messages.write.mode("append").parquet(path)
