"""Structured Streaming jobs from the change topic: lake upsert and the development console."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakecdc.operators.envelope import decode_changes, extract_after_image, parse_envelope, decode_value
from lakecdc.operators.merge import change_rows
from lakecdc.schemas import DEFAULT_TOPIC, REPORT_COLUMNS
from lakecdc.sources.change_topic import for_topic
from lakecdc.session import shuffle_partitions
from lakecdc.sources.tables import spread
from lakecdc.table import files
from lakecdc.table.daily_commits import DailyCommits
from lakecdc.table.lake_table import LakeTable

# Reasons that are neither applied nor quarantined: deletes and tombstones are normal traffic.
SKIPPED_REASONS = ["ok", "delete", "tombstone"]


def quarantine_rows(decoded: DataFrame) -> DataFrame:
    """Invalid records with their reason and raw value, for inspection and replay."""
    return (decoded.filter(~F.col("reason").isin(SKIPPED_REASONS))
            .select("topic", "partition", "offset", "timestamp", "key", "value", "reason"))


def narrow_decoded(decoded: DataFrame) -> DataFrame:
    """The decoded columns that upserts and quarantine read; the raw value only where quarantined."""
    keep_value = F.when(~F.col("reason").isin(SKIPPED_REASONS), F.col("value"))
    return decoded.select("topic", "partition", "offset", "timestamp", "key", keep_value.alias("value"),
                          "reason", "op", "ts_ms", *REPORT_COLUMNS, "before_record_id", "before_routeId")


def upsert_batch_writer(table: LakeTable | DailyCommits, quarantine_path: str | None = None, keep_commits: int | None = 2):
    """The foreachBatch callback: decode, quarantine, then upsert the batch as commit ``batch_id``.

    The micro-batch is spread over the cluster's cores when its source split it into fewer
    tasks, decoded once and kept for both outputs. Errors are not caught: a failed batch fails
    the query and is replayed under the same id on restart, and the table's commit check turns
    an already-applied replay into a no-op. After each commit, what the newest ``keep_commits``
    commits no longer read is removed (None keeps everything).
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id in table.versions():
            return
        decoded = narrow_decoded(decode_changes(spread(batch))).persist()
        try:
            if quarantine_path:
                (quarantine_rows(decoded).write.mode("overwrite")
                 .parquet(f"{quarantine_path}/batch_id={batch_id}"))
            table.apply(change_rows(decoded, table.policy), batch_id)
            if keep_commits and isinstance(table, LakeTable):  # daily commits expire as they go
                table.expire(keep_commits)
        finally:
            decoded.unpersist()
    return write_batch


def resolve_start_position(spark, checkpoint: str, requested) -> dt.datetime | None:
    """The start position of the query owning ``checkpoint``, fixed when the checkpoint is new.

    ``requested`` is "earliest", "latest" (the current time) or a timestamp standing for the
    moment the query is first started at "latest". A new checkpoint records the resolved
    position beside itself; a restart reads it back and ignores ``requested``, as a Kafka
    source ignores ``startingOffsets`` once it has committed offsets.
    """
    marker = f"{checkpoint.rstrip('/')}_start_position"
    if files.exists(spark, f"{marker}/_SUCCESS"):
        row = spark.read.schema("start timestamp").json(marker).collect()[0]
        return row.start
    if requested in (None, "earliest"):
        start = None
    elif requested == "latest":
        start = dt.datetime.now(dt.timezone.utc)
    else:
        start = requested
    spark.createDataFrame([(start,)], "start timestamp").coalesce(1).write.mode("overwrite").json(marker)
    return start


def start_topic_to_lake(
    messages: DataFrame,
    table: LakeTable | DailyCommits | Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    query_name: str = "topic_to_lake",
    topic: str | None = DEFAULT_TOPIC,
    quarantine_path: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    start_position="earliest",
    merge_partitions: int | None = None,
    keep_commits: int | None = 2,
) -> StreamingQuery:
    """Start the named streaming query that decodes the topic and upserts into ``table``.

    ``table`` is a :class:`LakeTable`, :class:`DailyCommits` on one, or a function of (micro-batch, batch id) that writes to another
    table format. Merges run with ``merge_partitions`` shuffle partitions, by default the session's.

    With the default trigger it runs micro-batches until stopped; ``available_now`` processes
    what has landed and stops. Progress lives in ``checkpoint``: a restart resumes after the
    last committed batch and ignores any new start position. For a landed-file topic,
    ``start_position`` "latest" (or a moment) skips every record that landed at or before it.
    """
    start = resolve_start_position(messages.sparkSession, checkpoint, start_position)
    if start is not None:
        messages = messages.filter(F.col("timestamp") > F.lit(start))
    writer = (for_topic(messages, topic).writeStream.queryName(query_name)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_batch_writer(table, quarantine_path, keep_commits)
                            if isinstance(table, (LakeTable, DailyCommits)) else table))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    spark = messages.sparkSession
    with shuffle_partitions(spark, merge_partitions):
        return writer.start()


def flattened_after_images(messages: DataFrame, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """One row of the twelve after-image fields per message; nulls for anything unreadable."""
    return extract_after_image(parse_envelope(decode_value(for_topic(messages, topic))))


def start_console(messages: DataFrame, *, topic: str | None = DEFAULT_TOPIC, fmt: str = "console",
                  query_name: str | None = None, truncate: bool = False, options: dict | None = None) -> StreamingQuery:
    """Development run: print each micro-batch's flattened rows in append mode, no checkpoint.

    Another ``fmt``, with its ``options``, sends the same rows elsewhere."""
    writer = flattened_after_images(messages, topic).writeStream.format(fmt).outputMode("append").options(**(options or {}))
    if query_name:
        writer = writer.queryName(query_name)
    if fmt == "console":
        writer = writer.option("truncate", str(truncate).lower())
    return writer.start()
