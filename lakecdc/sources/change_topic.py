"""The change topic as a stream (Kafka) or as landed Parquet files with the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecdc.schemas import CHANGE_MESSAGE_SCHEMA
from lakecdc.session import use_utc


def read_change_stream(
    spark: SparkSession,
    *,
    fmt: str = "parquet",
    path: str | None = None,
    file_glob: str | None = "change_messages*.parquet",
    topic: str | None = None,
    bootstrap_servers: str | None = None,
    starting_offsets: str = "earliest",
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = 100_000_000_000,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the change topic as an unbounded table with Kafka's columns.

    ``fmt="kafka"`` subscribes to ``topic`` on ``bootstrap_servers`` from ``starting_offsets``
    (the Kafka connector must be on the classpath). ``fmt="parquet"`` follows a landing folder
    whose files hold the same columns, one file per landed chunk, picked up in arrival order;
    without ``file_glob`` every file under ``path`` belongs to the topic. A backlog is read in
    micro-batches of at most ``max_bytes_per_trigger`` of files, or ``max_files_per_trigger`` if given.
    """
    use_utc(spark)
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting_offsets))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load()
    reader = spark.readStream.schema(CHANGE_MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.format(fmt).load(path)


def for_topic(messages: DataFrame, topic: str | None) -> DataFrame:
    """Keep one topic's records (all topics when ``topic`` is None)."""
    return messages if topic is None else messages.filter(F.col("topic") == topic)
