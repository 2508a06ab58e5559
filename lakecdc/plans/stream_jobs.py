"""Registered runs of the streaming jobs over a landed topic or feed: each starts the stream,
drains what has landed (available-now trigger), stops, and returns the table it maintained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecdc.schemas import CHANGE_MESSAGE_SCHEMA
from lakecdc.session import run_dir, use_utc
from lakecdc.sources.change_topic import read_change_stream
from lakecdc.sources.tables import landed_path
from lakecdc.streaming import monitors as M
from lakecdc.streaming.topic_to_lake import flattened_after_images, start_console


def _stream(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_change_stream(spark, path=landed_path(spark, base, "change_messages"), file_glob=None)


def _run_table_query(spark: SparkSession, base: str, name: str, build, keys: list[str] | None = None) -> DataFrame:
    work = run_dir(spark, name)
    q = M.start_table_query(build(_stream(spark, base)), f"{work}/result", f"{work}/checkpoint",
                            f"{name}_{work[-12:]}", keys=keys, available_now=True)
    q.awaitTermination()
    return M.read_result_table(spark, f"{work}/result", keys)


def stream_route_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Live reports and vehicles per route in five-minute event-time windows."""
    return _run_table_query(spark, base, "route_window_counts", M.route_window_counts, ["routeId", "window_start"])


def stream_vehicle_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Live trip sessions per vehicle, closed after ten minutes without a report."""
    return _run_table_query(spark, base, "vehicle_sessions", M.vehicle_sessions)


def stream_late_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Per route and broker hour, inserts that reached the topic more than ten minutes late."""
    return _run_table_query(spark, base, "late_alerts", M.late_alerts, ["routeId", "hour"])


def stream_latest_vehicle_state(spark: SparkSession, base: str) -> DataFrame:
    """Each vehicle's latest known report, kept up to date from the change stream."""
    return _run_table_query(spark, base, "latest_vehicle_state", M.latest_vehicle_state, ["id"])


def stream_dedup_messages(spark: SparkSession, base: str) -> DataFrame:
    """The topic with repeated landings dropped, everything else kept."""
    work = run_dir(spark, "dedup")
    q = M.start_dedup_query(_stream(spark, base), f"{work}/out", f"{work}/checkpoint",
                            f"dedup_{work[-12:]}", available_now=True)
    q.awaitTermination()
    return spark.read.schema(CHANGE_MESSAGE_SCHEMA).parquet(f"{work}/out").select(
        "topic", "partition", "offset", "key", "value", "timestamp")


def topic_to_console(spark: SparkSession, base: str, sink: str = "parquet") -> DataFrame:
    """Development run: the flattened after image of every record, one row per record.

    Prints to the console with ``sink="console"`` and returns no rows then; by default the rows go through files,
    so that they can be returned without passing through the driver.
    """
    work = run_dir(spark, "console")
    stream = M.dedup_landings(_stream(spark, base))
    files = {"path": f"{work}/rows", "checkpointLocation": f"{work}/checkpoint"} if sink == "parquet" else None
    q = start_console(stream, fmt=sink, query_name=f"console_{work[-12:]}", options=files)
    q.processAllAvailable()
    q.stop()
    schema = flattened_after_images(_stream(spark, base)).schema
    return spark.read.schema(schema).parquet(f"{work}/rows") if files else spark.createDataFrame([], schema)
