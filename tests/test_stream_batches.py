"""Streams fed in several micro-batches: duplicates across batches, restarts."""

from pyspark.sql import functions as F
from lakecdc.plans import table_ops as T
from lakecdc.schemas import CHANGE_MESSAGE_SCHEMA
from lakecdc.session import run_dir
from lakecdc.sources.change_topic import read_change_stream
from lakecdc.sources.tables import change_messages
from lakecdc.streaming import monitors as M
from tests.compare import rows_of_spark


def _split(df, folder, key, parts):
    for i in range(parts):
        df.filter(F.pmod(F.col(key), F.lit(parts)) == i).coalesce(1).write.parquet(f"{folder}/part={i:02d}")


def test_dedup_stream_across_batches(spark, odd):
    landing = run_dir(spark, "dedup_landing")
    msgs = change_messages(spark, odd)
    _split(msgs, landing, "offset", 3)
    work = run_dir(spark, "dedup_test")
    stream = read_change_stream(spark, path=landing, file_glob="*.parquet", max_files_per_trigger=1)
    stream = spark.readStream.schema(CHANGE_MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(landing)
    M.start_dedup_query(stream, f"{work}/out", f"{work}/cp", "dedup_test", available_now=True).awaitTermination()
    out = spark.read.parquet(f"{work}/out")
    want = msgs.select("topic", "partition", "offset", "key", "value", "timestamp").distinct()
    assert rows_of_spark(out.select(*want.columns)) == rows_of_spark(want)


def test_update_mode_monitors_across_batches_equal_one_shot(spark, odd):
    from lakecdc.plans import expected_sql as X
    from tests.compare import assert_same, duck

    landing = run_dir(spark, "monitor_landing")
    _split(change_messages(spark, odd), landing, "offset", 3)
    cases = [(M.route_window_counts, ["routeId", "window_start"], X.STREAM_ROUTE_WINDOW_COUNTS_SQL),
             (M.late_alerts, ["routeId", "hour"], X.STREAM_LATE_ALERTS_SQL),
             (M.latest_vehicle_state, ["id"], X.STREAM_LATEST_VEHICLE_STATE_SQL),
             (M.vehicle_sessions, None, X.STREAM_VEHICLE_SESSIONS_SQL)]
    for build, keys, sql in cases:
        work = run_dir(spark, "monitor")
        stream = (spark.readStream.schema(CHANGE_MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(landing))
        M.start_table_query(build(stream), f"{work}/out", f"{work}/cp", f"m_{work[-12:]}", keys=keys,
                            available_now=True).awaitTermination()
        assert_same(M.read_result_table(spark, f"{work}/out", keys), duck(odd), sql, build.__name__)
