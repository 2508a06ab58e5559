"""Lake-table behaviour: stream equals batch, batch boundaries do not matter, replays and
restarts change nothing, retention keeps what the newest commits read."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakecdc.operators.envelope import decode_changes
from lakecdc.operators.merge import DEFAULT_POLICY, STRICT_POLICY, UpsertPolicy, change_rows
from lakecdc.plans import expected_sql as X
from lakecdc.plans import feed_sql as FX
from lakecdc.plans import lake as L
from lakecdc.plans import table_ops as T
from lakecdc.session import run_dir
from lakecdc.sources.change_topic import read_change_stream
from lakecdc.sources.tables import change_messages
from lakecdc.streaming.topic_to_lake import start_topic_to_lake
from lakecdc.table.lake_table import LakeTable
from tests.compare import assert_same, duck, rows_of_spark

STREAMS = [
    (L.topic_to_lake_stream, X.TOPIC_TO_LAKE_SQL),
    (L.lake_upsert_event_time_order, X.LAKE_UPSERT_EVENT_TIME_ORDER_SQL),
    (L.lake_upsert_global_keys, X.LAKE_UPSERT_GLOBAL_KEYS_SQL),
    (L.lake_upsert_apply_deletes, X.LAKE_UPSERT_APPLY_DELETES_SQL),
    (L.lake_upsert_strict, X.LAKE_UPSERT_STRICT_SQL),
    (L.changes_since_time, X.CHANGES_SINCE_TIME_SQL),
    (L.lake_serving_view, X.LAKE_SERVING_VIEW_SQL),
    (L.lake_sql_access, X.LAKE_SQL_ACCESS_SQL),
    (T.stream_feed_ingest, FX.FEED_TO_STATUS_TABLE_SQL),
    (T.feed_to_lake_end_to_end, FX.FEED_TO_LAKE_END_TO_END_SQL),
]


@pytest.mark.parametrize("query,sql", STREAMS, ids=[q.__name__ for q, _ in STREAMS])
def test_stream_jobs_match_duckdb(spark, odd, query, sql):
    assert_same(query(spark, odd), duck(odd), sql, query.__name__)


@pytest.mark.parametrize("policy", [DEFAULT_POLICY, UpsertPolicy(key_scope="global"), STRICT_POLICY,
                                    UpsertPolicy(deletes="apply", ordering="event_time")], ids=str)
def test_daily_commits_equal_one_shot_state(spark, sf01, policy):
    # Small key ranges: many (route, range) partitions, keys moving routes across them.
    table = LakeTable(spark, run_dir(spark, "daily") + "/lake", policy, write_parallelism=3, key_range_size=500)
    T.apply_in_daily_batches(spark, sf01, table)
    assert rows_of_spark(table.read()) == rows_of_spark(L.lake_state(spark, sf01, policy))
    # Later commits rewrote only some of the partitions.
    latest = table.manifest()
    assert len({ver for ver, _ in latest.values()}) > 1


def test_replayed_commit_is_a_no_op_and_versions_must_increase(spark, sf001):
    table = LakeTable(spark, run_dir(spark, "replay") + "/lake", STRICT_POLICY)
    rows = change_rows(L.decoded_topic(spark, sf001), STRICT_POLICY)
    assert table.apply(rows, 3)
    before = rows_of_spark(table.read())
    assert not table.apply(rows, 3)
    assert rows_of_spark(table.read()) == before
    with pytest.raises(ValueError):
        table.apply(rows, 1)


def _landing(spark, base, chunks):
    """The topic split by broker time into ``chunks`` files, landed in time order."""
    folder = run_dir(spark, "landing")
    msgs = change_messages(spark, base)
    bounds = msgs.agg(F.min("timestamp"), F.max("timestamp")).collect()[0]
    lo, hi = bounds[0], bounds[1] + dt.timedelta(seconds=1)
    step = (hi - lo) / chunks
    for i in range(chunks):
        a, b = lo + step * i, lo + step * (i + 1)
        (msgs.filter((F.col("timestamp") >= a) & (F.col("timestamp") < b)).coalesce(1)
         .write.parquet(f"{folder}/chunk={i:03d}"))
    return folder


def test_stream_restart_after_failure_equals_batch(spark, sf01):
    landing = _landing(spark, sf01, 4)
    work = run_dir(spark, "restart")
    table = LakeTable(spark, f"{work}/lake", DEFAULT_POLICY)
    stream = read_change_stream(spark, path=landing, file_glob="*.parquet", max_files_per_trigger=1)

    class Boom(Exception):
        pass

    original_apply = table.apply
    calls = {"n": 0}

    def failing_apply(changes, version):
        calls["n"] += 1
        if version == 2 and calls["n"] == 3:
            raise Boom("injected failure")
        return original_apply(changes, version)

    table.apply = failing_apply
    q = start_topic_to_lake(stream, table, f"{work}/checkpoint", query_name="restart_test", available_now=True,
                            keep_commits=None)
    with pytest.raises(Exception):
        q.awaitTermination()
    assert table.versions() == [0, 1]
    q = start_topic_to_lake(stream, table, f"{work}/checkpoint", query_name="restart_test", available_now=True,
                            keep_commits=None)
    q.awaitTermination()
    assert table.versions() == [0, 1, 2, 3]
    assert rows_of_spark(table.read()) == rows_of_spark(L.lake_state(spark, sf01))
    # Each version rewrote only the routes its micro-batch touched.
    manifests = [table.manifest(v) for v in table.versions()]
    assert any(len({r for r, (ver, _) in m.items() if ver == v}) < len(m) for v, m in enumerate(manifests) if v)


def test_retention_keeps_what_the_last_two_commits_read(spark, sf01):
    table = LakeTable(spark, run_dir(spark, "retain") + "/lake", DEFAULT_POLICY)
    T.apply_in_daily_batches(spark, sf01, table)
    vs = table.versions()
    snap = {v: rows_of_spark(table.read(as_of=v)) for v in vs[-2:]}
    report = {(r.version, r.routeId): r.state for r in table.retain(2).collect()}
    assert "expired" in report.values()
    assert table.versions() == vs[-2:]
    for v in vs[-2:]:
        assert rows_of_spark(table.read(as_of=v)) == snap[v]


def test_quarantine_keeps_invalid_records_with_reasons(spark, odd):
    table, work = L.stream_to_lake(spark, odd, DEFAULT_POLICY, "quarantine_check")
    q = spark.read.parquet(f"{work}/quarantine")
    decoded = decode_changes(change_messages(spark, odd).filter(F.col("topic") == "dbserver1.demo.bus_status"))
    bad = decoded.filter(~F.col("reason").isin("ok", "delete", "tombstone"))
    assert rows_of_spark(q.select("partition", "offset", "reason")) == rows_of_spark(
        bad.select("partition", "offset", "reason"))
    assert q.filter(F.col("value").isNull() & (F.col("reason") != "empty")).count() == 0


def test_start_position_is_fixed_by_the_first_run(spark, sf01):
    landing = _landing(spark, sf01, 3)
    work = run_dir(spark, "start_pos")
    table = LakeTable(spark, f"{work}/lake", DEFAULT_POLICY)
    stream = read_change_stream(spark, path=landing, file_glob="*.parquet", max_files_per_trigger=1)
    q = start_topic_to_lake(stream, table, f"{work}/checkpoint", query_name="start_pos",
                            available_now=True, start_position=L.START_LATEST_T)
    q.awaitTermination()
    # A restart asking for 'earliest' keeps the recorded start: nothing older is applied.
    q = start_topic_to_lake(stream, table, f"{work}/checkpoint", query_name="start_pos",
                            available_now=True, start_position="earliest")
    q.awaitTermination()
    assert rows_of_spark(table.read()) == rows_of_spark(L.lake_state_after(spark, sf01, L.START_LATEST_T))


def test_start_position_latest_matches_duckdb(spark, odd):
    assert_same(L.start_position_latest(spark, odd), duck(odd), X.START_POSITION_LATEST_SQL, "start_position_latest")


def test_failure_after_commit_replays_as_no_op(spark, sf01):
    landing = _landing(spark, sf01, 3)
    work = run_dir(spark, "after_commit")
    table = LakeTable(spark, f"{work}/lake", STRICT_POLICY)
    stream = read_change_stream(spark, path=landing, file_glob="*.parquet", max_files_per_trigger=1)
    original_apply = table.apply
    state = {"failed": False}

    def apply_then_fail(changes, version):
        result = original_apply(changes, version)
        if version == 1 and not state["failed"]:
            state["failed"] = True
            raise RuntimeError("injected failure after the commit")
        return result

    table.apply = apply_then_fail
    q = start_topic_to_lake(stream, table, f"{work}/cp", query_name="after_commit", available_now=True,
                            keep_commits=None)
    with pytest.raises(Exception):
        q.awaitTermination()
    assert table.versions() == [0, 1]
    q = start_topic_to_lake(stream, table, f"{work}/cp", query_name="after_commit", available_now=True,
                            keep_commits=None)
    q.awaitTermination()
    assert table.versions() == [0, 1, 2]
    assert rows_of_spark(table.read()) == rows_of_spark(L.lake_state(spark, sf01, STRICT_POLICY))


def test_each_commit_rewrites_exactly_the_partitions_its_changes_touch(spark, sf01):
    report = T.partitioned_rewrite_touched_routes(spark, sf01)
    written = {}
    for r in report.collect():
        written.setdefault(r.version, set()).add((r.routeId, r.key_range))
    decoded = L.decoded_topic(spark, sf01).filter(F.col("reason") == "ok")
    days = sorted(r[0] for r in L.decoded_topic(spark, sf01).select(F.to_date("timestamp")).distinct().collect())
    for version, day in enumerate(days):
        touched = {(r.routeId, r.record_id // 1_000_000) for r in
                   decoded.filter(F.to_date("timestamp") == F.lit(day)).select("routeId", "record_id").collect()}
        assert written.get(version, set()) == touched, day
