import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakecdc.operators.capture import capture_changes, publish_changes
from lakecdc.operators.envelope import decode_changes
from lakecdc.plans import snapshots as S
from lakecdc.plans import snapshots_sql as X
from lakecdc.sources.tables import bus_status, bus_status_prev, in_key_ranges, key_ranges
from tests.compare import assert_same, duck, rows_of_spark

CASES = [
    (S.snapshot_to_change_topic, X.SNAPSHOT_TO_CHANGE_TOPIC_SQL),
    (S.snapshot_diff_summary, X.SNAPSHOT_DIFF_SUMMARY_SQL),
    (S.initial_lake_load, X.INITIAL_LAKE_LOAD_SQL),
    (S.snapshot_catchup_to_lake, X.SNAPSHOT_CATCHUP_TO_LAKE_SQL),
    (S.lake_source_reconcile, X.LAKE_SOURCE_RECONCILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_duckdb(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base), sql, query.__name__)


def test_published_envelopes_decode_to_captured_rows(spark, sf01):
    changes = capture_changes(bus_status_prev(spark, sf01), bus_status(spark, sf01))
    decoded = decode_changes(publish_changes(changes, dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)))
    # Every envelope parses; upserts with a full key decode to the after image.
    assert decoded.filter(F.col("reason").isin("not_json", "no_payload", "bad_op", "bad_type")).count() == 0
    got = decoded.filter(F.col("op") != "d").select("record_id", "kph", "routeId")
    want = changes.filter(F.col("op") != "d").select("record_id", F.col("after.kph"), F.col("after.routeId"))
    assert rows_of_spark(got) == rows_of_spark(want)
    dels = decoded.filter(F.col("op") == "d")
    assert dels.filter(F.col("reason") != "delete").count() == 0
    assert rows_of_spark(dels.select("before_record_id")) == rows_of_spark(
        changes.filter(F.col("op") == "d").select("record_id"))


def test_capture_then_apply_reaches_new_snapshot(spark):
    # Small made-up snapshots with nulls, a route move, a delete and an unchanged row.
    schema = "record_id bigint, id int, routeId int, directionId string, predictable boolean, " \
             "secsSinceReport int, kph int, heading int, lat double, lon double, leadingVehicleId int, " \
             "event_time timestamp"
    import datetime as dt
    t = dt.datetime(2026, 4, 7, 8, 0, 0)
    old = spark.createDataFrame([
        (1, 10, 5, None, True, 3, 10, None, 45.5, -73.5, None, t),
        (2, 11, 5, "5_0_5A", False, 4, 0, 90, 45.6, -73.6, 10, t),
        (3, 12, 7, "7_1_7A", None, 5, 20, 180, 45.7, -73.7, None, None),
    ], schema)
    new = spark.createDataFrame([
        (1, 10, 5, None, True, 3, 10, None, 45.5, -73.5, None, t),
        (2, 11, 9, "9_0_9A", False, 4, 0, 90, 45.6, -73.6, 10, t),
        (4, 13, 7, "7_0_7B", True, 1, 33, 270, 45.8, -73.8, None, t),
    ], schema)
    ch = {r.record_id: (r.op, r.changed_columns) for r in capture_changes(old, new).collect()}
    assert ch == {2: ("u", ["routeId", "directionId"]), 3: ("d", []), 4: ("c", [])}
    from lakecdc.session import run_dir
    from lakecdc.table.lake_table import LakeTable
    table = LakeTable(spark, run_dir(spark, "capture_apply") + "/lake", S.SNAPSHOT_POLICY)
    S.load_snapshot(table, old)
    rows = S.change_rows_from_capture(capture_changes(old, new), S.dt.datetime(1970, 1, 2, tzinfo=S.dt.timezone.utc))
    assert table.apply(rows, 1)
    assert not table.apply(rows, 1)
    assert rows_of_spark(table.read()) == rows_of_spark(S.lake_rows(new))
    assert table.apply(rows, 2)
    assert rows_of_spark(table.read()) == rows_of_spark(S.lake_rows(new))
    # Route 7 lost its only live row and route 5 lost a moved row: both were rewritten.
    assert {r: v for (r, _), (v, _) in table.manifest(1).items()} == {5: 1, 7: 1, 9: 1}


def test_a_table_is_read_in_key_ranges_that_cover_it_once(spark, sf01):
    table = bus_status(spark, sf01)
    lower, upper = table.agg(F.min("record_id"), F.max("record_id")).collect()[0]
    ranges = key_ranges(lower, upper, 5)
    assert len(ranges) == 5 and ranges[0][0] == lower and ranges[-1][1] == upper + 1
    assert all(a[1] == b[0] for a, b in zip(ranges, ranges[1:]))
    read = in_key_ranges(table, "record_id", 5)
    assert rows_of_spark(read) == rows_of_spark(table)
    scans = read.withColumn("task", F.spark_partition_id()).groupBy("task").agg(F.min("record_id"), F.max("record_id")).collect()
    assert sorted((r[1], r[2] + 1) for r in scans)[0][0] == lower and len(scans) >= 5
    assert in_key_ranges(table.limit(0), "record_id").count() == 0
