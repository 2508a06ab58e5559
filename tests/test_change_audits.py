import pytest

from lakecdc.plans import change_audits as A
from lakecdc.plans import expected_sql as X
from lakecdc.plans import lake as L
from lakecdc.session import run_dir
from tests.compare import assert_same, duck, rows_of_spark

CASES = [
    (A.classify_change_messages, X.CLASSIFY_CHANGE_MESSAGES_SQL),
    (A.partition_offset_audit, X.PARTITION_OFFSET_AUDIT_SQL),
    (A.key_change_counts, X.KEY_CHANGE_COUNTS_SQL),
    (A.late_arrivals, X.LATE_ARRIVALS_SQL),
    (A.capture_lag_by_hour, X.CAPTURE_LAG_BY_HOUR_SQL),
    (A.stale_update_detection, X.STALE_UPDATE_DETECTION_SQL),
    (A.route_moves, X.ROUTE_MOVES_SQL),
    (A.delete_audit, X.DELETE_AUDIT_SQL),
    (A.route_change_topics, X.ROUTE_CHANGE_TOPICS_SQL),
    (L.latest_per_key_in_batch, X.LATEST_PER_KEY_IN_BATCH_SQL),
    (L.lake_route_summary, X.LAKE_ROUTE_SUMMARY_SQL),
    (L.state_as_of_time, X.STATE_AS_OF_TIME_SQL),
    (L.start_position_latest, X.START_POSITION_LATEST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_duckdb(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base), sql, query.__name__)


@pytest.mark.parametrize("policy,sql", [
    (L.DEFAULT_POLICY, X.TOPIC_TO_LAKE_SQL),
    (L.UpsertPolicy(ordering="event_time"), X.LAKE_UPSERT_EVENT_TIME_ORDER_SQL),
    (L.UpsertPolicy(key_scope="global"), X.LAKE_UPSERT_GLOBAL_KEYS_SQL),
    (L.UpsertPolicy(deletes="apply"), X.LAKE_UPSERT_APPLY_DELETES_SQL),
    (L.STRICT_POLICY, X.LAKE_UPSERT_STRICT_SQL),
])
def test_lake_state_matches_duckdb(spark, sf01, policy, sql):
    assert_same(L.lake_state(spark, sf01, policy), duck(sf01), sql, str(policy))


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("query,sql", [(A.redelivered_messages, X.REDELIVERED_MESSAGES_SQL),
                                       (A.envelope_field_anomalies, X.ENVELOPE_FIELD_ANOMALIES_SQL)],
                         ids=["redelivered_messages", "envelope_field_anomalies"])
def test_drift_and_redelivery_match_duckdb(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base), sql, query.__name__)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_heavy_routes_within_bounds(spark, request, which):
    base = request.getfixturevalue(which)
    exact = dict(duck(base).execute(f"""
        WITH {X.DECODED_CTE}
        SELECT routeId, count(*) FROM records
        WHERE topic = 'dbserver1.demo.bus_status' AND reason = 'ok' GROUP BY routeId""").fetchall())
    n = sum(exact.values())
    got = {r.routeId: r.share_est for r in A.approx_heavy_routes(spark, base).collect()}
    assert {r for r, c in exact.items() if c >= 0.05 * n} <= set(got)
    assert all(exact[r] >= 0.04 * n for r in got)
    assert all(abs(got[r] - exact[r] / n) <= 0.005 for r in got)


def test_quarantine_keeps_raw_values_of_all_records_that_are_not_ok(spark, odd):
    path = run_dir(spark, "classes")
    classes = A.classify_to(L.decoded_topic(spark, odd, topic=None), path)
    q = spark.read.parquet(f"{path}/quarantined=true")
    key = ["topic", "partition", "offset", "reason"]
    assert rows_of_spark(q.select(key)) == rows_of_spark(classes.filter("reason <> 'ok'").select(key))
    assert q.filter("value is null and reason <> 'tombstone'").count() == 0
