import pytest

from lakecdc.plans import expected_sql as X
from lakecdc.plans import stream_jobs as S
from tests.compare import assert_same, duck

CASES = [
    (S.topic_to_console, X.TOPIC_TO_CONSOLE_SQL),
    (S.stream_dedup_messages, X.STREAM_DEDUP_MESSAGES_SQL),
    (S.stream_route_window_counts, X.STREAM_ROUTE_WINDOW_COUNTS_SQL),
    (S.stream_vehicle_sessions, X.STREAM_VEHICLE_SESSIONS_SQL),
    (S.stream_late_alerts, X.STREAM_LATE_ALERTS_SQL),
    (S.stream_latest_vehicle_state, X.STREAM_LATEST_VEHICLE_STATE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_duckdb(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base), sql, query.__name__)
