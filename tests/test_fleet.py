import pytest
from pyspark.sql import functions as F

from lakecdc.plans import fleet as Q
from lakecdc.plans import fleet_sql as X
from tests.compare import assert_same, duck, rows_of_duck

CASES = [
    (Q.route_hourly_activity, X.ROUTE_HOURLY_ACTIVITY_SQL),
    (Q.route_speed_percentiles, X.ROUTE_SPEED_PERCENTILES_SQL),
    (Q.stale_report_share, X.STALE_REPORT_SHARE_SQL),
    (Q.status_column_profile, X.STATUS_COLUMN_PROFILE_SQL),
    (Q.vehicle_latest_position, X.VEHICLE_LATEST_POSITION_SQL),
    (Q.top_speed_vehicles_daily, X.TOP_SPEED_VEHICLES_DAILY_SQL),
    (Q.vehicle_route_switches, X.VEHICLE_ROUTE_SWITCHES_SQL),
    (Q.route_direction_daily_rollup, X.ROUTE_DIRECTION_DAILY_ROLLUP_SQL),
    (Q.spatial_grid_heatmap, X.SPATIAL_GRID_HEATMAP_SQL),
    (Q.gps_jump_outliers, X.GPS_JUMP_OUTLIERS_SQL),
    (Q.vehicle_daily_distance, X.VEHICLE_DAILY_DISTANCE_SQL),
    (Q.vehicle_trip_sessions, X.VEHICLE_TRIP_SESSIONS_SQL),
    (Q.vehicle_stop_dwells, X.VEHICLE_STOP_DWELLS_SQL),
    (Q.route_headway, X.ROUTE_HEADWAY_SQL),
    (Q.leading_vehicle_validity, X.LEADING_VEHICLE_VALIDITY_SQL),
    (Q.leader_follow_distance, X.LEADER_FOLLOW_DISTANCE_SQL),
    (Q.bus_bunching_pairs, X.BUS_BUNCHING_PAIRS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_duckdb(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base), sql, query.__name__)


def test_approx_distinct_within_bounds(spark, sf01):
    got = {(r.routeId, r.hour): (r.reports, r.vehicles_est)
           for r in Q.approx_distinct_vehicles_route_hour(spark, sf01).collect()}
    exact = {(r.routeId, r.hour): (r.reports, r.vehicles)
             for r in Q.route_hourly_activity(spark, sf01).collect()}
    assert got.keys() == exact.keys()
    close = sum(1 for k in got if abs(got[k][1] - exact[k][1]) <= 0.05 * exact[k][1] and got[k][0] == exact[k][0])
    assert close >= 0.95 * len(got)
    assert all(v[1] >= 1 for v in got.values())


def test_approx_quantiles_rank_error(spark, sf01):
    con = duck(sf01)
    kph = {}
    for route, k in con.execute("SELECT routeId, kph FROM bus_status").fetchall():
        kph.setdefault(route, []).append(k)
    for r in Q.approx_speed_quantiles(spark, sf01).collect():
        vals = sorted(kph[r.routeId])
        n = len(vals)
        assert r.reports == n
        for q, v in ((0.5, r.p50_kph), (0.9, r.p90_kph)):
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
