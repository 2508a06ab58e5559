"""Route planning jobs against DuckDB, and the arrival model against a plain search and held-out trips."""

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from lakecdc.operators.stats import interpolated_percentiles
from lakecdc.plans import arrivals as A
from lakecdc.plans import fleet, ml
from lakecdc.plans import trips as T
from lakecdc.plans import trips_sql as X
from lakecdc.sources.tables import bus_status
from tests.compare import assert_same, duck, rows_of_spark

CASES = [
    (T.route_run_times, X.ROUTE_RUN_TIMES_SQL),
    (T.route_delay_places, X.ROUTE_DELAY_PLACES_SQL),
    (T.transfer_waits, X.TRANSFER_WAITS_SQL),
    (T.peak_vehicles_in_service, X.PEAK_VEHICLES_IN_SERVICE_SQL),
    (T.vehicle_minute_track, X.VEHICLE_MINUTE_TRACK_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, which, query, sql):
    con = duck(f"{data_root}/{which}")
    assert_same(query(spark, f"{data_root}/{which}").select(*con.sql(sql).columns), con, sql, query.__name__)


def test_run_times_and_transfers_on_more_trips(spark, data_root):
    con = duck(f"{data_root}/sf0.1")
    got = T.route_run_times(spark, f"{data_root}/sf0.1").select(*con.sql(X.ROUTE_RUN_TIMES_SQL).columns).persist()
    assert got.count() > 50
    assert_same(got, con, X.ROUTE_RUN_TIMES_SQL, "route_run_times")


def test_percentiles_interpolate_between_neighbours(spark):
    values = [("a", v) for v in (1.0, 2.0, 2.0, 10.0, None)] + [("b", 5.0), ("c", None)]
    got = interpolated_percentiles(spark.createDataFrame(values, "g string, v double"), ["g"], "v", {"p50": 0.5, "p90": 0.9})
    assert {r.g: (r._total, r.p50, round(r.p90, 9)) for r in got.collect()} == {"a": (4, 2.0, 7.6), "b": (1, 5.0, 5.0)}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_dwell_time_at_hotspots_adds_up(spark, data_root, which):
    base = f"{data_root}/{which}"
    dwells = fleet.vehicle_stop_dwells(spark, base).where("not (lat = 0 and lon = 0)").persist()
    got = T.route_dwell_by_stop_cluster(spark, base).collect()
    centers = {r.cluster_id: (r.center_lat, r.center_lon) for r in got}
    assert len(got) == 24 * len(centers) and {r.hour_of_day for r in got} == set(range(24))
    assert sum(r.dwells for r in got) == dwells.count()
    want = {}
    for d in dwells.withColumns({"a": F.unix_seconds("start_time"), "b": F.unix_seconds("end_time")}).collect():
        spot = min(centers, key=lambda c: ((d.lat - centers[c][0]) ** 2 + (d.lon - centers[c][1]) ** 2, c))
        for second in range(d.a, d.b):
            key = spot, second // 3600 % 24
            want[key] = want.get(key, 0) + 1
    assert {(r.cluster_id, r.hour_of_day): r.dwell_seconds for r in got if r.dwell_seconds} == want


def test_dwells_without_hotspots_give_no_rows(spark, sf001, tmp_path):
    bus_status(spark, sf001).where("kph > 0").write.parquet(f"{tmp_path}/bus_status.parquet")
    assert T.route_dwell_by_stop_cluster(spark, str(tmp_path)).count() == 0


def km(a, b):
    p = math.pi / 180
    h = math.sin((b.lat - a.lat) * p / 2) ** 2 + math.cos(a.lat * p) * math.cos(b.lat * p) * math.sin((b.lon - a.lon) * p / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_destinations_are_the_first_reports_a_kilometre_on(spark, sf01):
    jumps = {r.record_id for r in fleet.gps_jump_outliers(spark, sf01).collect()}
    vehicles = {}
    for r in bus_status(spark, sf01).where("event_time is not null and not (lat = 0 and lon = 0)").collect():
        if r.record_id not in jumps:
            vehicles.setdefault(r.id, []).append(r)
    want = {}
    for rows in vehicles.values():
        rows.sort(key=lambda r: (r.event_time, r.record_id))
        for i, a in enumerate(rows):
            for b in rows[i + 1:]:
                if b.event_time - a.event_time > dt.timedelta(minutes=30):
                    break
                if b.event_time > a.event_time and km(a, b) >= 1:
                    want[a.record_id] = (b.record_id, (b.event_time - a.event_time).total_seconds())
                    break
    reports = bus_status(spark, sf01).where("event_time is not null and not (lat = 0 and lon = 0)")
    trips = A.trips_to_next_place(reports.where(~F.col("record_id").isin(list(jumps)))).collect()
    assert {r.record_id: (r.destination_record_id, r.actual_seconds) for r in trips} == want and len(trips) == len(want)


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1"])
def test_arrival_model_beats_the_median_of_the_route(spark, data_root, which):
    base = f"{data_root}/{which}"
    got = A.arrival_time_model(spark, base).join(bus_status(spark, base), "record_id").collect()
    reports = bus_status(spark, base).where("event_time is not null and not (lat = 0 and lon = 0)")
    past = A.trips_to_next_place(reports.join(fleet.gps_jump_outliers(spark, base), "record_id", "left_anti")).where(
        F.col("event_time") < F.lit(A.TRAINED_UNTIL)).collect()
    routes = {}
    for r in past:
        routes.setdefault(r.routeId, []).append(r.actual_seconds)
    overall = statistics.median(r.actual_seconds for r in past)
    usual = {route: statistics.median(times) for route, times in routes.items()}
    assert all(math.isfinite(r.predicted_seconds) and r.predicted_seconds >= 0 for r in got)
    error = sum(abs(r.predicted_seconds - r.actual_seconds) for r in got)
    assert error <= 0.9 * sum(abs(usual.get(r.routeId, overall) - r.actual_seconds) for r in got)


def test_predictions_use_nothing_later_than_the_report(spark, sf01):
    """Moving all later reports in time changes the actual times only."""
    reports = bus_status(spark, sf01).where("event_time is not null and not (lat = 0 and lon = 0)")
    trips = A.trips_to_next_place(reports)
    late = trips.withColumns({"destination_time": F.col("destination_time") + F.expr("interval 5 minutes"),
                              "actual_seconds": F.col("actual_seconds") + 300})
    past = trips.where(F.col("destination_time") < F.lit(A.TRAINED_UNTIL))
    predict = lambda df: rows_of_spark(A.predict_seconds(past, df).select("record_id", "predicted_seconds"))
    assert predict(trips) == predict(late)


def test_nearest_center_prefers_the_lower_index(spark):
    row = spark.createDataFrame([(0.0, 0.0)], "lat double, lon double").select(ml.nearest_center([(1.0, 0.0), (0.0, 1.0)]).alias("i"))
    assert row.collect()[0].i == 0
