"""Arrival times: how long a vehicle will take to reach a place further on, learned from past trips."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecdc.functions.geo import EARTH_RADIUS_KM, at_null_island
from lakecdc.plans.fleet import gps_jump_outliers
from lakecdc.session import shared_dir
from lakecdc.sources.tables import bus_status

TRAINED_UNTIL = dt.datetime(2026, 4, 11, tzinfo=dt.timezone.utc)
AHEAD = dt.timedelta(minutes=30)
BEHIND = dt.timedelta(minutes=10)
LEAST_KM = 1.0
RECENT_MOVES = 6

TRAVEL_SCHEMA = ("record_id bigint, destination_record_id bigint, routeId int, event_time timestamp, destination_time timestamp, "
                 "actual_seconds double, distance_km double, recent_pace double, course string")


def _km(lat1, lon1, lat2, lon2) -> np.ndarray:
    lat1, lon1, lat2, lon2 = (np.radians(v) for v in (lat1, lon1, lat2, lon2))
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(a, 1)))


def _next_place(at: np.ndarray, lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """For each report of one vehicle in time order, the first later one at least a kilometre away (-1: none in time).

    All reports look one step further at a time and leave the search once they found their place, so the work is the number
    of reports on the way, not all pairs.
    """
    found, looking, step = np.full(len(at), -1), np.arange(len(at)), 1
    limit = int(AHEAD.total_seconds() * 1e6)
    while len(looking):
        looking = looking[looking + step < len(at)]
        looking = looking[at[looking + step] - at[looking] <= limit]
        there = looking + step
        reached = (at[there] > at[looking]) & (_km(lat[looking], lon[looking], lat[there], lon[there]) >= LEAST_KM)
        found[looking[reached]] = there[reached]
        looking, step = looking[~reached], step + 1
    return found


def _trips_of_slice(reports: pd.DataFrame) -> pd.DataFrame:
    """Trips from the reports of one vehicle and day; those outside the day only serve as destinations or as the recent past."""
    reports = reports.sort_values(["event_time", "record_id"], ignore_index=True)
    at = reports.event_time.to_numpy("datetime64[us]").astype(np.int64)
    lat, lon = reports.lat.to_numpy(float), reports.lon.to_numpy(float)
    # Pace of the latest moves up to each report, and where they led.
    seconds, km = np.diff(at, prepend=at[:1]) / 1e6, _km(np.roll(lat, 1), np.roll(lon, 1), lat, lon)
    moves = (seconds > 0) & (seconds <= 120) & (km > 0.02)
    trip = np.cumsum(seconds > 120)
    pace = pd.Series(np.where(moves, seconds / np.maximum(km, 1e-9), np.nan)).groupby(trip).rolling(
        RECENT_MOVES, min_periods=1).median().to_numpy()
    there = _next_place(at, lat, lon)
    start = np.flatnonzero((there >= 0) & reports.own.to_numpy())
    there = there[start]
    shrink = np.cos(np.radians(lat[start]))
    towards = ((lat[start] - np.roll(lat, 1)[start]) * (lat[there] - lat[start])
               + (lon[start] - np.roll(lon, 1)[start]) * (lon[there] - lon[start]) * shrink ** 2)
    course = np.where(~moves[start], "unknown", np.where(towards < 0, "back", "ahead"))
    ids = reports.record_id.to_numpy()
    return pd.DataFrame({
        "record_id": ids[start], "destination_record_id": ids[there], "routeId": reports.routeId.to_numpy()[start],
        "event_time": reports.event_time.to_numpy()[start], "destination_time": reports.event_time.to_numpy()[there],
        "actual_seconds": (at[there] - at[start]) / 1e6, "distance_km": _km(lat[start], lon[start], lat[there], lon[there]),
        "recent_pace": pace[start], "course": course})


def trips_to_next_place(reports: DataFrame) -> DataFrame:
    """Every report with the vehicle's first later one, within half an hour, that is at least a kilometre away.

    Work is dealt by vehicle and day: a report also goes to the day before if it can be a destination there, and to the day
    after if it belongs to the recent past there. ``recent_pace`` (seconds per kilometre, null if unknown) and ``course``
    (whether the destination lies ahead of the last move, back, or unknown) use nothing later than the report but the place
    of the destination.
    """
    day = lambda shift: F.to_date(F.col("event_time") + F.lit(shift))
    days = F.array_distinct(F.array(day(dt.timedelta()), day(-AHEAD), day(BEHIND)))
    dealt = (reports.select("id", "record_id", "routeId", "event_time", "lat", "lon").withColumn("day", F.explode(days))
             .withColumn("own", F.col("day") == F.to_date("event_time")))
    trips = dealt.groupBy("id", "day").applyInPandas(_trips_of_slice, TRAVEL_SCHEMA)
    return trips.withColumn("recent_pace", F.when(~F.isnan("recent_pace"), F.col("recent_pace")))


def _median(value) -> Column:
    return F.percentile_approx(value, 0.5, 10_000)


def predict_seconds(past: DataFrame, trips: DataFrame) -> DataFrame:
    """``trips`` with ``predicted_seconds``: distance times pace, times the detour that past trips of that course took.

    The pace is the vehicle's own of late, else the route's median, else that of all routes. Vehicles that turn at the end of
    the route on their way have the longest detours. Without any past trips, vehicles go at 20 km/h.
    """
    all_routes = past.agg(_median(F.col("actual_seconds") / F.col("distance_km"))).collect()[0][0] or 180.0
    routes = past.groupBy(F.col("routeId").alias("of_route")).agg(_median(F.col("actual_seconds") / F.col("distance_km")).alias("route_pace"))
    straight = lambda df: df.join(routes, df.routeId == routes.of_route, "left").withColumn(
        "straight", F.col("distance_km") * F.coalesce("recent_pace", "route_pace", F.lit(float(all_routes)))).drop("of_route", "route_pace")
    detours = {r.course: float(r.detour) for r in straight(past).groupBy("course").agg(
        _median(F.col("actual_seconds") / F.col("straight")).alias("detour")).collect()}  # at most three courses
    detour = F.lit(1.0)
    for course, factor in detours.items():
        detour = F.when(F.col("course") == course, factor).otherwise(detour)
    return straight(trips).withColumn("predicted_seconds", F.col("straight") * detour).drop("straight")


def arrival_time_model(spark: SparkSession, base: str, trained_until: dt.datetime = TRAINED_UNTIL) -> DataFrame:
    """Predicted and actual travel times of all trips from ``trained_until`` on, learned from trips that ended before."""
    shared_dir(spark)
    reports = bus_status(spark, base).where(F.col("event_time").isNotNull() & ~at_null_island(F.col("lat"), F.col("lon")))
    trips = trips_to_next_place(reports.join(gps_jump_outliers(spark, base), "record_id", "left_anti")).checkpoint()
    past = trips.where(F.col("destination_time") < F.lit(trained_until))
    later = trips.where(F.col("event_time") >= F.lit(trained_until))
    return predict_seconds(past, later).select("record_id", "destination_record_id", "actual_seconds", "predicted_seconds")
