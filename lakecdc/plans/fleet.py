"""Fleet analytics over the operational table: activity, speed, sessions, dwells, jumps,
headways, leaders and bunching.

Per-vehicle sequences use windows partitioned by vehicle; as-of lookups (a leader's report at
a moment) interleave both sides on one timeline and carry the latest value forward, so no
query ever emits every pair of reports within a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecdc.functions.geo import at_null_island, haversine_km, haversine_m
from lakecdc.operators.stats import nearest_rank_percentiles
from lakecdc.schemas import STATUS_COLUMNS
from lakecdc.sources.tables import bus_status

JUMP_KPH = 150.0
JUMP_ZERO_SECONDS_KM = 0.1
TRIP_GAP_SECONDS = 600
NEAR_SECONDS = 120
BUNCH_METRES = 200.0


def _timed(spark: SparkSession, base: str) -> DataFrame:
    return bus_status(spark, base).filter(F.col("event_time").isNotNull())


def _seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


# ----- activity and speed ------------------------------------------------------------------------

def hourly_activity(reports: DataFrame) -> DataFrame:
    return (reports.filter(F.col("event_time").isNotNull())
            .groupBy("routeId", F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("reports"), F.countDistinct("id").alias("vehicles"),
                 F.avg("kph").alias("avg_kph"),
                 F.avg(F.when(F.col("kph") == 0, 1.0).otherwise(0.0)).alias("stopped_share")))


def route_hourly_activity(spark: SparkSession, base: str) -> DataFrame:
    """Reports, active vehicles, mean speed and share of stopped reports per route and hour."""
    return hourly_activity(bus_status(spark, base))


def approx_distinct_vehicles_route_hour(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Reports (exact) and distinct vehicles (HyperLogLog++ estimate) per route and hour."""
    return (_timed(spark, base)
            .groupBy("routeId", F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.greatest(F.approx_count_distinct("id", rsd), F.lit(1)).cast("bigint").alias("vehicles_est")))


def route_speed_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of speed per route."""
    pct = nearest_rank_percentiles(bus_status(spark, base), ["routeId"], "kph", {"p50_kph": 50, "p90_kph": 90})
    return pct.select("routeId", F.col("_total").alias("reports"), "p50_kph", "p90_kph")


def approx_speed_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of speed per route from a mergeable quantile sketch
    (rank error at most 1/accuracy of the route's reports)."""
    q = F.percentile_approx("kph", [0.5, 0.9], accuracy)
    return (bus_status(spark, base).groupBy("routeId")
            .agg(F.count(F.lit(1)).alias("reports"), q.alias("q"))
            .select("routeId", "reports", F.col("q")[0].cast("int").alias("p50_kph"),
                    F.col("q")[1].cast("int").alias("p90_kph")))


def stale_report_share(spark: SparkSession, base: str) -> DataFrame:
    """Per route, reports with positions older than a minute, and unpredictable reports."""
    agg = bus_status(spark, base).groupBy("routeId").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(F.col("secsSinceReport") > 60, 1)).alias("stale_reports"),
        F.count(F.when(F.col("predictable") == F.lit(False), 1)).alias("unpredictable"))
    return agg.select("routeId", "reports", "stale_reports",
                      (F.col("stale_reports") / F.col("reports")).alias("stale_share"),
                      (F.col("unpredictable") / F.col("reports")).alias("unpredictable_share"))


def status_column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per column of the operational table: rows, nulls and distinct non-null values."""
    df = bus_status(spark, base)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in STATUS_COLUMNS:
        aggs += [F.count(c).alias(f"{c}__n"), F.countDistinct(c).alias(f"{c}__d")]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                 (F.col("_rows") - F.col(f"{c}__n")).alias("nulls"), F.col(f"{c}__d").alias("distinct_values"))
        for c in STATUS_COLUMNS]))
    return wide.select(stacked.alias("p")).select("p.*")


def vehicle_latest_position(spark: SparkSession, base: str) -> DataFrame:
    """Each vehicle's most recent report (greatest event_time, then record_id)."""
    cols = ["record_id", "routeId", "directionId", "lat", "lon", "kph", "heading"]
    best = (_timed(spark, base).groupBy("id")
            .agg(F.max(F.struct("event_time", *cols)).alias("b")))
    return best.select("id", *[F.col(f"b.{c}").alias(c) for c in cols], F.col("b.event_time").alias("event_time"))


def top_speed_vehicles_daily(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """For each day, the vehicles with the highest reported speed."""
    per = (_timed(spark, base).groupBy(F.to_date("event_time").alias("day"), "id")
           .agg(F.max("kph").alias("max_kph"), F.count(F.lit(1)).alias("reports")))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("max_kph"), F.asc("id")))
    return (per.withColumn("rank", rank).filter(F.col("rank") <= top)
            .select("day", F.col("rank").cast("int").alias("rank"), "id", "max_kph", "reports"))


def vehicle_route_switches(spark: SparkSession, base: str) -> DataFrame:
    """Vehicles that served more than one route on a day, with those routes."""
    per = (_timed(spark, base).groupBy("id", F.to_date("event_time").alias("day"))
           .agg(F.array_sort(F.collect_set("routeId")).alias("routes"), F.count(F.lit(1)).alias("reports")))
    return per.filter(F.size("routes") >= 2)


def route_direction_daily_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Daily reports and summed speed at route-direction, route, day and grand-total level."""
    g = (_timed(spark, base).withColumn("day", F.to_date("event_time"))
         .rollup("day", "routeId", "directionId")
         .agg(F.count(F.lit(1)).alias("reports"), F.sum("kph").cast("bigint").alias("sum_kph"),
              F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, "route_direction").when(F.col("gid") == 1, "route")
             .when(F.col("gid") == 3, "day").otherwise("all"))
    return g.select(level.alias("level"), "day", "routeId", "directionId", "reports", "sum_kph")


def spatial_grid_heatmap(spark: SparkSession, base: str) -> DataFrame:
    """Reports, vehicles and mean speed per 0.01-degree cell and hour of day."""
    df = _timed(spark, base).filter(~at_null_island(F.col("lat"), F.col("lon")))
    return (df.groupBy(F.floor(F.col("lat") * 100).cast("int").alias("cell_lat"),
                       F.floor(F.col("lon") * 100).cast("int").alias("cell_lon"),
                       F.hour("event_time").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("reports"), F.countDistinct("id").alias("vehicles"),
                 F.avg("kph").alias("avg_kph")))


# ----- per-vehicle sequences -----------------------------------------------------------------------

def _with_previous(df: DataFrame, part: list[str]) -> DataFrame:
    """Each report with its predecessor in (event_time, record_id) order within ``part``."""
    w = Window.partitionBy(*part).orderBy("event_time", "record_id")
    out = df
    for c in ["record_id", "event_time", "lat", "lon"]:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    return (out.withColumn("distance_km", haversine_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon")))
            .withColumn("seconds", _seconds(F.col("event_time")) - _seconds(F.col("prev_event_time"))))


def _is_jump() -> Column:
    return (((F.col("seconds") > 0) & (F.col("distance_km") / F.col("seconds") * 3600 > JUMP_KPH))
            | ((F.col("seconds") == 0) & (F.col("distance_km") > JUMP_ZERO_SECONDS_KM)))


def gps_jump_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Reports implying impossible movement since the vehicle's previous report."""
    pairs = _with_previous(_timed(spark, base), ["id"]).filter(F.col("prev_record_id").isNotNull())
    return pairs.filter(_is_jump()).select(
        "id", "record_id", "prev_record_id", "distance_km", "seconds",
        F.when(F.col("seconds") != 0, F.col("distance_km") / F.col("seconds") * 3600).alias("implied_kph"))


def vehicle_daily_distance(spark: SparkSession, base: str) -> DataFrame:
    """Distance per vehicle and day from consecutive positions, skipping glitches and jumps."""
    df = _timed(spark, base).withColumn("day", F.to_date("event_time"))
    pairs = _with_previous(df, ["id", "day"])
    usable = (F.col("prev_record_id").isNotNull()
              & ~at_null_island(F.col("lat"), F.col("lon")) & ~at_null_island(F.col("prev_lat"), F.col("prev_lon"))
              & ~_is_jump())
    return pairs.groupBy("id", "day").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(usable, 1)).alias("pairs_used"),
        F.coalesce(F.sum(F.when(usable, F.col("distance_km"))), F.lit(0.0)).alias("distance_km"))


def trip_sessions(reports: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS) -> DataFrame:
    """Sessions per vehicle: a report more than ``gap_seconds`` after the previous one opens a new one."""
    w = Window.partitionBy("id").orderBy("event_time")
    t = _seconds(F.col("event_time"))
    flagged = reports.withColumn("_new", F.coalesce((t - F.lag(t).over(w)) > gap_seconds, F.lit(True)).cast("int"))
    sessions = flagged.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return sessions.groupBy("id", "_session").agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("reports"), F.countDistinct("routeId").alias("routes"),
        F.max("kph").alias("max_kph")).drop("_session")


def vehicle_trip_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Trips per vehicle separated by more than ten minutes without a report."""
    return trip_sessions(_timed(spark, base))


def vehicle_stop_dwells(spark: SparkSession, base: str) -> DataFrame:
    """Runs of at least two consecutive zero-speed reports per vehicle: where and how long."""
    w = Window.partitionBy("id").orderBy("event_time", "record_id")
    stopped = (F.col("kph") == 0)
    df = _timed(spark, base).withColumn("_stopped", stopped)
    df = df.withColumn("_start", (F.col("_stopped") & ~F.coalesce(F.lag("_stopped").over(w), F.lit(False))).cast("int"))
    df = df.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = df.filter("_stopped").groupBy("id", "_run").agg(
        F.min(F.struct("event_time", "record_id", "lat", "lon")).alias("first"),
        F.max("event_time").alias("end_time"), F.count(F.lit(1)).alias("reports"))
    return runs.filter(F.col("reports") >= 2).select(
        "id", F.col("first.record_id").alias("first_record_id"), F.col("first.event_time").alias("start_time"),
        "end_time", "reports",
        (_seconds(F.col("end_time")) - _seconds(F.col("first.event_time"))).alias("dwell_seconds"),
        F.col("first.lat").alias("lat"), F.col("first.lon").alias("lon"))


def route_headway(spark: SparkSession, base: str) -> DataFrame:
    """Gaps between successive distinct vehicles first seen on a route and direction each day."""
    df = _timed(spark, base).filter(F.col("directionId").isNotNull()).withColumn("day", F.to_date("event_time"))
    first = (df.groupBy("routeId", "directionId", "day", "id")
             .agg(F.min(F.struct("event_time", "record_id")).alias("f"))
             .select("routeId", "directionId", "day", "id", F.col("f.event_time").alias("first_seen")))
    w = Window.partitionBy("routeId", "directionId", "day").orderBy("first_seen", "id")
    prev = F.lag("first_seen").over(w)
    return (first.withColumn("headway_seconds", _seconds(F.col("first_seen")) - _seconds(prev))
            .filter(F.col("headway_seconds").isNotNull()))


# ----- leaders -------------------------------------------------------------------------------------

def _timeline(df: DataFrame) -> DataFrame:
    """Each report once as its own vehicle's row (``_lead``) and, when it names a leader, once
    more as a follower row on the leader's timeline (``_vehicle`` = leadingVehicleId). One scan
    feeds both sides of the as-of lookups below."""
    me = F.struct(F.col("id").alias("_vehicle"), F.lit(True).alias("_lead"))
    follower = F.when(F.col("leadingVehicleId").isNotNull(),
                      F.struct(F.col("leadingVehicleId").alias("_vehicle"), F.lit(False).alias("_lead")))
    sides = F.filter(F.array(me, follower), lambda x: x.isNotNull())
    return df.select("*", F.inline(sides))


def leading_vehicle_validity(spark: SparkSession, base: str) -> DataFrame:
    """Is each named leading vehicle another known vehicle on the same route around that time?

    On each (vehicle, route) timeline the leader's own reports and its followers' reports are
    interleaved; the nearest leader report before and after each follower report is carried
    over by running windows, so no pairs are formed.
    """
    tl = _timeline(bus_status(spark, base).select("record_id", "id", "routeId", "leadingVehicleId", "event_time"))
    lead_t = F.when(F.col("_lead"), F.col("event_time"))
    route_line = Window.partitionBy("_vehicle", "routeId").orderBy("event_time")
    marked = (tl
              .withColumn("_known", F.max(F.col("_lead").cast("int")).over(Window.partitionBy("_vehicle")))
              .withColumn("_before", F.last(lead_t, ignorenulls=True).over(
                  route_line.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_after", F.first(lead_t, ignorenulls=True).over(
                  route_line.rowsBetween(0, Window.unboundedFollowing))))
    t = _seconds(F.col("event_time"))
    near = (F.coalesce(t - _seconds(F.col("_before")) <= NEAR_SECONDS, F.lit(False))
            | F.coalesce(_seconds(F.col("_after")) - t <= NEAR_SECONDS, F.lit(False)))
    status = (F.when(F.col("leadingVehicleId") == F.col("id"), "self")
              .when(F.col("_known") != 1, "unknown_vehicle")
              .when(F.col("event_time").isNull(), "no_time")
              .when(~near, "other_route")
              .otherwise("ok"))
    return marked.filter(~F.col("_lead")).select("record_id", "id", "leadingVehicleId", status.alias("status"))


def leader_follow_distance(spark: SparkSession, base: str) -> DataFrame:
    """For reports naming a leader: the leader's latest report at that moment (at most 120 s
    earlier, any route) and the distance between the two."""
    df = bus_status(spark, base).filter(F.col("event_time").isNotNull())
    tl = _timeline(df.select("record_id", "id", "leadingVehicleId", "event_time", "lat", "lon"))
    lead = F.when(F.col("_lead"), F.struct(F.col("record_id").alias("rid"), F.col("event_time").alias("t"),
                                           F.col("lat").alias("la"), F.col("lon").alias("lo")))
    # Leader rows sort before follower rows at the same moment, and by record id among themselves,
    # so the last leader row at or before a follower row is the as-of match with ties to the
    # greater record id.
    w = (Window.partitionBy("_vehicle").orderBy("event_time", F.col("_lead").desc(), "record_id")
         .rowsBetween(Window.unboundedPreceding, 0))
    joined = tl.withColumn("_latest", F.last(lead, ignorenulls=True).over(w)).filter(~F.col("_lead"))
    gap = _seconds(F.col("event_time")) - _seconds(F.col("_latest.t"))
    found = F.col("_latest").isNotNull() & (gap <= NEAR_SECONDS)
    return joined.select(
        "record_id", "id", "leadingVehicleId",
        F.when(found, F.col("_latest.rid")).alias("leader_record_id"),
        F.when(found, gap).alias("gap_seconds"),
        F.when(found, haversine_m(F.col("lat"), F.col("lon"), F.col("_latest.la"), F.col("_latest.lo")))
        .alias("distance_m"))


# ----- bunching ------------------------------------------------------------------------------------

# Degrees of latitude per metre, rounded up: with bands as high as the search distance, two
# points within that distance fall in the same or adjacent bands.
DEGREES_PER_METRE = 9.0e-6


def bunching_pairs(reports: DataFrame, metres: float = BUNCH_METRES) -> DataFrame:
    df = (reports.filter(F.col("event_time").isNotNull() & F.col("directionId").isNotNull()
                         & ~at_null_island(F.col("lat"), F.col("lon")))
          .withColumn("minute", F.date_trunc("minute", "event_time")))
    last = (df.groupBy("id", "routeId", "directionId", "minute")
            .agg(F.max(F.struct("event_time", "record_id", "lat", "lon")).alias("r"))
            .select("id", "routeId", "directionId", "minute", F.col("r.lat").alias("lat"), F.col("r.lon").alias("lon"))
            .withColumn("band", F.floor(F.col("lat") / (metres * DEGREES_PER_METRE)).cast("bigint")))
    a = last.select(*[F.col(c).alias(f"{c}_a") if c in ("id", "lat", "lon") else F.col(c)
                      for c in ["id", "routeId", "directionId", "minute", "lat", "lon"]],
                    F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band"))
    b = last.select(F.col("id").alias("id_b"), "routeId", "directionId", "minute",
                    F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), "band")
    pairs = (a.join(b, ["routeId", "directionId", "minute", "band"])
             .filter(F.col("id_a") < F.col("id_b"))
             .withColumn("distance_m", haversine_m(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b")))
             .filter(F.col("distance_m") <= metres))
    return pairs.select("routeId", "directionId", "minute", "id_a", "id_b", "distance_m")


def bus_bunching_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of vehicles of one route and direction within 200 metres in the same minute."""
    return bunching_pairs(bus_status(spark, base))
