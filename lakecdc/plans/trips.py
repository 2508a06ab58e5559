"""Route planning measures over reports: run times, delays, transfers, dwell times, fleet size and minute tracks.

Sequences are windows per vehicle, whose rows are bounded by its polling rate. Percentiles work on counts of equal values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecdc.functions.geo import at_null_island, haversine_km
from lakecdc.operators.stats import interpolated_percentiles
from lakecdc.plans.fleet import vehicle_stop_dwells
from lakecdc.plans.lake import decoded_topic
from lakecdc.plans.ml import nearest_center, stop_hotspot_clusters
from lakecdc.sources.tables import bus_status

GAP_SECONDS = 600
HOUR = dt.timedelta(hours=1)


def first_images(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """Inserted reports as they first reached the topic: record_id and ``columns`` of the after image."""
    inserts = decoded_topic(spark, base).where("reason = 'ok' and op in ('r', 'c')")
    first = F.min(F.struct("timestamp", "partition", "offset", *columns)).alias("first")
    return inserts.groupBy("record_id").agg(first).select("record_id", *[f"first.{c}" for c in columns])


def _placed(reports: DataFrame) -> DataFrame:
    return reports.where(F.col("id").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
                         & ~at_null_island(F.col("lat"), F.col("lon")))


def _millis_hour(ms: Column) -> Column:
    return F.hour(F.timestamp_millis(ms))


# ----- run times -----------------------------------------------------------------------------------

def runs(reports: DataFrame) -> DataFrame:
    """Runs of each vehicle: the longest stretches on one route and direction without a gap over ten minutes.

    ``complete`` runs lie between two runs of the same route in another direction; ``seconds`` is the time until the next
    run begins.
    """
    in_order = Window.partitionBy("id").orderBy("event_time", "record_id")
    gap = F.col("event_time") - F.lag("event_time").over(in_order) > GAP_SECONDS * 1000
    same = (F.col("routeId") == F.lag("routeId").over(in_order)) & (F.col("direction") == F.lag("direction").over(in_order))
    marked = reports.withColumn("starts", F.coalesce(~same | gap, F.lit(True)).cast("int"))
    numbered = marked.withColumn("run", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    found = numbered.groupBy("id", "run", "routeId", "direction").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    by_run = Window.partitionBy("id").orderBy("run")
    turns = lambda step: ((step("routeId") == F.col("routeId")) & (step("direction") != F.col("direction")))
    before, after = (lambda c: F.lag(c).over(by_run)), (lambda c: F.lead(c).over(by_run))
    complete = (turns(before) & (F.col("first") - before("last") <= GAP_SECONDS * 1000)
                & turns(after) & (after("first") - F.col("last") <= GAP_SECONDS * 1000))
    return found.withColumns({"complete": F.coalesce(complete, F.lit(False)), "seconds": (after("first") - F.col("first")) / 1000.0})


def route_run_times(spark: SparkSession, base: str) -> DataFrame:
    """Time from one end of a route to the other by direction and hour of day, over runs between two turns."""
    reports = first_images(spark, base, ["id", "routeId", "directionId", "event_time"]).where(
        F.col("id").isNotNull() & F.col("directionId").rlike(r"(?s)^[^_]*_[^_]*_"))
    reports = reports.withColumn("direction", F.split_part("directionId", F.lit("_"), F.lit(2)))
    timed = runs(reports).where("complete").withColumn("hour_of_day", _millis_hour(F.col("first")))
    result = interpolated_percentiles(timed, ["routeId", "direction", "hour_of_day"], "seconds",
                                      {"median_seconds": 0.5, "p90_seconds": 0.9})
    return result.withColumnRenamed("_total", "runs")


# ----- delays and transfers ------------------------------------------------------------------------

def route_delay_places(spark: SparkSession, base: str) -> DataFrame:
    """Time lost against free-flowing traffic per route, cell of 0.01 degrees and hour of day."""
    reports = _placed(first_images(spark, base, ["id", "routeId", "lat", "lon", "event_time"]))
    in_order = Window.partitionBy("id").orderBy("event_time", "record_id")
    nxt = lambda c: F.lead(c).over(in_order)
    seconds = (nxt("event_time") - F.col("event_time")) / 1000.0
    steps = reports.select("routeId", "event_time", (nxt("routeId") == F.col("routeId")).alias("stays"), seconds.alias("seconds"),
                           haversine_km(F.col("lat"), F.col("lon"), nxt("lat"), nxt("lon")).alias("km"),
                           F.floor(F.col("lat") * 100).cast("int").alias("cell_lat"), F.floor(F.col("lon") * 100).cast("int").alias("cell_lon"))
    moves = (steps.where("stays and seconds > 0 and seconds <= 120").withColumn("kph", F.col("km") / F.col("seconds") * 3600)
             .where("kph <= 150").withColumn("hour_of_day", _millis_hour(F.col("event_time"))))
    cell = ["routeId", "cell_lat", "cell_lon"]
    free = interpolated_percentiles(moves, cell, "kph", {"free_kph": 0.85}).drop("_total")
    lost = F.when(F.col("free_kph") > 0, F.greatest(F.col("seconds") - F.col("km") / F.col("free_kph") * 3600, F.lit(0.0))).otherwise(0.0)
    return (moves.join(free, cell).groupBy(*cell, "hour_of_day")
            .agg(F.count(F.lit(1)).alias("movements"), F.round(F.sum("seconds"), 3).alias("seconds"),
                 F.round(F.sum(lost), 3).alias("lost_seconds"), F.first("free_kph").alias("free_kph")))


def arrivals(reports: DataFrame) -> DataFrame:
    """Reports at which a vehicle arrives at a cell of 0.005 degrees: (cell_lat, cell_lon, routeId, event_time)."""
    cells = reports.withColumns({"cell_lat": F.floor(F.col("lat") * 200).cast("int"), "cell_lon": F.floor(F.col("lon") * 200).cast("int")})
    in_order = Window.partitionBy("id").orderBy("event_time", "record_id")
    before = lambda c: F.lag(c).over(in_order)
    stays = ((before("cell_lat") == F.col("cell_lat")) & (before("cell_lon") == F.col("cell_lon")) & (before("routeId") == F.col("routeId"))
             & (F.col("event_time") - before("event_time") <= GAP_SECONDS * 1000))
    return cells.withColumn("stays", F.coalesce(stays, F.lit(False))).where("not stays").select("cell_lat", "cell_lon", "routeId", "event_time")


def transfer_waits(spark: SparkSession, base: str) -> DataFrame:
    """How long passengers wait at a place for the next vehicle of another route, per ordered pair of routes.

    Each pair of routes has one timeline per place, on which the next arrival is carried back in time; arrivals are repeated
    once per other route of their place, never joined with each other.
    """
    cell, pair = ["cell_lat", "cell_lon"], ["from_routeId", "to_routeId"]
    found = arrivals(_placed(first_images(spark, base, ["id", "routeId", "lat", "lon", "event_time"])))
    routes = found.select(*cell, F.col("routeId").alias("other")).distinct()
    sides = found.join(routes, cell).where("routeId <> other")
    timeline = (sides.select(*cell, F.col("routeId").alias("from_routeId"), F.col("other").alias("to_routeId"), "event_time", F.lit(False).alias("to"))
                .unionByName(sides.select(*cell, F.col("other").alias("from_routeId"), F.col("routeId").alias("to_routeId"), "event_time", F.lit(True).alias("to"))))
    later = (Window.partitionBy(*cell, *pair).orderBy(F.desc("event_time"))
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    waits = (timeline.withColumn("next", F.min(F.when(F.col("to"), F.col("event_time"))).over(later)).where("not to")
             .withColumn("wait", (F.col("next") - F.col("event_time")) / 1000.0))
    totals = waits.groupBy(*cell, *pair).agg(F.count(F.lit(1)).alias("arrivals"), F.count_if(F.col("next").isNull()).alias("unserved"))
    medians = interpolated_percentiles(waits, [*cell, *pair], "wait", {"median_wait_seconds": 0.5}).drop("_total")
    return totals.join(medians, [*cell, *pair], "left")


# ----- dwell times ---------------------------------------------------------------------------------

def route_dwell_by_stop_cluster(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Dwells that begin and time stood still at each stop hotspot per hour of day; hours without any are listed with zeros."""
    hotspots = sorted(stop_hotspot_clusters(spark, base, k).collect())  # k centres
    schema = "cluster_id int, center_lat double, center_lon double"
    grid = (spark.createDataFrame([tuple(h[:3]) for h in hotspots], schema)
            .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23)))))
    if not hotspots:
        return grid.withColumns({"dwells": F.lit(0).cast("bigint"), "dwell_seconds": F.lit(0.0)})
    dwells = vehicle_stop_dwells(spark, base).where(~at_null_island(F.col("lat"), F.col("lon")))
    first_hour = F.date_trunc("hour", "start_time")
    parts = (dwells.withColumn("cluster_id", nearest_center([(h.center_lat, h.center_lon) for h in hotspots]))
             .withColumn("hour", F.explode(F.sequence(first_hour, F.date_trunc("hour", "end_time"), F.lit(HOUR)))))
    share = F.unix_micros(F.least("end_time", F.col("hour") + HOUR)) - F.unix_micros(F.greatest("start_time", "hour"))
    sums = parts.groupBy("cluster_id", F.hour("hour").alias("hour_of_day")).agg(
        F.count_if(F.col("hour") == first_hour).alias("dwells"), (F.sum(share) / 1e6).alias("dwell_seconds"))
    return grid.join(sums, ["cluster_id", "hour_of_day"], "left").select(
        "cluster_id", "hour_of_day", "center_lat", "center_lon", F.coalesce("dwells", F.lit(0)).alias("dwells"),
        F.coalesce("dwell_seconds", F.lit(0.0)).alias("dwell_seconds"))


# ----- fleet size and tracks -----------------------------------------------------------------------

def peak_vehicles_in_service(spark: SparkSession, base: str) -> DataFrame:
    """The most vehicles that serve a route at one moment of a day, and the first such moment.

    Reports up to ten minutes apart join into one service of the vehicle on the route. The busiest moment then comes from a
    running count over the starts and ends of services, which are few compared with reports.
    """
    of_vehicle = Window.partitionBy("id", "routeId").orderBy("event_time")
    gap = F.unix_micros("event_time") - F.unix_micros(F.lag("event_time").over(of_vehicle)) > GAP_SECONDS * 1_000_000
    reports = bus_status(spark, base).where("event_time is not null").select("id", "routeId", "event_time")
    numbered = (reports.withColumn("starts", F.coalesce(gap, F.lit(True)).cast("int"))
                .withColumn("service", F.sum("starts").over(of_vehicle.rowsBetween(Window.unboundedPreceding, 0))))
    services = (numbered.groupBy("id", "routeId", "service").agg(F.min("event_time").alias("from"), F.max("event_time").alias("to"))
                .withColumn("day", F.explode(F.sequence(F.to_date("from"), F.to_date("to")))))
    begins = services.select("routeId", "day", F.greatest("from", F.col("day").cast("timestamp")).alias("moment"), F.lit(1).alias("change"))
    ends = services.where(F.to_date("to") == F.col("day")).select("routeId", "day", F.col("to").alias("moment"), F.lit(-1).alias("change"))
    changes = begins.unionByName(ends).groupBy("routeId", "day", "moment", "change").agg(F.sum("change").alias("vehicles"))
    in_order = Window.partitionBy("routeId", "day").orderBy("moment", F.desc("change"))  # who ends at a moment still serves then
    busy = changes.withColumn("vehicles", F.sum("vehicles").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    peak = F.max(F.struct("vehicles", (-F.unix_micros("moment")).alias("earlier"), "moment")).alias("peak")
    return busy.groupBy("routeId", "day").agg(peak).select(
        "routeId", "day", F.col("peak.vehicles").alias("peak_vehicles"), F.col("peak.moment").alias("peak_start"))


def vehicle_minute_track(spark: SparkSession, base: str) -> DataFrame:
    """Each vehicle's position at every full minute of its service, on the straight line between its reports."""
    in_order = Window.partitionBy("id").orderBy("event_time", "record_id")
    nxt = lambda c: F.lead(c).over(in_order)
    reports = bus_status(spark, base).where(F.col("event_time").isNotNull() & ~at_null_island(F.col("lat"), F.col("lon")))
    minute = 60_000_000
    rows = reports.select("id", "record_id", "routeId", "kph", "lat", "lon", F.unix_micros("event_time").alias("at"),
                          F.unix_micros(nxt("event_time")).alias("until"), nxt("lat").alias("next_lat"), nxt("lon").alias("next_lon"))
    near = F.col("until") - F.col("at") <= GAP_SECONDS * 1_000_000
    first = F.ceil(F.col("at") / minute).cast("bigint")
    last = F.when(near, F.ceil(F.col("until") / minute).cast("bigint") - 1).otherwise(F.floor(F.col("at") / minute).cast("bigint"))
    tracks = (rows.withColumns({"first": first, "last": last}).where("first <= last")
              .withColumn("m", F.explode(F.transform(F.sequence("first", "last"), lambda at: at * minute))))
    passed = (F.col("m") - F.col("at")) / (F.col("until") - F.col("at"))
    on_line = lambda c: F.when(F.col("m") == F.col("at"), F.col(c)).otherwise(F.col(c) + (F.col(f"next_{c}") - F.col(c)) * passed).alias(c)
    return tracks.select("id", F.timestamp_micros("m").alias("minute"), F.col("record_id").alias("last_record_id"), "routeId", "kph",
                         on_line("lat"), on_line("lon"))
