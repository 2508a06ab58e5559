"""Learned and iterative analytics for route planning: platoons, stop hotspots, a speed model,
report anomaly scores and inferred route shapes.

Iterative jobs keep their per-iteration state as DataFrames and cut lineage with
``checkpoint()`` into the session's checkpoint folder; only k cluster centres (k <= 20) and a
bounded number of points at the borders of clusters ever travel through the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecdc.functions.geo import at_null_island, haversine_km
from lakecdc.plans.fleet import bunching_pairs, trip_sessions
from lakecdc.session import shared_dir
from lakecdc.sources.tables import bus_status

GROUP = ["routeId", "directionId", "minute"]
BORDER_POINTS = 20_000


# ----- bunching platoons ---------------------------------------------------------------------------

def connected_components(edges: DataFrame, group: list[str], src: str, dst: str) -> DataFrame:
    """Smallest member id of each node's component, per group, by iterative label propagation.

    Each round every node takes the smallest label among itself and its neighbours; rounds stop
    when no label changes.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    # The edge list is read every round: compute it once and keep it in the checkpoint folder.
    both = (edges.select(*group, F.col(src).alias("a"), F.col(dst).alias("b"))
            .unionByName(edges.select(*group, F.col(dst).alias("a"), F.col(src).alias("b")))
            .checkpoint())
    labels = both.select(*group, F.col("a").alias("node")).distinct().withColumn("label", F.col("node"))
    while True:
        offers = (both.join(labels.withColumnRenamed("node", "a"), [*group, "a"])
                  .groupBy(*group, F.col("b").alias("node")).agg(F.min("label").alias("offer")))
        nxt = (labels.join(offers, [*group, "node"], "left")
               .select(*group, "node", F.least("label", F.coalesce("offer", "label")).alias("label"),
                       (F.col("offer") < F.col("label")).alias("_changed"))
               .checkpoint())
        changed = nxt.filter("_changed").count()
        labels = nxt.drop("_changed")
        if changed == 0:
            return labels


def bunching_platoons(spark: SparkSession, base: str) -> DataFrame:
    """Vehicles linked by bunching in the same route, direction and minute, grouped into platoons."""
    pairs = bunching_pairs(bus_status(spark, base))
    labels = connected_components(pairs, GROUP, "id_a", "id_b")
    size = F.count(F.lit(1)).over(Window.partitionBy(*GROUP, "label"))
    return labels.select(*GROUP, F.col("node").alias("id"), F.col("label").alias("platoon_id"),
                         size.cast("int").alias("size"))


# ----- stop hotspots -------------------------------------------------------------------------------

def nearest_center(centers: list[tuple[float, float]]) -> Column:
    """Index of the nearest centre (Euclidean in degrees), ties to the lower index."""
    square = lambda c, at: (F.col(c) - at) * (F.col(c) - at)
    cands = [F.struct((square("lat", la) + square("lon", lo)).alias("d"), F.lit(i).alias("i"))
             for i, (la, lo) in enumerate(centers)]
    return F.array_min(F.array(*cands)).getField("i")


def _squares(lat: np.ndarray, lon: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each centre, rounded as in :func:`nearest_center`."""
    by_lat, by_lon = lat[:, None] - centers[:, 0], lon[:, None] - centers[:, 1]
    return by_lat * by_lat + by_lon * by_lon


def _assigned(points: DataFrame, centers: list[tuple[float, float]]) -> DataFrame:
    """Points with their nearest ``cluster``, the squared ``distance`` to its centre, and by what ``margin`` the next one is farther."""
    def assign(batches):
        at = np.array(centers)
        for batch in batches:
            squares = _squares(*(batch.column(c).to_numpy(zero_copy_only=False) for c in ("lat", "lon")), at)
            near = np.sqrt(np.partition(squares, min(1, len(at) - 1), axis=1)[:, :2])
            yield pa.RecordBatch.from_arrays(
                [batch.column("lat"), batch.column("lon"), pa.array(squares.argmin(axis=1).astype("int32")),
                 pa.array(squares.min(axis=1)), pa.array(near[:, -1] - near[:, 0])], ["lat", "lon", "cluster", "distance", "margin"])
    return points.select("lat", "lon").mapInArrow(assign, "lat double, lon double, cluster int, distance double, margin double")


def move_within_reach(centers: list[tuple], stats: dict[int, tuple], border: list[tuple], reach: float) -> list[tuple]:
    """Lloyd steps over all points of which only ``border`` (lat, lon, cluster) is at hand; at least one step.

    ``stats`` has each cluster's mean and number of points. A point outside the border is nearer to its centre than to any
    other by ``reach`` or more, so it keeps its cluster while no centre has moved by half of that.
    """
    start, k = np.array(centers), len(centers)
    points = np.array([b[:2] for b in border], dtype=float).reshape(-1, 2)

    def totals(cluster):
        return np.stack([np.bincount(cluster, weights, k) for weights in (points[:, 0], points[:, 1], None)], axis=1)

    whole = np.array([(stats[i][0] * stats[i][2], stats[i][1] * stats[i][2], stats[i][2]) for i in range(k)])
    settled = whole - totals(np.array([b[2] for b in border], dtype=int))
    now = start
    while True:
        cluster = _squares(points[:, 0], points[:, 1], now).argmin(axis=1)
        sums = settled + totals(cluster)
        if (sums[:, 2] < 0.5).any():  # a cluster ran empty
            return [tuple(c) for c in now.tolist()]
        last, now = now, sums[:, :2] / sums[:, 2:]
        if np.abs(now - last).sum(axis=1).max() < 1e-9 or np.hypot(*(now - start).T).max() >= 0.499 * reach:
            return [tuple(c) for c in now.tolist()]


def kmeans_fixpoint(points: DataFrame, k: int, seed: int = 7) -> list[tuple]:
    """Lloyd iterations to a fixed point (centres move by less than 1e-9 degrees): every centre is the mean of the points nearest
    to it and no cluster is empty. Starts from Spark ML's k-means|| centres.

    Near the end hundreds of steps move only points at the borders between clusters. Each pass over all points therefore
    brings along those nearest to a border, a bounded number, and the steps that they decide alone follow without a pass.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0).fit(vec)
    centers = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    if len(centers) < k:
        extra = points.distinct().orderBy(F.rand(seed)).limit(k).collect()
        for r in extra:
            if len(centers) >= k:
                break
            if (r.lat, r.lon) not in centers:
                centers.append((r.lat, r.lon))
    stats: dict[int, tuple] = {}
    while True:
        assigned = _assigned(points, centers)
        stats = {r.cluster: (r.lat, r.lon, r.n) for r in assigned.groupBy("cluster").agg(
            F.avg("lat").alias("lat"), F.avg("lon").alias("lon"), F.count(F.lit(1)).alias("n")).collect()}
        empty = [i for i in range(k) if i not in stats]
        if empty:
            # Re-seed an empty cluster at the point farthest from its current centre.
            far = assigned.orderBy(F.desc("distance")).limit(1).collect()[0]
            centers = [(s[0], s[1]) if i in stats else (centers[i]) for i, s in
                       ((i, stats.get(i)) for i in range(k))]
            centers[empty[0]] = (far.lat, far.lon)
            continue
        if max(abs(stats[i][0] - c[0]) + abs(stats[i][1] - c[1]) for i, c in enumerate(centers)) < 1e-9:
            break
        share = min(0.1, BORDER_POINTS / sum(n for *_, n in stats.values()))
        reach = assigned.agg(F.percentile_approx("margin", share, 10_000)).collect()[0][0] or 0.0
        border = assigned.where(F.col("margin") < reach).select("lat", "lon", "cluster").collect()
        centers = move_within_reach(centers, stats, border, reach)
    return [(i, stats[i][0], stats[i][1], stats[i][2]) for i in range(k)]


def stop_hotspot_clusters(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Twenty hotspots where vehicles stand still (k-means over zero-speed positions)."""
    pts = (bus_status(spark, base).filter((F.col("kph") == 0) & ~at_null_island(F.col("lat"), F.col("lon")))
           .select("lat", "lon").persist())
    try:
        k = min(k, pts.distinct().count())
        rows = kmeans_fixpoint(pts, k) if k > 0 else []
    finally:
        pts.unpersist()
    return spark.createDataFrame(rows, "cluster_id int, center_lat double, center_lon double, points bigint")


# ----- speed model ---------------------------------------------------------------------------------

# A group's own median weighs as much as the wider group's when the group has this many reports.
PRIOR_REPORTS = 30


def _median(col: str) -> Column:
    return F.percentile_approx(col, 0.5, 10000)


def fit_speed_model(train: DataFrame) -> dict:
    """Median speed tables from the most to the least specific feature set: (route, direction,
    hour of day), (route, hour of day), (route), and all routes. Medians minimise absolute error."""
    t = train.withColumn("hod", F.hour("event_time"))
    levels = {"rdh": ["routeId", "directionId", "hod"], "rh": ["routeId", "hod"], "r": ["routeId"]}
    out = {name: t.groupBy(*keys).agg(_median("kph").alias(f"m_{name}"), F.count(F.lit(1)).alias(f"n_{name}"))
           for name, keys in levels.items()}
    out["all"] = t.agg(_median("kph")).collect()[0][0]
    return out


def predict_speed(model: dict, rows: DataFrame) -> DataFrame:
    """Predicted kph per row: from all routes down to the most specific group, each median is blended with
    the wider group's estimate in proportion to the group's reports."""
    r = rows.withColumn("hod", F.hour("event_time"))
    r = (r.join(model["rdh"], ["routeId", "directionId", "hod"], "left")
         .join(model["rh"], ["routeId", "hod"], "left")
         .join(model["r"], ["routeId"], "left"))
    pred = F.lit(model["all"]).cast("double")
    for level in ("r", "rh", "rdh"):
        n = F.coalesce(f"n_{level}", F.lit(0))
        pred = (n * F.coalesce(F.col(f"m_{level}"), F.lit(0)) + PRIOR_REPORTS * pred) / (n + PRIOR_REPORTS)
    return r.withColumn("predicted_kph", pred)


def speed_model_route_hour(spark: SparkSession, base: str) -> DataFrame:
    """Expected speed from route, direction and hour of day; predictions for held-out reports."""
    df = bus_status(spark, base).filter(F.col("event_time").isNotNull())
    held = (F.col("record_id") % 5) == 0
    model = fit_speed_model(df.filter(~held))
    return predict_speed(model, df.filter(held)).select("record_id", "predicted_kph")


# ----- anomaly scores ------------------------------------------------------------------------------

def report_anomaly_scores(spark: SparkSession, base: str) -> DataFrame:
    """How unusual each report is given its vehicle, route and time.

    Components: speed against the route's hour-of-day distribution (robust z with median and
    median absolute deviation), movement implied since the vehicle's previous report
    (kph / 150), a 0,0 position, and position age (seconds / 300). ``score`` is the largest
    component; 1 or more reads as anomalous.
    """
    df = bus_status(spark, base).filter(F.col("event_time").isNotNull()).withColumn("hod", F.hour("event_time"))
    med = df.groupBy("routeId", "hod").agg(_median("kph").alias("med"))
    with_med = df.join(med, ["routeId", "hod"])
    mad = (with_med.withColumn("_dev", F.abs(F.col("kph") - F.col("med")))
           .groupBy("routeId", "hod").agg(_median("_dev").alias("mad")))
    w = Window.partitionBy("id").orderBy("event_time", "record_id")
    scored = (with_med.join(mad, ["routeId", "hod"])
              .withColumn("_pl", F.lag("lat").over(w)).withColumn("_po", F.lag("lon").over(w))
              .withColumn("_pt", F.lag("event_time").over(w)))
    secs = F.unix_seconds("event_time") - F.unix_seconds("_pt")
    dist = haversine_km(F.col("_pl"), F.col("_po"), F.col("lat"), F.col("lon"))
    implied = F.when(secs > 0, dist / secs * 3600)
    speed_z = (F.col("kph") - F.col("med")) / (1.4826 * F.greatest(F.col("mad"), F.lit(1.0)))
    glitch = at_null_island(F.col("lat"), F.col("lon")).cast("double")
    age = F.col("secsSinceReport") / 300.0
    out = scored.select("record_id", "id", "routeId", "event_time", "kph",
                        speed_z.alias("speed_z"), implied.alias("implied_kph"), glitch.alias("null_island"),
                        age.alias("age_score"))
    score = F.greatest(F.abs(F.col("speed_z")) / 3.0, F.coalesce(F.col("implied_kph") / 150.0, F.lit(0.0)),
                       F.col("null_island") * 2.0, F.col("age_score"))
    return out.withColumn("score", score).withColumn("anomalous", F.col("score") >= 1.0)


# ----- route shapes --------------------------------------------------------------------------------

SHAPE_CELL_DEGREES = 0.002


def route_shape_inference(spark: SparkSession, base: str) -> DataFrame:
    """Each route and direction's path as an ordered line of points.

    Reports are split into trips per vehicle and direction (ten-minute silences split them).
    Each report gets its progress along its trip (0 at the first report, 1 at the last).
    Positions are pooled into cells of about 200 m; a cell's place on the path is the median
    progress of its reports, and its point is their mean position. A trip of one report has no
    progress: it counts towards its cell's point only, and a cell of such trips alone lies at 0.5.
    """
    return route_shapes(bus_status(spark, base))


def route_shapes(reports: DataFrame) -> DataFrame:
    df = (reports
          .filter(F.col("event_time").isNotNull() & F.col("directionId").isNotNull()
                  & ~at_null_island(F.col("lat"), F.col("lon"))))
    keys = ["id", "routeId", "directionId"]
    w = Window.partitionBy(*keys).orderBy("event_time", "record_id")
    t = F.unix_seconds("event_time")
    trips = (df.withColumn("_new", F.coalesce((t - F.lag(t).over(w)) > 600, F.lit(True)).cast("int"))
             .withColumn("trip", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    tw = Window.partitionBy(*keys, "trip")
    prog = (trips.withColumn("_rank", F.row_number().over(tw.orderBy("event_time", "record_id")) - 1)
            .withColumn("_n", F.count(F.lit(1)).over(tw))
            .withColumn("progress", F.when(F.col("_n") > 1, F.col("_rank") / (F.col("_n") - 1))))
    cells = (prog.groupBy("routeId", "directionId",
                          F.floor(F.col("lat") / SHAPE_CELL_DEGREES).alias("cy"),
                          F.floor(F.col("lon") / SHAPE_CELL_DEGREES).alias("cx"))
             .agg(F.coalesce(_median("progress"), F.lit(0.5)).alias("progress"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
                  F.count(F.lit(1)).alias("reports")))
    seq = F.row_number().over(Window.partitionBy("routeId", "directionId").orderBy("progress", "cy", "cx"))
    return cells.select("routeId", "directionId", seq.cast("int").alias("seq"), "lat", "lon", "progress", "reports")
