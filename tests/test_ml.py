import numpy as np
import pytest
from pyspark.sql import functions as F

from lakecdc.plans import fleet_sql as FX
from lakecdc.plans import ml
from lakecdc.sources.tables import bus_status
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_platoons_match_transitive_closure(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(ml.bunching_platoons(spark, base), duck(base), FX.BUNCHING_PLATOONS_SQL, "bunching_platoons")


def test_connected_components_on_made_up_chain(spark):
    # Made-up edges: a chain 5-3-9-1 and a separate pair 7-8 in one group, 2-4 in another.
    edges = spark.createDataFrame([("g", 5, 3), ("g", 3, 9), ("g", 9, 1), ("g", 7, 8), ("h", 2, 4)],
                                  "grp string, a int, b int")
    got = {(r.grp, r.node): r.label for r in ml.connected_components(edges, ["grp"], "a", "b").collect()}
    assert got == {("g", 5): 1, ("g", 3): 1, ("g", 9): 1, ("g", 1): 1, ("g", 7): 7, ("g", 8): 7,
                   ("h", 2): 2, ("h", 4): 2}


def test_stop_hotspots_are_a_kmeans_fixpoint(spark, sf01):
    rows = ml.stop_hotspot_clusters(spark, sf01).collect()
    pts = [(r.lat, r.lon) for r in bus_status(spark, sf01)
           .filter((F.col("kph") == 0) & ~((F.col("lat") == 0) & (F.col("lon") == 0))).collect()]
    k = min(20, len(set(pts)))
    assert len(rows) == k and sorted(r.cluster_id for r in rows) == list(range(k))
    centers = {r.cluster_id: (r.center_lat, r.center_lon) for r in rows}
    assigned = {i: [] for i in centers}
    for p in pts:
        best = min(centers, key=lambda i: ((p[0] - centers[i][0]) ** 2 + (p[1] - centers[i][1]) ** 2, i))
        assigned[best].append(p)
    for r in rows:
        members = assigned[r.cluster_id]
        assert len(members) == r.points > 0
        assert abs(sum(m[0] for m in members) / len(members) - r.center_lat) < 1e-6
        assert abs(sum(m[1] for m in members) / len(members) - r.center_lon) < 1e-6
    assert sum(r.points for r in rows) == len(pts)


@pytest.mark.parametrize("which", ["sf01", "sf0_1"])
def test_speed_model_beats_route_mean_baseline(spark, data_root, which):
    base = f"{data_root}/{'sf0.01' if which == 'sf01' else 'sf0.1'}"
    df = bus_status(spark, base).filter(F.col("event_time").isNotNull())
    train = df.filter(F.col("record_id") % 5 != 0)
    held = df.filter(F.col("record_id") % 5 == 0)
    route_mean = train.groupBy("routeId").agg(F.avg("kph").alias("b"))
    overall = train.agg(F.avg("kph")).collect()[0][0]
    preds = ml.speed_model_route_hour(spark, base)
    j = held.join(preds, "record_id").join(route_mean, "routeId", "left")
    assert j.count() == held.count()
    mae = j.agg(F.avg(F.abs(F.col("kph") - F.col("predicted_kph")))).collect()[0][0]
    base_mae = j.agg(F.avg(F.abs(F.col("kph") - F.coalesce("b", F.lit(overall))))).collect()[0][0]
    assert mae <= 1.01 * base_mae, (mae, base_mae)


def test_anomaly_scores_flag_null_island_and_cover_every_timed_report(spark, odd):
    scores = ml.report_anomaly_scores(spark, odd)
    timed = bus_status(spark, odd).filter(F.col("event_time").isNotNull())
    assert scores.count() == timed.count()
    glitches = scores.filter(F.col("null_island") == 1.0)
    assert glitches.filter(~F.col("anomalous")).count() == 0


def test_route_shapes_are_ordered_paths(spark, sf01):
    shapes = ml.route_shape_inference(spark, sf01).collect()
    by_path = {}
    for r in shapes:
        by_path.setdefault((r.routeId, r.directionId), []).append(r)
    for rows in by_path.values():
        rows.sort(key=lambda r: r.seq)
        assert [r.seq for r in rows] == list(range(1, len(rows) + 1))
        assert all(a.progress <= b.progress for a, b in zip(rows, rows[1:]))


def test_route_shape_follows_a_known_path(spark):
    """A made-up route that runs north, then east, then south again, driven by three vehicles."""
    path = [(0.001 + 0.002 * min(i, 10, 30 - i), 0.001 + 0.002 * max(0, min(i - 10, 10))) for i in range(31)]
    rows = [(100 * v + i, v, 7, "out", i * 60 + v, lat, lon) for v in range(3) for i, (lat, lon) in enumerate(path)]
    rows.append((999, 9, 7, "out", 5, 0.101, 0.101))  # a trip of one report stays, in a cell of its own
    reports = spark.createDataFrame(rows, "record_id long, id int, routeId int, directionId string, s long, lat double, lon double")
    shape = ml.route_shapes(reports.selectExpr("*", "timestamp_seconds(s) AS event_time")).orderBy("seq").collect()
    found = [(round(r.lat, 6), round(r.lon, 6)) for r in shape]
    assert (0.101, 0.101) in found
    assert [p for p in found if p != (0.101, 0.101)] == [(round(a, 6), round(b, 6)) for a, b in path]


def test_hotspots_need_few_passes_over_the_points(spark, monkeypatch):
    # Made-up points spread evenly over a square: borders between clusters settle slowly.
    points = spark.range(20_000).select((F.rand(1) + 45).alias("lat"), (F.rand(2) - 73).alias("lon")).localCheckpoint()
    passes, assigned = [], ml._assigned
    monkeypatch.setattr(ml, "_assigned", lambda *a: passes.append(a) or assigned(*a))
    found = ml.kmeans_fixpoint(points, 12)
    assert len(passes) <= 12
    at = np.array([c[1:3] for c in found])
    xy = np.array([tuple(r) for r in points.collect()])
    nearest = ((xy[:, None, :] - at) ** 2).sum(axis=2).argmin(axis=1)
    assert [n for *_, n in found] == np.bincount(nearest, minlength=12).tolist()
    assert all(np.allclose(xy[nearest == i].mean(axis=0), at[i], atol=1e-9) for i in range(12))
