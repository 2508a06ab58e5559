"""DuckDB SQL stating what the fleet analytics return, written the direct way (self-joins and
correlated lookups), used by the tests to check the Spark plans."""

HAVERSINE_KM = """(2 * 6371.0 * asin(CASE WHEN {lat1} IS NULL OR {lat2} IS NULL OR {lon1} IS NULL OR {lon2} IS NULL
    THEN NULL ELSE least(1.0, sqrt(
    pow(sin(radians({lat2} - {lat1}) / 2), 2)
    + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))) END))"""


def _hav(lat1, lon1, lat2, lon2):
    return HAVERSINE_KM.format(lat1=lat1, lon1=lon1, lat2=lat2, lon2=lon2)


ROUTE_HOURLY_ACTIVITY_SQL = """
SELECT routeId, date_trunc('hour', event_time) AS hour, count(*) AS reports, count(DISTINCT id) AS vehicles,
       avg(kph) AS avg_kph, avg(CASE WHEN kph = 0 THEN 1.0 ELSE 0.0 END) AS stopped_share
FROM bus_status WHERE event_time IS NOT NULL GROUP BY ALL
"""

ROUTE_SPEED_PERCENTILES_SQL = """
SELECT routeId, count(*) AS reports, CAST(quantile_disc(kph, 0.5) AS INTEGER) AS p50_kph,
       CAST(quantile_disc(kph, 0.9) AS INTEGER) AS p90_kph
FROM bus_status GROUP BY routeId
"""

STALE_REPORT_SHARE_SQL = """
SELECT routeId, count(*) AS reports, count(*) FILTER (WHERE secsSinceReport > 60) AS stale_reports,
       (count(*) FILTER (WHERE secsSinceReport > 60)) / count(*) AS stale_share,
       (count(*) FILTER (WHERE predictable = false)) / count(*) AS unpredictable_share
FROM bus_status GROUP BY routeId
"""

STATUS_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM bus_status"
    for c in ["record_id", "id", "routeId", "directionId", "predictable", "secsSinceReport", "kph",
              "heading", "lat", "lon", "leadingVehicleId", "event_time"])

VEHICLE_LATEST_POSITION_SQL = """
SELECT id, record_id, routeId, directionId, lat, lon, kph, heading, event_time FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_time DESC, record_id DESC) AS rn
  FROM bus_status WHERE event_time IS NOT NULL) WHERE rn = 1
"""

TOP_SPEED_VEHICLES_DAILY_SQL = """
WITH per AS (
  SELECT CAST(event_time AS DATE) AS day, id, max(kph) AS max_kph, count(*) AS reports
  FROM bus_status WHERE event_time IS NOT NULL GROUP BY ALL)
SELECT day, rank, id, max_kph, reports FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY max_kph DESC, id) AS INTEGER) AS rank FROM per)
WHERE rank <= 10
"""

VEHICLE_ROUTE_SWITCHES_SQL = """
SELECT id, CAST(event_time AS DATE) AS day, list_sort(list(DISTINCT routeId)) AS routes, count(*) AS reports
FROM bus_status WHERE event_time IS NOT NULL GROUP BY ALL HAVING count(DISTINCT routeId) >= 2
"""

ROUTE_DIRECTION_DAILY_ROLLUP_SQL = """
WITH b AS (SELECT CAST(event_time AS DATE) AS day, * FROM bus_status WHERE event_time IS NOT NULL)
SELECT 'route_direction' AS level, day, routeId, directionId, count(*) AS reports, CAST(sum(kph) AS BIGINT) AS sum_kph FROM b GROUP BY day, routeId, directionId
UNION ALL SELECT 'route', day, routeId, NULL, count(*), CAST(sum(kph) AS BIGINT) FROM b GROUP BY day, routeId
UNION ALL SELECT 'day', day, NULL, NULL, count(*), CAST(sum(kph) AS BIGINT) FROM b GROUP BY day
UNION ALL SELECT 'all', NULL, NULL, NULL, count(*), CAST(sum(kph) AS BIGINT) FROM b
"""

SPATIAL_GRID_HEATMAP_SQL = """
SELECT CAST(floor(lat * 100) AS INTEGER) AS cell_lat, CAST(floor(lon * 100) AS INTEGER) AS cell_lon,
       CAST(hour(event_time) AS INTEGER) AS hour_of_day, count(*) AS reports, count(DISTINCT id) AS vehicles,
       avg(kph) AS avg_kph
FROM bus_status WHERE event_time IS NOT NULL AND NOT (lat = 0 AND lon = 0) GROUP BY ALL
"""

_PAIRS = f"""
  SELECT *, {_hav('prev_lat', 'prev_lon', 'lat', 'lon')} AS distance_km,
         epoch(event_time) - epoch(prev_event_time) AS seconds
  FROM (SELECT *, lag(record_id) OVER w AS prev_record_id, lag(event_time) OVER w AS prev_event_time,
               lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
        FROM {{src}} WINDOW w AS (PARTITION BY {{part}} ORDER BY event_time, record_id))
"""
_JUMP = "((seconds > 0 AND distance_km / seconds * 3600 > 150) OR (seconds = 0 AND distance_km > 0.1))"

GPS_JUMP_OUTLIERS_SQL = f"""
WITH p AS ({_PAIRS.format(src="(SELECT * FROM bus_status WHERE event_time IS NOT NULL)", part="id")})
SELECT id, record_id, prev_record_id, distance_km, CAST(seconds AS BIGINT) AS seconds,
       CASE WHEN seconds <> 0 THEN distance_km / seconds * 3600 END AS implied_kph
FROM p WHERE prev_record_id IS NOT NULL AND {_JUMP}
"""

VEHICLE_DAILY_DISTANCE_SQL = f"""
WITH p AS ({_PAIRS.format(src="(SELECT *, CAST(event_time AS DATE) AS day FROM bus_status WHERE event_time IS NOT NULL)", part="id, day")}),
u AS (SELECT *, prev_record_id IS NOT NULL AND NOT (lat = 0 AND lon = 0) AND NOT (prev_lat = 0 AND prev_lon = 0)
                AND NOT {_JUMP} AS usable FROM p)
SELECT id, day, count(*) AS reports, count(*) FILTER (WHERE usable) AS pairs_used,
       coalesce(sum(distance_km) FILTER (WHERE usable), 0.0) AS distance_km
FROM u GROUP BY id, day
"""

VEHICLE_TRIP_SESSIONS_SQL = """
WITH f AS (
  SELECT *, CASE WHEN epoch(event_time) - epoch(lag(event_time) OVER (PARTITION BY id ORDER BY event_time)) <= 600
                 THEN 0 ELSE 1 END AS new_session
  FROM bus_status WHERE event_time IS NOT NULL),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS reports,
       count(DISTINCT routeId) AS routes, max(kph) AS max_kph
FROM s GROUP BY id, sid
"""

VEHICLE_STOP_DWELLS_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_time, record_id) AS pos,
         row_number() OVER (PARTITION BY id, kph = 0 ORDER BY event_time, record_id) AS pos_in
  FROM bus_status WHERE event_time IS NOT NULL),
r AS (SELECT id, pos - pos_in AS run, arg_min(record_id, pos) AS first_record_id, min(event_time) AS start_time,
             max(event_time) AS end_time, count(*) AS reports, arg_min(lat, pos) AS lat, arg_min(lon, pos) AS lon
      FROM o WHERE kph = 0 GROUP BY id, pos - pos_in)
SELECT id, first_record_id, start_time, end_time, reports,
       CAST(epoch(end_time) - epoch(start_time) AS BIGINT) AS dwell_seconds, lat, lon
FROM r WHERE reports >= 2
"""

ROUTE_HEADWAY_SQL = """
WITH f AS (
  SELECT routeId, directionId, CAST(event_time AS DATE) AS day, id,
         arg_min(event_time, (event_time, record_id)) AS first_seen
  FROM bus_status WHERE event_time IS NOT NULL AND directionId IS NOT NULL GROUP BY ALL),
h AS (SELECT *, CAST(epoch(first_seen) - epoch(lag(first_seen) OVER (PARTITION BY routeId, directionId, day
                                                                     ORDER BY first_seen, id)) AS BIGINT) AS headway_seconds
      FROM f)
SELECT * FROM h WHERE headway_seconds IS NOT NULL
"""

LEADING_VEHICLE_VALIDITY_SQL = """
SELECT f.record_id, f.id, f.leadingVehicleId,
  CASE WHEN f.leadingVehicleId = f.id THEN 'self'
       WHEN NOT EXISTS (SELECT 1 FROM bus_status k WHERE k.id = f.leadingVehicleId) THEN 'unknown_vehicle'
       WHEN f.event_time IS NULL THEN 'no_time'
       WHEN NOT EXISTS (SELECT 1 FROM bus_status l WHERE l.id = f.leadingVehicleId AND l.routeId = f.routeId
                        AND l.event_time BETWEEN f.event_time - INTERVAL 120 SECOND
                                             AND f.event_time + INTERVAL 120 SECOND) THEN 'other_route'
       ELSE 'ok' END AS status
FROM bus_status f WHERE f.leadingVehicleId IS NOT NULL
"""

LEADER_FOLLOW_DISTANCE_SQL = f"""
WITH c AS (
  SELECT f.record_id, f.id, f.leadingVehicleId, f.lat, f.lon, f.event_time,
         l.record_id AS lrid, l.lat AS llat, l.lon AS llon, l.event_time AS lt,
         row_number() OVER (PARTITION BY f.record_id ORDER BY l.event_time DESC NULLS LAST, l.record_id DESC NULLS LAST) AS rn
  FROM bus_status f LEFT JOIN bus_status l
    ON l.id = f.leadingVehicleId AND l.event_time <= f.event_time
   AND l.event_time >= f.event_time - INTERVAL 120 SECOND
  WHERE f.leadingVehicleId IS NOT NULL AND f.event_time IS NOT NULL)
SELECT record_id, id, leadingVehicleId, lrid AS leader_record_id,
       CAST(epoch(event_time) - epoch(lt) AS BIGINT) AS gap_seconds,
       {_hav('lat', 'lon', 'llat', 'llon')} * 1000 AS distance_m
FROM c WHERE rn = 1
"""

BUS_BUNCHING_PAIRS_SQL = f"""
WITH l AS (
  SELECT id, routeId, directionId, date_trunc('minute', event_time) AS minute,
         arg_max(lat, (event_time, record_id)) AS lat, arg_max(lon, (event_time, record_id)) AS lon
  FROM bus_status WHERE event_time IS NOT NULL AND directionId IS NOT NULL AND NOT (lat = 0 AND lon = 0)
  GROUP BY ALL)
SELECT a.routeId, a.directionId, a.minute, a.id AS id_a, b.id AS id_b,
       {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} * 1000 AS distance_m
FROM l a JOIN l b ON a.routeId = b.routeId AND a.directionId = b.directionId AND a.minute = b.minute AND a.id < b.id
WHERE {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} * 1000 <= 200
"""

BUNCHING_PLATOONS_SQL = f"""
WITH RECURSIVE pairs AS ({BUS_BUNCHING_PAIRS_SQL}),
e AS (SELECT routeId, directionId, minute, id_a AS a, id_b AS b FROM pairs
      UNION ALL SELECT routeId, directionId, minute, id_b, id_a FROM pairs),
reach(routeId, directionId, minute, node, other) AS (
  SELECT DISTINCT routeId, directionId, minute, a, a FROM e
  UNION
  SELECT r.routeId, r.directionId, r.minute, r.node, e.b
  FROM reach r JOIN e ON e.routeId = r.routeId AND e.directionId = r.directionId AND e.minute = r.minute
   AND e.a = r.other)
SELECT routeId, directionId, minute, node AS id, min(other) AS platoon_id, CAST(count(DISTINCT other) AS INTEGER) AS size
FROM reach GROUP BY routeId, directionId, minute, node
"""
