"""DuckDB SQL stating what the route planning jobs return."""

from __future__ import annotations

from lakecdc.plans.expected_sql import DECODED_CTE

FIRST_IMAGES_CTE = f"""{DECODED_CTE},
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ts, part, off) AS landing
                 FROM records WHERE topic = 'dbserver1.demo.bus_status' AND reason = 'ok' AND op IN ('r', 'c'))
  WHERE landing = 1
),
placed AS (
  SELECT * FROM firsts WHERE id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
)"""


def _km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"(2 * 6371 * asin(least(1, sqrt(sin(radians({lat2} - {lat1}) / 2) ** 2 + cos(radians({lat1})) * cos(radians({lat2}))"
            f" * sin(radians({lon2} - {lon1}) / 2) ** 2))))")


ROUTE_RUN_TIMES_SQL = f"""
WITH {FIRST_IMAGES_CTE},
directed AS (
  SELECT id, routeId, split_part(directionId, '_', 2) AS direction, event_time, record_id FROM firsts
  WHERE id IS NOT NULL AND len(directionId) - len(replace(directionId, '_', '')) >= 2
),
marked AS (
  SELECT *, CASE WHEN lag(routeId) OVER w = routeId AND lag(direction) OVER w = direction
                  AND event_time - lag(event_time) OVER w <= 600000 THEN 0 ELSE 1 END AS opens
  FROM directed WINDOW w AS (PARTITION BY id ORDER BY event_time, record_id)
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY event_time, record_id ROWS UNBOUNDED PRECEDING) AS run FROM marked
),
runs AS (
  SELECT id, run, any_value(routeId) AS routeId, any_value(direction) AS direction, min(event_time) AS a, max(event_time) AS b
  FROM numbered GROUP BY id, run
),
counted AS (
  SELECT r.routeId, r.direction, hour(make_timestamp(r.a * 1000)) AS hour_of_day, (n.a - r.a) / 1000 AS seconds
  FROM runs r JOIN runs p ON p.id = r.id AND p.run = r.run - 1 JOIN runs n ON n.id = r.id AND n.run = r.run + 1
  WHERE p.routeId = r.routeId AND n.routeId = r.routeId AND p.direction <> r.direction AND n.direction <> r.direction
    AND r.a - p.b <= 600000 AND n.a - r.b <= 600000
)
SELECT routeId, direction, CAST(hour_of_day AS INTEGER) AS hour_of_day, count(*) AS runs,
       quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.9) AS p90_seconds
FROM counted GROUP BY ALL
"""

ROUTE_DELAY_PLACES_SQL = f"""
WITH {FIRST_IMAGES_CTE},
steps AS (
  SELECT routeId, CAST(floor(lat * 100) AS INTEGER) AS cell_lat, CAST(floor(lon * 100) AS INTEGER) AS cell_lon,
         CAST(hour(make_timestamp(event_time * 1000)) AS INTEGER) AS hour_of_day, lead(routeId) OVER w AS next_route,
         (lead(event_time) OVER w - event_time) / 1000 AS secs, {_km('lat', 'lon', 'lead(lat) OVER w', 'lead(lon) OVER w')} AS km
  FROM placed WINDOW w AS (PARTITION BY id ORDER BY event_time, record_id)
),
moves AS (
  SELECT *, km / secs * 3600 AS kph FROM steps WHERE next_route = routeId AND secs > 0 AND secs <= 120 AND km / secs * 3600 <= 150
),
free AS (
  SELECT routeId, cell_lat, cell_lon, quantile_cont(kph, 0.85) AS free_kph FROM moves GROUP BY ALL
)
SELECT routeId, cell_lat, cell_lon, hour_of_day, count(*) AS movements, round(sum(secs), 3) AS seconds,
       round(sum(CASE WHEN free_kph > 0 THEN greatest(secs - km / free_kph * 3600, 0) ELSE 0 END), 3) AS lost_seconds,
       any_value(free_kph) AS free_kph
FROM moves JOIN free USING (routeId, cell_lat, cell_lon) GROUP BY routeId, cell_lat, cell_lon, hour_of_day
"""

TRANSFER_WAITS_SQL = f"""
WITH {FIRST_IMAGES_CTE},
cells AS (
  SELECT *, CAST(floor(lat * 200) AS INTEGER) AS cell_lat, CAST(floor(lon * 200) AS INTEGER) AS cell_lon FROM placed
),
marked AS (
  SELECT *, coalesce(lag(cell_lat) OVER w = cell_lat AND lag(cell_lon) OVER w = cell_lon AND lag(routeId) OVER w = routeId
                     AND event_time - lag(event_time) OVER w <= 600000, false) AS stays
  FROM cells WINDOW w AS (PARTITION BY id ORDER BY event_time, record_id)
),
arrivals AS (SELECT cell_lat, cell_lon, routeId, event_time FROM marked WHERE NOT stays),
pairs AS (
  SELECT DISTINCT a.cell_lat, a.cell_lon, a.routeId AS from_routeId, b.routeId AS to_routeId
  FROM arrivals a JOIN arrivals b USING (cell_lat, cell_lon) WHERE a.routeId <> b.routeId
),
waits AS (
  SELECT p.*, (SELECT min(b.event_time) FROM arrivals b WHERE b.cell_lat = p.cell_lat AND b.cell_lon = p.cell_lon
               AND b.routeId = p.to_routeId AND b.event_time >= a.event_time) - a.event_time AS wait
  FROM pairs p JOIN arrivals a ON a.cell_lat = p.cell_lat AND a.cell_lon = p.cell_lon AND a.routeId = p.from_routeId
)
SELECT cell_lat, cell_lon, from_routeId, to_routeId, count(*) AS arrivals, count(*) - count(wait) AS unserved,
       median(wait / 1000) AS median_wait_seconds
FROM waits GROUP BY ALL
"""

PEAK_VEHICLES_IN_SERVICE_SQL = """
WITH o AS (
  SELECT id, routeId, event_time AS a, coalesce(lead(event_time) OVER (PARTITION BY id, routeId ORDER BY event_time), event_time) AS nxt
  FROM bus_status WHERE event_time IS NOT NULL),
spans AS (SELECT id, routeId, a, CASE WHEN epoch_us(nxt) - epoch_us(a) <= 600000000 THEN nxt ELSE a END AS b FROM o),
days AS (SELECT DISTINCT routeId, CAST(a AS DATE) AS day FROM spans),
moments AS (SELECT DISTINCT d.routeId, d.day, greatest(s.a, CAST(d.day AS TIMESTAMPTZ)) AS m
            FROM days d JOIN spans s ON s.routeId = d.routeId AND CAST(s.a AS DATE) <= d.day AND CAST(s.b AS DATE) >= d.day),
counts AS (SELECT m.routeId, m.day, m.m, count(DISTINCT s.id) AS n
           FROM moments m JOIN spans s ON s.routeId = m.routeId AND s.a <= m.m AND s.b >= m.m GROUP BY ALL)
SELECT routeId, day, max(n) AS peak_vehicles, arg_max(m, (n, -epoch_us(m))) AS peak_start FROM counts GROUP BY routeId, day
"""

VEHICLE_MINUTE_TRACK_SQL = """
WITH r AS (SELECT * FROM bus_status WHERE event_time IS NOT NULL AND NOT (lat = 0 AND lon = 0)),
v AS (SELECT id, date_trunc('minute', min(event_time)) AS a, max(event_time) AS b FROM r GROUP BY id),
m AS (SELECT id, unnest(generate_series(a, b, INTERVAL 1 MINUTE)) AS minute FROM v),
p AS (SELECT m.id, m.minute, arg_max(r, (r.event_time, r.record_id)) AS p
      FROM m JOIN r ON r.id = m.id AND r.event_time <= m.minute GROUP BY ALL),
n AS (SELECT m.id, m.minute, arg_min(r, (r.event_time, r.record_id)) AS n
      FROM m JOIN r ON r.id = m.id AND r.event_time > m.minute GROUP BY ALL),
j AS (SELECT id, minute, p, n, (epoch_us(minute) - epoch_us(p.event_time)) / (epoch_us(n.event_time) - epoch_us(p.event_time)) AS f
      FROM p LEFT JOIN n USING (id, minute))
SELECT id, minute, p.record_id AS last_record_id, p.routeId AS routeId, p.kph AS kph,
       CASE WHEN p.event_time = minute THEN p.lat ELSE p.lat + (n.lat - p.lat) * f END AS lat,
       CASE WHEN p.event_time = minute THEN p.lon ELSE p.lon + (n.lon - p.lon) * f END AS lon
FROM j WHERE p.event_time = minute OR epoch_us(n.event_time) - epoch_us(p.event_time) <= 600000000
"""
