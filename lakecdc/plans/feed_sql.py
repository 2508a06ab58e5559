"""DuckDB SQL stating what the feed jobs return, used by the tests."""

from lakecdc.operators.ingest import FEED_FIELDS

_ELEMENTS = """
polls AS (SELECT DISTINCT poll_id, poll_ts, body FROM feed_responses),
arr AS (
  SELECT poll_id, poll_ts, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY' THEN json(body) END AS js
  FROM polls),
idx AS (SELECT poll_id, poll_ts, js, unnest(range(CAST(json_array_length(js) AS BIGINT))) AS position
        FROM arr WHERE js IS NOT NULL),
elems AS (SELECT poll_id, poll_ts, CAST(position AS INTEGER) AS position,
                 json_extract(js, '$[' || position || ']') AS e FROM idx)
"""


def _int_text(f):
    t = f"(e->>'$.{f}')"
    return (f"CASE WHEN json_type(e, '$.{f}') = 'VARCHAR' AND regexp_full_match({t}, '-?[0-9]+') "
            f"AND TRY_CAST({t} AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST({t} AS INTEGER) END")


def _json_int(f):
    t = f"(e->>'$.{f}')"
    return (f"CASE WHEN json_type(e, '$.{f}') IN ('BIGINT','UBIGINT') "
            f"AND TRY_CAST({t} AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST({t} AS INTEGER) END")


def _json_num(f):
    return f"CASE WHEN json_type(e, '$.{f}') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(e->>'$.{f}' AS DOUBLE) END"


def _present(f):
    return f"(json_type(e, '$.{f}') IS NOT NULL AND json_type(e, '$.{f}') <> 'NULL')"


_TYPED = f"""
typed AS (
  SELECT poll_id, poll_ts, position,
    {_int_text('id')} AS id, {_int_text('routeId')} AS routeId, e->>'$.directionId' AS directionId,
    CASE WHEN json_type(e, '$.predictable') = 'BOOLEAN' THEN CAST(e->>'$.predictable' AS BOOLEAN) END AS predictable,
    {_json_int('secsSinceReport')} AS secsSinceReport, {_json_int('kph')} AS kph, {_json_int('heading')} AS heading,
    {_json_num('lat')} AS lat, {_json_num('lon')} AS lon, {_int_text('leadingVehicleId')} AS leadingVehicleId,
    {_present('heading')} AS heading_present, {_present('leadingVehicleId')} AS leading_present
  FROM elems),
checked AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN length(directionId) > 40 THEN 'direction_too_long' END,
      CASE WHEN heading_present AND heading IS NULL THEN 'heading_invalid' END,
      CASE WHEN id IS NULL THEN 'id_invalid' END,
      CASE WHEN kph IS NULL THEN 'kph_invalid' END,
      CASE WHEN lat IS NULL THEN 'lat_invalid' END,
      CASE WHEN leading_present AND leadingVehicleId IS NULL THEN 'leading_invalid' END,
      CASE WHEN lon IS NULL THEN 'lon_invalid' END,
      CASE WHEN routeId IS NULL THEN 'route_invalid' END,
      CASE WHEN secsSinceReport IS NULL THEN 'secs_invalid' END], lambda x: x IS NOT NULL)) AS reasons
  FROM typed)
"""

FEED_VEHICLE_ROWS_SQL = f"""
WITH {_ELEMENTS}
SELECT poll_id, position, {', '.join(f"e->>'$.{f}' AS {f}" for f in FEED_FIELDS)} FROM elems
"""

FEED_TO_STATUS_TABLE_SQL = f"""
WITH {_ELEMENTS}, {_TYPED}
SELECT CAST(row_number() OVER (ORDER BY poll_ts, poll_id, position) AS BIGINT) AS record_id,
       id, routeId, directionId, predictable, secsSinceReport, kph, heading, lat, lon, leadingVehicleId,
       date_trunc('second', poll_ts) AS event_time
FROM checked WHERE len(reasons) = 0
"""

FEED_REJECTS_SQL = f"""
WITH {_ELEMENTS}, {_TYPED}
SELECT poll_id, position, reasons FROM checked WHERE len(reasons) > 0
UNION ALL
SELECT DISTINCT poll_id, CAST(NULL AS INTEGER), ['body_not_array'] FROM arr WHERE js IS NULL
"""

FEED_POLL_HEALTH_SQL = f"""
WITH {_ELEMENTS}, {_TYPED},
landings AS (SELECT poll_id, count(*) - 1 AS duplicate_landings FROM feed_responses GROUP BY poll_id),
counts AS (SELECT poll_id, count(*) FILTER (WHERE len(reasons) = 0) AS accepted,
                  count(*) FILTER (WHERE len(reasons) > 0) AS rejected FROM checked GROUP BY poll_id)
SELECT a.poll_id, a.poll_ts,
       CASE WHEN a.body IS NULL THEN 'null_body' WHEN a.js IS NULL THEN 'not_array'
            WHEN json_array_length(a.js) = 0 THEN 'empty' ELSE 'ok' END AS status,
       CAST(coalesce(json_array_length(a.js), 0) AS INTEGER) AS elements,
       CAST(coalesce(c.accepted, 0) AS INTEGER) AS accepted, CAST(coalesce(c.rejected, 0) AS INTEGER) AS rejected,
       CAST(l.duplicate_landings AS INTEGER) AS duplicate_landings
FROM arr a JOIN landings l USING (poll_id) LEFT JOIN counts c USING (poll_id)
"""

FEED_REPEATED_REPORTS_SQL = f"""
WITH {_ELEMENTS}, {_TYPED},
acc AS (SELECT * FROM checked WHERE len(reasons) = 0),
w AS (
  SELECT poll_id, position, id, routeId, directionId, kph, heading, lat, lon,
         lag(poll_id) OVER o AS prev_poll_id, lag(position) OVER o AS prev_position,
         lag(routeId) OVER o AS p_routeId, lag(directionId) OVER o AS p_directionId, lag(kph) OVER o AS p_kph,
         lag(heading) OVER o AS p_heading, lag(lat) OVER o AS p_lat, lag(lon) OVER o AS p_lon
  FROM acc WINDOW o AS (PARTITION BY id ORDER BY poll_ts, poll_id, position))
SELECT poll_id, position, id, prev_poll_id, prev_position FROM w
WHERE prev_poll_id IS NOT NULL AND routeId IS NOT DISTINCT FROM p_routeId
  AND directionId IS NOT DISTINCT FROM p_directionId AND kph IS NOT DISTINCT FROM p_kph
  AND heading IS NOT DISTINCT FROM p_heading AND lat IS NOT DISTINCT FROM p_lat AND lon IS NOT DISTINCT FROM p_lon
"""

FEED_TO_LAKE_END_TO_END_SQL = f"""
WITH s AS ({FEED_TO_STATUS_TABLE_SQL})
SELECT record_id, id, routeId, directionId, CAST(predictable AS INTEGER) AS predictable, secsSinceReport, kph,
       heading, lat, lon, leadingVehicleId, epoch_ms(event_time) AS event_time
FROM s
"""
