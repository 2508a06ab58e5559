"""DuckDB SQL stating what the change-topic queries return, used by the tests as a second,
independent statement of the rules (DuckDB's ``json_type`` instead of Spark variants).

Each constant reads the landed tables registered as views under their own names.
"""

from __future__ import annotations

from lakecdc.schemas import REPORT_FIELDS

_INT_RANGE = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def _field_sql(image: str, name: str, spark_type: str) -> tuple[str, str]:
    """(typed value expression, wrong-type flag expression) of one image field."""
    path = f"'$.payload.{image}.{name}'"
    t = f"json_type(js, {path})"
    txt = f"(js->>{path})"
    if spark_type in _INT_RANGE:
        lo, hi = _INT_RANGE[spark_type]
        sql_type = "INTEGER" if spark_type == "int" else "BIGINT"
        ok = f"({t} IN ('BIGINT','UBIGINT') AND TRY_CAST({txt} AS HUGEINT) BETWEEN {lo} AND {hi})"
        val = f"CASE WHEN {ok} THEN CAST({txt} AS {sql_type}) END"
    elif spark_type == "double":
        ok = f"({t} IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT'))"
        val = f"CASE WHEN {ok} THEN CAST({txt} AS DOUBLE) END"
    else:
        ok = f"({t} = 'VARCHAR')"
        val = f"CASE WHEN {ok} THEN {txt} END"
    wrong = f"({t} IS NOT NULL AND {t} <> 'NULL' AND NOT {ok})"
    return val, wrong


def _decoded_cte() -> str:
    cols, wrongs = [], []
    for n, t in REPORT_FIELDS:
        val, wrong = _field_sql("after", n, t)
        cols.append(f"{val} AS {n}")
        wrongs.append(wrong)
    brid, _ = _field_sql("before", "record_id", "bigint")
    broute, _ = _field_sql("before", "routeId", "int")
    tsms, _ = _field_sql("x", "y", "bigint")
    tsms = tsms.replace("$.payload.x.y", "$.payload.ts_ms")
    return f"""
raw AS (
  SELECT topic, "partition" AS part, "offset" AS off, "timestamp" AS ts, key, value,
         decode(value) AS txt
  FROM change_messages
),
parsed AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN json(txt) END AS js FROM raw
),
decoded AS (
  SELECT topic, part, off, ts, key, value, js,
    CASE WHEN json_type(js, '$.payload.op') = 'VARCHAR' THEN js->>'$.payload.op' END AS op,
    {tsms} AS ts_ms,
    {', '.join(cols)},
    {brid} AS before_record_id,
    {broute} AS before_routeId,
    ({' OR '.join(wrongs)}) AS wrong_type
  FROM parsed
),
classified AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'tombstone'
         WHEN octet_length(value) = 0 THEN 'empty'
         WHEN js IS NULL OR json_type(js) <> 'OBJECT' THEN 'not_json'
         WHEN json_type(js, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
         WHEN op IS NULL OR op NOT IN ('c','r','u','d') THEN 'bad_op'
         WHEN op = 'd' THEN 'delete'
         WHEN wrong_type THEN 'bad_type'
         WHEN record_id IS NULL OR routeId IS NULL OR event_time IS NULL THEN 'missing_key'
         ELSE 'ok' END AS reason
  FROM decoded
),
records AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, part, off ORDER BY ts) AS copy_no FROM classified
  ) WHERE copy_no = 1
)"""


DECODED_CTE = _decoded_cte()
REPORT_LIST = ", ".join(n for n, _ in REPORT_FIELDS)

CLASSIFY_CHANGE_MESSAGES_SQL = f"""
WITH {DECODED_CTE}
SELECT topic, part AS "partition", off AS "offset", op,
       CASE WHEN op = 'd' THEN before_record_id ELSE record_id END AS record_id, reason
FROM records
"""


def lake_state_sql(key_scope: str = "partition", ordering: str = "arrival", deletes: str = "ignore",
                   until: str | None = None, after: str | None = None) -> str:
    """The lake table that the change topic yields under one upsert policy."""
    keys = "routeId, record_id" if key_scope == "partition" else "record_id"
    first = "0" if ordering == "arrival" else "CASE WHEN is_delete THEN ts_ms ELSE event_time END"
    keep = "reason = 'ok'"
    if deletes == "apply":
        keep += " OR (reason = 'delete' AND before_record_id IS NOT NULL AND before_routeId IS NOT NULL)"
    bounds = ""
    if until:
        bounds += f" AND ts <= TIMESTAMPTZ '{until}'"
    if after:
        bounds += f" AND ts > TIMESTAMPTZ '{after}'"
    return f"""
WITH {DECODED_CTE},
changes AS (
  SELECT *, reason = 'delete' AS is_delete FROM records
  WHERE topic = 'dbserver1.demo.bus_status' AND ({keep}){bounds}
),
rows AS (
  SELECT CASE WHEN is_delete THEN before_record_id ELSE record_id END AS record_id,
         CASE WHEN is_delete THEN NULL ELSE id END AS id,
         CASE WHEN is_delete THEN before_routeId ELSE routeId END AS routeId,
         CASE WHEN is_delete THEN NULL ELSE directionId END AS directionId,
         CASE WHEN is_delete THEN NULL ELSE predictable END AS predictable,
         CASE WHEN is_delete THEN NULL ELSE secsSinceReport END AS secsSinceReport,
         CASE WHEN is_delete THEN NULL ELSE kph END AS kph,
         CASE WHEN is_delete THEN NULL ELSE heading END AS heading,
         CASE WHEN is_delete THEN NULL ELSE lat END AS lat,
         CASE WHEN is_delete THEN NULL ELSE lon END AS lon,
         CASE WHEN is_delete THEN NULL ELSE leadingVehicleId END AS leadingVehicleId,
         CASE WHEN is_delete THEN NULL ELSE event_time END AS event_time,
         is_delete, {first} AS o1, ts, part, off
  FROM changes
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {keys}
                               ORDER BY o1 DESC NULLS LAST, ts DESC, part DESC, off DESC) AS rn
  FROM rows
)
SELECT {REPORT_LIST} FROM ranked WHERE rn = 1 AND NOT is_delete
"""


TOPIC_TO_LAKE_SQL = lake_state_sql()
LAKE_SQL_ACCESS_SQL = f"""
WITH lake AS ({TOPIC_TO_LAKE_SQL})
SELECT routeId, directionId, count(*) AS reports, count(DISTINCT id) AS vehicles, avg(kph) AS avg_kph,
       to_timestamp(max(event_time) / 1000) AS last_report
FROM lake GROUP BY routeId, directionId
"""
LAKE_UPSERT_EVENT_TIME_ORDER_SQL = lake_state_sql(ordering="event_time")
LAKE_UPSERT_GLOBAL_KEYS_SQL = lake_state_sql(key_scope="global")
LAKE_UPSERT_APPLY_DELETES_SQL = lake_state_sql(deletes="apply")
LAKE_UPSERT_STRICT_SQL = lake_state_sql("global", "event_time", "apply")
STATE_AS_OF_TIME_SQL = lake_state_sql(until="2026-04-09 12:00:00+00")
START_POSITION_LATEST_SQL = lake_state_sql(after="2026-04-10 00:00:00+00")

LAKE_ROUTE_SUMMARY_SQL = f"""
WITH lake AS ({TOPIC_TO_LAKE_SQL})
SELECT routeId, count(*) AS reports, count(DISTINCT id) AS vehicles,
       CAST(sum(kph) AS BIGINT) AS sum_kph, max(event_time) AS last_event_time
FROM lake GROUP BY routeId
"""

LAKE_SERVING_VIEW_SQL = f"""
WITH lake AS ({TOPIC_TO_LAKE_SQL})
SELECT record_id, id, routeId, directionId, kph, predictable, secsSinceReport, heading, lat, lon,
       leadingVehicleId, CAST(to_timestamp(event_time / 1000) AS DATE) AS event_time
FROM lake
"""

PARTITION_OFFSET_AUDIT_SQL = """
SELECT topic, "partition", count(*) AS landed, count(DISTINCT "offset") AS distinct_offsets,
       count(*) - count(DISTINCT "offset") AS duplicate_rows,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM change_messages GROUP BY topic, "partition"
"""

KEY_CHANGE_COUNTS_SQL = f"""
WITH {DECODED_CTE},
keyed AS (
  SELECT CASE WHEN op = 'd' THEN before_record_id ELSE record_id END AS rid, op, ts
  FROM records WHERE topic = 'dbserver1.demo.bus_status' AND reason IN ('ok', 'delete')
),
per_key AS (
  SELECT rid AS record_id, count(*) AS changes, count(*) FILTER (WHERE op = 'u') AS updates,
         min(ts) AS first_ts, max(ts) AS last_ts
  FROM keyed WHERE rid IS NOT NULL GROUP BY rid
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY changes DESC, record_id) AS INTEGER) AS rank,
         record_id, changes, updates, first_ts, last_ts FROM per_key
) WHERE rank <= 100
"""

LATE_ARRIVALS_SQL = f"""
WITH {DECODED_CTE}
SELECT topic, part AS "partition", off AS "offset", record_id, routeId,
       epoch_ms(ts) - event_time AS lateness_ms
FROM records
WHERE topic = 'dbserver1.demo.bus_status' AND reason = 'ok' AND op = 'c'
  AND epoch_ms(ts) - event_time > 600000
"""

CAPTURE_LAG_BY_HOUR_SQL = f"""
WITH {DECODED_CTE},
lags AS (
  SELECT date_trunc('hour', ts) AS hour, epoch_ms(ts) - event_time AS lag_ms FROM records
  WHERE topic = 'dbserver1.demo.bus_status' AND reason = 'ok' AND op = 'c'
)
SELECT hour, count(*) AS messages, min(lag_ms) AS min_lag_ms,
       quantile_disc(lag_ms, 0.5) AS p50_lag_ms, quantile_disc(lag_ms, 0.95) AS p95_lag_ms,
       max(lag_ms) AS max_lag_ms
FROM lags GROUP BY hour
"""

STALE_UPDATE_DETECTION_SQL = f"""
WITH {DECODED_CTE},
v AS (
  SELECT *, max(event_time) OVER (PARTITION BY record_id ORDER BY ts, part, off
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM records WHERE topic = 'dbserver1.demo.bus_status' AND reason = 'ok'
)
SELECT part AS "partition", off AS "offset", record_id, event_time, prior_max AS prior_max_event_time
FROM v WHERE op = 'u' AND prior_max IS NOT NULL AND event_time < prior_max
"""

ROUTE_MOVES_SQL = f"""
WITH {DECODED_CTE}
SELECT part AS "partition", off AS "offset", record_id, before_routeId AS from_route,
       routeId AS to_route, ts AS "timestamp"
FROM records
WHERE topic = 'dbserver1.demo.bus_status' AND reason = 'ok' AND op = 'u'
  AND before_routeId IS NOT NULL AND before_routeId <> routeId
"""

DELETE_AUDIT_SQL = f"""
WITH {DECODED_CTE},
main AS (SELECT * FROM records WHERE topic = 'dbserver1.demo.bus_status'),
dels AS (SELECT * FROM main WHERE reason = 'delete' AND before_record_id IS NOT NULL)
SELECT d.part AS "partition", d.off AS "offset", d.before_record_id AS record_id,
  EXISTS (SELECT 1 FROM main t WHERE t.value IS NULL AND t.key = d.key AND t.part = d.part
          AND t.off > d.off) AS has_tombstone,
  EXISTS (SELECT 1 FROM main u WHERE u.reason = 'ok' AND u.record_id = d.before_record_id
          AND (u.ts, u.part, u.off) > (d.ts, d.part, d.off)) AS reinserted
FROM dels d
"""

LATEST_PER_KEY_IN_BATCH_SQL = f"""
WITH {DECODED_CTE},
v AS (
  SELECT date_trunc('hour', ts) AS batch_start, *,
         row_number() OVER (PARTITION BY date_trunc('hour', ts), routeId, record_id
                            ORDER BY event_time DESC, ts DESC, part DESC, off DESC) AS rn
  FROM records WHERE topic = 'dbserver1.demo.bus_status' AND reason = 'ok'
)
SELECT batch_start, record_id, routeId, id, kph, event_time, part AS "partition", off AS "offset"
FROM v WHERE rn = 1
"""

ROUTE_CHANGE_TOPICS_SQL = f"""
WITH {DECODED_CTE}
SELECT topic, part AS "partition", off AS "offset",
  CASE WHEN json_type(js, '$.payload.source.name') = 'VARCHAR'
        AND json_type(js, '$.payload.source.table') = 'VARCHAR'
       THEN (js->>'$.payload.source.name') || '.' || (js->>'$.payload.source.db') || '.'
            || (js->>'$.payload.source.table') END AS routed_topic,
  op
FROM records
WHERE json_type(js) = 'OBJECT' AND json_type(js, '$.payload.source') = 'OBJECT'
  AND json_type(js, '$.payload.source.db') = 'VARCHAR' AND (js->>'$.payload.source.db') IN ('demo')
"""

TOPIC_TO_CONSOLE_SQL = f"""
WITH {DECODED_CTE}
SELECT {REPORT_LIST} FROM records WHERE topic = 'dbserver1.demo.bus_status'
"""

STREAM_DEDUP_MESSAGES_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM change_messages
"""

STREAM_ROUTE_WINDOW_COUNTS_SQL = f"""
WITH {DECODED_CTE},
v AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, make_timestamp(event_time * 1000)) AS ws
      FROM records WHERE topic = 'dbserver1.demo.bus_status' AND reason = 'ok' AND op IN ('r', 'c'))
SELECT routeId, ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, count(*) AS reports,
       count(DISTINCT id) AS vehicles
FROM v GROUP BY routeId, ws
"""

STREAM_VEHICLE_SESSIONS_SQL = f"""
WITH {DECODED_CTE},
v AS (SELECT id, event_time FROM records
      WHERE topic = 'dbserver1.demo.bus_status' AND reason = 'ok' AND op IN ('r', 'c') AND id IS NOT NULL),
f AS (SELECT *, CASE WHEN event_time - lag(event_time) OVER (PARTITION BY id ORDER BY event_time) <= 600000
                     THEN 0 ELSE 1 END AS new_session FROM v),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT id, min(event_time) AS session_start, max(event_time) AS session_last, count(*) AS reports
FROM s GROUP BY id, sid
"""

STREAM_LATE_ALERTS_SQL = f"""
WITH {DECODED_CTE},
v AS (SELECT routeId, date_trunc('hour', ts) AS hour, epoch_ms(ts) - event_time AS lateness_ms FROM records
      WHERE topic = 'dbserver1.demo.bus_status' AND reason = 'ok' AND op = 'c')
SELECT routeId, hour, count(*) AS late_messages, max(lateness_ms) AS max_lateness_ms
FROM v WHERE lateness_ms > 600000 GROUP BY routeId, hour
"""

STREAM_LATEST_VEHICLE_STATE_SQL = f"""
WITH {DECODED_CTE},
v AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_time DESC, ts DESC, part DESC, off DESC) AS rn
      FROM records WHERE topic = 'dbserver1.demo.bus_status' AND reason = 'ok' AND id IS NOT NULL)
SELECT id, record_id, routeId, lat, lon, kph, event_time FROM v WHERE rn = 1
"""

CHANGES_SINCE_TIME_SQL = f"""
WITH s1 AS ({lake_state_sql(until="2026-04-09 00:00:00+00")}),
s2 AS ({lake_state_sql(until="2026-04-10 00:00:00+00")})
SELECT s2.routeId, s2.record_id,
       CASE WHEN s1.record_id IS NULL THEN 'insert' ELSE 'update' END AS change,
       s2.id, s2.kph, s2.event_time
FROM s2 LEFT JOIN s1 ON s1.routeId = s2.routeId AND s1.record_id = s2.record_id
WHERE s1.record_id IS NULL
   OR s1.id IS DISTINCT FROM s2.id OR s1.directionId IS DISTINCT FROM s2.directionId
   OR s1.predictable IS DISTINCT FROM s2.predictable OR s1.secsSinceReport IS DISTINCT FROM s2.secsSinceReport
   OR s1.kph IS DISTINCT FROM s2.kph OR s1.heading IS DISTINCT FROM s2.heading OR s1.lat IS DISTINCT FROM s2.lat
   OR s1.lon IS DISTINCT FROM s2.lon OR s1.leadingVehicleId IS DISTINCT FROM s2.leadingVehicleId
   OR s1.event_time IS DISTINCT FROM s2.event_time
"""

REDELIVERED_MESSAGES_SQL = f"""
WITH {DECODED_CTE},
r AS (
  SELECT topic, part, off, ts,
         CAST(json_merge_patch(json_extract(js, '$.payload'), '{{"ts_ms": null}}') AS VARCHAR) AS fp
  FROM records WHERE json_type(js) = 'OBJECT' AND json_type(js, '$.payload') = 'OBJECT')
SELECT topic, arg_min(part, (ts, part, off)) AS first_partition, arg_min(off, (ts, part, off)) AS first_offset,
       count(*) AS copies, min(ts) AS first_ts, max(ts) AS last_ts
FROM r GROUP BY topic, fp HAVING count(*) >= 2
"""


def _anomalies_sql() -> str:
    declared = ", ".join(f"'{n}'" for n, _ in REPORT_FIELDS)
    parts = [f"""SELECT topic, part, off, ts, 'unknown_field' AS anomaly, k AS field
FROM (SELECT *, unnest(json_keys(js, '$.payload.after')) AS k FROM objs) WHERE k NOT IN ({declared})"""]
    for n, t in REPORT_FIELDS:
        _, wrong = _field_sql("after", n, t)
        parts.append(f"SELECT topic, part, off, ts, 'missing_field', '{n}' FROM objs "
                     f"WHERE json_type(js, '$.payload.after.{n}') IS NULL")
        parts.append(f"SELECT topic, part, off, ts, 'wrong_type', '{n}' FROM objs WHERE {wrong}")
    union = "\nUNION ALL ".join(parts)
    return f"""
WITH {DECODED_CTE},
objs AS (SELECT * FROM records WHERE json_type(js) = 'OBJECT' AND json_type(js, '$.payload.after') = 'OBJECT'),
a AS ({union})
SELECT anomaly, field, count(DISTINCT (topic, part, off)) AS records, min(ts) AS first_ts
FROM a GROUP BY anomaly, field
"""


ENVELOPE_FIELD_ANOMALIES_SQL = _anomalies_sql()
