"""DuckDB SQL stating what the snapshot jobs return, used by the tests."""

from lakecdc.plans.expected_sql import lake_state_sql
from lakecdc.schemas import STATUS_COLUMNS


def _diff_list(a: str, b: str) -> str:
    items = ", ".join(f"CASE WHEN {a}.{c} IS DISTINCT FROM {b}.{c} THEN '{c}' END" for c in STATUS_COLUMNS)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


SNAPSHOT_CHANGES_CTE = f"""
changes AS (
  SELECT coalesce(o.record_id, n.record_id) AS record_id,
         CASE WHEN o.record_id IS NULL THEN 'c' WHEN n.record_id IS NULL THEN 'd'
              WHEN len({_diff_list('o', 'n')}) > 0 THEN 'u' END AS op,
         CASE WHEN o.record_id IS NOT NULL AND n.record_id IS NOT NULL THEN {_diff_list('o', 'n')}
              ELSE []::VARCHAR[] END AS changed_columns,
         o.routeId AS route_before, n.routeId AS route_after
  FROM bus_status_prev o FULL JOIN bus_status n ON o.record_id = n.record_id
)"""

SNAPSHOT_TO_CHANGE_TOPIC_SQL = f"""
WITH {SNAPSHOT_CHANGES_CTE}
SELECT record_id, op, changed_columns, route_before, route_after FROM changes WHERE op IS NOT NULL
"""

SNAPSHOT_DIFF_SUMMARY_SQL = f"""
WITH {SNAPSHOT_CHANGES_CTE}
SELECT CASE WHEN op = 'd' THEN route_before ELSE route_after END AS routeId,
       count(*) FILTER (WHERE op = 'c') AS inserts, count(*) FILTER (WHERE op = 'u') AS updates,
       count(*) FILTER (WHERE op = 'd') AS deletes,
       count(*) FILTER (WHERE op = 'u' AND route_before IS DISTINCT FROM route_after) AS route_moves
FROM changes WHERE op IS NOT NULL GROUP BY 1
"""

LAKE_ROWS_OF_BUS_STATUS = """
SELECT record_id, id, routeId, directionId, CAST(predictable AS INTEGER) AS predictable, secsSinceReport, kph,
       heading, lat, lon, leadingVehicleId, epoch_ms(event_time) AS event_time
FROM bus_status
"""

INITIAL_LAKE_LOAD_SQL = LAKE_ROWS_OF_BUS_STATUS
SNAPSHOT_CATCHUP_TO_LAKE_SQL = LAKE_ROWS_OF_BUS_STATUS

LAKE_SOURCE_RECONCILE_SQL = f"""
WITH lake AS ({lake_state_sql(key_scope="global")}),
src AS ({LAKE_ROWS_OF_BUS_STATUS}),
j AS (
  SELECT coalesce(l.record_id, s.record_id) AS record_id,
         CASE WHEN l.record_id IS NULL THEN 'missing_in_lake' WHEN s.record_id IS NULL THEN 'extra_in_lake'
              WHEN len({_diff_list('l', 's')}) > 0 THEN 'mismatch' END AS status,
         CASE WHEN l.record_id IS NOT NULL AND s.record_id IS NOT NULL THEN {_diff_list('l', 's')}
              ELSE []::VARCHAR[] END AS mismatched_columns
  FROM lake l FULL JOIN src s ON l.record_id = s.record_id
)
SELECT * FROM j WHERE status IS NOT NULL
"""
