"""Bring quarantined change messages back into the lake table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecdc.operators.merge import ORDER, change_rows
from lakecdc.operators.repair import repair_messages
from lakecdc.session import shared_dir
from lakecdc.table.lake_table import LakeTable


def replay_quarantine(table: LakeTable, quarantined: DataFrame) -> DataFrame:
    """Repair quarantined messages, upsert them into ``table`` and say what became of each.

    A repaired message takes its original place in the order of changes, so it never overwrites a later one, and replaying it
    again changes nothing. Returns (partition, offset, outcome, record_id, routeId); the outcome is ``applied``,
    ``superseded`` by a later change of the same row, ``skipped`` for a delete, or ``unrepairable``. The quarantine itself is
    only read: what can't be repaired stays there with its raw value.
    """
    shared_dir(table.spark)
    repaired = repair_messages(quarantined.dropDuplicates(["topic", "partition", "offset"])).checkpoint()
    changes = change_rows(repaired.where("reason = 'ok'"), table.policy)
    routes = [row.routeId for row in changes.select("routeId").distinct().collect()]
    if routes:
        table.amend(changes)
    stored = table.read_stored(routes=routes).select("record_id", "routeId", F.struct(
        F.col(f"{ORDER}.part").alias("partition"), F.col(f"{ORDER}.off").alias("offset")).alias("winner"))
    usable = F.col("reason") == "ok"
    mine = F.struct("partition", "offset") == F.col("winner")
    outcome = (F.when(usable & mine, "applied").when(usable, "superseded").when(F.col("reason") == "delete", "skipped")
               .otherwise("unrepairable"))
    keys = repaired.select("partition", "offset", "reason", *[F.when(usable, F.col(c)).alias(c) for c in ("record_id", "routeId")])
    return keys.join(stored, ["record_id", "routeId"], "left").select("partition", "offset", outcome.alias("outcome"), "record_id", "routeId")
