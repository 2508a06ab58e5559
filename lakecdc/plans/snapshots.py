"""Jobs over snapshots of the operational table: capture, publish, bootstrap and reconcile."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecdc.operators.capture import capture_changes, envelope_image, publish_changes, write_topic
from lakecdc.operators.merge import DELETED, ORDER, UpsertPolicy
from lakecdc.plans.lake import lake_state
from lakecdc.schemas import REPORT_COLUMNS, STATUS_COLUMNS
from lakecdc.session import run_dir, use_utc
from lakecdc.sources.tables import bus_status, bus_status_prev, in_key_ranges
from lakecdc.table.lake_table import LakeTable

# Snapshot loads and catch-ups use table-wide keys: the latest image wins, deletes remove.
SNAPSHOT_POLICY = UpsertPolicy(key_scope="global", ordering="arrival", deletes="apply")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def lake_rows(table_rows: DataFrame) -> DataFrame:
    """Operational-table rows in lake form: predictable as 0/1, event_time as epoch ms."""
    return table_rows.select(*[
        F.col(c).cast("int").alias(c) if c == "predictable"
        else F.unix_millis(F.col(c)).alias(c) if c == "event_time"
        else F.col(c) for c in STATUS_COLUMNS])


def _stored(rows: DataFrame, at: dt.datetime, deleted: bool = False) -> DataFrame:
    order = F.struct(F.lit(0).cast("bigint").alias("value"), F.lit(at).cast("timestamp").alias("ts"),
                     F.lit(0).alias("part"), F.lit(0).cast("bigint").alias("off"))
    return rows.select(*REPORT_COLUMNS, order.alias(ORDER), F.lit(deleted).alias(DELETED))


def snapshot_changes(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return capture_changes(bus_status_prev(spark, base), bus_status(spark, base))


def snapshot_to_change_topic(spark: SparkSession, base: str) -> DataFrame:
    """Compare the two snapshots and publish one change envelope per changed row.

    The changes and their envelopes land as Parquet files in a fresh folder under the shared folder,
    so the snapshots are compared once; the result lists each change with its changed columns and routes.
    """
    work = run_dir(spark, "snapshot_topic")
    found = snapshot_changes(spark, base)
    found.write.parquet(f"{work}/changes")
    changes = spark.read.schema(found.schema).parquet(f"{work}/changes")
    write_topic(publish_changes(changes, dt.datetime.now(dt.timezone.utc)), f"{work}/topic")
    return changes.select("record_id", "op", "changed_columns",
                          F.col("before.routeId").alias("route_before"), F.col("after.routeId").alias("route_after"))


def snapshot_diff_summary(spark: SparkSession, base: str) -> DataFrame:
    """Inserts, updates, deletes and route moves per route between the snapshots."""
    ch = snapshot_changes(spark, base)
    route = F.when(F.col("op") == "d", F.col("before.routeId")).otherwise(F.col("after.routeId"))
    moved = (F.col("op") == "u") & ~F.col("before.routeId").eqNullSafe(F.col("after.routeId"))
    return (ch.groupBy(route.alias("routeId")).agg(
        F.count(F.when(F.col("op") == "c", 1)).alias("inserts"),
        F.count(F.when(F.col("op") == "u", 1)).alias("updates"),
        F.count(F.when(F.col("op") == "d", 1)).alias("deletes"),
        F.count(F.when(moved, 1)).alias("route_moves")))


def load_snapshot(table: LakeTable, snapshot: DataFrame, version: int = 0,
                  at: dt.datetime = EPOCH) -> bool:
    """Bootstrap ``table`` from a full snapshot of the operational table as one version."""
    return table.apply(_stored(lake_rows(snapshot), at), version)


def initial_lake_load(spark: SparkSession, base: str) -> DataFrame:
    """Bootstrap a lake table from the operational table's full snapshot, read in key ranges; return the table."""
    use_utc(spark)
    table = LakeTable(spark, f"{run_dir(spark, 'initial_load')}/lake", SNAPSHOT_POLICY)
    load_snapshot(table, in_key_ranges(bus_status(spark, base), "record_id"))
    return table.read()


def change_rows_from_capture(changes: DataFrame, at: dt.datetime) -> DataFrame:
    """Stored lake rows for captured changes: images for c and u, delete markers for d."""
    img = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    rows = changes.select(img.alias("r"), (F.col("op") == "d").alias("_d"))
    cols = []
    for c in STATUS_COLUMNS:
        v = F.col(f"r.{c}")
        if c == "predictable":
            v = v.cast("int")
        elif c == "event_time":
            v = F.unix_millis(v)
        if c not in ("record_id", "routeId"):
            v = F.when(~F.col("_d"), v)
        cols.append(v.alias(c))
    order = F.struct(F.lit(0).cast("bigint").alias("value"), F.lit(at).cast("timestamp").alias("ts"),
                     F.lit(0).alias("part"), F.lit(0).cast("bigint").alias("off"))
    return rows.select(*cols, order.alias(ORDER), F.col("_d").alias(DELETED))


def snapshot_catchup_to_lake(spark: SparkSession, base: str) -> DataFrame:
    """Load the older snapshot, then apply the captured differences to reach the newer one.

    Only partitions that the changes touch are rewritten. Every row carries its ordering value,
    so applying the same changes again, as a replay or as a new commit, leaves the table as it is.
    """
    use_utc(spark)
    work = run_dir(spark, "catchup")
    table = LakeTable(spark, f"{work}/lake", SNAPSHOT_POLICY)
    load_snapshot(table, bus_status_prev(spark, base), 0, EPOCH)
    changes = snapshot_changes(spark, base)
    captured_at = dt.datetime(1970, 1, 2, tzinfo=dt.timezone.utc)
    rows = change_rows_from_capture(changes, captured_at)
    table.apply(rows, 1)
    return table.read()


def lake_source_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Compare the lake table built from the topic (table-wide keys) with the operational table."""
    use_utc(spark)
    lake = lake_state(spark, base, UpsertPolicy(key_scope="global"))
    src = lake_rows(bus_status(spark, base))
    j = (lake.select("record_id", F.struct(*STATUS_COLUMNS).alias("l"))
         .join(src.select("record_id", F.struct(*STATUS_COLUMNS).alias("s")), "record_id", "full_outer"))
    diffs = F.filter(F.array(*[F.when(~F.col(f"l.{c}").eqNullSafe(F.col(f"s.{c}")), F.lit(c))
                               for c in STATUS_COLUMNS]), lambda x: x.isNotNull())
    status = (F.when(F.col("l").isNull(), "missing_in_lake").when(F.col("s").isNull(), "extra_in_lake")
              .when(F.size(diffs) > 0, "mismatch"))
    empty = F.array().cast("array<string>")
    return (j.select("record_id", status.alias("status"),
                     F.when(status == "mismatch", diffs).otherwise(empty).alias("mismatched_columns"))
            .filter(F.col("status").isNotNull()))
