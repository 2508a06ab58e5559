"""What the change log says beyond the current table: versions of every report, and what each commit did to the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecdc.operators.merge import DELETED, LAKE_STORED_COLUMNS, ORDER
from lakecdc.schemas import REPORT_COLUMNS
from lakecdc.session import shared_dir


def report_versions(changes: DataFrame) -> DataFrame:
    """Every version of every report, from change rows keyed by record_id: (record_id, version, valid_from, valid_to, ...).

    A change opens a version unless the report's open one is equal; the next version or a delete ends it. A change only has to
    be compared with the one before it, because an equal change leaves the open version's image as it is.

    Changes are sorted by key and arrival into slices of equal size, so the changes of one busy report may fill many slices.
    Neighbours are found inside a slice; what crosses its border comes from one row per slice.
    """
    shared_dir(changes.sparkSession)
    order = ["record_id", F.col(f"{ORDER}.ts"), F.col(f"{ORDER}.part"), F.col(f"{ORDER}.off")]
    events = (changes.select(*LAKE_STORED_COLUMNS).withColumns({"_part": F.col(f"{ORDER}.part"), "_off": F.col(f"{ORDER}.off")})
              .dropDuplicates(["_part", "_off"])
              .select("record_id", ORDER, DELETED, F.struct(*REPORT_COLUMNS).alias("image"))
              .repartitionByRange(*order).withColumn("slice", F.spark_partition_id()).checkpoint())
    last = F.struct("record_id", F.col(f"{ORDER}.ts").alias("ts"), F.col(f"{ORDER}.part").alias("part"),
                    F.col(f"{ORDER}.off").alias("off"), DELETED, "image")
    ends = (events.groupBy("slice").agg(F.max(last).alias("end"))  # one row per slice
            .select("slice", F.lag("end").over(Window.orderBy("slice")).alias("earlier")))
    in_slice = Window.partitionBy("slice").orderBy(*order)
    before = F.coalesce(F.lag(last).over(in_slice), F.col("earlier"))
    seen = events.join(ends, "slice").withColumn("before", before)
    was_open = F.coalesce((F.col("before.record_id") == F.col("record_id")) & ~F.col(f"before.{DELETED}"), F.lit(False))
    opens = ~F.col(DELETED) & (~was_open | ~F.col("image").eqNullSafe(F.col("before.image")))
    edges = (seen.select("slice", "record_id", ORDER, "image", opens.alias("opens"), (F.col(DELETED) & was_open).alias("closes"))
             .where("opens or closes").checkpoint())

    by_slice = Window.partitionBy("record_id").orderBy("slice")
    borders = (edges.groupBy("record_id", "slice").agg(F.count_if("opens").alias("opened"), F.min(f"{ORDER}.ts").alias("first"))
               .withColumns({"slices": F.count(F.lit(1)).over(Window.partitionBy("record_id")),
                             "opened_before": F.sum("opened").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)),
                             "next_edge": F.lead("first").over(by_slice)})
               .where("slices > 1").select("record_id", "slice", "opened_before", "next_edge"))
    of_report = Window.partitionBy("slice", "record_id").orderBy(*order[1:])
    counted = F.count_if("opens").over(of_report.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    versions = edges.withColumns({"counted": counted, "next": F.lead(f"{ORDER}.ts").over(of_report)}).where("opens")
    return versions.join(borders, ["record_id", "slice"], "left").select(
        "record_id", (F.col("counted") + F.coalesce("opened_before", F.lit(0))).alias("version"),
        F.col(f"{ORDER}.ts").alias("valid_from"), F.coalesce("next", "next_edge").alias("valid_to"),
        *[f"image.{c}" for c in REPORT_COLUMNS if c != "record_id"])


def commit_stats(changes: DataFrame, commit: str) -> DataFrame:
    """Per value of the column ``commit``, what applying its changes in that order does to the table.

    Keys are (routeId, record_id). Returns the numbers of keys inserted, replaced and deleted, of the other rows of the routes
    that hold them (a copy-on-write table writes those again), and of these routes. A key that exists neither before nor
    after a commit counts nowhere.
    """
    acts = (changes.groupBy(commit, "routeId", "record_id").agg(F.max(F.struct(ORDER, DELETED)).alias("last"))
            .select(commit, "routeId", "record_id", (~F.col(f"last.{DELETED}")).alias("after")))
    before = F.coalesce(F.lag("after").over(Window.partitionBy("routeId", "record_id").orderBy(commit)), F.lit(False))
    was, now = F.col("before"), F.col("after")
    routes = (acts.withColumn("before", before).groupBy(commit, "routeId")
              .agg(F.count_if(now & ~was).alias("inserted"), F.count_if(now & was).alias("replaced"),
                   F.count_if(was & ~now).alias("deleted")))
    rows_after = F.sum(F.col("inserted") - F.col("deleted")).over(Window.partitionBy("routeId").orderBy(commit))
    rewritten = F.col("inserted") + F.col("replaced") + F.col("deleted") > 0
    kept = F.when(rewritten, F.col("rows") - F.col("inserted") - F.col("replaced")).otherwise(0)
    return (routes.withColumn("rows", rows_after).groupBy(commit)
            .agg(F.sum("inserted").alias("inserted"), F.sum("replaced").alias("replaced"), F.sum("deleted").alias("deleted"),
                 F.sum(kept).alias("kept"), F.count_if(rewritten).alias("routes_rewritten")))
