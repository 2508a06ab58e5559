"""Mix document sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but at most ``max_epochs`` times its own size. What
a clamped source cannot take is dealt to the others by weight, until no source is above its limit. A target between
two whole numbers of passes takes every document the lower number of times and a seeded choice of documents once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecdc.llm.stored import stored

#: Seeded order is cut into this many slices per source; only the slice holding the end of the choice is sorted.
SLICES = 4096


def water_level(sources: DataFrame, total: float) -> float:
    """Words per unit of weight at which the clamped targets of ``sources`` (limit, weight) sum up to ``total``.

    Each round clamps the sources whose limit lies below their share and deals the rest to the others. The level only
    rises and each round clamps at least one more source, so the loop ends.
    """
    level, clamped = 0.0, -1
    while True:
        over = F.col("limit") <= F.lit(level) * F.col("weight")
        row = sources.agg(F.coalesce(F.sum(F.when(over, F.col("limit"))), F.lit(0.0)).alias("full"),
                          F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0)).alias("open"),
                          F.count_if(over).alias("n")).first()
        if row["n"] == clamped or not row["open"]:
            return level
        level, clamped = max(level, (total - row["full"]) / row["open"]), row["n"]


def source_targets(sizes: DataFrame, weights: DataFrame, *, max_epochs: float = 3.0, share: float = 1.0) -> DataFrame:
    """Target size of each source: (source, source_size, target).

    ``sizes`` has (source, size) rows, ``weights`` one positive weight per source. A null source is a source like any
    other; one without a weight or without words gets the target 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).alias("t")
    joined = (totals.join(weights.alias("w"), F.col("t.source").eqNullSafe(F.col("w.source")), "left")
              .select("t.source", "source_size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight"))
              .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs))))
    sources = stored(joined, "source-sizes")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = water_level(sources.where("weight > 0"), float(total) * share)
    return sources.select("source", "source_size",
                          F.least("limit", F.col("weight") * F.lit(level)).alias("target"))


def mix_sources(documents: DataFrame, weights: DataFrame, *, id_col: str = "doc_id", source_col: str = "source",
                size: Column, max_epochs: float = 3.0, share: float = 1.0, seed: int = 17) -> DataFrame:
    """How often each document enters the mix: (id, source, size, source_size, target, copies), one row per row.

    ``share`` scales the mix against the size of all documents. The choice depends only on ``seed``, the ids and the
    sizes, so reruns agree. Documents with a null id or size 0 are dealt like others; rows repeated under one id are
    separate documents that fall next to each other in the seeded order. An empty table gives an empty result.
    """
    keyed = documents.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.cast("long").alias("size"))
    rows = stored(keyed.withColumn("draw", F.xxhash64(F.lit(seed), "id", "size"))
                  .withColumn("slice", F.pmod("draw", F.lit(SLICES))), "document-sizes")
    targets = stored(source_targets(rows, weights, max_epochs=max_epochs, share=share)
                     .withColumn("whole", F.when(F.col("source_size") > 0,
                                                 F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
                     .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "source-targets")

    # Where the seeded order of each source reaches the fractional pass: first the slice, then the place within it.
    ahead = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
              .withColumn("before", F.coalesce(F.sum("slice_size").over(ahead), F.lit(0))).alias("s"))
    edges = (slices.join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
             .where("before < rest and rest <= before + slice_size")
             .select("s.source", "slice", (F.col("rest") - F.col("before")).alias("room")))
    placed = (rows.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
              .join(edges.alias("e"), F.col("r.source").eqNullSafe(F.col("e.source")), "left")
              .select("r.*", "source_size", "target", "whole", "rest", F.col("e.slice").alias("edge"), "room"))
    within = Window.partitionBy("source", "slice").orderBy("draw", "id", "size")
    at_edge = (placed.where("slice = edge")
               .withColumn("upto", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("extra", (F.col("upto") <= F.col("room")).cast("int")).drop("upto"))
    elsewhere = placed.where("edge is null or slice <> edge").withColumn(
        "extra", F.coalesce(F.col("slice") < F.col("edge"), F.lit(False)).cast("int"))
    chosen = stored(at_edge.unionByName(elsewhere), "mix-choice")

    # Documents are not cut, so the choice ends short of the target: the largest document that still fits joins it,
    # then the largest that fits what is left.
    for _ in range(2):
        gaps = chosen.groupBy("source").agg((F.max("rest") - F.sum(F.col("extra") * F.col("size"))).alias("gap"))
        fill = (chosen.alias("c").join(gaps.alias("g"), F.col("c.source").eqNullSafe(F.col("g.source")))
                .where("extra = 0 and size > 0 and size <= gap").groupBy("c.source")
                .agg(F.max(F.struct("size", "draw")).alias("best")).alias("f"))
        fits = (F.col("extra") == 0) & (F.struct("c.size", "c.draw") == F.col("best"))
        chosen = stored(chosen.alias("c").join(fill, F.col("c.source").eqNullSafe(F.col("f.source")), "left")
                        .select("id", "c.source", "size", "draw", "source_size", "target", "whole", "rest",
                                (F.col("extra") + F.coalesce(fits, F.lit(False)).cast("int")).alias("extra")), "mix-fill")
    return chosen.select("id", "source", "size", "source_size", "target",
                         (F.col("whole") + F.col("extra")).cast("int").alias("copies"))
