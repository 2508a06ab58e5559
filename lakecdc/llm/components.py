"""Connected components over edges that never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecdc.llm.stored import stored


def connect(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the groups in ``labels`` (id, label) along ``edges`` (a, b); every group ends with its smallest label.

    Each round hooks a label to the smallest label next to it and follows the hooks to their end, twice as far each time,
    until no edge joins two labels. A chain of documents takes a number of steps that grows with its length's logarithm.
    """
    while True:
        joined = (edges.join(labels.select(F.col("id").alias("a"), F.col("label").alias("x")), "a")
                  .join(labels.select(F.col("id").alias("b"), F.col("label").alias("y")), "b").where("x <> y"))
        hooks = stored(joined.select(F.greatest("x", "y").alias("label"), F.least("x", "y").alias("to"))
                       .groupBy("label").agg(F.min("to").alias("to")), "hooks")
        if hooks.isEmpty():
            return labels
        moved = True
        while moved:
            further = hooks.join(hooks.select(F.col("label").alias("to"), F.col("to").alias("next")), "to", "left")
            hooks = stored(further.select("label", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("moved")), "hooks")
            moved = not hooks.where("moved").isEmpty()
        labels = stored(labels.join(hooks.select("label", F.col("to").alias("new")), "label", "left")
                        .select("id", F.coalesce("new", "label").alias("label")), "labels")
