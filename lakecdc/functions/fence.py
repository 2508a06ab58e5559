"""Evaluate expensive expressions once per row.

Catalyst substitutes projected expressions into filters it pushes down and into projections it
merges, so a parsed column referenced ten times can be parsed ten times. Columns produced by a
generator are not substituted: predicates that use them stay above it. A one-element
``inline`` is such a generator, with no other effect on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with ``columns`` added, each evaluated exactly once per row."""
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select("*", F.inline(packed))
