"""Epoch-millisecond and UTC calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def millis_to_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value; null stays null."""
    return F.to_date(F.timestamp_millis(ms))
