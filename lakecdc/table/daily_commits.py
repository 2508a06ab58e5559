"""One commit per UTC day on a lake table, however a stream cuts the days into micro-batches.

A micro-batch may hold several days, and a day may span several micro-batches; records of an earlier day may also arrive
after a later day has begun. Each retained day therefore has its own table version, and a batch brings every version up to
date with the records that belong to it. The list of days and versions is written after them, in one small file per batch:
a batch without that file was never applied, and its replay starts again from the versions that the last file names.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecdc.operators.merge import ORDER
from lakecdc.table import files
from lakecdc.table.lake_table import EMPTY, LakeTable


def change_day(order: str = ORDER):
    """The UTC day on which a change reached the topic."""
    return F.to_date(f"{order}.ts")


class DailyCommits:
    """Keeps the newest ``keep`` days of ``table`` readable as they stood at the end of the day."""

    def __init__(self, table: LakeTable, keep: int = 2):
        self.table = table
        self.policy = table.policy
        self.keep = keep
        self._log = f"{table.path}/_days"

    def versions(self) -> list[int]:
        """Ids of the batches applied so far."""
        return sorted(int(name[len("batch="):-len(".json")]) for name in files.list_files(self.table.spark, self._log)
                      if name.startswith("batch=") and name.endswith(".json"))

    def days(self) -> dict[dt.date, int]:
        """The retained days, oldest first, and the table version that holds each."""
        batches = self.versions()
        if not batches:
            return {}
        doc = json.loads(files.read_text(self.table.spark, f"{self._log}/batch={batches[-1]}.json"))
        return {dt.date.fromisoformat(day): version for day, version in doc["days"]}

    def apply(self, changes: DataFrame, batch_id: int) -> bool:
        """Apply stored-form change rows as batch ``batch_id``; False, and no effect, if it was applied before."""
        applied = self.versions()
        if applied and batch_id <= applied[-1]:
            return False
        changes = changes.persist()
        try:
            new = self._commit_days(changes, self.days())
        finally:
            changes.unpersist()
        kept = list(new.items())[-self.keep:]
        files.write_text(self.table.spark, f"{self._log}/batch={batch_id}.json",
                         json.dumps({"days": [[day.isoformat(), version] for day, version in kept]}))
        self.table.expire(versions=[version for _, version in kept])
        return True

    def _commit_days(self, changes: DataFrame, held: dict[dt.date, int]) -> dict[dt.date, int]:
        """One version per day, in day order: held days take their late records, new days build on the day before."""
        arrived = sorted(row[0] for row in changes.select(change_day()).distinct().collect())
        if len(held) >= self.keep:  # records of days before the held ones only reach those
            days = sorted(set(held) | {day for day in arrived if day > min(held)})
        else:
            days = sorted(set(held) | set(arrived))
        new: dict[dt.date, int] = {}
        for day in days:
            if day in held and (not arrived or arrived[0] > day):
                new[day] = held[day]
                continue
            if day in held:
                base, rows = held[day], changes.where(change_day() <= F.lit(day))
            else:
                base, rows = (new[max(new)] if new else EMPTY), changes.where(change_day() == F.lit(day))
            version = max(self.table.versions(), default=-1) + 1
            self.table.apply(rows, version, base=base)
            new[day] = version
            # A replay needs the held versions until this batch is on record.
            self.table.expire(versions=[*held.values(), *list(new.values())[-self.keep:]])
        return new

    def read(self) -> DataFrame:
        """The table at the end of each retained day: (commit_day, report columns)."""
        states = [self.table.read(as_of=version).select(F.lit(day).alias("commit_day"), "*") for day, version in self.days().items()]
        return reduce(DataFrame.unionByName, states) if states else self.table.read().select(F.lit(None).cast("date").alias("commit_day"), "*")
