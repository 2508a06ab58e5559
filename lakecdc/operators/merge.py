"""Keyed table maintenance as DataFrame jobs: per-key winner, upsert policy, lake rows.

Every lake row carries a hidden ``_order`` struct and a ``_deleted`` flag. ``_order`` is the
policy's ordering value followed by the arrival position (broker time, partition, offset), so
"which version of a key wins" is one ``max`` per key. Because ``max`` is associative, the
result does not depend on how the change log is split into batches, replaying a batch changes
nothing, and duplicate landings of a record are harmless. Deleted keys stay as flagged rows so a
late, older change can never bring them back; readers hide them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecdc.schemas import REPORT_COLUMNS, REPORT_FIELDS

ORDER = "_order"
DELETED = "_deleted"
LAKE_STORED_COLUMNS = REPORT_COLUMNS + [ORDER, DELETED]


@dataclass(frozen=True)
class UpsertPolicy:
    """How changes are applied.

    key_scope: ``partition`` keys rows by (routeId, record_id), so a row moved to another route
        exists under both; ``global`` keys by record_id, so the move removes the old row.
    ordering: ``arrival`` lets the later record on the topic win; ``event_time`` lets the greater
        ``event_time`` win (``payload.ts_ms`` for deletes), ties going to the later arrival.
    deletes: ``ignore`` skips delete events; ``apply`` removes the key (identity taken from the
        before image).
    """

    key_scope: str = "partition"
    ordering: str = "arrival"
    deletes: str = "ignore"

    def __post_init__(self):
        if self.key_scope not in ("partition", "global"):
            raise ValueError(f"key_scope must be 'partition' or 'global', not {self.key_scope!r}")
        if self.ordering not in ("arrival", "event_time"):
            raise ValueError(f"ordering must be 'arrival' or 'event_time', not {self.ordering!r}")
        if self.deletes not in ("ignore", "apply"):
            raise ValueError(f"deletes must be 'ignore' or 'apply', not {self.deletes!r}")

    @property
    def identity(self) -> list[str]:
        return ["routeId", "record_id"] if self.key_scope == "partition" else ["record_id"]


DEFAULT_POLICY = UpsertPolicy()
STRICT_POLICY = UpsertPolicy(key_scope="global", ordering="event_time", deletes="apply")


def latest_per_key(df: DataFrame, keys: list[str], order_col: str = ORDER) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    A grouped ``max`` over a struct led by the ordering value: partial aggregation runs before
    the shuffle, so a key holding a large share of the rows is combined map-side instead of
    landing whole on one task.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    best = F.max(F.struct(F.col(order_col).alias(order_col), *[F.col(c) for c in others])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*[F.col(k) for k in keys], "_best.*").select(*df.columns)


def _order_struct(policy: UpsertPolicy, is_delete: Column) -> Column:
    if policy.ordering == "event_time":
        first = F.when(is_delete, F.col("ts_ms")).otherwise(F.col("event_time"))
    else:
        first = F.lit(0).cast("bigint")
    return F.struct(first.alias("value"), F.col("timestamp").alias("ts"),
                    F.col("partition").alias("part"), F.col("offset").alias("off"))


def change_rows(decoded: DataFrame, policy: UpsertPolicy = DEFAULT_POLICY) -> DataFrame:
    """Lake rows (report columns + ``_order`` + ``_deleted``) from decoded change records.

    Upserts are the records classified ``ok`` (op r, c or u). With ``deletes="apply"``, op d
    records whose before image has an integer record_id and routeId become delete markers.
    """
    is_delete = F.col("reason") == "delete"
    keep = F.col("reason") == "ok"
    if policy.deletes == "apply":
        keep = keep | (is_delete & F.col("before_record_id").isNotNull() & F.col("before_routeId").isNotNull())
    cols = []
    for name, _ in REPORT_FIELDS:
        if name == "record_id":
            cols.append(F.when(is_delete, F.col("before_record_id")).otherwise(F.col("record_id")).alias(name))
        elif name == "routeId":
            cols.append(F.when(is_delete, F.col("before_routeId")).otherwise(F.col("routeId")).alias(name))
        else:
            cols.append(F.when(is_delete, F.lit(None)).otherwise(F.col(name)).alias(name))
    return decoded.filter(keep).select(*cols, _order_struct(policy, is_delete).alias(ORDER), is_delete.alias(DELETED))


def keyed_upsert(target: DataFrame, changes: DataFrame, policy: UpsertPolicy = DEFAULT_POLICY) -> DataFrame:
    """Stored rows after applying ``changes`` to ``target`` (both in stored-row form)."""
    return latest_per_key(target.select(*LAKE_STORED_COLUMNS).unionByName(changes.select(*LAKE_STORED_COLUMNS)),
                          policy.identity)


def visible(stored: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The table as readers see it: live rows, report columns (and ``extra`` ones) only."""
    return stored.filter(~F.col(DELETED)).select(*REPORT_COLUMNS, *(extra or []))


def current_state(decoded: DataFrame, policy: UpsertPolicy = DEFAULT_POLICY,
                  columns: list[str] | None = None) -> DataFrame:
    """The lake table that applying every decoded change under ``policy`` yields (batch form).

    With ``columns``, only those report columns (and the key) are carried through the per-key
    winner, which keeps the shuffled rows narrow when a consumer needs a few columns.
    """
    rows = change_rows(decoded, policy)
    if columns is None:
        return visible(latest_per_key(rows, policy.identity))
    keep = [c for c in REPORT_COLUMNS if c in set(columns) | {"routeId", "record_id"}]
    best = latest_per_key(rows.select(*keep, ORDER, DELETED), policy.identity)
    return best.filter(~F.col(DELETED)).select(*keep)
