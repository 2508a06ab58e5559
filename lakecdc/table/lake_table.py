"""A route-partitioned Parquet lake table with copy-on-write versions.

Layout under the table folder::

    data/v=<version>_<attempt>/routeId=<r>/key_range=<k>/part-*.parquet
    _manifests/v=<version>[_r<revision>].json    (routeId, key_range) -> data directory, one entry each

Rows are partitioned by route and, inside a route, by a range of record ids
(``key_range = floor(record_id / key_range_size)``). Record ids are assigned in insert order, so
new reports fill the newest range and an update lands in the range its key always had: a key's
range never changes, even when it moves to another route.

Applying a batch rewrites only the (route, range) partitions it touches, into a new version
folder, then writes the version's manifest: the previous manifest with the touched partitions
repointed. The manifest is the commit; a version without one was never committed and is never
read. Readers take each partition from the directory named in the newest manifest, so a partition
that a batch emptied (every key moved away) reads as empty rather than falling back to older
data. Rewrite cost per commit is bounded by the touched ranges, not by a route's whole history.

Version numbers belong to whoever feeds the table (a stream uses its batch ids). Maintenance between
batches, such as compaction or a repair, publishes a *revision* of the newest version instead, so it
never takes a number that a later batch needs.

The writer keeps no lock and no index: one streaming query (one checkpoint) owns a table.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecdc.operators.merge import DELETED, LAKE_STORED_COLUMNS, ORDER, UpsertPolicy, keyed_upsert, latest_per_key, visible
from lakecdc.schemas import LAKE_SCHEMA
from lakecdc.table import files
from lakecdc.table.packing import DirectoryFiles, Merge, plan_merges

ORDER_TYPE = T.StructType([
    T.StructField("value", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("part", T.IntegerType()), T.StructField("off", T.LongType()),
])
STORED_SCHEMA = T.StructType(list(LAKE_SCHEMA.fields) + [
    T.StructField(ORDER, ORDER_TYPE), T.StructField(DELETED, T.BooleanType()),
])
RANGE_COL = "key_range"

Part = tuple[int, int]                       # (routeId, key_range)
Entry = tuple[int, "str | None"]             # (version, directory under data/, or None when empty)
Commit = tuple[int, int]                     # (version, revision)

EMPTY = -1                                   # as a base version: build on an empty table


def _directory(path: Column) -> Column:
    """The data directory (version folder, route, key range) in the path of a data file."""
    return F.regexp_extract(path, r"(v=[^/]+/[^/]+/[^/]+)/[^/]+$", 1)


class LakeTable:
    """Keyed, route-partitioned, versioned Parquet table maintained by upserts.

    ``key_range_size`` record ids share a partition inside a route, which bounds both the rows a
    commit rewrites per touched partition. By default one task writes the rows of ``ids_per_file``
    consecutive ids of a partition, so its input is bounded however busy a route is;
    ``write_parallelism`` instead fixes the number of write tasks and spreads each partition over
    ``files_per_partition`` of them.
    """

    def __init__(self, spark: SparkSession, path: str, policy: UpsertPolicy = UpsertPolicy(),
                 partition_col: str = "routeId", write_parallelism: int | None = None,
                 files_per_partition: int = 4, key_range_size: int = 100_000_000,
                 ids_per_file: int = 10_000_000):
        self.spark = spark
        self.path = path.rstrip("/")
        self.policy = policy
        self.partition_col = partition_col
        self.write_parallelism = write_parallelism
        self.files_per_partition = files_per_partition
        self.key_range_size = key_range_size
        self.ids_per_file = ids_per_file
        self._written: set[str] = set()
        self._manifest_cache: dict[Commit, dict[Part, Entry]] = {}

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def manifest_path(self) -> str:
        return f"{self.path}/_manifests"

    def key_range(self, record_id=None):
        """The key range a record id falls in."""
        rid = F.col("record_id") if record_id is None else record_id
        return F.floor(rid / F.lit(self.key_range_size)).cast("bigint")

    # ----- versions and manifests -------------------------------------------------------------

    def commits(self) -> list[Commit]:
        """Published (version, revision) pairs, oldest first; an unrevised version has revision 0."""
        found = (re.fullmatch(r"v=(\d+)(?:_r(\d+))?\.json", name)
                 for name in files.list_files(self.spark, self.manifest_path))
        return sorted((int(m[1]), int(m[2] or 0)) for m in found if m)

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        return sorted({version for version, _ in self.commits()})

    def _manifest_file(self, commit: Commit) -> str:
        version, revision = commit
        return f"{self.manifest_path}/v={version}{f'_r{revision}' if revision else ''}.json"

    def manifest(self, version: int | None = None) -> dict[Part, Entry]:
        """(route, key range) -> (version, data directory or None when empty) as of ``version``.

        A small file with one entry per partition of the table, read on the driver.
        """
        published = [c for c in self.commits() if version is None or c[0] == version]
        if published:
            return self._manifest_of(published[-1])
        if version in (None, EMPTY):
            return {}
        raise ValueError(f"the table has no version {version}")

    def _manifest_of(self, commit: Commit) -> dict[Part, Entry]:
        if commit not in self._manifest_cache:
            doc = json.loads(files.read_text(self.spark, self._manifest_file(commit)))
            self._manifest_cache[commit] = {(e["routeId"], e[RANGE_COL]): (e["version"], e["directory"])
                                            for e in doc["partitions"]}
        return dict(self._manifest_cache[commit])

    def _publish(self, commit: Commit, entries: dict[Part, Entry]) -> None:
        doc = {"version": commit[0], "revision": commit[1], "partitions": [
            {"routeId": r, RANGE_COL: k, "version": v, "directory": d} for (r, k), (v, d) in sorted(entries.items())]}
        files.write_text(self.spark, self._manifest_file(commit), json.dumps(doc))
        self._written.add(self._manifest_file(commit))
        self._manifest_cache[commit] = dict(entries)

    # ----- reads --------------------------------------------------------------------------------

    def read_stored(self, routes=None, as_of: int | None = None, parts=None, file_col: str | None = None) -> DataFrame:
        """Stored rows (delete markers included) of the given routes or partitions, or all.

        One scan of the partition directories that the manifest names, however many commits wrote
        them. ``file_col`` adds the path of the data file that holds the row.
        """
        wanted_routes = set(routes) if routes is not None else None
        return self._scan({(r, k): e for (r, k), e in self.manifest(as_of).items()
                           if (wanted_routes is None or r in wanted_routes) and (parts is None or (r, k) in parts)}, file_col)

    def _scan(self, entries: dict[Part, Entry], file_col: str | None = None) -> DataFrame:
        paths = sorted({f"{self.data_path}/{directory}" for _, directory in entries.values() if directory})
        if not paths:
            schema = T.StructType(STORED_SCHEMA.fields + ([T.StructField(file_col, T.StringType())] if file_col else []))
            return self.spark.createDataFrame([], schema)
        read_schema = T.StructType(list(STORED_SCHEMA.fields) + [T.StructField(RANGE_COL, T.LongType())])
        file = [F.col("_metadata.file_path").alias(file_col)] if file_col else []
        return (self.spark.read.schema(read_schema).option("basePath", self.data_path).parquet(*paths)
                .select(*LAKE_STORED_COLUMNS, *file))

    def read(self, routes=None, as_of: int | None = None, file_col: str | None = None) -> DataFrame:
        """The table as readers see it: one row per key, deleted keys hidden."""
        return visible(self.read_stored(routes, as_of, file_col=file_col), [file_col] if file_col else [])

    # ----- writes -------------------------------------------------------------------------------

    def _touched_parts(self, changes: DataFrame, entries: dict[Part, Entry]) -> set[Part]:
        col = self.partition_col
        summary = changes.groupBy(col, self.key_range().alias("k")).agg(
            F.min("record_id").alias("lo"), F.max("record_id").alias("hi")).collect()
        touched = {(r[col], r.k) for r in summary}
        if self.policy.key_scope == "global" and entries and summary:
            # A key may live in another route: find where with a key-only scan, bounded by the
            # batch's key range so Parquet row-group statistics skip the rest, and limited to
            # the key ranges the batch touches.
            lo, hi = min(r.lo for r in summary), max(r.hi for r in summary)
            ranges = {r.k for r in summary}
            keys = changes.select("record_id").distinct()
            stored = self._scan({p: e for p, e in entries.items() if p[1] in ranges})
            current = stored.filter(F.col("record_id").between(lo, hi)).select("record_id", col)
            found = current.join(keys, "record_id", "left_semi")
            touched |= {(r[col], r.k) for r in found.select(col, self.key_range().alias("k")).distinct().collect()}
        # Compaction may have packed several ranges of a route into one directory: they are rewritten together.
        shared = {entries[p][1] for p in touched if p in entries} - {None}
        return touched | {p for p, (_, directory) in entries.items() if directory in shared}

    def apply(self, changes: DataFrame, version: int, base: int | None = None) -> bool:
        """Apply stored-form change rows as commit ``version``; False if it was already committed.

        Versions must increase. Replaying a committed version is a no-op, so a micro-batch that
        is delivered again after a failure leaves the table unchanged. The commit builds on version
        ``base``: the newest one by default, nothing for ``EMPTY``.
        """
        committed = self.versions()
        if version in committed:
            return False
        if committed and version < committed[-1]:
            raise ValueError(f"version {version} is older than the table's last commit {committed[-1]}; "
                             "a table belongs to one checkpoint")
        self._publish((version, 0), self._merge(changes, version, self.manifest(base)))
        return True

    def amend(self, changes: DataFrame) -> None:
        """Apply change rows to the newest version, as a revision of it.

        For repairs between a stream's batches: rows carry their place in the order of changes, so an amendment
        never overwrites a later change, and applying it again changes no row. The table has one writer: amend
        while its stream is stopped.
        """
        version, revision = self.commits()[-1]
        self._publish((version, revision + 1), self._merge(changes, version, self.manifest()))

    def _merge(self, changes: DataFrame, version: int, entries: dict[Part, Entry]) -> dict[Part, Entry]:
        """Write the touched partitions of ``entries`` with ``changes`` applied; the entries that follow."""
        changes = changes.select(*LAKE_STORED_COLUMNS).persist()
        try:
            touched = self._touched_parts(changes, entries)
            if touched:
                existing = self._scan({p: e for p, e in entries.items() if p in touched})
                folder = self._new_folder(version)
                (self._merged(existing, changes, len(touched)).write.mode("overwrite")
                 .partitionBy(self.partition_col, RANGE_COL).parquet(f"{self.data_path}/{folder}"))
                with_data = self._written_parts(f"{self.data_path}/{folder}")
                for r, k in touched:
                    directory = f"{folder}/{self.partition_col}={r}/{RANGE_COL}={k}"
                    entries[r, k] = (version, directory if (r, k) in with_data else None)
        finally:
            changes.unpersist()
        return entries

    def _new_folder(self, version: int) -> str:
        folder = f"v={version}_{uuid.uuid4().hex[:8]}"
        self._written.add(f"{self.data_path}/{folder}")
        return folder

    def _written_parts(self, out: str) -> set[Part]:
        col = self.partition_col
        found = set()
        for route_dir in files.list_subdirs(self.spark, out):
            if not route_dir.startswith(f"{col}="):
                continue
            r = int(route_dir.split("=", 1)[1])
            for range_dir in files.list_subdirs(self.spark, f"{out}/{route_dir}"):
                if range_dir.startswith(f"{RANGE_COL}="):
                    found.add((r, int(range_dir.split("=", 1)[1])))
        return found

    def _merged(self, existing: DataFrame, changes: DataFrame, parts: int) -> DataFrame:
        """``existing`` with ``changes`` applied, dealt out and sorted as they are written.

        Rows go straight to the task that writes their file. With keys inside a route, the same sorted pass there picks each
        key's winner, so stored rows are moved and sorted once per commit. Changes of one key are combined before, where they
        arrive, so a busy key doesn't land whole on one task. A table-wide key may be in several routes: its winner is picked first.
        """
        col = self.partition_col
        in_route = self.policy.key_scope == "partition"
        rows = (existing.unionByName(latest_per_key(changes, self.policy.identity)) if in_route
                else keyed_upsert(existing, changes, self.policy)).withColumn(RANGE_COL, self.key_range())
        if self.write_parallelism:
            n, piece = self.write_parallelism, F.pmod(F.xxhash64("record_id"), F.lit(self.files_per_partition))
        else:
            slices = -(-self.key_range_size // self.ids_per_file)
            n = max(1, min(parts * slices, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
            piece = F.floor(F.col("record_id") / self.ids_per_file)
        place = [col, RANGE_COL, "_piece"]
        rows = rows.withColumn("_piece", piece).repartition(n, *place)
        if in_route:
            rows = latest_per_key(rows, [*place, "record_id"])
        # Sorted keys inside each file keep row-group statistics tight for key lookups.
        return rows.sortWithinPartitions(*place, "record_id").drop("_piece")

    # ----- compaction ---------------------------------------------------------------------------

    def compact(self, target_bytes: int = 128 << 20) -> bool:
        """Merge small data files and publish the result as one revision; False if nothing was to do.

        Afterwards a route that fits into ``target_bytes`` lies in one file, and no file of a larger route is smaller
        than a quarter of it. Only files that take part in a merge are rewritten. Rows don't change, old files stay until
        :meth:`expire` drops their commits, and a reader sees either all old or all new files.
        """
        commits = self.commits()
        if not commits:
            return False
        version, revision = commits[-1]
        entries, changed = self.manifest(), False
        while merges := self._planned_merges(entries, target_bytes):  # each pass leaves fewer files
            entries, changed = self._merge_files(entries, merges, version), True
        if changed:
            self._publish((version, revision + 1), entries)
        return changed

    def _planned_merges(self, entries: dict[Part, Entry], target_bytes: int) -> list[Merge]:
        """The merges that all routes need; file sizes come from a listing by Spark, one row per directory."""
        held = {}
        for (route, key_range), (_, directory) in sorted(entries.items()):
            if directory:
                held.setdefault(directory, (route, key_range))
        if not held:
            return []
        listed = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                  .option("pathGlobFilter", "*.parquet").load([f"{self.data_path}/{d}" for d in held])
                  .groupBy(_directory(F.col("path")).alias("directory"))
                  .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("size"), F.min("length").alias("smallest")))
        routes: dict[int, list[DirectoryFiles]] = {}
        for row in sorted(listed.collect(), key=lambda r: held[r.directory]):
            routes.setdefault(held[row.directory][0], []).append(DirectoryFiles(*row))
        return [merge for found in routes.values() for merge in plan_merges(found, target_bytes)]

    def _merge_files(self, entries: dict[Part, Entry], merges: list[Merge], version: int) -> dict[Part, Entry]:
        """Rewrite the directories of each merge into its number of files, split at even shares of the sorted keys."""
        first_range = {}
        for (_, key_range), (_, directory) in sorted(entries.items(), reverse=True):
            first_range[directory] = key_range
        plan, total = [], 0
        for number, merge in enumerate(merges):
            plan += [(d, number, merge.files, total, first_range[merge.directories[0]]) for d in merge.directories]
            total += merge.files
        plan_rows = self.spark.createDataFrame(plan, f"directory string, merge int, files int, first_file int, {RANGE_COL} bigint")
        merged = {d: number for d, number, *_ in plan}
        rows = (self._scan({p: e for p, e in entries.items() if e[1] in merged}, "_file")
                .withColumn("directory", _directory(F.col("_file"))).join(plan_rows, "directory"))
        shares = 1000
        cuts = (rows.where("files > 1").groupBy("merge")
                .agg(F.percentile_approx("record_id", [i / shares for i in range(1, shares)], 10_000).alias("cuts")))
        earlier = F.filter(F.transform(F.sequence(F.lit(1), F.col("files") - 1),
                                       lambda i: F.get("cuts", F.floor(i * shares / F.col("files")).cast("int") - 1)),
                           lambda cut: cut < F.col("record_id"))
        file = F.col("first_file") + F.when(F.col("files") > 1, F.size(earlier)).otherwise(0)
        folder = self._new_folder(version)
        (rows.join(cuts, "merge", "left").withColumn("file", file.cast("int"))
         .repartitionById(total, F.col("file")).sortWithinPartitions("record_id")
         .select(*LAKE_STORED_COLUMNS, RANGE_COL)
         .write.partitionBy(self.partition_col, RANGE_COL).parquet(f"{self.data_path}/{folder}"))
        return {(r, k): (version, f"{folder}/{self.partition_col}={r}/{RANGE_COL}={first_range[merges[merged[d]].directories[0]]}")
                if d in merged else (v, d) for (r, k), (v, d) in entries.items()}

    # ----- retention ----------------------------------------------------------------------------

    def expire(self, keep: int = 2, versions: list[int] | None = None) -> list[tuple]:
        """Keep what the newest ``keep`` commits (or the given ``versions``) read; expire all other data.

        Returns (version, routeId, key range, folder, state) per partition directory, the state being ``kept`` or
        ``expired``, and one row with state ``abandoned`` per folder that no commit names (a failed attempt). What this
        writer created is removed unless it is kept; the rest is reported only.
        """
        commits = self.commits()
        kept = [c for c in commits if c[0] in versions] if versions is not None else commits[-keep:] if keep else []
        needed = {directory for c in kept for _, directory in self._manifest_of(c).values()}
        seen = {(ver, part, directory) for c in commits for part, (ver, directory) in self._manifest_of(c).items() if directory}
        rows = []
        for ver, (r, k), directory in sorted(seen):
            rows.append((ver, r, k, directory.split("/")[0], "kept" if directory in needed else "expired"))
        named, live = {row[3] for row in rows}, {directory.split("/")[0] for directory in needed if directory}
        gone = {directory for *_, directory in seen if directory not in needed and directory.split("/")[0] in live}
        for folder in files.list_subdirs(self.spark, self.data_path):
            if folder not in named:
                rows.append((int(folder[2:].split("_")[0]), None, None, folder, "abandoned"))
            if folder not in live:
                gone.add(folder)
        for path in gone:
            if f"{self.data_path}/{path.split('/')[0]}" in self._written:
                files.remove_tree(self.spark, f"{self.data_path}/{path}")
        for c in commits:
            if c not in kept and self._manifest_file(c) in self._written:
                files.remove_tree(self.spark, self._manifest_file(c))
                self._manifest_cache.pop(c, None)
        return rows

    def retain(self, keep: int = 2) -> DataFrame:
        """:meth:`expire`, with its report as a table."""
        schema = f"version bigint, routeId int, {RANGE_COL} bigint, folder string, state string"
        return self.spark.createDataFrame(self.expire(keep), schema)
