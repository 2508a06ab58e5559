"""Commits of the lake table: daily states, statistics, compaction, repairs, and the history of reports.

Small change logs with made-up reports are compared with plain Python versions of each job.
"""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from lakecdc.operators.envelope import decode_changes
from lakecdc.operators.history import commit_stats, report_versions
from lakecdc.operators.merge import DEFAULT_POLICY, UpsertPolicy, change_rows, latest_per_key, visible
from lakecdc.plans import lake as L
from lakecdc.plans import lake_history as H
from lakecdc.plans import table_ops as O
from lakecdc.schemas import CHANGE_MESSAGE_SCHEMA, DEFAULT_TOPIC, REPORT_COLUMNS
from lakecdc.session import run_dir
from lakecdc.sources.change_topic import read_change_stream
from lakecdc.streaming.replay import replay_quarantine
from lakecdc.streaming.topic_to_lake import start_topic_to_lake
from lakecdc.table.daily_commits import DailyCommits, change_day
from lakecdc.table.lake_table import LakeTable
from lakecdc.table.packing import DirectoryFiles, Merge, plan_merges
from tests.compare import rows_of_spark

START = dt.datetime(2026, 4, 6, 20, tzinfo=dt.timezone.utc)


def image(record_id, route, kph=10, **more):
    return {"record_id": record_id, "id": 7, "routeId": route, "directionId": None, "predictable": 1, "secsSinceReport": 3,
            "kph": kph, "heading": None, "lat": 45.5, "lon": -73.5, "leadingVehicleId": None, "event_time": 1775500000000} | more


def envelope(op, after=None, before=None):
    return {"payload": {"op": op, "ts_ms": 1, "before": before, "after": after}}


def messages(spark, values, minutes=60):
    """One record per value (JSON text or an object), a fixed time apart; None is a tombstone."""
    rows = [(None, None if v is None else bytearray((v if isinstance(v, str) else json.dumps(v)).encode()), DEFAULT_TOPIC,
             i % 3, i, START + dt.timedelta(minutes=minutes * i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, CHANGE_MESSAGE_SCHEMA)


def random_log(seed, n=120):
    """Inserts, updates (some without a change), moves and deletes; one report takes a third of them."""
    rng = random.Random(seed)
    log = []
    for _ in range(n):
        key, route, kph = rng.choice([1, 1, rng.randint(1, 8), rng.randint(1, 8)]), rng.randint(1, 3), rng.choice([5, 5, 6])
        log.append(envelope("d", before=image(key, route)) if rng.random() < 0.25 else envelope("u", image(key, route, kph)))
    return log


# ----- report history ------------------------------------------------------------------------------

def plain_history(log):
    """(record_id, version, opened at, ended at, kph, routeId) by walking the log once."""
    versions, current, count = [], {}, {}
    for at, message in enumerate(log):
        payload = message["payload"]
        key = (payload["after"] or payload["before"])["record_id"]
        if key in current and payload["after"] != current[key][0]:
            versions[current.pop(key)[1]][3] = at
        if payload["after"] and key not in current:
            count[key] = count.get(key, 0) + 1
            current[key] = (payload["after"], len(versions))
            versions.append([key, count[key], at, None, payload["after"]["kph"], payload["after"]["routeId"]])
    return sorted(map(tuple, versions))


@pytest.mark.parametrize("minutes", [60, 0])
def test_history_of_a_busy_report_spans_many_slices(spark, minutes):
    log = random_log(1)
    changes = change_rows(decode_changes(messages(spark, log, minutes)), UpsertPolicy(key_scope="global", deletes="apply"))
    if minutes == 0:  # all at one time: arrival order is partition, then offset, and versions have no length
        order = sorted(range(len(log)), key=lambda i: (i % 3, i))
        want = [(k, v, kph, r) for k, v, _, _, kph, r in plain_history([log[i] for i in order])]
        got = report_versions(changes.union(changes)).orderBy("record_id", "version").collect()
        assert [(r.record_id, r.version, r.kph, r.routeId) for r in got] == want
        assert all(r.valid_to in (r.valid_from, None) for r in got)
        return
    hour = lambda at: None if at is None else round((at.replace(tzinfo=dt.timezone.utc) - START).total_seconds() / 3600)
    got = report_versions(changes.union(changes)).select(
        "record_id", "version", F.date_format("valid_from", "yyyy-MM-dd HH:mm:ss").alias("a"),
        F.date_format("valid_to", "yyyy-MM-dd HH:mm:ss").alias("b"), "kph", "routeId").collect()
    time = lambda text: None if text is None else hour(dt.datetime.fromisoformat(text))
    assert sorted(((r.record_id, r.version, time(r.a), time(r.b), r.kph, r.routeId) for r in got)) == plain_history(log)


def test_history_is_empty_without_changes(spark):
    assert report_versions(change_rows(decode_changes(messages(spark, ["x", None])))).count() == 0


# ----- daily commits -------------------------------------------------------------------------------

def states_by_day(spark, source):
    """The table at the end of each of the last two days, from the whole log at once."""
    rows = change_rows(decode_changes(source), DEFAULT_POLICY).withColumn("day", change_day())
    days = sorted(r[0] for r in rows.select("day").distinct().collect())[-2:]
    return {day: rows_of_spark(visible(latest_per_key(rows.where(F.col("day") <= F.lit(day)).drop("day"), DEFAULT_POLICY.identity))) for day in days}


def kept_days(lake):
    return {day: rows_of_spark(lake.read().where(F.col("commit_day") == F.lit(day)).drop("commit_day")) for day in lake.days()}


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [0, 2, 1, 3], [3, 1, 2, 0]], ids=str)
def test_daily_states_do_not_depend_on_how_batches_cut_the_days(spark, order):
    source = messages(spark, random_log(2, 100), minutes=45).persist()
    lake = DailyCommits(LakeTable(spark, run_dir(spark, "days") + "/lake"))
    for batch, quarter in enumerate(order):
        part = source.where(F.floor(F.col("offset") / 25) == quarter)
        changes = change_rows(decode_changes(part), DEFAULT_POLICY)
        assert lake.apply(changes, batch)
        before = kept_days(lake)
        assert not lake.apply(changes, batch)
        assert kept_days(lake) == before
    assert kept_days(lake) == states_by_day(spark, source)
    assert len(lake.table.versions()) <= 2


def test_production_stream_restarts_in_the_middle_of_a_batch(spark):
    source = messages(spark, random_log(3, 90), minutes=60).persist()
    work = run_dir(spark, "daily-restart")
    for part in range(3):
        source.where(F.floor(F.col("offset") / 30) == part).coalesce(1).write.parquet(f"{work}/topic/part={part}")
    lake = DailyCommits(LakeTable(spark, f"{work}/lake"))
    stream = read_change_stream(spark, path=f"{work}/topic", file_glob="*.parquet", max_files_per_trigger=1)
    apply, calls = lake.table.apply, []

    def failing_apply(changes, version, base=None):
        calls.append(version)
        if len(calls) == 4:
            raise RuntimeError("injected failure between the days of a batch")
        return apply(changes, version, base)

    lake.table.apply = failing_apply
    run = lambda: start_topic_to_lake(stream, lake, f"{work}/checkpoint", query_name="daily", available_now=True).awaitTermination()
    with pytest.raises(Exception):
        run()
    run()
    assert lake.versions() == [0, 1, 2]
    assert kept_days(lake) == states_by_day(spark, source)


def test_production_job_ends_with_the_table_of_the_whole_topic(spark, odd):
    result = H.production_lake_stream(spark, odd, upsert_parallelism=4)
    days = sorted(r[0] for r in result.select("commit_day").distinct().collect())
    assert len(days) == 2
    latest = result.where(F.col("commit_day") == F.lit(days[-1])).drop("commit_day")
    assert rows_of_spark(latest) == rows_of_spark(L.lake_state(spark, odd))
    end = dt.datetime.combine(days[0], dt.time(), dt.timezone.utc) + dt.timedelta(days=1, microseconds=-1)
    earlier = result.where(F.col("commit_day") == F.lit(days[0])).drop("commit_day")
    assert rows_of_spark(earlier) == rows_of_spark(L.lake_state(spark, odd, until=end))


def test_daily_commits_decode_the_topic_once(spark, odd, monkeypatch):
    decoded, decode = [], O.decode_changes
    monkeypatch.setattr(O, "decode_changes", lambda messages: decoded.append(1) or decode(messages))
    table = LakeTable(spark, run_dir(spark, "once") + "/lake")
    assert len(O.apply_in_daily_batches(spark, odd, table)) > 1 and len(decoded) == 1
    assert rows_of_spark(table.read()) == rows_of_spark(L.lake_state(spark, odd))


def test_daily_commits_decode_in_even_tasks_in_the_order_of_days(spark):
    base, applied = run_dir(spark, "even"), []
    messages(spark, [envelope("c", image(i, i % 3)) for i in range(100)], minutes=45).write.parquet(f"{base}/change_messages.parquet")

    class Recorder(LakeTable):
        def apply(self, changes, version, base=None):
            rows = changes.select(F.spark_partition_id().alias("task"), change_day().alias("day")).distinct().collect()
            applied.append((changes.rdd.getNumPartitions(), sorted({r.task for r in rows}), {r.day for r in rows}))
            return super().apply(changes, version, base)

    days = O.apply_in_daily_batches(spark, base, Recorder(spark, f"{base}/lake"))
    assert len(days) > 2 and [found for _, _, found in applied] == [{day} for day in days]
    assert all(tasks > 2 * spark.sparkContext.defaultParallelism for tasks, _, _ in applied)
    held = [task for _, found, _ in applied for task in found]
    assert held == sorted(held)  # each day's changes lie together, after those of the day before


def test_a_commit_moves_stored_rows_once(spark):
    table = LakeTable(spark, run_dir(spark, "moves") + "/lake")
    changes = change_rows(decode_changes(messages(spark, random_log(5))))
    table.apply(changes, 0)
    plan = table._merged(table.read_stored(), changes, 3)._jdf.queryExecution().executedPlan().toString()
    assert plan[:plan.index("Union")].count("Exchange") == 1


# ----- commit statistics ---------------------------------------------------------------------------

def test_commit_statistics_count_states_before_and_after(spark):
    log = random_log(4)
    source = messages(spark, log, minutes=120)
    want, table = {}, {}
    for i, message in enumerate(log):
        day = (START + dt.timedelta(minutes=120 * i)).date()
        want.setdefault(day, (dict(table), set()))
        payload = message["payload"]
        row = payload["after"] or payload["before"]
        key = (row["routeId"], row["record_id"])
        want[day][1].add(key)
        table.pop(key, None)
        if payload["after"]:
            table[key] = row
    days = sorted(want)
    expected = []
    for n, day in enumerate(days):
        before, acted = want[day]
        after = want[days[n + 1]][0] if n + 1 < len(days) else table
        new, gone = after.keys() - before.keys(), before.keys() - after.keys()
        same = acted & before.keys() & after.keys()
        routes = {r for r, _ in new | gone | same}
        kept = [k for k in after if k[0] in routes and k not in new | same]
        expected.append((day, len(new), len(same), len(gone), len(kept), len(routes)))
    changes = change_rows(decode_changes(source), UpsertPolicy(deletes="apply"))
    got = commit_stats(changes.union(changes).withColumn("day", change_day()), "day").orderBy("day").collect()
    assert [tuple(r) for r in got] == expected


def test_commit_statistics_add_up_to_the_table(spark, odd):
    total = H.upsert_batch_stats(spark, odd).agg(F.sum(F.col("inserted") - F.col("deleted"))).collect()[0][0]
    assert total == L.lake_state(spark, odd, UpsertPolicy(deletes="apply")).count()


# ----- compaction ----------------------------------------------------------------------------------

def test_merges_are_planned_by_size():
    files = lambda *sizes: [DirectoryFiles(f"d{i}", n, size, size // n) for i, (n, size) in enumerate(sizes)]
    assert plan_merges(files((1, 90)), 100) == []
    assert plan_merges(files((2, 60), (1, 40)), 100) == [Merge(["d0", "d1"], 1)]
    assert plan_merges(files((1, 90), (2, 180)), 100) == []                              # all files large enough
    assert plan_merges(files((1, 90), (1, 10)), 99) == [Merge(["d0", "d1"], 1)]          # the last one is too small alone
    assert plan_merges(files((20, 300),), 100) == [Merge(["d0"], 3)]
    assert plan_merges(files((1, 10), (1, 80), (1, 80)), 100) == [Merge(["d0", "d1"], 1)]
    assert plan_merges([], 100) == []


@pytest.mark.parametrize("target", [128 << 20, 24_000])
def test_compaction_merges_files_and_keeps_rows(spark, sf01, target):
    # Small key ranges: a route has several directories, and the smaller target leaves several files in large routes.
    table = LakeTable(spark, run_dir(spark, "compact") + "/lake", key_range_size=300)
    H.apply_in_daily_batches(spark, sf01, table)
    rows = rows_of_spark(table.read())
    before = table.read(file_col="file")
    assert table.compact(target)
    after = table.read(file_col="file").persist()
    assert rows_of_spark(after.drop("file")) == rows
    held = after.groupBy("file").agg(F.countDistinct("routeId").alias("routes"), F.first("routeId").alias("routeId"))
    sizes = (spark.read.format("binaryFile").load([r.file for r in held.collect()]).select(F.col("path").alias("file"), "length")
             .join(held, "file").groupBy("routeId").agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("size"),
                                                        F.min("length").alias("smallest"), F.max("routes").alias("routes")).collect())
    for r in sizes:
        assert r.routes == 1
        assert r.files == 1 if r.size <= target else r.smallest >= target / 4
    assert target > 1 << 20 or max(r.files for r in sizes) > 1
    files = {r.file for r in held.collect()}
    assert not table.compact(target)                                   # a second run changes nothing
    assert {r.file for r in table.read(file_col="file").select("file").distinct().collect()} == files
    assert rows_of_spark(before.drop("file")) == rows                  # a reader that opened the old files still finishes
    change = envelope("u", image(5, 506, 99, event_time=1))            # later commits find their rows in merged files
    late = messages(spark, [change]).withColumn("timestamp", F.lit("2027-01-01").cast("timestamp"))
    table.apply(change_rows(decode_changes(late)), max(table.versions()) + 1)
    assert table.read().count() in (len(rows), len(rows) + 1)
    assert table.read().where("kph = 99 and record_id = 5 and routeId = 506").count() == 1


def test_folders_of_failed_attempts_are_reported(spark, odd):
    table = LakeTable(spark, run_dir(spark, "abandoned") + "/lake")
    table.apply(change_rows(L.decoded_topic(spark, odd)), 0)
    table.read_stored().write.partitionBy("routeId").parquet(f"{table.data_path}/v=1_other")  # a writer that stopped before its commit
    states = {(r.folder, r.state) for r in table.retain().collect()}
    assert ("v=1_other", "abandoned") in states and len({s for _, s in states}) == 2
    assert spark.read.parquet(f"{table.data_path}/v=1_other").count() > 0


# ----- repairs -------------------------------------------------------------------------------------

def test_replay_repairs_clear_messages_only(spark):
    lower = {("ROUTEID" if k == "routeId" else k): v for k, v in image(3, 1).items()}
    log = [
        [envelope("c", image(1, 1, 11))],                                          # wrapped in an array
        envelope("c", image(2, 1, "12", lat="45.25")),                             # numbers in quotes
        envelope("c", lower),                                                      # a name in another case
        envelope("c", lower | {"routeid": 9}),                                     # two such names
        envelope("c", image(4, 1, "1.5")), envelope("c", image(4, 1, " 1")), envelope("c", image(4, 1, "007")),
        [envelope("c", image(5, 1)), envelope("c", image(6, 1))], [], "[1]", "{\"payload\": ", "", "plain text",
        [envelope("d", before=image(1, 1))],
        envelope("c", image("7", 1, 70)), envelope("u", image(7, 1, 71)),          # a later valid message
        envelope("c", image("8", 1, 80)), envelope("u", image(8, 1, "81")),        # a later repaired message
        envelope("c", image(9, 1, True)), envelope("c", image(9, 1) | {"event_time": None}), None,
    ]
    source = messages(spark, log)
    decoded = decode_changes(source)
    table = LakeTable(spark, run_dir(spark, "repair") + "/lake")
    table.apply(change_rows(decoded), 0)
    quarantined = decoded.where("reason not in ('ok', 'delete', 'tombstone')").select(*source.columns, "reason")
    want = {0: ("applied", 1), 1: ("applied", 2), 2: ("applied", 3), 13: ("skipped", None), 14: ("superseded", 7),
            16: ("superseded", 8), 17: ("applied", 8)} | {i: ("unrepairable", None) for i in (3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 18, 19)}
    for _ in range(2):  # a second replay changes nothing
        outcome = replay_quarantine(table, quarantined.union(quarantined)).collect()
        assert {r.offset: (r.outcome, r.record_id) for r in outcome} == want and len(outcome) == len(want)
        rows = {r.record_id: (r.kph, r.lat) for r in table.read().collect()}
        assert rows == {1: (11, 45.5), 2: (12, 45.25), 3: (10, 45.5), 7: (71, 45.5), 8: (81, 45.5)}
    table.apply(change_rows(decode_changes(source.where("offset = 15"))), 1)  # the stream goes on with its own numbers
    assert table.versions() == [0, 1] and table.read().count() == 5


def test_replay_of_the_landed_topic_adds_only_repaired_rows(spark, odd):
    outcome = H.replay_quarantined_messages(spark, odd).persist()
    reasons = L.decoded_topic(spark, odd).where("reason not in ('ok', 'delete', 'tombstone')")
    assert outcome.count() == reasons.select("partition", "offset").distinct().count()
    assert outcome.where("outcome in ('applied', 'superseded')").count() == outcome.where("routeId is not null").count()


def test_report_columns_keep_their_order(spark, odd):
    assert H.report_history(spark, odd).columns == ["record_id", "version", "valid_from", "valid_to", *REPORT_COLUMNS[1:]]
