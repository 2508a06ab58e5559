import datetime as dt

import pytest

from lakecdc.operators.capture import capture_changes, next_offset, publish_changes, write_topic
from lakecdc.operators.envelope import decode_changes
from lakecdc.operators.merge import STRICT_POLICY, UpsertPolicy, current_state
from lakecdc.plans import lake as L
from lakecdc.session import run_dir
from lakecdc.sources.change_topic import read_change_stream
from lakecdc.sources.tables import bus_status
from lakecdc.streaming.pipeline import cdc_pipeline, format_batch_writer
from lakecdc.table.lake_table import LakeTable
from tests.compare import rows_of_spark


def test_prod_pipeline_equals_batch_state(spark, odd):
    work = run_dir(spark, "pipeline")
    table = LakeTable(spark, f"{work}/lake")
    stream = read_change_stream(spark, path=odd, file_glob="change_messages.parquet")
    cdc_pipeline(stream, "prod", table=table, checkpoint=f"{work}/cp", query_name="pipe_prod",
                 available_now=True).awaitTermination()
    assert rows_of_spark(table.read()) == rows_of_spark(L.lake_state(spark, odd))


def test_dev_pipeline_prints_one_row_per_record(spark, odd):
    stream = read_change_stream(spark, path=odd, file_glob="change_messages.parquet")
    q = cdc_pipeline(stream, "dev", console_format="memory", query_name="pipe_dev")
    q.processAllAvailable()
    q.stop()
    n = spark.read.parquet(f"{odd}/change_messages.parquet").filter("topic = 'dbserver1.demo.bus_status'").count()
    assert spark.table("pipe_dev").count() == n


def test_unknown_environment_is_an_error(spark, odd):
    stream = read_change_stream(spark, path=odd, file_glob="change_messages.parquet")
    with pytest.raises(ValueError):
        cdc_pipeline(stream, "staging")


def test_format_writer_appends_batch_winners(spark, sf001):
    out = run_dir(spark, "fmt") + "/out"
    writer = format_batch_writer("parquet", out)
    writer(spark.read.parquet(f"{sf001}/change_messages.parquet").filter("topic = 'dbserver1.demo.bus_status'"), 0)
    assert rows_of_spark(spark.read.parquet(out)) == rows_of_spark(L.lake_state(spark, sf001))


def test_format_writer_passes_deletes_on_or_refuses_them(spark, odd):
    policy = UpsertPolicy(deletes="apply")
    with pytest.raises(ValueError):
        format_batch_writer("parquet", "unused", policy=policy)
    work = run_dir(spark, "fmt-deletes")
    writer = format_batch_writer("parquet", f"{work}/out", policy=policy, delete_flag="is_deleted")
    stream = read_change_stream(spark, path=odd, file_glob="change_messages.parquet")
    cdc_pipeline(stream, "prod", table=writer, checkpoint=f"{work}/cp", query_name="pipe_format",
                 available_now=True).awaitTermination()
    out = spark.read.parquet(f"{work}/out")
    assert out.filter("is_deleted").count() > 0
    assert rows_of_spark(out.filter("not is_deleted").drop("is_deleted")) == rows_of_spark(L.lake_state(spark, odd, policy))


def test_a_backlog_is_read_in_bounded_batches_and_old_commits_expire(spark, sf001):
    work = run_dir(spark, "backlog")
    (spark.read.parquet(f"{sf001}/change_messages.parquet").repartition(4).write.parquet(f"{work}/topic"))
    table = LakeTable(spark, f"{work}/lake")
    stream = read_change_stream(spark, path=f"{work}/topic", file_glob="*.parquet", max_bytes_per_trigger=1)
    q = cdc_pipeline(stream, "prod", table=table, checkpoint=f"{work}/cp", query_name="pipe_backlog", available_now=True)
    q.awaitTermination()
    assert table.versions() == [2, 3]
    assert rows_of_spark(table.read()) == rows_of_spark(L.lake_state(spark, sf001))
    named = {d.split("/")[0] for v in table.versions() for _, d in table.manifest(v).values() if d}
    left = spark.read.option("basePath", table.data_path).parquet(table.data_path).select("v").distinct().collect()
    assert {f"v={r.v}" for r in left} <= named


def test_second_capture_continues_the_topic_and_its_deletes_win(spark, sf001):
    topic = run_dir(spark, "captures") + "/topic"
    some = bus_status(spark, sf001).limit(20).persist()
    nothing = some.limit(0)
    for day, (old, new) in enumerate([(nothing, some), (some, nothing)], 1):
        at = dt.datetime(2026, 5, day, tzinfo=dt.timezone.utc)
        write_topic(publish_changes(capture_changes(old, new), at, first_offset=next_offset(spark, topic)), topic)
    landed = spark.read.parquet(topic)
    assert landed.count() == 40 == landed.select("partition", "offset").distinct().count()
    for policy in (UpsertPolicy(deletes="apply"), STRICT_POLICY):
        assert current_state(decode_changes(landed), policy).count() == 0
