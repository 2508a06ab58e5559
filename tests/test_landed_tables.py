"""Tables stored as folders, text after a JSON value, and repeated runs."""

import pytest
from pyspark.sql import functions as F

from lakecdc.functions.json_types import complete_json, in_array
from lakecdc.plans import lake, stream_jobs, table_ops


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("job", [lake.topic_to_lake_stream, stream_jobs.stream_dedup_messages, table_ops.stream_feed_ingest])
def test_streams_read_a_table_stored_as_a_folder(spark, sf001, tmp_path, job):
    for name in ("change_messages", "feed_responses"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    one, several = job(spark, sf001), job(spark, str(tmp_path))
    if job is table_ops.stream_feed_ingest:  # record ids follow the order of the files
        one, several = one.drop("record_id", "event_time"), several.drop("record_id", "event_time")
    assert one.count() > 0
    assert rows(one) == rows(several)


def test_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_jobs.stream_dedup_messages(spark, str(tmp_path))


@pytest.mark.parametrize("text, complete", [
    ('{"a": 1}', True), (' {"a": [1, 2]} ', True), ("[]", True), ('{"a": 1} xyz', False), ('{"a": 1}{"b": 2}', False),
    ('{"a": 1},{"b": 2}', False), ('{"a": 1}}', False), ("1],[2", False), ("", False), ('{"a": ', False)])
def test_only_one_complete_json_value_is_accepted(spark, text, complete):
    df = spark.createDataFrame([(text,)], "t string").select(in_array(F.col("t")).alias("w"))
    assert df.select(complete_json(F.col("w")).isNotNull()).first()[0] == complete
