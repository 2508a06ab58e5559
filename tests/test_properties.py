"""Property tests: encode/decode round trips and plan shape."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakecdc.operators.capture import capture_changes, publish_changes
from lakecdc.operators.envelope import decode_changes
from lakecdc.schemas import STATUS_SCHEMA

INT = st.integers(min_value=-(2**31), max_value=2**31 - 1)
maybe = st.one_of
report = st.tuples(
    st.integers(min_value=1, max_value=2**62),                      # record_id
    INT,                                                            # id
    INT,                                                            # routeId
    maybe(st.none(), st.text(max_size=12)),                         # directionId, any unicode
    maybe(st.none(), st.booleans()),                                # predictable
    INT, INT,                                                       # secsSinceReport, kph
    maybe(st.none(), INT),                                          # heading
    st.floats(min_value=-90, max_value=90, allow_nan=False),        # lat
    st.floats(min_value=-180, max_value=180, allow_nan=False),      # lon
    maybe(st.none(), INT),                                          # leadingVehicleId
    st.integers(min_value=0, max_value=4_000_000_000).map(
        lambda s: dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)),  # event_time
)


@settings(max_examples=5, deadline=None)
@given(st.lists(report, min_size=1, max_size=25, unique_by=lambda r: r[0]))
def test_publish_then_decode_round_trips(spark, rows):
    new = spark.createDataFrame(rows, STATUS_SCHEMA)
    old = spark.createDataFrame([], STATUS_SCHEMA)
    decoded = decode_changes(publish_changes(capture_changes(old, new), dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)))
    got = decoded.filter(F.col("reason") == "ok").select(
        "record_id", "id", "routeId", "directionId", "predictable", "secsSinceReport", "kph", "heading",
        "lat", "lon", "leadingVehicleId", "event_time")
    want = new.select(
        "record_id", "id", "routeId", "directionId", F.col("predictable").cast("int"), "secsSinceReport", "kph",
        "heading", "lat", "lon", "leadingVehicleId", F.unix_millis("event_time").alias("event_time"))
    assert decoded.count() == len(rows)
    assert sorted(got.collect()) == sorted(want.collect())
