"""Decoding rules on small made-up change records, one per edge case."""

import datetime as dt
import json
import re

import pytest

from lakecdc.operators.envelope import decode_changes, extract_after_image, parse_envelope, decode_value
from lakecdc.schemas import CHANGE_MESSAGE_SCHEMA

T0 = dt.datetime(2026, 4, 7, 12, 0, 0)
ROW = {"record_id": 7, "id": 10001, "routeId": 5, "directionId": "5_0_5A", "predictable": 1,
       "secsSinceReport": 3, "kph": 20, "heading": 90, "lat": 45.5, "lon": -73.6, "leadingVehicleId": None,
       "event_time": 1775563200000}


def env(after=ROW, op="c", before=None, **extra):
    payload = {"before": before, "after": after, "source": {"name": "dbserver1", "db": "demo", "table": "bus_status"},
               "op": op, "ts_ms": 1775563201000, "transaction": None}
    payload.update(extra)
    return json.dumps({"payload": payload})


def with_after(**changes):
    a = dict(ROW)
    a.update(changes)
    return a


# Made-up change records, each exercising one rule.
CASES = [
    ("ok", env(), "ok"),
    ("tombstone", None, "tombstone"),
    ("empty", "", "empty"),
    ("truncated", env()[:40], "not_json"),
    ("plain text", "hello", "not_json"),
    ("top-level array", "[1, 2]", "not_json"),
    ("no payload", json.dumps({"after": ROW}), "no_payload"),
    ("payload not an object", json.dumps({"payload": [ROW]}), "no_payload"),
    ("unknown op", env(op="x"), "bad_op"),
    ("op not a string", env(op=3), "bad_op"),
    ("delete", env(after=None, op="d", before=ROW), "delete"),
    ("quoted number", env(after=with_after(kph="20")), "bad_type"),
    ("boolean in int", env(after=with_after(predictable=True)), "bad_type"),
    ("int overflow", env(after=with_after(id=2**31)), "bad_type"),
    ("float in int", env(after=with_after(heading=90.5)), "bad_type"),
    ("number in string", env(after=with_after(directionId=5)), "bad_type"),
    ("wrong-case name", env(after={**{k: v for k, v in ROW.items() if k != "routeId"}, "routeid": 5}), "missing_key"),
    ("null after", env(after=None), "missing_key"),
    ("null event_time", env(after=with_after(event_time=None)), "missing_key"),
    ("unknown field", env(after=with_after(extra_field="x")), "ok"),
    ("integer latitude", env(after=with_after(lat=45)), "ok"),
    ("bigint record id", env(after=with_after(record_id=2**40)), "ok"),
    ("schema wrapper", json.dumps({"schema": {"type": "struct", "fields": [{"f": i} for i in range(50)]},
                                   "payload": json.loads(env())["payload"]}), "ok"),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(None, None if v is None else v.encode(), "dbserver1.demo.bus_status", 0, i, T0, 0)
            for i, (_, v, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, CHANGE_MESSAGE_SCHEMA)
    return {r.offset: r for r in decode_changes(df).collect()}, df


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_reason(decoded, i):
    rows, _ = decoded
    assert rows[i].reason == CASES[i][2]


def test_typed_fields_null_only_where_wrong(decoded):
    rows, _ = decoded
    quoted = rows[[c[0] for c in CASES].index("quoted number")]
    assert quoted.kph is None and quoted.routeId == 5 and quoted.lat == 45.5
    lat_int = rows[[c[0] for c in CASES].index("integer latitude")]
    assert lat_int.lat == 45.0
    big = rows[[c[0] for c in CASES].index("bigint record id")]
    assert big.record_id == 2**40
    delete = rows[[c[0] for c in CASES].index("delete")]
    assert delete.before_record_id == 7 and delete.before_routeId == 5 and delete.record_id is None


def test_after_image_is_one_row_per_message(decoded, spark):
    _, df = decoded
    flat = extract_after_image(parse_envelope(decode_value(df))).collect()
    assert len(flat) == len(CASES)
    assert flat[0].asDict() == {**ROW}
    assert all(v is None for v in flat[1].asDict().values())


def test_generated_methods_are_short_enough_to_be_compiled(decoded, spark):
    """The JVM only interprets methods of over 8,000 bytes."""
    _, df = decoded
    plan = spark._jvm.PythonSQLUtils.explainString(decode_changes(df)._jdf.queryExecution(), "codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plan)]
    assert sizes and max(sizes) < 8000
