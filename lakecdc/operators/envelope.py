"""Decoding of change envelopes: value text, parsed envelope, after image, classification.

A landed change record carries a UTF-8 JSON envelope
``{"payload": {"before": ROW, "after": ROW, "op": "c|r|u|d", "ts_ms": ..., "source": {...}}}``.
Each record is parsed once into a variant; every later check reads that variant, so the JSON
is never parsed twice and no Python runs per row.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecdc.functions.fence import with_columns_once
from lakecdc.functions.json_types import complete_json, in_array, probe, probed_value, probed_wrong_type
from lakecdc.schemas import REPORT_COLUMNS, REPORT_FIELDS

VALID_OPS = ["c", "r", "u", "d"]
FIELDS_PER_STEP = 4

# Reasons of classify, in the order they are tested.
REASONS = ["tombstone", "empty", "not_json", "no_payload", "bad_op", "delete", "bad_type", "missing_key", "ok"]


def decode_value(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """The message value as text, ``str_value``; other columns are kept for ordering and audit."""
    return messages.withColumn("str_value", F.col(value_col).cast("string"))


def parse_envelope(df: DataFrame, text_col: str = "str_value") -> DataFrame:
    """Parse the text once into a variant ``envelope``; bad JSON gives null, never an error.

    ``envelope_is_object`` tells a top-level object from an array or a scalar.
    """
    wrapped = with_columns_once(df, {"_wrapped": in_array(F.col(text_col))})
    return with_columns_once(wrapped, {
        "envelope": complete_json(F.col("_wrapped")),
        "envelope_is_object": F.col(text_col).rlike(r"^\s*\{"),
    }).drop("_wrapped")


def _object_at(path: str, names: list[str]) -> Column:
    """The named members of the object at ``path`` of the envelope, still as variants; null if it is no object."""
    return F.try_variant_get(F.col("envelope"), path, f"struct<{','.join(f'{n}:variant' for n in names)}>")


def _members(path: str, names: list[str], prefix: str = "") -> Column:
    """A generator of one column ``_v_<prefix><name>`` per member, so that the object is walked once."""
    return F.inline(F.array(_object_at(path, names))).alias(*[f"_v_{prefix}{n}" for n in names])


def _typed_steps(fields: list[tuple[str, str]]) -> list[dict[str, Column]]:
    """Columns to add step by step: per field its typed value and ``_wrong_<field>``, from the variant ``_v_<field>``.

    Each step becomes one method of the generated code. The JVM only interprets methods that grow too long, which makes
    them many times slower, so a step holds a few fields.
    """
    steps = []
    for group in (fields[i:i + FIELDS_PER_STEP] for i in range(0, len(fields), FIELDS_PER_STEP)):
        steps.append({f"_p_{n}": probe(F.col(f"_v_{n}"), t) for n, t in group})
        steps.append({n: probed_value(F.col(f"_p_{n}"), t) for n, t in group}
                     | {f"_wrong_{n}": probed_wrong_type(F.col(f"_p_{n}"), t) for n, t in group})
    return steps


def extract_after_image(df: DataFrame) -> DataFrame:
    """The flattened post-change row: exactly one row of twelve fields per input row.

    A field is null when absent, JSON null or of the wrong JSON type; names match exactly.
    """
    df = df.select(_members("$.payload.after", REPORT_COLUMNS))
    for step in _typed_steps(REPORT_FIELDS):
        df = with_columns_once(df, step)
    return df.select(*REPORT_COLUMNS)


def _gateway_key() -> int:
    return id(SparkContext._gateway)


@functools.lru_cache(maxsize=4)
def _decode_columns(gateway: int) -> tuple[list[Column], list[dict[str, Column]], Column]:
    """The decode expressions, built once per JVM: building them costs hundreds of calls into
    the JVM, and unresolved columns can be reused by any DataFrame."""
    env = F.col("envelope")
    members = [_members("$.payload", ["op", "ts_ms"]), _members("$.payload.after", REPORT_COLUMNS),
               _members("$.payload.before", ["record_id", "routeId"], "before_")]
    steps = [{"_has_payload": _object_at("$.payload", ["op"]).isNotNull()}, *_typed_steps(
        [("op", "string"), ("ts_ms", "bigint"), *REPORT_FIELDS, ("before_record_id", "bigint"), ("before_routeId", "int")])]
    wrong = functools.reduce(Column.__or__, [F.col(f"_wrong_{n}") for n in REPORT_COLUMNS])
    key_missing = F.col("record_id").isNull() | F.col("routeId").isNull() | F.col("event_time").isNull()
    reason = (F.when(F.col("value").isNull(), "tombstone")
              .when(F.length("value") == 0, "empty")
              .when(env.isNull() | ~F.col("envelope_is_object"), "not_json")
              .when(~F.col("_has_payload"), "no_payload")
              .when(F.col("op").isNull() | ~F.col("op").isin(VALID_OPS), "bad_op")
              .when(F.col("op") == "d", "delete")
              .when(wrong, "bad_type")
              .when(key_missing, "missing_key")
              .otherwise("ok"))
    return members, steps, reason


def decode_changes(messages: DataFrame) -> DataFrame:
    """Decode and classify landed change records.

    Keeps every input column and adds ``op``, ``ts_ms``, ``reason``, the typed after image
    (``record_id`` ... ``event_time``), ``before_record_id``, ``before_routeId`` and the variant
    ``envelope``. ``reason`` is the first that applies of tombstone, empty, not_json,
    no_payload, bad_op, delete, bad_type, missing_key, ok. Valid upserts have reason ``ok``.
    """
    members, steps, reason = _decode_columns(_gateway_key())
    df = parse_envelope(decode_value(messages))
    for generator in members:
        df = df.select("*", generator)
    for step in steps:
        df = with_columns_once(df, step)
    return with_columns_once(df, {"reason": reason})
