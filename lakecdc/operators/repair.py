"""Repair of change messages whose meaning is clear although they don't keep to the envelope's form."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecdc.functions.fence import with_columns_once
from lakecdc.functions.json_types import json_type, probe, probed_value, probed_wrong_type
from lakecdc.operators.envelope import decode_value, parse_envelope
from lakecdc.schemas import REPORT_FIELDS

JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _only_object() -> Column:
    """The envelope itself, or the object that is the only item of an array."""
    env = F.col("envelope")
    item = lambda i: F.variant_get(env, f"$[{i}]", "variant")
    single = item(0).isNotNull() & item(1).isNull() & json_type(item(0)).startswith("OBJECT")
    return F.when(F.col("envelope_is_object"), env).when(single, item(0))


def _field(name: str, spark_type: str) -> Column:
    """A field of the after image under its name, or else under the only name that differs in ASCII case."""
    after = F.col("after")
    lower = lambda text: F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    alike = F.filter(F.map_keys(after), lambda key: lower(key) == name.lower())
    value = (F.when(F.map_contains_key(after, name), F.element_at(after, F.lit(name)))
             .when(F.size(alike) == 1, F.element_at(after, F.get(alike, F.lit(0)))))
    if spark_type == "string":
        return value
    text = F.try_variant_get(value, "$", "string")
    return F.when((json_type(value) == "STRING") & text.rlike(JSON_NUMBER), F.try_parse_json(text)).otherwise(value)


def repair_messages(messages: DataFrame) -> DataFrame:
    """``messages`` with the columns of :func:`decode_changes`, read under three repairs.

    An array of exactly one object counts as that object; a field of ``payload.after`` that is missing under its exact name
    takes the only field whose name matches in another ASCII case; a string that is exactly a JSON number counts as that
    number in a numeric field. ``reason`` is ``ok`` for usable messages, ``delete`` for deletes, else ``unrepairable``.
    """
    df = parse_envelope(decode_value(messages.drop("reason")))
    df = with_columns_once(df, {"message": _only_object()})
    df = with_columns_once(df, {"after": F.try_variant_get("message", "$.payload.after", "map<string,variant>"),
                                "_op": probe(F.variant_get("message", "$.payload.op", "variant"), "string")})
    df = with_columns_once(df, {f"_f_{name}": _field(name, kind) for name, kind in REPORT_FIELDS})
    df = with_columns_once(df, {f"_p_{name}": probe(F.col(f"_f_{name}"), kind) for name, kind in REPORT_FIELDS})
    wrong = F.lit(False)
    for name, kind in REPORT_FIELDS:
        wrong = wrong | probed_wrong_type(F.col(f"_p_{name}"), kind)
    typed = df.select(*[c for c in messages.columns if c != "reason"], probed_value(F.col("_op"), "string").alias("op"),
                      *[probed_value(F.col(f"_p_{name}"), kind).alias(name) for name, kind in REPORT_FIELDS],
                      wrong.alias("_wrong"))
    usable = (F.col("op").isin("c", "r", "u") & ~F.col("_wrong") & F.col("record_id").isNotNull()
              & F.col("routeId").isNotNull() & F.col("event_time").isNotNull())
    none = lambda kind: F.lit(None).cast(kind)
    return typed.withColumns({
        "reason": F.when(F.col("op") == "d", "delete").when(usable, "ok").otherwise("unrepairable"),
        "ts_ms": none("bigint"), "before_record_id": none("bigint"), "before_routeId": none("int")}).drop("_wrong")
