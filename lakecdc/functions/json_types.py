"""JSON type checks on parsed (variant) values, evaluated inside the JVM.

``try_parse_json`` keeps the JSON type of every value: integers come back as ``BIGINT``,
numbers with a fraction or exponent as ``DECIMAL(p,s)`` or ``DOUBLE``, strings as ``STRING``,
``true``/``false`` as ``BOOLEAN`` and JSON null as ``VOID``. An absent field is SQL NULL.
That is enough to tell a quoted number or a boolean from a real integer without a UDF.

A field is examined in two steps. ``probe`` reads its type tag and its value once (to be
evaluated once per row, see :mod:`lakecdc.functions.fence`); ``probed_value`` and
``probed_wrong_type`` then derive the typed value and the wrong-type flag with cheap
comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# Spark type a probed value is read as, per declared column type.
_READ_AS = {"int": "bigint", "bigint": "bigint", "double": "double", "string": "string", "boolean": "boolean"}


def in_array(text: Column) -> Column:
    """The text parsed as the first of two array elements; see :func:`complete_json`."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))


def complete_json(wrapped: Column) -> Column:
    """The value of :func:`in_array` if the text was one complete JSON value, else null.

    The parser ignores what follows a value. Inside an array it cannot: more text breaks the array or changes its length.
    """
    item = lambda i: F.variant_get(wrapped, f"$[{i}]", "variant")
    return F.when(item(1).isNotNull() & item(2).isNull(), item(0))


def json_type(v: Column) -> Column:
    """Type tag of a variant value: BIGINT, DECIMAL(..), DOUBLE, STRING, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(v)


def probe(v: Column, spark_type: str) -> Column:
    """Struct of the field's JSON type tag and its value read as the column's base type."""
    if spark_type not in _READ_AS:
        raise ValueError(f"unsupported column type {spark_type!r}")
    return F.struct(json_type(v).alias("tag"), F.try_variant_get(v, "$", _READ_AS[spark_type]).alias("val"))


def _matches(tag: Column, val: Column, spark_type: str) -> Column:
    if spark_type == "int":
        return (tag == "BIGINT") & val.between(INT_MIN, INT_MAX)
    if spark_type == "bigint":
        return tag == "BIGINT"
    if spark_type == "double":
        return (tag == "BIGINT") | (tag == "DOUBLE") | tag.startswith("DECIMAL")
    if spark_type == "string":
        return tag == "STRING"
    return tag == "BOOLEAN"


def probed_value(p: Column, spark_type: str) -> Column:
    """The typed value when the JSON type fits the column, else null (no silent string casts)."""
    tag, val = p.getField("tag"), p.getField("val")
    return F.when(_matches(tag, val, spark_type), val.cast(spark_type))


def probed_wrong_type(p: Column, spark_type: str) -> Column:
    """True when the field is present, not JSON null, and of another JSON type."""
    tag, val = p.getField("tag"), p.getField("val")
    return F.coalesce(tag.isNotNull() & (tag != "VOID") & ~_matches(tag, val, spark_type), F.lit(False))
