"""Column helpers for texts: words, bound values in expressions, and sorted n-gram arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def set_aside(df: DataFrame, text_col: str) -> tuple[DataFrame, list[Column]]:
    """``df`` under neutral column names plus a never-null ``text``, and the expressions that restore its columns.

    Working columns can then have any name without clashing with those of the caller.
    """
    neutral = [f"in_{i}" for i in range(len(df.columns))]
    text = F.coalesce(F.col(neutral[df.columns.index(text_col)]), F.lit("")).alias("text")
    return df.toDF(*neutral).select(*neutral, text), [F.col(n).alias(c) for n, c in zip(neutral, df.columns, strict=True)]


def words(text: Column) -> Column:
    """The words of a text in order (none for null)."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def position_span(n: Column) -> Column:
    """The smallest power of two above every position below ``n``."""
    return F.pow(F.lit(2), F.length(F.bin(n))).cast("long")


def sorted_grams(tokens: Column, k: int, span: Column) -> Column:
    """Every ``k`` consecutive tokens as one long: a hash in the high bits, the position in the low ones; sorted.

    Equal grams become neighbours in text order. ``span`` (from :func:`position_span`) splits the bits, so a text
    of 1,000 tokens keeps 54 bits of hash. A text with fewer than ``k`` tokens has one gram of all of them.
    """
    last = F.greatest(F.size(tokens) - k, F.lit(0))
    grams = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(tokens, i + 1, k)).bitwiseAND(-span)
                        .bitwiseOR(i.cast("long")))
    return F.when(F.size(tokens) > 0, F.sort_array(grams)).otherwise(F.array().cast("array<bigint>"))
