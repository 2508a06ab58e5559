"""Find and redact personal data in texts with DataFrame expressions.

Addresses, card numbers and phone numbers that pass their format checks are always spans, and so are values that a text names
as a credential. Beyond them, broad generators propose every long token or digit group, and boosted trees over its shape and
surroundings decide which to add. The trees learn from the corpus itself: proposals that overlap a checked span or a named
credential are the positive rows. Half of the texts fit the trees, the other half sets their threshold.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecdc.functions.fence import with_columns_once
from lakecdc.llm.boosting import BoostedTrees, fit
from lakecdc.llm.columns import let, set_aside

# Quantifiers are possessive where nothing after them could match their characters, so long runs cost linear time.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"

#: Proposals: long tokens without white space or quotes, and groups of digits with separators.
TOKEN = r"[A-Za-z0-9@_%+/.=-]{16,}+"
DIGITS = r"(?<![A-Za-z0-9])[0-9](?:[\x20().-]{0,2}[0-9]){7,}+"

#: Names whose value is a secret in any form, and common words that name one only if the value looks like it.
PASSWORD = r"(?:passw(?:or)?d|passphrase|pwd|(?:api|access|secret|private|client|auth)[_-]?(?:key|token|secret))"
KEY = r"(?<![A-Za-z])(?:token|key|secret|auth)"
IS, COLON = (rf"[\x22\x27]?\x20{{0,4}}{sign}\x20{{0,4}}" for sign in "=:")
#: Values up to the closing quote, or else up to white space. After a colon, an unquoted value needs a digit or a symbol:
#: "Password: required" names none.
NAMED = (rf"(?i)(?<={PASSWORD}(?:{IS}|{COLON})\x22)[^\x22\n]++|(?<={PASSWORD}(?:{IS}|{COLON})\x27)[^\x27\n]++"
         rf"|(?<={PASSWORD}{IS})[^\s\x22\x27][^\s\x22]*+"
         rf"|(?<={PASSWORD}{COLON})(?=[^\s0-9#$%&@*^_]{{0,64}}[0-9#$%&@*^_])[^\s\x22\x27][^\s\x22]{{3,}}+"
         rf"|(?<={KEY}(?:{IS}|{COLON})[\x22\x27]?)(?=[A-Za-z_+/=.-]{{0,64}}[0-9])(?=[0-9_+/=.-]{{0,64}}[A-Za-z])[A-Za-z0-9_+/=.-]{{12,}}+")
HAS_NAME = r"(?i)(?:token|key|secret|auth|passw(?:or)?d|passphrase|pwd)[\x22\x27]?\x20{0,4}[=:]"

SPANS = "array<struct<start:int,end:int,value:string>>"
KINDS = ("email", "ip", "card", "phone", "other")


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their places in code points (end exclusive)."""
    def place(between: Column, found: Column) -> Column:
        def step(done: Column, i: Column) -> Column:
            start = done["at"] + F.length(F.get(between, i))
            end = start + F.length(F.get(found, i))
            span = F.struct(start.alias("start"), end.alias("end"), F.get(found, i).alias("value"))
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).cast(SPANS).alias("spans"))
        first = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
        walked = F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), first, step, lambda done: done["spans"])
        return F.when(F.size(found) > 0, walked).otherwise(F.array().cast(SPANS))
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda found: F.when(F.size(found) == 0, F.array().cast(SPANS)).otherwise(
                   let(F.split(text, pattern, -1), lambda between: place(between, found))))


def passes_luhn(digits: Column) -> Column:
    def weigh(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i + 1, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), weigh) % 10 == 0


def only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def checked_spans(text: Column) -> dict[str, Column]:
    """Per kind, the matches that pass the kind's format check. A text without the kind's marks is not searched."""
    def of(present: Column, pattern: str, check: Callable[[Column], Column] | None = None) -> Column:
        found = matches(text, pattern)
        kept = F.filter(found, lambda s: check(s["value"])) if check else found
        return F.when(present, kept).otherwise(F.array().cast(SPANS))
    length = lambda value: F.length(only_digits(value))
    return {
        "email": of(text.contains("@"), EMAIL),
        "ip": of(text.rlike(r"[0-9]\.[0-9]"), IP, lambda v: v.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")),
        "card": of(text.rlike(CARD), CARD, lambda v: F.when(length(v).between(16, 19), passes_luhn(only_digits(v)))
                   .otherwise(False)),
        "phone": of(text.contains("+"), PHONE, lambda v: length(v).between(8, 15))}


def shape(text: Column, span: Column) -> Column:
    """Yes/no features of a proposal: its characters, length and what stands before it."""
    value = span["value"]
    ahead = F.substring(text, F.greatest(span["start"], F.lit(1)), F.least(span["start"], F.lit(1)))
    return F.array(
        value.contains("@"), length_share(value, "[^0-9]+", 0.5), value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
        F.length(value) >= 24, value.rlike("^[0-9a-fA-F]+$"), value.rlike("[a-z]") & value.rlike("[A-Z]"),
        value.rlike(r"[0-9][\x20().-]+[0-9]"), F.length(value) < 16, ahead.isin('"', "'", "=", ":"), ahead.isin("+", "("))


def length_share(value: Column, dropped: str, share: float) -> Column:
    return F.length(F.regexp_replace(value, dropped, "")) >= share * F.length(value)


def with_proposals(texts: DataFrame) -> DataFrame:
    """``texts`` plus one column per checked kind, the named credentials, and the proposals with their features."""
    checked = with_columns_once(texts, checked_spans(F.col("text")))
    digits = F.col("text").rlike("[0-9@]")
    proposed = F.when(digits, F.filter(F.concat(matches(F.col("text"), TOKEN), matches(F.col("text"), DIGITS)),
                                       lambda s: s["value"].rlike("[0-9@]"))).otherwise(F.array().cast(SPANS))
    named = F.when(F.col("text").rlike(HAS_NAME), matches(F.col("text"), NAMED)).otherwise(F.array().cast(SPANS))
    return with_columns_once(checked, {"named": named, "proposals": F.transform(proposed, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), shape(F.col("text"), s).alias("features")))})


def overlaps(spans: Column, span: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))


def joined(spans: Column) -> Column:
    """Spans sorted by start, with overlapping ones joined into one."""
    kind = "array<struct<start:int,end:int>>"
    def step(done: Column, s: Column) -> Column:
        span = lambda start, end: F.struct(start.alias("start"), end.alias("end"))
        last = done["last"]
        apart = last["end"] <= s["start"]
        return F.struct(F.when(apart, F.concat(done["spans"], F.array(last)).cast(kind)).otherwise(done["spans"]).alias("spans"),
                        F.when(apart, s).otherwise(span(last["start"], F.greatest(last["end"], s["end"]))).alias("last"))
    first = F.struct(F.array().cast(kind).alias("spans"), F.get(spans, F.lit(0)).alias("last"))
    return F.when(F.size(spans) < 2, spans).otherwise(
        F.aggregate(spans, first, step, lambda done: F.concat(done["spans"], F.array(done["last"]))))


def fit_span_model(documents: DataFrame, *, text_col: str = "text", precision: float = 0.9) -> BoostedTrees:
    """Fit the trees on the proposals of all documents, counted per combination of features (at most 2,048 counts).

    A hash of the text decides whether a document's proposals fit the trees or calibrate the threshold, so copies of one
    text are never on both sides.
    """
    known = F.concat("email", "ip", "card", "phone", "named")
    texts = documents.select(F.coalesce(text_col, F.lit("")).alias("text"))
    rows = with_proposals(texts).where(F.size("proposals") > 0).select(
        (F.xxhash64("text") % 2 == 0).alias("held_out"), F.explode(F.transform("proposals", lambda s: F.struct(
            s["features"].alias("features"), overlaps(known, s).cast("int").alias("label")))).alias("p"))
    counts = rows.groupBy("held_out", "p.features").agg(F.sum("p.label").alias("positive"), F.count("*").alias("total")).collect()
    by_features: dict[tuple, np.ndarray] = {}
    for row in counts:
        by_features.setdefault(tuple(row["features"]), np.zeros((2, 2)))[int(row["held_out"])] = row["positive"], row["total"]
    if not counts:
        return BoostedTrees(0.0, (), float("inf"))
    features = sorted(by_features)
    (positive, total), held_out = np.moveaxis(np.array([by_features[f] for f in features]), 0, -1)
    return fit(np.array(features), positive, total, precision=precision, held_out=tuple(held_out))


def find_personal_data(documents: DataFrame, model: BoostedTrees, *, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``documents`` plus ``personal``: an array of (kind, start, end), by kind, then start.

    Kinds come in the order of ``KINDS``; "other" spans are named credentials and those the model added, overlapping
    ones as one span; none touches a checked span. A null or empty text has no spans. Every row is judged by its own text,
    whole however long it is, so repeated rows get equal spans.
    """
    def tagged(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    checked = F.concat("email", "ip", "card", "phone")
    place = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))
    accepted = F.concat(F.transform(F.filter("proposals", lambda s: model.accepts(s["features"])), place), F.transform("named", place))
    sorted_by_start = F.array_sort(F.filter(accepted, lambda s: ~overlaps(checked, s)))
    texts, own_columns = set_aside(documents, text_col)
    found = with_columns_once(with_proposals(texts), {"accepted": F.array_distinct(sorted_by_start)})
    other = F.transform(joined(F.col("accepted")), lambda s: F.struct(F.lit("other").alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select(*own_columns, F.concat(*map(tagged, KINDS[:4]), other).alias("personal"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans are cut out together."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        mark = F.when(s["start"] >= done["at"], F.concat(gap, F.lit("<"), s["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["out"], mark).alias("out"))
    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        ordered, first, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))))
