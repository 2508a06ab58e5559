"""How text filters interact: what each removes, depending on the filters applied before it."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecdc.llm.text_tries import flag_repeated_texts
from lakecdc.llm.tokens import slices_by_size

UPPER = bytes(range(ord("A"), ord("Z") + 1))
MARKS = b"#$%&*|"

#: The filters by letter; a document fails A to D by its own text and E by an equal text under a smaller id.
FILTERS = {"A": "fewer than 50 words", "B": "fewer than 65 % distinct words", "C": "more than 5 % capitals A-Z",
           "D": "one of the marks # $ % & * |", "E": "the text of an earlier document"}


def _own_failures(text: bytes, n_chars: int) -> int:
    """Failed filters A to D as bits 1, 2, 4 and 8."""
    words = text.split()  # at ASCII white space
    capitals = len(text) - len(text.translate(None, UPPER))
    return ((len(words) < 50) + 2 * (100 * len(set(words)) < 65 * len(words)) + 4 * (100 * capitals > 5 * n_chars)
            + 8 * (len(text.translate(None, MARKS)) < len(text)))


def filter_failures(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """(doc_id, part, failed) for every row: the filters that it fails, as one bit each from A = 1 to E = 16.

    A null text counts as empty and a null part as the empty string. Words are runs without ASCII white space.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_size(batches, "text"):
            lengths = pc.utf8_length(batch["text"]).to_pylist()
            texts = batch["text"].cast(pa.binary())
            failed = [_own_failures(t, n) for t, n in zip(texts.to_pylist(), lengths, strict=True)]
            yield pa.record_batch([batch["doc_id"], batch["part"], pa.array(failed, pa.int32()), texts], ["doc_id", "part", "failed", "text"])

    source = documents.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                              F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    flagged = flag_repeated_texts(source.mapInArrow(measure, "doc_id bigint, part string, failed int, text binary"))
    return flagged.select("doc_id", "part", (F.col("failed") + F.when(F.col("repeated"), 16).otherwise(0)).alias("failed"))


def _bit(letter: Column) -> Column:
    return F.pow(F.lit(2), F.ascii(letter) - ord("A")).cast("int")


def audit_orders(failures: DataFrame, labels: DataFrame, letters: str = "".join(FILTERS)) -> DataFrame:
    """Per part, order of all filters and step: documents kept, removed and lost, and how much the step's filter adds.

    ``failures`` has one row per document (doc_id, part, failed), ``labels`` (doc_id, quality, toxic) covers some of them.
    Documents are first counted per set of failed filters; the orders are worked out on those few counts.
    """
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("bad"))
    counts = failures.join(known, "doc_id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    orders = F.array(*[F.lit("".join(order)) for order in itertools.permutations(letters)])
    steps = (counts.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
             .withColumn("letter", F.substring("filter_order", F.col("step"), F.lit(1))))
    at = lambda i: F.when(F.col("step") > i, _bit(F.substring("filter_order", i, 1))).otherwise(0)
    steps = steps.withColumns({"bit": _bit(F.col("letter")), "before": reduce(Column.__add__, [at(i) for i in range(1, len(letters))])})
    fails, passed = F.col("failed").bitwiseAND(F.col("bit")) > 0, F.col("failed").bitwiseAND(F.col("before")) == 0
    total = lambda condition, n="n": F.coalesce(F.sum(F.when(condition, F.col(n))), F.lit(0))
    per_step = steps.groupBy("part", "filter_order", "step", "letter").agg(
        total(passed & ~fails).alias("kept"), total(passed & fails).alias("removed"), total(~passed & fails).alias("redundant"),
        total(F.col("failed") == F.col("bit")).alias("unique_fails"), total(passed & fails, "good").alias("good_lost"),
        total(passed & fails, "bad").alias("toxic_lost"))
    over_orders = per_step.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return per_step.join(over_orders, ["part", "letter"]).drop("letter")
