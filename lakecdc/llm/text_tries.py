"""Find texts that an earlier document already has, with compressed tries over ranges of the text order.

Texts are dealt into ranges by a prefix that is as long as its part of the corpus needs: where many texts begin alike, the
prefix grows until a range is small again. Equal texts share all prefixes, so they always meet. Each range inserts its whole
texts into a radix trie whose terminals hold the smallest document id. Copies within one task are told apart before the
shuffle, so a text that fills a third of the corpus is sent once per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecdc.llm.stored import stored

NO_ID = 2**63 - 1  # rows without an id come after all others


class Node:
    """A stretch of text, what follows it, and the smallest id of the texts that end here."""

    __slots__ = ("label", "children", "least")

    def __init__(self, label: bytes):
        self.label, self.children, self.least = label, {}, NO_ID


def shared_length(a: bytes, b: bytes) -> int:
    """How many first bytes ``a`` and ``b`` have in common."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Node, text: bytes, doc_id: int) -> Node:
    """Add a whole text to the trie; the node where it ends."""
    node, at = root, 0
    while at < len(text):
        child = node.children.get(text[at])
        if child is None:
            child = node.children[text[at]] = Node(text[at:])
        elif not text.startswith(child.label, at):
            shared = shared_length(child.label, text[at:at + len(child.label)])
            fork = node.children[text[at]] = Node(child.label[:shared])
            child.label = child.label[shared:]
            fork.children[child.label[0]] = child
            child = fork
        node, at = child, at + len(child.label)
    node.least = min(node.least, doc_id)
    return node


def by_prefix(texts: DataFrame, range_bytes: int, first_bytes: int = 8) -> DataFrame:
    """``texts`` with a ``prefix`` column under which, where they differ at all, at most ``range_bytes`` of text lie."""
    length, reach = F.length("text"), first_bytes
    texts = texts.withColumn("prefix", F.substring("text", 1, first_bytes))
    while True:
        sizes = texts.groupBy("prefix").agg(F.sum(length).alias("size"), F.max(length).alias("longest"))
        crowded = stored(sizes.where((F.col("size") > range_bytes) & (F.col("longest") > reach))
                         .select("prefix", F.lit(True).alias("crowded")), "crowded-prefixes")
        if crowded.isEmpty():
            return texts
        reach *= 2
        texts = texts.join(crowded, "prefix", "left").withColumn(
            "prefix", F.when(F.col("crowded"), F.substring("text", 1, reach)).otherwise(F.col("prefix"))).drop("crowded")


def flag_repeated_texts(documents: DataFrame, *, range_bytes: int = 16 << 20) -> DataFrame:
    """(doc_id, text, other columns) -> (doc_id, other columns, repeated): whether a smaller id has exactly the same text.

    ``text`` is binary; null counts as empty. Rows repeated under one id do not repeat each other, and rows without an id
    only repeat those with one. Very long texts are compared whole.
    """
    others = [f for f in documents.schema.fields if f.name != "text"]
    sent = T.StructType([*others, T.StructField("text", T.BinaryType()), T.StructField("repeated", T.BooleanType())])
    flagged = T.StructType([*others, T.StructField("repeated", T.BooleanType())])

    def first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Flag later copies within this task; only the others keep their text."""
        least: dict[bytes, int] = {}
        for batch in batches:
            texts, repeated = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                doc_id, text = NO_ID if doc_id is None else doc_id, text or b""
                digest = blake2b(text, digest_size=16).digest()
                known = least.get(digest, NO_ID)
                repeated.append(known < doc_id)
                texts.append(None if known < doc_id else text)
                least[digest] = min(known, doc_id)
            yield pa.record_batch([*[batch[f.name] for f in others], pa.array(texts, pa.binary()), pa.array(repeated)],
                                  [*[f.name for f in others], "text", "repeated"])

    def least_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, held = Node(b""), []
        for batch in batches:
            ids = [NO_ID if i is None else i for i in batch["doc_id"].to_pylist()]
            ends = [insert(root, text, i) for text, i in zip(batch["text"].to_pylist(), ids, strict=True)]
            held.append((batch.select([f.name for f in others]), ids, ends))
        for rows, ids, ends in held:
            repeated = pa.array([end.least < i for i, end in zip(ids, ends, strict=True)], pa.bool_())
            yield pa.record_batch([*rows.columns, repeated], [*rows.schema.names, "repeated"])

    looked = stored(documents.mapInArrow(first_copies, sent), "first-copies")
    texts = by_prefix(looked.where("not repeated").drop("repeated"), range_bytes)
    size = texts.agg(F.sum(F.length("text"))).collect()[0][0] or 0
    ranges = texts.repartitionByRange(size // range_bytes + 1, "prefix").drop("prefix")
    return looked.where("repeated").select(flagged.names).unionByName(ranges.mapInArrow(least_ids, flagged))
