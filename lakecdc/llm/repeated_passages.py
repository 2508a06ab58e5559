"""Remove passages that repeat an earlier document, word for word.

Every window of ``size`` words has a Rabin-Karp hash, and Spark finds for each hash the smallest document id that holds
it. Windows of later documents are cut; overlapping windows merge into maximal intervals.

Most windows are unique, so they are told apart cheaply first: equal windows have equal anchors (the smallest hash of the
short word runs inside), and only windows whose anchor occurs in several documents are hashed, shuffled and counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecdc.llm.stored import stored
from lakecdc.llm.tokens import slices_by_size
from lakecdc.llm.word_hashes import WORD_PATTERN, window_hashes, window_starts, word_hashes

ANCHOR_WORDS = 10


def window_anchors(hashes: np.ndarray, size: int) -> np.ndarray:
    """For each window, the smallest hash of the runs of ``ANCHOR_WORDS`` words inside it."""
    least, reach, want = window_hashes(hashes, min(ANCHOR_WORDS, size)), 1, size - min(ANCHOR_WORDS, size) + 1
    while reach < want:
        step = min(reach, want - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    return least


def find_repeats(documents: DataFrame, *, size: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Windows that start in a document with a smaller id: (id, starts), word positions in ascending order.

    Rows without an id or with fewer than ``size`` words have none. Rows repeated under one id do not repeat each other.
    """
    source = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_size(batches, "text"):
            hashes, bounds = word_hashes(batch["text"])
            starts, text = window_starts(bounds, size)
            if len(starts):
                least = window_anchors(hashes, size)[starts]
                new = np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1])]  # neighbours mostly share theirs
                yield pa.record_batch([batch["id"].take(pa.array(text[new])), pa.array(least[new].view(np.int64))], ["id", "anchor"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_size(batches, "text"):
            hashes, bounds = word_hashes(batch["text"])
            starts, text = window_starts(bounds, size)
            if not len(starts):
                continue
            shared = np.unique(np.asarray(batch["anchors"].flatten())).view(np.uint64)
            repeated = np.isin(window_anchors(hashes, size)[starts], shared)
            starts, text = starts[repeated], text[repeated]
            yield pa.record_batch([batch["id"].take(pa.array(text)), pa.array((starts - bounds[text]).astype(np.int32)),
                                   pa.array(window_hashes(hashes, size)[starts].view(np.int64))], ["id", "start", "window"])

    held = stored(source.mapInArrow(anchors, "id bigint, anchor bigint"), "anchors")
    shared = stored(held.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b")
                    .select("anchor"), "shared-anchors")
    per_document = held.join(shared, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
    counted = stored(source.join(per_document, "id").select("id", "text", "anchors")
                     .mapInArrow(windows, "id bigint, start int, window bigint"), "windows")
    first = stored(counted.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
                   .select("window", "first"), "first-windows")
    return (counted.join(first, "window").where("id > first").groupBy("id")
            .agg(F.sort_array(F.collect_set("start")).alias("starts")))


def remove_repeats(documents: DataFrame, *, size: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_removed, kept_text) for every row: its words outside all repeated windows, joined by one space."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_size(batches, "text"):
            rows = []
            for text, starts in zip(batch["text"].to_pylist(), batch["starts"].to_pylist(), strict=True):
                words = WORD_PATTERN.findall(text or "")
                edges = np.zeros(len(words) + 1, np.int32)
                if starts:
                    edges[starts] += 1
                    edges[np.asarray(starts) + size] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                rows.append((len(words), int(gone.sum()),
                             " ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g) if starts else " ".join(words)))
            n_words, n_removed, kept = zip(*rows, strict=True)
            yield pa.record_batch([batch["id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                   pc.cast(pa.array(kept, pa.string()), pa.string())], ["id", "n_words", "n_removed", "kept_text"])

    repeats = stored(find_repeats(documents, size=size, id_col=id_col, text_col=text_col), "repeats")
    source = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return (source.join(repeats, "id", "left").select("id", "text", "starts")
            .mapInArrow(cut, "id bigint, n_words bigint, n_removed bigint, kept_text string"))
