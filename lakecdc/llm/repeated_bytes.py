"""Remove byte strings that repeat an earlier document, found with sorted suffixes.

Equal strings of ``size`` bytes have equal anchors (the smallest hash of the short runs inside), so neighbouring strings with
one anchor form a piece, and pieces meet by anchor. A piece that an earlier document has as a whole is settled by its hash.
Only where pieces with one anchor differ, at the borders of repeated passages, are their suffixes sorted: equal strings are
then neighbours, whatever piece they lie in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecdc.llm.induced_sorting import sorted_suffixes
from lakecdc.llm.stored import stored
from lakecdc.llm.tokens import slices_by_size
from lakecdc.llm.word_hashes import BASE, INVERSE, window_hashes, window_starts

ANCHOR_BYTES = 16
SLICE_BYTES = 1 << 20  # of text cut at once; the arrays take some 100 bytes for each
MIX = np.uint64(0xD6E8FEB86659FD93)
# Bits of the hashes that are shuffled. Equal anchors only bring pieces together; both hashes tell pieces apart.
ANCHOR_BITS, VALUE_BITS = np.uint64(40), np.uint64(48)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (one more at the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "").cast(pa.large_binary())
    bounds = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(texts)))]).astype(np.int64)
    return np.frombuffer(b"".join(texts.to_pylist()), np.uint8), bounds


def _anchors(text: np.ndarray, size: int) -> np.ndarray:
    """For each string of ``size`` bytes, the smallest hash of the runs of ``ANCHOR_BYTES`` bytes inside it."""
    run = min(ANCHOR_BYTES, size)
    least, reach, want = window_hashes(text.astype(np.uint64) + np.uint64(1), run), 1, size - run + 1
    while reach < want:
        step = min(reach, want - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    return least


def pieces(text: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Pieces of all texts: number of the text, start in it, number of strings, anchor, and a hash of all their bytes."""
    starts, of = window_starts(bounds, size)
    if not len(starts):
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    anchor = _anchors(text, size)[starts]
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (of[1:] != of[:-1])])
    count = np.diff(np.r_[new, len(starts)])
    begin, end = starts[new], starts[new] + count + size - 1
    powers = lambda base: np.concatenate([[np.uint64(1)], np.cumprod(np.full(len(text), base, np.uint64))])
    sums = np.concatenate([[np.uint64(0)], np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers(BASE)[:-1])])
    value = (sums[end] - sums[begin]) * powers(INVERSE)[begin] + count.astype(np.uint64) * MIX
    value = (value ^ (value >> np.uint64(32))) * MIX
    return of[new], begin - bounds[of[new]], count, anchor[new], value ^ (value >> np.uint64(29))


def _least_of_equal(keys: list[np.ndarray], ids: np.ndarray) -> np.ndarray:
    """For each row, the smallest id among the rows with equal keys."""
    order = np.lexsort((ids, *keys))
    new = np.r_[True, np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])] if len(ids) else np.empty(0, bool)
    least = np.empty(len(ids), ids.dtype)
    least[order] = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    return least


def _equal(text: np.ndarray, a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Whether the ``size`` bytes at each ``a`` and ``b`` are equal; eight at a time, the last ones first, as sorted neighbours begin alike."""
    width = 8 if size >= 8 else 1
    words = np.ndarray(len(text) - width + 1, f"<u{width}", np.ascontiguousarray(text), strides=(1,))
    same = np.arange(len(a))
    for at in (size - width, *range(0, size - width, width)):
        same = same[words[a[same] + at] == words[b[same] + at]]
    equal = np.zeros(len(a), bool)
    equal[same] = True
    return equal


def repeated_strings(text: np.ndarray, owner: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Of the strings at ``starts``, those that also start at a place with a smaller ``owner``.

    ``text`` holds bytes plus two and ends with a character smaller than all others; strings at ``starts`` hold only bytes.
    """
    wanted = np.zeros(len(text), bool)
    wanted[starts] = True
    own_bytes = (text - 2).astype(np.uint8)  # the closing characters lie in no string
    found, held = [], np.empty(0, np.int64)
    for block in (*sorted_suffixes(text, size), None):
        if block is not None:
            held = np.concatenate([held, block[wanted[block]]])
        if not len(held) or (block is not None and len(held) < 2):
            continue
        new = np.r_[True, ~_equal(own_bytes, held[1:], held[:-1], size)]
        ready = len(held) if block is None else np.flatnonzero(new)[-1]  # the last group may go on in the next block
        if ready:
            first = np.flatnonzero(new[:ready])
            least = np.minimum.reduceat(owner[held[:ready]], first)
            found.append(held[:ready][owner[held[:ready]] > least[np.cumsum(new[:ready]) - 1]])
            held = held[ready:]
    return np.sort(np.concatenate(found)) if found else held


def find_repeated_bytes(documents: DataFrame, *, size: int = 50, shard_bytes: int = 3 << 20) -> DataFrame:
    """Strings of (id, text) that start in a document with a smaller id: (id, start, count), ``count`` successive starts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All pieces; of equal ones in one batch, the later ones are settled and joined into long rows without an anchor."""
        for batch in slices_by_size(batches, "text", SLICE_BYTES):
            text, bounds = _bytes(batch["text"])
            of, start, count, anchor, value = pieces(text, bounds, size)
            ids = np.asarray(batch["id"])[of]
            settled = ids > _least_of_equal([anchor, value], ids)
            rest = ~settled
            s_of, s_start, s_count = of[settled], start[settled], count[settled]
            new = np.flatnonzero(np.r_[True, (s_of[1:] != s_of[:-1]) | (s_start[1:] != (s_start + s_count)[:-1])]) if len(s_of) else np.empty(0, np.int64)
            total = np.add.reduceat(s_count, new) if len(new) else new
            spread = (ids[settled][new].astype(np.uint64) * MIX).view(np.int64)
            column = lambda a, b: pa.array(np.concatenate([a, b]).astype(np.int64))
            short = lambda hashes, bits: (hashes >> (np.uint64(64) - bits)).astype(np.int64)
            place = lambda start, count: (start << 32) | count
            yield pa.record_batch(
                [column(short(anchor[rest], ANCHOR_BITS), spread),
                 pa.array(np.concatenate([short(value[rest], VALUE_BITS), np.zeros(len(new), np.int64)]), mask=np.arange(rest.sum() + len(new)) >= rest.sum()),
                 column(ids[rest], ids[settled][new]), column(place(start[rest], count[rest]), place(s_start[new], total))],
                ["anchor", "value", "id", "place"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_size(batches, "text"):
            rows = [(i, anchor, start, text[start:start + count + size - 1])
                    for i, text, found in zip(batch["id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), batch["open"].to_pylist(), strict=True)
                    for anchor, start, count in ((f["anchor"], f["start"], f["count"]) for f in found)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.binary()), strict=True)],
                                             ["id", "anchor", "start", "piece"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One shard: sort the suffixes of all its pieces, each closed by a character below all bytes."""
        held = pa.Table.from_batches(list(batches), pa.schema({"id": pa.int64(), "anchor": pa.int64(), "start": pa.int32(), "piece": pa.binary()}))
        if not len(held):
            return
        lengths = np.asarray(pc.binary_length(held["piece"])).astype(np.int64)
        text = np.full(lengths.sum() + len(held) + 1, 1, np.uint16)
        text[-1] = 0
        piece = np.repeat(np.arange(len(held)), lengths)
        text[np.arange(len(piece)) + piece] = np.frombuffer(b"".join(held["piece"].to_pylist()), np.uint8).astype(np.uint16) + 2
        begins = np.cumsum(lengths + 1) - lengths - 1
        counts = lengths - size + 1
        of = np.repeat(np.arange(len(held)), counts)
        starts = begins[of] + np.arange(len(of)) - (np.cumsum(counts) - counts)[of]
        ranks = np.unique(np.asarray(held["id"]), return_inverse=True)[1].astype(np.int32)
        found = repeated_strings(text, np.append(np.repeat(ranks, lengths + 1), 0), starts, size)
        of = np.searchsorted(begins, found, "right") - 1
        start = np.asarray(held["start"])[of] + found - begins[of]
        new = np.flatnonzero(np.r_[True, (found[1:] != found[:-1] + 1) | (of[1:] != of[:-1])]) if len(found) else found
        yield pa.record_batch([pa.array(np.asarray(held["id"])[of[new]]), pa.array(start[new].astype(np.int32)),
                               pa.array(np.diff(np.r_[new, len(found)]).astype(np.int32))], ["id", "start", "count"])

    source = documents.where("id is not null")
    same_anchor, same_piece = Window.partitionBy("anchor"), Window.partitionBy("anchor", "value")
    whole = F.col("value").isNull()
    met = (source.mapInArrow(cut, "anchor bigint, value bigint, id bigint, place bigint")
           .repartition("anchor")  # serves both windows
           .withColumn("first", F.min("id").over(same_piece))
           .withColumns({"least": F.min("id").over(same_anchor), "last": F.max("first").over(same_anchor)})
           .where(whole | (F.col("id") > F.col("first")) | (F.col("last") > F.col("least"))))
    start, count = F.shiftright("place", 32).cast("int").alias("start"), F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("count")
    met = stored(met.select("id", start, count, "anchor", (~whole & (F.col("id") == F.col("first"))).alias("open")), "pieces")
    open_pieces = met.where("open").groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "count")).alias("open"))
    fetched = stored(source.join(open_pieces, "id").select("id", "text", "open")
                     .mapInArrow(fetch, "id bigint, anchor bigint, start int, piece binary"), "open-pieces")
    total = fetched.agg(F.sum(F.length("piece"))).collect()[0][0] or 0
    compared = fetched.repartition(total // shard_bytes + 1, "anchor").mapInArrow(compare, "id bigint, start int, count int")
    return met.where("not open").select("id", "start", "count").unionByName(compared)


def remove_repeated_bytes(documents: DataFrame, *, size: int = 50, id_col: str = "doc_id", text_col: str = "text",
                          shard_bytes: int = 3 << 20) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) for every row: its UTF-8 bytes outside all repeated strings.

    Every byte is removed that lies in a string of ``size`` bytes which also starts in a document with a smaller id. Null texts
    are empty; rows without an id, or shorter than ``size`` bytes, keep all. Rows repeated under one id do not repeat each other.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_size(batches, "text"):
            rows = []
            for text, found in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["repeats"].to_pylist(), strict=True):
                kept, removed, spans, at = [], 0, 0, 0
                for start, end in sorted((f["start"], f["start"] + f["count"] + size - 1) for f in found or ()):
                    if start > at or not spans:
                        kept.append(text[at:start])
                        spans += 1
                        at = start
                    removed += max(0, end - at)
                    at = max(at, end)
                rows.append((len(text), removed, spans, b"".join([*kept, text[at:]])))
            yield pa.record_batch([batch["id"], *[pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]],
                                  ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    source = documents.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    repeats = (find_repeated_bytes(source, size=size, shard_bytes=shard_bytes).groupBy("id")
               .agg(F.collect_set(F.struct("start", "count")).alias("repeats")))
    return source.join(repeats, "id", "left").mapInArrow(keep, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
