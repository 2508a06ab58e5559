"""Pack documents into fixed-length token sequences by the sum-of-squares rule.

Each piece of a document goes where the squared counts of open sequences per remaining gap sum up to the least. That
keeps many different gaps in stock, so later pieces find one they fill exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecdc.llm.stored import stored
from lakecdc.llm.tokens import encoder, slices_by_size

PIECE_FIELDS = "piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(documents: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Encode whole texts, end each document with ``end_id`` and cut those over ``capacity`` into pieces.

    Returns (id, piece, start, length, ids_crc32) and, on request, the ids themselves. A null or empty text gives one
    piece with only the end id. Every row is a document of its own, whatever its id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_size(batches, "text"):
            ids, bounds = encoder(tokenizer_path).encode(batch["text"])
            rows, columns = [], [[] for _ in range(5)]
            for row, (a, b) in enumerate(zip(bounds, bounds[1:])):
                document = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(document), capacity)):
                    part = document[start:start + capacity]
                    rows.append(row)
                    for column, value in zip(columns, (piece, start, len(part), zlib.crc32(part), part), strict=True):
                        column.append(value)
            out = [batch["id"].take(pa.array(rows, pa.int64())), pa.array(columns[0], pa.int32()),
                   *[pa.array(c, pa.int64()) for c in columns[1:4]]]
            names = ["id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                out.append(pa.array([p.astype(np.int32) for p in columns[4]], pa.list_(pa.int32())))
                names.append("ids")
            yield pa.record_batch(out, names)

    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(cut, f"id {id_type}, {PIECE_FIELDS}" + ", ids array<int>" * with_ids)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the given order by the sum-of-squares rule."""
    counts = np.zeros(capacity + 1, np.int64)   # open sequences per gap
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, n in enumerate(lengths.tolist()):
        gaps = np.flatnonzero(counts[n:]) + n if n < capacity else counts[:0]
        gap, least = capacity, 2 * counts[capacity - n] + 1 if n < capacity else 0
        if len(gaps):
            change = 2 * (counts[gaps - n] - counts[gaps]) + 2
            if gaps[0] == n:
                change[0] = 1 - 2 * counts[n]
            best = int(change.argmin())
            if change[best] <= least:
                gap = int(gaps[best])
        if gap == capacity:
            number, used = used, used + 1
        else:
            number = open_by_gap[gap].pop()
            counts[gap] -= 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > n:
            open_by_gap[gap - n].append(number)
            counts[gap - n] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, *, capacity: int = 2048, group_rows: int = 200_000) -> DataFrame:
    """Give each row of ``pieces`` (id, piece, length, ids_crc32, ...) a sequence_id and an offset in that sequence.

    Pieces are dealt by hash into groups of about ``group_rows``, each packed by one task in hashed order; a group
    leaves only its last few sequences part-filled. ``pieces`` should be a stored table, as it is read twice.
    """
    groups = max(1, round(pieces.count() / group_rows))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["draw", "length"], kind="stable")
        sequence, offset = place(group["length"].to_numpy(), capacity)
        return group.drop(columns=["draw", "pack_group"]).assign(
            sequence_id=sequence * groups + int(group["pack_group"].iloc[0]), offset=offset)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.withColumn("draw", F.xxhash64("id", "piece", "ids_crc32"))
            .withColumn("pack_group", F.pmod("draw", F.lit(groups)))
            .groupBy("pack_group").applyInPandas(pack, f"{fields}, sequence_id bigint, offset bigint"))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence in order: (sequence_id, ids). Needs pieces made with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents(documents: DataFrame, tokenizer_path: str, *, capacity: int = 2048, **columns: str) -> DataFrame:
    """Pieces of all documents with their places: (id, piece, start, length, ids_crc32, sequence_id, offset)."""
    pieces = stored(token_pieces(documents, tokenizer_path, capacity=capacity, **columns), "token-pieces")
    return pack_pieces(pieces, capacity=capacity)
