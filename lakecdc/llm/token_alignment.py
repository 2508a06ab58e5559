"""Which tokens of two vocabularies cover the same text, counted over a corpus.

Both token sequences of a text cover the same bytes. Every byte where a token of either sequence ends closes one stretch,
and each stretch lies in exactly one token of both: the stretches are the links. Where tokens of both sequences end, a group
ends. Equal texts are shuffled together, encoded once and weighted by their number.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecdc.llm.stored import stored
from lakecdc.llm.tokens import encoder, piece_encoder, slices_by_size

MEASURES = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
WORDS_CACHED = 400_000  # by each of the two encoders of a worker
SLICE_BYTES = 1_500_000  # of text aligned at once; the arrays take some 60 bytes for each
ID_BITS = 20  # a pair of ids is one long: the first id above the second


class Vocabulary:
    """The bytes of every token, end to end, and each token's decimal id as bytes with a place for a separator."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        lengths = self.lengths[ids]
        before = np.cumsum(lengths) - lengths
        return self.flat[np.repeat(self.starts[ids] - before, lengths) + np.arange(lengths.sum())]


@functools.cache
def byte_vocabulary(path: str) -> Vocabulary:
    """Tokens of a byte-level vocabulary: printable characters stand for themselves, the others for code points from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    hidden = [b for b in range(256) if b not in printable]
    value = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    with open(path, encoding="utf-8") as file:
        doc = json.load(file)
    entries = doc["model"]["vocab"] | {t["content"]: t["id"] for t in doc["added_tokens"]}
    tokens = [b""] * (max(entries.values()) + 1)
    for entry, number in entries.items():
        tokens[number] = bytes(value[c] for c in entry)
    return Vocabulary(tokens)


@functools.cache
def piece_vocabulary(path: str) -> Vocabulary:
    """Pieces in UTF-8, where U+2581 is a space and <0xHH> one byte."""
    model = piece_encoder(path, WORDS_CACHED).model
    byte = re.compile(r"<0x([0-9A-F]{2})>")
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return Vocabulary([bytes([int(m[1], 16)]) if (m := byte.fullmatch(p)) else p.replace("\u2581", " ").encode() for p in pieces])


def _decimal(ids: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids as decimal text, each followed by its separator (0 for none), and where each one starts (one more at the end)."""
    digits = np.zeros((len(ids), 8), np.uint8)
    digits[:, 7], rest = separators, ids.astype(np.int64)
    for column in range(6, -1, -1):
        digits[:, column] = np.where((rest > 0) | (column == 6), 48 + rest % 10, 0)
        rest = rest // 10
    shown = digits > 0
    return digits[shown], np.concatenate([[0], np.cumsum(shown.sum(axis=1))])


def align(a: np.ndarray, a_bounds: np.ndarray, a_lengths: np.ndarray, b: np.ndarray, b_bounds: np.ndarray, b_lengths: np.ndarray):
    """Align the tokens of texts that both sequences cover byte for byte; no text is empty.

    Returns per text the number of groups and of links and the SHA-256 of its groups, and per link the pair of ids.
    """
    a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
    marks = np.zeros(a_ends[-1] + 1, np.uint8)
    marks[a_ends] = 1
    marks[b_ends] |= 2
    cuts = np.flatnonzero(marks)
    marks = marks[cuts]
    of_a, of_b, both = np.cumsum(marks & 1 > 0), np.cumsum(marks & 2 > 0), marks == 3
    links = (a[of_a - (marks & 1 > 0)].astype(np.int64) << ID_BITS) | b[of_b - (marks & 2 > 0)]
    text_cuts = np.searchsorted(cuts, a_ends[a_bounds[1:] - 1]) + 1
    n_links = np.diff(text_cuts, prepend=0)
    groups = np.cumsum(both)
    n_groups = np.diff(groups[text_cuts - 1], prepend=0)

    # Tokens in the order of the groups, first those of a, then those of b.
    a_until, b_until = np.concatenate([[0], of_a[both]]), np.concatenate([[0], of_b[both]])
    a_group = (groups - both)[marks & 1 > 0]
    b_group = (groups - both)[marks & 2 > 0]
    a_place, b_place = np.arange(len(a)) + b_until[a_group], np.arange(len(b)) + a_until[b_group + 1]
    ids, separators = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[a_place], ids[b_place] = a, b
    separators[a_place[a_until[1:] - 1]], separators[b_place[b_until[1:] - 1]] = ord("|"), ord(";")
    text_tokens = a_bounds[1:] + b_bounds[1:]
    separators[text_tokens - 1] = 0
    written, starts = _decimal(ids, separators)
    edges = starts[np.concatenate([[0], text_tokens])].tolist()
    digests = [hashlib.sha256(written[i:j]).hexdigest() for i, j in zip(edges, edges[1:])]
    return n_groups, n_links, digests, links


def _pairs_per_text(links: np.ndarray, n_links: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of each text in ascending order, how often each occurs, and how many each text has."""
    text = np.repeat(np.arange(len(n_links)), n_links)
    order = np.lexsort((links, text))
    links, text = links[order], text[order]
    new = np.flatnonzero(np.r_[True, (links[1:] != links[:-1]) | (text[1:] != text[:-1])]) if len(links) else np.empty(0, np.int64)
    return links[new], np.diff(np.r_[new, len(links)]), np.bincount(text[new], minlength=len(n_links))


def align_texts(texts: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """``texts`` (key, copies, text) -> (key, copies, measures, pairs, links): both encodings of every whole text, aligned.

    ``pairs`` are the distinct linked pairs of ids and ``links`` how often each occurs. Texts that are empty, or that either
    vocabulary cannot give back byte for byte (with one space before them), have no tokens.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_words, b_words = byte_vocabulary(byte_path), piece_vocabulary(piece_path)
        for batch in slices_by_size(batches, "text", SLICE_BYTES):
            texts = pc.fill_null(batch["text"].cast(pa.large_string()), "")
            spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string()))
            a, a_bounds = encoder(byte_path, True, WORDS_CACHED).encode(spaced)
            b, b_bounds = piece_encoder(piece_path, WORDS_CACHED).encode(texts)
            sizes = np.asarray(pc.binary_length(spaced))
            source = np.frombuffer(spaced.cast(pa.large_binary()).buffers()[2] or b"", np.uint8)[:sizes.sum()]
            usable = sizes > 1
            for ids, bounds, words in ((a, a_bounds, a_words), (b, b_bounds, b_words)):
                covered = np.concatenate([[0], np.cumsum(words.lengths[ids])])[bounds]
                usable &= np.diff(covered) == sizes
                if (np.diff(covered) == sizes).all():  # texts of equal length everywhere: compare them byte by byte
                    wrong = np.concatenate([[0], np.cumsum(words.joined(ids) != source)])
                    usable &= np.diff(wrong[covered]) == 0
                else:
                    joined, ends = words.joined(ids), np.concatenate([[0], np.cumsum(sizes)])
                    for i in np.flatnonzero(usable):
                        usable[i] = np.array_equal(joined[covered[i]:covered[i + 1]], source[ends[i]:ends[i + 1]])
            rows = len(texts)
            n_a, n_b = np.where(usable, np.diff(a_bounds), 0), np.where(usable, np.diff(b_bounds), 0)
            n_groups, n_links = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
            digests, held = [""] * rows, np.zeros(rows, np.int64)
            pairs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
            if usable.any():
                a, b = a[np.repeat(usable, np.diff(a_bounds))], b[np.repeat(usable, np.diff(b_bounds))]
                bounds = lambda n: np.concatenate([[0], np.cumsum(n[usable])])
                n_groups[usable], n_links[usable], found, links = align(
                    a, bounds(n_a), a_words.lengths[a], b, bounds(n_b), b_words.lengths[b])
                for i, digest in zip(np.flatnonzero(usable).tolist(), found, strict=True):
                    digests[i] = digest
                pairs, counts, held[usable] = _pairs_per_text(links, n_links[usable])
            offsets = pa.array(np.concatenate([[0], np.cumsum(held)]).astype(np.int32))
            yield pa.record_batch(
                [batch["key"], batch["copies"], *[pa.array(n.astype(np.int64)) for n in (n_a, n_b, n_groups, n_links)],
                 pa.array(digests, pa.string()), pa.ListArray.from_arrays(offsets, pa.array(pairs)),
                 pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32)))],
                ["key", "copies", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links"])

    return texts.select("key", "copies", "text").mapInArrow(
        work, f"key string, copies bigint, {MEASURES}, pairs array<bigint>, links array<int>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, count, best): how many documents hold each linked pair, and whether no pair of its first id is in more."""
    counts = stored(aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("count")),
                    "pair-counts")
    first = F.shiftright("pair", ID_BITS)
    most = counts.groupBy(first.alias("first")).agg(F.max("count").alias("most"))
    return counts.withColumn("first", first).join(most, "first").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def align_documents(documents: DataFrame, byte_path: str, piece_path: str, *, id_col: str = "doc_id", text_col: str = "text",
                    common: int = 1_000_000) -> DataFrame:
    """(doc_id, measures, n_best, count_sum) for every row of ``documents``.

    ``n_best`` counts the links whose pair is in as many documents as any pair of its first id, ``count_sum`` adds the
    documents of the pairs of all links. The ``common`` most frequent pairs are looked up in a table that every task holds;
    the links of all other pairs are joined with their counts.
    """
    source = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = source.groupBy("text").agg(F.count(F.lit(1)).alias("copies")).withColumn("key", F.sha2("text", 256))
    aligned = stored(align_texts(texts, byte_path, piece_path), "aligned-texts")
    counts = stored(pair_counts(aligned), "pairs")
    top = counts.orderBy(F.desc("count"), "pair").limit(common).toArrow().sort_by("pair")
    table = documents.sparkSession.sparkContext.broadcast(
        (np.asarray(top["pair"]), np.asarray(top["count"]), np.asarray(top["best"].cast(pa.int64()))))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = table.value
        for batch in batches:
            pairs, links = np.asarray(batch["pairs"].flatten()), np.asarray(batch["links"].flatten())
            bounds = np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(batch["pairs"])))])
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            sums = [np.concatenate([[0], np.cumsum(np.where(found, of[at] * links, 0) if len(known) else links * 0)]) for of in (best, count)]
            missing = np.concatenate([[0], np.cumsum(~found)])[bounds].astype(np.int32)
            rest = pa.StructArray.from_arrays([pa.array(pairs[~found]), pa.array(links[~found])], ["pair", "links"])
            yield pa.record_batch([*[batch[c] for c in ("key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")],
                                   *[pa.array(np.diff(s[bounds])) for s in sums], pa.ListArray.from_arrays(pa.array(missing), rest)],
                                  ["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum", "rest"])

    measured = stored(aligned.drop("copies").mapInArrow(
        look_up, f"key string, {MEASURES}, n_best bigint, count_sum bigint, rest array<struct<pair:bigint,links:int>>"), "measured-texts")
    rare = (measured.select("key", F.inline("rest")).join(counts, "pair").groupBy("key")
            .agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best"), F.sum(F.col("count") * F.col("links")).alias("more_count")))
    whole = measured.drop("rest").join(rare, "key", "left").withColumns({
        "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more_count", F.lit(0))})
    return (source.select("doc_id", F.sha2("text", 256).alias("key")).join(whole.drop("more_best", "more_count"), "key").drop("key"))
