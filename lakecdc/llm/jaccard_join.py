"""Exact similarity join of documents on word shingles, with token-combination prefixes.

Two documents link when the Jaccard similarity of their shingle sets reaches the threshold. The steps:

1. Shingles that only one document holds cannot match. A document of which too many shingles are such is linked to nothing
   and leaves the join here; most do.
2. Documents with equal sets are one from here on. Their shingles are ordered from rare to frequent, and the prefix that
   any partner must share a part of is indexed: rare shingles one by one, frequent ones in combinations of two, for which
   the prefix is extended.
3. Documents under one index entry are compared with a hub first, not with each other. What that joins is not compared
   again; of the remaining pairs of different groups, those whose bit signatures allow enough common shingles are all
   verified, so no link between groups is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecdc.llm.components import connect
from lakecdc.llm.stored import stored
from lakecdc.llm.tokens import slices_by_size
from lakecdc.llm.word_hashes import window_hashes, word_hashes

SIGNATURE_BITS = 1024


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; a shorter text is one shingle, one without words has none."""
    hashes, bounds = word_hashes(texts, fold_case=True)
    windows, sets = window_hashes(hashes, words), []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= words:
            sets.append(np.unique(windows[a:b - words + 1]))
        else:
            whole = [xxhash.xxh3_64_intdigest(hashes[a:b].tobytes(), seed=int(b - a))] if b > a else []
            sets.append(np.array(whole, np.uint64))
    return sets


def signature(tokens: np.ndarray) -> bytes:
    """``SIGNATURE_BITS`` bits: whether an odd number of the tokens falls on each.

    Two signatures differ in at most as many bits as there are tokens in only one of the two sets.
    """
    places = (tokens >> np.uint64(20)) % np.uint64(SIGNATURE_BITS)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=SIGNATURE_BITS) & 1).tobytes()


def set_key(tokens: np.ndarray) -> bytes:
    """Equal for equal sets."""
    return xxhash.xxh3_128_digest(tokens.tobytes())


def count_shared(documents: DataFrame, words: int, bucket_bytes: int = 32 << 20) -> DataFrame:
    """(id, set_key, n, shared) per text: its set and size, and how many of its shingles other documents may hold too.

    Every second shingle by hash is looked up; the others count as shared. A document with few shared shingles still misses
    enough of them to be told apart, and none that could have a partner is lost.

    Shingles travel as arrays of 32-bit remainders, one row per slice of texts and bucket of hashes, and the counts travel back
    to their slice in the same way; there is a bucket for every ``bucket_bytes`` of text. A clash of remainders can only
    keep a document in the join. Shingles that repeat within a slice are counted there and sent once, so a shingle that a
    third of all documents share does not fill its bucket.
    """
    buckets = (documents.agg(F.sum(F.length("text"))).collect()[0][0] or 0) // bucket_bytes + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_size(batches, "text"):
            sets, ids = shingle_sets(batch["text"], words), np.asarray(batch["id"])
            sizes = np.array([len(s) for s in sets])
            tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            looked_up = (tokens >> np.uint64(31)) & np.uint64(1) == 1
            tokens, owner = tokens[looked_up], owner[looked_up]
            order = np.argsort(tokens, kind="stable")
            tokens, owner = tokens[order], owner[order]
            new = np.r_[True, tokens[1:] != tokens[:-1]][:len(tokens)]
            times = np.diff(np.r_[np.flatnonzero(new), len(tokens)])
            repeated = np.repeat(times > 1, times)
            known = sizes - np.bincount(owner[~repeated], minlength=len(sets))
            piece = xxhash.xxh3_64_intdigest(ids.tobytes()) - 2 ** 63
            rows = [{"slice": piece, "bucket": -1 - piece % buckets, "tokens": b"".join(map(set_key, sets)), "known": b"", "held": ids.astype("<i8").tobytes(),
                     "counts": known.astype("<i4").tobytes(), "sizes": sizes.astype("<i4").tobytes()}]
            bucket, rest = (tokens % np.uint64(buckets)).astype(np.int64), (tokens >> np.uint64(32)).astype("<u4")

            def by_bucket(chosen: np.ndarray) -> list[np.ndarray]:
                chosen = chosen[np.argsort(bucket[chosen], kind="stable")]
                return np.split(chosen, np.searchsorted(bucket[chosen], np.arange(1, buckets)))

            for b, (mine, again) in enumerate(zip(by_bucket(np.flatnonzero(~repeated)), by_bucket(np.flatnonzero(repeated & new)),
                                                  strict=True)):
                if len(mine) or len(again):
                    mine = mine[np.argsort(owner[mine], kind="stable")]
                    held, counts = np.unique(owner[mine], return_counts=True)
                    rows.append({"slice": piece, "bucket": b, "tokens": rest[mine].tobytes(), "known": rest[again].tobytes(), "sizes": b"",
                                 "held": held.astype("<i4").tobytes(), "counts": counts.astype("<i4").tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema)

    def count(bucket: pd.DataFrame) -> pd.DataFrame:
        """Per slice, how many shingles of each of its texts are shared; rows with all ids and sizes pass through."""
        if bucket["bucket"].iloc[0] < 0:
            return bucket[["slice", "tokens", "held", "counts", "sizes"]].rename(columns={"tokens": "keys"})
        tokens, known = np.frombuffer(b"".join(bucket["tokens"]), "<u4"), np.unique(np.frombuffer(b"".join(bucket["known"]), "<u4"))
        order = np.argsort(tokens, kind="stable")
        in_order = tokens[order]
        same = np.r_[False, in_order[1:] == in_order[:-1], False][:len(tokens) + 1]
        shared_in_order = same[:-1] | same[1:]
        if len(known):
            shared_in_order |= known[np.minimum(np.searchsorted(known, in_order), len(known) - 1)] == in_order
        hit = np.empty(len(tokens), bool)
        hit[order] = shared_in_order
        del order, in_order  # the largest arrays, no longer needed
        hits, at, rows = np.zeros(len(tokens) + 1, np.int32), 0, []
        np.cumsum(hit, dtype=np.int32, out=hits[1:])
        for piece, held, counts in zip(bucket["slice"], bucket["held"], bucket["counts"], strict=True):
            ends = at + np.concatenate([[0], np.cumsum(np.frombuffer(counts, "<i4"))])
            shared, at = np.diff(hits[ends]), ends[-1]
            rows.append((piece, b"", np.frombuffer(held, "<i4")[shared > 0].tobytes(), shared[shared > 0].astype("<i4").tobytes(), b""))
        return pd.DataFrame(rows, columns=["slice", "keys", "held", "counts", "sizes"])

    def total(piece: pd.DataFrame) -> pd.DataFrame:
        """One slice: the counts of all buckets added up. Slices with the same ids have one key; their counts join."""
        whole = piece["sizes"].str.len() > 0
        ids = np.frombuffer(piece["held"][whole].iloc[0], "<i8")
        sizes = np.max([np.frombuffer(s, "<i4") for s in piece["sizes"][whole]], axis=0)
        shared = np.sum([np.frombuffer(c, "<i4") for c in piece["counts"][whole]], axis=0)
        held, counts = (np.frombuffer(b"".join(piece[c][~whole]), "<i4") for c in ("held", "counts"))
        shared = shared + np.bincount(held, counts, len(ids)).astype(np.int64)
        return pd.concat([pd.DataFrame({"id": ids, "set_key": [keys[i:i + 16] for i in range(0, len(keys), 16)], "n": sizes, "shared": shared})
                          for keys in piece["keys"][whole].unique()])

    schema = pa.schema([("slice", pa.int64()), ("bucket", pa.int64()), *[(c, pa.binary()) for c in ("tokens", "known", "held", "counts", "sizes")]])
    dealt = documents.mapInArrow(deal, "slice bigint, bucket bigint, tokens binary, known binary, held binary, counts binary, sizes binary")
    counted = dealt.groupBy("bucket").applyInPandas(count, "slice bigint, keys binary, held binary, counts binary, sizes binary")
    return counted.groupBy("slice").applyInPandas(total, "id bigint, set_key binary, n int, shared int")


def may_be_among(rows: DataFrame, column: str, ids: DataFrame, bits: int = 1 << 26) -> DataFrame:
    """``rows`` without most of those whose ``column`` is not in ``ids`` (one column), so that a join after it moves few rows.

    The ids set bits in a map of ``bits`` bits, which is what every task gets, however many ids there are.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(bits)) + 1
    at = place(F.col(ids.columns[0]))
    maps = (ids.select(F.bitmap_bucket_number(at).alias("_part"), F.bitmap_bit_position(at).alias("_bit"))
            .groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_map")))
    bit = F.bitmap_bit_position(place(F.col(column)))
    byte = F.conv(F.hex(F.substring("_map", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.get(F.transform(F.array(byte), lambda b: F.getbit(b, (bit % 8).cast("int"))), F.lit(0)) == 1
    return (rows.withColumn("_part", F.bitmap_bucket_number(place(F.col(column)))).join(F.broadcast(maps), "_part")
            .where(held).select(rows.columns))


def needed(n: int | np.ndarray, threshold: int) -> int | np.ndarray:
    """Fewest shingles that a set of ``n`` shares with any partner, for a threshold in percent."""
    return -(-n * threshold // 100)


def prefix_entries(n: int, tokens: np.ndarray, frequent: np.ndarray, threshold: int) -> list[tuple[int, int]]:
    """Index entries of one set as (hash, tokens from there on), given its shared tokens from rare to frequent.

    At most ``missing`` of the tokens are absent from a partner, so one of any ``missing + 1`` rare tokens is common.
    Frequent tokens fall into classes; a class of m tokens has a common pair unless m - 1 of them are absent, so it stands
    for m - 1 rare ones and the prefix grows until the sum passes ``missing``. The number of classes depends on the size;
    a set is entered for its own size level and the next, and partners always share one of these.
    """
    total, rare = len(tokens), int((~frequent).sum())
    missing = total - int(needed(n, threshold))
    entries = [(int(t), total - i) for i, t in enumerate(tokens[:min(rare, missing + 1)].tolist())]
    if missing + 1 <= rare:
        return entries
    width = math.log(100 / threshold)
    for level in (int(math.log(n) / width + 1e-9), int(math.log(n) / width + 1e-9) + 1):
        smallest = math.exp((level - 1) * width)
        if smallest < 12:  # small sets have too few tokens for pairs
            entries += [(xxhash.xxh3_64_intdigest(f"{level}:{t}") - 2 ** 63, total - i)
                        for i, t in enumerate(tokens[:missing + 1].tolist()) if i >= rare]
            continue
        classes, covered, members = max(1, int(smallest / 6)), rare, {}
        for token in tokens[rare:].tolist():
            group = members.setdefault((token >> 7) % classes, [])
            entries += [(xxhash.xxh3_64_intdigest(f"{level}:{other}:{token}") - 2 ** 63, total) for other in group]
            covered += bool(group)
            group.append(token)
            if covered > missing:
                break
    return entries


def link_components(documents: DataFrame, *, words: int = 5, threshold: int = 75, id_col: str = "doc_id", text_col: str = "text",
                    frequent_df: int = 5000, hub_rounds: int = 2) -> DataFrame:
    """(id, n_shingles, component_id) per row of ``documents``: its component's smallest id over all links.

    ``threshold`` is in percent. Words compare without regard to the case of A to Z. Documents without words link to nothing
    and are their own component; rows with a null id are returned with a null component. Rows of one id are one document
    (with equal texts) or share its component. Shingles in more than ``frequent_df`` documents are indexed in pairs.
    """
    source = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    known = source.where("id is not null")
    texts = stored(count_shared(known, words), "shared-shingles")
    counts = texts.groupBy("id").agg(F.max("n").alias("n"), F.sum("shared").alias("shared"))
    enough = lambda n, shared: (shared * 100 >= n * threshold) & (n > 0)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_size(batches, "text"):
            found = shingle_sets(batch["text"], words)
            yield pa.record_batch([
                batch["id"], pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64())),
                pa.array([np.frombuffer(signature(s), np.int64) for s in found], pa.list_(pa.int64()))],
                ["id", "tokens", "bits"])

    survivors = counts.where(enough(F.col("n"), F.col("shared"))).select("id")
    held = stored(texts.select("id", "set_key").join(survivors, "id", "left_semi"), "set-keys")
    keys = stored(held.groupBy("set_key").agg(F.min("id").alias("rep")), "equal-sets")
    reps = keys.select(F.col("rep").alias("id")).distinct()
    # An inner join: a semi join would be moved below the filter and shuffle every text.
    distinct = (may_be_among(known, "id", reps).join(reps, "id").groupBy("id").agg(F.min("text").alias("text"))
                .mapInArrow(sets, "id bigint, tokens array<bigint>, bits array<bigint>")
                .select("id", F.size("tokens").alias("n"), "tokens", "bits"))
    distinct = stored(distinct, "distinct-sets")

    each = distinct.select("id", "n", F.explode("tokens").alias("token"))
    ordered = (each.withColumn("df", F.count(F.lit(1)).over(Window.partitionBy("token"))).where("df > 1").groupBy("id", "n")
               .agg(F.array_sort(F.collect_list(F.struct("df", "token"))).alias("shared"))
               .where(enough(F.col("n"), F.size("shared")))
               .select("id", "n", F.col("shared.df").alias("dfs"), F.col("shared.token").alias("tokens")))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):  # entries are Python numbers until their slice is complete
                part, rows = batch.slice(start, 500), []
                for id_, n, dfs, tokens in zip(part["id"].to_pylist(), part["n"].to_pylist(), part["dfs"], part["tokens"], strict=True):
                    frequent = np.asarray(dfs.values) > frequent_df
                    rows += [(entry, id_, n, rest) for entry, rest in prefix_entries(n, np.asarray(tokens.values), frequent, threshold)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.array(rows, np.int64).reshape(-1, 4).T], ["entry", "id", "n", "rest"])

    indexed = stored(ordered.mapInArrow(index, "entry bigint, id bigint, n bigint, rest bigint"), "prefix-index")
    met_twice = indexed.groupBy("entry").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("entry")
    entries = stored(indexed.join(met_twice, "entry"), "shared-entries")

    def possible(a: str, b: str) -> Column:
        """The common tokens that are left from the entry on can still reach the threshold."""
        left, both = F.least(f"{a}.rest", f"{b}.rest"), F.col(f"{a}.n") + F.col(f"{b}.n")
        return left * (100 + threshold) >= both * threshold

    def alike(a: str, b: str) -> Column:
        """The signatures differ in no more places than the sets of a link may."""
        differing = sum(F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(SIGNATURE_BITS // 64))
        return differing * (100 + threshold) <= (F.col(f"{a}.n") + F.col(f"{b}.n")) * (100 - threshold)

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose sets are similar enough."""
        pairs = stored(pairs, "pairs")
        side = lambda name: (may_be_among(distinct.select("id", "tokens"), "id", pairs.select(name).distinct())
                             .toDF(name, f"{name}_tokens"))
        both = pairs.join(side("a"), "a").join(side("b"), "b")
        common = F.size(F.array_intersect("a_tokens", "b_tokens"))
        return stored(both.where(common * (100 + threshold) >= (F.size("a_tokens") + F.size("b_tokens")) * threshold)
                      .select("a", "b"), "links")

    signed = distinct.select("id", "n", "bits")
    ids = [F.col("x.id").alias("a"), F.col("y.id").alias("b")]
    labels = distinct.select("id", F.col("id").alias("label"))
    for turn in range(hub_rounds + 1):
        grouped = entries.join(labels, "id")
        open_entries = grouped.groupBy("entry").agg(
            F.max_by(F.struct("id", "n", "rest", "label"), F.xxhash64("id", "entry", F.lit(turn))).alias("hub"),
            F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        if turn < hub_rounds:  # at most one pair per entry row; most pairs meet at many entries, so signatures join later
            met = (grouped.alias("x").join(open_entries.select("entry", "hub.*").alias("y"), "entry")
                   .where((F.col("x.label") != F.col("y.label")) & possible("x", "y")).select(*ids).distinct())
            both = met.join(signed.alias("x"), F.col("a") == F.col("x.id")).join(signed.alias("y"), F.col("b") == F.col("y.id"))
            pairs = both.where(alike("x", "y")).select("a", "b")
        else:
            left = stored(grouped.join(open_entries.select("entry"), "entry").join(signed.select("id", "bits"), "id"), "open-entries")
            pairs = (left.alias("x").join(left.alias("y"), "entry")
                     .where((F.col("x.label") < F.col("y.label")) & possible("x", "y") & alike("x", "y")).select(*ids).distinct())
        labels = connect(labels, verified(pairs))

    members = (held.select("id", "set_key").join(keys, "set_key").join(labels.withColumnRenamed("id", "rep"), "rep")
               .groupBy("id").agg(F.min("label").alias("label")))
    return (source.select("id").join(counts, "id", "left").join(members, "id", "left")
            .select("id", F.coalesce("n", F.lit(0)).cast("long").alias("n_shingles"), F.coalesce("label", "id").alias("component_id")))
