"""Hashes of words and word windows for whole batches of texts at a time."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: A word: a run without space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

#: An odd 64-bit base of the rolling hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def word_hashes(texts: pa.Array, *, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words (runs without ASCII white space), and where each text's words start (one more at the end)."""
    texts = pc.ascii_trim_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    if fold_case:
        texts = pc.ascii_lower(texts)
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    bounds = np.asarray(words.offsets).astype(np.int64) - words.offsets[0].as_py()
    hashes = hashed[np.asarray(coded.indices)] if distinct else np.empty(0, np.uint64)
    blank = np.asarray(pc.equal(pc.binary_length(texts), 0))  # splitting an empty text gives one empty word
    if blank.any():
        keep = np.ones(len(hashes), bool)
        keep[bounds[:-1][blank & (np.diff(bounds) > 0)]] = False
        bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
        hashes = hashes[keep]
    return hashes, bounds


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hashes of every ``size`` consecutive words, also across text ends."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    powers = lambda base: np.concatenate([[np.uint64(1)], np.cumprod(np.full(len(hashes), base, np.uint64))])
    total = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers(BASE)[:-1])])
    windows = (total[size:] - total[:-size]) * powers(INVERSE)[:len(hashes) - size + 1]
    windows ^= windows >> np.uint64(32)
    windows *= np.uint64(0xD6E8FEB86659FD93)
    return windows ^ (windows >> np.uint64(32))


def window_starts(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows that lie in one text, and the number of that text for each."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.concatenate([[0], np.cumsum(counts)])
    return np.arange(first[-1]) - first[text] + bounds[:-1][text], text
