"""Encode whole texts with a tokenizers vocabulary file inside Spark tasks.

Words repeat far more often than texts, so each distinct word of a batch is encoded once per worker process and its ids
are reused. The ids equal those of encoding the whole text at once.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Where a cut before a single space could change the ids: a run of white space with a space inside or at its end.
_SPACE_RUN = re.compile(r"\s (?:\s|$)")


class TextEncoder:
    """Encodes batches of texts; keeps the ids of words seen, and starts over once they are more than ``max_cached``.

    New words of a byte-level vocabulary are encoded in rows of twenty, which costs half as much as one by one.
    The name of a special token in a text gives that token's id, unless ``plain_specials`` makes it ordinary text.
    """

    def __init__(self, path: str, max_cached: int = 1_000_000, plain_specials: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = plain_specials
        self._drops_white_space = not self._tokenizer.encode(" \n", add_special_tokens=False).ids
        if not self._drops_white_space:  # a byte-level vocabulary: one character of a token is one byte
            self._token_bytes = np.array([len(self._tokenizer.id_to_token(i) or "") for i in range(self._tokenizer.get_vocab_size())])
        self._max_cached = max_cached
        self._forget()

    def _forget(self) -> None:
        """Word numbers, and per number where its ids start in one growing array."""
        self._numbers: dict[str, int] = {}
        self._ids, self._starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids start in it (one more entry at the end)."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if self._drops_white_space:
            words = pc.ascii_split_whitespace(texts)
            first = None
        else:
            whole = np.fromiter((bool(_SPACE_RUN.search(t)) for t in texts.to_pylist()), bool, len(texts))
            if whole.any():
                return self._encode_some_whole(texts, whole)
            words = pc.split_pattern(texts, " ")
            first = np.asarray(words.offsets)[:-1]
        bounds = np.asarray(words.offsets) - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        codes, distinct = np.asarray(coded.indices).astype(np.int64), coded.dictionary.to_pylist()
        if first is not None:  # every word but a text's first one carries the space before it
            codes = codes + len(distinct)
            codes[first[first < len(codes)] - words.offsets[0].as_py()] -= len(distinct)
            used = np.zeros(2 * len(distinct), bool)
            used[codes] = True
            codes = (np.cumsum(used) - 1)[codes]
            distinct = [distinct[c] if c < len(distinct) else " " + distinct[c - len(distinct)]
                        for c in np.flatnonzero(used).tolist()]
        return self._ids_of(distinct, codes, bounds)

    def _ids_of(self, distinct: list[str], codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words ``distinct[codes]`` in one array, and where those of each text start."""
        numbers = self._numbers_of(distinct)[codes]
        starts, lengths = self._starts[:-1][numbers], np.diff(self._starts)[numbers]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        flat = self._ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        return flat, ends[bounds]

    def _encode_some_whole(self, texts: pa.Array, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = []
        for text, alone in zip(texts.to_pylist(), whole, strict=True):
            parts.append(np.array(self._encode_all([text])[0], np.uint32) if alone
                         else self.encode(pa.array([text], pa.large_string()))[0])
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)

    _token_bytes: np.ndarray | None = None

    def _encode_rows(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that each start with their only space, and how many each has, told by their bytes."""
        rows = ["".join(words[i:i + 20]) for i in range(0, len(words), 20)]
        ids = np.fromiter(itertools.chain.from_iterable(self._encode_all(rows)), np.uint32)
        ends = np.cumsum(np.asarray(pc.binary_length(pa.array(words, pa.large_string()))))
        return ids, np.diff(np.searchsorted(np.cumsum(self._token_bytes[ids]), ends) + 1, prepend=0)

    def _encode_all(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _numbers_of(self, words: list[str]) -> np.ndarray:
        """The number of each word, after encoding those not seen before."""
        if len(self._numbers) > self._max_cached:
            self._forget()
        numbers = np.fromiter(map(self._numbers.get, words, itertools.repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(numbers < 0)
        new, ids, lengths, in_rows = [words[i] for i in missing.tolist()], [self._ids], [], 0
        if self._token_bytes is not None:
            plain = np.fromiter((w[:1] == " " and len(w) > 1 and w.isprintable() for w in new), bool, len(new))
            missing, in_rows = np.concatenate([missing[plain], missing[~plain]]), int(plain.sum())
            new = [words[i] for i in missing.tolist()]
        for at in range(0, in_rows, 5000):
            found, counts = self._encode_rows(new[at:min(in_rows, at + 5000)])
            ids.append(found)
            lengths += counts.tolist()
        for at in range(in_rows, len(new), 5000):
            found = self._encode_all(new[at:at + 5000])
            lengths += map(len, found)
            ids.append(np.fromiter(itertools.chain.from_iterable(found), np.uint32))
        numbers[missing] = np.arange(len(missing)) + len(self._numbers)
        self._numbers.update(zip(new, numbers[missing].tolist(), strict=True))
        self._ids = np.concatenate(ids)
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(lengths, dtype=np.int64)])
        return numbers


class PieceEncoder(TextEncoder):
    """Encodes batches of texts with a sentencepiece model whose pieces hold spaces only at their start."""

    def __init__(self, path: str, max_cached: int = 1_000_000):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self._max_cached = max_cached
        self._forget()

    def _encode_all(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        # The model puts a space before a text, as it stands before every further word; runs of spaces are one piece.
        whole = np.asarray(pc.match_substring_regex(texts, r"^ |  | $"))
        if whole.any():
            return self._encode_some_whole(texts, whole)
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        return self._ids_of(coded.dictionary.to_pylist(), np.asarray(coded.indices).astype(np.int64),
                            np.asarray(words.offsets) - words.offsets[0].as_py())


@functools.cache
def encoder(path: str, plain_specials: bool = False, max_cached: int = 1_000_000) -> TextEncoder:
    """One encoder per vocabulary file and worker process."""
    return TextEncoder(path, max_cached, plain_specials)


@functools.cache
def piece_encoder(path: str, max_cached: int = 1_000_000) -> PieceEncoder:
    """One encoder per sentencepiece model and worker process."""
    return PieceEncoder(path, max_cached)


def slices_by_size(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``max_bytes`` of ``column`` (at least one row)."""
    for batch in batches:
        sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0)))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end
