"""Sort all suffixes of a text by induced sorting, with queues that move to disk when they grow.

Only the suffixes at local minima are compared with each other. The others follow in two passes: a suffix is queued under its
first character when the one behind it is taken from its queue, so every queue is filled in its final order. The queues hold
the positions; in memory there are one character and one flag per position, and blocks of positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from tempfile import SpooledTemporaryFile

import numpy as np

from lakecdc.llm.word_hashes import BASE, INVERSE

BLOCK = 1 << 16


class DiskQueue:
    """Positions in order of arrival; beyond ``in_memory`` bytes they lie in a temporary file of the running task."""

    def __init__(self, in_memory: int = 1 << 18):
        self.file, self.length, self.taken = SpooledTemporaryFile(max_size=in_memory), 0, 0

    def put(self, positions: np.ndarray) -> None:
        self.file.seek(0, 2)
        self.file.write(positions.astype(np.int64).tobytes())
        self.length += len(positions)

    def read(self, start: int, end: int) -> np.ndarray:
        self.file.seek(8 * start)
        return np.frombuffer(self.file.read(8 * (end - start)), np.int64)

    def take(self) -> Iterator[np.ndarray]:
        """Blocks from the front until the queue is empty; more may arrive meanwhile."""
        while self.taken < self.length:
            block = self.read(self.taken, min(self.length, self.taken + BLOCK))
            self.taken += len(block)
            yield block

    def blocks(self) -> Iterator[np.ndarray]:
        for start in range(0, self.length, BLOCK):
            yield self.read(start, min(self.length, start + BLOCK))

    def backwards(self) -> Iterator[np.ndarray]:
        for end in range(self.length, 0, -BLOCK):
            yield self.read(max(0, end - BLOCK), end)[::-1]


def rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one behind it; the last one, which must be the only smallest, is."""
    step = np.diff(text.astype(np.int32))
    change = np.where(step != 0, np.arange(len(step), dtype=np.int32), np.int32(len(step)))
    following = np.minimum.accumulate(change[::-1])[::-1]  # the next position whose character differs from its successor's
    return np.append(np.append(step, 1)[following] > 0, True)


def induce(text: np.ndarray, up: np.ndarray, minima: np.ndarray) -> Iterator[np.ndarray]:
    """All suffixes in order, in blocks, from the sorted suffixes at local minima."""
    used = np.flatnonzero(np.bincount(text)).tolist()
    falling_queues, rising_queues = ({c: DiskQueue() for c in used} for _ in range(2))

    def spread(taken: np.ndarray, queues: dict[int, DiskQueue], kind: bool) -> None:
        before = taken[taken > 0] - 1
        before = before[up[before] == kind]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        edges = np.flatnonzero(np.r_[True, first[1:] != first[:-1], True]) if len(first) else [0]
        for a, b in zip(edges, edges[1:]):
            queues[int(first[a])].put(before[a:b])

    starts = text[minima]
    order = np.argsort(starts, kind="stable")
    seeds = dict(zip(*(lambda c, at: (c.tolist(), np.split(minima[order], at[1:])))(*np.unique(starts[order], return_index=True)), strict=True))
    for c in used:
        for block in falling_queues[c].take():
            spread(block, falling_queues, False)
        if c in seeds:
            spread(seeds[c], falling_queues, False)
    rising_queues[int(text[-1])].put(np.array([len(text) - 1]))
    for c in reversed(used):
        for block in rising_queues[c].take():
            spread(block, rising_queues, True)
        for block in falling_queues[c].backwards():
            spread(block, rising_queues, True)
    for c in used:
        yield from falling_queues[c].blocks()
        yield from rising_queues[c].backwards()


def _prints(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each stretch of the text; the stretches follow each other."""
    part = text[starts[0]:ends[-1]].astype(np.uint64) + np.uint64(1)
    powers = lambda base: np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(part), base, np.uint64)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(part * powers(BASE)[:-1])])
    return (sums[ends - starts[0]] - sums[starts - starts[0]]) * powers(INVERSE)[starts - starts[0]]


def sorted_suffixes(text: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """Positions of all suffixes of ``text``, ordered by their first ``depth`` characters at least, in blocks.

    The last character must be smaller than all others. Stretches between local minima are sorted by a first round of
    induction and named by rank; the names of ever longer stretches then order the minima.
    """
    up = rising(text)
    minima = np.flatnonzero(up[1:] & ~up[:-1]) + 1
    if len(minima) < 2:
        yield from induce(text, up, np.array([len(text) - 1]))
        return
    is_minimum = np.zeros(len(text), bool)
    is_minimum[minima] = True
    by_stretch = np.concatenate([block[is_minimum[block]] for block in induce(text, up, minima)])
    number = np.cumsum(is_minimum, dtype=np.int32) - 1
    ends = np.append(minima[1:] + 1, len(text))  # a stretch ends with the first character of the next one
    prints = np.concatenate([_prints(text, minima[i:i + BLOCK], ends[i:i + BLOCK]) for i in range(0, len(minima), BLOCK)])
    at = number[by_stretch]
    differs = (prints[at][1:] != prints[at][:-1]) | ((ends - minima)[at][1:] != (ends - minima)[at][:-1])
    names = np.empty(len(minima), np.int64)
    names[at] = np.concatenate([[0], np.cumsum(differs)]) + 1
    reach = 1
    while names.max() < len(names) and reach * 2 <= 2 * depth:  # a stretch has two characters at least
        behind = np.concatenate([names[reach:], np.zeros(min(reach, len(names)), np.int64)])[:len(names)]
        names = np.unique(names * (len(names) + 1) + behind, return_inverse=True)[1] + 1
        reach *= 2
    yield from induce(text, up, minima[np.argsort(names, kind="stable")])
