"""Induced suffix sorting and the removal of repeated byte strings against plain versions. All texts are made up."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakecdc.llm import induced_sorting
from lakecdc.llm.induced_sorting import DiskQueue, sorted_suffixes
from lakecdc.llm.repeated_bytes import remove_repeated_bytes
from lakecdc.llm.stored import stored

random.seed(11)
WORDS = ["".join(random.choices("abcdefghé", k=random.randint(2, 7))) for _ in range(200)]


def prose(n):
    return " ".join(random.choices(WORDS, k=n))


BASE = prose(120)
TEXTS = ([None, "", "short", BASE, BASE, BASE[:49], BASE[10:60], BASE[10:59], "x" * 300, "x" * 500, "ab" * 200, " " * 60 + "y" + " " * 80]
         + [" ".join(w if random.random() > 0.05 else "edited" for w in BASE.split()) for _ in range(8)]
         + [prose(20) + BASE[a:a + random.randint(40, 70)] + prose(20) for a in range(0, 400, 23)] + [prose(3000) + BASE + prose(3000)])


@pytest.mark.parametrize("block", [1 << 16, 3])
def test_suffixes_come_in_order(monkeypatch, block):
    monkeypatch.setattr(induced_sorting, "BLOCK", block)
    for _ in range(150):
        text = [random.randint(1, random.choice([1, 2, 4])) for _ in range(random.randint(0, 50))] + [0]
        got = np.concatenate(list(sorted_suffixes(np.array(text, np.uint16), 100))).tolist()
        assert got == sorted(range(len(text)), key=lambda i: text[i:])


def test_queues_move_to_disk():
    queue = DiskQueue(in_memory=100)
    for i in range(50):
        queue.put(np.arange(i * 10, i * 10 + 10))
    assert np.concatenate(list(queue.take())).tolist() == list(range(500))
    assert np.concatenate(list(queue.backwards())).tolist() == list(range(500))[::-1]


def plain_removal(rows, size):
    key = lambda i: float("inf") if i is None else i
    texts = [(key(i), (t or "").encode()) for i, t in rows]
    first = {}
    for i, t in texts:
        for p in range(len(t) - size + 1):
            first[t[p:p + size]] = min(first.get(t[p:p + size], i), i)
    out = []
    for i, t in texts:
        gone = [False] * len(t)
        for p in range(len(t) - size + 1):
            if i != float("inf") and first[t[p:p + size]] < i:
                gone[p:p + size] = [True] * size
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((i, len(t), sum(gone), sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone)), kept))
    return out


@pytest.mark.parametrize("size,shard_bytes", [(50, 16 << 20), (50, 500), (12, 2000)])
def test_bytes_of_earlier_documents_are_removed(spark, size, shard_bytes):
    rows = list(enumerate(TEXTS)) + [(4, BASE + "!"), (4, BASE), (None, BASE)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumns({
        "id": F.lit("clash"), "start": F.lit(1), "anchor": F.lit(None)}).repartition(4)
    got = remove_repeated_bytes(documents, size=size, shard_bytes=shard_bytes).collect()
    assert sorted((float("inf") if r.id is None else r.id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(plain_removal(rows, size))


def test_no_documents_give_no_rows(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_stored_results_leave_no_shuffle_files(spark):
    files = lambda: {f for f in str(spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")).split("\n")
                     if "shuffle_" in f}
    before = files()
    numbers = stored(spark.range(1000).repartition(3, "id"), "numbers")
    for _ in range(50):  # they are removed in the background
        left = files() - before
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert numbers.count() == 1000
