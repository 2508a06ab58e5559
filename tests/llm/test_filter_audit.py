"""Text tries and the filter audit against plain Python versions. All texts are made up for the tests."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from lakecdc.llm.filter_audit import audit_orders, filter_failures
from lakecdc.llm.text_tries import NO_ID, Node, by_prefix, flag_repeated_texts, insert

random.seed(5)
WORDS = ["".join(random.choices("abcdefgh", k=5)) for _ in range(300)]
LONG = " ".join(random.choices(WORDS, k=60))
TEXTS = [None, "", " \n", "one", "ONE", LONG, LONG, LONG + " end", LONG[:-1], LONG.upper(), LONG + " #", "w " * 60, "w " * 60, "é" * 30,
         "\u001fa b " * 50, " ".join(WORDS) * 40, "one", LONG, "", "$ " * 70]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "xy"[i % 2] if i % 5 else None) for i, t in enumerate(TEXTS)] + [(5, LONG, ""), (None, LONG, "y"), (None, "new", "y"), (None, "new", "z")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return frame.withColumns({"part": F.lit(1), "failed": F.lit("clash"), "prefix": F.lit(0), "repeated": F.lit(None)}).repartition(5)


def test_a_trie_holds_the_smallest_id_of_each_text():
    texts = [random.choice([b"", b"ab", b"abc", b"abd", b"b"]) + bytes(random.choices(b"ab", k=random.randint(0, 4))) for _ in range(300)]
    root = Node(b"")
    ends = [insert(root, text, i) for i, text in enumerate(texts)]
    assert [end.least for end in ends] == [texts.index(text) for text in texts]


@pytest.mark.parametrize("range_bytes", [16 << 20, 50])
def test_texts_of_earlier_documents_are_found(spark, documents, range_bytes):
    rows = documents.select("doc_id", F.encode("text", "UTF-8").alias("text"), "source")
    key = lambda i: NO_ID if i is None else i
    held = [(r.doc_id, bytes(r.text or b"")) for r in rows.collect()]
    want = sorted((key(i), any(key(j) < key(i) and u == t for j, u in held)) for i, t in held)
    got = flag_repeated_texts(rows, range_bytes=range_bytes).collect()
    assert sorted((key(r.doc_id), r.repeated) for r in got) == want


def test_prefixes_grow_where_many_texts_begin_alike(spark):
    texts = [f"the same beginning of all {i:03d}" for i in range(200)] + ["the copy"] * 50
    frame = spark.createDataFrame([(bytearray(t.encode()),) for t in texts], "text binary")
    ranges = by_prefix(frame, 500).groupBy("prefix").agg(F.sum(F.length("text")).alias("size"), F.countDistinct("text").alias("texts")).collect()
    assert all(r.size <= 500 or r.texts == 1 for r in ranges) and len(ranges) > 5


def plain_failures(rows):
    key = lambda i: NO_ID if i is None else i
    out = []
    for doc_id, text, part in rows:
        text = text or ""
        words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", text) if w]
        failed = {"A"} if len(words) < 50 else set()
        failed |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
        failed |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text) else set()
        failed |= {"D"} if any(c in "#$%&*|" for c in text) else set()
        failed |= {"E"} if any((u or "") == text and key(j) < key(doc_id) for j, u, _ in rows) else set()
        out.append((doc_id, part or "", failed))
    return out


def test_every_order_of_filters_is_audited(spark, documents):
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, len(TEXTS), 2)] + [(7, None, 1), (999, 1, 1)]
    judged = {i: (q == 1, t == 1) for i, q, t in labels}
    docs = plain_failures([(r.doc_id, r.text, r.source) for r in documents.collect()])
    want, removed_by = {}, {}
    for order in map("".join, itertools.permutations("ABCDE")):
        for part in {p for _, p, _ in docs}:
            left = [d for d in docs if d[1] == part]
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[2]]
                left = [d for d in left if letter not in d[2]]
                inside = [d for d in docs if d[1] == part and letter in d[2]]
                removed_by[part, letter] = removed_by.get((part, letter), 0) + len(gone)
                want[part, order, step] = (len(left), len(gone), len(inside) - len(gone), sum(d[2] == {letter} for d in inside),
                                           sum(judged.get(d[0], (0, 0))[0] for d in gone), sum(judged.get(d[0], (0, 0))[1] for d in gone))
    got = audit_orders(filter_failures(documents), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) for r in got} == want
    assert len(got) == len(want) and all(r.shapley == removed_by[r.part, r.filter_order[r.step - 1]] for r in got)


def test_no_documents_give_no_audit(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_orders(filter_failures(documents.limit(0)), labels).count() == 0
