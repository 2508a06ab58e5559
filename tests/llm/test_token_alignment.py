"""Token alignment against a plain version that walks over byte offsets. All texts are made up for the tests."""

import hashlib
import os

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakecdc.llm.token_alignment import align_documents, byte_vocabulary, piece_vocabulary

TEXTS = [None, "", " ", "one", "Two words, 3 numbers: 1234567.", "  led  by   runs of spaces  ", "line\nbreaks\r\n\n  and\ttabs ", "<|endoftext|> and <s> are text",
         "déjà vu 日本語 🚌 ok", "holds ▁ itself", "nul\u0000 and   spaces", "internationalisation of antidisestablishmentarianism", "one", "one",
         "Two words, 3 numbers: 1234567.", "word " * 3000, "a" * 2000]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(3, "one"), (None, "one")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({"key": F.lit(1), "copies": F.lit("clash"), "n_a": F.lit(None)})


def spans(ids, vocabulary):
    at, out = 0, []
    for i in ids:
        out.append((i, at, at + int(vocabulary.lengths[i])))
        at = out[-1][2]
    return out


def plain_alignment(texts, files):
    byte, piece = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    byte.encode_special_tokens = True
    a_words, b_words = byte_vocabulary(files[0]), piece_vocabulary(files[1])
    found = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a, b = byte.encode(whole.decode(), add_special_tokens=False).ids, piece.encode(text or "")
        if not text or bytes(a_words.joined(a)) != whole or bytes(b_words.joined(b)) != whole:
            found.append(None)
            continue
        a, b = spans(a, a_words), spans(b, b_words)
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups, start = [], 0
        for end in ends:
            part = lambda side: ",".join(str(i) for i, s, e in side if start <= s and e <= end)
            groups.append(f"{part(a)}|{part(b)}")
            start = end
        near = [(i, j) for i, s, e in a for j, t, u in (b if len(b) < 500 else [x for x in b if x[1] < e and s < x[2]]) if t < e and s < u]
        found.append((len(a), len(b), groups, near))
    return found


@pytest.mark.parametrize("common", [1_000_000, 4, 0])
def test_alignment_measures_of_every_document(documents, files, common):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    plain = plain_alignment([t for _, t in rows], files)
    held = {}
    for found in plain:
        for pair in set(found[3]) if found else ():
            held[pair] = held.get(pair, 0) + 1
    best = {}
    for (a, _), n in held.items():
        best[a] = max(best.get(a, 0), n)
    want = []
    for (doc_id, _), found in zip(rows, plain, strict=True):
        if found is None:
            want.append((doc_id, 0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, near = found
        want.append((doc_id, n_a, n_b, len(groups), len(near), sum(held[p] == best[p[0]] for p in near), sum(held[p] for p in near),
                     hashlib.sha256(";".join(groups).encode()).hexdigest()))
    got = align_documents(documents, *files, common=common).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert sum(w[1] == 0 for w in want) == 3  # null, empty, and the text that holds the mark for spaces


def test_no_documents_give_no_rows(documents, files):
    assert align_documents(documents.limit(0), *files).count() == 0
