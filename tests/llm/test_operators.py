"""Each corpus operator against a plain Python version, on small rows with nulls, empty and repeated texts and odd columns.

All texts, addresses and numbers below are made up for the tests.
"""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each_group
from lakecdc.llm import pii
from lakecdc.llm.boosting import BoostedTrees, fit
from lakecdc.llm.columns import count_words
from lakecdc.llm.jaccard_join import link_components, signature
from lakecdc.llm.mixing import mix_sources
from lakecdc.llm.order_minhash import fingerprint, likeness, with_next
from lakecdc.llm.packing import pack_documents, pack_pieces, sequences, token_pieces
from lakecdc.llm.quality import judge_documents
from lakecdc.llm.repeated_passages import remove_repeats
from lakecdc.llm.token_files import read_token_files, token_positions, write_token_files
from lakecdc.llm.warc import read_records, read_seek_table, write_bundles
from lakecdc.session import shared_dir
from lakecdc.table import files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
random.seed(3)
VOCABULARY = ["".join(random.choices("abcdefgh", k=random.randint(2, 7))) for _ in range(400)]


def prose(n):
    return " ".join(random.choices(VOCABULARY, k=n)) + "."


BASE = prose(300)
TEXTS = ([None, "", "  \n ", "one", "two words", BASE, BASE, BASE.replace(" ", "  ").upper()]
         + [" ".join(w if random.random() > 0.02 else "edited" for w in BASE.split()) for _ in range(12)]
         + [prose(40) + " " + " ".join(BASE.split()[50:120]) + " " + prose(40) for _ in range(5)] + [prose(5000), prose(20)])


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "x" if i % 3 else None) for i, text in enumerate(TEXTS)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return frame.withColumn("row", F.lit(1)).withColumn("id", F.lit("clash")).withColumn("tokens", F.lit(0))


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def shingles(text):
    words = [w.decode(errors="replace") for w in (text or "").encode().lower().split()]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("frequent_df", [5000, 3])
def test_similar_documents_form_the_components_of_all_links(documents, frequent_df):
    sets = [shingles(t) for t in TEXTS]
    smallest = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a & b and 100 * len(a & b) >= 75 * len(a | b):
                    smallest[i] = min(smallest[i], smallest[j])
    got = link_components(documents, frequent_df=frequent_df).orderBy("id").collect()
    assert [(r.id, r.n_shingles, r.component_id) for r in got] == [(i, len(s), smallest[i]) for i, s in enumerate(sets)]


def test_one_of_each_group_stays_under_repeated_and_missing_ids(spark):
    a, b, c, d = (prose(60) for _ in range(4))
    rows = [(1, a), (1, b), (2, a), (3, c), (3, c), (None, d), (None, d), (None, c)]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (1, b), (3, c), (None, d)], key=str)


def test_documents_with_equal_sets_are_kept_as_one(spark):
    shared = f"{shared_dir(spark)}/lakecdc"
    before = set(files.list_subdirs(spark, shared))
    text, other = prose(200), prose(200)
    rows = [(i, text) for i in range(30)] + [(30, text + " more"), (31, other)]
    got = link_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: r.component_id for r in got} == {i: 0 for i in range(31)} | {31: 31}
    stored = [spark.read.parquet(f"{shared}/{name}") for name in files.list_subdirs(spark, shared)
              if name not in before and files.exists(spark, f"{shared}/{name}/_SUCCESS")]
    assert sum(rows.count() for rows in stored if "bits" in rows.columns and "tokens" in rows.columns) == 2


def test_signatures_differ_in_no_more_bits_than_the_sets_in_tokens():
    tokens = np.random.default_rng(5).integers(0, 2 ** 63, 3000).astype(np.uint64)
    for size, shared in [(0, 0), (5, 5), (40, 31), (300, 260), (2000, 1500)]:
        a, b = tokens[:size], tokens[size - shared:2 * size - shared]
        differing = int.from_bytes(signature(a)) ^ int.from_bytes(signature(b))
        assert differing.bit_count() <= 2 * (size - shared)


def test_repeated_passages_are_cut_from_later_documents(documents):
    words, first = [WORD.findall(t or "") for t in TEXTS], {}
    for i, w in enumerate(words):
        for j in range(len(w) - 49):
            first.setdefault(tuple(w[j:j + 50]), i)
    expected = []
    for i, w in enumerate(words):
        gone = {k for j in range(len(w) - 49) if first[tuple(w[j:j + 50])] < i for k in range(j, j + 50)}
        expected.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    assert [tuple(r) for r in remove_repeats(documents).orderBy("id").collect()] == expected


def test_quality_counts_repeats_and_keeps_clean_text(spark):
    clean = "\n".join(prose(12) for _ in range(10))
    texts = [clean, clean + "\nAll rights reserved.", "menu | " * 60, "again and again we say the same thing here. " * 9, None]
    got = judge_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.quality.kept for r in got] == [True, True, False, False, False]
    assert got[1].quality.clean_text == clean
    assert got[3].quality.n_repeat_words == 81


def test_menus_and_notices_are_no_text(spark):
    clean = "\n".join(["A heading", *[prose(12) + "." for _ in range(10)], "Another heading", "With a second line", prose(12) + "."])
    menu = "\n".join(["Home", "Products", "About us", "Contact"])
    # The entries of the first menu all differ, so only the rule for menus can reject it.
    texts = ["\n".join(f"Department {i}" for i in range(200)), f"{menu}\n{clean.partition(chr(10))[2]}\n{menu}", clean,
             clean + "\nLicensed under CC BY-NC 4.0.\nDistributed under a Creative Commons licence"]
    got = judge_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.quality.kept for r in got] == [False, True, True, True]
    assert [r.quality.clean_text for r in got] == ["", clean.partition("\n")[2], clean, clean]


def test_recipes_and_sentences_with_notice_words_stay(spark):
    text = "\n".join(["Pancakes for two", "2 cups flour", "1 egg", "Salt", "Milk", "Butter", prose(30),
                      "Bake the cookies for ten minutes.", "The film was released under the title Dawn."])
    got = judge_documents(spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")).collect()
    assert [(r.quality.clean_text, r.quality.kept) for r in got] == [(text, True)] * 2


def test_checked_spans_and_redaction(spark):
    text = "é a@b.example 10.0.0.1 999.1.1.1 and 4111 1111 1111 1111 +1 (555) 123-4567."
    frame = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    none = BoostedTrees(0.0, (), float("inf"))
    found = pii.find_personal_data(frame, none).withColumn("clean", pii.redact(F.col("text"), F.col("personal"))).orderBy("doc_id").collect()
    assert [(s.kind, text[s.start:s.end]) for s in found[0].personal] == [
        ("email", "a@b.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 123-4567")]
    assert found[0].clean == "é <email> <ip> 999.1.1.1 and <card> <phone>."
    assert [r.clean for r in found[1:]] == [None, ""]


def test_short_named_credentials_are_found(spark):
    # All credentials are made up for this test.
    values = ['"hunter2x"', "'correct horse'", "opensesame", '"s3"', "pass!word#"]
    texts = [f"Note {i}: log in with {name} = {value} today." for i, (name, value) in enumerate(
        (name, value) for name in ("password", "api_key", "pwd") for value in values)]
    texts += [f"Order {i} went out with abcdefgh{i}2345678 on board." for i in range(30)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pii.find_personal_data(frame, pii.fit_span_model(frame)).orderBy("doc_id").collect()
    assert [[r.text[s.start:s.end] for s in r.personal] for r in found] == [*[[v.strip("\"'")] for v in values] * 3, *[[]] * 30]


def test_words_after_names_of_secrets_are_only_taken_if_they_look_secret(spark):
    # All credentials are made up for this test.
    texts = {"Turkey: population grew": [], "whiskey: smoky": [], "Password: required": [], "sorted(key=len), key: 42": [],
             "my password = hunter2 and": ["hunter2"], "Password: hunter2": ["hunter2"], "auth_token=ab12cd34ef56ab": ["ab12cd34ef56ab"]}
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pii.find_personal_data(frame, BoostedTrees(0.0, (), float("inf"))).orderBy("doc_id").collect()
    assert [[r.text[s.start:s.end] for s in r.personal] for r in found] == list(texts.values())


def test_overlapping_proposals_are_redacted_as_one(spark):
    # The secret is made up for this test.
    secret = "1234567890abcdefXYZ"
    frame = spark.createDataFrame([(1, f"Use {secret} here, {secret}")], "doc_id long, text string")
    everything = BoostedTrees(0.0, (), -1.0)
    found = pii.find_personal_data(frame, everything).select(pii.redact(F.col("text"), F.col("personal")), "personal").first()
    assert found[0] == "Use <other> here, <other>"
    assert [(s.start, s.end) for s in found.personal] == [(4, 23), (30, 49)]


def test_trees_separate_held_out_combinations():
    features = np.array([[a, b, c] for a in (0, 1) for b in (0, 1) for c in (0, 1)])
    label = (features[:, 0] & (1 - features[:, 1])) * 50
    model = fit(features, label, np.full(8, 50))
    assert model.trees and np.isfinite(model.threshold)


def test_mix_reaches_its_targets(spark):
    rows = [(i, "abc"[i % 3] if i % 10 else None, prose(30)) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string")
    weights = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), (None, 9)], "source string, weight int")
    mix = mix_sources(frame, weights, size=count_words(F.col("text"))).toPandas()
    by = mix.assign(taken=mix["size"] * mix["copies"]).groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "first", "source_size": "first"})
    assert (abs(by["taken"] - by["target"]) <= 30).all()
    assert (by["target"] <= 3 * by["source_size"] + 1e-6).all() and mix["copies"].max() <= 3
    assert by["target"].sum() == pytest.approx(mix["size"].sum())


def test_packing_round_trip(documents, tokenizer):
    from tokenizers import Tokenizer
    packed = pack_documents(documents, tokenizer, capacity=256).toPandas()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 256
    ids = {r.sequence_id: r.ids for r in sequences(pack_pieces(token_pieces(documents, tokenizer, capacity=256, with_ids=True),
                                                               capacity=256)).collect()}
    whole = Tokenizer.from_file(tokenizer)
    for i, text in enumerate(TEXTS):
        parts = packed[packed["id"] == i].sort_values("piece")
        joined = [t for p in parts.itertuples() for t in ids[p.sequence_id][p.offset:p.offset + p.length]]
        assert joined == [*whole.encode(text or "", add_special_tokens=False).ids, 0]


def test_token_files_round_trip(documents, spark, tmp_path):
    from tokenizers import Tokenizer
    path, vocabulary = f"{tmp_path}/ids", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(documents, path, vocabulary, end_id=2)
    whole, start = Tokenizer.from_file(vocabulary), 0
    got = token_positions(spark, path).orderBy("doc_id").collect()
    for row, text in zip(got, TEXTS, strict=True):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert read_token_files(spark, path).where("doc_id = 3").count() == 1


def test_archives_round_trip(spark, tmp_path):
    pages = [(i, f"http://a.example/{i}", p) for i, p in enumerate(["<p>é</p>", "x" * 3000, "<p>é</p>", None, "", "y\r\n\r\nz"])]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = write_bundles(frame, f"file://{tmp_path}/archive", frame_bytes=1000)
    got = {r.record_id: r for r in read_records(index).collect()}
    for i, _, page in pages:
        last = max(j for j, _, other in pages if (other or "") == (page or ""))
        assert got[i].record_type == ("response" if i == last else "revisit")
        assert got[i].refers_to == (None if i == last else str(last))
        assert got[i].payload_bytes == len((page or "").encode())
        assert i != last or bytes(got[i].payload) == (page or "").encode()
    assert read_records(index.where("record_id = 5")).count() == 1
    file = index.first().file
    assert sum(size for size, _ in read_seek_table(file)) == index.where(F.col("file") == file).select(
        "frame_offset", "frame_bytes").distinct().agg(F.sum("frame_bytes")).first()[0]


def test_fingerprints_follow_the_text(documents):
    rows = with_next(documents, id_col="doc_id", text_col="text").collect()
    by_id = {r.id: r for r in rows}
    assert all(by_id[i].next_text == (TEXTS[i - 1] or "") for i in by_id)  # the first follows the last
    assert by_id[5].print == by_id[6].print
    near = documents.where("doc_id in (5, 8)").agg(F.min("text").alias("a"), F.max("text").alias("b"))
    assert 0.5 < near.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).first()[0] < 1


@pytest.mark.parametrize("job", [
    lambda d, t: link_components(d), lambda d, t: remove_repeats(d), lambda d, t: judge_documents(d),
    lambda d, t: pack_documents(d, t), lambda d, t: with_next(d, id_col="doc_id", text_col="text"),
    lambda d, t: pii.find_personal_data(d, pii.fit_span_model(d)),
    lambda d, t: mix_sources(d, d.select("source", F.lit(1).alias("weight")), size=count_words(F.col("text")))])
def test_empty_tables_give_empty_results(documents, tokenizer, job):
    assert job(documents.where("false"), tokenizer).count() == 0
