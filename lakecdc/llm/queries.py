"""The registered corpus jobs: each applies one operator to its whole table and returns one row per input row or piece."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecdc.llm.columns import count_words
from lakecdc.llm.filter_audit import audit_orders, filter_failures
from lakecdc.llm.jaccard_join import link_components
from lakecdc.llm.mixing import mix_sources
from lakecdc.llm.order_minhash import as_text, fingerprint, likeness, with_next
from lakecdc.llm.packing import pack_documents
from lakecdc.llm.pii import KINDS, find_personal_data, fit_span_model
from lakecdc.llm.quality import judge_documents
from lakecdc.llm.repeated_bytes import remove_repeated_bytes
from lakecdc.llm.repeated_passages import remove_repeats
from lakecdc.llm.token_alignment import align_documents
from lakecdc.llm.token_files import token_positions, write_token_files
from lakecdc.llm.warc import read_records, write_bundles
from lakecdc.session import run_dir
from lakecdc.sources.tables import read_table


def cyclic_weights(documents: DataFrame, source_col: str = "source") -> DataFrame:
    """Weights 1, 2, 3, 1, 2, ... for the sources in code point order, null last: (source, weight)."""
    ranked = documents.select(F.col(source_col).alias("source")).distinct().withColumn(
        "rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    return ranked.select("source", ((F.col("rank") - 1) % 3 + 1).alias("weight"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents so that sources approach shares of 1 : 2 : 3, none repeated more than three times."""
    documents = read_table(spark, sf_dir, "documents")
    mix = mix_sources(documents, cyclic_weights(documents), size=count_words(F.col("text")), max_epochs=3.0)
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    judged = judge_documents(read_table(spark, sf_dir, "documents"))
    return judged.select("doc_id", *[f"quality.{name}" for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")],
        F.length("quality.clean_text").alias("clean_chars"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages as WARC bundles, equal payloads once, and list the records read back from them."""
    index = write_bundles(read_table(spark, sf_dir, "pages"), run_dir(spark, "archive"), min_revisit_bytes=0)
    return read_records(index, with_payload=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2,048 tokens."""
    packed = pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"), capacity=2048)
    return packed.withColumnRenamed("id", "doc_id")


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and list each document's place, read from the files."""
    path = run_dir(spark, "token-files")
    write_token_files(read_table(spark, sf_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_positions(spark, path)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data spans of every document, with a digest of those that pass format checks."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_personal_data(documents, fit_span_model(documents))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:4]),
                        F.sha2(listed(F.filter("personal", lambda s: s["kind"] != "other")), 256).alias("base_sha256"),
                        listed(F.col("personal")).alias("spans"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, whose second half comes from the next document."""
    rows = with_next(read_table(spark, sf_dir, "documents"), id_col="doc_id", text_col="text")
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("*", n.cast("long").alias("n_chars"), edited.alias("edited"))
    rows = rows.select("id", "n_chars", "print", "next_print", F.sha2("edited", 256).alias("edited_sha256"),
                       fingerprint(F.col("edited")).alias("edited_print"))
    return rows.select(F.col("id").alias("doc_id"), "n_chars", "edited_sha256", as_text(F.col("print")).alias("fingerprint"),
                       as_text(F.col("edited_print")).alias("edited_fingerprint"),
                       likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                       likeness(F.col("print"), F.col("next_print")).alias("near_next"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cut every run of 50 or more words that an earlier document already has."""
    cleaned = remove_repeats(read_table(spark, sf_dir, "documents"), size=50)
    return cleaned.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents that share at least three quarters of their five-word shingles."""
    return link_components(read_table(spark, sf_dir, "documents"), words=5, threshold=75).withColumnRenamed("id", "doc_id")


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five text filters remove from each source in every order of application."""
    failures = filter_failures(read_table(spark, sf_dir, "documents"))
    return audit_orders(failures, read_table(spark, sf_dir, "labels")).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return align_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cut every string of 50 or more bytes that an earlier document already has."""
    cleaned = remove_repeated_bytes(read_table(spark, sf_dir, "documents"), size=50)
    return cleaned.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
