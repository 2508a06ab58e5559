"""From raw documents to packed training sequences, in five stages.

Each stage reads what its predecessor wrote: quality rules reject and clean documents, one document of each group of near
copies stays, personal data is redacted, sources are mixed to their target weights, and the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecdc.llm.columns import count_words
from lakecdc.llm.jaccard_join import link_components
from lakecdc.llm.mixing import mix_sources
from lakecdc.llm.packing import pack_documents
from lakecdc.llm.pii import find_personal_data, fit_span_model, redact
from lakecdc.llm.quality import judge_documents
from lakecdc.llm.queries import cyclic_weights, tokenizer_file
from lakecdc.llm.stored import stored
from lakecdc.sources.tables import read_table


def with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with a new text and its length."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, and the failing lines of the others."""
    return with_text(judge_documents(docs).where("quality.kept"), F.col("quality.clean_text"), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, whether or not ids repeat or are missing."""
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    groups = link_components(keyed, id_col="row_key").select(F.col("id").alias("row_key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = groups.join(keyed.select("row_key", "doc_id").distinct(), "row_key").groupBy("component_id").agg(first.alias("row_key"))
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with the names of its kinds."""
    found = find_personal_data(docs, fit_span_model(docs))
    return with_text(found, redact(F.col("text"), F.col("personal")), docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources approach their weights; a repeated document is a repeated row."""
    keyed = docs.withColumn("mix_key", F.xxhash64("doc_id", "text"))
    mix = mix_sources(keyed, cyclic_weights(docs), id_col="mix_key", size=count_words(F.col("text")))
    copies = mix.groupBy(F.col("id").alias("mix_key")).agg(F.max("copies").alias("copies")).where("copies > 0")
    return (keyed.join(copies, "mix_key").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", redact_personal_data),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
