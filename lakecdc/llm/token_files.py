"""Token ids of documents as ORC files that can be read stripe by stripe and looked up by document id.

Rows are ordered by document id over all files. ORC run-length encodes the ids, and its row indexes and Bloom filters on
the document id let a reader skip files, stripes and row groups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecdc.llm.stored import stored
from lakecdc.llm.tokens import encoder, slices_by_size


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, *, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", files: int | None = None, stripe_bytes: int = 16 << 20) -> None:
    """Encode every whole text, append ``end_id`` and write (doc_id, tokens) in ascending id order, null ids first.

    A null or empty text has only the end id. Rows repeated under one id are all written, ordered by their text's hash.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_size(batches, "text"):
            ids, bounds = encoder(tokenizer_path).encode(batch["text"])
            ids = np.insert(ids, bounds[1:], np.uint32(end_id)).astype(np.int32)
            ends = (bounds + np.arange(len(bounds))).astype(np.int32)
            yield pa.record_batch([batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))],
                                  ["doc_id", "tokens"])

    files = files or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    (source.repartitionByRange(files, F.asc_nulls_first("doc_id"))
     .sortWithinPartitions(F.asc_nulls_first("doc_id"), F.xxhash64("text"))
     .mapInArrow(encode, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, tokens array<int>")
     .write.option("compression", "zstd").option("orc.stripe.size", stripe_bytes)
     .option("orc.row.index.stride", 1000).option("orc.create.index", "true")
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, tokens); filters on doc_id reach the files' statistics and Bloom filters."""
    return spark.read.orc(path)


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the stream of all ids: (doc_id, start, n_tokens, ids_crc32), read from the files.

    Files are in id order, so a document starts after the ids of all earlier files and of earlier rows in its own.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch["tokens"]
            ends, ids = np.asarray(tokens.offsets), np.asarray(tokens.values).astype("<u4")
            yield pa.record_batch(
                [batch["doc_id"], batch["file"], pa.array(np.diff(ends).astype(np.int64)),
                 pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())],
                ["doc_id", "file", "n_tokens", "ids_crc32"])

    stored_rows = read_token_files(spark, path).select("doc_id", "tokens", F.col("_metadata.file_name").alias("file"))
    id_type = stored_rows.schema["doc_id"].dataType.simpleString()
    rows = stored(stored_rows.mapInArrow(measure, f"doc_id {id_type}, file string, n_tokens bigint, ids_crc32 bigint"), "token-counts")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start"))
    within = (Window.partitionBy("file").orderBy(F.asc_nulls_first("doc_id"), "ids_crc32")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("before", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
            .join(files, "file")
            .select("doc_id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))
