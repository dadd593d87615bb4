"""Token counts of documents through a cache keyed by content and tokenizer.

A token count depends only on the text and the tokenizer, so it is computed
once per distinct content and kept in a Parquet table:

    run (partition) | tokenizer (partition) | content | n_tokens

Each run appends to a folder of its own, so that runs at the same time cannot
disturb each other.

``tokenizer`` is the digest of the model file and the library version, so a
new model or release never reads old counts; ``content`` is the SHA-256 of the
normalised text.  The only normalisation that keeps every count right for a
tokenizer which sees white space and case is to read a null text as empty.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.frames import text_slices, without
from orderlens.session import materialized

CACHE_SCHEMA = "content binary, n_tokens bigint"


def count_tokens(docs: DataFrame, model_file: str, cache: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the length of each text in tokens of a
    SentencePiece model, without begin or end tokens.

    Counts already in the table ``cache`` are joined by digest; each distinct text
    that is missing is encoded once and appended.  Texts move between executors only
    if they are missing and too many for their digests to be broadcast.  Texts are whole, and a null or
    empty one has 0 tokens.  Repeated rows are kept.  An existing ``n_tokens``
    column is replaced.  ``cache`` is created if it does not exist; two jobs
    may append the same content, which is harmless.
    """
    spark = docs.sparkSession
    with open(model_file, "rb") as file:
        model = file.read()
    version = hashlib.sha256(model + sentencepiece.__version__.encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            counts: list[int] = []
            for _, texts in text_slices(batch, "text"):
                counts += map(len, processor.encode(texts, num_threads=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64())], names=["content", "n_tokens"])

    run = f"{cache}/run={uuid.uuid4().hex}"
    spark.createDataFrame([], CACHE_SCHEMA).write.parquet(f"{run}/tokenizer={version}")
    keyed = docs.select(_content(text).alias("content"), F.col(text).alias("text"))
    missing = materialized(keyed.select("content").distinct()
                           .join(_stored(spark, cache, version), "content", "left_anti"), "uncounted")
    if not missing.isEmpty():
        # Copies collapse map-side before the exchange, so a text that a third of
        # all rows share does not pile up in one task.
        (keyed.dropDuplicates(["content"]).join(missing, "content", "left_semi")
         .mapInArrow(encode, "content binary, n_tokens bigint")
         .write.mode("append").parquet(f"{run}/tokenizer={version}"))

    counts = _stored(spark, cache, version).withColumnRenamed("content", "_content")
    return (without(docs, "n_tokens", "_content").withColumn("_content", _content(text))
            .join(counts, "_content", "left").drop("_content"))


def _content(text: str):
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def _stored(spark, cache: str, version: str) -> DataFrame:
    return (spark.read.schema(f"{CACHE_SCHEMA}, run string, tokenizer string").parquet(cache)
            .where(F.col("tokenizer") == version)
            .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))
