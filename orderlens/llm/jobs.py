"""Corpus jobs over a data folder: each takes (spark, data_dir) and returns its
result for every row of its table.

Digest columns stand for texts and token ids, so that results are easy to
compare; the operators themselves return the texts, ids and spans.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (byte_bpe, html_text, jaccard_join, line_quality, nearest, packing, personal_data, sharding,
                           token_alignment, token_counts, toxicity)
from orderlens.session import materialized, shared_dir
from orderlens.sources.catalog import read_table

SHARDS = 8
CONTEXT_TOKENS = 4096


def tokenizer_file(name: str) -> str:
    """A file of the folder of tokenizer vocabularies, TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents dealt into shards of near-equal bytes, with their slot there."""
    docs = sharding.shard_by_bytes(read_table(spark, data_dir, "documents"), SHARDS)
    return docs.select(
        "doc_id", sharding.text_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding."""
    return nearest.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, and which exceed the context length.

    Counts are kept for later runs, whatever folder their documents come from.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"), f"{shared_dir(spark)}/orderlens-token-counts")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near-duplicates that every document belongs to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return jaccard_join.similar_documents(docs).select("doc_id", "n_shingles", "component_id")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    proposed = materialized(personal_data.propose(docs).drop("text"), "proposed")
    found = personal_data.decide(proposed, personal_data.train(proposed))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base_spans"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document tokenised and packed into sequences of the context length."""
    return packed(read_table(spark, data_dir, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """Pieces of training sequences that hold the documents."""
    tokenise = packing.tokeniser(tokenizer_file("word_bpe_49k.json"), end_id=2)
    # Only tokens are limited: a sequence may hold as many short documents as fit.
    return packing.pack(docs, "doc_id", tokenise, max_tokens=CONTEXT_TOKENS, max_segments=CONTEXT_TOKENS).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    docs = byte_bpe.encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return docs.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("token_ids"), ranks), 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    field = line_quality.fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return line_quality.score(docs, field).select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' ids are linked in every document, and how common the links are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    # The rank file holds the vocabulary of byte_bpe_50k.json.
    return token_alignment.align(docs, "doc_id", tokenizer_file("byte_bpe_50k.tiktoken"),
                                 tokenizer_file("piece_bpe_32k.model"))
