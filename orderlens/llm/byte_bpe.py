"""Byte-level BPE encoding and decoding of whole texts of any length.

A text is encoded as the concatenation of its pre-tokens' ids.  To spread one
very long text over many tasks, it is cut into overlapping chunks that are
pre-tokenised in parallel.  Pre-tokenisation runs left to right and remembers
nothing, so once two chunks both have a boundary at the same place in their
overlap they agree from there on.  The chunks are stitched at such places and
the pieces between them are encoded.

Ids travel as a binary column of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.frames import text_slices, with_column, without
from orderlens.session import limit_batches

# The split pattern that belongs to the vocabulary's rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# Texts longer than this many characters are encoded in chunks of that size.
CHUNK_CHARS = 1 << 15
# Characters that a chunk shares with the next one.
OVERLAP_CHARS = 1 << 10

_CHUNK = "text_key binary, chunk int, start bigint, body string, head array<bigint>, tail array<bigint>"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as file:
        return parse_ranks(file.read())


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text",
           chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """``docs`` with ``token_ids`` (binary), without any special tokens.

    A null or empty text has no ids.  Special strings in a text are ordinary
    text.  Repeated rows are kept, and an existing ``token_ids`` is replaced.
    The result does not depend on ``chunk_chars`` or ``overlap_chars``.
    """
    limit_batches(docs.sparkSession)
    docs = without(docs, "token_ids", "text_key")
    is_long = F.coalesce(F.char_length(text) > chunk_chars, F.lit(False))
    short = _encode_whole(docs.where(~is_long), ranks, text)
    long = docs.where(is_long).withColumn("text_key", F.unhex(F.sha2(F.col(text), 256)))
    texts = long.select("text_key", F.col(text).alias("body")).dropDuplicates(["text_key"])
    ids = _encode_chunked(texts, ranks, chunk_chars, overlap_chars)
    return short.unionByName(long.join(ids, "text_key").drop("text_key"))


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that a ``token_ids`` column stands for; null stays null."""

    @F.pandas_udf("binary")
    def to_bytes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = encoding(ranks)
        for batch in batches:
            yield batch.map(lambda x: None if x is None
                            else known.decode_bytes(np.frombuffer(x, "<u4").tolist()))

    return to_bytes(ids)


def _encode_whole(docs: DataFrame, ranks: dict[bytes, int], text: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoding(ranks)
        for batch in batches:
            ids = [np.array(known.encode_ordinary(one), "<u4").tobytes()
                   for _, texts in text_slices(batch, text) for one in texts]
            yield with_column(batch, "token_ids", pa.array(ids, pa.binary()))

    return docs.mapInArrow(run, docs.withColumn("token_ids", F.lit(b"")).schema)


def _encode_chunked(texts: DataFrame, ranks: dict[bytes, int], size: int, overlap: int) -> DataFrame:
    """(text_key, token_ids) of distinct long texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                key, body = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
                starts = range(0, max(1, len(body) - overlap), size)
                yield pa.RecordBatch.from_pydict({
                    "text_key": [key] * len(starts), "chunk": pa.array(range(len(starts)), pa.int32()),
                    "start": list(starts), "body": [body[s:s + size + overlap] for s in starts]})

    def pre_tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(SPLIT_PATTERN)
        for batch in batches:
            heads, tails = [], []
            for start, body in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                # A boundary right after white space is no place to cut: the
                # pattern looks ahead there, so the piece alone would differ.
                bounds = [m.start() for m in split.finditer(body)
                          if m.start() and not body[m.start() - 1].isspace()]
                heads.append([start + b for b in bounds if b < overlap])
                tails.append([start + b for b in bounds if b >= size])
            batch = with_column(batch, "head", pa.array(heads, pa.list_(pa.int64())))
            yield with_column(batch, "tail", pa.array(tails, pa.list_(pa.int64())))

    chunks = (texts.mapInArrow(cut, "text_key binary, chunk int, start bigint, body string")
              .repartition("text_key", "chunk").mapInArrow(pre_tokenise, _CHUNK))
    in_text = Window.partitionBy("text_key").orderBy("chunk")
    chunks = chunks.withColumn("cut", F.when(F.col("chunk") == 0, F.lit(0)).otherwise(
        F.array_min(F.array_intersect(F.lag("tail").over(in_text), "head"))))
    pieces = chunks.select(
        "text_key", "chunk", (F.col("cut") - F.col("start")).alias("since"),
        (F.lead("cut").over(in_text) - F.col("cut")).alias("length"),
        (F.count_if(F.col("cut").isNull()).over(Window.partitionBy("text_key")) == 0).alias("stitched"),
        "body")
    # Where an overlap holds no common boundary (one run of letters fills it),
    # the text is encoded in one go instead.
    whole = texts.join(pieces.where(~F.col("stitched")).select("text_key").distinct(), "text_key", "left_semi")
    pieces = pieces.where("stitched").select(
        "text_key", "chunk",
        F.expr("substring(body, int(since) + 1, int(coalesce(length, char_length(body))))").alias("body"))

    def join_pieces(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"text_key": group["text_key"][:1],
                             "token_ids": [b"".join(group.sort_values("chunk")["token_ids"])]})

    stitched = (_encode_whole(pieces.repartition("text_key", "chunk"), ranks, "body")
                .select("text_key", "chunk", "token_ids")
                .groupBy("text_key").applyInPandas(join_pieces, "text_key binary, token_ids binary"))
    return stitched.unionByName(_encode_whole(whole, ranks, "body").drop("body"))
