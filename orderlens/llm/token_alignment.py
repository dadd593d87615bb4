"""Alignment of two tokenizers over a corpus, with a count for every pair of token ids.

A text's bytes are cut by both tokenizers; where tokens of both end at one byte, a
group ends.  The tokens of a group are linked, each of one side with each of the
other.  How many documents hold a pair of linked ids is counted by an inverted index:

* Each task numbers its documents in blocks and files, for each pair, a bitmap of
  the documents that hold it, and bitmaps (planes) of the binary digits of its
  further links there.  Bitmaps are compressed: a sorted list of 16-bit numbers,
  or bits, whichever is shorter.
* Bitmaps of one pair are merged; blocks hold different documents, so the number of
  bits set in their union is the sum over the blocks.
* Each bitmap takes its pair's score back to its block, which adds it to the
  documents that the bitmap names.

No pair is ever stored once for each document, and a pair that every document holds
has one short row for each block.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from orderlens.llm.byte_bpe import encoding, parse_ranks
from orderlens.llm.frames import text_slices
from orderlens.session import materialized

# A block is closed at this many documents or postings.
BLOCK_DOCUMENTS = 1 << 16
BLOCK_POSTINGS = 1 << 21
# Groups with more links than this are counted by distinct ids first.
FEW_LINKS = 256

_FILED = ("block bigint, place int, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
          "groups_sha256 string, pair bigint, weight bigint, documents bigint, packed boolean, bitmap binary")


class Tokens(NamedTuple):
    """A tokenizer: the ids of texts, and the bytes that each id stands for."""

    encode: Callable[[list[str]], list[list[int]]]
    pieces: list[bytes]


@functools.lru_cache(maxsize=2)
def byte_level(ranks: bytes) -> Tokens:
    """Byte-level BPE from the content of a ``.tiktoken`` file; texts get a space ahead."""
    known = parse_ranks(ranks)
    encoder = encoding(known)
    pieces = [b""] * (max(known.values()) + 1)
    for piece, rank in known.items():
        pieces[rank] = piece
    return Tokens(lambda texts: [encoder.encode_ordinary(" " + text) for text in texts], pieces)


@functools.lru_cache(maxsize=2)
def sentence_pieces(model: bytes) -> Tokens:
    """A SentencePiece model, which puts a space ahead of texts by itself."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [bytes([int(piece[3:5], 16)]) if processor.is_byte(index) else piece.replace("\u2581", " ").encode()
              for index, piece in enumerate(map(processor.id_to_piece, range(processor.get_piece_size())))]
    return Tokens(lambda texts: processor.encode(texts, num_threads=1), pieces)


class Aligned(NamedTuple):
    """Aligned texts, as arrays: counts for each text, and every pair of linked ids
    with the text that holds it and how often."""

    counts: list[np.ndarray]
    groups: list[str]
    text: np.ndarray
    pair: np.ndarray
    links: np.ndarray


class Aligner:
    """Aligns two tokenizers, of which the second has ids below ``size``."""

    def __init__(self, first: Tokens, second: Tokens) -> None:
        self.sides = first, second
        self.size = len(second.pieces)
        self.lengths = [np.array(list(map(len, side.pieces)), "i8") for side in self.sides]
        # Ids as text: the last one of a group's side is followed by another mark.
        self.names = np.array([f"{i}{mark}" for side, marks in zip(self.sides, (",|", ",;"))
                               for mark in marks for i in range(len(side.pieces))], object)
        self.at = np.cumsum([0] + [len(side.pieces) for side in self.sides for _ in range(2)])

    def align(self, texts: list[str]) -> Aligned:
        """Texts that are empty or that a tokenizer doesn't give back have no tokens."""
        encoded = [side.encode(texts) for side in self.sides]
        for text, ids in enumerate(zip(*encoded)):
            whole = b" " + texts[text].encode()
            if not texts[text] or any(b"".join(map(side.pieces.__getitem__, own)) != whole
                                      for side, own in zip(self.sides, ids)):
                encoded[0][text] = encoded[1][text] = []
        tokens = [np.array([len(ids) for ids in side], "i8") for side in encoded]
        ids = [np.fromiter((i for own in side for i in own), "i8", count.sum()) for side, count in zip(encoded, tokens)]
        ends = [np.cumsum(length[own]) for length, own in zip(self.lengths, ids)]
        # Both sides hold the same bytes, so the end of a text is an end of a group.
        shared = ends[0][np.isin(ends[0], ends[1], assume_unique=True)]
        group = [np.searchsorted(shared, end) for end in ends]
        sizes = [np.bincount(own, minlength=len(shared)) for own in group]
        first = np.append(0, np.cumsum(tokens[0]))
        text_of_group = np.searchsorted(first, np.searchsorted(group[0], np.arange(len(shared))), "right") - 1
        n_groups = np.bincount(text_of_group, minlength=len(texts))
        n_links = np.bincount(text_of_group, sizes[0] * sizes[1], len(texts)).astype("i8")
        return Aligned([*tokens, n_groups, n_links], self._name(ids, group, sizes, tokens),
                       *self._pairs(ids, group, sizes, text_of_group))

    def _name(self, ids: list[np.ndarray], group: list[np.ndarray], sizes: list[np.ndarray],
              tokens: list[np.ndarray]) -> list[str]:
        """The groups of each text: ``a1,a2|b1;a3|b2,b3``."""
        upto = [np.append(0, np.cumsum(own)) for own in sizes]
        names = np.empty(len(ids[0]) + len(ids[1]), object)
        for side in (0, 1):
            index = np.arange(len(ids[side]))
            last = index + 1 == upto[side][group[side] + 1]
            # A group's first side comes after the second side of all groups before.
            place = index + upto[1 - side][group[side] + side]
            names[place] = self.names[ids[side] + self.at[2 * side + last]]
        ends = np.append(0, np.cumsum(tokens[0] + tokens[1]))
        return ["".join(names[start:end])[:-1] for start, end in zip(ends, ends[1:])]

    def _pairs(self, ids: list[np.ndarray], group: list[np.ndarray], sizes: list[np.ndarray],
               text_of_group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, pair, links) of every text's distinct pairs of linked ids."""
        often = [np.ones(len(own), "i8") for own in ids]
        if (sizes[0] * sizes[1]).max(initial=0) > FEW_LINKS:
            for side in (0, 1):
                width = len(self.lengths[side])
                distinct, often[side] = np.unique(group[side] * width + ids[side], return_counts=True)
                group[side], ids[side] = distinct // width, distinct % width
            sizes = [np.bincount(own, minlength=len(text_of_group)) for own in group]
        partners = sizes[1][group[0]]
        left = np.repeat(np.arange(len(ids[0])), partners)
        begin = (np.cumsum(sizes[1]) - sizes[1])[group[0]]
        right = np.arange(len(left)) + np.repeat(begin - np.cumsum(partners) + partners, partners)
        pair = ids[0][left] * self.size + ids[1][right]
        return _sum_equal(text_of_group[group[0][left]], pair, often[0][left] * often[1][right])


def _sum_equal(text: np.ndarray, pair: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((pair, text))
    text, pair, links = text[order], pair[order], links[order]
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (pair[1:] != pair[:-1]))[:len(text)])
    return text[new], pair[new], np.add.reduceat(links, new) if len(new) else links


def bitmaps(document: np.ndarray, pair: np.ndarray, links: np.ndarray) -> Iterator[list[pa.Array]]:
    """(pair, weight, documents, packed, bitmap) of a block's postings.

    The bitmap with a count of documents names all documents of the pair.  The others
    are the planes of the links beyond the first one, and have no count.
    """
    order = np.lexsort((document, pair))
    document, pair, links = document[order].astype("<u2"), pair[order], links[order]
    planes = [(1, True, slice(None))] + [(1 << bit, False, (links - 1) >> bit & 1 == 1)
                                         for bit in range(int(links.max(initial=1) - 1).bit_length())]
    for weight, holds_all, chosen in planes:
        documents, pairs = document[chosen], pair[chosen]
        starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)])
        sizes = np.diff(np.append(starts, len(pairs)))
        packed = sizes * 16 > int(document.max(initial=0)) + 1
        in_list = np.repeat(~packed, sizes)
        lists = pa.Array.from_buffers(pa.binary(), int((~packed).sum()), [
            None, pa.py_buffer(np.append(0, np.cumsum(2 * sizes[~packed])).astype("<i4").tobytes()),
            pa.py_buffer(documents[in_list].tobytes())])
        bits = []
        for start, size in zip(starts[packed], sizes[packed]):
            held = np.zeros(int(documents[start + size - 1]) + 1, bool)
            held[documents[start:start + size]] = True
            bits.append(np.packbits(held).tobytes())
        for some, is_packed, maps in ((~packed, False, lists), (packed, True, pa.array(bits, pa.binary()))):
            yield [pa.array(pairs[starts[some]]), pa.array(np.full(some.sum(), weight)),
                   pa.array(sizes[some] * holds_all), pa.array(np.full(some.sum(), is_packed)), maps]


def members(bitmap: bytes, packed: bool) -> np.ndarray:
    """The numbers of the documents in a bitmap."""
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, "u1"))) if packed else np.frombuffer(bitmap, "<u2")


def file_pairs(docs: DataFrame, key: str, ranks: bytes, model: bytes, text: str = "text",
               block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """One row for each document, with its groups, and one for each bitmap, as a stored table."""
    rows = docs.select(F.col(key).alias("document"), F.col(text).alias("text"))
    schema = StructType([StructField("document", rows.schema["document"].dataType), *StructType.fromDDL(_FILED)])
    arrow = to_arrow_schema(schema)

    def batch(**columns: pa.Array) -> pa.RecordBatch:
        length = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays(
            [columns[f.name].cast(f.type) if f.name in columns else pa.nulls(length, f.type) for f in arrow], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level(ranks), sentence_pieces(model))
        block, filled, waiting, postings = TaskContext.get().partitionId() << 32, 0, [], 0

        def close() -> Iterator[pa.RecordBatch]:
            for columns in bitmaps(*map(np.concatenate, zip(*waiting))):
                for start in range(0, len(columns[0]), 10_000):
                    part = [column.slice(start, 10_000) for column in columns]
                    yield batch(block=pa.array(np.full(len(part[0]), block)),
                                **dict(zip(("pair", "weight", "documents", "packed", "bitmap"), part)))

        for rows in batches:
            for start, texts in text_slices(rows, "text"):
                if waiting and (filled + len(texts) > block_documents or postings > BLOCK_POSTINGS):
                    yield from close()
                    block, filled, waiting, postings = block + 1, 0, [], 0
                found = aligner.align(texts)
                yield batch(
                    block=pa.array(np.full(len(texts), block)), place=pa.array(np.arange(filled, filled + len(texts))),
                    document=rows.column(0).slice(start, len(texts)),
                    groups_sha256=pa.array([hashlib.sha256(one.encode()).hexdigest() if one else "" for one in found.groups]),
                    **dict(zip(("n_a", "n_b", "n_groups", "n_links"), map(pa.array, found.counts))))
                waiting.append((found.text + filled, found.pair, found.links))
                filled, postings = filled + len(texts), postings + len(found.pair)
        if waiting:
            yield from close()

    return materialized(rows.mapInArrow(run, schema), "aligned")


def pair_scores(filed: DataFrame, second_size: int) -> DataFrame:
    """Every pair of linked ids: pair, a_id, b_id, the documents that hold it linked, and
    whether no other partner of the first id is held by more."""
    counts = (filed.where(F.col("documents") > 0).groupBy("pair").agg(F.sum("documents").alias("documents"))
              .withColumns({"a_id": F.expr(f"pair div {second_size}"), "b_id": F.col("pair") % second_size}))
    highest = counts.groupBy("a_id").agg(F.max("documents").alias("highest"))
    return counts.join(highest, "a_id").select("pair", "a_id", "b_id", "documents",
                                               (F.col("documents") == F.col("highest")).alias("is_best"))


def align(docs: DataFrame, key: str, ranks_file: str, model_file: str, text: str = "text",
          block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """One row for each document: the key column, tokens of both tokenizers (n_a, n_b),
    groups (n_groups, and a digest of their ids), links between tokens (n_links), those
    to a best partner (n_best), and the sum of the links' document counts (count_sum).

    The first tokenizer is byte-level BPE and reads a space and the text; the second is a
    SentencePiece model.  Null and empty texts, and those that a tokenizer changes, have no
    tokens.  Repeated rows count as documents of their own.
    """
    with open(ranks_file, "rb") as ranks, open(model_file, "rb") as model:
        contents = ranks.read(), model.read()
    filed = file_pairs(docs, key, *contents, text, block_documents)
    scores = pair_scores(filed, len(sentence_pieces(contents[1]).pieces))
    scored = (filed.where(F.col("pair").isNotNull()).select("pair", "block", "weight", "packed", "bitmap")
              .join(scores.select("pair", F.col("documents").alias("score"), "is_best"), "pair")
              .select("block", "weight", "packed", "bitmap", "score", "is_best")
              .repartition("block").sortWithinPartitions("block"))
    sums = scored.mapInArrow(_return_scores, "block bigint, place int, n_best bigint, count_sum bigint")
    found = filed.where(F.col("place").isNotNull()).join(sums, ["block", "place"], "left")
    return found.select(F.col("document").alias(key), "n_a", "n_b", "n_groups", "n_links",
                        *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("n_best", "count_sum")],
                        "groups_sha256")


def _return_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the bitmaps of each block, which come one block after another."""
    current, sums = None, np.zeros((2, BLOCK_DOCUMENTS), "i8")

    def close() -> pa.RecordBatch:
        places = np.flatnonzero(sums[1])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(places), current, "i8")), pa.array(places, pa.int32()), *map(pa.array, sums[:, places])],
            names=["block", "place", "n_best", "count_sum"])

    for batch in batches:
        blocks = batch.column(0).to_numpy()
        cuts = np.flatnonzero(blocks[1:] != blocks[:-1]) + 1
        for start, end in zip(np.append(0, cuts), np.append(cuts, len(blocks))):
            if start == end:
                continue
            if blocks[start] != current:
                if current is not None:
                    yield close()
                current, sums = int(blocks[start]), np.zeros((2, BLOCK_DOCUMENTS), "i8")
            _, weight, packed, bitmap, score, best = batch.slice(start, end - start).columns
            held = list(map(members, bitmap.to_pylist(), packed.to_pylist()))
            places = np.concatenate(held)
            sizes = np.fromiter(map(len, held), "i8", len(held))
            for row, value in enumerate((weight.to_numpy() * best.to_numpy(zero_copy_only=False),
                                         weight.to_numpy() * score.to_numpy())):
                sums[row] += np.bincount(places, np.repeat(value, sizes), BLOCK_DOCUMENTS).astype("i8")
    if current is not None:
        yield close()
