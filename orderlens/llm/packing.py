"""Packing of tokenised examples into fixed-length training sequences.

Every example, or piece of one, is a vector: its tokens, one segment, and the
tokens that bear loss.  A sequence has a limit for each.  Sequences are filled
by the dot-product rule: of the examples that fit, take the one whose vector
points most along the room that is left.  When none fits, one is cut to fill the
rest.  Each task packs its own rows, so nothing is shuffled, and only the last
sequence of a task is partly empty.
"""

from __future__ import annotations

import os
import string
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.frames import remembered, text_slices

MAX_TOKENS = 4096
MAX_SEGMENTS = 128
# Examples that a task chooses from at a time.
WINDOW = 1024
# Words whose ids a worker remembers.
REMEMBERED_WORDS = 400_000
# Python splits words at these, the tokenizer does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
# Marks that may follow a word; an apostrophe can belong to it.
MARKS = string.punctuation.replace("'", "")


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and never joins
    words, remembering the ids of words: most words of a corpus recur."""

    def __init__(self, model: str) -> None:
        self.tokenizer = Tokenizer.from_str(model)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, index in self.tokenizer.get_vocab().items():
            self.ends_word[index] = token.endswith("</w>")
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        split = [text.split() for text in texts]
        found = [list(map(self.known.get, words)) for words in split]
        missing = [(words, ids, i) for words, ids in zip(split, found) if None in ids
                   for i, known in enumerate(ids) if known is None]
        self._learn({words[i] for words, _, i in missing})
        for words, ids, i in missing:
            ids[i] = self.known[words[i]]
        return [self.ids(text) if any(map(text.__contains__, SEPARATORS)) else b"".join(ids) for text, ids in zip(texts, found)]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words.  Letters and the marks after them are encoded
        apart, as the tokenizer does, and all new letter words in one call."""
        stems = {word: word.rstrip(MARKS) for word in words}
        # Lower case can end a word with a combining mark, which the tokenizer joins to the marks after it.
        letters = {stem for stem in set(stems.values()) if stem.isalpha() and _stays_letters(stem)}
        plain = list(letters.difference(self.known))
        ids = self.ids(" ".join(plain))
        ends = (4 * np.flatnonzero(self.ends_word[np.frombuffer(ids, "<u4")]) + 4).tolist()
        if len(ends) == len(plain):  # one word, one word end
            self.known.update(zip(plain, (ids[start:end] for start, end in zip([0, *ends], ends))))
        for word, stem in stems.items():
            if word not in self.known:
                marks = word[len(stem):]
                if stem in letters and stem in self.known:
                    if marks not in self.known:
                        self.known[marks] = self.ids(marks)
                    self.known[word] = self.known[stem] + self.known[marks]
                else:
                    self.known[word] = self.ids(word)


def _stays_letters(word: str) -> bool:
    return word.isascii() or unicodedata.normalize("NFC", word).lower().isalpha()


def word_encoder(model: str) -> WordEncoder:
    """The encoder of a worker, which outlives a task.  Spark runs a task on every
    core already, so the tokenizer gets no threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return remembered(WordEncoder, model)


def tokeniser(model_file: str, end_id: int) -> Callable[[list[str]], list[bytes]]:
    """A function that gives the ids of whole texts, each followed by ``end_id``."""
    with open(model_file, encoding="utf-8") as file:
        model = file.read()
    end = np.array([end_id], "<u4").tobytes()
    return lambda texts: [ids + end for ids in word_encoder(model).encode(texts)]


class Packer:
    """Fills sequences from the examples of one task."""

    def __init__(self, limits: tuple[int, int, int], first_sequence: int) -> None:
        self.limits = np.array(limits, "f8")
        self.sequence = first_sequence
        # (example, start, length) and (tokens, segments, loss-bearing tokens) of each piece that waits.
        self.waiting: list[tuple[tuple, int, int]] = []
        self.placed: list[tuple[tuple, int, int, int, int]] = []

    @staticmethod
    def loss(example: tuple, start: int, length: int) -> int:
        return max(0, start + length - max(start, example[2]))

    def longest(self, example: tuple, start: int, room: np.ndarray) -> int:
        """Tokens from ``start`` on that fit into ``room``."""
        length = min(len(example[1]) // 4 - start, int(room[0])) if room[1] >= 1 else 0
        return max(0, min(length, max(0, example[2] - start) + int(room[2])))

    def add(self, example: tuple) -> None:
        """example: (key, ids, tokens at its start that bear no loss).  What fills a
        sequence alone is placed at once; the rest waits."""
        start, total = 0, len(example[1]) // 4
        while start < total:
            length = self.longest(example, start, self.limits)
            if length < self.limits[0]:
                self.waiting.append((example, start, length))
            else:
                self.placed.append((example, start, length, self.sequence, 0))
                self.sequence += 1
            start += length

    def pack(self, leave: int) -> None:
        """Fill sequences until at most ``leave`` pieces wait.  Unless none may be left,
        pieces that are too short to fill one together wait for more."""
        if len(self.waiting) <= leave:
            return
        pieces = self.waiting
        sizes = np.array([(length, 1, self.loss(e, s, length)) for e, s, length in pieces], "f8")
        shares = sizes / self.limits
        free = np.ones(len(pieces), bool)
        while free.sum() > leave and (not leave or sizes[free, 0].sum() >= self.limits[0]):
            room, offset = self.limits.copy(), 0
            while True:
                fits = free & (sizes[:, 0] <= room[0]) & (sizes[:, 1] <= room[1]) & (sizes[:, 2] <= room[2])
                i = int(np.argmax(np.where(fits, shares @ (room / self.limits), -1)))
                if fits[i]:
                    length = pieces[i][2]
                elif free.any():
                    i = int(np.argmax(np.where(free, sizes[:, 0], -1)))
                    length = self.longest(pieces[i][0], pieces[i][1], room)
                else:
                    length = 0
                if length <= 0:
                    break
                example, start, whole = pieces[i]
                self.placed.append((example, start, length, self.sequence, offset))
                offset += length
                room -= (length, 1, self.loss(example, start, length))
                if length == whole:
                    free[i] = False
                else:
                    pieces[i] = (example, start + length, whole - length)
                    sizes[i] = (whole - length, 1, self.loss(*pieces[i]))
                    shares[i] = sizes[i] / self.limits
            self.sequence += 1
        self.waiting = [piece for piece, waits in zip(pieces, free) if waits]

    def pieces(self, key_type: pa.DataType) -> pa.RecordBatch:
        """What has been placed since the last call."""
        done, self.placed = self.placed, []
        examples, starts, lengths, sequences, offsets = zip(*done)
        return pa.RecordBatch.from_arrays(
            [pa.array([example[0] for example in examples], key_type),
             *(pa.array(values, pa.int64()) for values in (
                 starts, lengths, [len(example[1]) // 4 for example in examples], sequences, offsets)),
             pa.array([ids[4 * start:4 * (start + length)] for (_, ids, _), start, length
                       in zip(examples, starts, lengths)], pa.binary())],
            names=["example", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])


def pack(examples: DataFrame, key: str, tokenise: Callable[[list[str]], list[bytes]], text: str = "text",
         max_tokens: int = MAX_TOKENS, max_segments: int = MAX_SEGMENTS, max_loss_tokens: int | None = None,
         prompt_tokens: str | None = None) -> DataFrame:
    """The pieces of training sequences: the key column, start, length,
    doc_tokens, sequence_id, offset, and the piece's ``token_ids`` as
    little-endian unsigned 32-bit integers.

    ``tokenise`` gives the ids of texts (null: empty).  The first
    ``prompt_tokens`` (a column; null or none: 0) of an example bear no loss.
    Each id lies in exactly one piece; an example without ids has none.
    Repeated rows are packed each for itself.  ``sequence_id`` is unique but has
    gaps.  A sequence holds at most ``max_tokens`` tokens, ``max_segments``
    pieces and ``max_loss_tokens`` (none: ``max_tokens``) tokens with loss.
    """
    limits = (max_tokens, max_segments, max_tokens if max_loss_tokens is None else max_loss_tokens)
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")
    prompts = F.coalesce(F.col(prompt_tokens).cast("int"), F.lit(0)) if prompt_tokens else F.lit(0)
    rows = examples.select(F.col(key).alias("example"), F.col(text).alias("text"), prompts.alias("prompt"))
    key_type = rows.schema["example"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, TaskContext.get().partitionId() << 33)
        for batch in batches:
            keys, prompts = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for first, texts in text_slices(batch, "text"):
                for row, ids in enumerate(tokenise(texts), first):
                    packer.add((keys[row], ids, prompts[row]))
                if len(packer.waiting) >= WINDOW:
                    packer.pack(WINDOW // 2)
                if len(packer.placed) >= WINDOW:
                    yield packer.pieces(batch.column(0).type)
            if batch.num_rows:
                kind = batch.column(0).type
        packer.pack(0)
        if packer.placed:
            yield packer.pieces(kind)

    return rows.mapInArrow(run, f"example {key_type}, start bigint, length bigint, doc_tokens bigint, "
                                "sequence_id bigint, offset bigint, token_ids binary").withColumnRenamed("example", key)
