"""Document fingerprints that turn edit distance into Hamming distance.

A text is embedded by a random walk: at every step the current character is
written, and a random bit, shared by all texts, decides by step and character
whether to move on to the next.  Two texts that differ in a few places fall back
into step after each, so their walks differ in few places too, wherever
characters were inserted or removed.

The walk is three times as long as the text.  A fingerprint keeps it at 256
places, shared by all texts of about the same length, as 4-bit symbols.  It does
so twice, for this size of text and for the next larger one, so that texts on
both sides of a size limit can be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.frames import slices
from orderlens.session import materialized

PLACES = 256
SYMBOLS_PER_BAND = 8
# Texts of a band that are compared in one block.
BLOCK_TEXTS = 512
# The shared random bits repeat after this many steps.
BIT_STEPS = 1 << 12
# Characters whose walks a task takes together.
BATCH_CHARS = 8_000_000
_LEVELS = 36

_random = np.random.default_rng(11)
# [step, character class]; class 0 is the end of a text, where a walk stays.
_MOVES = _random.integers(0, 2, (BIT_STEPS, 256), np.uint8)
_MOVES[:, 0] = 0
_WITHIN = _random.random((_LEVELS, PLACES))


def places(level: int) -> np.ndarray:
    """The steps at which walks of up to 2**level steps are kept."""
    return ((np.arange(PLACES) + _WITHIN[level]) * (2.0 ** level / PLACES)).astype(np.int64)


def _classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    return (points * np.uint64(2654435761) >> np.uint64(12)) % np.uint64(255) + np.uint64(1)


def walk_prints(texts: list[str]) -> list[str]:
    """A fingerprint for each text: two hexadecimal digits for its level and one for
    each place, at its level and the next."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order], np.int64)
    levels = np.array([(3 * int(n)).bit_length() for n in lengths])
    # All texts one after another, each with an end mark.
    letters = np.zeros(int(lengths.sum()) + len(texts), np.uint8)
    at = np.cumsum(lengths + 1) - lengths - 1
    for start, length, i in zip(at, lengths, order):
        letters[start:start + length] = _classes(texts[i])

    # Texts of a level lie side by side, so what is kept at a step is a few ranges.
    kept: dict[int, list[tuple[int, int, int, int]]] = {}
    for level in set(levels.tolist()):
        low, high = int(np.argmax(levels == level)), len(levels) - int(np.argmax(levels[::-1] == level))
        for larger in (0, 1):
            for place, step in enumerate(places(level + larger).tolist()):
                kept.setdefault(step, []).append((low, high, larger, place))
    found = np.zeros((len(texts), 2, PLACES), np.uint8)
    walking = len(texts)
    for step in range(3 * int(lengths[0]) if len(texts) else 0):
        now = letters[at[:walking]]
        for low, high, larger, place in kept.get(step, ()):
            found[low:min(high, walking), larger, place] = now[low:high]
        at[:walking] += _MOVES[step % BIT_STEPS][now]
        if step % 64 == 63:  # the shortest texts reach their end first
            still = np.flatnonzero(now)
            walking = int(still[-1]) + 1 if len(still) else 0
            if not walking:
                break
    symbols = np.where(found == 0, 0, found % 15 + 1).reshape(len(texts), -1)
    digits = np.frombuffer(b"0123456789abcdef", np.uint8)[symbols]
    prints = [""] * len(texts)
    for row, i in enumerate(order):
        prints[i] = f"{levels[row]:02x}" + digits[row].tobytes().decode()
    return prints


def fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the column ``name``, a fingerprint of each whole text; it
    replaces a column of that name.

    Equal texts have equal fingerprints.  A null text counts as empty.
    """
    return docs.withColumn(name, print_of(text))


def print_of(text: Column | str) -> Column:
    """The fingerprint of a text.  Spark sends all that one row needs to Python together."""

    @F.arrow_udf("string")
    def walk(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.string()), *(
            pa.array(prints, pa.string()) for [prints] in _prints_together(texts))])

    return walk(text)


def _prints_together(*columns: pa.Array) -> Iterator[list[list[str]]]:
    """The fingerprints of each column's texts, for some rows at a time.  A text that
    several of these rows or columns hold is walked once."""
    waiting: list[list[str]] = [[] for _ in columns]
    chars = 0
    for some in zip(*map(slices, columns)):
        for texts, (_, added) in zip(waiting, some):
            texts += added
            chars += sum(map(len, added))
        if chars > BATCH_CHARS:
            yield _walked_once(waiting)
            waiting, chars = [[] for _ in columns], 0
    if waiting[0]:
        yield _walked_once(waiting)


def _walked_once(columns: list[list[str]]) -> list[list[str]]:
    different = list(dict.fromkeys(chain.from_iterable(columns)))
    prints = dict(zip(different, walk_prints(different)))
    return [[prints[text] for text in texts] for texts in columns]


def compared(text: Column | str, *others: Column | str) -> Column:
    """A struct of ``fingerprint``, that of a text, and ``others``, which holds for each
    of the other texts its ``fingerprint`` and ``likeness`` to the first.

    The same as ``print_of`` and ``likeness``, but a row goes to Python and back only
    once, and a text that also stands in a neighbouring row is not walked again.
    """
    kind = pa.struct([("fingerprint", pa.string()), ("others", pa.list_(pa.struct([
        ("fingerprint", pa.string()), ("likeness", pa.float64())])))])

    @F.arrow_udf("fingerprint string, others array<struct<fingerprint: string, likeness: double>>")
    def compare(*texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], kind), *(
            pa.array([{"fingerprint": one, "others": [{"fingerprint": other, "likeness": agreement(one, other)}
                                                      for other in rest]} for one, *rest in zip(*prints)], kind)
            for prints in _prints_together(*texts))])

    return compare(text, *others)


def likeness(one: Column, other: Column) -> Column:
    """Share of kept places at which two fingerprints agree, from 0 to 1.  Places
    past the end of both texts do not count; texts whose lengths are too far
    apart to be compared have 0, and two empty texts 1."""

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([agreement(a, b) for a, b in zip(left, right)], dtype="float64")

    return compare(one, other)


def agreement(one: str | None, other: str | None) -> float | None:
    if one is None or other is None:
        return None
    if one == other:
        return 1.0
    levels = int(one[:2], 16), int(other[:2], 16)
    if abs(levels[0] - levels[1]) > 1:
        return 0.0
    level = max(levels)
    a, b = (np.frombuffer(text[2 + (level - own) * PLACES:][:PLACES].encode(), np.uint8)
            for text, own in zip((one, other), levels))
    counted = (a != ord("0")) | (b != ord("0"))
    return float((a == b)[counted].mean()) if counted.any() else 0.0


def near_pairs(prints: DataFrame, max_edits: int, text: str = "text", doc_id: str = "doc_id",
               fingerprint: str = "fingerprint") -> DataFrame:
    """(doc_id, near_id, edits): pairs of documents within ``max_edits`` edits whose
    fingerprints share a band, the smaller id as near_id.

    A band is 8 neighbouring places.  Of documents with equal texts the one with
    the smallest id is compared with others; the rest are only paired with it, at
    0 edits.  Rows with a null id take no part.
    """
    rows = prints.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"), F.col(fingerprint).alias("fingerprint"))
    texts = rows.groupBy("text").agg(F.min("doc_id").alias("id"), F.first("fingerprint").alias("fingerprint"))
    level = F.conv(F.substring("fingerprint", 1, 2), 16, 10).cast("int")
    symbols = [F.substring("fingerprint", start + 3, SYMBOLS_PER_BAND) for start in range(0, 2 * PLACES, SYMBOLS_PER_BAND)]
    bands = F.array_compact(F.array(*(
        F.when(s != "0" * SYMBOLS_PER_BAND, F.xxhash64(level + i * SYMBOLS_PER_BAND // PLACES,
                                                       F.lit(i % (PLACES // SYMBOLS_PER_BAND)), s))
        for i, s in enumerate(symbols))))
    texts = materialized(texts.select(F.monotonically_increasing_id().alias("key"), "id", "text", bands.alias("bands")),
                         "texts")
    filed = texts.select("key", F.explode("bands").alias("band"))
    blocks = (filed.groupBy("band").agg(F.count("*").alias("held")).where("held > 1")
              .select("band", F.ceil(F.col("held") / BLOCK_TEXTS).alias("blocks")))
    # Each pair of a band's blocks is compared by itself.
    placed = (filed.join(blocks, "band").withColumn("block", F.pmod(F.xxhash64("key"), "blocks")).join(texts, "key"))
    zero = F.lit(0).cast("long")
    one = placed.select("band", F.col("block").alias("low"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("high"),
                        F.struct("key", "id", "text", "bands").alias("one"))
    other = placed.select("band", F.explode(F.sequence(zero, "block")).alias("low"), F.col("block").alias("high"),
                          F.struct("key", "id", "text", "bands").alias("other"))
    # Two texts are compared in the first band that they share.
    near = (one.join(other, ["band", "low", "high"])
            .where((F.col("low") < F.col("high")) | (F.col("one.key") < F.col("other.key")))
            .where((F.col("one.id") != F.col("other.id"))
                   & (F.array_intersect("one.bands", "other.bands")[0] == F.col("band")))
            .select(F.greatest("one.id", "other.id").alias("doc_id"), F.least("one.id", "other.id").alias("near_id"),
                    F.levenshtein("one.text", "other.text", max_edits).alias("edits")).where("edits >= 0"))
    copies = (rows.join(texts.select("text", F.col("id").alias("near_id")), "text").where("doc_id != near_id")
              .select("doc_id", "near_id", F.lit(0).alias("edits")))
    return near.unionByName(copies).groupBy("doc_id", "near_id").agg(F.min("edits").alias("edits"))
