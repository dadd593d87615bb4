"""Exact Jaccard self-join of documents on word shingles.

Two sets with a similarity of at least t differ in at most
(1 - t) / (1 + t) * (their sizes together) shingles.  The universe of shingles is
partitioned by hash into more segments than that, so two similar sets agree on
most segments.  Each set is filed under its subset in every segment; very small
sets are filed under the whole set and everything one deletion away.

How many segments a size band gets, and whether it uses deletions, is fixed by
``allocation``.  Which of its subsets a document is compared under is decided by
cost: the documents filed under each are counted, and as many of the most common
subsets as the bound allows are left out.  A passage that many documents share
therefore brings no candidates together.  Candidates are verified on their whole
sets, in blocks of bounded size.

Documents with the same set count as one, so exact copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected
from orderlens.llm.frames import lean, lean_group, text_slices, without
from orderlens.session import limit_batches, materialized

SHINGLE_WORDS = 5
SIMILARITY = Fraction(3, 4)
# Subsets that one task counts, and shingles that one task verifies, at a time.
TASK_SUBSETS = 1_000_000
TASK_SHINGLES = 1_500_000
# Rows, of some 60 bytes, that say which task verifies a text and are broadcast at most.
BROADCAST_ROWS = 1_000_000

_ODD = np.random.default_rng(5).integers(0, 1 << 63, SHINGLE_WORDS + 3, np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    x = (x ^ (x >> np.uint64(32))) * _ODD[-1]
    x = (x ^ (x >> np.uint64(29))) * _ODD[-2]
    return x ^ (x >> np.uint64(32))


# For hashing words: a random odd digit for each byte, none for white space and the
# small letter's for a capital; powers of a base, and their inverses modulo 2**64.
_DIGITS = np.random.default_rng(6).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_DIGITS[65:91] = _DIGITS[97:123]
_DIGITS[[9, 10, 11, 12, 13, 32]] = 0
_BASE = 0x9E3779B97F4A7C15
_POWERS, _INVERSES = (np.cumprod(np.array([1] + [base] * ((1 << 17) - 1), np.uint64))
                      for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def _hash_words(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word: its bytes as the digits of a number, spread evenly.

    The digits of the whole text are summed once; a word is the difference of two
    sums, moved to its own start.
    """
    digits = _DIGITS[np.frombuffer(text, np.uint8)]
    inside = np.concatenate([[False], digits != 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    powers, inverses = _POWERS, _INVERSES
    if len(text) > len(powers):
        powers, inverses = (np.cumprod(np.full(len(text), base[1], np.uint64)) * inverse[1]
                            for base, inverse in ((powers, inverses), (inverses, powers)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(digits * powers[:len(text)], dtype=np.uint64)])
    starts, ends = edges[::2], edges[1::2]
    return _mix((sums[ends] - sums[starts]) * inverses[starts])


def shingle_set(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a whole text.

    Words are what lies between ASCII white space; A-Z count as a-z.  A text with
    fewer words than a shingle is one shingle; one without words has none.
    """
    data = text.encode("utf-8", "replace")
    if len(data) <= len(_POWERS):
        hashes = _hash_words(data)
    else:  # a few thousand words at a time
        words = data.split()
        hashes = np.concatenate([_hash_words(b" ".join(words[i:i + 10_000])) for i in range(0, len(words), 10_000)]
                                or [np.zeros(0, np.uint64)])
    if not len(hashes):
        return hashes
    width = min(len(hashes), SHINGLE_WORDS)
    count = len(hashes) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total += hashes[i:i + count] * _ODD[i]
    total = np.sort(_mix(total))
    return total[np.append(True, total[1:] != total[:-1])]


def set_key(shingles: np.ndarray) -> int:
    """One number for a whole set, as a signed 64-bit integer."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64)))


def allocation(band: int) -> int:
    """Segments for the sets of 2**band to 2**(band + 1) - 1 shingles; 0 stands for
    the one-deletion neighbourhood of the whole set.

    Empty segments say nothing, so there must be clearly more filled ones than
    two similar sets can differ in: a third of the set's size.  With about two
    shingles in each segment that is so for large sets at the least number of
    entries.  Small sets are cheap but uneven and get single shingles.
    """
    largest = (2 << band) - 1
    if largest <= 3:
        return 0
    return 64 * largest if largest <= 63 else int(0.45 * largest + 1.5 * largest ** 0.5)


def subsets(shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
    """(band, keys of the subsets a set is filed under, how many of them may be
    left out) for its own size band and, if a similar set can be there, the next
    smaller one."""
    size = len(shingles)
    if size < 3:  # nothing but the same set is similar
        return
    own = size.bit_length() - 1
    for band in (own, own - 1):
        largest = (2 << band) - 1
        if band < 0 or band < own and largest < SIMILARITY * size:
            continue
        partner = int(size / SIMILARITY) if band == own else largest
        differ = int((1 - SIMILARITY) / (1 + SIMILARITY) * (size + partner))
        segments = allocation(band)
        salt = _ODD[:1] * np.uint64(band + 1)
        if not segments:
            whole = shingles.sum(dtype=np.uint64)
            yield band, _mix(np.append(whole - shingles, whole) + salt), 0
            continue
        segment = ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        keys = _mix(np.add.reduceat(_mix(shingles), starts) + salt)
        yield band, keys, max(0, len(keys) - differ - 1)


def similar_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with ``n_shingles`` and ``component_id``: the smallest doc_id that
    can be reached over links between similar documents, its own included.

    A null text, or one without words, has no shingles and no links; nor has a
    row whose doc_id is null, unless its text is like others.  Repeated rows are
    kept.  Existing columns of the two names are replaced.
    """
    docs = without(docs, "n_shingles", "component_id")
    found = _grouped(docs, text, doc_id).drop("first_text")
    return (docs.withColumn("text_key", _text_key(text)).join(found, "text_key", "left").drop("text_key")
            .withColumn("component_id", F.coalesce("component_id", F.col(doc_id).cast("long"))))


def one_of_each(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row of ``docs`` for each component of similar documents: one with the
    smallest doc_id, or any if all are null.  Rows without words are all kept.
    """
    kept = _grouped(docs, text, doc_id).where("n_shingles = 0 or text_key = first_text").select("text_key")
    # Equal texts become one row before they are sent anywhere.
    wordless = ~F.coalesce(F.col(text), F.lit("")).rlike(r"[^\t-\r\x20]")
    return (docs.select(F.struct(*docs.columns).alias("row"), _text_key(text).alias("text_key"),
                        F.struct(F.col(doc_id).isNull(), F.col(doc_id).cast("long")).alias("order"),
                        F.when(wordless, F.monotonically_increasing_id()).alias("alone"))
            .groupBy("text_key", "alone").agg(F.min_by("row", "order").alias("row"))
            .join(kept, "text_key", "left_semi").select("row.*"))


def _text_key(text: str) -> Column:
    """128 bits that stand for a text; a null one counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))


def _grouped(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """(text_key, n_shingles, component_id, first_text) of every text; first_text is the
    key of a text that has the component's smallest doc_id."""
    limit_batches(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), _text_key(text).alias("text_key"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    sets = materialized(rows.mapInArrow(lean(_measure), "doc_id bigint, text_key binary, set_key bigint, n_shingles bigint"),
                        "sets")
    links = connected(_links(rows, sets))

    filled = sets.where(F.col("n_shingles") > 0)
    named = filled.join(links, filled["set_key"] == links["node"], "left").select(
        "doc_id", "text_key", "set_key", F.coalesce("component", "set_key").alias("component"))
    names = named.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first"))
    keys = (named.select("set_key", "component").distinct().join(names, "component")
            .select("set_key", F.col("first.doc_id").alias("component_id"), F.col("first.text_key").alias("first_text")))
    return (sets.select("text_key", "set_key", "n_shingles").distinct().join(keys, "set_key", "left")
            .select("text_key", "n_shingles", "component_id", "first_text"))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(set_key(s), len(s)) for _, texts in text_slices(batch, "text") for s in map(shingle_set, texts)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([s[0] for s in sets], pa.int64()),
             pa.array([s[1] for s in sets], pa.int64())], names=["doc_id", "text_key", "set_key", "n_shingles"])


def _links(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Enough of the links (a, b) between different sets to connect all that are linked."""
    candidates = connected(_candidates(rows, sets))
    # One row stands for all with the same set.
    chosen = (sets.groupBy("set_key").agg(F.min(F.struct("doc_id", "text_key")).alias("row"),
                                          F.first("n_shingles").alias("n_shingles"))
              .join(candidates, F.col("set_key") == F.col("node"))
              .select("row.*", "set_key", "n_shingles", F.col("component").alias("block")))
    chosen = materialized(chosen, "candidates")
    weights = chosen.groupBy("block").agg(F.sum("n_shingles").alias("weight"))
    total = chosen.agg(F.sum("n_shingles")).first()[0] or 0
    # Small blocks share tasks; a large one is cut into parts, and each pair of
    # parts is verified by a task of its own.
    tasks = -(-total // TASK_SHINGLES) + 1
    parts = F.ceil(F.col("weight") / TASK_SHINGLES).cast("int")
    part = F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int")
    dealt = (chosen.join(weights.withColumn("parts", parts), "block")
             .withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("doc_id", "text_key", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("block"), F.lit(tasks)))
                     .otherwise(F.col("block")).alias("task"),
                     F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                     (F.col("parts") == 1).alias("shared")))
    dealt = materialized(dealt, "dealt")
    if dealt.count() <= BROADCAST_ROWS:  # otherwise the texts are exchanged; the result is the same
        dealt = F.broadcast(dealt)
    texts = rows.join(dealt, rows["doc_id"].eqNullSafe(dealt["doc_id"]) & (rows["text_key"] == dealt["text_key"]))
    return (texts.select("text", "task", "low", "high", "shared")
            .groupBy("shared", "task", "low", "high").applyInPandas(lean_group(_verify), "a bigint, b bigint"))


def _verify(group: pd.DataFrame) -> pd.DataFrame:
    """Links that span each component among the texts of a group."""
    sets = {set_key(s): s for s in map(shingle_set, group["text"])}
    keys, sizes = np.array([*sets], np.int64), np.array([len(s) for s in sets.values()], np.int64)
    owner = np.repeat(np.arange(len(keys)), sizes)
    _, token, held = np.unique(np.concatenate([*sets.values()]), return_inverse=True, return_counts=True)
    order = np.argsort(token, kind="stable")
    holders, first = owner[order], np.cumsum(held) - held
    root = np.arange(len(keys))
    found: list[tuple[int, int]] = []
    ends = np.cumsum(sizes)
    for i, (end, size) in enumerate(zip(ends, sizes)):
        own = token[end - size:end]
        own = own[held[own] > 1]
        # The places of all holders of the set's shingles, without a loop over them.
        counts = held[own]
        places = np.repeat(first[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(holders[places], minlength=len(keys))
        like = common * SIMILARITY.denominator >= SIMILARITY.numerator * (size + sizes - common)
        like &= root != root[i]
        while like.any():
            other = int(np.argmax(like))
            found.append((keys[i], keys[other]))
            root[root == root[other]] = root[i]
            like &= root != root[i]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _candidates(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b) pairs of set keys whose components hold every pair of similar sets."""
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    parts = total // TASK_SUBSETS + 1
    filed = rows.select("text").mapInArrow(lean(_file(parts)), "part int, key binary, owner binary, spare binary")
    common = filed.groupBy("part").applyInArrow(lean_group(_count(parts)), "part int, owner binary, spare binary, cost binary, "
                                                               "first binary")
    return common.groupBy("part").applyInArrow(lean_group(_choose), "a bigint, b bigint").distinct()


def _dealt(part: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each part, with its values of every column as bytes."""
    order = np.argsort(part, kind="stable")
    numbers, starts = np.unique(part[order], return_index=True)
    return pa.RecordBatch.from_pydict(
        {"part": pa.array(numbers, pa.int32())}
        | {name: pa.array([x.tobytes() for x in np.split(values[order], starts[1:])] if len(numbers) else [],
                          pa.binary()) for name, values in columns.items()})


def _file(parts: int):
    """Every subset of every set: the low half of its key, the set's key, and
    (band parity, subsets that may be left out)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def dealt() -> pa.RecordBatch:
            keys, owners, spares = map(np.concatenate, zip(*waiting))
            waiting.clear()
            return _dealt((keys >> np.uint64(32)) % np.uint64(parts),
                          {"key": keys.astype("<u4"), "owner": owners, "spare": spares})

        for batch in batches:
            for _, texts in text_slices(batch, "text"):
                for shingles in map(shingle_set, texts):
                    owner = set_key(shingles)
                    if not len(shingles) or owner in seen:
                        continue
                    seen.add(owner)
                    for band, keys, spare in subsets(shingles):
                        waiting.append((keys, np.full(len(keys), owner, "<i8"),
                                        np.full(len(keys), 2 * spare + band % 2, "<i4")))
                if sum(len(w[0]) for w in waiting) > TASK_SUBSETS // 2:
                    yield dealt()
        if waiting:
            yield dealt()

    return run


def _read(table: pa.Table, **kinds: str) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in kinds.items()]


def _count(parts: int):
    """The subsets that more than one set is filed under, with their cost and
    their first set, dealt by set."""

    def run(table: pa.Table) -> pa.Table:
        keys, owners, spares = _read(table, key="<u4", owner="<i8", spare="<i4")
        order = np.lexsort((owners, keys))
        keys, owners, spares = keys[order], owners[order], spares[order]
        # Several tasks may have filed the same set.
        new = np.append(True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1]))
        keys, owners, spares = keys[new], owners[new], spares[new]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        held = np.diff(np.append(starts, len(keys)))
        first, held = np.repeat(owners[starts], held), np.repeat(held, held)
        many = held > 1
        return pa.Table.from_batches([_dealt(owners[many].astype(np.uint64) % np.uint64(parts), {
            "owner": owners[many], "spare": spares[many], "first": first[many],
            "cost": held[many].astype(np.uint64) << np.uint64(32) | keys[many]})]).select(
                ["part", "owner", "spare", "cost", "first"])

    return run


def _choose(table: pa.Table) -> pa.Table:
    """Each set with the first set of its cheapest subsets, without those that
    may be left out.  Subsets of the same cost and key are kept together."""
    owners, spares, costs, firsts = _read(table, owner="<i8", spare="<i4", cost="<u8", first="<i8")
    order = np.lexsort((costs, spares, owners))
    owners, spares, costs, firsts = owners[order], spares[order], costs[order], firsts[order]
    starts = np.flatnonzero(np.append(True, (owners[1:] != owners[:-1]) | (spares[1:] != spares[:-1])))
    held = np.diff(np.append(starts, len(owners)))
    kept = held - spares[starts] // 2
    last = costs[np.maximum(starts + kept - 1, 0)]
    chosen = (np.repeat(kept, held) > 0) & (costs <= np.repeat(last, held)) & (owners != firsts)
    pairs = np.unique(np.stack([owners[chosen], firsts[chosen]]), axis=1)
    return pa.table({"a": pairs[0], "b": pairs[1]})
