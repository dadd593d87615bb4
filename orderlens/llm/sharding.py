"""Shards of near-equal size by histogram sort.

Documents are ordered by (content hash, doc_id), so copies of a text lie side by
side.  Splitters that cut this order into parts of equal bytes are found by
counting: each round places candidate boundaries between the bounds known for
every splitter, counts the exact bytes below each of them over all partitions,
and keeps the closest bounds, until every splitter is within the tolerance.
Then the documents are exchanged once, each straight to its part.
"""

from __future__ import annotations

import bisect

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.frames import without
from orderlens.session import materialized

KEY_END = 1 << 128
# Bytes of text that one task sorts.
PART_BYTES = 128 << 20
# Boundaries that one round of counting probes.
MAX_PROBES = 100_000


def text_bytes(text: str = "text") -> Column:
    """Size of a document: the UTF-8 bytes of its text (null: none) plus 1."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def order_key(text: str, doc_id: str) -> Column:
    """16 bytes whose order is that of (content hash, doc_id); null ids count as 0."""
    def ordered(value: Column) -> Column:  # as unsigned bytes, negative numbers come first
        return F.unhex(F.lpad(F.hex(value.bitwiseXOR(F.lit(-(1 << 63)))), 16, "0"))

    return F.concat(ordered(F.xxhash64(F.coalesce(F.col(text), F.lit("")))),
                    ordered(F.coalesce(F.col(doc_id).cast("long"), F.lit(0).cast("long"))))


def part_of(key: Column, splitters: list[int]) -> Column:
    """How many of the sorted splitters are at or below a key."""
    bounds = np.array([s.to_bytes(16, "big") for s in splitters], "S16")

    @F.pandas_udf("int")
    def count(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy().astype("S16"), side="right"))

    return count(key)


def find_splitters(sizes: DataFrame, parts: int, tolerance: int) -> list[int]:
    """Keys that cut ``sizes`` (key, size) into ``parts`` of equal total size.

    The size below each splitter is within ``tolerance`` of its target, or the
    splitter lies beside a single key that is larger than that.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    targets = [total * i // parts for i in range(1, parts)]
    # For each splitter the closest keys known to have too little and enough below them.
    low, high = [(0, 0)] * len(targets), [(KEY_END - 1, total)] * len(targets)
    found: dict[int, int] = {}
    while len(found) < len(targets):
        # Many splitters get fewer probes each, so that a round counts a bounded number of intervals.
        probes = max(3, min(63, MAX_PROBES // (len(targets) - len(found))))
        candidates = sorted({low[i][0] + (high[i][0] - low[i][0]) * p // (probes + 1)
                             for i in range(len(targets)) if i not in found for p in range(1, probes + 1)})
        counted = {row["part"]: row for row in
                   sizes.groupBy(part_of(F.col("key"), candidates).alias("part"))
                   .agg(F.sum("size").alias("size"), F.min("key").alias("first"), F.max("key").alias("last"))
                   .collect()}
        below, edges = 0, [(0, 0)]
        for part in sorted(counted):
            # The first and last key of an interval are the tightest bounds around its rows.
            first, last = (int.from_bytes(counted[part][k], "big") for k in ("first", "last"))
            edges.append((first, below))
            below += counted[part]["size"]
            edges.append((min(last + 1, KEY_END - 1), below))
        sums = [edge[1] for edge in edges]  # keys and sums rise together
        for i, target in enumerate(targets):
            if i in found:
                continue
            enough = bisect.bisect_right(sums, target)
            low[i] = max(low[i], edges[enough - 1], key=lambda e: (e[1], e[0]))
            if enough < len(edges):
                high[i] = min(high[i], edges[enough], key=lambda e: (e[1], e[0]))
            nearest = min(low[i], high[i], key=lambda e: abs(e[1] - target))
            if abs(nearest[1] - target) <= tolerance or high[i][0] - low[i][0] <= 1:
                found[i] = nearest[0]
    return [found[i] for i in range(len(targets))]


def shard_by_bytes(docs: DataFrame, shards: int, text: str = "text", doc_id: str = "doc_id",
                   part_bytes: int = PART_BYTES, tolerance: float = 0.002) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the place in
    the shard, without gaps from 0.

    A null text has no bytes and counts as one, as an empty one does.  The bytes of a
    shard differ from an equal share by ``tolerance`` of it at most, plus one document.  Copies of a text share a shard unless that would
    break the balance.  Rows with the same text and doc_id stay together.
    Existing ``shard`` and ``slot`` columns are replaced.
    """
    docs = without(docs, "shard", "slot", "part", "part_key", "first_slot")
    sizes = materialized(docs.select(order_key(text, doc_id).alias("key"), text_bytes(text).alias("size")), "sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    in_shard = max(1, -(-total // (shards * part_bytes)))
    splitters = find_splitters(sizes, shards * in_shard, int(min(tolerance * total / shards, part_bytes / 10)))

    rows = dict(sizes.groupBy(part_of(F.col("key"), splitters).alias("part")).count().collect())
    first_slots, slot = [], 0
    for part in range(shards * in_shard):
        slot = 0 if part % in_shard == 0 else slot
        first_slots.append((part, part // in_shard, slot))
        slot += rows.get(part, 0)
    offsets = docs.sparkSession.createDataFrame(first_slots, "part int, shard int, first_slot long")

    placed = docs.withColumn("part_key", order_key(text, doc_id))
    placed = (placed.withColumn("part", part_of(F.col("part_key"), splitters))
              .repartitionById(shards * in_shard, F.col("part"))
              .sortWithinPartitions("part_key")
              # The low 33 bits of this id count the rows of a task from 0.
              .withColumn("slot", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    return (placed.join(F.broadcast(offsets), "part")  # one small row for each task
            .withColumn("slot", F.col("slot") + F.col("first_slot"))
            .drop("part", "part_key", "first_slot"))
