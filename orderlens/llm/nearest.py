"""Approximate nearest neighbours by cross-polytope hashing.

Each table rotates the vectors pseudo-randomly (three rounds of random signs and
a fast Hadamard transform) and files every vector under its nearest signed axis.
A query looks under its few nearest axes in each table; what it meets there is
ranked by the exact inner product.

Buckets tell directions, not lengths.  A few long vectors can be the nearest of
many queries whatever their direction, so the vectors are counted by length, and
where few have about the same length, every query is compared with all of them.

Equal vectors are searched once and expanded at the end, and a bucket that holds
many vectors is worked off in blocks, so no task grows with a hot bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import materialized

# Vectors of a bucket that are compared in one block.
BLOCK_ROWS = 4096
# Up to so many vectors of about the same length are compared with every query.
FEW_ROWS = 256
_HASHED = "hash_table int, bucket int, vector_key bigint, first_id bigint, vector binary"
_BLOCK = ["hash_table", "bucket", "index_block", "query_block"]


def hadamard(x: np.ndarray) -> np.ndarray:
    """Orthonormal Hadamard transform of each row; the width is a power of two."""
    rows, width = x.shape
    half = 1
    while half < width:
        x = x.reshape(rows, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        half *= 2
    return x.reshape(rows, width) / np.sqrt(width)


def nearest_axes(unit: np.ndarray, table: int, axes: int) -> np.ndarray:
    """The ``axes`` nearest signed axes of each row after the table's rotation,
    nearest first.  Axis i + width is the opposite of axis i."""
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, unit.shape[1]))
    for sign in signs:
        unit = hadamard(unit * sign)
    both = np.concatenate([unit, -unit], axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :axes]


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id",
            vector: str = "embedding", tables: int = 20, probes: int = 7) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query row:
    (query_id, rank, vec_id, score), ties to the smaller id.  A query gets fewer
    only if the table holds fewer.

    Rows whose id or vector is null, and vectors that are empty, all zero or
    hold a null or non-finite component, take no part.  A query is not its own
    neighbour.  Only vectors of the same length are compared.  Repeated rows
    count once.
    """
    component = F.col("vector")
    rows = (vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where(F.col("vec_id").isNotNull() & F.exists(component, lambda x: x != 0)
                   & F.forall(component, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
            .dropDuplicates(["vec_id", "vector"]))
    # A query can have no more than k neighbours from one vector, so of equal
    # vectors the k + 1 smallest ids are enough (one may be the query itself).
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    members = (rows.withColumn("place", place).where(F.col("place") <= k + 1)
               .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("members")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    known = materialized(members.select(
        F.monotonically_increasing_id().alias("vector_key"), "members", "vector", length.alias("length")), "vectors")
    queries = materialized(rows.where("asks").select("vec_id", "vector").join(
        known.select("vector_key", "vector"), "vector").select(F.col("vec_id").alias("query_id"), "vector_key"),
        "queries")
    asked = known.join(queries.select("vector_key").distinct(), "vector_key", "left_semi")

    # Lengths in a band differ by less than the root of 2.  Equal lengths that are
    # rounded differently count from the longest, so they share a band.
    longest = known.agg(F.max("length")).first()[0]
    band = F.coalesce(F.floor(2 * (F.log2(F.lit(longest)) - F.log2("length"))), F.lit(-1))
    banded = known.withColumn("band", band).withColumn("size", F.size("vector"))
    few = F.broadcast(banded.groupBy("size", "band").agg((F.count("*") <= FEW_ROWS).alias("few")))
    banded = banded.join(few, ["size", "band"]).select(*known.columns, "few")
    index = _hashed(banded.where(~F.col("few")), tables, 1).unionByName(_together(banded.where("few")))
    asking = _hashed(asked, tables, probes).unionByName(_together(asked))
    closest = materialized(_closest(known, index, asking, k), "neighbours")
    # A query also finds itself, so its buckets held too few if k + 1 were there to find.
    rows_of_size = F.broadcast(known.groupBy(F.size("vector").alias("size")).agg(F.sum(F.size("members")).alias("rows")))
    short = (closest.groupBy("asked_key").agg(F.sum(F.size("members")).alias("found"))
             .join(asked.select(F.col("vector_key").alias("asked_key"), F.size("vector").alias("size")), "asked_key")
             .join(rows_of_size, "size").where(F.col("found") < F.least(F.lit(k + 1), "rows")).select("asked_key"))
    if not short.isEmpty():
        again = asked.join(short.withColumnRenamed("asked_key", "vector_key"), "vector_key", "left_semi")
        closest = closest.join(short, "asked_key", "left_anti").unionByName(
            _closest(known, _together(known), _together(again), k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (queries.join(closest, queries["vector_key"] == closest["asked_key"])
            .select("query_id", F.explode("members").alias("vec_id"), "score")
            .where(F.col("vec_id") != F.col("query_id"))
            .withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _closest(known: DataFrame, index: DataFrame, asking: DataFrame, k: int) -> DataFrame:
    """The ``k`` + 1 nearest vectors among those that share a bucket with each asking one."""
    # One row for each axis of each table: a size that the parameters bound.
    blocks = (index.groupBy("hash_table", "bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("index_blocks"))
              .join(asking.groupBy("hash_table", "bucket").agg(
                  F.ceil(F.count("*") / BLOCK_ROWS).alias("query_blocks")), ["hash_table", "bucket"]))
    blocks = F.broadcast(blocks)

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return (side.join(blocks, ["hash_table", "bucket"])
                .withColumn(f"{own}_block", F.pmod(F.hash("vector_key"), F.col(f"{own}_blocks")))
                .withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1)))
                .withColumn(f"{own}_block", F.col(f"{own}_block").cast("long"))
                .drop("index_blocks", "query_blocks"))

    float_type = _float_type(known)

    def rank_block(asking: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or index.empty:
            return pd.DataFrame({"asked_key": [], "vector_key": [], "score": []})
        index = index.sort_values("first_id")
        queries, found = (np.frombuffer(b"".join(side["vector"]), float_type).reshape(len(side), -1).astype("f8")
                          for side in (asking, index))
        scores = queries @ found.T
        kept = min(k + 1, len(index))
        limit = np.partition(scores, -kept, axis=1)[:, -kept:].min(axis=1)
        above, level = scores > limit[:, None], scores == limit[:, None]
        room = kept - above.sum(axis=1, keepdims=True)
        row, column = np.nonzero(above | (level & (np.cumsum(level, axis=1) <= room)))
        return pd.DataFrame({"asked_key": asking["vector_key"].to_numpy()[row],
                             "vector_key": index["vector_key"].to_numpy()[column], "score": scores[row, column]})

    scored = (dealt(asking, "query", "index").groupBy(*_BLOCK)
              .cogroup(dealt(index, "index", "query").groupBy(*_BLOCK))
              .applyInPandas(rank_block, "asked_key bigint, vector_key bigint, score double")
              .groupBy("asked_key", "vector_key").agg(F.max("score").alias("score"))
              .join(known.select("vector_key", "members"), "vector_key"))
    by_nearness = Window.partitionBy("asked_key").orderBy(F.desc("score"), F.col("members")[0])
    return scored.withColumn("place", F.row_number().over(by_nearness)).where(F.col("place") <= k + 1)


def _float_type(known: DataFrame) -> str:
    return "<f4" if dict(known.dtypes)["vector"] == "array<float>" else "<f8"


def _hashed(known: DataFrame, tables: int, axes: int) -> DataFrame:
    """One row for each table and axis that a vector is filed under or looks at."""
    float_type = _float_type(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows, x in _by_size(batch):
                packed = [v.tobytes() for v in x.astype(float_type)]
                unit = x / np.linalg.norm(x, axis=1, keepdims=True)
                width = 1 << (size - 1).bit_length()
                unit = np.pad(unit, ((0, 0), (0, width - size)))
                for table in range(tables):
                    near = nearest_axes(unit, table, axes)
                    for axis in range(near.shape[1]):
                        yield _filed(batch, rows, size * tables + table, near[:, axis], packed)

    return known.select("vector_key", F.col("members")[0], "vector").mapInArrow(run, _HASHED)


def _together(known: DataFrame) -> DataFrame:
    """One row for each vector, in one bucket for all with as many components."""
    float_type = _float_type(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows, x in _by_size(batch):
                yield _filed(batch, rows, -size, np.zeros(len(rows)), [v.tobytes() for v in x.astype(float_type)])

    return known.select("vector_key", F.col("members")[0], "vector").mapInArrow(run, _HASHED)


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The vectors of a batch by their number of components: (it, their rows, they)."""
    lists = batch.column(2)
    sizes = np.diff(lists.offsets.to_numpy())
    for size in np.unique(sizes).tolist():
        rows = np.nonzero(sizes == size)[0]
        yield size, rows, np.array([lists[int(row)].as_py() for row in rows], "f8").reshape(len(rows), size)


def _filed(batch: pa.RecordBatch, rows: np.ndarray, table: int, buckets: np.ndarray,
           packed: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(rows), table, "i4")), pa.array(buckets.astype("i4")),
         pa.array(batch.column(0).to_numpy()[rows]), pa.array(batch.column(1).to_numpy()[rows]),
         pa.array(packed, pa.binary())],
        names=["hash_table", "bucket", "vector_key", "first_id", "vector"])
