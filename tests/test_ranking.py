"""Distributed ranks, quintile scores and percentiles against brute force."""

import decimal
import random

import numpy as np
import pytest
from orderlens.operators.ranking import (
    global_rank, interpolated_percentile, quintile_score, rank_within_groups,
)


def _reference_quintiles(n):
    # Bins at the interpolated edges 1 + k(n-1)/5, each bin closed on the right.
    if n == 1:
        return [3]
    edges = [1 + k * (n - 1) / 5 for k in range(6)]
    out = []
    for r in range(1, n + 1):
        q = next(k for k in range(1, 6) if r <= edges[k])
        out.append(q)
    return out


@pytest.mark.parametrize("n", [1, 2, 3, 4, 7, 12])
def test_quintile_vectors(spark, n):
    expected = {1: [3], 2: [1, 5], 3: [1, 3, 5], 4: [1, 2, 4, 5], 7: [1, 1, 2, 3, 4, 5, 5],
                12: [1, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 5]}[n]
    df = spark.createDataFrame([(r, n) for r in range(1, n + 1)], "r long, n long")
    got = [row[0] for row in df.select(quintile_score("r", "n")).orderBy("r").collect()]
    assert got == expected


def test_quintile_matches_edges_for_many_sizes(spark):
    rows = [(r, n) for n in range(1, 61) for r in range(1, n + 1)]
    df = spark.createDataFrame(rows, "r long, n long")
    got = {}
    for r, n, q in df.select("r", "n", quintile_score("r", "n")).collect():
        got.setdefault(n, {})[r] = q
    for n in range(1, 61):
        assert [got[n][r] for r in range(1, n + 1)] == _reference_quintiles(n), n


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_global_rank_is_exact_and_partition_independent(spark, parts):
    random.seed(parts)
    # A heavily repeated value (a third of the rows) is split by the tie-breaker.
    rows = [(f"c{i}", 5 if i % 3 == 0 else random.randint(0, 50)) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, v int").repartition(parts)
    ranked = global_rank(df, ["v", "id"], total_col="n", num_partitions=parts + 2)
    got = {r["id"]: (r["rank"], r["n"]) for r in ranked.collect()}
    expected = sorted(rows, key=lambda x: (x[1], x[0]))
    for i, (cid, _) in enumerate(expected, start=1):
        assert got[cid] == (i, 300)


def test_rank_within_groups(spark):
    rows = [("g1" if i < 40 else "g2", f"id{i:03d}", i % 7) for i in range(100)]
    df = spark.createDataFrame(rows, "g string, id string, v int")
    got = {(r["g"], r["id"]): (r["rank"], r["group_size"])
           for r in rank_within_groups(df, ["g"], ["v", "id"]).collect()}
    for g in ["g1", "g2"]:
        members = sorted([x for x in rows if x[0] == g], key=lambda x: (x[2], x[1]))
        for i, m in enumerate(members, start=1):
            assert got[(g, m[1])] == (i, len(members))


@pytest.mark.parametrize("values", [[10, 20, 30, 40, 50], [7], [1, 1, 1, 1], [3, 9, 2, 8, 5, 1, 4]])
def test_interpolated_percentile(spark, values):
    df = spark.createDataFrame([(f"c{i}", decimal.Decimal(v)) for i, v in enumerate(values)],
                               "id string, m decimal(28,4)")
    ranked = global_rank(df, ["m", "id"], rank_col="rk", total_col="n")
    cutoff = interpolated_percentile(ranked, "m", "rk", "n").first()["cutoff"]
    assert float(cutoff) == pytest.approx(float(np.percentile(values, 80)))


def test_percentile_example_is_42(spark):
    df = spark.createDataFrame([(f"c{v}", decimal.Decimal(v)) for v in [10, 20, 30, 40, 50]],
                               "id string, m decimal(28,4)")
    ranked = global_rank(df, ["m", "id"], rank_col="rk", total_col="n")
    assert interpolated_percentile(ranked, "m", "rk", "n").first()["cutoff"] == decimal.Decimal(42)
