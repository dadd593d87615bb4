"""Itemsets, pair affinity, approximate aggregates and migration against
brute force or their error bounds."""

import collections
import itertools

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators import itemsets, rfm, sketches
from orderlens.plans import migration


def _baskets(tx, col):
    out = collections.defaultdict(set)
    for r in tx.select("order_id", col).collect():
        out[r[0]].add(r[1])
    return out


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_category_itemsets_match_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    tx = jobs.clean_transactions(spark, d)
    baskets = _baskets(tx, "category")
    counts = collections.Counter()
    for items in baskets.values():
        items = sorted(items)
        for k in range(1, len(items) + 1):
            counts.update(itertools.combinations(items, k))
    want = {c: n for c, n in counts.items() if n >= 0.01 * len(baskets)}
    got_rows = itemsets.frequent_itemsets(tx, "category", 0.01).collect()
    assert {tuple(r["items"]): r["orders"] for r in got_rows} == want
    for r in got_rows:
        assert r["size"] == len(r["items"])
        assert r["support"] == pytest.approx(r["orders"] / len(baskets))


def test_itemsets_on_made_up_baskets(spark):
    # Made-up baskets: three items always together, so level 3 is reached.
    rows = [(f"o{i}", c) for i in range(20) for c in ["a", "b", "c"]] + [("o99", "d")]
    tx = spark.createDataFrame(rows, "order_id string, category string")
    got = {tuple(r["items"]): r["orders"] for r in itemsets.frequent_itemsets(tx, "category", 0.5).collect()}
    assert got == {("a",): 20, ("b",): 20, ("c",): 20, ("a", "b"): 20, ("a", "c"): 20,
                   ("b", "c"): 20, ("a", "b", "c"): 20}


def test_orders_with_the_same_items_are_one_basket(spark):
    # Made-up baskets: 50 orders, two different sets.
    rows = [(f"o{i}", c) for i in range(50) for c in (["a", "b", "a"] if i % 5 else ["b"])]
    found = itemsets.weighted_baskets(spark.createDataFrame(rows, "order_id string, category string"), "category").collect()
    assert sorted((r["item"], r["weight"]) for r in found) == [("a", 40), ("b", 10), ("b", 40)]
    assert len({r["basket"] for r in found}) == 2


def test_top_pairs_with_threshold_lowering(spark):
    # Made-up baskets where the best pairs involve rare items only.
    rows = []
    for i in range(30):
        rows += [(f"p{i}", "x"), (f"p{i}", f"solo{i}")]
    rows += [("q1", "r1"), ("q1", "r2"), ("q2", "r1"), ("q2", "r2")]
    tx = spark.createDataFrame(rows, "order_id string, style string")
    got = [tuple(r) for r in itemsets.top_pairs(tx, "style", 3).collect()]
    assert got == [("r1", "r2", 2), ("solo0", "x", 1), ("solo1", "x", 1)]


def test_frequent_skus_bounds(spark, sf001):
    tx = jobs.clean_transactions(spark, sf001)
    exact = {r[0]: r[1] for r in tx.groupBy("sku").agg(F.sum("qty")).collect()}
    total = sum(exact.values())
    got = {r["sku"]: r["approx_units"] for r in sketches.frequent_skus(tx).collect()}
    for sku, units in exact.items():
        if units >= 0.002 * total:
            assert sku in got
        if units < 0.001 * total:
            assert sku not in got
    for sku, est in got.items():
        assert abs(est - exact[sku]) <= 0.001 * total


def test_approx_monthly_customers_within_five_percent(spark, sf001):
    tx = jobs.clean_transactions(spark, sf001)
    exact = {r[0]: (r[1], r[2]) for r in tx.groupBy("year_month").agg(
        F.countDistinct("customer_id"), F.countDistinct("order_id")).collect()}
    got = sketches.approx_monthly_customers(tx).collect()
    assert {r["year_month"] for r in got} == set(exact)
    for r in got:
        cust, orders = exact[r["year_month"]]
        assert abs(r["approx_customers"] - cust) <= 0.05 * cust
        assert abs(r["approx_orders"] - orders) <= 0.05 * orders
        assert r["approx_customers"] >= 1 and r["approx_orders"] >= 1


def test_approx_quantiles_rank_error(spark, sf001):
    tx = jobs.clean_transactions(spark, sf001)
    totals = collections.defaultdict(list)
    for r in (tx.filter(F.col("ship_state") != "").groupBy("ship_state", "order_id")
              .agg(F.sum("total_amount")).collect()):
        totals[r[0]].append(float(r[2]))
    for r in sketches.approx_order_value_quantiles(tx).collect():
        values = totals[r["state"]]
        n = len(values)
        assert r["n_orders"] == n
        for q, v in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            below = sum(x < v for x in values)
            at_or_below = sum(x <= v for x in values)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_segment_migration_matches_rescoring_each_month(spark, sf0001):
    tx = jobs.clean_transactions(spark, sf0001)
    got = {(r["from_month"], r["to_month"], r["from_segment"], r["to_segment"]): r["customers"]
           for r in migration.segment_migration(tx).collect()}
    months = migration.snapshot_months(tx)
    want = collections.Counter()
    previous, seg_at = None, {}
    for m in months:
        end = tx.filter(F.col("year_month") == m).agg(F.last_day(F.max("date"))).first()[0]
        current = {r["customer_id"]: r["segment"]
                   for r in rfm.customer_rfm(tx.filter(F.col("date") <= F.lit(end))).collect()}
        if previous is not None:
            for c, s in current.items():
                want[(previous, m, seg_at.get(c), s)] += 1
        previous, seg_at = m, current
    assert got == dict(want)
