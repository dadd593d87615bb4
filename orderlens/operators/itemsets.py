"""Frequent itemsets (Apriori) and pair affinity over order baskets.

A basket is the set of distinct items of one order.  Itemsets are mined
level by level: the candidates of level k are built only from frequent sets
of level k-1 (every (k-1)-subset must be frequent), and a candidate's support
is counted by joining its items to the baskets -- so no order ever has all of
its item combinations enumerated, only the candidates it actually contains.
Orders with the same items are one basket with a weight: an item that most
orders hold is joined once for each different basket, not for each order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import materialized


def baskets(transactions: DataFrame, item_col: str) -> DataFrame:
    """Distinct (order_id, item) pairs."""
    return transactions.select("order_id", F.col(item_col).alias("item")).distinct()


def weighted_baskets(transactions: DataFrame, item_col: str) -> DataFrame:
    """(basket, item, weight) for each different set of items, weight = orders with exactly that set."""
    # Wrapped in a struct, a null item stays in its set.
    sets = (transactions.groupBy("order_id").agg(F.array_sort(F.collect_set(F.struct(F.col(item_col).alias("item")))).alias("items"))
            .groupBy("items").agg(F.count("*").alias("weight")).withColumn("basket", F.monotonically_increasing_id()))
    return sets.select("basket", F.explode("items.item").alias("item"), "weight")


def _pair_counts(basket: DataFrame, keep: DataFrame, basket_col: str = "order_id") -> DataFrame:
    """Orders per co-occurring pair (a < b) of the items in ``keep``.

    Pairs come only from orders that hold both items, and only among the
    kept (frequent) items of each order.
    """
    kept = basket.join(keep, "item")
    left, right = kept.withColumnRenamed("item", "a"), kept.select(basket_col, F.col("item").alias("b"))
    return (left.join(right, basket_col).where(F.col("a") < F.col("b"))
            .groupBy("a", "b").agg((F.sum("weight") if "weight" in basket.columns else F.count("*")).alias("orders")))


def _candidates(frequent: DataFrame, k: int) -> DataFrame:
    """Level-k candidates (k >= 3) from frequent (k-1)-sets sharing their first
    k-2 items (an equi-join on the prefix), pruned so that every
    (k-1)-subset is frequent."""
    left = frequent.select(F.col("items").alias("a"), F.slice("items", 1, k - 2).alias("_p"))
    right = frequent.select(F.col("items").alias("b"), F.slice("items", 1, k - 2).alias("_p"))
    joined = left.join(right, "_p").filter(F.element_at("a", k - 1) < F.element_at("b", k - 1))
    cands = joined.select(F.concat("a", F.slice("b", k - 1, 1)).alias("items"))
    subsets = cands.select("items", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("_drop"))
    subsets = subsets.select("items", F.filter("items", lambda x, i: i != F.col("_drop")).alias("_sub"))
    ok = subsets.join(frequent.select(F.col("items").alias("_sub")), "_sub") \
        .groupBy("items").agg(F.count(F.lit(1)).alias("_n"))
    return ok.filter(F.col("_n") == k).select("items")


def _count(candidates: DataFrame, basket: DataFrame, k: int) -> DataFrame:
    """Orders containing every item of each candidate."""
    cand_items = candidates.select("items", F.explode("items").alias("item"))
    hits = cand_items.join(basket, "item").groupBy("items", "basket") \
        .agg(F.count(F.lit(1)).alias("_m"), F.first("weight").alias("weight"))
    return hits.filter(F.col("_m") == k).groupBy("items").agg(F.sum("weight").alias("orders"))


def frequent_itemsets(transactions: DataFrame, item_col: str = "category",
                      min_support: float = 0.001, max_size: int | None = None) -> DataFrame:
    """Every item set contained in at least ``min_support`` of the orders.

    Columns: items (sorted array), size, orders, support.
    """
    basket = materialized(weighted_baskets(transactions, item_col))
    n_orders = basket.dropDuplicates(["basket"]).agg(F.sum("weight")).first()[0] or 0
    threshold = min_support * n_orders
    level = (basket.groupBy("item").agg(F.sum("weight").alias("orders"))
             .filter(F.col("orders") >= threshold)
             .select(F.array("item").alias("items"), "orders"))
    level = materialized(level)
    levels = [level]
    if max_size is None or max_size >= 2:
        keep = level.select(F.col("items")[0].alias("item"))
        level = materialized(_pair_counts(basket, keep, "basket").filter(F.col("orders") >= threshold)
                             .select(F.array("a", "b").alias("items"), "orders"))
        levels.append(level)
    k = 3
    while (max_size is None or k <= max_size) and level.limit(1).count() > 0:
        cands = _candidates(level, k)
        level = materialized(_count(cands, basket, k).filter(F.col("orders") >= threshold))
        levels.append(level)
        k += 1
    out = levels[0]
    for extra in levels[1:]:
        out = out.unionByName(extra)
    return out.select("items", F.size("items").alias("size"), "orders",
                      (F.col("orders") / F.lit(float(n_orders))).alias("support")) \
        .orderBy("size", F.desc("orders"), "items")


def top_pairs(transactions: DataFrame, item_col: str = "style", k: int = 100) -> DataFrame:
    """The k item pairs bought together in the most orders (exact).

    A pair occurs in at most as many orders as its rarer item.  Pairs are
    counted only among items at least as frequent as a threshold t; if the
    k-th best pair found still reaches t, no pair involving a rarer item can
    beat it and the answer is exact; otherwise t is lowered and the count
    repeated.  Each order contributes pairs of its frequent items only.
    """
    basket = materialized(baskets(transactions, item_col))
    counts = materialized(basket.groupBy("item").agg(F.count(F.lit(1)).alias("n")))
    ranked = [r["n"] for r in counts.orderBy(F.desc("n")).limit(4 * k + 2).collect()]
    t = ranked[-1] if len(ranked) > 2 * k else 1
    while True:
        keep = counts.filter(F.col("n") >= t).select("item")
        scored = _pair_counts(basket, keep).select(
            F.col("a").alias("style_a"), F.col("b").alias("style_b"), "orders")
        top = materialized(scored.orderBy(F.desc("orders"), "style_a", "style_b").limit(k))
        kth = top.agg(F.count(F.lit(1)).alias("c"), F.min("orders").alias("m")).first()
        if t <= 1 or (kth["c"] == k and kth["m"] >= t):
            return top.orderBy(F.desc("orders"), "style_a", "style_b")
        t = max(1, min(t - 1, kth["m"] or 1) if kth["c"] == k else t // 2)


# Reference SQL (DuckDB) for the style-pair ranking, by brute force.
PRODUCT_AFFINITY_SQL_TAIL = """,
style_baskets AS (SELECT DISTINCT order_id, style FROM transactions)
SELECT a.style AS style_a, b.style AS style_b, count(*) AS orders
FROM style_baskets a JOIN style_baskets b ON a.order_id = b.order_id AND a.style < b.style
GROUP BY 1, 2 ORDER BY orders DESC, style_a, style_b LIMIT 100"""
