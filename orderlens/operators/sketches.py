"""Approximate aggregates for dashboards over very large feeds.

Spark's HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna
(``percentile_approx``) sketches are mergeable, so they are built per input
partition and combined map-side: a hot month or state costs one small sketch
per partition, never a task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_monthly_customers(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers and orders per month (relative std. error ``rsd``)."""
    return (transactions.groupBy("year_month")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers"),
                 F.approx_count_distinct("order_id", rsd).cast("bigint").alias("approx_orders"))
            .orderBy("year_month"))


def approx_order_value_quantiles(transactions: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile of order totals per cleaned state.

    An order total is the sum of its lines within a state.  ``accuracy``
    bounds the rank error by n/accuracy (1000 gives 0.1%).
    """
    totals = (transactions.filter(F.col("ship_state") != "")
              .groupBy("ship_state", "order_id")
              .agg(F.sum("total_amount").alias("_total")))
    qs = F.percentile_approx(F.col("_total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (totals.groupBy(F.col("ship_state").alias("state"))
            .agg(F.count(F.lit(1)).alias("n_orders"), qs.alias("_q"))
            .select("state", "n_orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))
            .orderBy("state"))


def frequent_skus(transactions: DataFrame, support: float = 0.002) -> DataFrame:
    """Skus whose units reach ``support`` of all units, with their units.

    The per-sku totals are exact: summing is combined map-side, so the shuffle
    carries one row per sku and partition however many lines a sku has, and
    the result is within any error bound a sketch would allow.
    """
    per_sku = transactions.groupBy("sku").agg(F.sum("qty").alias("approx_units"))
    total = transactions.agg(F.sum("qty")).scalar()
    return (per_sku.filter(F.col("approx_units") >= F.lit(support) * total)
            .select("sku", F.col("approx_units").cast("bigint").alias("approx_units"))
            .orderBy(F.desc("approx_units"), "sku"))


def customer_summaries(transactions: DataFrame, log_entries: int = 16) -> DataFrame:
    """A theta sketch of the customers of every month and of every category.

    A sketch keeps the smallest hashes of its customers, 2 ** ``log_entries`` at most, so
    summaries can be stored, and later united and intersected.  The relative standard
    error is about 2 ** (-``log_entries`` / 2): 0.4 % as set.
    """
    groups = F.explode(F.array(F.struct(F.lit("month").alias("kind"), F.col("year_month").alias("value")),
                               F.struct(F.lit("category").alias("kind"), F.col("category").alias("value"))))
    lines = transactions.where(F.col("ship_postal_code").isNotNull())
    return (lines.select(groups.alias("group"), "customer_id").groupBy("group.kind", "group.value")
            .agg(F.theta_sketch_agg("customer_id", log_entries).alias("customers")))


def customer_overlap(summaries: DataFrame) -> DataFrame:
    """Customers that any two months or categories share, estimated from their summaries.

    The result has a row for each pair of groups, of which there are a few dozen.
    """
    a, b = (summaries.select(*[F.col(name).alias(f"{name}_{side}") for name in summaries.columns]) for side in "ab")
    pairs = a.join(b, F.struct("kind_a", "value_a") < F.struct("kind_b", "value_b"))
    return pairs.select(
        "kind_a", "value_a", "kind_b", "value_b",
        F.theta_sketch_estimate(F.theta_intersection("customers_a", "customers_b")).alias("approx_shared"),
        F.theta_sketch_estimate(F.theta_union("customers_a", "customers_b", F.lit(16))).alias("approx_either"))


# Reference SQL tail (DuckDB), appended to the cleaning views: exact totals
# meet any error bound the approximate version is allowed.
FREQUENT_SKUS_SQL_TAIL = """
SELECT sku, CAST(sum(qty) AS BIGINT) AS approx_units FROM transactions GROUP BY sku
HAVING sum(qty) >= 0.002 * (SELECT sum(qty) FROM transactions)
ORDER BY approx_units DESC, sku"""
