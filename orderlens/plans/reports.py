"""The ten report views and the products table.

Each report is a function of the stored tables (transactions, customers,
products, cancelled_orders).  Money is summed exactly as decimals and only
the final value is rounded half away from zero and reported as a double.
Every ``ORDER BY`` has a key tie-breaker, so limits are deterministic.
Distinct counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import money, ratio_rounded
from orderlens.functions.sqltext import sql_money, sql_ratio_rounded
from orderlens.operators.cleaning import FEED_CTES_SQL

# ---------------------------------------------------------------------------
# Products
# ---------------------------------------------------------------------------


def product_summary(transactions: DataFrame) -> DataFrame:
    """Units, exact revenue and distinct orders per (sku, style, category)."""
    return (transactions.groupBy("sku", "style", "category")
            .agg(F.sum("qty").alias("units_sold"),
                 F.sum("total_amount").cast("decimal(28,4)").alias("revenue"),
                 F.countDistinct("order_id").alias("orders")))


def monthly_revenue(transactions: DataFrame) -> DataFrame:
    """Revenue, distinct orders and customers, and average order value per month."""
    agg = (transactions.groupBy("year_month", "year", "month")
           .agg(F.sum("total_amount").alias("_revenue"),
                F.countDistinct("order_id").alias("orders"),
                F.countDistinct("customer_id").alias("customers")))
    return (agg.select("year_month", "year", "month", money("_revenue").alias("revenue"),
                       "orders", "customers",
                       ratio_rounded("_revenue", "orders").alias("avg_order_value"))
            .orderBy("year_month"))


def customer_segments(customers: DataFrame) -> DataFrame:
    """Customers, total and average spend, frequency and recency per segment."""
    agg = (customers.groupBy("segment")
           .agg(F.count(F.lit(1)).alias("customer_count"),
                F.sum("monetary").alias("_spend"),
                F.sum("frequency").alias("_frequency"),
                F.sum("recency_days").alias("_recency")))
    return (agg.select("segment", "customer_count",
                       money("_spend").alias("total_spend"),
                       ratio_rounded("_spend", "customer_count").alias("avg_spend"),
                       ratio_rounded("_frequency", "customer_count").alias("avg_frequency"),
                       ratio_rounded("_recency", "customer_count").alias("avg_recency_days"))
            .orderBy(F.desc("total_spend"), "segment"))


def top_products(products: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the highest rounded revenue."""
    return (products.select("sku", "style", "category", "units_sold", "orders",
                            money("revenue").alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc_nulls_first("sku"), F.asc_nulls_first("style"),
                     F.asc_nulls_first("category"))
            .limit(k))


def _place_spend(transactions: DataFrame, key: str, alias: str) -> DataFrame:
    return (transactions.groupBy(F.col(key).alias(alias))
            .agg(F.countDistinct("order_id").alias("orders"),
                 F.countDistinct("customer_id").alias("customers"),
                 money(F.sum("total_amount")).alias("revenue")))


def country_spend(transactions: DataFrame) -> DataFrame:
    """Orders, customers and revenue per shipping country (null is a group)."""
    return (_place_spend(transactions, "ship_country", "country")
            .orderBy(F.desc("revenue"), F.asc_nulls_last("country")))


def known_state(c: str = "ship_state"):
    return F.col(c).isNotNull() & (F.col(c) != "")


def state_spend(transactions: DataFrame) -> DataFrame:
    """Orders, customers and revenue per cleaned state; ``Nan`` is a group."""
    return (_place_spend(transactions.filter(known_state()), "ship_state", "state")
            .orderBy(F.desc("revenue"), "state"))


def category_spend(transactions: DataFrame) -> DataFrame:
    """Units, distinct orders and revenue per cleaned category."""
    return (transactions.groupBy("category")
            .agg(F.sum("qty").alias("units_sold"),
                 F.countDistinct("order_id").alias("orders"),
                 money(F.sum("total_amount")).alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc_nulls_first("category")))


def order_totals(transactions: DataFrame) -> DataFrame:
    """Summed lines per (customer_id, order_id)."""
    return (transactions.groupBy("customer_id", "order_id")
            .agg(F.sum("total_amount").alias("order_total")))


def customer_order_stats(transactions: DataFrame) -> DataFrame:
    """Per customer (``<NA>`` included): orders, total, mean and largest order.

    The (customer, order) level spreads a busy customer over many tasks; the
    customer level then combines map-side.
    """
    return (order_totals(transactions).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum("order_total").cast("decimal(28,4)").alias("total_spend"),
                 F.max("order_total").cast("decimal(28,4)").alias("max_order"))
            .select("customer_id", "n_orders", "total_spend",
                    (F.col("total_spend").cast("double") / F.col("n_orders")).alias("avg_order"),
                    "max_order"))


def anomalous_customers(transactions: DataFrame, customers: DataFrame,
                        threshold_pct: int = 200, k: int = 100) -> DataFrame:
    """Customers whose largest order is at least (100 + threshold)% of their mean.

    The test is exact and division-free: ``100 * peak * n >= (100 + t) * total``.
    """
    stats = customer_order_stats(transactions)
    total, n, peak = F.col("total_spend"), F.col("n_orders"), F.col("max_order")
    flagged = stats.filter((n >= 2) & (total > 0)
                           & (F.lit(100) * peak * n >= F.lit(100 + threshold_pct) * total))
    spike = ratio_rounded((peak * n - total) * 100, total, 1)
    scored = flagged.select(
        "customer_id", "n_orders",
        ratio_rounded(total, n).alias("avg_order_value"),
        money(peak).alias("peak_order_value"),
        spike.alias("spike_pct")).orderBy(F.desc("spike_pct"), "customer_id").limit(k)
    lookup = customers.select("customer_id", "segment", "state", "is_high_value")
    return (scored.join(lookup, "customer_id", "left")
            .select("customer_id", "n_orders", "avg_order_value", "peak_order_value",
                    "spike_pct", "segment", "state", "is_high_value")
            .orderBy(F.desc("spike_pct"), "customer_id"))


def cancellation_by_state(cancelled: DataFrame) -> DataFrame:
    """Cancelled lines and amount per raw state spelling (no trimming, case kept)."""
    return (cancelled.filter(known_state())
            .groupBy(F.col("ship_state").alias("state"))
            .agg(F.count(F.lit(1)).alias("cancelled_orders"),
                 money(F.sum("amount")).alias("cancelled_amount"))
            .orderBy(F.desc("cancelled_orders"), "state"))


def kpis(transactions: DataFrame, cancelled: DataFrame) -> DataFrame:
    """One-row summary: revenue, orders, customers, average order value,
    cancelled lines and cancellation rate (lines over orders + lines).

    Order ids are never null, so the mean over per-order totals equals total
    revenue over distinct orders; one aggregate per table suffices.
    """
    tx = transactions.agg(F.sum("total_amount").alias("_revenue"),
                          F.countDistinct("order_id").alias("total_orders"),
                          F.countDistinct("customer_id").alias("unique_customers"))
    cx = cancelled.agg(F.count(F.lit(1)).alias("cancelled_orders"))
    cancelled_n = cx.select("cancelled_orders").scalar()
    return tx.select(
        money("_revenue").alias("total_revenue"),
        "total_orders", "unique_customers",
        ratio_rounded("_revenue", "total_orders").alias("avg_order_value"),
        cancelled_n.alias("cancelled_orders"),
        ratio_rounded(F.lit(100) * cancelled_n, F.col("total_orders") + cancelled_n)
        .alias("cancellation_rate_pct"),
    )


def top_customers(customers: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with the highest rounded spend, whatever their flag."""
    return (customers.select("customer_id", "state", "city", "segment", "frequency",
                             money("monetary").alias("monetary"), "recency_days", "rfm_score")
            .orderBy(F.desc("monetary"), "customer_id")
            .limit(k))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  CUSTOMERS_CTES_SQL extends the cleaning views with
# the scored customers table.
# ---------------------------------------------------------------------------

CUSTOMERS_CTES_SQL = FEED_CTES_SQL + """,
cust_base AS (
  SELECT customer_id, max(date) AS last_date, count(DISTINCT order_id) AS frequency,
         CAST(sum(total_amount) AS DECIMAL(28,4)) AS monetary,
         arg_min(ship_country, row_order) FILTER (WHERE ship_country IS NOT NULL) AS country,
         arg_min(ship_state, row_order) FILTER (WHERE ship_state IS NOT NULL) AS state,
         arg_min(ship_city, row_order) FILTER (WHERE ship_city IS NOT NULL) AS city
  FROM transactions WHERE ship_postal_code IS NOT NULL
  GROUP BY customer_id
),
cust_ranked AS (
  SELECT *,
    row_number() OVER (ORDER BY recency_days, customer_id) AS r_rank,
    row_number() OVER (ORDER BY frequency, customer_id) AS f_rank,
    row_number() OVER (ORDER BY monetary, customer_id) AS m_rank,
    count(*) OVER () AS n
  FROM (SELECT *, CAST(((SELECT max(last_date) FROM cust_base) + 1) - last_date AS INTEGER)
                  AS recency_days FROM cust_base)
),
cust_cutoff AS (
  SELECT max(CASE WHEN m_rank = lo THEN monetary END)
         + (max(CASE WHEN m_rank = hi THEN monetary END)
            - max(CASE WHEN m_rank = lo THEN monetary END)) * max(frac) / 5 AS cutoff
  FROM (SELECT *, (4 * (n - 1)) // 5 + 1 AS lo,
               (4 * (n - 1)) // 5 + 1 + CASE WHEN (4 * (n - 1)) % 5 = 0 THEN 0 ELSE 1 END AS hi,
               (4 * (n - 1)) % 5 AS frac
        FROM cust_ranked)
  WHERE m_rank = lo OR m_rank = hi
),
cust_scored AS (
  SELECT *,
    CAST(6 - CASE WHEN n = 1 THEN 3 ELSE greatest(1, (5 * (r_rank - 1) + n - 2) // (n - 1)) END AS INTEGER) AS r_score,
    CAST(CASE WHEN n = 1 THEN 3 ELSE greatest(1, (5 * (f_rank - 1) + n - 2) // (n - 1)) END AS INTEGER) AS f_score,
    CAST(CASE WHEN n = 1 THEN 3 ELSE greatest(1, (5 * (m_rank - 1) + n - 2) // (n - 1)) END AS INTEGER) AS m_score
  FROM cust_ranked
),
customers AS (
  SELECT customer_id, recency_days, frequency, monetary, country, state, city,
    r_score, f_score, m_score,
    CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score,
    CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total,
    CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
         WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
         WHEN r_score >= 4 AND f_score <= 2 THEN 'New / Promising'
         WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
         WHEN r_score <= 2 AND f_score <= 2 THEN 'Lost'
         ELSE 'Potential' END AS segment,
    CAST(monetary >= (SELECT cutoff FROM cust_cutoff) AS INTEGER) AS is_high_value
  FROM cust_scored
),
products AS (
  SELECT sku, style, category, sum(qty) AS units_sold,
         CAST(sum(total_amount) AS DECIMAL(28,4)) AS revenue, count(DISTINCT order_id) AS orders
  FROM transactions GROUP BY sku, style, category
),
cust_order_stats AS (
  SELECT customer_id, count(*) AS n_orders, CAST(sum(order_total) AS DECIMAL(28,4)) AS total_spend,
         CAST(max(order_total) AS DECIMAL(28,4)) AS max_order
  FROM (SELECT customer_id, order_id, sum(total_amount) AS order_total
        FROM transactions GROUP BY customer_id, order_id)
  GROUP BY customer_id
)"""

CUSTOMER_RFM_SQL = CUSTOMERS_CTES_SQL + "\nSELECT * FROM customers"

PRODUCT_SUMMARY_SQL = CUSTOMERS_CTES_SQL + "\nSELECT * FROM products"

MONTHLY_REVENUE_SQL = FEED_CTES_SQL + f"""
SELECT year_month, year, month, {sql_money("revenue")} AS revenue, orders, customers,
       {sql_ratio_rounded("revenue", "orders")} AS avg_order_value
FROM (SELECT year_month, year, month, sum(total_amount) AS revenue,
             count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
      FROM transactions GROUP BY year_month, year, month)
ORDER BY year_month"""

CUSTOMER_SEGMENTS_SQL = CUSTOMERS_CTES_SQL + f"""
SELECT segment, customer_count, {sql_money("spend")} AS total_spend,
       {sql_ratio_rounded("spend", "customer_count")} AS avg_spend,
       {sql_ratio_rounded("freq", "customer_count")} AS avg_frequency,
       {sql_ratio_rounded("rec", "customer_count")} AS avg_recency_days
FROM (SELECT segment, count(*) AS customer_count, sum(monetary) AS spend,
             sum(frequency) AS freq, sum(recency_days) AS rec
      FROM customers GROUP BY segment)
ORDER BY total_spend DESC, segment"""

TOP_PRODUCTS_SQL = CUSTOMERS_CTES_SQL + f"""
SELECT sku, style, category, units_sold, orders, {sql_money("revenue")} AS revenue
FROM products ORDER BY revenue DESC, sku NULLS FIRST, style NULLS FIRST, category NULLS FIRST LIMIT 20"""

COUNTRY_SPEND_SQL = FEED_CTES_SQL + f"""
SELECT ship_country AS country, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, {sql_money("sum(total_amount)")} AS revenue
FROM transactions GROUP BY ship_country ORDER BY revenue DESC, country NULLS LAST"""

STATE_SPEND_SQL = FEED_CTES_SQL + f"""
SELECT ship_state AS state, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, {sql_money("sum(total_amount)")} AS revenue
FROM transactions WHERE ship_state IS NOT NULL AND ship_state <> ''
GROUP BY ship_state ORDER BY revenue DESC, state"""

CATEGORY_SPEND_SQL = FEED_CTES_SQL + f"""
SELECT category, sum(qty) AS units_sold, count(DISTINCT order_id) AS orders,
       {sql_money("sum(total_amount)")} AS revenue
FROM transactions GROUP BY category ORDER BY revenue DESC, category"""

CUSTOMER_ORDER_STATS_SQL = CUSTOMERS_CTES_SQL + """
SELECT customer_id, n_orders, total_spend, CAST(total_spend AS DOUBLE) / n_orders AS avg_order,
       max_order
FROM cust_order_stats"""

ANOMALOUS_CUSTOMERS_SQL = CUSTOMERS_CTES_SQL + f"""
SELECT s.customer_id, n_orders,
       {sql_ratio_rounded("total_spend", "n_orders")} AS avg_order_value,
       {sql_money("max_order")} AS peak_order_value,
       {sql_ratio_rounded("(max_order * n_orders - total_spend) * 100", "total_spend", 1)} AS spike_pct,
       c.segment, c.state, c.is_high_value
FROM cust_order_stats s LEFT JOIN customers c ON s.customer_id = c.customer_id
WHERE n_orders >= 2 AND total_spend > 0 AND 100 * max_order * n_orders >= 300 * total_spend
ORDER BY spike_pct DESC, s.customer_id LIMIT 100"""

CANCELLATION_BY_STATE_SQL = FEED_CTES_SQL + f"""
SELECT ship_state AS state, count(*) AS cancelled_orders,
       {sql_money("sum(amount)")} AS cancelled_amount
FROM cancelled_orders WHERE ship_state IS NOT NULL AND ship_state <> ''
GROUP BY ship_state ORDER BY cancelled_orders DESC, state"""

KPIS_SQL = FEED_CTES_SQL + f"""
SELECT {sql_money("revenue")} AS total_revenue, total_orders, unique_customers,
       {sql_ratio_rounded("revenue", "total_orders")} AS avg_order_value,
       cancelled AS cancelled_orders,
       {sql_ratio_rounded("100 * cancelled", "total_orders + cancelled")} AS cancellation_rate_pct
FROM (SELECT sum(total_amount) AS revenue, count(DISTINCT order_id) AS total_orders,
             count(DISTINCT customer_id) AS unique_customers,
             (SELECT count(*) FROM cancelled_orders) AS cancelled
      FROM transactions)"""

TOP_CUSTOMERS_SQL = CUSTOMERS_CTES_SQL + f"""
SELECT customer_id, state, city, segment, frequency, {sql_money("monetary")} AS monetary,
       recency_days, rfm_score
FROM customers ORDER BY monetary DESC, customer_id LIMIT 20"""
