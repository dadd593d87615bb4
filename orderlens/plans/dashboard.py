"""Datasets behind the dashboard: treemap, hierarchy, sample, shares, cards.

These are small derivations of the report views.  Where a chart applies a
limit before a slicer (top products, treemap leaves), the limit comes first,
exactly as the chart shows it.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import month_label
from orderlens.functions.numeric import money, ratio_rounded, safe_divide
from orderlens.functions.sqltext import sql_money, sql_ratio_rounded
from orderlens.functions.text import default_label
from orderlens.operators.sampling import exact_sample
from orderlens.plans import reports

ROOT_LABEL = "All Categories"


def category_style_treemap(transactions: DataFrame, k: int = 60) -> DataFrame:
    """The k (category, style) pairs with the highest exact revenue."""
    return (transactions.groupBy("category", "style")
            .agg(F.sum("total_amount").cast("decimal(28,4)").alias("revenue"))
            .orderBy(F.desc("revenue"), "category", "style")
            .limit(k))


CUBE = ["year_month", "category", "state"]


def _groupings(combination: Column) -> Column:
    """A combination of month, category and state with each of them kept or left open (null)."""
    return F.array(*[F.struct(*[(combination[name] if chosen else F.lit(None).cast("string")).alias(name)
                                for name, chosen in zip(CUBE, kept)]) for kept in product((True, False), repeat=len(CUBE))])


def dashboard_cube(transactions: DataFrame) -> DataFrame:
    """Totals for every combination of month, category and state, null meaning all of them.

    Sums are rolled up from one row a combination.  For distinct counts, each order and
    customer is first reduced to its combinations and then counted once in every grouping
    that they fall into, so lines are shuffled twice, not once for each grouping.
    """
    lines = transactions.select("year_month", "category", F.col("ship_state").alias("state"), "order_id", "customer_id",
                                "qty", "total_amount")
    combination = F.struct(*CUBE).alias("combination")
    sums = (lines.groupBy(combination)
            .agg(F.count("*").alias("lines"), F.sum("qty").alias("units_sold"),
                 F.sum("total_amount").cast("decimal(38,4)").alias("revenue"))
            .select(F.explode(_groupings(F.col("combination"))).alias("group"), "lines", "units_sold", "revenue"))
    counts = [(lines.groupBy(owner).agg(F.collect_set(F.struct(*CUBE)).alias("found"))
               .select(F.explode(F.array_distinct(F.flatten(F.transform("found", _groupings)))).alias("group"))
               .groupBy("group").agg(F.count("*").alias(name)))
              for owner, name in (("order_id", "orders"), ("customer_id", "customers"))]
    merged = (sums.unionByName(counts[0], allowMissingColumns=True).unionByName(counts[1], allowMissingColumns=True)
              .groupBy("group").agg(*[F.sum(name).alias(name) for name in
                                      ("lines", "units_sold", "orders", "customers", "revenue")]))
    return merged.select(*[F.col("group")[name].alias(name) for name in CUBE], "lines", "units_sold", "orders", "customers",
                         money("revenue").alias("revenue"), ratio_rounded("revenue", "orders").alias("avg_order_value"))


def revenue_hierarchy(leaves: DataFrame, category: str = "") -> DataFrame:
    """Root, category and style nodes with parent links and summed values.

    ``leaves`` are treemap rows (already limited).  A non-empty ``category``
    keeps only that category's leaves and names the root after it.  The root
    is always present, with value 0 when no leaf is left.
    """
    if category:
        leaves = leaves.filter(F.col("category") == category)
    root_id = category or ROOT_LABEL
    root = leaves.agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,4)").alias("value")) \
        .select(F.lit(root_id).alias("node_id"), F.lit(root_id).alias("label"),
                F.lit("").alias("parent_id"), "value")
    categories = (leaves.groupBy("category").agg(F.sum("revenue").cast("decimal(28,4)").alias("value"))
                  .select(F.col("category").alias("node_id"), F.col("category").alias("label"),
                          F.lit(root_id).alias("parent_id"), "value"))
    styles = leaves.select(F.concat_ws("::", "category", "style").alias("node_id"),
                           F.col("style").alias("label"), F.col("category").alias("parent_id"),
                           F.col("revenue").cast("decimal(28,4)").alias("value"))
    return root.unionByName(categories).unionByName(styles)


def customers_scatter(customers: DataFrame, size: int = 4000, seed: int = 42) -> DataFrame:
    """All customers when there are at most ``size``, else exactly ``size``."""
    return exact_sample(
        customers.select("customer_id", "segment", "frequency", "monetary", "recency_days"),
        "customer_id", size, seed)


def segment_scatter_series(sample: DataFrame) -> DataFrame:
    """One sorted point list per segment of the (bounded) scatter sample."""
    ordered = F.sort_array(F.collect_list(F.struct("frequency", "monetary", "customer_id")))
    points = F.transform(ordered, lambda p: F.struct(
        p["customer_id"].alias("customer_id"), p["frequency"].alias("frequency"),
        p["monetary"].alias("monetary")))
    return (sample.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("n_points"), points.alias("points"))
            .orderBy("segment"))


def top_states(state_spend: DataFrame, k: int = 10) -> DataFrame:
    return state_spend.orderBy(F.desc("revenue"), "state").limit(k)


def top_cancellation_states(by_state: DataFrame, k: int = 15) -> DataFrame:
    return by_state.orderBy(F.desc("cancelled_orders"), "state").limit(k)


def top_anomalies(anomalous: DataFrame, k: int = 40) -> DataFrame:
    """The first k anomalies, with a missing segment or state shown as ''."""
    return (anomalous.orderBy(F.desc("spike_pct"), "customer_id").limit(k)
            .select("customer_id", F.coalesce("state", F.lit("")).alias("state"),
                    F.coalesce("segment", F.lit("")).alias("segment"), "n_orders",
                    "avg_order_value", "peak_order_value", "spike_pct"))


def category_product_slice(top: DataFrame, category: str = "") -> DataFrame:
    """Top products of one category, filtered after the global limit."""
    return top if not category else top.filter(F.col("category") == category)


def segment_counts(customers: DataFrame) -> DataFrame:
    return (customers.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(F.desc("customers"), "segment"))


def category_list(category_spend: DataFrame) -> DataFrame:
    """Categories for the slicer with their place in category_spend's order."""
    place = F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc_nulls_first("category")))  # few categories
    return category_spend.select("category", place.cast("int").alias("position")).orderBy("position")


def share_of_total(df: DataFrame, label: str, value: str, pct: str = "pct") -> DataFrame:
    """Each row's share of the column total, in percent (null when the total is 0)."""
    total = df.agg(F.sum(value).alias("_t")).select("_t").scalar()
    return df.withColumn(pct, F.lit(100.0) * safe_divide(F.col(value), total))


def country_revenue_share(country_spend: DataFrame) -> DataFrame:
    """Revenue share per country; a missing country is labelled ``Unknown``."""
    labelled = (country_spend.groupBy(default_label("country", "Unknown").alias("label"))
                .agg(F.sum("revenue").alias("revenue")))
    return share_of_total(labelled, "label", "revenue").orderBy(F.desc("revenue"), "label")


def segment_customer_share(segments: DataFrame) -> DataFrame:
    shares = share_of_total(segments.select("segment", F.col("customer_count").alias("customers")),
                            "segment", "customers")
    return shares.orderBy(F.desc("customers"), "segment")


def risk_summary(anomalous: DataFrame, kpis: DataFrame, by_state: DataFrame) -> DataFrame:
    """Headline cards of the risk page, in one row."""
    flagged = anomalous.agg(F.count(F.lit(1))).scalar()
    states = by_state.agg(F.count(F.lit(1)).alias("s"),
                          F.coalesce(F.sum("cancelled_orders"), F.lit(0)).alias("c"))
    return kpis.select(
        flagged.alias("flagged_customers"),
        "cancelled_orders", "cancellation_rate_pct",
        states.select("s").scalar().alias("states_with_cancellations"),
        states.select("c").scalar().cast("bigint").alias("cancelled_in_states"),
    )


def monthly_order_labels(monthly: DataFrame) -> DataFrame:
    return (monthly.select("year_month", month_label("year", "month").alias("label"), "orders")
            .orderBy("year_month"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

CATEGORY_STYLE_TREEMAP_SQL = reports.FEED_CTES_SQL + """
SELECT category, style, CAST(sum(total_amount) AS DECIMAL(28,4)) AS revenue
FROM transactions GROUP BY category, style ORDER BY revenue DESC, category, style LIMIT 60"""

REVENUE_HIERARCHY_SQL = reports.FEED_CTES_SQL + """,
leaves AS (
  SELECT category, style, CAST(sum(total_amount) AS DECIMAL(28,4)) AS revenue
  FROM transactions GROUP BY category, style ORDER BY revenue DESC, category, style LIMIT 60)
SELECT 'All Categories' AS node_id, 'All Categories' AS label, '' AS parent_id,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS value FROM leaves
UNION ALL
SELECT category, category, 'All Categories', CAST(sum(revenue) AS DECIMAL(28,4))
FROM leaves GROUP BY category
UNION ALL
SELECT category || '::' || style, style, category, revenue FROM leaves"""

CUSTOMERS_SCATTER_SQL = reports.CUSTOMERS_CTES_SQL + """
SELECT customer_id, segment, frequency, monetary, recency_days FROM customers
ORDER BY md5('42:' || customer_id), customer_id LIMIT 4000"""

SEGMENT_SCATTER_SERIES_SQL = reports.CUSTOMERS_CTES_SQL + """,
sample AS (SELECT customer_id, segment, frequency, monetary FROM customers
           ORDER BY md5('42:' || customer_id), customer_id LIMIT 4000)
SELECT segment, count(*) AS n_points,
       list({'customer_id': customer_id, 'frequency': frequency, 'monetary': monetary}
            ORDER BY frequency, monetary, customer_id) AS points
FROM sample GROUP BY segment ORDER BY segment"""

TOP_STATES_SQL = reports.STATE_SPEND_SQL + "\nLIMIT 10"

TOP_CANCELLATION_STATES_SQL = reports.CANCELLATION_BY_STATE_SQL + "\nLIMIT 15"

TOP_ANOMALIES_SQL = f"""
SELECT customer_id, coalesce(state, '') AS state, coalesce(segment, '') AS segment, n_orders,
       avg_order_value, peak_order_value, spike_pct
FROM ({reports.ANOMALOUS_CUSTOMERS_SQL})
ORDER BY spike_pct DESC, customer_id LIMIT 40"""

CATEGORY_PRODUCT_SLICE_SQL = reports.TOP_PRODUCTS_SQL

SEGMENT_COUNTS_SQL = reports.CUSTOMERS_CTES_SQL + """
SELECT segment, count(*) AS customers FROM customers GROUP BY segment
ORDER BY customers DESC, segment"""

CATEGORY_LIST_SQL = f"""
SELECT category, CAST(row_number() OVER (ORDER BY revenue DESC, category) AS INTEGER) AS position
FROM ({reports.CATEGORY_SPEND_SQL}) ORDER BY position"""

COUNTRY_REVENUE_SHARE_SQL = f"""
SELECT label, revenue, 100.0 * revenue / nullif(sum(revenue) OVER (), 0) AS pct
FROM (SELECT coalesce(nullif(country, ''), 'Unknown') AS label, sum(revenue) AS revenue
      FROM ({reports.COUNTRY_SPEND_SQL}) GROUP BY 1)
ORDER BY revenue DESC, label"""

SEGMENT_CUSTOMER_SHARE_SQL = f"""
SELECT segment, customer_count AS customers,
       100.0 * customer_count / nullif(sum(customer_count) OVER (), 0) AS pct
FROM ({reports.CUSTOMER_SEGMENTS_SQL}) ORDER BY customers DESC, segment"""

RISK_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM ({reports.ANOMALOUS_CUSTOMERS_SQL})) AS flagged_customers,
       k.cancelled_orders, k.cancellation_rate_pct,
       (SELECT count(*) FROM ({reports.CANCELLATION_BY_STATE_SQL})) AS states_with_cancellations,
       (SELECT CAST(coalesce(sum(cancelled_orders), 0) AS BIGINT)
        FROM ({reports.CANCELLATION_BY_STATE_SQL})) AS cancelled_in_states
FROM ({reports.KPIS_SQL}) k"""

MONTHLY_ORDER_LABELS_SQL = f"""
SELECT year_month, strftime(make_date(year, month, 1), '%b %Y') AS label, orders
FROM ({reports.MONTHLY_REVENUE_SQL}) ORDER BY year_month"""

DASHBOARD_CUBE_SQL = reports.FEED_CTES_SQL + f"""
SELECT year_month, category, ship_state AS state, count(*) AS lines, CAST(sum(qty) AS BIGINT) AS units_sold,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       {sql_money("sum(total_amount)")} AS revenue,
       {sql_ratio_rounded("sum(total_amount)", "count(DISTINCT order_id)")} AS avg_order_value
FROM transactions GROUP BY CUBE (year_month, category, ship_state)"""
