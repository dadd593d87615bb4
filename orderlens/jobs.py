"""One function per query: ``(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the input tables as Parquet
(``order_lines``, ``status_updates``, ``sku_listings``, ``pin_directory``).
Each function reads what it needs and returns a lazy DataFrame; nothing is
collected.  Jobs that store tables write under a new folder inside the
cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import cleaning, itemsets, rfm, sketches
from orderlens.plans import analysis, dashboard, fulfilment, migration, models, places, recommendations, refresh, reports
from orderlens.session import materialized, scratch_path, shared_dir
from orderlens.sources import store
from orderlens.sources.catalog import read_table
from orderlens.sources.feed import raw_feed
from orderlens.streaming.status_stream import latest_status_batch


class Workload:
    """The derived tables of one data folder, built lazily and reused."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def parse_once(self) -> Workload:
        """Store the parsed feed, for jobs that read transactions and cancelled
        lines several times."""
        parsed = materialized(cleaning.parse_feed(self.raw).withColumn("_disposition", cleaning.disposition()), "feed")
        self._cache["transactions"] = cleaning.transactions_from(parsed.filter(F.col("_disposition") == "kept"))
        self._cache["cancelled"] = cleaning.cancelled_from(parsed.filter(F.col("_disposition") == "cancelled"))
        return self

    @property
    def raw(self) -> DataFrame:
        return self._get("raw", lambda: raw_feed(self.spark, self.data_dir))

    @property
    def transactions(self) -> DataFrame:
        return self._get("transactions", lambda: cleaning.clean_transactions(self.raw))

    @property
    def cancelled(self) -> DataFrame:
        return self._get("cancelled", lambda: cleaning.cancelled_lines(self.raw))

    @property
    def customers(self) -> DataFrame:
        return self._get("customers", lambda: rfm.customer_rfm(self.transactions))

    def table(self, name: str) -> DataFrame:
        return self._get("table:" + name, lambda: read_table(self.spark, self.data_dir, name))

    @property
    def products(self) -> DataFrame:
        return self._get("products", lambda: reports.product_summary(self.transactions))


# --- ingest and core tables -------------------------------------------------
# The table-building queries store their table, which replaces the one of an
# earlier run for every reader, and return the stored rows.

def warehouse_path(spark: SparkSession, data_dir: str) -> str:
    """Where the tables built from a data folder are kept: the same place on every run."""
    return f"{shared_dir(spark)}/orderlens-tables/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def _stored(spark: SparkSession, data_dir: str, df: DataFrame, table: str) -> DataFrame:
    warehouse = warehouse_path(spark, data_dir)
    store.write_layout(df, warehouse, table)
    return store.read_stored(spark, warehouse, table, df.columns)


def raw_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order feed as text: NA tokens nulled, headers normalised, the dump index as row_order."""
    return Workload(spark, data_dir).raw


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the transactions table: valid, non-cancelled, positive, tidied lines."""
    return _stored(spark, data_dir, Workload(spark, data_dir).transactions, "transactions")


def cancelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the cancelled_orders table: cancelled lines with their raw text."""
    return _stored(spark, data_dir, Workload(spark, data_dir).cancelled, "cancelled_orders")


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the customers table: RFM metrics, quintile scores, segment, high-value flag."""
    return _stored(spark, data_dir, Workload(spark, data_dir).customers, "customers")


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the products table: units, revenue and distinct orders per product."""
    return _stored(spark, data_dir, Workload(spark, data_dir).products, "products")


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every feed row the cleaning drops, with the first reason that applies."""
    return _stored(spark, data_dir, cleaning.feed_quarantine(Workload(spark, data_dir).raw), "feed_quarantine")


# --- the ten report views ---------------------------------------------------

def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, distinct orders and customers and average order value per month."""
    return reports.monthly_revenue(Workload(spark, data_dir).transactions)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, total and average spend, frequency and recency per RFM segment."""
    return reports.customer_segments(Workload(spark, data_dir).customers)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 products with the highest revenue."""
    return reports.top_products(Workload(spark, data_dir).products)


def country_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and customers and revenue per shipping country (null included)."""
    return reports.country_spend(Workload(spark, data_dir).transactions)


def state_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and customers and revenue per cleaned shipping state."""
    return reports.state_spend(Workload(spark, data_dir).transactions)


def category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, distinct orders and revenue per cleaned category."""
    return reports.category_spend(Workload(spark, data_dir).transactions)


def anomalous_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose largest order is at least three times their mean, top 100 by spike."""
    orders = materialized(rfm.order_rollup(Workload(spark, data_dir).transactions), "orders")
    return reports.anomalous_customers(orders, rfm.customer_rfm(orders))


def cancellation_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled lines and amount per raw shipping-state spelling."""
    return reports.cancellation_by_state(Workload(spark, data_dir).cancelled)


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary: revenue, orders, customers, average order, cancelled lines and rate."""
    w = Workload(spark, data_dir)
    return reports.kpis(w.transactions, w.cancelled)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 customers with the highest spend."""
    return reports.top_customers(Workload(spark, data_dir).customers)


def customer_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: number, total, mean and largest of its order totals."""
    return reports.customer_order_stats(Workload(spark, data_dir).transactions)


def high_value_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact interpolated 80th-percentile spend and how many customers reach it."""
    return rfm.high_value_cutoff(*rfm.customer_rfm_with_cutoff(Workload(spark, data_dir).transactions))


# --- dashboard datasets -----------------------------------------------------

def category_style_treemap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 60 (category, style) pairs with the highest revenue."""
    return dashboard.category_style_treemap(Workload(spark, data_dir).transactions)


def revenue_hierarchy(spark: SparkSession, data_dir: str, category: str = "") -> DataFrame:
    """Root, category and style nodes of the revenue treemap, optionally for one category."""
    leaves = dashboard.category_style_treemap(Workload(spark, data_dir).transactions)
    return dashboard.revenue_hierarchy(leaves, category)


def customers_scatter(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """All customers, or a repeatable sample of exactly 4,000, for the spend scatter."""
    return dashboard.customers_scatter(Workload(spark, data_dir).customers, seed=seed)


def segment_scatter_series(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The scatter sample as one sorted point list per segment."""
    sample = dashboard.customers_scatter(Workload(spark, data_dir).customers, seed=seed)
    return dashboard.segment_scatter_series(sample)


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten states with the highest revenue."""
    return dashboard.top_states(reports.state_spend(Workload(spark, data_dir).transactions))


def top_cancellation_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 raw state spellings with the most cancelled lines."""
    return dashboard.top_cancellation_states(
        reports.cancellation_by_state(Workload(spark, data_dir).cancelled))


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 40 largest order spikes, with blank labels for missing segment or state."""
    return dashboard.top_anomalies(anomalous_customers(spark, data_dir))


def category_product_slice(spark: SparkSession, data_dir: str, category: str = "") -> DataFrame:
    """Top products of one category, filtered after the global top-20 limit."""
    top = reports.top_products(Workload(spark, data_dir).products)
    return dashboard.category_product_slice(top, category)


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored customers per segment, largest first."""
    return dashboard.segment_counts(Workload(spark, data_dir).customers)


def category_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories in revenue order with their position, for the product slicer."""
    return dashboard.category_list(reports.category_spend(Workload(spark, data_dir).transactions))


def country_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's share of revenue (missing country as Unknown)."""
    return dashboard.country_revenue_share(
        reports.country_spend(Workload(spark, data_dir).transactions))


def segment_customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's share of scored customers."""
    return dashboard.segment_customer_share(
        reports.customer_segments(Workload(spark, data_dir).customers))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and distinct counts for every combination of month, category and state."""
    return dashboard.dashboard_cube(Workload(spark, data_dir).transactions)


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk-page cards: flagged customers, cancellations, rate and states with cancellations."""
    w = Workload(spark, data_dir).parse_once()
    return dashboard.risk_summary(reports.anomalous_customers(w.transactions, w.customers),
                                  reports.kpis(w.transactions, w.cancelled),
                                  reports.cancellation_by_state(w.cancelled))


def monthly_order_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per month with labels such as 'Apr 2022'."""
    return dashboard.monthly_order_labels(
        reports.monthly_revenue(Workload(spark, data_dir).transactions))


# --- further analyses -------------------------------------------------------

def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, distinct orders and revenue per day of the week."""
    return analysis.weekday_revenue(Workload(spark, data_dir).transactions)


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, distinct orders and revenue per (month, category)."""
    return analysis.monthly_category_revenue(Workload(spark, data_dir).transactions)


def fulfilment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, distinct orders and revenue per (fulfilment channel, business flag)."""
    return analysis.fulfilment_mix(Workload(spark, data_dir).transactions)


def category_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled share of lines per category."""
    w = Workload(spark, data_dir)
    return analysis.category_cancellation_rate(w.transactions, w.cancelled)


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and longest gap between a customer's purchase days."""
    return analysis.purchase_intervals(Workload(spark, data_dir).transactions)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention of first-order-month cohorts."""
    return analysis.cohort_retention(Workload(spark, data_dir).transactions)


def daily_revenue_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders and revenue with a trailing seven-day revenue."""
    return analysis.daily_revenue_rolling(Workload(spark, data_dir).transactions)


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and revenue per month that reached the feed after the month closed."""
    lines = cleaning.kept_lines(Workload(spark, data_dir).raw, extra_columns=["exported_at"])
    return analysis.late_line_report(lines)


def state_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw state spellings grouped by a case- and space-insensitive form."""
    return analysis.state_name_variants(Workload(spark, data_dir).raw)


def canonical_state_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """State spend by the postal directory's state for each customer's postal code."""
    w = Workload(spark, data_dir)
    return analysis.canonical_state_spend(w.transactions, w.table("pin_directory"))


def unlisted_sku_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold lines whose sku matches no listing."""
    w = Workload(spark, data_dir)
    return analysis.unlisted_sku_lines(w.transactions, w.table("sku_listings"))


def price_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sold line with the list price in force on its order date and the discount."""
    w = Workload(spark, data_dir)
    return analysis.price_at_order(w.transactions, w.table("sku_listings"))


def current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest listing of every sku and how many listings it has had."""
    return analysis.current_listings(Workload(spark, data_dir).table("sku_listings"))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of feed rows equal in everything but row_order."""
    return analysis.duplicate_lines(Workload(spark, data_dir).raw)


def promotion_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, distinct orders and revenue per promotion code."""
    lines = cleaning.kept_lines(Workload(spark, data_dir).raw, extra_columns=["promotion_ids"])
    return analysis.promotion_revenue(lines)


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls and distinct values of every feed column."""
    return analysis.feed_profile(Workload(spark, data_dir).raw)


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned or rejected lines and their share per category."""
    return analysis.return_rate_by_category(Workload(spark, data_dir).transactions)


def size_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, distinct orders and revenue per (category, size)."""
    lines = cleaning.kept_lines(Workload(spark, data_dir).raw, extra_columns=["size"])
    return analysis.size_mix(lines)


def update_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courier events per carrier with their arrival lag in hours."""
    return analysis.update_arrival_lag(Workload(spark, data_dir).table("status_updates"))


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from order to delivery per carrier and destination zone."""
    w = Workload(spark, data_dir)
    return fulfilment.delivery_performance(w.transactions, w.table("status_updates"), w.table("pin_directory"))


def realised_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of each month's booked revenue, by the courier updates that followed."""
    w = Workload(spark, data_dir)
    return fulfilment.realised_revenue(cleaning.kept_lines(w.raw, extra_columns=["exported_at"]),
                                       latest_status_batch(w.table("status_updates")))


def status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines in each courier status at every day's end."""
    return fulfilment.status_backlog(Workload(spark, data_dir).table("status_updates"))


def repaired_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and cancellations per real state, misspelt names repaired."""
    w = Workload(spark, data_dir)
    return places.repaired_state_report(w.raw, w.table("pin_directory"))


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales in the 30 days before and after every change of a list price."""
    w = Workload(spark, data_dir)
    return analysis.price_change_effect(w.transactions, w.table("sku_listings"))


# --- approximate and mined summaries ----------------------------------------

def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers and orders per month (HyperLogLog)."""
    return sketches.approx_monthly_customers(Workload(spark, data_dir).transactions)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order totals per state."""
    return sketches.approx_order_value_quantiles(Workload(spark, data_dir).transactions)


def frequent_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skus whose units reach 0.2% of all units."""
    return sketches.frequent_skus(Workload(spark, data_dir).transactions)


def customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated customers that any two months or categories share, from stored summaries."""
    warehouse = warehouse_path(spark, data_dir)
    store.write_layout(sketches.customer_summaries(Workload(spark, data_dir).transactions), warehouse, "customer_summaries")
    return sketches.customer_overlap(store.read_stored(spark, warehouse, "customer_summaries"))


def category_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.001) -> DataFrame:
    """Category sets bought together in at least min_support of the orders (Apriori)."""
    return itemsets.frequent_itemsets(Workload(spark, data_dir).transactions, "category", min_support)


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 style pairs bought together in the most orders."""
    return itemsets.top_pairs(Workload(spark, data_dir).transactions, "style", 100)


# --- batch refresh, export and stored layout --------------------------------
# These write under a new folder inside the cluster's shared folder.

def order_feed_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four stored tables and report views; rows stored per table."""
    warehouse = warehouse_path(spark, data_dir)
    return refresh.order_feed_refresh(spark, Workload(spark, data_dir).raw, warehouse)


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report views as CSV and a JSON bundle; records per dataset."""
    warehouse = warehouse_path(spark, data_dir)
    refresh.order_feed_refresh(spark, Workload(spark, data_dir).raw, warehouse)
    tables = refresh.stored_tables(spark, warehouse)
    return refresh.report_export(spark, tables, scratch_path(spark, "export"))


def partitioned_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all four tables in their lookup layouts; rows per month partition
    of the stored transactions."""
    warehouse = warehouse_path(spark, data_dir)
    refresh.order_feed_refresh(spark, Workload(spark, data_dir).raw, warehouse).collect()
    return store.rows_per_partition(store.read_stored(spark, warehouse, "transactions"), "year_month")


def order_lookup(spark: SparkSession, data_dir: str, order_id: str | None = None) -> DataFrame:
    """All stored lines of one order, by default of the one with most lines."""
    warehouse = warehouse_path(spark, data_dir)
    w = Workload(spark, data_dir)
    for table, df in (("transactions", w.transactions), ("cancelled_orders", w.cancelled)):
        store.write_layout(df, warehouse, table)
    return refresh.order_lines({table: store.read_stored(spark, warehouse, table)
                                for table in ("transactions", "cancelled_orders")}, order_id)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving between segments from one month-end scoring to the next."""
    return migration.segment_migration(Workload(spark, data_dir).parse_once().transactions)


# --- learned models ---------------------------------------------------------

def rfm_kmeans_segments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """k-means clusters of customers on scaled recency, frequency and spend."""
    return models.rfm_kmeans_segments(Workload(spark, data_dir).customers, k=k)


def cancellation_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated line with a learned probability of cancellation."""
    return models.cancellation_propensity(Workload(spark, data_dir).raw)


def churn_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with a learned probability of not ordering within 90 days."""
    return models.churn_propensity(Workload(spark, data_dir).transactions)


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's expected spend in the next 90 days, with a backtest."""
    return models.customer_spend_forecast(Workload(spark, data_dir).transactions)


def style_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten styles that each customer is likeliest to buy next, with a backtest."""
    return recommendations.style_recommendations(Workload(spark, data_dir).transactions)


def category_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's revenue per category from a trailing linear trend."""
    return models.category_revenue_forecast(Workload(spark, data_dir).transactions)
