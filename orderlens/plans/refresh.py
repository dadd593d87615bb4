"""The batch refresh job, report export and the partitioned table write.

``order_feed_refresh`` runs the whole batch: raw feed to the four stored
tables, then the report views registered over the stored copies.  The derived
tables (customers, products) are built from the stored transactions, which
cuts the lineage back to the raw feed and lets a lost executor recompute
from Parquet instead of from the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import cleaning, rfm
from orderlens.plans import dashboard, reports
from orderlens.session import materialized, scratch_path
from orderlens.sources import store

STORED_TABLES = ["transactions", "cancelled_orders", "customers", "products"]

# Report views registered by the refresh, and the datasets of the export bundle.
REPORT_VIEWS = [
    "kpis", "monthly_revenue", "customer_segments", "top_products", "top_customers",
    "country_spend", "state_spend", "category_spend", "anomalous_customers",
    "cancellation_by_state",
]
BUNDLE_EXTRAS = ["customers_scatter", "category_style_treemap"]


def stored_tables(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    return {t: store.read_stored(spark, warehouse, t) for t in STORED_TABLES}


def report_frames(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The ten report views and the two extra datasets, from the four tables."""
    tx = tables["transactions"].select(*cleaning.TRANSACTION_COLUMNS)
    customers = tables["customers"].select(*rfm.CUSTOMER_COLUMNS)
    products = tables["products"].select("sku", "style", "category", "units_sold", "revenue", "orders")
    cancelled = tables["cancelled_orders"].select(*cleaning.CANCELLED_COLUMNS)
    return {
        "kpis": reports.kpis(tx, cancelled),
        "monthly_revenue": reports.monthly_revenue(tx),
        "customer_segments": reports.customer_segments(customers),
        "top_products": reports.top_products(products),
        "top_customers": reports.top_customers(customers),
        "country_spend": reports.country_spend(tx),
        "state_spend": reports.state_spend(tx),
        "category_spend": reports.category_spend(tx),
        "anomalous_customers": reports.anomalous_customers(tx, customers),
        "cancellation_by_state": reports.cancellation_by_state(cancelled),
        "customers_scatter": dashboard.customers_scatter(customers),
        "category_style_treemap": dashboard.category_style_treemap(tx),
    }


def register_views(spark: SparkSession, tables: dict[str, DataFrame], prefix: str = "vw_") -> list[str]:
    """Register the four tables and the ten report views as temporary views."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    frames = report_frames(tables)
    names = []
    for name in REPORT_VIEWS:
        frames[name].createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def order_feed_refresh(spark: SparkSession, raw: DataFrame, warehouse: str) -> DataFrame:
    """Rebuild the four tables under ``warehouse`` from the raw feed and
    register the report views; returns rows stored per table.

    The feed is parsed once: every row is written with its disposition (kept,
    cancelled, quarantined) into a staging table partitioned by it, and each
    stored table reads only its own partition.  Readers see the four new tables
    together, once all are complete.
    """
    staged_path = scratch_path(spark, "parsed-feed")
    (cleaning.parse_feed(raw).withColumn("_disposition", cleaning.disposition())
     .write.partitionBy("_disposition").parquet(staged_path))
    staged = spark.read.parquet(staged_path)
    lines = store.add_part(cleaning.transactions_from(staged.filter(F.col("_disposition") == "kept")),
                           warehouse, "transactions")
    tx = store.part_rows(spark, warehouse, [lines])
    store.publish(spark, warehouse, [
        lines,
        store.add_part(cleaning.cancelled_from(staged.filter(F.col("_disposition") == "cancelled")),
                       warehouse, "cancelled_orders"),
        store.add_part(rfm.customer_rfm(tx), warehouse, "customers"),
        store.add_part(reports.product_summary(tx), warehouse, "products")])
    tables = stored_tables(spark, warehouse)
    register_views(spark, tables)
    counts = [tables[t].agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in STORED_TABLES]
    out = counts[0]
    for extra in counts[1:]:
        out = out.unionByName(extra)
    return out


def order_lines(tables: dict[str, DataFrame], order_id: str | None = None) -> DataFrame:
    """All stored lines of one order, sold or cancelled; by default of the one with most lines.

    The stored files have Bloom filters of their order ids, so a lookup reads little more
    than the row groups that hold the order.
    """
    columns = ["row_order", "order_id", "date", "sku", "qty", "amount", "status"]
    both = [tables[source].select(F.lit(source).alias("source"), *columns) for source in ("transactions", "cancelled_orders")]
    lines = both[0].unionByName(both[1])
    if order_id is None:
        longest = lines.groupBy("order_id").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "order_id").first()
        order_id = longest and longest["order_id"]
    return lines.where(F.col("order_id") == F.lit(order_id))


def _stored_in_order(df: DataFrame) -> DataFrame:
    # Positions follow the sorted partitions, so they keep the report's order.
    stored = materialized(df.withColumn("_pos", F.monotonically_increasing_id()), "report")
    return stored.orderBy("_pos").drop("_pos")


def report_export(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write one CSV per report view and a JSON bundle of all twelve datasets.

    Each dataset is computed once (written to the shared folder with its row
    position) and then exported twice and counted from the same rows.
    Returns records exported per dataset.
    """
    frames = {name: _stored_in_order(df) for name, df in report_frames(tables).items()}
    for name in REPORT_VIEWS:
        store.export_csv(frames[name], f"{out_dir.rstrip('/')}/csv/{name}")
    bundle = {name: frames[name] for name in REPORT_VIEWS + BUNDLE_EXTRAS}
    store.export_json_bundle(spark, bundle, f"{out_dir.rstrip('/')}/bundle")
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("dataset"), "row_count")
              for n, df in bundle.items()]
    out = counts[0]
    for extra in counts[1:]:
        out = out.unionByName(extra)
    return out


def partitioned_table_write(spark: SparkSession, transactions: DataFrame, path: str) -> DataFrame:
    """Store transactions partitioned by month (sorted by date and customer)
    and report the rows written to each partition."""
    partition_by, sort_by = store.TABLE_LAYOUTS["transactions"]
    store.write_table(transactions, path, partition_by, sort_by)
    return store.rows_per_partition(spark.read.parquet(store.newest_version(spark, path)), "year_month")
