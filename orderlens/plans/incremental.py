"""Keeping the stored tables current from each new delivery of the feed.

Only the new lines are parsed.  Next to the four tables, the warehouse holds what
can be merged: totals for each customer and product, and the orders that are known
for each, so that an order whose lines come in two deliveries counts once.  The
scores of customers depend on all customers and are computed anew from the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import cleaning, rfm
from orderlens.session import materialized
from orderlens.sources import store

PRODUCT = ["sku", "style", "category"]
PLACES = {"country": "ship_country", "state": "ship_state", "city": "ship_city"}


def load_delivery(spark: SparkSession, raw: DataFrame, warehouse: str, name: str) -> bool:
    """Bring transactions, cancelled_orders, customers and products up to date with one
    delivery, and switch readers to all four at once.

    ``name`` identifies the delivery: one that was loaded before changes nothing, and
    False is returned.  A run that fails leaves the tables as they were.
    """
    parts = store.released_parts(spark, warehouse)
    if "deliveries" in parts and not store.part_rows(spark, warehouse, parts["deliveries"]).where(
            F.col("name") == name).isEmpty():
        return False
    parsed = materialized(cleaning.parse_feed(raw).withColumn("_disposition", cleaning.disposition()), "delivery")
    kept = cleaning.transactions_from(parsed.where(F.col("_disposition") == "kept"))
    added = {
        "transactions": store.add_part(kept, warehouse, "transactions"),
        "cancelled_orders": store.add_part(
            cleaning.cancelled_from(parsed.where(F.col("_disposition") == "cancelled")), warehouse, "cancelled_orders"),
        "deliveries": store.add_part(spark.createDataFrame([(name,)], "name string"), warehouse, "deliveries")}
    lines = store.part_rows(spark, warehouse, [added["transactions"]])
    replaced = {}
    for kind, keys, own, totals_of in (("customer", ["customer_id"], rfm.identified_lines(lines), _customer_totals),
                                       ("product", PRODUCT, lines, _product_totals)):
        orders = own.select(*keys, "order_id").distinct()
        known = f"{kind}_orders"
        if known in parts:
            # The delivery is the small side: known orders are read, but not moved, where it fits a broadcast.
            seen = store.part_rows(spark, warehouse, parts[known]).join(orders, [*keys, "order_id"], "left_semi")
            orders = orders.join(seen, [*keys, "order_id"], "left_anti")
        added[known] = store.add_part(orders, warehouse, known)
        new_orders = store.part_rows(spark, warehouse, [added[known]]).groupBy(*keys).agg(F.count("*").alias("orders"))
        stored = [store.part_rows(spark, warehouse, parts[f"{kind}_totals"])] if f"{kind}_totals" in parts else []
        replaced[f"{kind}_totals"] = store.add_part(totals_of(own, new_orders, stored), warehouse, f"{kind}_totals")
    customers = store.part_rows(spark, warehouse, [replaced["customer_totals"]])
    metrics = customers.select("customer_id", "last_date", F.col("orders").alias("frequency"), "monetary",
                               *[F.col(place)["value"].alias(place) for place in PLACES])
    replaced["customers"] = store.add_part(rfm.score_metrics(metrics)[0], warehouse, "customers")
    replaced["products"] = store.add_part(
        store.part_rows(spark, warehouse, [replaced["product_totals"]]).select(*PRODUCT, "units_sold", "revenue", "orders"),
        warehouse, "products")
    store.publish(spark, warehouse, [
        *(part for table in added for part in parts.get(table, [])), *added.values(), *replaced.values()])
    return True


def _merged(frames: list[DataFrame]) -> DataFrame:
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame, allowMissingColumns=True)
    return merged


def _customer_totals(lines: DataFrame, new_orders: DataFrame, stored: list[DataFrame]) -> DataFrame:
    """Totals with the first known country, state and city and the row that named each."""
    # A customer has few places, so few rows are left to compare as records of row and name.
    placed = lines.groupBy("customer_id", *PLACES.values()).agg(
        F.min("row_order").alias("row_order"), F.max("date").alias("last_date"),
        F.sum("total_amount").cast("decimal(28,4)").alias("monetary"))
    firsts = [F.when(F.col(column).isNotNull(), F.struct("row_order", F.col(column).alias("value"))).alias(place)
              for place, column in PLACES.items()]
    new = placed.select("customer_id", "last_date", "monetary", *firsts)
    return _merged([new, new_orders, *stored]).groupBy("customer_id").agg(
        F.max("last_date").alias("last_date"), F.sum("orders").alias("orders"),
        F.sum("monetary").cast("decimal(28,4)").alias("monetary"), *[F.min(place).alias(place) for place in PLACES])


def _product_totals(lines: DataFrame, new_orders: DataFrame, stored: list[DataFrame]) -> DataFrame:
    new = lines.select(*PRODUCT, F.col("qty").alias("units_sold"), F.col("total_amount").alias("revenue"))
    return _merged([new, new_orders, *stored]).groupBy(*PRODUCT).agg(
        F.sum("units_sold").alias("units_sold"), F.sum("revenue").cast("decimal(28,4)").alias("revenue"),
        F.sum("orders").alias("orders"))
