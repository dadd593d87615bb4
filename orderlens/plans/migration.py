"""Segment migration: customers rescored at every month end, and how they move.

All month-end snapshots are scored in one pass.  Each customer's metrics are
running totals over the snapshot months (the months present, a
calendar-bounded list), so each snapshot sees exactly the lines dated on or
before its month's last day; the RFM scorer then ranks within each snapshot.
This replaces one full scoring job per month with a single set of shuffles
over (customer, month) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.rfm import identified_lines, score_customers


def snapshot_months(transactions: DataFrame) -> list[str]:
    """The months present in the transactions, ascending (one per calendar month)."""
    rows = transactions.select("year_month").distinct().orderBy("year_month").collect()
    return [r[0] for r in rows]


def metrics_by_snapshot(transactions: DataFrame, months: list[str]) -> DataFrame:
    """Per (snapshot, customer): RFM inputs over the lines up to that month end.

    Built as running totals over each customer's months: an order counts from
    the first month it has a line in; spend, last date and first location
    accumulate month by month.  The per-customer series has one row per
    snapshot month from the customer's first month on, so its size is bounded
    by the calendar, not by how many orders a customer places.
    """
    lines = identified_lines(transactions).withColumnRenamed("year_month", "_ym")
    loc_cols = ["ship_country", "ship_state", "ship_city"]
    first_of = {c: F.min(F.when(F.col(c).isNotNull(), F.struct(F.col("row_order"), F.col(c)))).alias(c)
                for c in loc_cols}
    monthly = lines.groupBy("customer_id", "_ym").agg(
        F.sum("total_amount").alias("_amount"), F.max("date").alias("_last"), *first_of.values())
    new_orders = (lines.groupBy("customer_id", "order_id").agg(F.min("_ym").alias("_ym"))
                  .groupBy("customer_id", "_ym").agg(F.count(F.lit(1)).alias("_new_orders")))
    activity = monthly.join(new_orders, ["customer_id", "_ym"], "left")
    starts = activity.groupBy("customer_id").agg(F.min("_ym").alias("_start"))
    later = F.filter(F.array(*[F.lit(m) for m in months]), lambda s: s >= F.col("_start"))
    grid = starts.select("customer_id", F.explode(later).alias("snapshot"))
    series = grid.join(activity.withColumnRenamed("_ym", "snapshot"), ["customer_id", "snapshot"], "left")
    upto = (Window.partitionBy("customer_id").orderBy("snapshot")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = series.select(
        "snapshot", "customer_id",
        F.max("_last").over(upto).alias("last_date"),
        F.sum(F.coalesce("_new_orders", F.lit(0))).over(upto).cast("bigint").alias("frequency"),
        F.sum("_amount").over(upto).cast("decimal(28,4)").alias("monetary"),
        *[F.min(c).over(upto).alias(c) for c in loc_cols])
    snapshot_end = running.groupBy("snapshot").agg(F.date_add(F.max("last_date"), 1).alias("_snap_date"))
    return (running.join(F.broadcast(snapshot_end), "snapshot")  # one row a month
            .select("snapshot", "customer_id",
                    F.datediff("_snap_date", "last_date").cast("int").alias("recency_days"),
                    "frequency", "monetary",
                    F.col("ship_country.ship_country").alias("country"),
                    F.col("ship_state.ship_state").alias("state"),
                    F.col("ship_city.ship_city").alias("city")))


def customers_by_snapshot(transactions: DataFrame, months: list[str] | None = None) -> DataFrame:
    """The customers table as it would have been scored at every month end."""
    months = months or snapshot_months(transactions)
    scored, _ = score_customers(metrics_by_snapshot(transactions, months), group_cols=["snapshot"])
    return scored


def segment_migration(transactions: DataFrame) -> DataFrame:
    """Customers per (from_segment, to_segment) between consecutive snapshots.

    Every customer scored at ``to_month`` is counted once, with its segment at
    ``from_month`` (null when it was not yet scored then).
    """
    months = snapshot_months(transactions)
    if len(months) < 2:
        return transactions.sparkSession.createDataFrame(
            [], "from_month string, to_month string, from_segment string, to_segment string, "
                "customers bigint")
    scored = customers_by_snapshot(transactions, months).select("snapshot", "customer_id", "segment")
    previous = F.create_map(*[x for pair in zip(months[1:], months[:-1]) for x in map(F.lit, pair)])
    to_side = scored.withColumn("from_month", previous[F.col("snapshot")]).filter(F.col("from_month").isNotNull())
    from_side = scored.select(F.col("snapshot").alias("from_month"), "customer_id",
                              F.col("segment").alias("from_segment"))
    moved = to_side.join(from_side, ["from_month", "customer_id"], "left")
    return (moved.groupBy("from_month", F.col("snapshot").alias("to_month"), "from_segment",
                          F.col("segment").alias("to_segment"))
            .agg(F.count(F.lit(1)).alias("customers"))
            .orderBy("to_month", F.asc_nulls_first("from_segment"), "to_segment"))
