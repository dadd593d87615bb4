"""Spend spikes flagged while the order feed arrives.

An arrival is all lines of one order that one export brought for a customer.  It is
compared with the customer's arrivals up to then, so the state of a customer is their
number and sum before the newest export, and the totals of that export's orders.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from orderlens.functions.numeric import ratio_rounded
from orderlens.functions.sqltext import sql_ratio_rounded
from orderlens.operators import cleaning
from orderlens.streaming.feed_stream import changelog_writer, feed_stream, latest_from_changelog, run

_SPIKE = ("customer_id string, order_id string, exported_at timestamp_ntz, order_total decimal(38,4), "
          "n_orders bigint, total_spend decimal(38,4)")
ARRIVAL = ["customer_id", "order_id", "exported_at"]
THRESHOLD_PCT = 200

# Spark also starts the processor in a Python process that may not find this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SpendSpikes(StatefulProcessor):
    """Arrivals of one customer whose total is a spike against all arrivals so far."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        # The newest export, and the arrivals before it.
        self.past = handle.getValueState("past", "exported_at timestamp_ntz, n bigint, total decimal(38,4)")
        self.newest = handle.getMapState("newest", "order_id string", "total decimal(38,4)")

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        arrivals: dict[pd.Timestamp, dict[str, Decimal]] = defaultdict(lambda: defaultdict(Decimal))
        for frame in rows:
            for exported_at, order_id, amount in zip(frame["exported_at"], frame["order_id"], frame["total_amount"]):
                arrivals[exported_at][order_id] += amount
        current, n, total = None, 0, Decimal(0)
        if self.past.exists():
            current, n, total = self.past.get()
        open_orders = {order[0]: value[0] for order, value in self.newest.iterator()} if current is not None else {}
        spikes = []
        for exported_at in sorted(arrivals):
            if current is not None and exported_at != current:
                n, total, open_orders = n + len(open_orders), total + sum(open_orders.values()), {}
            current = exported_at
            for order_id, amount in arrivals[exported_at].items():
                # More lines of an order that an earlier batch brought only a part of.
                value = open_orders[order_id] = open_orders.get(order_id, Decimal(0)) + amount
                if n and 100 * value * (n + 1) >= (100 + THRESHOLD_PCT) * (total + value):
                    spikes.append((key[0], order_id, exported_at, value, n + 1, total + value))
        self.past.update((current, n, total))
        self.newest.clear()
        for order_id, value in open_orders.items():
            self.newest.updateValue((order_id,), (value,))
        if spikes:
            yield pd.DataFrame(spikes, columns=[*ARRIVAL, "order_total", "n_orders", "total_spend"])

    def close(self) -> None:
        pass


def stream_spend_spikes(spark: SparkSession, landing: str, output: str, checkpoints: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Write each spike to a changelog under ``output`` as soon as its lines arrive.

    The landing folder must fill in the order of ``exported_at``.  Where a batch ends amid
    an export, later lines of the same order raise its total; its alert is then written
    again, and nothing else changes one.  Rows sent twice count once.
    """
    lines = cleaning.kept_lines(feed_stream(spark, landing, max_files_per_trigger).dropDuplicates(["row_order"]),
                                extra_columns=["exported_at"])
    identified = lines.where(F.col("ship_postal_code").isNotNull()).select(
        "customer_id", "order_id", "exported_at", F.col("total_amount").cast("decimal(38,4)").alias("total_amount"))
    spikes = identified.groupBy("customer_id").transformWithStateInPandas(
        statefulProcessor=SpendSpikes(), outputStructType=_SPIKE, outputMode="Append", timeMode="None")
    writer = (spikes.writeStream.outputMode("append").foreachBatch(changelog_writer(output, ARRIVAL))
              .option("checkpointLocation", f"{checkpoints}/spikes"))
    return run(spark, writer, available_now)


def spend_spikes_view(spark: SparkSession, output: str) -> DataFrame:
    """One row for each spike: customer, order, export, total, arrivals, mean and spike in per cent."""
    found = latest_from_changelog(spark, output, ARRIVAL, _SPIKE)
    n, value, total = F.col("n_orders"), F.col("order_total"), F.col("total_spend")
    return found.select(
        "customer_id", "order_id", "exported_at", value.cast("decimal(28,4)").alias("order_total"), "n_orders",
        ratio_rounded(total, n).alias("avg_order_value"),
        ratio_rounded((value * n - total) * 100, total, 1).alias("spike_pct"))


# Reference SQL (DuckDB), after the whole stream.
STREAM_SPEND_SPIKES_SQL = cleaning.FEED_CTES_SQL + f"""
, arrivals AS (
  SELECT customer_id, order_id, exported_at, sum(total_amount) AS order_total
  FROM (SELECT DISTINCT ON (row_order) * FROM transactions WHERE ship_postal_code IS NOT NULL) GROUP BY ALL),
judged AS (
  SELECT *, 1 + coalesce(count(*) OVER before, 0) AS n_orders, order_total + coalesce(sum(order_total) OVER before, 0) AS total
  FROM arrivals
  WINDOW before AS (PARTITION BY customer_id ORDER BY exported_at
                    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT customer_id, order_id, exported_at, CAST(order_total AS DECIMAL(28,4)) AS order_total, n_orders,
       {sql_ratio_rounded("total", "n_orders")} AS avg_order_value,
       {sql_ratio_rounded("(order_total * n_orders - total) * 100", "total", 1)} AS spike_pct
FROM judged WHERE n_orders >= 2 AND 100 * (order_total * n_orders - total) >= 200 * total"""
