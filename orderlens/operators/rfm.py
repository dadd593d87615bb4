"""RFM scoring: recency, frequency and spend per postal-code customer.

Only lines with a postal code identify a customer.  The per-customer metrics
are aggregated first per (customer, order), then per customer, so that a very
busy customer (one postal code can carry a tenth of all lines) is spread over
many tasks by its order ids before being combined map-side, instead of
landing in a single reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ranking import (
    global_rank, interpolated_percentile, quintile_score, rank_within_groups,
)
from orderlens.session import materialized

SEGMENT_CHAMPIONS = "Champions"
SEGMENT_LOYAL = "Loyal"
SEGMENT_NEW = "New / Promising"
SEGMENT_AT_RISK = "At Risk"
SEGMENT_LOST = "Lost"
SEGMENT_POTENTIAL = "Potential"

CUSTOMER_COLUMNS = [
    "customer_id", "recency_days", "frequency", "monetary", "country", "state", "city",
    "r_score", "f_score", "m_score", "rfm_score", "rfm_total", "segment", "is_high_value",
]


def identified_lines(transactions: DataFrame) -> DataFrame:
    """Transactions whose postal code identifies a customer."""
    return transactions.filter(F.col("ship_postal_code").isNotNull())


def order_rollup(transactions: DataFrame) -> DataFrame:
    """Transactions with the lines of one (customer, order, place) added up: what customer
    metrics and order statistics need, in far fewer and narrower rows."""
    return transactions.groupBy("customer_id", "order_id", "ship_postal_code", "ship_country", "ship_state", "ship_city").agg(
        F.min("row_order").alias("row_order"), F.max("date").alias("date"),
        F.sum("total_amount").cast("decimal(28,4)").alias("total_amount"))


def customer_metrics(lines: DataFrame) -> DataFrame:
    """Per customer: last order date, distinct orders and total spend, plus the
    first non-null country, state and city in feed order (smallest row_order).

    One scan and one aggregation: Spark plans the distinct order count in two
    levels -- rows are first shuffled by (customer, order) and combined per
    customer before the shuffle by customer -- so a customer with a tenth of
    all lines is spread by its order ids rather than sent to one task.
    """
    def first_non_null(c: str):
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("row_order")))

    return lines.groupBy("customer_id").agg(
        F.max("date").alias("last_date"),
        F.countDistinct("order_id").alias("frequency"),
        F.sum("total_amount").cast("decimal(28,4)").alias("monetary"),
        first_non_null("ship_country").alias("country"),
        first_non_null("ship_state").alias("state"),
        first_non_null("ship_city").alias("city"))


def segment_label(r, f, m):
    """First matching rule wins."""
    r, f, m = F.col(r), F.col(f), F.col(m)
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), F.lit(SEGMENT_CHAMPIONS))
            .when((r >= 3) & (f >= 3), F.lit(SEGMENT_LOYAL))
            .when((r >= 4) & (f <= 2), F.lit(SEGMENT_NEW))
            .when((r <= 2) & (f >= 3), F.lit(SEGMENT_AT_RISK))
            .when((r <= 2) & (f <= 2), F.lit(SEGMENT_LOST))
            .otherwise(F.lit(SEGMENT_POTENTIAL)))


def score_customers(metrics: DataFrame, bins: int = 5,
                    high_value_share: tuple[int, int] = (4, 5),
                    group_cols: list[str] | None = None,
                    stored: bool = False) -> tuple[DataFrame, DataFrame]:
    """Score customer metrics; returns (customers, cutoff rows).

    ``metrics`` needs customer_id, recency_days, frequency, monetary and the
    location columns (plus ``group_cols``, which score each group -- for
    example each snapshot date -- on its own).  Each metric is ranked 1..n
    ascending with ties broken by customer_id as text, then binned into
    quintiles; recency is scored as ``6 - q`` so recent customers score
    high.  ``is_high_value`` marks spend at or above the interpolated
    percentile ``high_value_share`` of the customer's group.

    The three rankings share one range shuffle: the metrics are unpivoted to
    (metric, value, customer) rows and ranked within each metric.  ``stored``
    says ``metrics`` already reads from a written table, so it is not
    written again.
    """
    group_cols = group_cols or []
    base = metrics if stored else materialized(metrics, "rfm-metrics")
    long = base.select(*group_cols, "customer_id", F.explode(F.array(
        F.struct(F.lit("r").alias("metric"), F.col("recency_days").cast("decimal(38,4)").alias("value")),
        F.struct(F.lit("f").alias("metric"), F.col("frequency").cast("decimal(38,4)").alias("value")),
        F.struct(F.lit("m").alias("metric"), F.col("monetary").cast("decimal(38,4)").alias("value")),
    )).alias("_x")).select(*group_cols, "customer_id", "_x.metric", "_x.value")
    ranked = rank_within_groups(long, ["metric"] + group_cols, ["value", "customer_id"],
                                rank_col="_rank", size_col="_n")
    by_monetary = ranked.filter(F.col("metric") == "m")
    cutoff = interpolated_percentile(by_monetary, "value", "_rank", "_n",
                                     numerator=high_value_share[0],
                                     denominator=high_value_share[1], group_cols=group_cols)
    scores = ranked.groupBy(*group_cols, "customer_id").agg(
        F.max(F.when(F.col("metric") == "r", quintile_score("_rank", "_n", bins))).alias("_q_r"),
        F.max(F.when(F.col("metric") == "f", quintile_score("_rank", "_n", bins))).alias("_q_f"),
        F.max(F.when(F.col("metric") == "m", quintile_score("_rank", "_n", bins))).alias("_q_m"))
    scored = base.join(scores, group_cols + ["customer_id"])
    if group_cols:
        scored = scored.join(F.broadcast(cutoff.select(*group_cols, F.col("cutoff").alias("_cutoff"))), group_cols)
        cutoff_value = F.col("_cutoff")
    else:
        cutoff_value = cutoff.select("cutoff").scalar()
    scored = scored.withColumns({
        "r_score": (F.lit(bins + 1) - F.col("_q_r")).cast("int"),
        "f_score": F.col("_q_f").cast("int"),
        "m_score": F.col("_q_m").cast("int"),
    })
    scored = scored.withColumns({
        "rfm_score": F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                              F.col("m_score").cast("string")),
        "rfm_total": (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int"),
        "segment": segment_label("r_score", "f_score", "m_score"),
        "is_high_value": (F.col("monetary") >= cutoff_value).cast("int"),
    })
    return scored.select(*group_cols, *CUSTOMER_COLUMNS), cutoff


def customer_rfm(transactions: DataFrame, bins: int = 5) -> DataFrame:
    """The customers table: one scored row per postal-code customer.

    recency_days counts days from the customer's last order to the snapshot
    (the latest order date among identified lines plus one day), so it is at
    least 1; frequency counts distinct orders; monetary sums every line.
    """
    return customer_rfm_with_cutoff(transactions, bins)[0]


def customer_rfm_with_cutoff(transactions: DataFrame, bins: int = 5) -> tuple[DataFrame, DataFrame]:
    return score_metrics(materialized(customer_metrics(identified_lines(transactions)), "rfm-metrics"), bins)


def score_metrics(metrics: DataFrame, bins: int = 5) -> tuple[DataFrame, DataFrame]:
    """Score stored ``customer_metrics`` as of the day after the latest order."""
    snapshot = F.date_add(metrics.select(F.max("last_date")).scalar(), 1)
    metrics = metrics.withColumn("recency_days", F.datediff(snapshot, F.col("last_date")).cast("int"))
    return score_customers(metrics, bins, stored=True)


def high_value_cutoff(customers: DataFrame, cutoff: DataFrame | None = None) -> DataFrame:
    """One row: the exact 80th-percentile spend, customers and customers at or above it.

    ``cutoff`` is what ``customer_rfm_with_cutoff`` returned with the customers;
    without it they are ranked by spend again.
    """
    if cutoff is None:
        ranked = global_rank(customers.select("customer_id", "monetary"),
                             ["monetary", "customer_id"], rank_col="_m_rank", total_col="_n")
        cutoff = interpolated_percentile(ranked, "monetary", "_m_rank", "_n")
    value = cutoff.select("cutoff").scalar()
    counts = customers.agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.coalesce(F.sum((F.col("monetary") >= value).cast("long")), F.lit(0)).alias("n_high_value"),
    )
    return counts.select(value.cast("double").alias("cutoff"), "n_customers", "n_high_value")
