"""Laws that must hold for any feed, checked on small generated feeds.

The generated rows are made up for the test; their values are drawn from
deliberately awkward spellings (NA tokens, bad dates and amounts, padded
text, cancelled and non-cancelled statuses, missing addresses).
"""

import datetime
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.operators import cleaning, rfm
from orderlens.plans import reports
from orderlens.schemas import RAW_TEXT_COLUMNS, STORED_FEED_SCHEMA
from orderlens.sources.feed import normalize_feed

VALUES = {
    "order_id": ["A1", "A2", "A3", "B1", None, "NA", ""],
    "date": ["04-01-22", "4-2-22", "06-30-22", "12-31-99", "02-30-22", "unknown", None, "2022-04-01"],
    "status": ["Shipped", "Cancelled", "CANCELLED by buyer", "Canceled", "Pending", None],
    "qty": ["1", "2", "0", "-1", "2.7", "few", None],
    "amount": ["100", "250.50", "0", "-5", "1e2", "abc", "NaN", None, "1,200"],
    "ship_postal_code": ["411001.0", "110001", "099999", "N/A", None],
    "ship_state": ["MAHARASHTRA", " delhi ", "goa/panaji", None, "", " "],
    "ship_city": ["PUNE", "new delhi", None, "o'neil"],
    "ship_country": ["IN", None],
    "category": ["Set", "kurta", " kurta ", None],
    "sku": ["S1-M", " S1-M ", "K1-L", None],
    "style": ["S1", "K1", None],
}

row_strategy = st.fixed_dictionaries({k: st.sampled_from(v) for k, v in VALUES.items()})


def _feed(spark, rows):
    data = []
    for i, r in enumerate(rows):
        values = [i] + [r.get(c) for c in RAW_TEXT_COLUMNS] + [datetime.datetime(2022, 7, 1)]
        data.append(values)
    return normalize_feed(spark.createDataFrame(data, STORED_FEED_SCHEMA))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row_strategy, min_size=1, max_size=40))
def test_feed_laws(spark, rows):
    raw = _feed(spark, rows)
    tx = cleaning.clean_transactions(raw)
    cancelled = cleaning.cancelled_lines(raw)
    quarantined = cleaning.feed_quarantine(raw)
    assert tx.count() + cancelled.count() + quarantined.count() == len(rows)

    total = tx.agg(F.sum("total_amount")).first()[0] or decimal.Decimal(0)
    by_month = tx.groupBy("year_month").agg(F.sum("total_amount").alias("s")).collect()
    assert sum((r["s"] for r in by_month), decimal.Decimal(0)) == total
    assert reports.monthly_revenue(tx).count() == len(by_month)

    units = tx.agg(F.sum("qty")).first()[0] or 0
    products = reports.product_summary(tx)
    assert (products.agg(F.sum("units_sold")).first()[0] or 0) == units

    customers = rfm.customer_rfm(tx).collect()
    identified = {r[0] for r in tx.filter(F.col("ship_postal_code").isNotNull())
                  .select("customer_id").distinct().collect()}
    assert {c["customer_id"] for c in customers} == identified
    for c in customers:
        assert all(1 <= c[k] <= 5 for k in ("r_score", "f_score", "m_score"))
        assert c["rfm_total"] == c["r_score"] + c["f_score"] + c["m_score"]
        assert c["recency_days"] >= 1
    if customers:
        segments = reports.customer_segments(rfm.customer_rfm(tx)).collect()
        assert sum(s["customer_count"] for s in segments) == len(customers)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row_strategy, min_size=5, max_size=40))
def test_results_do_not_depend_on_input_partitioning(spark, rows):
    raw = _feed(spark, rows)
    one = sorted(tuple(r) for r in rfm.customer_rfm(cleaning.clean_transactions(raw.coalesce(1))).collect())
    many = sorted(tuple(r) for r in rfm.customer_rfm(cleaning.clean_transactions(raw.repartition(5))).collect())
    assert one == many
