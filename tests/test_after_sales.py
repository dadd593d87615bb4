"""Hand-worked and brute-force cases of the reports on deliveries, states, overlaps and spend."""

import datetime
import statistics

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators import sketches
from orderlens.plans import dashboard, models, places, refresh, reports


def _day(number, hour=0):
    return datetime.datetime(2022, 5, 1, hour) + datetime.timedelta(days=number)


def test_cube_rows_match_the_reports(spark, odd):
    w = jobs.Workload(spark, odd)
    rows = {(r["year_month"], r["category"], r["state"]): r for r in dashboard.dashboard_cube(w.transactions).collect()}
    total, kpis = rows[None, None, None], reports.kpis(w.transactions, w.cancelled).first()
    assert [total[c] for c in ("revenue", "orders", "customers")] == [kpis[c] for c in ("total_revenue", "total_orders", "unique_customers")]
    for report, key in ((reports.monthly_revenue, "year_month"), (reports.category_spend, "category"), (reports.state_spend, "state")):
        found = report(w.transactions)
        shared = [c for c in found.columns if c in total]
        for row in found.collect():
            place = tuple(row[key] if name == key else None for name in dashboard.CUBE)
            assert [rows[place][c] for c in shared] == [row[c] for c in shared]


def _edits(a, b):
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        before = row
    return before[-1]


def test_names_within_two_edits_are_repaired(spark):
    # Made-up states, two of them close to each other and one that folds like another.
    states = ["Goa", "Goha", "Nilgarh", "nilgarh ", "Uttar Marwa"]
    folded = sorted({s.strip().lower() for s in states})
    names = {"", "g", "oa", "nilgrah", "nlgrh", "nilgarhabc", "utar mrwa", "uttar  marwa", "xyz", "goa", "goaa", "ab"}
    for state in folded:
        names |= {state[:i] + c + state[j:] for i in range(len(state) + 1) for j in (i, i + 1, i + 2) for c in ("", "z", "zz")}
    spelled = spark.createDataFrame([(n,) for n in names], "folded string")
    found = {r["folded"]: r["state"] for r in places.repaired_names(
        spelled, spark.createDataFrame([(s,) for s in states], "state string")).collect()}
    expected = {}
    for name in names:
        near = [name] if name in folded else [s for s in folded if name and _edits(name, s) <= 2]
        if len(near) == 1:
            expected[name] = min(s for s in states if s.strip().lower() == near[0])
    assert found == expected


def test_overlaps_stay_within_the_error(spark, sf001):
    lines = jobs.Workload(spark, sf001).transactions.where("ship_postal_code is not null").select("customer_id", "year_month", "category").distinct().collect()
    groups = {}
    for customer, month, category in lines:
        groups.setdefault(("month", month), set()).add(customer)
        groups.setdefault(("category", category), set()).add(customer)
    found = sketches.customer_overlap(sketches.customer_summaries(jobs.Workload(spark, sf001).transactions)).collect()
    assert len(found) == len(groups) * (len(groups) - 1) // 2
    for a, value_a, b, value_b, shared, either in found:
        one, other = groups[a, value_a], groups[b, value_b]
        assert (a, value_a) < (b, value_b)
        assert max(abs(shared - len(one & other)), abs(either - len(one | other))) <= 0.05 * len(one | other)


def test_an_order_is_found_without_a_full_scan(spark, sf001, scratch):
    raw = jobs.Workload(spark, sf001).raw
    refresh.order_feed_refresh(spark, raw, scratch)
    tables = refresh.stored_tables(spark, scratch)
    stored = sum(tables[t].count() for t in ("transactions", "cancelled_orders"))
    order_id = tables["transactions"].orderBy("order_id").first()["order_id"]
    lines = refresh.order_lines(tables, order_id)
    rows = lines.collect()
    both = [tables[t].where(F.col("order_id") == order_id).count() for t in ("transactions", "cancelled_orders")]
    assert len(rows) == sum(both) > 0 and {r["order_id"] for r in rows} == {order_id}
    assert _scanned_rows(lines) < stored / 3
    assert refresh.order_lines(tables, "no such order").count() == 0


def _scanned_rows(df):
    """Rows that the file scans of an executed plan returned."""
    def leaves(node):
        children = node.children()
        if node.nodeName().startswith("AdaptiveSparkPlan"):
            return leaves(node.executedPlan())
        return [node] if children.isEmpty() else [leaf for i in range(children.size()) for leaf in leaves(children.apply(i))]

    return sum(leaf.metrics().apply("numOutputRows").value() for leaf in leaves(df._jdf.queryExecution().executedPlan()))


def test_the_spend_forecast_beats_the_median(spark, sf001):
    rows = models.customer_spend_forecast(jobs.Workload(spark, sf001).transactions).collect()
    known = [r for r in rows if r["split"]]
    assert all(r["expected_spend"] >= 0 for r in rows)
    assert all((r["actual_spend"] is None) == (r["backtest_spend"] is None) == (r["split"] is None) for r in rows)
    median = statistics.median(float(r["actual_spend"]) for r in known if r["split"] == "train")
    held_out = [(float(r["actual_spend"]), r["backtest_spend"]) for r in known if r["split"] == "holdout"]
    assert sum(abs(a - b) for a, b in held_out) < 0.9 * sum(abs(a - median) for a, _ in held_out)
