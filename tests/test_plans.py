"""Plan shape: pruned scans, no Python in report plans."""

from orderlens import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_revenue_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.monthly_revenue(spark, sf0001))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0] if "ReadSchema: " in plan else plan
    for unused in ["promotion_ids", "ship_city", "item_code", "courier_status", "fulfilled_by"]:
        assert unused not in schema


def test_reports_run_without_python_udfs(spark, sf0001):
    for name in ["clean_transactions", "customer_rfm", "anomalous_customers", "kpis",
                 "state_name_variants", "promotion_revenue", "price_at_order"]:
        plan = _plan(getattr(jobs, name)(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
