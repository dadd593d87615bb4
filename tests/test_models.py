"""Learned queries: held-out quality and exact behaviour on made-up series."""

import datetime
import decimal

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans import models
from orderlens.sources.feed import raw_feed


def test_kmeans_assigns_every_customer(spark, sf001):
    out = jobs.rfm_kmeans_segments(spark, sf001, k=4)
    customers = jobs.customer_rfm(spark, sf001)
    assert out.count() == customers.count()
    clusters = {r[0] for r in out.select("cluster").distinct().collect()}
    assert clusters <= set(range(4)) and len(clusters) >= 2


def test_churn_model_beats_chance_on_held_out_customers(spark, sf001):
    scored = jobs.churn_propensity(spark, sf001)
    test = scored.filter("split = 'test'").withColumn("churned", F.col("churned").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="churned").evaluate(test)
    assert auc > 0.6


def test_cancellation_model_scores_every_line_and_beats_chance(spark, sf001):
    scored = jobs.cancellation_propensity(spark, sf001).withColumn("cancelled", F.col("cancelled").cast("double"))
    assert scored.count() == models.cancellation_examples(raw_feed(spark, sf001)).count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="cancelled").evaluate(
        scored.filter("split = 'test'"))
    assert auc > 0.6


def test_forecast_follows_a_linear_series(spark):
    # Made-up monthly revenue: 100, 200, ..., 600 for one category.
    rows = [("tunic", datetime.date(2022, m, 1), decimal.Decimal(100 * m)) for m in range(1, 7)]
    tx = spark.createDataFrame(rows, "category string, date date, total_amount decimal(18,4)")
    out = models.category_revenue_forecast(tx, window_months=6).first()
    assert out["forecast_month"] == "2022-07"
    assert out["forecast_revenue"] == 700.0
    assert out["monthly_trend"] == 100.0


def test_forecast_keeps_dormant_categories(spark):
    # Made-up revenue: one category stopped selling a year ago.
    rows = [("tunic", datetime.date(2022, 6, 1), decimal.Decimal(10)), ("saree", datetime.date(2021, 6, 1), decimal.Decimal(10))]
    tx = spark.createDataFrame(rows, "category string, date date, total_amount decimal(18,4)")
    found = {r["category"]: r["forecast_revenue"] for r in models.category_revenue_forecast(tx).collect()}
    assert found["saree"] == 0.0 and set(found) == {"saree", "tunic"}
