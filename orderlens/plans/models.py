"""Learned views of the same data, built with Spark ML (distributed fitting).

* ``rfm_kmeans_segments``: k-means on standardised recency, frequency and
  spend, a data-driven alternative to the rule-based segments.
* ``cancellation_propensity``: logistic regression of "this line will be
  cancelled" on its category, state, channel, service level, price and month.
* ``churn_propensity``: logistic regression of "no order within the horizon"
  on a customer's history before a cut-off date.
* ``category_revenue_forecast``: next month's revenue per category from a
  least-squares trend over the trailing months.

Train/test splits are a hash of the row's key, so they are repeatable and do
not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import money
from orderlens.functions.text import fold_spaces_lower, strip_text
from orderlens.operators import cleaning
from orderlens.operators.rfm import identified_lines
from orderlens.session import materialized


def holdout_flag(key, test_percent: int = 20, seed: int = 7):
    """True for the repeatable ``test_percent`` share of keys held out for testing."""
    return F.abs(F.xxhash64(F.lit(seed), key.cast("string"))) % 100 < test_percent


def rfm_kmeans_segments(customers: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Cluster customers on standardised (recency_days, log frequency, log spend)."""
    data = customers.select("customer_id", "segment", "recency_days", "frequency", "monetary",
                            F.log1p(F.col("monetary").cast("double")).alias("log_monetary"),
                            F.log1p("frequency").alias("log_frequency"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["recency_days", "log_frequency", "log_monetary"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(data)
    scored = model.transform(data)
    centers = model.stages[-1].clusterCenters()
    center_of = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    feats = vector_to_array("features")
    dist = F.sqrt(F.aggregate(F.sequence(F.lit(0), F.lit(2)), F.lit(0.0),
                              lambda acc, i: acc + F.pow(feats[i] - center_of[F.col("cluster")][i], 2)))
    return scored.select("customer_id", F.col("cluster").cast("int").alias("cluster"),
                         "recency_days", "frequency", "monetary", "segment",
                         dist.alias("distance"))


def _level(c):
    """A categorical level; missing and blank values get their own named level."""
    return F.when(c.isNull(), F.lit("(missing)")).when(c == "", F.lit("(blank)")).otherwise(c)


def cancellation_examples(raw: DataFrame) -> DataFrame:
    """Lines with an id and a date, labelled 1 when cancelled.  Many cancelled
    lines have no amount, so a missing price is a feature of its own."""
    parsed = cleaning.parse_feed(raw).filter(F.col("order_id").isNotNull() & F.col("_date").isNotNull())
    return parsed.select(
        "row_order", "order_id",
        F.col("_cancelled").cast("double").alias("label"),
        _level(strip_text("category")).alias("category"),
        _level(fold_spaces_lower("ship_state")).alias("state"),
        _level(strip_text("fulfilment")).alias("fulfilment"),
        _level(F.col("ship_service_level")).alias("service_level"),
        _level(F.col("sales_channel")).alias("channel"),
        F.log1p(F.greatest(F.coalesce(F.col("_amount").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_price"),
        F.col("_amount").isNull().cast("double").alias("no_price"),
        F.month("_date").cast("string").alias("month"))


def cancellation_propensity(raw: DataFrame) -> DataFrame:
    """Every line with an id and a date, and its predicted cancellation probability.

    Columns: row_order, order_id, cancelled (the label), probability, split: the
    model is fitted on the ``train`` lines only.
    """
    data = materialized(cancellation_examples(raw).withColumn("_test", holdout_flag(F.col("row_order"))), "examples")
    cats = ["category", "state", "fulfilment", "service_level", "channel", "month"]
    model = Pipeline(stages=[
        StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + ["log_price", "no_price"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(data.filter(~F.col("_test")))
    return model.transform(data).select(
        "row_order", "order_id", F.col("label").cast("int").alias("cancelled"),
        vector_to_array("probability")[1].alias("probability"),
        F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train")).alias("split"))


CHURN_FEATURES = ["recency_days", "frequency", "log_monetary", "tenure_days"]


def _order_history(lines: DataFrame, as_of: Column) -> DataFrame:
    """What a customer's orders up to a date say about the next one."""
    per_order = lines.filter(F.col("date") <= as_of).groupBy("customer_id", "order_id").agg(
        F.sum("total_amount").alias("_t"), F.max("date").alias("_d"), F.min("date").alias("_f"))
    return per_order.groupBy("customer_id").agg(
        F.datediff(as_of, F.max("_d")).cast("double").alias("recency_days"),
        F.count(F.lit(1)).cast("double").alias("frequency"),
        F.log1p(F.sum("_t").cast("double")).alias("log_monetary"),
        F.datediff(as_of, F.min("_f")).cast("double").alias("tenure_days"))


def churn_examples(transactions: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Customers active before the cut-off (latest date minus the horizon),
    with features from that history and label 1 when they did not order in
    the following ``horizon_days``."""
    lines = identified_lines(transactions)
    cutoff = F.date_sub(lines.agg(F.max("date")).scalar(), horizon_days)
    future = lines.filter(F.col("date") > cutoff).select("customer_id").distinct().withColumn("_active", F.lit(1))
    return (_order_history(lines, cutoff).join(future, "customer_id", "left")
            .withColumn("label", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0))
            .drop("_active"))


def churn_propensity(transactions: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Every customer's probability of not ordering in the next ``horizon_days``.

    The rule is learned from an earlier date: ``churned`` says whether the customer ordered
    since, ``churn_probability`` what the rule said then; both are null for customers who
    joined later.  ``next_churn_probability`` applies the same rule to all orders.
    """
    data = materialized(churn_examples(transactions, horizon_days).withColumn(
        "_test", holdout_flag(F.col("customer_id"))), "examples")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(data.filter(~F.col("_test")))
    chance = vector_to_array("probability")[1]
    earlier = model.transform(data).select(
        "customer_id", F.col("label").cast("int").alias("churned"), chance.alias("churn_probability"),
        F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train")).alias("split"))
    lines = identified_lines(transactions)
    now = model.transform(_order_history(lines, lines.agg(F.max("date")).scalar()))
    return (now.select("customer_id", chance.alias("next_churn_probability")).join(earlier, "customer_id", "left")
            .select("customer_id", "churned", "churn_probability", "split", "next_churn_probability"))


SPEND_FEATURES = ["recency", "tenure", "orders", "spend", "recent_orders", "recent_spend"]


def _spend_history(lines: DataFrame, as_of: Column, horizon_days: int) -> DataFrame:
    """What is known of every customer at the end of a day, each value as a logarithm."""
    past = lines.where(F.col("date") <= as_of)
    recent = F.col("date") > F.date_sub(as_of, horizon_days)
    known = past.groupBy("customer_id").agg(
        F.datediff(as_of, F.max("date")).alias("recency"), F.datediff(as_of, F.min("date")).alias("tenure"),
        F.countDistinct("order_id").alias("orders"), F.sum("total_amount").alias("spend"),
        F.countDistinct(F.when(recent, F.col("order_id"))).alias("recent_orders"),
        F.coalesce(F.sum(F.when(recent, F.col("total_amount"))), F.lit(0)).alias("recent_spend"))
    return known.select("customer_id", *[F.log1p(F.col(name).cast("double")).alias(name) for name in SPEND_FEATURES])


def customer_spend_forecast(transactions: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Every customer's expected spend in the ``horizon_days`` after the latest order date,
    and the same forecast made that many days earlier, next to what was spent since.

    One model gives the chance that a customer buys, another how much a buyer spends; the
    forecast is their product.  Both learn from the earlier date and from four fifths of
    the customers.  Without both buyers and others among them, the chance is their share.
    """
    lines = materialized(identified_lines(transactions).select("customer_id", "order_id", "date", "total_amount"), "lines")
    latest = lines.agg(F.max("date")).scalar()
    cutoff = F.date_sub(latest, horizon_days)
    after = (lines.groupBy("customer_id").agg(
        F.coalesce(F.sum(F.when(F.col("date") > cutoff, F.col("total_amount"))), F.lit(0)).cast("decimal(28,4)")
        .alias("actual_spend")))
    assemble = VectorAssembler(inputCols=SPEND_FEATURES, outputCol="features")
    earlier = materialized(
        assemble.transform(_spend_history(lines, cutoff, horizon_days)).join(after, "customer_id").select(
            "customer_id", "features", "actual_spend", (F.col("actual_spend") > 0).cast("double").alias("buys"),
            F.log1p(F.col("actual_spend").cast("double")).alias("amount"),
            F.when(holdout_flag(F.col("customer_id")), "holdout").otherwise("train").alias("split")), "examples")
    now = assemble.transform(_spend_history(lines, latest, horizon_days))
    train = earlier.where(F.col("split") == "train")
    buyers = train.where(F.col("buys") == 1)
    n, n_buyers = train.count(), buyers.count()
    chance = LogisticRegression(labelCol="buys", regParam=0.001).fit(train) if 0 < n_buyers < n else None
    amount = LinearRegression(labelCol="amount", predictionCol="amount_given", regParam=0.001).fit(buyers) if n_buyers else None

    def forecast(customers: DataFrame, name: str) -> DataFrame:
        likely = F.lit(n_buyers / max(n, 1))
        if chance:
            customers, likely = chance.transform(customers), vector_to_array("probability")[1]
        spend = F.lit(0.0)
        if amount:
            customers, spend = amount.transform(customers), F.greatest(F.expm1("amount_given"), F.lit(0.0))
        return customers.withColumn(name, likely * spend)

    backtest = forecast(earlier, "backtest_spend").select("customer_id", "actual_spend", "backtest_spend", "split")
    return (forecast(now, "expected_spend").join(backtest, "customer_id", "left")
            .select("customer_id", "actual_spend", "backtest_spend", "expected_spend", "split"))


def category_revenue_forecast(transactions: DataFrame, window_months: int = 6) -> DataFrame:
    """Next month's revenue per category from a least-squares linear trend
    over the trailing ``window_months`` calendar months (months without
    sales count as 0); never below 0.  A category without recent sales has a
    forecast of 0."""
    monthly = materialized(transactions.groupBy("category", F.trunc("date", "month").alias("_m"))
                           .agg(F.sum("total_amount").cast("double").alias("_rev")), "monthly")
    last = monthly.agg(F.max("_m")).scalar()
    first = F.add_months(last, -(window_months - 1))
    cats = monthly.select("category").distinct()
    grid = cats.select("category", F.explode(F.sequence(F.lit(0), F.lit(window_months - 1))).alias("t")) \
        .withColumn("_m", F.add_months(first, F.col("t")))
    series = grid.join(monthly, ["category", "_m"], "left").withColumn("y", F.coalesce("_rev", F.lit(0.0)))
    n = F.lit(float(window_months))
    fit = series.groupBy("category").agg(
        F.sum("t").alias("st"), F.sum("y").alias("sy"), F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.max(F.when(F.col("t") == window_months - 1, F.col("y"))).alias("last_month_revenue"))
    slope = (n * F.col("sty") - F.col("st") * F.col("sy")) / (n * F.col("stt") - F.col("st") * F.col("st"))
    intercept = (F.col("sy") - slope * F.col("st")) / n
    forecast = F.greatest(F.lit(0.0), intercept + slope * F.lit(float(window_months)))
    return fit.select("category",
                      F.date_format(F.add_months(last, 1), "yyyy-MM").alias("forecast_month"),
                      money(forecast).alias("forecast_revenue"),
                      F.round("last_month_revenue", 2).alias("last_month_revenue"),
                      F.round(slope, 2).alias("monthly_trend")).orderBy("category")
