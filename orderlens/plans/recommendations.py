"""Styles that each customer is likely to buy next.

Customers are never paired with the whole catalogue.  The styles are ranked by how well
they sell, and a customer's own ranks leave gaps: the first of the missing ranks are the
candidates.  A logistic regression, trained on what customers bought in the horizon before
the date of the list, then puts the candidates in order.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.ranking import global_rank
from orderlens.operators.rfm import identified_lines
from orderlens.session import materialized

# Candidates for each place of a list: enough for the model to choose from.
CANDIDATES_PER_PLACE = 3
# How much a customer buys is the same for all its candidates, but without it the model would
# take weak sellers for good ones: busy customers own the best sellers already.
FEATURES = ["sold", "sold_lately", "familiar", "activity"]


def style_recommendations(transactions: DataFrame, k: int = 10, horizon_days: int = 30) -> DataFrame:
    """The ``k`` styles, best first, that each customer is likeliest to buy in the next
    ``horizon_days``: one list as of the latest date and one as of ``horizon_days`` before.

    A list is learned from rows up to its date only.  It holds styles that the customer has
    not bought yet, and has fewer than ``k`` only if no others are left.  Lines without a
    postal code or with the style 'nan' are left out.
    """
    sales = materialized(
        identified_lines(transactions).where(F.col("style") != "nan")
        .groupBy("customer_id", "style", "category", "date").agg(F.count("*").alias("lines")), "sales")
    latest = sales.agg(F.max("date")).first()[0]
    lists = [_lists(sales, F.date_sub(F.lit(latest), days), k, horizon_days) for days in (0, horizon_days)]
    return lists[0].unionByName(lists[1])


def unbought(bought: DataFrame, n_styles: Column, n: int) -> DataFrame:
    """The ``n`` smallest ranks from 1 to ``n_styles`` that each customer's ranks lack.

    ``bought`` holds each (customer_id, rank) once.  After the i-th own rank, a missing
    rank r is the (r - i)-th missing one.
    """
    start = bought.select("customer_id").distinct().withColumn("rank", F.lit(0).cast("bigint"))
    own = Window.partitionBy("customer_id").orderBy("rank")
    gaps = start.unionByName(bought.select("customer_id", F.col("rank").cast("bigint").alias("rank"))).select(
        "customer_id", (F.col("rank") + 1).alias("first"),
        F.least(F.coalesce(F.lead("rank").over(own) - 1, n_styles), F.row_number().over(own) - 1 + n).alias("last"))
    return (gaps.where(F.col("first") <= F.col("last"))
            .select("customer_id", F.explode(F.sequence("first", "last")).alias("rank")))


def _candidates(sales: DataFrame, as_of: Column, k: int, horizon_days: int) -> DataFrame:
    """Candidates of every customer with sales by ``as_of``, with their features."""
    past = sales.where(F.col("date") <= as_of)
    lately = F.when(F.col("date") > F.date_sub(as_of, horizon_days), F.col("lines")).otherwise(0)
    styles = global_rank(
        past.groupBy("style").agg((-F.sum("lines")).alias("fewest"), F.sum(lately).alias("lately"),
                                  F.mode("category", True).alias("category")),
        ["fewest", "style"], "rank", "n_styles")
    bought = past.select("customer_id", "style").distinct().join(styles.select("style", "rank"), "style")
    spread = past.groupBy("customer_id", "category").agg(F.sum("lines").alias("in_category"))
    totals = past.groupBy("customer_id").agg(F.sum("lines").alias("in_all"))
    n_styles = styles.agg(F.max("n_styles")).scalar()
    return (unbought(bought, n_styles, k * CANDIDATES_PER_PLACE)
            .join(styles, "rank").join(totals, "customer_id").join(spread, ["customer_id", "category"], "left")
            .select("customer_id", "style", "rank", F.log1p(-F.col("fewest")).alias("sold"),
                    F.log1p("lately").alias("sold_lately"),
                    (F.coalesce("in_category", F.lit(0)) / F.col("in_all")).alias("familiar"),
                    F.log1p("in_all").alias("activity")))


def _lists(sales: DataFrame, as_of: Column, k: int, horizon_days: int) -> DataFrame:
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    before = F.date_sub(as_of, horizon_days)
    next_bought = (sales.where((F.col("date") > before) & (F.col("date") <= as_of))
                   .select("customer_id", "style").distinct().withColumn("bought", F.lit(1.0)))
    examples = materialized(
        assemble.transform(_candidates(sales, before, k, horizon_days).join(next_bought, ["customer_id", "style"], "left"))
        .select("features", F.coalesce("bought", F.lit(0.0)).alias("bought")), "examples")
    candidates = assemble.transform(_candidates(sales, as_of, k, horizon_days))
    score = -F.col("rank").cast("double")  # without a purchase to learn from, the best sellers
    if examples.select("bought").distinct().count() == 2:
        candidates = LogisticRegression(labelCol="bought", regParam=0.001).fit(examples).transform(candidates)
        score = vector_to_array("probability")[1]
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "rank")
    return (candidates.select("customer_id", "style", "rank", score.alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("customer_id", as_of.alias("as_of"), "rank", "style"))
