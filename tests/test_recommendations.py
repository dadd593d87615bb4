"""Style recommendations: complete lists, nothing bought before, and as good as best sellers."""

import datetime
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans import recommendations


def test_missing_ranks_match_a_plain_search(spark):
    own = {"a": [1, 2, 5], "b": [7], "c": list(range(1, 8)), "d": [2, 4, 6], "e": [6, 7]}
    bought = spark.createDataFrame([(c, r) for c, ranks in own.items() for r in ranks], "customer_id string, rank int")
    for n in (1, 3, 9):
        found = defaultdict(list)
        for customer, rank in recommendations.unbought(bought, F.lit(7), n).collect():
            found[customer].append(rank)
        assert {c: sorted(found[c]) for c in own} == {c: [r for r in range(1, 8) if r not in ranks][:n] for c, ranks in own.items()}


def test_lists_are_complete_and_new_to_the_customer(spark):
    # Made-up sales of five styles; customer 4 is new since the backtest's date, one line has no postal code.
    start = datetime.date(2022, 1, 1)
    rows = [(c, "10", style, "set", start + datetime.timedelta(day)) for c, style, day in [
        ("1", "A", 0), ("1", "B", 1), ("2", "A", 2), ("2", "C", 40), ("3", "D", 3), ("3", "nan", 3), ("4", "E", 75), ("1", "D", 80)]]
    rows.append(("<NA>", None, "F", "set", start))
    sales = spark.createDataFrame(rows, "customer_id string, ship_postal_code string, style string, category string, date date")
    lists = defaultdict(list)
    for row in recommendations.style_recommendations(sales, k=3).orderBy("rank").collect():
        lists[row["customer_id"], (row["as_of"] - start).days].append((row["rank"], row["style"]))
    expected = {("1", 80): 2, ("2", 80): 3, ("3", 80): 3, ("4", 80): 3, ("1", 50): 2, ("2", 50): 2, ("3", 50): 3}
    assert {key: len(found) for key, found in lists.items()} == expected
    for (customer, day), found in lists.items():
        own = {r[2] for r in rows if r[0] == customer and (r[4] - start).days <= day}
        assert [rank for rank, _ in found] == list(range(1, len(found) + 1))
        assert not own & {style for _, style in found} and len({style for _, style in found}) == len(found)


def test_no_sales_give_no_lists(spark):
    empty = spark.createDataFrame([], "customer_id string, ship_postal_code string, style string, category string, date date")
    assert recommendations.style_recommendations(empty).count() == 0


def test_backtest_is_as_good_as_best_sellers(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    lists = jobs.style_recommendations(spark, folder).collect()
    cut = min(row["as_of"] for row in lists)
    sold, own, later = Counter(), defaultdict(set), set()
    for customer, style, date in jobs.Workload(spark, folder).transactions.where(
            "ship_postal_code is not null and style != 'nan'").select("customer_id", "style", "date").collect():
        if date <= cut:
            sold[style] += 1
            own[customer].add(style)
        else:
            later.add((customer, style))
    best = sorted(sold, key=lambda style: (-sold[style], style))
    plain = sum((c, s) in later for c in own for s in [s for s in best if s not in own[c]][:10])
    found = [(row["customer_id"], row["style"]) for row in lists if row["as_of"] == cut]
    assert len(found) == sum(min(10, len(best) - len(styles)) for styles in own.values())
    hits = sum(pair in later for pair in found)
    assert hits >= 0.9 * plain > 0, (hits, plain)
