"""Loading the feed in files and in deliveries."""

import os

import pytest
from pyspark.sql import functions as F

from orderlens.operators import cleaning, rfm
from orderlens.plans import incremental, refresh, reports
from orderlens.schemas import REQUIRED_COLUMNS
from orderlens.sources import store
from orderlens.sources.feed import MissingColumnsError, raw_feed, read_feed_csv


def _rows(df):
    return sorted(map(repr, df.collect()))


def _tables(spark, warehouse):
    return {table: _rows(df.select(sorted(df.columns))) for table, df in refresh.stored_tables(spark, warehouse).items()}


def _expected(raw):
    transactions = cleaning.clean_transactions(raw)
    frames = {"transactions": transactions, "cancelled_orders": cleaning.cancelled_lines(raw),
              "customers": rfm.customer_rfm(transactions), "products": reports.product_summary(transactions)}
    return {table: _rows(df.select(sorted(df.columns))) for table, df in frames.items()}


def test_every_delivery_leaves_the_tables_as_a_full_load_would(spark, odd, scratch):
    raw = raw_feed(spark, odd)
    # Unequal deliveries, the second of which holds nothing usable.
    parts = [raw.where("row_order % 10 < 3"), raw.where("row_order % 10 = 3").withColumn("date", F.lit("unknown")),
             raw.where("row_order % 10 > 3")]
    for number, part in enumerate(parts):
        assert incremental.load_delivery(spark, part, scratch, f"day {number}")
        so_far = parts[0]
        for earlier in parts[1:number + 1]:
            so_far = so_far.unionByName(earlier)
        assert _tables(spark, scratch) == _expected(so_far)


def test_a_delivery_counts_once_and_a_failed_one_not_at_all(spark, odd, scratch):
    raw = raw_feed(spark, odd)
    assert incremental.load_delivery(spark, raw.where("row_order % 2 = 0"), scratch, "even")
    before = _tables(spark, scratch)
    assert not incremental.load_delivery(spark, raw.where("row_order % 2 = 0"), scratch, "even")
    broken = raw.where("row_order % 2 = 1").withColumn("sku", F.raise_error(F.lit("made up for the test")).cast("string"))
    with pytest.raises(Exception, match="made up"):
        incremental.load_delivery(spark, broken, scratch, "odd")
    assert _tables(spark, scratch) == before
    assert incremental.load_delivery(spark, raw.where("row_order % 2 = 1"), scratch, "odd")
    assert _tables(spark, scratch)["customers"] == _expected(raw)["customers"]


def test_a_release_replaces_all_tables_at_once(spark, scratch):
    old = [store.add_part(spark.range(n), scratch, name) for name, n in (("a", 2), ("b", 3))]
    store.publish(spark, scratch, old)
    new = store.add_part(spark.range(5), scratch, "a")  # complete, but not released
    assert store.read_stored(spark, scratch, "a").count() == 2
    store.publish(spark, scratch, [*old, new])
    assert [store.read_stored(spark, scratch, name).count() for name in "ab"] == [7, 3]
    store.write_layout(spark.range(1), scratch, "a")
    assert [store.read_stored(spark, scratch, name).count() for name in "ab"] == [1, 3]
    with pytest.raises(FileNotFoundError):
        store.read_stored(spark, scratch, "c")


def test_text_in_csv_files_arrives_unchanged(spark, scratch):
    # Made-up values.
    values = ["a,b", 'say "so"', " outer ", "tab\tinside", "semi;colon", "'", "é"]
    headers = [name.replace("_", " ").title() for name in REQUIRED_COLUMNS]
    with open(os.path.join(scratch, "feed.csv"), "w", encoding="utf-8") as file:
        file.write(",".join(headers) + "\n")
        for value in values:
            file.write(",".join('"' + value.replace('"', '""') + '"' for _ in headers) + "\n")
    rows = read_feed_csv(spark, scratch).orderBy("row_order").collect()
    assert [[row[name] for name in REQUIRED_COLUMNS] for row in rows] == [[value] * len(headers) for value in values]


def test_a_feed_without_a_required_column_fails(spark, scratch):
    with open(os.path.join(scratch, "feed.csv"), "w") as file:
        file.write(",".join(REQUIRED_COLUMNS[:-1]) + "\n")
    with pytest.raises(MissingColumnsError, match=REQUIRED_COLUMNS[-1]):
        refresh.order_feed_refresh(spark, read_feed_csv(spark, scratch), scratch + "/warehouse")


def test_many_files_keep_their_order(spark, scratch):
    files = 17_000
    for number in range(files):
        with open(os.path.join(scratch, f"feed-{number:05d}.csv"), "w") as file:
            file.write(",".join(REQUIRED_COLUMNS) + f"\n{number}" + "," * (len(REQUIRED_COLUMNS) - 1) + "\n")
    cost = spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", "50000")
        feed = read_feed_csv(spark, scratch)
        assert feed.where(F.col("row_order") == F.col("order_id").cast("long")).count() == files == feed.count()
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", cost)
