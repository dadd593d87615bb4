"""Stored tables, exports and the refresh job read back exactly."""

import csv
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators import cleaning
from orderlens.plans import refresh
from orderlens.sources import store
from orderlens.sources.feed import raw_feed


def _multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_stores_the_query_results_and_is_repeatable(spark, odd, scratch):
    raw = raw_feed(spark, odd)
    first = {r[0]: r[1] for r in refresh.order_feed_refresh(spark, raw, scratch).collect()}
    assert first == {
        "transactions": jobs.clean_transactions(spark, odd).count(),
        "cancelled_orders": jobs.cancelled_lines(spark, odd).count(),
        "customers": jobs.customer_rfm(spark, odd).count(),
        "products": jobs.product_summary(spark, odd).count(),
    }
    stored_tx = _multiset(store.read_stored(spark, scratch, "transactions", cleaning.TRANSACTION_COLUMNS))
    assert stored_tx == _multiset(jobs.clean_transactions(spark, odd))
    stored_customers = store.read_stored(spark, scratch, "customers").select(*jobs.customer_rfm(spark, odd).columns)
    assert _multiset(stored_customers) == _multiset(jobs.customer_rfm(spark, odd))
    assert spark.table("vw_kpis").count() == 1
    again = {r[0]: r[1] for r in refresh.order_feed_refresh(spark, raw, scratch).collect()}
    assert again == first
    assert _multiset(store.read_stored(spark, scratch, "transactions", cleaning.TRANSACTION_COLUMNS)) == \
        stored_tx


def test_partitioned_write_layout(spark, sf0001, scratch):
    tx = jobs.clean_transactions(spark, sf0001)
    path = os.path.join(scratch, "tx")
    counts = {r[0]: r[1] for r in refresh.partitioned_table_write(spark, tx, path).collect()}
    assert counts == {r[0]: r[1] for r in tx.groupBy("year_month").count().collect()}
    assert any(p.startswith("year_month=") for p in os.listdir(store.newest_version(spark, path).removeprefix("file:")))
    back = spark.read.parquet(store.newest_version(spark, path)).select(*cleaning.TRANSACTION_COLUMNS)
    assert _multiset(back) == _multiset(tx)


def test_report_export_round_trip(spark, odd, scratch):
    raw = raw_feed(spark, odd)
    warehouse = os.path.join(scratch, "wh")
    refresh.order_feed_refresh(spark, raw, warehouse)
    tables = refresh.stored_tables(spark, warehouse)
    out = os.path.join(scratch, "out")
    counts = {r[0]: r[1] for r in refresh.report_export(spark, tables, out).collect()}
    assert set(counts) == set(refresh.REPORT_VIEWS + refresh.BUNDLE_EXTRAS)
    bundle = json.load(open(glob.glob(os.path.join(out, "bundle", "*.txt"))[0]))
    assert {k: len(v) for k, v in bundle.items()} == counts
    frames = refresh.report_frames(tables)
    by_state = [tuple(r) for r in frames["cancellation_by_state"].collect()]
    with open(glob.glob(os.path.join(out, "csv", "cancellation_by_state", "*.csv"))[0]) as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["state", "cancelled_orders", "cancelled_amount"]
    assert [(r[0], int(r[1]), float(r[2])) for r in rows[1:]] == by_state
    with open(glob.glob(os.path.join(out, "csv", "kpis", "*.csv"))[0]) as fh:
        kpi_text = fh.read()
    assert "E" not in kpi_text.split("\n")[1]
    anomalies = bundle["anomalous_customers"]
    assert all("segment" in r for r in anomalies)


def test_plain_text_keeps_digits(spark):
    df = spark.createDataFrame([(71673394.0, 0.1, None)], "a double, b double, c double")
    assert tuple(store.plain_text(df).first()) == ("71673394", "0.1", None)


def test_stored_layout_sorted_within_partitions(spark, sf0001, scratch):
    tx = jobs.clean_transactions(spark, sf0001)
    path = os.path.join(scratch, "sorted")
    store.write_table(tx, path, ["year_month"], ["date", "customer_id"])
    files = spark.read.parquet(store.newest_version(spark, path)).withColumn("_f", F.input_file_name())
    for r in files.groupBy("_f").agg(F.collect_list(F.struct("date", "customer_id")).alias("rows")).collect():
        keys = [(x["date"], x["customer_id"]) for x in r["rows"]]
        assert keys == sorted(keys)


def test_dispositions_partition_the_feed(spark, odd):
    raw = raw_feed(spark, odd)
    counts = {r[0]: r[1] for r in cleaning.parse_feed(raw)
              .groupBy(cleaning.disposition().alias("d")).count().collect()}
    assert counts.get("kept", 0) == cleaning.clean_transactions(raw).count()
    assert counts.get("cancelled", 0) == cleaning.cancelled_lines(raw).count()
    assert counts.get("quarantined", 0) == cleaning.feed_quarantine(raw).count()
    assert sum(counts.values()) == raw.count()


def test_a_failed_write_leaves_the_stored_version(spark, scratch):
    path = os.path.join(scratch, "table")
    store.write_table(spark.range(3), path)
    with pytest.raises(Exception, match="made up"):
        store.write_table(spark.range(5).select(F.raise_error(F.lit("made up for the test")).alias("id")), path)
    assert spark.read.parquet(store.newest_version(spark, path)).count() == 3
    store.write_table(spark.range(7), path)
    assert spark.read.parquet(store.newest_version(spark, path)).count() == 7


def test_jobs_keep_a_table_in_one_place(spark, odd):
    first, again = (jobs.product_summary(spark, odd) for _ in range(2))
    tables = {os.path.dirname(os.path.dirname(df.inputFiles()[0])) for df in (first, again)}
    assert len(tables) == 1 and _multiset(first) == _multiset(again)
