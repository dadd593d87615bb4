"""Streaming jobs: after the whole stream, and across restarts, the results
equal the batch computation over the full table."""

import datetime
import os
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators import cleaning
from orderlens.plans import reports
from orderlens.schemas import STORED_FEED_SCHEMA
from orderlens.sources.catalog import table_path
from orderlens.streaming import feed_stream, spend_spikes
from orderlens.testing import compare


def _land(spark, data_dir, table, time_col, landing, parts):
    """Split a table into ``parts`` files in ``time_col`` order, under ``landing``."""
    src = spark.read.parquet(table_path(spark, data_dir, table))
    ranked = src.withColumn("_b", F.ntile(parts).over(Window.orderBy(time_col)))
    folders = []
    for b in range(1, parts + 1):
        folder = os.path.join(landing, f"{b:03d}")
        ranked.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _ms(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def feed_landing(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landing"))
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    staged = _land(spark, data_dir, "order_lines", "exported_at", os.path.join(root, "all"), 6)
    return data_dir, staged


def _link_first(staged, k, target):
    os.makedirs(target, exist_ok=True)
    for folder in staged[:k]:
        dest = os.path.join(target, os.path.basename(folder))
        if not os.path.exists(dest):
            os.symlink(folder, dest)
    return os.path.join(target, "*")


def test_incremental_append_survives_restart(spark, feed_landing, scratch):
    data_dir, staged = feed_landing
    landing = os.path.join(scratch, "landing")
    glob_path = _link_first(staged, 3, landing)
    feed_stream.incremental_feed_append(spark, glob_path, f"{scratch}/tables", f"{scratch}/ckpt",
                                        max_files_per_trigger=1)
    _link_first(staged, 6, landing)
    feed_stream.incremental_feed_append(spark, glob_path, f"{scratch}/tables", f"{scratch}/ckpt",
                                        max_files_per_trigger=2)
    # A third run with nothing new must not add rows.
    feed_stream.incremental_feed_append(spark, glob_path, f"{scratch}/tables", f"{scratch}/ckpt")
    got = spark.read.parquet(f"{scratch}/tables/transactions").select(*cleaning.TRANSACTION_COLUMNS)
    assert _ms(got) == _ms(jobs.clean_transactions(spark, data_dir))
    cancelled = spark.read.parquet(f"{scratch}/tables/cancelled_orders").select(*cleaning.CANCELLED_COLUMNS)
    assert _ms(cancelled) == _ms(jobs.cancelled_lines(spark, data_dir))


def test_stream_monthly_revenue_with_restart(spark, feed_landing, scratch):
    data_dir, staged = feed_landing
    landing = os.path.join(scratch, "landing")
    glob_path = _link_first(staged, 2, landing)
    feed_stream.stream_monthly_revenue(spark, glob_path, f"{scratch}/state", f"{scratch}/ckpt",
                                       max_files_per_trigger=1)
    _link_first(staged, 6, landing)
    feed_stream.stream_monthly_revenue(spark, glob_path, f"{scratch}/state", f"{scratch}/ckpt",
                                       max_files_per_trigger=1)
    got = feed_stream.monthly_revenue_view(spark, f"{scratch}/state")
    assert _ms(got) == _ms(jobs.monthly_revenue(spark, data_dir))


def test_stream_cancellations_and_dedup(spark, feed_landing, scratch):
    data_dir, staged = feed_landing
    glob_path = _link_first(staged, 6, os.path.join(scratch, "landing"))
    feed_stream.stream_cancellation_by_state(spark, glob_path, f"{scratch}/state", f"{scratch}/ckpt",
                                             max_files_per_trigger=2)
    assert _ms(feed_stream.cancellation_by_state_view(spark, f"{scratch}/state")) == \
        _ms(reports.cancellation_by_state(jobs.cancelled_lines(spark, data_dir)))
    feed_stream.stream_dedup_lines(spark, glob_path, f"{scratch}/dedup", f"{scratch}/ckpt",
                                   max_files_per_trigger=2)
    deduped = spark.read.parquet(f"{scratch}/dedup")
    raw = jobs.raw_feed_ingest(spark, data_dir)
    assert deduped.count() == raw.select("row_order").distinct().count()
    assert _ms(deduped) == _ms(raw.dropDuplicates(["row_order"]))


def test_changed_months_are_published_as_whole_rows(spark, feed_landing, scratch):
    data_dir, staged = feed_landing
    glob_path = _link_first(staged, 6, os.path.join(scratch, "landing"))
    feed_stream.stream_monthly_revenue(spark, glob_path, f"{scratch}/state", f"{scratch}/ckpt", max_files_per_trigger=1)
    log = spark.read.parquet(f"{scratch}/state/months")
    assert log.select("batch_id").distinct().count() == 6
    rising = {}
    for row in log.orderBy("batch_id").collect():
        before = rising.get(row["year_month"], (0, 0, 0))
        rising[row["year_month"]] = now = (row["revenue_exact"], row["orders"], row["customers"])
        assert now >= before and row["revenue_exact"] > before[0]


@pytest.mark.parametrize("snapshots", [2, 100])
def test_spend_spikes_for_any_batches(spark, feed_landing, scratch, monkeypatch, snapshots):
    monkeypatch.setattr(feed_stream, "SNAPSHOT_BATCHES", snapshots)
    data_dir, staged = feed_landing
    results = []
    for name, first, files in (("a", 2, 1), ("b", 5, 3)):  # stopped and started again in between
        for k in (first, 6):
            glob_path = _link_first(staged, k, os.path.join(scratch, name, "landing"))
            spend_spikes.stream_spend_spikes(spark, glob_path, f"{scratch}/{name}/out", f"{scratch}/{name}/ckpt",
                                             max_files_per_trigger=files)
        view = spend_spikes.spend_spikes_view(spark, f"{scratch}/{name}/out")
        assert compare(view, spend_spikes.STREAM_SPEND_SPIKES_SQL, data_dir) == []
        results.append(_ms(view))
    assert results[0] == results[1] and results[0]


def test_an_export_may_be_cut_by_a_batch(spark, scratch):
    # Made-up lines of one customer: the last export comes in two files.
    lines = [(i, f"A{i}", "100", i) for i in range(1, 6)] + [(7, "C", "500", 9), (8, "D", "90", 9), (9, "C", "1000", 9)]
    names = [f.name for f in STORED_FEED_SCHEMA]
    for number, part in enumerate((lines[:7], lines[7:])):
        rows = [{"index": i, "order_id": o, "amount": a, "qty": "1", "date": "05-01-22", "status": "Shipped", "ship_postal_code": "7",
                 "exported_at": datetime.datetime(2022, 5, day)} for i, o, a, day in part]
        (spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], STORED_FEED_SCHEMA)
         .coalesce(1).write.parquet(f"{scratch}/landing/{number}"))
    spend_spikes.stream_spend_spikes(spark, f"{scratch}/landing/*", f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1)
    found = spend_spikes.spend_spikes_view(spark, f"{scratch}/out").collect()
    # 1500 against a mean of (5 * 100 + 1500) / 6.
    assert [(r["order_id"], r["n_orders"], r["avg_order_value"], r["spike_pct"]) for r in found] == [("C", 6, 333.33, 350.0)]


@pytest.fixture()
def heap_state(spark):
    """A session that was not set up for streams: Spark's own state store keeps one value a key."""
    ours = spark.conf.get(feed_stream.STATE_STORE)
    other = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(feed_stream.STATE_STORE, other)
    yield
    assert spark.conf.get(feed_stream.STATE_STORE) == other
    spark.conf.set(feed_stream.STATE_STORE, ours)


def test_spend_spikes_in_any_session(spark, feed_landing, scratch, heap_state):
    data_dir, staged = feed_landing
    glob_path = _link_first(staged, 6, os.path.join(scratch, "landing"))
    spend_spikes.stream_spend_spikes(spark, glob_path, f"{scratch}/out", f"{scratch}/ckpt")
    assert compare(spend_spikes.spend_spikes_view(spark, f"{scratch}/out"), spend_spikes.STREAM_SPEND_SPIKES_SQL, data_dir) == []


@pytest.mark.parametrize("processor", [spend_spikes.SpendSpikes()])
def test_processors_start_where_the_package_is_missing(processor, tmp_path):
    load = "import sys, pickle; pickle.load(sys.stdin.buffer).close(); assert 'orderlens' not in sys.modules"
    elsewhere = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", load], input=cloudpickle.dumps(processor), cwd=tmp_path, env=elsewhere, check=True)
