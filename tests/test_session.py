"""Jobs in a plain session, and feeds without a row number."""

import os
import subprocess
import sys

import pyarrow as pa
from pyspark.sql import functions as F

from orderlens import session
from orderlens.functions.parse import coerce_quantity
from orderlens.sources.feed import read_feed_csv


def test_a_plain_session_needs_no_checkpoint_setting(sf0001):
    code = ("import sys; from orderlens.session import build_session; from orderlens import jobs; "
            "print(jobs.customer_segments(build_session('local[2]', shuffle_partitions=2), sys.argv[1]).count())")
    done = subprocess.run([sys.executable, "-c", code, sf0001], capture_output=True, text=True,
                          cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert done.returncode == 0, done.stderr[-2000:]
    assert int(done.stdout.split()[-1]) > 0


def test_rows_without_an_index_keep_the_file_order(spark, scratch):
    names = ["order_id", "date", "amount", "qty", "status", "sku", "style", "category",
             "ship_city", "ship_state", "ship_postal_code", "ship_country"]
    for part in range(3):  # made-up orders, numbered in file order
        with open(os.path.join(scratch, f"feed-{part}.csv"), "w") as file:
            file.write(",".join(names) + "\n")
            file.writelines(f"{part * 50 + i:04d}" + ",x" * (len(names) - 1) + "\n" for i in range(50))
    rows = read_feed_csv(spark, scratch).orderBy("row_order").collect()
    assert [int(r["order_id"]) for r in rows] == list(range(150))
    assert len({r["row_order"] for r in rows}) == 150


def test_quantities_are_truncated_not_rounded(spark):
    values = {"2.9999999": 2, "-1.9999999": -1, "1.0": 1, "few": 0, None: 0, "1e1": 10}
    rows = spark.createDataFrame([(v,) for v in values], "q string").select("q", coerce_quantity(F.col("q")).alias("n"))
    assert {r["q"]: r["n"] for r in rows.collect()} == values


def test_long_texts_go_to_python_in_small_batches(spark):
    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    own = spark.newSession()
    session.limit_batches(own)
    texts = own.range(0, 6000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    assert texts.select(batch_bytes("text").alias("n")).agg(F.max("n")).first()[0] < 1.1 * session.BATCH_BYTES
    session.limit_batches(own, 5 << 20)
    assert own.conf.get(session.BATCH_LIMIT) == str(5 << 20)
    own.conf.set(session.BATCH_LIMIT, "1m")
    session.limit_batches(own)
    assert own.conf.get(session.BATCH_LIMIT) == "1m"
