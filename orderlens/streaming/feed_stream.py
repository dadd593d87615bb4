"""Streaming loads of the order feed.

The feed lands as Parquet files in a folder (one or more per export batch).
Each job here is a Structured Streaming query with its own checkpoint, so a
stopped or crashed job resumes where it left off: file sinks commit each
micro-batch exactly once, and the aggregating jobs keep their running state
in the checkpointed state store.  No watermark is set: a line exported months
after its order date still updates its own month.

Running aggregates are published as a changelog: every micro-batch writes the
keys it changed, with their full current values, into its own ``batch_id=N``
folder (a replayed batch rewrites the same folder), and the current table is
the latest row per key.  Every few batches the current table is stored as a
snapshot, so readers need only the newest one and the batches after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderlens.functions.numeric import money, ratio_rounded
from orderlens.operators import cleaning
from orderlens.schemas import STORED_FEED_SCHEMA
from orderlens.session import DEFAULT_CONF
from orderlens.sources import store
from orderlens.sources.feed import normalize_feed

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Batches between two snapshots of a changelog.
SNAPSHOT_BATCHES = 10


def feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder of feed files as a stream with the fixed feed schema."""
    reader = spark.readStream.schema(STORED_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return normalize_feed(reader.parquet(landing))


def run(spark: SparkSession, writer: DataStreamWriter, available_now: bool = True) -> StreamingQuery:
    """Start a query, and wait for its end if it takes only what has arrived.

    The query keeps its state in RocksDB, whatever the session's own setting: such state
    grows with the feed, and processors with timers or several values need it.
    """
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
    try:
        query = (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)
    if available_now:
        query.awaitTermination()
    return query


def changelog_writer(path: str, keys: list[str]):
    """A ``foreachBatch`` function that writes each micro-batch's changed keys
    into ``path/batch_id=N`` (a replayed batch overwrites its own folder)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % SNAPSHOT_BATCHES == 0:
            (_latest(batch.sparkSession, path, keys, batch.schema, batch_id)
             .write.mode("overwrite").parquet(f"{path}-snapshots/upto={batch_id}"))
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
    return write


def _latest(spark: SparkSession, path: str, keys: list[str], schema: T.StructType | None = None,
            before: int | None = None) -> DataFrame:
    """Each key's row from the latest batch (earlier than ``before``), with its batch_id."""
    snapshots = [int(folder.rsplit("=", 1)[1]) for folder in store.complete_folders(spark, f"{path}-snapshots/upto=*")]
    start = max((upto for upto in snapshots if before is None or upto <= before), default=0)
    reader = spark.read.schema(T.StructType([*schema, T.StructField("batch_id", T.IntegerType())])) if schema else spark.read
    log = reader.parquet(path).where(F.col("batch_id") >= start)
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    if start:
        log = log.unionByName(spark.read.schema(log.schema).parquet(f"{path}-snapshots/upto={start}"))
    values = [c for c in log.columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def latest_from_changelog(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """Current rows of a changelog; ``schema`` is needed only if it may hold no rows yet."""
    return _latest(spark, path, keys, T.StructType.fromDDL(schema) if schema else None).drop("batch_id")


# ---------------------------------------------------------------------------
# Incremental append of the cleaned tables
# ---------------------------------------------------------------------------

def incremental_feed_append(spark: SparkSession, landing: str, tables: str, checkpoints: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> list:
    """Clean each arriving batch and append kept lines to ``tables/transactions``
    and cancelled lines to ``tables/cancelled_orders``.

    Cleaning is row-local, so a batch needs no other rows.  Each output is a
    file-sink query: its checkpoint and commit log make every micro-batch
    land exactly once, across restarts.
    """
    raw = feed_stream(spark, landing, max_files_per_trigger)
    outputs = {
        "transactions": cleaning.clean_transactions(raw),
        "cancelled_orders": cleaning.cancelled_lines(raw),
    }
    queries = []
    for name, df in outputs.items():
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("path", f"{tables}/{name}")
                  .option("checkpointLocation", f"{checkpoints}/{name}"))
        queries.append(run(spark, writer, available_now))
    return queries


# ---------------------------------------------------------------------------
# Running monthly revenue
# ---------------------------------------------------------------------------

_MONTH = ["year_month", "year", "month"]


def stream_monthly_revenue(spark: SparkSession, landing: str, state_dir: str, checkpoints: str,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> list:
    """Keep monthly revenue, distinct orders and distinct customers current.

    One query, and so one progress, carries the amounts of all lines and, from Spark's state
    store, each (month, order) and (month, customer) that appears for the first time.
    Every batch adds them to the totals before it and publishes the changed months as
    whole rows.  A replayed batch starts from the same totals.
    """
    tx = cleaning.clean_transactions(feed_stream(spark, landing, max_files_per_trigger))
    amounts = tx.select(*_MONTH, F.lit("amount").alias("kind"), F.lit(None).cast("string").alias("key"), "total_amount")
    keys = (tx.select(*_MONTH, F.explode(F.create_map(F.lit("order"), "order_id", F.lit("customer"), "customer_id"))
                      .alias("kind", "key"))
            .dropDuplicates(["year_month", "kind", "key"])
            .withColumn("total_amount", F.lit(0).cast("decimal(18,4)")))
    publish = changelog_writer(f"{state_dir}/months", _MONTH)

    def add(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy(*_MONTH).agg(
            F.sum("total_amount").cast("decimal(38,4)").alias("revenue_exact"),
            F.count_if(F.col("kind") == "order").alias("orders"), F.count_if(F.col("kind") == "customer").alias("customers"))
        if batch_id:
            # The batch is used once: each use would clean and look up all its lines again.
            before = _latest(spark, f"{state_dir}/months", _MONTH, added.schema, batch_id).drop("batch_id")
            added = (added.withColumn("changed", F.lit(True)).unionByName(before.withColumn("changed", F.lit(False)))
                     .groupBy(*_MONTH).agg(
                         F.sum("revenue_exact").cast("decimal(38,4)").alias("revenue_exact"), F.sum("orders").alias("orders"),
                         F.sum("customers").alias("customers"), F.bool_or("changed").alias("changed"))
                     .where("changed").drop("changed"))
        publish(added, batch_id)

    writer = (amounts.unionByName(keys).writeStream.outputMode("append").foreachBatch(add)
              .option("checkpointLocation", f"{checkpoints}/months"))
    return [run(spark, writer, available_now)]


def monthly_revenue_view(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current monthly revenue report from the streaming job's output."""
    return (latest_from_changelog(spark, f"{state_dir}/months", _MONTH)
            .select(*_MONTH, money("revenue_exact").alias("revenue"), "orders", "customers",
                    ratio_rounded("revenue_exact", "orders").alias("avg_order_value"))
            .orderBy("year_month"))


# ---------------------------------------------------------------------------
# Running cancellations by state
# ---------------------------------------------------------------------------

def stream_cancellation_by_state(spark: SparkSession, landing: str, state_dir: str, checkpoints: str,
                                 max_files_per_trigger: int | None = None,
                                 available_now: bool = True) -> list:
    """Keep cancelled lines and amount per raw state spelling current."""
    cancelled = cleaning.cancelled_lines(feed_stream(spark, landing, max_files_per_trigger))
    agg = (cancelled.filter(F.col("ship_state").isNotNull() & (F.col("ship_state") != ""))
           .groupBy(F.col("ship_state").alias("state"))
           .agg(F.count(F.lit(1)).alias("cancelled_orders"), F.sum("amount").alias("amount_exact")))
    writer = (agg.writeStream.outputMode("update")
              .foreachBatch(changelog_writer(f"{state_dir}/by_state", ["state"]))
              .option("checkpointLocation", f"{checkpoints}/by_state"))
    return [run(spark, writer, available_now)]


def cancellation_by_state_view(spark: SparkSession, state_dir: str) -> DataFrame:
    current = latest_from_changelog(spark, f"{state_dir}/by_state", ["state"])
    return (current.select("state", "cancelled_orders", money("amount_exact").alias("cancelled_amount"))
            .orderBy(F.desc("cancelled_orders"), "state"))


# ---------------------------------------------------------------------------
# De-duplication of re-sent rows
# ---------------------------------------------------------------------------

def stream_dedup_lines(spark: SparkSession, landing: str, output: str, checkpoints: str,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> list:
    """Load each dump row once: a row whose row_order was seen before (in this
    batch, an earlier one, or before a restart) is dropped.  The seen
    row_order values live in the checkpointed, key-partitioned state store."""
    raw = feed_stream(spark, landing, max_files_per_trigger)
    writer = (raw.dropDuplicates(["row_order"]).writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", f"{checkpoints}/dedup"))
    return [run(spark, writer, available_now)]
