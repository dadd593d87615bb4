"""Writing and reading the stored tables, and exporting reports.

Tables are Parquet datasets laid out for the lookups the reports make:
transactions partitioned by month and sorted by date and customer inside each
file (so date and customer filters skip row groups), customers partitioned
by segment, products sorted by category, cancelled lines sorted by state.

A warehouse is a folder of table parts and of releases.  A part is a Parquet
dataset that is written once; a release is a small list of the parts that make up
every table.  Readers take the newest complete release, so all tables that a run
built are replaced at once, a failed run leaves the old ones in place, and a query
that is still reading an old release is not disturbed.  A table grows by a further
part.  One job at a time may publish.

A table outside a warehouse is a folder of complete versions, read and replaced in
the same way.  What no release or newest version names is left to the retention
rules of the storage.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How each stored table is laid out: (partition columns, sort columns).
TABLE_LAYOUTS = {
    "transactions": (["year_month"], ["date", "customer_id"]),
    "customers": (["segment"], ["is_high_value", "customer_id"]),
    "products": ([], ["category", "sku", "style"]),
    "cancelled_orders": ([], ["ship_state", "date"]),
    "feed_quarantine": ([], ["reason", "row_order"]),
}

# Columns that single rows are looked up by: each row group has a Bloom filter of their
# values, so a lookup skips nearly all groups without the value.
LOOKUP_COLUMNS = {"order_id"}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None) -> None:
    """Store ``df`` as the newest version of the table at ``path``, in the given layout.

    Rows are rebalanced on the partition columns and the first sort column,
    so adaptive execution sizes the write tasks from the data itself: a huge
    month is split over many tasks, small ones are merged, and each task
    holds whole days (good row-group skipping on date).  Each file is sorted
    by the partition and sort columns.
    """
    _write(df, _new_version(path), partition_by or [], sort_by or [])


def _new_version(path: str) -> str:
    return f"{path.rstrip('/')}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _write(df: DataFrame, folder: str, partition_by: list[str], sort_by: list[str]) -> None:
    keys = partition_by + sort_by
    if keys:
        df = df.hint("rebalance", *(partition_by + sort_by[:1])).sortWithinPartitions(*keys)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for column in LOOKUP_COLUMNS.intersection(df.columns):
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", True)
    writer.parquet(folder)


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a pattern whose writing was finished."""
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(files)
    return [file.getPath().getParent().toString() for file in found or []]


def newest_version(spark: SparkSession, path: str) -> str:
    """Folder of the newest complete version of the table at ``path``."""
    versions = complete_folders(spark, f"{path.rstrip('/')}/version-*")
    if not versions:
        raise FileNotFoundError(f"no stored table at {path}")
    return max(versions)


def add_part(df: DataFrame, root: str, table: str) -> dict[str, str]:
    """Write a part of ``table`` in its standard layout.  No reader sees it until it is
    published; ``part_rows`` reads it."""
    folder = f"{root.rstrip('/')}/parts/{table}/part={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    _write(df, folder, *TABLE_LAYOUTS.get(table, ([], [])))
    return {"table": table, "path": folder, "schema": df.schema.json()}


def part_rows(spark: SparkSession, root: str, parts: list[dict[str, str]]) -> DataFrame:
    """The rows of one or more parts of a table."""
    schema = T.StructType.fromJson(json.loads(parts[0]["schema"]))
    folders = [part["path"] for part in parts]
    return (spark.read.schema(schema).option("basePath", f"{root.rstrip('/')}/parts/{parts[0]['table']}")
            .parquet(*folders).select(*schema.names))


def publish(spark: SparkSession, root: str, parts: list[dict[str, str]]) -> None:
    """Switch all readers to the tables that ``parts`` make up."""
    spark.createDataFrame(parts, "table string, path string, schema string").coalesce(1).write.json(
        _new_version(f"{root.rstrip('/')}/releases"))


def released_parts(spark: SparkSession, root: str) -> dict[str, list[dict[str, str]]]:
    """The parts of every table of the newest release, oldest first: none without one."""
    try:
        newest = newest_version(spark, f"{root.rstrip('/')}/releases")
    except FileNotFoundError:
        return {}
    found: dict[str, list[dict[str, str]]] = {}
    for row in spark.read.schema("table string, path string, schema string").json(newest).orderBy("path").collect():
        found.setdefault(row["table"], []).append(row.asDict())
    return found


def write_layout(df: DataFrame, root: str, table: str) -> None:
    """Replace one table under ``root``; the others stay as they are."""
    part = add_part(df, root, table)
    others = [one for name, parts in released_parts(df.sparkSession, root).items() if name != table for one in parts]
    publish(df.sparkSession, root, [*others, part])


def read_stored(spark: SparkSession, root: str, table: str, columns: list[str] | None = None) -> DataFrame:
    """A table of the newest release."""
    parts = released_parts(spark, root)
    if table not in parts:
        raise FileNotFoundError(f"no stored table {table} at {root}")
    df = part_rows(spark, root, parts[table])
    return df.select(*columns) if columns else df


def rows_per_partition(table: DataFrame, column: str) -> DataFrame:
    """Rows stored for each value of a partition column."""
    return table.groupBy(column).agg(F.count(F.lit(1)).alias("row_count")).orderBy(column)


def plain_text(df: DataFrame) -> DataFrame:
    """Doubles and decimals as plain digits (no exponent, no padding zeros)."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            text = c.cast("decimal(38,16)").cast("string")
            text = F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", "")
            cols.append(F.when(c.isNull(), F.lit(None)).otherwise(text).alias(field.name))
        else:
            cols.append(c)
    return df.select(*cols)


def export_csv(df: DataFrame, path: str) -> None:
    """One headered CSV file for a small, ordered report, values unchanged.

    Outer spaces are kept, empty strings are written as ``""`` and nulls as
    empty fields, and numbers never use exponent notation.  The report is
    gathered into one file in its row order (``coalesce`` keeps the order of
    sorted partitions), which suits report-sized results only.
    """
    (plain_text(df).coalesce(1).write
     .option("header", True)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "")
     .option("emptyValue", '""')
     .csv(path))


def records(df: DataFrame) -> DataFrame:
    """One row holding ``df``'s rows, in order, as an array of structs."""
    cols = df.columns
    positioned = df.withColumn("_pos", F.monotonically_increasing_id())
    ordered = F.array_sort(F.collect_list(F.struct(F.col("_pos"), F.struct(*cols).alias("r"))))
    return positioned.agg(F.transform(ordered, lambda x: x["r"]).alias("records"))


def export_json_bundle(spark: SparkSession, datasets: dict[str, DataFrame], path: str) -> None:
    """One JSON object mapping each dataset name to its ordered records.

    Nulls are written as JSON null.  Meant for report-sized datasets: the
    object is built as a single row.
    """
    fields = [records(df).select("records").scalar().alias(name) for name, df in datasets.items()]
    bundle = spark.range(1).select(
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"))
    bundle.coalesce(1).write.text(path)
