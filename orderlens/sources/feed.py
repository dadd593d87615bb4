"""Reading the raw order feed.

The feed is read as text with a fixed schema (never inferred), headers are
normalised, stray export columns are dropped, the 12 required columns are
checked up front, and the feed's missing-value tokens become nulls.  Nothing
else is changed: outer spaces, tabs and case survive for later steps to handle.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.schemas import NA_TOKENS, RAW_TEXT_COLUMNS, REQUIRED_COLUMNS
from orderlens.session import materialized
from orderlens.sources.catalog import table_path


class MissingColumnsError(ValueError):
    """The feed lacks columns every job needs."""


def normalize_header(name: str) -> str:
    """Strip, lower-case, and turn each ``-`` and space into ``_``."""
    return name.strip().lower().replace("-", "_").replace(" ", "_")


def _is_stray(name: str) -> bool:
    # Export artefacts: the dump's ``index`` and pandas-style ``Unnamed: N``
    # columns, plus Spark's ``_cN`` name for a blank CSV header.
    return name == "index" or name.startswith("Unnamed") or re.fullmatch(r"_c\d+", name) is not None


def _sql_text(name: str) -> str:
    quoted = "`" + name.replace("`", "``") + "`"
    tokens = ", ".join("'" + t.replace("'", "\\'") + "'" for t in [""] + NA_TOKENS)
    return f"CASE WHEN CAST({quoted} AS STRING) IN ({tokens}) THEN NULL ELSE CAST({quoted} AS STRING) END"


def normalize_feed(df: DataFrame, row_order_column: str = "index") -> DataFrame:
    """Normalise a feed DataFrame of any header spelling into the raw schema.

    ``row_order_column`` (matched before normalisation) is kept as the bigint
    ``row_order``; other stray columns are dropped; names are normalised;
    required columns are checked; known text columns that are absent (the
    optional ones) are added as nulls; NA tokens become null in text columns.
    The projection is a single SQL select list, so it compiles into the scan's
    code-generated stage.
    """
    renamed = []
    row_order = None
    for name in df.columns:
        if name == row_order_column:
            row_order = name
            continue
        if _is_stray(name):
            continue
        renamed.append((name, normalize_header(name)))
    names = {new for _, new in renamed}
    missing = [c for c in REQUIRED_COLUMNS if c not in names]
    if missing:
        raise MissingColumnsError(f"feed is missing required columns: {', '.join(missing)}")
    by_name = {new: old for old, new in renamed}
    exprs = [f"CAST(`{row_order}` AS BIGINT) AS row_order" if row_order
             else "CAST(NULL AS BIGINT) AS row_order"]
    for c in RAW_TEXT_COLUMNS:
        exprs.append(f"{_sql_text(by_name[c])} AS {c}" if c in by_name
                     else f"CAST(NULL AS STRING) AS {c}")
    exprs.append(f"CAST(`{by_name['exported_at']}` AS TIMESTAMP_NTZ) AS exported_at"
                 if "exported_at" in by_name else "CAST(NULL AS TIMESTAMP_NTZ) AS exported_at")
    return df.selectExpr(*exprs)


def with_row_order(df: DataFrame) -> DataFrame:
    """A scanned feed with an ``index`` column: its own, or else one that numbers
    the rows from 0 in the order of file name and place in the file.

    Spark reads a file in splits, each from start to end in one task.  The scan is
    stored once, so that the numbers refer to the rows that were counted; a split
    then starts after the rows of all splits before it.
    """
    if "index" in df.columns:
        return df
    scanned = materialized(df.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_place")), "scanned-feed")
    splits = scanned.groupBy("_file", "_block").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)  # one row a split
    starts = splits.select("_file", "_block", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
                                               - F.col("_first")).alias("_shift"))
    return (scanned.join(F.broadcast(starts), ["_file", "_block"]).withColumn("index", F.col("_place") + F.col("_shift"))
            .drop("_file", "_block", "_place", "_shift"))


def read_feed_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet order feed as text and normalise it.

    Only the file footers are consulted, for the header names; the data is
    then read with every column declared as text (``index`` as bigint and
    ``exported_at`` as a timestamp), never with inferred types.
    """
    present = spark.read.parquet(path).columns
    fields = []
    for name in present:
        if name == "index":
            fields.append(T.StructField(name, T.LongType()))
        elif normalize_header(name) == "exported_at":
            fields.append(T.StructField(name, T.TimestampNTZType()))
        else:
            fields.append(T.StructField(name, T.StringType()))
    fixed = spark.read.schema(T.StructType(fields)).parquet(path)
    return normalize_feed(with_row_order(fixed))


def read_feed_csv(spark: SparkSession, path: str | list[str], multi_line: bool = False) -> DataFrame:
    """Read headered CSV files of the order feed, or a folder of them, as text and normalise it.

    Every column is read as a string (no inference), doubled quotes are
    unescaped, and nothing is trimmed.  ``multi_line`` allows quoted line
    breaks but stops Spark from splitting large files, so it is off by default.
    """
    reader = (spark.read.option("header", True).option("escape", '"')
              .option("inferSchema", False).option("multiLine", multi_line)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("nullValue", None).option("emptyValue", ""))
    return normalize_feed(with_row_order(reader.csv(path)))


def raw_feed(spark: SparkSession, data_dir: str, table: str = "order_lines") -> DataFrame:
    """The raw order feed of a data folder, as normalised text."""
    return read_feed_parquet(spark, table_path(spark, data_dir, table))


__all__ = ["MissingColumnsError", "normalize_feed", "normalize_header", "raw_feed",
           "read_feed_csv", "read_feed_parquet"]
