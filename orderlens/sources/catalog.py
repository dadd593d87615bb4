"""Locate the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory of part files) or just ``<table>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    base = data_dir.rstrip("/")
    candidates = [f"{base}/{name}.parquet", f"{base}/{name}"]
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    for candidate in candidates:
        path = jvm.org.apache.hadoop.fs.Path(candidate)
        if path.getFileSystem(hconf).exists(path):
            return candidate
    return candidates[0]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table as Parquet (filters and projections reach the scan)."""
    return spark.read.parquet(table_path(spark, data_dir, name))
