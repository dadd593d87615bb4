"""Preparation of a document table for training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is written
as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import jaccard_join, jobs, personal_data, toxicity
from orderlens.session import materialized
from orderlens.sources.catalog import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model fitted on the folder's labels does not call toxic."""
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score(docs, model).where(F.col("toxicity") < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar ones: that with the smallest doc_id."""
    return jaccard_join.one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    proposed = materialized(personal_data.propose(docs), "proposed")
    found = personal_data.decide(proposed, personal_data.train(proposed))
    masked = found.withColumn("text", personal_data.mask(F.col("text"), F.col("spans")))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of training sequences that hold every remaining document."""
    return jobs.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialized(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
