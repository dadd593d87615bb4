"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its words and of their first letters, so that inflected and
compounded forms of an insult share a term.  Terms are hashed; those whose
presence goes with the label are kept.  The factorization machine adds a weight
for each term and, from learned factors, one for each pair of terms: an insult
next to the mention of a group can weigh more than the two apart, which no sum
of single weights expresses.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.frames import remembered, slices, without
from orderlens.session import limit_batches, materialized

# Labelled documents that a model is fitted on at most.
TRAINING_ROWS = 20_000
HASHED_TERMS = 1 << 18
KEPT_TERMS = 4096
# Chance alone takes one term in ten thousand past this.
LEAST_CHI2 = 20.0
FACTORS = 4
STEPS = 60
STEP_SIZE = 0.1
# Letters of the word beginnings that count as terms of their own.
BEGINNINGS = (4, 5, 6)
# Words whose terms a worker remembers.
REMEMBERED_WORDS = 30_000
WORD = re.compile(r"[^\W_]+")


def _word_terms(kept: frozenset[str] | None) -> Callable[[str], tuple[str, ...]]:
    """The hashes of a word and its beginnings."""
    @functools.lru_cache(maxsize=REMEMBERED_WORDS)
    def of_word(word: str) -> tuple[str, ...]:
        own = {word, *("^" + word[:n] for n in BEGINNINGS)}
        hashes = {format(zlib.crc32(term.encode()) % HASHED_TERMS, "x") for term in own}
        return tuple(hashes if kept is None else hashes & kept)

    return of_word


def terms(text: Column, kept: frozenset[str] | None = None) -> Column:
    """Hashes of the distinct lower-case words of each whole text and of their
    beginnings; only those in ``kept``, if given."""

    @F.arrow_udf("array<string>")
    def find(texts: pa.Array) -> pa.Array:
        of_word = remembered(_word_terms, kept)
        # A few texts at a time: the terms of a whole batch are many times as large in Python as in Arrow.
        kind = pa.list_(pa.string())
        return pa.concat_arrays([pa.array([], kind), *(
            pa.array([list(set().union(*map(of_word, set(WORD.findall(one.lower()))))) for one in some], kind)
            for _, some in slices(texts))])

    return find(text)


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
        label: str = "toxic", rows: int = TRAINING_ROWS, kept_terms: int = KEPT_TERMS) -> PipelineModel | None:
    """A model from the texts whose doc_id has a label 0 or 1 in ``labels``.

    Of more than ``rows`` labels, ``rows`` are chosen by a hash of their id; a
    document that is labelled both 0 and 1 counts as 1.  The ``kept_terms`` most telling
    terms enter the model.  Without examples of
    both labels there is nothing to learn, and no model.
    """
    limit_batches(docs.sparkSession)
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
              .groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(rows))
    examples = materialized(  # `rows` bounds what is broadcast
        docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text"))
        .join(F.broadcast(chosen), "_id").select("label", "text"), "examples")
    if examples.select("label").distinct().count() < 2:
        return None
    hashed = materialized(examples.select("label", terms(F.col("text")).alias("terms")), "terms")
    kept = _telling_terms(hashed, kept_terms)
    if not kept:
        return None
    features = CountVectorizerModel.from_vocabulary(kept, "terms", "features").setBinary(True)
    # A bounded number of short vectors: a few tasks are enough for each step.
    machine = FMClassifier(factorSize=FACTORS, maxIter=STEPS, stepSize=STEP_SIZE, regParam=1e-3, seed=17)
    return PipelineModel([features, machine.fit(features.transform(hashed).drop("terms").coalesce(4))])


def _telling_terms(hashed: DataFrame, most: int) -> list[str]:
    """The terms whose presence goes with the label, by the chi-squared statistic
    of the two-by-two table with Yates's correction, strongest first."""
    texts, toxic = hashed.agg(F.count("*"), F.sum("label")).first()
    found = (hashed.select("label", F.explode("terms").alias("term"))
             .groupBy("term").agg(F.count("*").cast("double").alias("with"), F.sum("label").alias("both")))
    apart = F.abs(F.col("both") * texts - F.col("with") * toxic) - texts / 2
    spread = F.col("with") * (texts - F.col("with")) * toxic * (texts - toxic)
    found = found.where((apart > 0) & (spread > 0)).withColumn("chi2", apart * apart * texts / spread)
    return [row["term"] for row in found.where(F.col("chi2") >= LEAST_CHI2)
            .orderBy(F.desc("chi2"), "term").limit(most).collect()]


def score(docs: DataFrame, model: PipelineModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1, read from nothing but the text.

    Without a model every score is 0.  A null text counts as empty.  Repeated
    rows are kept, and an existing ``toxicity`` column is replaced.
    """
    limit_batches(docs.sparkSession)
    docs = without(docs, "toxicity")
    if model is None:
        return docs.withColumn("toxicity", F.lit(0.0))
    # The model's columns stay apart from those of the documents.
    kept = frozenset(model.stages[0].vocabulary)
    rows = docs.select(F.struct("*").alias("row"), terms(F.col(text), kept).alias("terms"))
    return model.transform(rows).select(
        "row.*", vector_to_array("probability")[1].alias("toxicity"))
