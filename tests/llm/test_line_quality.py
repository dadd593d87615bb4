"""Quality of lines and documents."""

import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm import line_quality


def test_marginals_match_a_sum_over_all_labelings():
    rng = np.random.default_rng(3)
    counts, steps = np.array([1, 4, 3]), rng.normal(size=(2, 2))
    good = rng.normal(size=8)
    likely, expected = line_quality.forward_backward(good, steps, counts)
    total = np.zeros((2, 2))
    for start, n in zip(np.cumsum(counts) - counts, counts):
        weights = {labels: math.exp(sum(g for g, y in zip(good[start:start + n], labels) if y)
                                    + sum(steps[a, b] for a, b in itertools.pairwise(labels)))
                   for labels in itertools.product((0, 1), repeat=int(n))}
        whole = sum(weights.values())
        for i in range(n):
            assert math.isclose(likely[start + i], sum(w for y, w in weights.items() if y[i]) / whole)
        for labels, weight in weights.items():
            for a, b in itertools.pairwise(labels):
                total[a, b] += weight / whole
    assert np.allclose(expected, total)


def _labelled(spark):
    # Made-up texts: shouting and marks are bad, sentences are good; a plain line between
    # shouted ones looks good by itself.
    rng, rows = random.Random(2), []
    for i in range(400):
        words = [[rng.choice(["river", "green", "walks", "seven", "table"]) for _ in range(rng.randrange(4, 12))]
                 for _ in range(rng.randrange(1, 7))]
        bad = i % 4 == 0
        lines = [" ".join(line).upper() + "!!! ###" if bad and n != 1 else " ".join(line) + "." for n, line in enumerate(words)]
        rows.append((i, "\n".join(lines), int(not bad), "clash"))
    return spark.createDataFrame(rows, "doc_id bigint, text string, quality int, line_quality string")


def test_held_out_documents_are_told_apart(spark):
    docs = _labelled(spark)
    field = line_quality.fit(docs, docs.where("doc_id % 5 > 0").select("doc_id", "quality"))
    scored = line_quality.score(docs.withColumnRenamed("quality", "truth"), field).where("doc_id % 5 = 0").collect()
    assert all((row["quality"] >= 0.5) == bool(row["truth"]) for row in scored)
    assert all(len(row["line_quality"]) == row["text"].count("\n") + 1 for row in scored)


def test_a_doubtful_line_follows_its_neighbours(spark):
    docs = _labelled(spark)
    field = line_quality.fit(docs, docs.select("doc_id", "quality"))
    line = "river green."
    texts = [f"GREEN TABLE!!! ###\n{line}\nSEVEN WALKS!!! ###", f"green table walks.\n{line}\nseven walks green."]
    rows = {r["text"]: r["line_quality"][1] for r in line_quality.score(
        spark.createDataFrame([(t,) for t in texts], "text string"), field).collect()}
    assert rows[texts[0]] < 0.5 < rows[texts[1]]


def test_odd_texts_and_missing_labels(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id bigint, quality int")
    assert line_quality.fit(odd_docs, labels) is None
    assert {r["quality"] for r in line_quality.score(odd_docs, None).collect()} == {0.5}
    field = line_quality.fit(odd_docs, spark.createDataFrame([(1, 1), (4, 0)], "doc_id bigint, quality int"))
    rows = line_quality.score(odd_docs, field)
    assert rows.count() == odd_docs.count() and rows.where(~F.col("quality").between(0, 1)).count() == 0
    assert line_quality.score(odd_docs.limit(0), field).count() == 0
