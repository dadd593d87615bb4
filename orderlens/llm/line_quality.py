"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  The field scores a line by its own shape (case,
marks, digits, repetition, length) and by that of the lines before and after it,
and scores each step from one line to the next, so that a doubtful line follows
its surroundings.  The forward-backward algorithm gives each line's probability
of being good; their mean, weighted by length, is the quality of the document.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.frames import text_slices, without

# Labelled documents that a model is fitted on at most.
TRAINING_DOCUMENTS = 6000
STEPS = 300
STEP_SIZE = 0.1
SHRINKAGE = 1e-5
# Marks that ordinary sentences use.
SENTENCE_MARKS = ".,;:?'\"()-¿¡’"
UPPER, LOWER, DIGIT, BLANK, SENTENCE, OTHER = range(6)
LINE_FEATURES = 8


class Field(NamedTuple):
    """Weights of a line's features for the label good, and of each step [from, to]
    between the labels bad (0) and good (1)."""

    weights: np.ndarray
    steps: np.ndarray


@functools.lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """The kind of each character of the basic plane; what lies beyond counts as the last."""
    def kind(char: str) -> int:
        category = unicodedata.category(char)
        if char in SENTENCE_MARKS:
            return SENTENCE
        return (UPPER if category in ("Lu", "Lt") else LOWER if category[0] in "LM" else DIGIT if category[0] == "N"
                else BLANK if char.isspace() else OTHER)

    return np.array([kind(chr(code)) for code in range(1 << 16)], "u1")


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line that isn't blank, its length, and the lines of each text.

    A text without such lines has one empty line.
    """
    split = [[line for line in text.split("\n") if line.strip()] or [""] for text in texts]
    counts = np.array([len(lines) for lines in split], "i8")
    lines = [line for lines in split for line in lines]
    codes = np.frombuffer(("\n".join(lines) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = _character_kinds()[np.minimum(codes, (1 << 16) - 1)]
    lengths = np.array([len(line) for line in lines], "i8")
    starts = np.cumsum(lengths + 1) - lengths - 1
    share = np.stack([np.add.reduceat(kinds == kind, starts, dtype="f8") for kind in range(6)], axis=1)
    letters = np.maximum(share[:, UPPER] + share[:, LOWER], 1)
    visible = np.maximum(lengths + 1 - share[:, BLANK], 1)
    words = [line.split() for line in lines]
    n_words = np.maximum([len(own) for own in words], 1)
    seen_before = np.concatenate([_repeats(lines) for lines in split])
    own = np.stack([
        share[:, UPPER] / letters, share[:, OTHER] / visible, share[:, DIGIT] / visible, share[:, SENTENCE] / visible,
        1 - np.array([len(set(own)) for own in words]) / n_words, seen_before,
        np.log1p(lengths) / 8, np.minimum(visible / n_words, 40) / 40], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    ends = np.cumsum(counts)
    before[ends - counts] = after[ends - 1] = 0
    return np.hstack([own, before, after, np.ones((len(lines), 1))]), lengths, counts


def _repeats(lines: list[str]) -> list[float]:
    seen: set[str] = set()
    return [float(line in seen or seen.add(line) is not None) for line in lines]


def forward_backward(good: np.ndarray, steps: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of each step.

    ``good`` holds the lines' scores for the label good, text after text;
    ``counts`` the lines of each text.  All texts advance line by line together.
    """
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    longest = int(counts.max())
    active = np.searchsorted(-counts[order], -np.arange(longest), "left")
    node = np.stack([np.zeros_like(good), good], axis=1)
    forward, backward = node.copy(), np.zeros_like(node)
    for line in range(1, longest):
        at = first[:active[line]] + line
        forward[at] += np.logaddexp(forward[at - 1, :1] + steps[0], forward[at - 1, 1:] + steps[1])
    for line in range(longest - 1, 0, -1):
        at = first[:active[line]] + line
        ahead = node[at] + backward[at]
        backward[at - 1] = np.logaddexp(steps[:, 0] + ahead[:, :1], steps[:, 1] + ahead[:, 1:])
    both = forward + backward
    total = np.logaddexp(both[:, 0], both[:, 1])
    follows = np.ones(len(good), bool)
    follows[first] = False
    at = np.flatnonzero(follows)
    expected = np.exp(forward[at - 1, :, None] + steps + (node[at] + backward[at])[:, None, :] - total[at, None, None])
    return np.exp(both[:, 1] - total), expected.sum(axis=0)


def learn(features: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> Field:
    """The field that makes the texts' labels likeliest, each line bearing that of its text."""
    scale = np.maximum(features.std(axis=0), 1e-3)
    scale[-1] = 1  # the constant
    features = features / scale
    line_labels = np.repeat(labels, counts)
    kept = counts - 1
    observed = np.diag([kept[labels == 0].sum(), kept[labels == 1].sum()]).astype("f8")
    values = np.zeros(features.shape[1] + 4)
    speed, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        likely, expected = forward_backward(features @ values[:-4], values[-4:].reshape(2, 2), counts)
        slope = np.append(features.T @ (line_labels - likely), (observed - expected).ravel()) / len(features)
        slope -= SHRINKAGE * values
        speed, spread = 0.9 * speed + 0.1 * slope, 0.99 * spread + 0.01 * slope * slope
        values += STEP_SIZE * speed / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)
    return Field(values[:-4] / scale, values[-4:].reshape(2, 2))


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "quality",
        documents: int = TRAINING_DOCUMENTS) -> Field | None:
    """A field from the texts whose doc_id has a label 0 or 1 in ``labels``.

    Of more than ``documents`` labels, that many are chosen by a hash of their id; a
    document that is labelled both 0 and 1 counts as 0.  Without examples of both
    labels there is nothing to learn, and no field.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
              .groupBy(F.col(doc_id).alias("_id")).agg(F.min(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(documents))
    examples = (docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text"))
                .join(F.broadcast(chosen), "_id").select("label", "text"))  # `documents` bounds what is broadcast

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch, "text"):
                features, _, counts = line_features(texts)
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)),
                     pa.array([features[end - n:end].astype("f4").tobytes() for n, end in zip(counts, ends)], pa.binary())],
                    names=["label", "features"])

    def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(frames) or [pd.DataFrame({"label": [], "features": []})])
        if rows["label"].nunique() == 2:
            features = np.frombuffer(b"".join(rows["features"]), "f4").reshape(-1, 3 * LINE_FEATURES + 1).astype("f8")
            counts = rows["features"].map(len).to_numpy() // (4 * features.shape[1])
            field = learn(features, counts, rows["label"].to_numpy())
            yield pd.DataFrame({"weights": [field.weights.tolist()], "steps": [field.steps.ravel().tolist()]})

    # A bounded number of documents, of which only the lines' features meet in one task.
    learned = (examples.mapInArrow(measure, "label double, features binary").repartition(1)
               .sortWithinPartitions("label", "features")
               .mapInPandas(train, "weights array<double>, steps array<double>").first())
    return learned and Field(np.array(learned["weights"]), np.array(learned["steps"]).reshape(2, 2))


def score(docs: DataFrame, field: Field | None, text: str = "text") -> DataFrame:
    """``docs`` with ``line_quality``, each line's probability of being good (blank lines
    are left out), and ``quality``, their mean weighted by length.

    Nothing but the text is read.  A null or empty text counts as one empty line.
    Without a field every line has 0.5.  Repeated rows are kept; existing columns of
    these names are replaced.
    """
    weights, steps = field or (np.zeros(3 * LINE_FEATURES + 1), np.zeros((2, 2)))

    @F.pandas_udf("quality double, line_quality array<float>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        quality, lines = [], []
        for start in range(0, len(texts), 64):  # a few at a time: texts may be very long
            features, lengths, counts = line_features([one or "" for one in texts.iloc[start:start + 64]])
            likely, _ = forward_backward(features @ weights, steps, counts)
            begins = np.cumsum(counts) - counts
            share = np.maximum(lengths, 1)
            mean = np.add.reduceat(likely * share, begins) / np.add.reduceat(share, begins)
            quality += np.clip(mean, 0, 1).tolist()
            lines += np.split(likely.astype("f4"), begins[1:])
        return pd.DataFrame({"quality": quality, "line_quality": lines})

    judged = docs.withColumn("_judged", judge(F.col(text)))
    return without(judged, "quality", "line_quality").select(
        "*", F.col("_judged.line_quality"), F.col("_judged.quality")).drop("_judged")
