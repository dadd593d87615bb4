"""Personal data in texts, found by labelers that vote and a classifier that
learns from their votes.

Patterns propose spans.  Four labelers vote on each: its format (digit counts,
check digits, ranges), a gazetteer (mail domains, calling codes, card issuers),
the words before it, and its edges.  No span is labelled by hand:
expectation-maximisation estimates from the votes how reliable each labeler is
and how likely each span is personal data, and a logistic regression trained on
that decides.  A span with a base pattern and a right format always stays.

Everything is DataFrame functions; only counts of equal votes, a few hundred at
most, reach the driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderlens.llm.frames import without

KINDS = ("email", "ip", "card", "phone")
# Written so that no text makes them backtrack: what must follow a run of
# characters is the same wherever in the run a match would start.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Less certain spellings: name (at) host dot com; telephone numbers without a country.
MORE_PATTERNS = {
    "email": r"\b[A-Za-z0-9._-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]{1,63}){1,4}",
    "phone": r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9])",
}
# A cheap test that a text must pass before a pattern is tried.
HINTS = {"email": "@", "ip": ".", "phone": "+"}
MORE_HINTS = {"email": "at"}
# The same for patterns without a character that is always there.
DIGIT_HINTS = {"card": r"[0-9]{2}|[0-9][\x20-][0-9]", "phone": "[.-][0-9]{4}"}

MAIL_ENDINGS = "com org net edu gov io de fr es it uk eu info biz co".split()
CALLING_CODES = "1 7 20 27 30 31 32 33 34 39 41 43 44 45 46 47 48 49 52 55 61 81 82 86 90 91".split()
WORDS_BEFORE = r"(?i)(e-?mail|mail|contact|write|phone|tel|call|mobile|fax|card|visa|ip|host|address)\W*$"
OTHER_WORDS_BEFORE = r"(?i)(version|section|chapter|isbn|order|page|figure|table|licen[cs]e|no)\W*$"
BEFORE_CHARS = 16
LABELERS = ("format", "gazetteer", "context", "edges")
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_SPANS = "array<struct<start:int,end:int>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _format(kind: str, match: Column) -> Column:
    """Whether a match has the right numbers of digits, ranges and check digit."""
    count = F.char_length(_digits(match))
    return {"email": F.lit(True), "ip": match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
            "card": F.when(count.between(13, 19), F.call_function("luhn_check", _digits(match))).otherwise(False),
            "phone": count.between(9, 15)}[kind]


def _gazetteer(kind: str, match: Column) -> Column:
    known = {"email": F.lower(F.regexp_extract(match, r"([A-Za-z]+)$", 1)).isin(MAIL_ENDINGS),
             "ip": ~match.rlike(r"^0|^127\.|^255\."),
             "card": _digits(match).rlike("^(4|5[1-5]|2[2-7]|3[47]|6011|65)"),
             "phone": _digits(match).rlike(f"^({'|'.join(CALLING_CODES)})")}[kind]
    return F.when(known, 1).otherwise(-1 if kind == "email" else 0)


def _vote(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(-1)


def propose(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``proposed``: every match of every pattern, leftmost first and
    without overlaps for each pattern, as (kind, start, end, base, one vote of each
    labeler).  Places count code points from 0; the end is exclusive.

    A null text counts as empty.  An existing ``proposed`` is replaced.
    """
    docs = without(docs, "proposed")
    body = F.coalesce(F.col(text), F.lit(""))
    sources = [(k, True, BASE_PATTERNS[k], HINTS.get(k)) for k in KINDS]
    sources += [(k, False, MORE_PATTERNS[k], MORE_HINTS.get(k)) for k in MORE_PATTERNS]
    found, columns = docs, []
    for i, (kind, base, pattern, hint) in enumerate(sources):
        names = match, gap, span, column = [f"_{part}_{i}" for part in ("match", "gap", "span", "proposed")]
        columns.append((column, names))
        likely = F.contains(body, F.lit(hint)) if hint else body.rlike(DIGIT_HINTS[kind])
        if kind != "email":
            likely = likely & body.rlike("[0-9]")
        none = F.array().cast("array<string>")
        found = found.withColumn(match, F.when(likely, F.regexp_extract_all(body, F.lit(pattern), F.lit(0))).otherwise(none))
        # The texts between the matches give their places.
        found = found.withColumn(gap, F.when(F.size(match) > 0, F.split(body, pattern, -1)).otherwise(none))
        found = found.withColumn(span, F.aggregate(
            F.zip_with(F.slice(gap, F.lit(1), F.size(match)), match,
                       lambda g, m: F.struct(F.char_length(g).alias("gap"), F.char_length(m).alias("match"))),
            F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans")),
            lambda done, x: F.struct((done["at"] + x["gap"] + x["match"]).alias("at"), F.concat(
                done["spans"], F.array(F.struct((done["at"] + x["gap"]).alias("start"),
                                                (done["at"] + x["gap"] + x["match"]).alias("end")))).alias("spans")),
            lambda done: done["spans"]))

        def proposed(place: Column, m: Column) -> Column:
            before = F.substring(body, F.greatest(F.lit(1), place["start"] - BEFORE_CHARS + 1),
                                 F.least(F.lit(BEFORE_CHARS), place["start"]))
            after = F.substring(body, place["end"] + 1, F.lit(1))
            return F.struct(
                F.lit(kind).alias("kind"), place["start"].alias("start"), place["end"].alias("end"),
                F.lit(base).alias("base"), _vote(_format(kind, m)).alias("format"), _gazetteer(kind, m).alias("gazetteer"),
                F.when(before.rlike(WORDS_BEFORE), 1).when(before.rlike(OTHER_WORDS_BEFORE), -1).otherwise(0).alias("context"),
                _vote(~before.rlike(r"[\p{L}\p{N}_]$") & ~after.rlike(r"[\p{L}\p{N}_]")).alias("edges"))

        found = found.withColumn(column, F.zip_with(span, match, proposed))
    return (found.withColumn("proposed", F.concat(*(column for column, _ in columns)))
            .drop(*(name for _, names in columns for name in names)))


def estimate(votes: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> list[float]:
    """How likely each pattern of votes (with its count) means personal data.

    Each labeler is taken to vote by itself, with a reliability of its own; a vote
    of 0 abstains.  The rounds start from the majority.
    """
    likely = [0.5 + 0.4 * (sum(v) > 0) - 0.4 * (sum(v) < 0) for v, _ in votes]
    for _ in range(rounds):
        yes = sum(p * n for p, (_, n) in zip(likely, votes))
        no = sum(n for _, n in votes) - yes
        odds = [math.log((yes + 1) / (no + 1))] * len(votes)
        for labeler in range(len(votes[0][0])):
            def share(vote: int, given: bool) -> float:
                weights = [(p if given else 1 - p) * n for p, (_, n) in zip(likely, votes)]
                cast = [w for w, (v, _) in zip(weights, votes) if v[labeler] == vote]
                # A labeler is better than chance: two right votes for each wrong one to begin with.
                return (sum(cast) + (2 if (vote > 0) == given else 1)) / (
                    sum(w for w, (v, _) in zip(weights, votes) if v[labeler]) + 3)

            ratio = {vote: math.log(share(vote, True) / share(vote, False)) for vote in (-1, 1)}
            odds = [o + ratio.get(v[labeler], 0.0) for o, (v, _) in zip(odds, votes)]
        likely = [1 / (1 + math.exp(-max(-30.0, min(30.0, o)))) for o in odds]
    return likely


def train(proposals: DataFrame) -> list[float] | None:
    """Weights of the span classifier (intercept last) from the votes in a
    ``proposed`` column, or none if nothing was proposed."""
    spans = proposals.select(F.explode("proposed").alias("span")).select("span.*")
    counts = spans.groupBy("kind", *LABELERS).count().collect()  # 4 kinds and 3 votes of 4 labelers at most
    if not counts:
        return None
    votes = [(tuple(row[name] for name in LABELERS), row["count"]) for row in counts]
    examples = [Row(label=label, weight=row["count"] * (p if label else 1 - p),
                    features=Vectors.dense([row[name] for name in LABELERS] + [row["kind"] == kind for kind in KINDS]))
                for row, p in zip(counts, estimate(votes)) for label in (0.0, 1.0)]
    table = proposals.sparkSession.createDataFrame(examples).coalesce(1)
    model = LogisticRegression(weightCol="weight", regParam=0.001, standardization=False).fit(table)
    return [*model.coefficients.toArray().tolist(), model.intercept]


def decide(proposals: DataFrame, weights: list[float] | None) -> DataFrame:
    """``proposals`` with ``base_spans`` and ``spans`` instead of ``proposed``, both
    (kind, start, end) by kind and start.

    Spans beyond the base ones are those that the classifier accepts, that have a
    right format and that overlap none of the base ones.
    """
    weights = weights or [0.0] * (len(LABELERS) + len(KINDS) + 1)

    def accepted(span: Column) -> Column:
        parts = [span[name] * weight for name, weight in zip(LABELERS, weights)]
        parts += [F.when(span["kind"] == kind, weight).otherwise(0.0) for kind, weight in zip(KINDS, weights[4:])]
        return reduce(Column.__add__, parts, F.lit(weights[-1])) > 0

    def ordered(spans: Column) -> Column:
        return F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(
            F.array_position(F.lit(list(KINDS)), s["kind"]).alias("order"), s["start"].alias("start"),
            s["end"].alias("end"), s["kind"].alias("kind")))), lambda s: F.struct(
                s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    found = without(proposals, "base_spans", "spans").withColumn(
        "base_spans", ordered(F.filter("proposed", lambda s: s["base"] & (s["format"] == 1))))
    more = F.filter("proposed", lambda s: ~s["base"] & (s["format"] == 1) & accepted(s) & ~F.exists(
        "base_spans", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return found.withColumn("_more", ordered(more)).withColumn(
        "spans", F.when(F.size("_more") == 0, F.col("base_spans")).otherwise(
            ordered(F.concat("base_spans", "_more")))).drop("proposed", "_more")


def mask(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind, as in <email>; of overlapping
    spans the first one that starts is named."""
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        by_start, F.struct(F.lit(0).alias("at"), F.lit("").alias("done")),
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(s["start"] < a["at"], a["done"]).otherwise(F.concat(
                a["done"], F.substring(text, a["at"] + 1, s["start"] - a["at"]),
                F.lit("<"), s["kind"], F.lit(">"))).alias("done")),
        lambda a: F.concat(a["done"], F.substring(text, a["at"] + 1, F.char_length(text)))))
