"""Real states behind the feed's spellings, repaired from the postal directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import money
from orderlens.functions.text import fold_spaces_lower
from orderlens.operators import cleaning

MAX_EDITS = 2


def deletions(text: str, letters: int = MAX_EDITS) -> Column:
    """All forms of a text with up to so many characters deleted, itself included.

    Two texts within that many edits of each other share one of these forms.
    """
    def without_one(one: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.char_length(one), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.substr(one, F.lit(1), i - 1), F.substr(one, i + 1)))

    forms = F.array(F.col(text))
    for _ in range(letters):
        forms = F.array_distinct(F.concat(forms, F.flatten(F.transform(forms, without_one))))
    return forms


def repaired_names(spellings: DataFrame, directory: DataFrame) -> DataFrame:
    """(folded, state) for every spelling whose state is certain.

    ``spellings`` has distinct ``folded`` names.  A name means the directory's state that
    folds alike, else the only one within two edits.  Only names that share a shortened
    form are compared, whatever the number of names and states.
    """
    states = directory.groupBy(fold_spaces_lower("state").alias("name")).agg(F.min("state").alias("state"))
    exact = spellings.join(states, spellings["folded"] == states["name"]).select("folded", "state")
    unknown = spellings.where(F.col("folded") != "").join(exact.select("folded"), "folded", "left_anti")
    near = (unknown.select("folded", F.explode(deletions("folded")).alias("form"))
            .join(states.select("name", "state", F.explode(deletions("name")).alias("form")), "form")
            .where(F.levenshtein("folded", "name") <= MAX_EDITS)
            .groupBy("folded").agg(F.min("state").alias("state"), F.max("state").alias("_last"))
            .where(F.col("state") == F.col("_last")).drop("_last"))
    return exact.unionByName(near)


def repaired_state_report(raw: DataFrame, directory: DataFrame) -> DataFrame:
    """Sold and cancelled lines and their amounts per real state; null where it is uncertain.

    Lines are first added up by spelling, so only spellings take part in the repair.
    """
    sold = cleaning.kept_lines(raw.withColumn("_spelling", F.col("ship_state")), ["_spelling"])
    lost = cleaning.cancelled_lines(raw)
    zero, nothing = F.lit(0).cast("long"), F.lit(0).cast("decimal(38,4)")
    folded = F.coalesce(fold_spaces_lower("spelling"), F.lit("")).alias("folded")
    spelled = (
        sold.groupBy(F.col("_spelling").alias("spelling"))
        .agg(F.count("*").alias("lines"), F.sum("total_amount").cast("decimal(38,4)").alias("revenue"))
        .select(folded, "lines", "revenue", zero.alias("cancelled_lines"), nothing.alias("cancelled_amount"))
        .unionByName(lost.groupBy(F.col("ship_state").alias("spelling"))
                     .agg(F.count("*").alias("cancelled_lines"), F.sum("amount").cast("decimal(38,4)").alias("cancelled_amount"))
                     .select(folded, zero.alias("lines"), nothing.alias("revenue"), "cancelled_lines", "cancelled_amount")))
    names = repaired_names(spelled.select("folded").distinct(), directory)
    return (spelled.join(names, "folded", "left").groupBy("state")
            .agg(F.sum("lines").alias("lines"), money(F.sum("revenue")).alias("revenue"),
                 F.sum("cancelled_lines").alias("cancelled_lines"), money(F.sum("cancelled_amount")).alias("cancelled_amount"))
            .orderBy("state"))
