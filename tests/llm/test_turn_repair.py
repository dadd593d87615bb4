"""Repair of conversations, against every possible sequence of edits."""

import hashlib
import itertools
import random
import re

import pytest

from orderlens.llm import turn_repair

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]


def _plain_repair(turns):
    """(counts, cost, audit, repaired text) by trying all edits of a short conversation."""
    turns = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    turns.sort(key=lambda one: (one[0] is not None, one[0] or 0, one[1], hashlib.md5(one[2].encode()).digest()))
    faults, seen = [], set()
    for _, role, text in turns:
        body = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen
                      else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    inserted = [[("I", 3, role, "") for role in way] for n in range(3) for way in itertools.product(["user", "assistant"], repeat=n)]
    best = None
    options = []
    for (_, role, text), fault in zip(turns, faults):
        ways = [("D", 4, None, None)]
        if fault not in ("blank", "duplicate"):
            extra = 3 * (fault == "truncated")
            ways += [("K", extra, role, text), *(("R", 3 + extra, new, text) for new in ("user", "assistant"))]
        options += [inserted, [[way] for way in ways]]
    for chosen in itertools.product(*options, inserted):
        edits = [edit for part in chosen for edit in part]
        kept = [(role, text) for _, _, role, text in edits if role is not None]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in kept)):
            found = (sum(e[1] for e in edits), "".join(e[0] for e in edits), "\n".join(f"{r}:{x}" for r, x in kept))
            best = min(best or found, found)
    return ([gaps, *(faults.count(name) for name in turn_repair.FAULTS), illegal], *best)


@pytest.fixture(scope="module")
def conversations():
    # Chat turns made up for the test, with faults of every kind.
    rng = random.Random(5)
    rows = {}
    for conversation in [None, *range(60)]:
        rows[conversation] = [
            (rng.choice([None, 0, 1, 2, 3, 7]), rng.choice(["user", "assistant", "system", "user", "assistant", "tool", None]),
             rng.choice(["Yes.", "No!", "why", "", None, " \n", "Well?  ", "Yes.", f"Turn {rng.random()}."]))
            for _ in range(rng.randrange(1, 4))]
    return rows


@pytest.mark.parametrize("partitions", [1, 40])
def test_repairs_are_the_cheapest(spark, conversations, partitions):
    rows = [(key, *turn, "clash") for key, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, audit string")
    shuffles = spark.conf.get("spark.sql.shuffle.partitions")
    try:  # with many partitions, conversations are parsed in pieces
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        repairs = turn_repair.repair(turns)
        found = {r["conv_id"]: r for r in repairs.collect()}
        digests = {r["conv_id"]: r["repaired_sha256"] for r in turn_repair.repaired_digests(turns, repairs).collect()}
        edited = turn_repair.repaired_turns(turns, repairs).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    assert found.keys() == conversations.keys() == digests.keys()
    for key, own in conversations.items():
        counts, cost, audit, text = _plain_repair(own)
        row = found[key]
        assert ([row[name] for name in COUNTS], row["cost"], row["audit"]) == (counts, cost, audit), own
        assert digests[key] == hashlib.sha256(text.encode()).hexdigest(), own
        lines = sorted((r for r in edited if r["conv_id"] == key), key=lambda r: r["place"])
        assert "\n".join(f"{r['role']}:{r['text']}" for r in lines) == text


def test_a_long_conversation_is_repaired_whole(spark):
    # One made-up conversation of 20,000 turns that lacks every hundredth one.
    rows = [("long", n, "ua"[n % 2].replace("u", "user").replace("a", "assistant"), f"Turn {n}.") for n in range(20000) if n % 100]
    turns = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string").repartition(5)
    row = turn_repair.repair(turns).first()
    assert (row["gaps"], row["illegal"], row["cost"]) == (199, 199, 600)
    assert len(row["audit"]) == 20000 and row["audit"].count("I") == 200


def test_no_turns_give_no_repairs(spark):
    empty = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    repairs = turn_repair.repair(empty)
    assert repairs.count() == 0 and turn_repair.repaired_turns(empty, repairs).count() == 0
