"""Repair of conversations whose turns don't follow the grammar of roles.

A conversation is an optional system turn, then one or more pairs of a user and
an assistant turn; an empty one is right too.  Turns may be kept, given another
role, deleted, or inserted without text, each at a cost.  All repairs are followed
at once, as generalised LR parsing does: a graph-structured stack links every state
to the one before it, and where two repairs reach equal stack tops, only that with
the smaller (cost, audit) goes on.  The audit is the text of the edits' initials.

Turns are dealt by ranges of (conversation, turn), without their texts, so a
conversation that holds a large part of all turns is parsed in pieces: the first
conversation of a piece may have begun before it and is parsed from every state
that it could be in.  The pieces' results are then joined in order.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice, product
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlens.session import materialized

BLANKS = " \t\n\x0b\x0c\r"
ENDINGS = (".", "!", "?")
REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
# Stack tops: the role of the last turn.  Each names the roles that may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
INSERTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# What completes a conversation that ends in a state.
ENDS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
LEGAL_STEPS = {"su", "ua", "au"}
FAULTS = ("blank", "duplicate", "truncated")

_SEGMENT = ("segment int, first_role string, last_role string, first_turn bigint, last_turn bigint, least_turn bigint, "
            "turns bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
            "paths array<struct<entered:int,state:int,cost:bigint,audit:string>>")
_REPAIR = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string")


@functools.lru_cache(maxsize=None)
def moves(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """(from, to, cost, edits) of every way past a turn with this role initial."""
    found = [(state, state, DELETE, "D") for state in FOLLOWS]
    if fault not in ("blank", "duplicate"):
        extra = UNFINISHED if fault == "truncated" else 0
        for start, inserts in product(FOLLOWS, range(3)):
            state = start
            for _ in range(inserts):
                state = INSERTED[state]
            cost, edits = INSERT * inserts + extra, "I" * inserts
            if initial in FOLLOWS[state]:
                found.append((start, FOLLOWS[state][initial], cost, edits + "K"))
            found.append((start, INSERTED[state], cost + REROLE, edits + "R"))
    return found


class Stack:
    """The stack of one conversation, or of a piece of it entered in ``state``."""

    def __init__(self, state: int) -> None:
        # State: (cost, order of the audit among the tops, link to the state before).  No audit
        # begins another one, as each ends with the edit of the same turn, so order is enough.
        self.tops: dict[int, tuple[int, int, tuple | None]] = {state: (0, 0, None)}

    def read(self, initial: str, fault: str | None) -> None:
        best: dict[int, tuple[int, int, str, tuple]] = {}
        for before, after, cost, edits in moves(initial, fault):
            if before in self.tops:
                spent, order, link = self.tops[before]
                reached = (spent + cost, order, edits, (link, edits))
                if after not in best or reached[:3] < best[after][:3]:
                    best[after] = reached
        ranks = {audit: rank for rank, audit in enumerate(sorted({one[1:3] for one in best.values()}))}
        self.tops = {state: (cost, ranks[order, edits], link) for state, (cost, order, edits, link) in best.items()}

    def paths(self) -> Iterator[tuple[int, int, str]]:
        """(state, cost, audit) of the cheapest repair that ends in each state."""
        for state, (cost, _, link) in self.tops.items():
            edits = []
            while link:
                link, edit = link
                edits.append(edit)
            yield state, cost, "".join(reversed(edits))


def _ordered(turns: DataFrame, *columns: Column | str) -> DataFrame:
    """Turns with what decides their order: turn, then role and a digest of the text."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"),
                        F.unhex(F.md5(text)).alias("content"), *columns)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, 1024).columns))


def _over(convert: Callable[[Iterator[tuple]], Iterator[tuple]], schema: pa.Schema,
          size: int = 256) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``convert``, a function on rows, as one on Arrow batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = convert(_rows(batches))
        while some := list(islice(rows, size)):
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*some), schema)],
                                             schema=schema)
    return run


def _parse(turns: Iterator[tuple]) -> Iterator[tuple]:
    """A segment for each conversation of a range of turns: (conv_id, turn, role, fault)."""
    for place, (conversation, rows) in enumerate(groupby(turns, key=lambda row: row[0])):
        # Only the first one may have begun in an earlier range.
        stacks = {state: Stack(state) for state in (FOLLOWS if place == 0 else [START])}
        found = dict.fromkeys(FAULTS, 0)
        illegal = distinct = 0
        first = last = least = None
        for _, turn, role, fault in rows:
            initial = role[:1]
            if first is None:
                first = (initial, turn)
            elif last[0] + initial not in LEGAL_STEPS:
                illegal += 1
            if turn is not None and (last is None or turn != last[1]):
                distinct += 1
                least = turn if least is None else least
            if fault:
                found[fault] += 1
            last = (initial, turn)
            for stack in stacks.values():
                stack.read(initial, fault)
        yield (conversation, TaskContext.get().partitionId(), first[0], last[0], first[1], last[1], least, distinct,
               *found.values(), illegal,
               [dict(zip(("entered", "state", "cost", "audit"), (entered, *path)))
                for entered, stack in stacks.items() for path in stack.paths()])


def _join(segments: Iterator[tuple]) -> Iterator[tuple]:
    """The repair of each conversation from its segments, which come in order."""
    for conversation, parts in groupby(segments, key=lambda row: row[0]):
        tops = {START: (0, "")}
        sums = [0, 0, 0, 0]
        distinct, least, last = 0, None, None
        for (_, _, first_role, last_role, first_turn, last_turn, own_least, turns, *counts, paths) in parts:
            reached: dict[int, tuple[int, str]] = {}
            for path in paths:
                if path["entered"] in tops:
                    cost, audit = tops[path["entered"]]
                    whole = (cost + path["cost"], audit + path["audit"])
                    reached[path["state"]] = min(whole, reached.get(path["state"], whole))
            tops = reached
            sums = [a + b for a, b in zip(sums, counts)]
            if last is not None:
                sums[3] += last[0] + first_role not in LEGAL_STEPS
                distinct -= first_turn is not None and first_turn == last[1]
            distinct += turns
            least = own_least if least is None else least
            last = (last_role, last_turn)
        gaps = 0 if least is None else last[1] - least + 1 - distinct
        yield conversation, gaps, *sums, *min((cost + INSERT * len(ENDS[state]), audit + ENDS[state])
                                              for state, (cost, audit) in tops.items())


def repair(turns: DataFrame) -> DataFrame:
    """One row for each conversation: the faults found in it and its cheapest repair.

    ``turns`` has conv_id, turn, role and text; a null role or text counts as a
    space.  Turns are taken in ascending order, null first, and those with one
    number by role and digest of the text.  Turns without a conv_id make up one
    conversation.  ``gaps`` counts missing turn numbers.  ``blank``, ``duplicate``
    (role and text seen before) and ``truncated`` (no mark ends the last sentence)
    count turns by their first fault.  ``illegal`` counts neighbours whose roles may
    not follow each other.  ``audit`` tells the edits in order by initial: Delete,
    Insert, Keep, Rerole; of equally cheap repairs, the one with the least audit is taken.
    """
    end = F.right(F.rtrim(F.coalesce("text", F.lit(" ")), F.lit(BLANKS)), F.lit(1))
    keyed = _ordered(turns, end.alias("end"))
    copies = F.row_number().over(Window.partitionBy("conv_id", "role", "content").orderBy("turn"))
    fault = (F.when(F.col("end") == "", FAULTS[0]).when(copies > 1, FAULTS[1])
             .when(~F.col("end").isin(*ENDINGS), FAULTS[2]))
    found = materialized(keyed.select("conv_id", "turn", "role", "content", fault.alias("fault")), "turns")
    order = ["conv_id", "turn", "role", "content"]
    dealt = found.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "turn", "role", "fault")
    segments = _map_rows(dealt, _parse, _SEGMENT)
    return _map_rows(segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment"), _join, _REPAIR)


def _map_rows(df: DataFrame, convert: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str) -> DataFrame:
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(columns)])
    return df.mapInArrow(_over(convert, to_arrow_schema(schema)), schema)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: conv_id, place (from 0), edit, role, text.

    ``repairs`` is what ``repair`` returned for the same turns.  A task reads the turns of a
    conversation one after another and holds only its audit.
    """
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, edited in _edited(rows):
            for place, turn in enumerate(edited):
                yield conversation, place, *turn

    return _map_rows(_with_audits(turns, repairs), run, "place bigint, edit string, role string, text string")


def repaired_digests(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """conv_id and ``repaired_sha256``, the digest of the repaired ``role:text``, one a line."""
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, edited in _edited(rows):
            digest = hashlib.sha256()
            for place, (_, role, text) in enumerate(edited):
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conversation, digest.hexdigest()

    return _map_rows(_with_audits(turns, repairs), run, "repaired_sha256 string")


def _with_audits(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, audit or null, role, text), each conversation's audit ahead of its turns."""
    lines = _ordered(turns, F.lit(None).cast("string").alias("audit"), F.coalesce("text", F.lit(" ")).alias("text"))
    both = lines.unionByName(repairs.select("conv_id", "audit"), allowMissingColumns=True)
    return (both.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "content")
            .select("conv_id", "audit", "role", "text"))


def _edited(rows: Iterator[tuple]) -> Iterator[tuple[Any, Iterator[tuple[str, str, str]]]]:
    """Each conversation with its repaired turns: (edit, role, text)."""
    for conversation, lines in groupby(rows, key=lambda row: row[0]):
        yield conversation, _apply(next(lines)[1], lines)


def _apply(audit: str, lines: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    names = {USER: "user", ASSISTANT: "assistant"}
    state = START
    for edit in audit:
        _, _, role, text = (None, None, "", "") if edit == "I" else next(lines)
        if edit == "D":
            continue
        state = FOLLOWS[state][role[:1]] if edit == "K" else INSERTED[state]
        yield edit, role if edit == "K" else names[state], text
