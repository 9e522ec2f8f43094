"""Repair the turn structure of conversations with the cheapest edits."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

# What the repaired conversation ends with so far.
START, SYSTEM, ASKED, ANSWERED = range(4)
# Where a turn with this role may follow, and what it leads to.
FITS = {(START, "s"): SYSTEM, (START, "u"): ASKED, (SYSTEM, "u"): ASKED, (ANSWERED, "u"): ASKED, (ASKED, "a"): ANSWERED}
# The turn that an inserted or changed role adds.
NEXT = {START: ASKED, SYSTEM: ASKED, ASKED: ANSWERED, ANSWERED: ASKED}
ROLES = {ASKED: "user", ANSWERED: "assistant"}
KEEP, CHANGE, DELETE, INSERT = 0, 3, 4, 3
# What a turn costs on top if it stays: nothing, or this if its text breaks off. Turns marked 4 must go.
BROKEN_OFF, MUST_GO = 3, 4
# Turns between two places where all prices are settled, which keeps the search linear in the number of turns.
STRETCH = 32

SPACE = " \t\n\x0b\x0c\r"


def cheapest_edits(turns: str) -> list[tuple[str, int, int]]:
    """The edits that make a conversation start with at most one system turn, then alternate user and assistant.

    ``turns`` has two characters for each turn: the first letter of its role and
    what it costs on top to keep it. Each edit is its letter (Delete, Insert,
    Keep, Rerole), its cost and what the conversation then ends with. Of the
    cheapest series of edits, the one whose letters come first in ASCII order wins.

    Places in the conversation are nodes, edits are arcs, and every node has a
    price that never exceeds the cost of the way from there to the end. The
    auction grows a path along arcs that the prices pay for exactly. Where none
    leads on, it raises the last node's price to its best offer and steps back.
    Once the path arrives, its prices are exact, and the arcs they still pay for
    exactly are those of the cheapest ways.
    """
    count, roles, extra = len(turns) // 2, turns[::2], [int(c) for c in turns[1::2]]
    least = [0] * (count + 1)
    for at in range(count - 1, -1, -1):
        least[at] = least[at + 1] + extra[at]
    ends = {(count, START), (count, ANSWERED)}
    price, settled = {}, set(ends)

    def arcs(node: tuple[int, int]) -> Iterator[tuple[str, int, tuple[int, int]]]:
        at, state = node
        if at < count:
            yield "D", DELETE, (at + 1, state)
        yield "I", INSERT, (at, NEXT[state])
        if at < count and extra[at] != MUST_GO:
            after = FITS.get((state, roles[at]))
            if after is not None:
                yield "K", KEEP + extra[at], (at + 1, after)
            yield "R", CHANGE + extra[at], (at + 1, NEXT[state])

    def worth(node: tuple[int, int]) -> int:
        return price.get(node, least[node[0]])

    def settle(start: tuple[int, int]) -> int:
        path = [start]
        while path[-1] not in settled:
            best, to = min((cost + worth(to), to) for _, cost, to in arcs(path[-1]))
            if best == worth(path[-1]):
                path.append(to)
            else:
                price[path[-1]] = best
                if len(path) > 1:
                    path.pop()
        settled.update(path)
        return worth(start)

    for at in range(count // STRETCH * STRETCH, 0, -STRETCH):
        for state in range(4):
            settle((at, state))
    node, edits = (0, START), []
    settle(node)
    while node not in ends:
        letter, cost, node = next(
            (letter, cost, to) for letter, cost, to in arcs(node)
            if worth(node) == cost + worth(to) and worth(node) == cost + settle(to))
        edits.append((letter, cost, node[1]))
    return edits


@lru_cache(maxsize=1 << 15)
def _short(turns: str) -> list[tuple[str, int, int]]:
    return cheapest_edits(turns)


def _ordered(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in order, twice: first only what the search needs, then with their texts."""
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    ends_with = F.rtrim("text", F.lit(SPACE))
    place = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    fault = (F.when(ends_with == "", F.lit("blank")).when(F.col("again"), F.lit("duplicate"))
             .when(~F.right(ends_with, F.lit(1)).isin(".", "!", "?"), F.lit("truncated")))
    return (turns.select("conv_id", "turn", role, text).repartition("conv_id")
            .withColumn("place", F.row_number().over(place))
            .withColumn("again", F.row_number().over(same) > 1)
            .withColumn("fault", fault)
            .withColumn("told", F.explode(F.array(F.lit(False), F.lit(True))))
            .withColumn("text", F.when(F.col("told"), F.col("text")))
            .sortWithinPartitions("conv_id", "told", "place")
            .select("conv_id", "told", "turn", "role", "text", "fault"))


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every edit that turns the conversations in ``turns`` into well-formed ones, in order.

    ``turns`` needs the columns conv_id, turn, role and text; others are ignored.
    A row is one edit: ``conv_id``; ``edit`` (K, D, R or I: keep, delete, rerole or insert) and
    its ``cost``; the ``turn`` and ``was`` (its role) that it treats, null if
    inserted; that turn's ``fault`` (blank, duplicate of an earlier turn,
    truncated, or null); and the ``role`` and ``text`` it leaves, null if deleted.

    A conversation's rows lie together and in order, so later steps can read
    them as a stream. Turns are ordered by number, without a number first, then
    by role and text. Null texts and roles are read as a space, so such a text
    is blank. Null ids are one conversation. An empty table gives an empty result.

    A task reads one conversation after another and holds two characters and an
    edit for each of its turns, but no more texts than one batch has.
    """
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {conv_type}, turn bigint, edit string, cost int, fault string, was string, role string, text string"
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, codes, edits = object(), [], iter(())
        for batch in batches:
            out = []
            for conv, told, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if not told:
                    if conv != current:
                        current, codes = conv, []
                    weight = {None: 0, "truncated": BROKEN_OFF}.get(fault, MUST_GO)
                    codes.append(f"{role[:1] or ' '}{weight}")
                    continue
                if codes:
                    left, found = len(codes), "".join(codes)
                    edits, codes = iter(_short(found) if left <= STRETCH else cheapest_edits(found)), []
                for letter, cost, state in edits:
                    if letter != "I":
                        break
                    out.append((conv, None, letter, cost, None, None, ROLES[state], ""))
                stays = (role if letter == "K" else ROLES[state], text) if letter != "D" else (None, None)
                out.append((conv, turn, letter, cost, fault, role, *stays))
                left -= 1
                if not left:
                    out += [(conv, None, letter, cost, None, None, ROLES[state], "") for letter, cost, state in edits]
            yield _record_batch(out, arrow)

    return _ordered(turns).mapInArrow(run, schema)


class _Summary:
    """What is reported of one conversation, gathered edit by edit."""

    def __init__(self, conv):
        self.conv, self.faults, self.illegal, self.cost = conv, dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0
        self.audit, self.hash, self.started = [], hashlib.sha256(), False
        self.first = self.last = self.before = None
        self.turns = 0

    def add(self, turn, letter, cost, fault, was, role, text) -> None:
        self.audit.append(letter)
        self.cost += cost
        if fault is not None:
            self.faults[fault] += 1
        if letter != "I":
            self.illegal += self.before is not None and self.before + was[:1] not in ("su", "ua", "au")
            self.before = was[:1]
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
        if role is not None:
            self.hash.update(f"{chr(10) if self.started else ''}{role}:{text}".encode())
            self.started = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest()


def repair_summary(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and what its repair costs and leaves.

    ``gaps`` counts the turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` the faulty turns; ``illegal`` the
    neighbours whose roles may not follow each other. ``audit`` holds the first
    letters of all edits, ``cost`` their sum, and ``repaired_sha256`` the hash of
    the repaired ``role:text`` lines. Input as for ``repair_turns``.
    """
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    schema = (f"conv_id {conv_type}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
              "cost bigint, audit string, repaired_sha256 string")
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = None
        for batch in batches:
            done = []
            for conv, *edit in zip(*(c.to_pylist() for c in batch.columns)):
                if summary is None or conv != summary.conv:
                    if summary is not None:
                        done.append(summary.row())
                    summary = _Summary(conv)
                summary.add(*edit)
            yield _record_batch(done, arrow)
        if summary is not None:
            yield _record_batch([summary.row()], arrow)

    return repair_turns(turns).mapInArrow(run, schema)
