"""Conversation repair against a search through all states. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

from refmark.llm.conversations import cheapest_edits, repair_summary, repair_turns

AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}


def least(turns: str) -> tuple[int, str]:
    """The cheapest edits and, of these, the first by letters, from the last turn to the first."""
    best = {"": (0, ""), "a": (0, "")}
    for at in range(len(turns) // 2, -1, -1):
        now = dict(best) if at == len(turns) // 2 else {}
        if at < len(turns) // 2:
            role, extra = turns[2 * at], int(turns[2 * at + 1])
            for state in AFTER:
                ways = [(4 + best[state][0], "D" + best[state][1])]
                if extra != 4:
                    ways.append((3 + extra + best[AFTER[state]][0], "R" + best[AFTER[state]][1]))
                    if role == AFTER[state] or (state, role) == ("", "s"):
                        ways.append((extra + best[role][0], "K" + best[role][1]))
                now[state] = min(ways)
        for _ in range(3):
            for state, to in AFTER.items():
                if to in now:
                    way = (3 + now[to][0], "I" + now[to][1])
                    now[state] = min(now.get(state, way), way)
        best = now
    return best[""]


def test_edits_are_the_cheapest_and_first():
    draw = random.Random(5)
    for size in [*range(8)] * 150 + [33, 64, 200]:
        turns = "".join(draw.choice("suuaaat ") + draw.choice("00034") for _ in range(size))
        edits = cheapest_edits(turns)
        assert (sum(e[1] for e in edits), "".join(e[0] for e in edits)) == least(turns), turns


def test_summary_of_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes."),
        (2, 3, "user", "One."), (2, 3, "user", "One."), (2, 7, "assistant", "cut off "),
        (3, None, None, None), (None, 1, "assistant", "Alone."), (4, 1, "user", " \t"), (4, 2, "", "x."),
    ]
    table = spark.createDataFrame([(*r, 9) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    found = {r.conv_id: tuple(r)[1:] for r in repair_summary(table).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hello?\nassistant:Yes.")),
        2: (3, 0, 1, 1, 1, 7, "KDK", sha("user:One.\nassistant:cut off ")),
        3: (0, 1, 0, 0, 0, 4, "D", sha("")),
        None: (0, 0, 0, 0, 0, 3, "IK", sha("user:\nassistant:Alone.")),
        4: (0, 1, 0, 0, 1, 8, "DD", sha("")),
    }
    assert repair_summary(table.where("conv_id > 9")).count() == 0
    assert repair_turns(table.where("conv_id = 2")).where("edit = 'D'").count() == 1


def test_long_conversation_keeps_its_order(spark):
    turns = spark.range(20000).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    row = repair_summary(turns.repartition(7)).first()
    assert (row.cost, row.audit) == (0, "K" * 20000)
    assert row.repaired_sha256 == hashlib.sha256(
        "\n".join(f"{('user', 'assistant')[i % 2]}:{i}." for i in range(20000)).encode()).hexdigest()
