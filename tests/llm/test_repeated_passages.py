"""Repeated passages against a search of all windows in one table."""

from __future__ import annotations

import hashlib
import random
import re

from refmark.llm.repeated_passages import repeated_passages, unrepeated_documents, without_passages


def plain(rows: list[tuple]) -> list[tuple]:
    """Words, removed words and what is left, from every window's smallest document."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    for (doc, _), w in zip(rows, words):
        for i in range(len(w) - 49 if doc is not None else 0):
            window = tuple(w[i:i + 50])
            first[window] = min(first.get(window, doc), doc)
    out = []
    for (doc, _), w in zip(rows, words):
        gone = set()
        for i in range(len(w) - 49 if doc is not None else 0):
            if first[tuple(w[i:i + 50])] < doc:
                gone.update(range(i, i + 50))
        out.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def made_up() -> list[tuple]:
    draw = random.Random(4)
    text = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    passages = [text(n) for n in (49, 50, 51, 75, 120, 400)]
    rows = []
    for doc in range(150):
        parts = []
        for _ in range(draw.randrange(5)):
            passage = draw.choice(passages)
            low = draw.randrange(0, 20) if draw.random() < 0.5 else 0
            parts += draw.choice([text(draw.randrange(90)), passage[low:], passage])
        rows.append((doc * 3 % 150, draw.choice([" ", "\n", " \t "]).join(parts)))
    rows += [(200 + i, " ".join(passages[5])) for i in range(40)]  # exact copies
    rows += [(300, "again " * 700), (301, "again " * 333), (302, "Again " * 60), (303, None), (304, ""), (None, " ".join(passages[4])), (None, None)]
    rows += [(5000, " ".join(passages[3] + text(60))), (5000, " ".join(text(30) + passages[3]))]  # one id, two texts
    return rows


def test_removes_what_all_windows_say(spark):
    rows = made_up()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, start int, block string").repartition(6)
    found = without_passages(docs, repeated_passages(docs))
    order = lambda r: (r[0] is None, r[0] or 0, r[1], r[3])
    assert sorted(map(tuple, found.collect()), key=order) == sorted(plain(rows), key=order)
    assert repeated_passages(docs).where("source >= doc_id or words < 50").count() == 0
    none = docs.where("doc_id > 9999")
    assert without_passages(none, repeated_passages(none)).count() == 0


def test_whole_table(spark, small, documents):
    found = {tuple(r) for r in unrepeated_documents(spark, small).collect()}
    rows = [tuple(r) for r in documents.select("doc_id", "text").collect()]
    assert found == {(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in plain(rows)}
