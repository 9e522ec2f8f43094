"""As-of lookup against a direct search."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from refmark.operators.as_of import as_of


def test_equals_a_search_of_all_versions(spark):
    draw = random.Random(1)
    when = lambda: draw.choice([None, *[datetime(2025, 1, 1) + timedelta(hours=draw.randrange(400)) for _ in range(9)]])
    who = lambda: draw.choice(["hot", "hot", "hot", "a", "b", "c", None])
    rows = [(i // 2, who(), when()) for i in range(500)]
    rows += rows[:20]
    versions = [(who(), when(), i, draw.choice([None, "x", "y"])) for i in range(600)]
    found = as_of(
        spark.createDataFrame(rows, "n long, who string, at timestamp").repartition(4),
        spark.createDataFrame(versions, "who string, at timestamp, id long, state string").repartition(3), "who", "at", ["id", "state"])

    def best(key, time):
        fit = [v[2:] for v in versions if key is not None and None not in (time, v[1]) and v[0] == key and v[1] <= time]
        return max(fit, key=lambda v: v[0], default=(None, None))

    order = lambda r: [(x is not None, str(x)) for x in r]
    assert sorted(map(tuple, found.collect()), key=order) == sorted([(*r, *best(r[1], r[2])) for r in rows], key=order)
    assert found.columns == ["n", "who", "at", "id", "state"]
