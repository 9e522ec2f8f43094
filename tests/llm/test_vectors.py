"""Vector search and near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from refmark.llm.near_vectors import near_vectors
from refmark.llm.nearest import LEAST_ROWS, in_cells, nearest


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(2)
    rows = random.standard_normal((900, 20))
    rows[100:130] = rows[100] + 0.2 * random.standard_normal((30, 20))
    rows[200:260] = rows[200]
    rows[300] = 5 * rows[301]
    table = [(i, row.tolist(), 1) for i, row in enumerate(rows)]
    table += [(1000, None, 1), (1001, [0.0] * 20, 1), (1002, [float("nan")] * 20, 1), (1003, [None] + [1.0] * 19, 1), (1004, [float("inf")] * 20, 1)]
    return rows, spark.createDataFrame(table, "vec_id long, embedding array<double>, rank int").repartition(4)


def test_links_equal_all_pairs(vectors, monkeypatch):
    rows, table = vectors
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    group = np.arange(len(rows))
    for _ in range(len(rows)):
        new = np.minimum(group, np.where(linked, group, len(rows)).min(axis=1))
        if (new == group).all():
            break
        group = new
    monkeypatch.setattr("refmark.llm.near_vectors.BLOCK", 16)  # cuts the larger buckets into blocks
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table).collect()}
    expected = {i: (int(linked[i].sum()), int(group[i]), bool(group[i] == i)) for i in range(len(rows))}
    assert found == expected | {i: (0, i, True) for i in range(1000, 1005)}
    assert near_vectors(table.where("vec_id < 0")).count() == 0


@pytest.mark.parametrize("least_rows", [LEAST_ROWS, 0])
def test_nearest_finds_most_of_all_pairs(vectors, monkeypatch, least_rows):
    monkeypatch.setattr("refmark.llm.nearest.LEAST_ROWS", least_rows)  # at 0 most leaves stay closed
    rows, table = vectors
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    asked = [i for i in range(900) if i % 20 == 0]
    found = {}
    for r in nearest(table, table.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        assert r.rank == len(found.setdefault(r.query_id, [])) + 1
        assert abs(r.score - unit[r.query_id] @ unit[r.vec_id]) < 1e-12
        found[r.query_id].append(r.vec_id)
    assert sorted(found) == asked
    hits = 0
    for i in asked:
        score = np.round(unit @ unit[i], 12)
        score[i] = -2
        hits += len(set(np.lexsort((np.arange(len(score)), -score))[:5].tolist()) & set(found[i]))
    assert hits >= 0.9 * 5 * len(asked)
    assert found[200] == [201, 202, 203, 204, 205]  # equal vectors: the smaller ids
    monkeypatch.undo()  # so few rows are only found because every leaf is opened
    few = table.where("vec_id in (1, 2, 1000)")
    assert sorted((r.query_id, r.vec_id) for r in nearest(few, few, 5).collect()) == [(1, 2), (2, 1)]
    assert nearest(table.where("vec_id < 0"), table, 5).count() == 0


def test_full_leaves_are_split_by_rows_and_by_queries(spark, vectors, monkeypatch):
    monkeypatch.setattr("refmark.llm.nearest.CELL_ROWS", 50)
    index = spark.range(900).selectExpr("id", "array(1D) as vector", "id % 2 as leaf")
    opened = spark.range(1000, 1600).selectExpr("id", "array(1D) as vector", "0L as leaf")
    cells, queries = in_cells(index, opened)
    by = ["leaf", "part", "block"]
    for side in (cells, queries):
        assert max(r["count"] for r in side.groupBy(*by).count().collect()) <= 100
    met = cells.select(*by, "id").join(queries.select(*by, F.col("id").alias("query")), by)
    assert met.count() == met.select("id", "query").distinct().count() == 450 * 600
    _, table = vectors
    asked = table.where("vec_id % 5 = 0")
    split = sorted((r.query_id, r.rank, r.vec_id) for r in nearest(table, asked, 5).collect())
    monkeypatch.undo()
    assert split == sorted((r.query_id, r.rank, r.vec_id) for r in nearest(table, asked, 5).collect())
