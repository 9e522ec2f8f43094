"""Find the nearest vectors with a forest of random-projection trees."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refmark.llm.staging import bounded_batches, kept, read_table
from refmark.llm.vectors import lists, matrix, sound, unit

# Trees are fitted on at most this many vectors and have 2 ** DEPTH leaves each.
FIT_ROWS = 8192
TREES, DEPTH = 4, 6
# A query opens leaves, nearest first over all trees, until they hold this share
# of the rows of all leaves, and this many rows at least.
OPENED = 0.35
LEAST_ROWS = 4096
# About so many rows of a leaf are compared with about so many queries in one go;
# a leaf with more of either is split between tasks.
CELL_ROWS = 4096
# Scores equal to this many decimals are ties, which go to the smaller id.
TIE = 12


class Forest(NamedTuple):
    """Complete binary trees in heap order: node i has children 2i + 1 and 2i + 2."""

    planes: np.ndarray  # trees x nodes x dimensions
    cuts: np.ndarray  # trees x nodes


def grow(sample: np.ndarray, trees: int = TREES, depth: int = DEPTH, seed: int = 0) -> Forest:
    """Each node halves its vectors along the difference of two of them."""
    random = np.random.default_rng(seed)
    nodes, width = (1 << depth) - 1, sample.shape[1]
    planes, cuts = np.zeros((trees, nodes, width)), np.zeros((trees, nodes))
    for t in range(trees):
        held = {0: np.arange(len(sample))}
        for node in range(nodes):
            own = held.pop(node)
            plane = random.standard_normal(width)
            if len(own) > 1:
                a, b = sample[random.choice(own, 2, replace=False)]
                plane = a - b if (a != b).any() else plane
            plane /= np.linalg.norm(plane)
            along = sample[own] @ plane
            cut = float(np.median(along)) if len(own) else 0.0
            planes[t, node], cuts[t, node] = plane, cut
            held[2 * node + 1], held[2 * node + 2] = own[along < cut], own[along >= cut]
    return Forest(planes, cuts)


def leaf_ranks(forest: Forest, vectors: np.ndarray) -> np.ndarray:
    """How near each leaf of each tree is to each vector; its own leaves rank above 0.

    A leaf ranks by the smallest signed distance to the planes on its path.
    """
    parts = []
    for planes, cuts in zip(*forest):
        side = vectors @ planes.T - cuts
        rank = np.full((len(vectors), 1), np.inf)
        first = 0
        while first < len(cuts):
            here = side[:, first:first + rank.shape[1]]
            first += rank.shape[1]
            rank = np.stack([np.minimum(rank, -here), np.minimum(rank, here)], axis=2).reshape(len(vectors), -1)
        parts.append(rank)
    return np.concatenate(parts, axis=1)


def own_leaves(forest: Forest, vectors: np.ndarray) -> np.ndarray:
    """The one leaf of each tree that holds each vector, numbered over all trees."""
    leaves, rows = [], np.arange(len(vectors))
    for t, (planes, cuts) in enumerate(zip(*forest)):
        side, node = vectors @ planes.T >= cuts, np.zeros(len(vectors), np.int64)
        while node.size and node[0] < len(cuts):
            node = 2 * node + 1 + side[rows, node]
        leaves.append(node - len(cuts) + t * (len(cuts) + 1))
    return np.stack(leaves, axis=1)


def _tops(queries: pa.Table, cell: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` best rows of one cell, its own row left out."""
    cell = cell.sort_by("id")
    ids, asked = cell["id"].to_numpy(), queries["id"].to_numpy()
    found = {"query_id": [], "vec_id": [], "score": []}
    rows = matrix(cell["vector"])
    for a in range(0, len(asked) if len(ids) else 0, 256):
        own = asked[a:a + 256]
        score = unit(matrix(queries["vector"].slice(a, 256))) @ unit(rows).T
        score[own[:, None] == ids] = -np.inf
        best = np.argsort(-np.round(score, TIE), axis=1, kind="stable")[:, :k]
        values = np.take_along_axis(score, best, axis=1)
        there = np.isfinite(values)
        found["query_id"].append(np.repeat(own, best.shape[1])[there.ravel()])
        found["vec_id"].append(ids[best][there])
        found["score"].append(values[there])
    return pa.table({n: np.concatenate(v) if v else np.zeros(0, np.float64 if n == "score" else np.int64) for n, v in found.items()})


def in_cells(index: DataFrame, opened: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows and queries with a ``leaf`` each, dealt out to cells of a bounded number of both.

    Each part of a leaf's rows meets each block of its queries in one cell.
    Leaves without rows or without queries have no cells.
    """
    def counted(table: DataFrame) -> dict[int, int]:
        # one row per leaf of the forest, so it is small whatever the table holds
        return {r["leaf"]: -(-r["count"] // CELL_ROWS) for r in table.groupBy("leaf").count().collect()}

    parts, blocks = counted(index), counted(opened)
    split = F.broadcast(index.sparkSession.createDataFrame(
        [(leaf, n, blocks[leaf]) for leaf, n in parts.items() if leaf in blocks], "leaf bigint, parts bigint, blocks bigint"))
    own_part, own_block = (F.pmod(F.xxhash64("id"), n) for n in ("parts", "blocks"))
    each_part, each_block = (F.explode(F.sequence(F.lit(0), F.col(n) - 1)) for n in ("parts", "blocks"))
    return (index.join(split, "leaf").select("leaf", own_part.alias("part"), each_block.alias("block"), "id", "vector"),
            opened.join(split, "leaf").select("leaf", each_part.alias("part"), own_block.alias("block"), "id", "vector"))


def nearest(rows: DataFrame, asked: DataFrame, k: int, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of largest cosine for each of ``asked``.

    A forest fitted on a bounded sample puts every row into one leaf per tree.
    A query ranks the leaves of all trees in one queue and opens the nearest
    share of them; the rows in those leaves are compared exactly, in double
    precision. Ties go to the smaller id, and a query never finds its own id.
    Null ids and vectors that are null, zero or not finite take no part, so a
    table without others gives an empty result. All vectors must be equally
    long. Repeated rows are found once.
    """
    spark = bounded_batches(rows.sparkSession)
    base, asked = sound(rows, id_col, vector), sound(asked, id_col, vector)
    sample = base.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).select("vector").toArrow()["vector"]
    schema = "query_id bigint, vec_id bigint, score double"
    if not len(sample):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    forest = spark.sparkContext.broadcast(grow(unit(matrix(sample))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = own_leaves(forest.value, unit(matrix(batch.column(1))))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists(own)], names=["id", "vector", "leaves"])

    shape = "id bigint, vector array<double>, leaves array<bigint>"
    index = kept(base.mapInArrow(place, shape)).select("id", "vector", F.explode("leaves").alias("leaf"))
    # one row per leaf of the forest, so it is small whatever the table holds
    sizes = [(r["leaf"], r["count"]) for r in index.groupBy("leaf").count().collect()]
    held = np.zeros(TREES << DEPTH, np.int64)
    for leaf, count in sizes:
        held[leaf] = count
    enough = max(OPENED * held.sum(), LEAST_ROWS)

    def open_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks = leaf_ranks(forest.value, unit(matrix(batch.column(1))))
            queue = np.argsort(-ranks, axis=1)
            before = np.cumsum(held[queue], axis=1) - held[queue]
            opened = (before < enough) & (held[queue] > 0)
            offsets = np.concatenate([[0], np.cumsum(opened.sum(axis=1))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(queue[opened]))], names=["id", "vector", "leaves"])

    opened = kept(asked.mapInArrow(open_leaves, shape)).select("id", "vector", F.explode("leaves").alias("leaf"))
    cells, queries = in_cells(index, opened)
    by = ("leaf", "part", "block")
    partial = queries.groupBy(*by).cogroup(cells.groupBy(*by)).applyInArrow(
        lambda queries, cell: _tops(queries, cell, k), schema)
    once = partial.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.round("score", TIE).desc(), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one."""
    rows = read_table(spark, folder, "embeddings")
    return nearest(rows, rows.where("vec_id % 50 = 0"), k=5)
