"""Find near-duplicate embeddings by cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refmark.llm.components import components
from refmark.llm.staging import beside, bounded_batches, kept, read_table
from refmark.llm.vectors import lists, matrix, sound, unit

# Each table joins two hashes of random rotations; a vector goes to the bucket
# it hashes to and to the next likeliest ones.
TABLES, HASHES, PROBES = 8, 2, 3
# Most members of a bucket compared in one go; fuller buckets are cut into blocks.
BLOCK = 1024
# Rows a task is handed at a time, of many small buckets or one block.
GROUP_ROWS = 20_000


def hadamard(vectors: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row, whose length is a power of two."""
    out, half = vectors, 1
    while half < vectors.shape[1]:
        pairs = out.reshape(len(out), -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(vectors.shape)
        half *= 2
    return out / np.sqrt(vectors.shape[1])


def bucket_codes(vectors: np.ndarray) -> np.ndarray:
    """The ``TABLES * PROBES`` buckets of each unit vector, table by table.

    A rotation is three rounds of random signs and a Hadamard transform. Its
    hash is the nearest of the unit vectors along the axes; probing takes the
    combinations of near ones that lose least.
    """
    size = 1 << max(vectors.shape[1] - 1, 1).bit_length()
    padded = np.zeros((len(vectors), size))
    padded[:, :vectors.shape[1]] = vectors
    random, codes = np.random.default_rng(7), []
    for table in range(TABLES):
        code, loss = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1))
        for _ in range(HASHES):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * random.choice([-1.0, 1.0], size))
            axes = np.argsort(-np.abs(turned), axis=1)[:, :PROBES]
            along = np.take_along_axis(turned, axes, axis=1)
            own = 2 * axes + (along < 0)
            code = (code[:, :, None] * 2 * size + own[:, None, :]).reshape(len(vectors), -1)
            loss = (loss[:, :, None] + (np.abs(along[:, :1]) - np.abs(along))[:, None, :]).reshape(len(vectors), -1)
        best = np.argsort(loss, axis=1, kind="stable")[:, :PROBES]
        codes.append(np.take_along_axis(code, best, axis=1) + table * (2 * size) ** HASHES)
    return np.concatenate(codes, axis=1)


def _first_shared(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The smallest bucket that both of each pair of code rows hold."""
    least = np.full(len(one), np.iinfo(np.int64).max)
    for t in range(0, one.shape[1], PROBES):
        for a in range(t, t + PROBES):
            for b in range(t, t + PROBES):
                least = np.where(one[:, a] == other[:, b], np.minimum(least, one[:, a]), least)
    return least


def _compare(rows: pa.Table, cosine: float) -> pa.Table:
    """Links within each cell of ``rows``: how many each vector has, and its smallest id in the cell.

    A pair that shares several buckets counts in the first of them only.
    """
    rows = rows.sort_by([("bucket", "ascending"), ("low", "ascending"), ("high", "ascending")])
    bucket, low, high, own, ids = (rows[c].to_numpy() for c in ("bucket", "low", "high", "own", "id"))
    vectors, codes = unit(matrix(rows["vector"])), matrix(rows["codes"]).astype(np.int64)
    new = np.flatnonzero((np.diff(bucket) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
    out = []
    for a, b in zip([0, *new.tolist()], [*new.tolist(), len(ids)]):
        if b - a < 2:
            continue
        if low[a] == high[a]:
            i, j = np.nonzero(np.triu(vectors[a:b] @ vectors[a:b].T >= cosine, 1))
        else:
            left, right = (np.flatnonzero(own[a:b] == side[a]) for side in (low, high))
            i, j = np.nonzero(vectors[a + left] @ vectors[a + right].T >= cosine)
            i, j = left[i], right[j]
        if not len(i):
            continue
        first = _first_shared(codes[a + i], codes[a + j]) == bucket[a]
        links = np.bincount(i[first], minlength=b - a) + np.bincount(j[first], minlength=b - a)
        label, before = ids[a:b].copy(), None
        while before is None or (label != before).any():
            before = label.copy()
            np.minimum.at(label, i, before[j])
            np.minimum.at(label, j, before[i])
        linked = np.unique(np.concatenate([i, j]))
        out.append((ids[a:b][linked], links[linked], label[linked]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("id", "links", "least"), columns)))


def near_vectors(rows: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(id, n_links, component_id, kept)`` per row: the vectors within ``cosine`` of it.

    Vectors that share a bucket are compared in double precision; pairs below
    ``cosine`` are never linked. ``component_id`` is the smallest id reachable
    over links and ``kept`` marks the rows that have it. Buckets of any size are
    compared whole, block by block, and only counts leave a task, never pairs.

    Vectors that are null, zero or not finite, and null ids, link with nothing.
    All other vectors must be equally long. Ids must be unique for
    ``n_links`` to count rows. An empty table gives an empty result.
    """
    bounded_batches(rows.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = bucket_codes(unit(matrix(batch.column(1))))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists(codes)], names=["id", "vector", "codes"])

    coded = kept(sound(rows, id_col, vector).mapInArrow(hashed, "id bigint, vector array<double>, codes array<bigint>"))
    sizes = coded.select(F.explode("codes").alias("bucket")).groupBy("bucket").count().where("count > 1")
    full = beside(sizes.where(F.col("count") > BLOCK).select("bucket", F.ceil(F.col("count") / F.lit(BLOCK)).alias("blocks")))
    entries = coded.select("id", F.col("vector").cast("array<float>").alias("vector") if _single(rows, vector) else "vector",
                           "codes", F.explode("codes").alias("bucket"))
    blocks = F.coalesce("blocks", F.lit(1))
    entries = (entries.join(full, "bucket", "left")
               .withColumn("own", F.pmod(F.xxhash64("id"), blocks))
               .withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
               .select("id", "vector", "codes", "bucket", "own", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high")))
    groups = max(1, coded.count() * TABLES * PROBES // GROUP_ROWS)
    group = F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(groups))
    found = kept(entries.withColumn("group", group).groupBy("group").applyInArrow(
        lambda table: _compare(table, cosine), "id bigint, links bigint, least bigint"))
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    joined = links.join(components(found.select(F.col("id").alias("a"), F.col("least").alias("b"))), "id")
    key = F.col(id_col).cast("long")
    return (rows.select(F.col(id_col), key.alias("id")).join(joined, "id", "left")
            .select(id_col, F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def _single(rows: DataFrame, vector: str) -> bool:
    """Whether the components are single precision, which halves what is shuffled at no loss."""
    return rows.schema[vector].dataType.elementType.simpleString() == "float"


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, whatever their labels."""
    return near_vectors(read_table(spark, folder, "embeddings"))
