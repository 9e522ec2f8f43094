"""Compress vectors to short codes: one codebook entry for each part of a vector."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from refmark.llm.staging import beside, bounded_batches, read_table, stored

PARTS, ENTRIES, ROUNDS = 16, 64, 2
# Components become whole numbers of this many steps a unit, so sums don't depend on their order.
STEPS = 256
# Vectors whose parts share one salt: no owner of an entry holds more members than that.
MEMBERS = 4096
# Below this, squared distances are exact in double precision, which is several times faster.
EXACT = 1 << 22


def whole_numbers(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector has only finite components, with ``vector`` in whole numbers of steps."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.where(F.coalesce(finite & (F.size(vector) > 0), F.lit(False)))
            .withColumn(vector, F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS))))


def _whole(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def closest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's closest entry, the first of equally close ones, and its squared distance."""
    if max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)) < EXACT:
        parts, entries = parts.astype(np.float64), entries.astype(np.float64)
    found, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    squares = (entries * entries).sum(axis=1)
    for low in range(0, len(parts), 4096):
        some = parts[low:low + 4096]
        apart = squares - 2 * some @ entries.T
        best = apart.argmin(axis=1)
        found[low:low + 4096] = best
        distance[low:low + 4096] = apart[np.arange(len(some)), best] + (some * some).sum(axis=1)
    return found, distance


def _members(rows: DataFrame, vector: str, salts: int, parts: int) -> DataFrame:
    """One row for each part of each vector, without an entry yet."""
    width = F.floor(F.size("_vector") / parts).cast("int")
    return (rows.select(F.col(vector).alias("_vector"), F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(salts)).cast("int").alias("salt"))
            .select("salt", F.posexplode(F.transform(
                F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.slice("_vector", i * width + 1, width))).alias("position", "part"))
            .select("position", F.lit(-1).alias("entry"), "salt", "part"))


def _reassigned(members: DataFrame, books: np.ndarray) -> DataFrame:
    """The members with their closest entry, and in ``was`` the one they had."""
    schema = "position int, entry int, was int, salt int, part array<bigint>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, was, salt, part = batch.columns
            places, parts = position.to_numpy(), _whole(part)
            entry = np.zeros(len(places), np.int32)
            for place in np.unique(places):
                rows = places == place
                entry[rows] = closest(parts[rows], books[place])[0]
            yield pa.RecordBatch.from_arrays([position, pa.array(entry), was, salt, part], ["position", "entry", "was", "salt", "part"])

    return members.select("position", "entry", "salt", "part").mapInArrow(run, schema)


def learn_codebooks(rows: DataFrame, id_col: str = "vec_id", vector: str = "embedding",
                    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for ``rows`` as ``whole_numbers`` returns them: ``(parts, entries, width)`` whole numbers.

    Every codebook starts with the parts of the vectors with the smallest ids,
    of fewer entries if there are fewer vectors. In each round every part finds
    its closest entry, and every entry becomes the rounded-down mean of its
    members; entries without members stay.

    Parts live with the owner of their entry, dealt by position, entry and a
    salt that splits the members of a popular one. An owner finds its members'
    new entries and adds up those that stay where they lie; only parts whose
    entry changed move to another owner. The driver sees one sum for each entry.

    All vectors must have the same length, a multiple of ``parts``; else a ValueError tells so.
    """
    first = rows.select(id_col, vector).orderBy(F.asc_nulls_last(id_col), vector).limit(entries).collect()
    total, short, long = rows.agg(F.count(F.lit(1)), F.min(F.size(vector)), F.max(F.size(vector))).first()
    if not total:
        return np.zeros((parts, 0, 0), np.int64)
    if short != long or long % parts:
        raise ValueError(f"vectors must have one length, a multiple of {parts}; found lengths from {short} to {long}")
    width = long // parts
    books = np.array([r[1] for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2).copy()
    members = _members(rows, vector, -(-total // MEMBERS), parts)
    for _ in range(rounds):
        found = stored(_reassigned(members, books))
        moved = found.where("entry != was").repartition("position", "entry", "salt")
        members = found.where("entry = was").union(moved)
        sums = members.groupBy("position", "entry").agg(
            F.count(F.lit(1)), *[F.sum(F.get("part", F.lit(i))) for i in range(width)])
        for position, entry, count, *total_parts in sums.collect():
            books[position, entry] = [value // count for value in total_parts]
    return books


def encode(rows: DataFrame, books: np.ndarray, vector: str = "embedding") -> DataFrame:
    """``rows`` with ``code`` and ``error`` in place of the vector.

    ``code`` has two hex digits (more beyond 256 entries) for each part's closest
    entry; ``error`` is the squared distance between the vector and its entries.
    """
    digits = max(2, len(f"{max(books.shape[1] - 1, 0):x}"))
    others = [c for c in rows.columns if c != vector]
    schema = rows.select(*others).withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}).schema
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([f"{i:0{digits}x}" for i in range(books.shape[1])], object)
        for batch in batches:
            vectors, code, error = _whole(batch.column(len(others))), np.full(len(batch), "", object), np.zeros(len(batch), np.int64)
            for part, book in zip(np.split(vectors, len(books), axis=1), books):
                found, distance = closest(part, book)
                code, error = code + names[found], error + distance
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(code, pa.string()), pa.array(error)], schema=arrow)

    return rows.select(*others, vector).mapInArrow(run, schema)


def fingerprint(books: np.ndarray) -> str:
    """SHA-256 over all entries' components in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding's code and error, with the error summed over its label."""
    rows = whole_numbers(read_table(bounded_batches(spark), folder, "embeddings").select("vec_id", "label", "embedding"))
    books = learn_codebooks(rows)
    codes = stored(encode(rows, books))
    labels = beside(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    return codes.join(labels, codes["label"].eqNullSafe(labels["_label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(fingerprint(books)).alias("codebooks_sha256"))
