"""Pack tokenized documents into sequences of one length with little padding."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refmark.llm.pieces import PieceEncoder, read_definition
from refmark.llm.staging import block_of, bounded_batches, kept, read_table, totals_before, with_position

# Lengths are rounded up to a multiple of this for the linear program; the
# rounding costs less than this many tokens of padding per piece.
GRAIN = 4
# The linear program ends once it is this close to a lower bound, or has not
# come closer for so many steps.
GAP = 0.002
PATIENCE = 250

_encoders: dict[int, PieceEncoder] = {}


def cut_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize whole texts and cut them into pieces of ``capacity`` ids; the last may be shorter.

    One row per piece: the id column, ``start`` (ids before it), ``length``,
    ``ids_crc32`` of its little-endian 32-bit ids, ``doc_tokens``. ``end_id``
    closes every document, so a null or empty text has one id.
    """
    spark = bounded_batches(docs.sparkSession)
    shared = spark.sparkContext.broadcast(read_definition(tokenizer_file))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _encoders:
            _encoders[key] = PieceEncoder(shared.value)
        for batch in batches:
            ids, offsets = _encoders[key].encode(batch.column(1))
            totals = np.diff(offsets) + 1
            pieces = -(-totals // capacity)
            rows = np.repeat(np.arange(len(totals)), pieces)
            starts = (np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            lengths = np.minimum(totals[rows] - starts, capacity)
            stream = np.insert(ids, offsets[1:], end_id).astype("<u4")
            begins = (offsets[:-1] + np.arange(len(totals)))[rows] + starts
            sums = [zlib.crc32(stream[a:a + n]) for a, n in zip(begins.tolist(), lengths.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(starts), pa.array(lengths),
                 pa.array(sums, pa.int64()), pa.array(totals[rows])],
                names=[id_col, "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def _best_pattern(sizes: np.ndarray, worth: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of ``sizes`` that fits ``room``: an unbounded knapsack."""
    best, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        fits = np.searchsorted(sizes, space, side="right")
        best[space] = best[space - 1]
        if fits:
            values = best[space - sizes[:fits]] + worth[:fits]
            i = int(values.argmax())
            if values[i] > best[space]:
                best[space], choice[space] = values[i], i
    pattern, space = np.zeros(len(sizes)), room
    while space > 0:
        if choice[space] < 0:
            space -= 1
        else:
            pattern[choice[space]] += 1
            space -= sizes[choice[space]]
    return float(best[room]), pattern


def _first_basis(sizes: np.ndarray, demand: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """One pattern per size, filled largest first, and how much of each meets ``demand``.

    Each pattern is used until a size runs out and holds no size that ran out
    before, so the patterns are independent.
    """
    basis, amount, left = np.diag(room // sizes).astype(float), np.zeros(len(sizes)), demand.astype(float)
    while left.any():
        pattern, space = np.zeros(len(sizes)), room
        for i in np.flatnonzero(left)[::-1]:
            pattern[i], space = divmod(space, sizes[i])
        times = np.divide(left, pattern, out=np.full(len(sizes), np.inf), where=pattern > 0)
        out = int(times.argmin())
        basis[:, out], amount[out] = pattern, times[out]
        left = np.where(pattern > 0, left - pattern * times[out], left)
        left[(left < 1e-6) | (np.arange(len(sizes)) == out)] = 0
    return basis, amount


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Patterns of ``sizes`` (ascending, at most ``room``) and how often to use each.

    Together they supply at least ``demand``. The linear program over patterns
    starts from patterns filled largest first and takes in the pattern a knapsack finds
    most valuable at the current prices until it is within ``GAP`` of a lower
    bound on the number of sequences. Its solution is rounded down; what is left is filled largest first.
    """
    m = len(sizes)
    if not m:
        return []
    basis, amount = _first_basis(sizes, demand, room)
    inverse = np.linalg.inv(basis)
    bound, least, idle, step = demand @ sizes / room, np.inf, 0, 0
    while idle < PATIENCE:
        value, pattern = _best_pattern(sizes, np.maximum(inverse.sum(axis=0), 0), room)
        bound = max(bound, amount.sum() / value)
        if value <= 1 + 1e-7 or amount.sum() <= bound * (1 + GAP):
            break
        change = inverse @ pattern
        ratios = np.full(m, np.inf)
        ratios[change > 1e-9] = amount[change > 1e-9] / change[change > 1e-9]
        out = int(ratios.argmin())
        amount = np.maximum(amount - change * ratios[out], 0)
        amount[out] = ratios[out]
        basis[:, out] = pattern
        inverse[out] /= change[out]
        rest = np.arange(m) != out
        inverse[rest] -= np.outer(change[rest], inverse[out])
        idle = 0 if amount.sum() < least * (1 - 1e-4) else idle + 1
        least, step = min(least, amount.sum()), step + 1
        if step % 200 == 0:
            inverse = np.linalg.inv(basis)
            amount = np.maximum(inverse @ demand, 0)
    patterns, left = [], demand.astype(np.int64).copy()
    for column, times in zip(basis.T.astype(np.int64), np.floor(amount + 1e-6).astype(np.int64)):
        used = column > 0
        times = min(int(times), int((left[used] // column[used]).min())) if used.any() else 0
        if times > 0:
            patterns.append((column, times))
            left -= column * times
    while left.any():
        column, space = np.zeros(m, np.int64), room
        for i in range(m - 1, -1, -1):
            column[i] = min(left[i], space // sizes[i])
            space -= column[i] * sizes[i]
        used = column > 0
        times = int((left[used] // column[used]).min())
        patterns.append((column, times))
        left -= column * times
    return patterns


def pack(pieces: DataFrame, capacity: int, id_col: str = "doc_id") -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in that sequence.

    ``pieces`` has the id column, ``start``, ``length`` (1 to ``capacity``) and
    any others; no sequence exceeds ``capacity`` and offsets have no gaps. Only
    the histogram of lengths reaches the driver, whose cutting patterns then
    say which ranks of each length go to which sequence. Pieces are ranked
    within their length block by block, so a length that very many pieces
    share is no burden to one task. An empty table gives an empty result.
    """
    if capacity % GRAIN:
        raise ValueError(f"capacity must be a multiple of {GRAIN}, not {capacity}")
    spark = pieces.sparkSession
    sized = with_position(kept(pieces)).withColumn("_size", F.ceil(F.col("length") / F.lit(GRAIN)).cast("long"))
    histogram = sorted((r["_size"], r["count"]) for r in sized.groupBy("_size").count().collect())
    sizes, demand = (np.array([h[i] for h in histogram], np.int64) for i in (0, 1))
    supply, taken, sequence = [], np.zeros(len(sizes), np.int64), 0
    for column, times in cutting_patterns(sizes, demand, capacity // GRAIN):
        for i in np.flatnonzero(column):
            upto = taken[i] + column[i] * times
            supply.append((int(sizes[i]), int(taken[i]), int(upto), int(column[i]), sequence))
            taken[i] = upto
        sequence += times
    ranges = spark.createDataFrame(supply, "_size long, _from long, _upto long, _each long, _first long")
    ranked = totals_before(sized, {"_rank": F.lit(1)}, "_position", block_of(), ("_size",))
    placed = ranked.join(F.broadcast(ranges), "_size").where("_rank >= _from and _rank < _upto")
    placed = placed.withColumn("sequence_id", F.expr("_first + (_rank - _from) div _each"))
    before = Window.partitionBy("sequence_id").orderBy("_position").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop(
        "_size", "_position", "_rank", "_from", "_upto", "_each", "_first")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens, each document closed by id 0."""
    return pack_documents(read_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame, capacity: int = 1024) -> DataFrame:
    """``docs`` tokenized whole, cut at ``capacity`` and packed; one row per piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(cut_documents(docs, tokenizer, capacity, end_id=0), capacity)
