"""A bigram language model with interpolated modified Kneser-Ney smoothing.

The model is counted in Spark and stored as sorted arrays that workers map into
memory. It is held in slices, so no task and no worker ever loads it whole:

- words: ascending word hashes with the number of tokens before each word, so
  that a word's place is its number and a difference is its count;
- smoothing: per word its weight as a context for unseen successors, and its
  probability as a novel successor;
- pairs: ascending ``(word number, next word number)`` with their counts.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refmark.llm.blobs import blob_files, map_blob, squeeze, unsqueeze, write_blobs
from refmark.llm.pieces import distinct
from refmark.llm.staging import bounded_batches, kept, read_table
from refmark.llm.words import split_words
from refmark.session import shared_dir

# The end of a text is a token of its own; it is also what the first word follows.
END = np.uint64(0x5BD1E995A3C59AC3)
# Distinct counts a task gathers before it passes them on.
FLUSH = 1 << 21
# Added to each count of the unigram base line.
BASE_EXTRA = 0.1

PARTS = "slice int, kind int, keys binary, counts binary"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's words with ``END`` after each text, and the offsets between texts."""
    words = split_words(texts)
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[new], np.add.reduceat(counts, new) if len(new) else counts


def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[new], np.diff(new, append=len(keys))


def _parts(kind: int, slices: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Ascending keys cut where their slice changes, one row per slice."""
    cuts = np.flatnonzero(np.diff(slices)) + 1
    bounds = list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)])) if len(keys) else []
    return pa.RecordBatch.from_pydict({
        "slice": pa.array([int(slices[a]) for a, _ in bounds], pa.int32()), "kind": pa.array([kind] * len(bounds), pa.int32()),
        "keys": pa.array([squeeze(keys[a:b]) for a, b in bounds], pa.binary()),
        "counts": pa.array([squeeze(counts[a:b]) for a, b in bounds], pa.binary())})


def _merged(table: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    own = table.filter(pa.array(table["kind"].to_numpy() == kind))
    if not len(own):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys, counts = ([unsqueeze(v) for v in own[c].to_pylist()] for c in ("keys", "counts"))
    return add_up(np.concatenate(keys), np.concatenate(counts).astype(np.int64))


def _gather(batches: Iterator[np.ndarray], kind: int, slice_of) -> Iterator[pa.RecordBatch]:
    """Count a stream of keys, passing on the counts whenever many have gathered."""
    waiting, size = [], 0
    for keys in batches:
        waiting.append(counted(keys))
        size += len(waiting[-1][0])
        if size > FLUSH:
            keys, counts = add_up(*(np.concatenate(c) for c in zip(*waiting)))
            yield _parts(kind, slice_of(keys), keys, counts)
            waiting, size = [], 0
    if size:
        keys, counts = add_up(*(np.concatenate(c) for c in zip(*waiting)))
        yield _parts(kind, slice_of(keys), keys, counts)


class Words:
    """The word slices, mapped: numbers and counts by hash."""

    def __init__(self, files: list[str], total: int):
        parts = []
        for name in files:
            blob = map_blob(name)
            number, size = struct.unpack("<qq", blob[:16].tobytes())
            arrays = blob[16:16 + 16 * size + 8]
            parts.append((number, arrays[:8 * size].view(np.uint64), arrays[8 * size:].view(np.int64)))
        self.parts = sorted(parts, key=lambda p: p[0])
        self.firsts = np.array([p[1][0] for p in self.parts], np.uint64)
        self.starts = np.cumsum([0, *[len(p[1]) for p in self.parts]])
        self.before = np.cumsum([0, *[int(p[2][-1]) for p in self.parts]])
        self.total, self.size = total, int(self.starts[-1])

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of ascending hashes: the word's number (-1: unknown), its count, and the tokens before it."""
        number, count, before = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        edges = np.append(np.searchsorted(hashes, self.firsts), len(hashes))
        for (_, keys, sums), a, b, start, base in zip(self.parts, edges[:-1], edges[1:], self.starts, self.before):
            at = np.minimum(np.searchsorted(keys, hashes[a:b]), len(keys) - 1)
            known = keys[at] == hashes[a:b]
            number[a:b][known] = (start + at)[known]
            count[a:b][known] = (sums[at + 1] - sums[at])[known]
            before[a:b][known] = (base + sums[at])[known]
        return number, count, before


class Model(NamedTuple):
    """Where the model's slices lie, and its few numbers."""

    words: list[str]
    pairs: list[str]
    smoothing: list[str]
    total: int
    discounts: tuple[float, float, float]
    unseen: float  # a word's share when it is unknown


def discounts(n: np.ndarray) -> tuple[float, float, float]:
    """What to take off counts of 1, 2 and 3 or more, given how many n-grams occur 1 to 4 times."""
    n1, n2, n3, n4 = (float(x) for x in n)
    if min(n1, n2, n3) == 0:
        return 0.5, 0.75, 0.9
    y = n1 / (n1 + 2 * n2)
    found = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return tuple(min(max(d, 0.05), i + 0.95) for i, d in enumerate(found))


def _taken(counts: np.ndarray, off: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *off])[np.minimum(counts, 3)]


_open: dict[str, object] = {}


def _opened(kind, files: list[str], *more):
    """One mapping per worker and set of files."""
    key = kind.__name__ + "".join(files[:1])
    if key not in _open:
        _open[key] = kind(files, *more)
    return _open[key]


def train(docs: DataFrame, text_col: str = "text") -> Model | None:
    """Count a model over whole texts; null texts count as empty. None if there are no rows.

    Every token and every pair of neighbours is counted, a text's first word as
    following an end. The counts are merged per task, then in slices of equal
    numbers of tokens; a word that very many pairs begin with spreads over several.
    """
    spark = bounded_batches(docs.sparkSession)
    folder, texts = shared_dir(spark, "language-model"), docs.select(text_col)
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = np.uint64((1 << 64) // slices + 1)
        yield from _gather((tokens(b.column(0))[0] for b in batches), 0, lambda keys: (keys // width).astype(np.int32))

    def word_slice(table: pa.Table) -> pa.Table:
        keys, counts = _merged(table, 0)
        sums = np.concatenate([[0], np.cumsum(counts)])
        head = struct.pack("<qq", table["slice"][0].as_py(), len(keys))
        return pa.table({"content": pa.array([head + keys.tobytes() + sums.astype(np.int64).tobytes()], pa.binary())})

    write_blobs(texts.mapInArrow(word_counts, PARTS).groupBy("slice").applyInArrow(word_slice, "content binary"), "content", f"{folder}/words")
    word_files = blob_files(spark, f"{folder}/words")
    if not word_files:
        return None
    known = Words(word_files, 0)
    total, size, starts = int(known.before[-1]), known.size, known.starts

    def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _opened(Words, word_files, total)

        def pairs(batch: pa.RecordBatch) -> np.ndarray:
            hashes, _ = tokens(batch.column(0))
            keys, _, numbers = distinct(hashes)
            second = words.look_up(keys)[0].astype(np.uint64)[numbers]
            first = np.roll(second, 1)  # the last token of a batch is an end, and so is what its first word follows
            return (first << np.uint64(32)) | second

        def slice_of(keys: np.ndarray) -> np.ndarray:
            """Slices in key order, each with an equal share of all tokens."""
            first, second = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.float64)
            own, place = np.unique(first, return_inverse=True)
            part = np.searchsorted(words.starts, own, side="right") - 1
            sums = [(words.before[p] + words.parts[p][2][i], words.parts[p][2][i + 1] - words.parts[p][2][i])
                    for p, i in zip(part.tolist(), (own - words.starts[part]).tolist())]
            before, count = np.array(sums, np.float64).reshape(-1, 2).T
            return np.minimum((before[place] + count[place] * second / size) * slices / total, slices - 1).astype(np.int32)

        yield from _gather(map(pairs, batches), 0, slice_of)

    def pair_slice(table: pa.Table) -> pa.Table:
        """The slice's pairs as a file, and what they say of each word as context and as successor."""
        keys, counts = _merged(table, 0)
        head = struct.pack("<qq", table["slice"][0].as_py(), len(keys))
        times = [int((counts == i).sum()) for i in range(1, 5)]
        out = {"content": [head + keys.tobytes() + counts.astype(np.uint32).tobytes()], "times": [times],
               "slice": [None], "kind": [None], "keys": [None], "counts": [None]}
        context = keys >> np.uint64(32)
        for kind, words in enumerate((context[counts == 1], context[counts == 2], context[counts >= 3], keys & np.uint64(0xFFFFFFFF))):
            words, found = counted(words)
            part = _parts(kind, np.searchsorted(starts, words.astype(np.int64), side="right") - 1, words, found).to_pydict()
            for name in ("slice", "kind", "keys", "counts"):
                out[name] += part[name]
        more = len(out["slice"]) - 1
        out["content"] += [None] * more
        out["times"] += [None] * more
        return pa.table(out, schema=pa.schema([
            ("content", pa.binary()), ("times", pa.list_(pa.int64())), ("slice", pa.int32()), ("kind", pa.int32()),
            ("keys", pa.binary()), ("counts", pa.binary())]))

    merged = kept(texts.mapInArrow(pair_counts, PARTS).groupBy("slice").applyInArrow(pair_slice, "content binary, times array<bigint>, " + PARTS))
    write_blobs(merged.where("content is not null"), "content", f"{folder}/pairs")
    times = merged.where("times is not null").select(*[F.sum(F.col("times")[i]) for i in range(4)]).first()
    off = discounts(np.array(times))

    def novel(table: pa.Table) -> tuple[np.ndarray, ...]:
        """Per word of a slice: successors seen once, twice and more often, and distinct contexts."""
        part = table["slice"][0].as_py()
        dense = np.zeros((4, int(starts[part + 1] - starts[part])), np.int64)
        for kind in range(4):
            keys, counts = _merged(table, kind)
            dense[kind, keys.astype(np.int64) - int(starts[part])] = counts
        return part, dense

    def context_times(table: pa.Table) -> pa.Table:
        dense = novel(table)[1][3]
        return pa.table({"n": pa.array([[int((dense == i).sum()) for i in range(1, 5)] + [int((dense > 2).sum()), int(dense.sum())]])})

    stats = merged.where("slice is not null").select("slice", "kind", "keys", "counts")
    sums = stats.where("kind = 3").groupBy("slice").applyInArrow(context_times, "n array<bigint>")
    n1, n2, n3, n4, many, pairs = sums.select(*[F.sum(F.col("n")[i]) for i in range(6)]).first()
    low = discounts(np.array([n1, n2, n3, n4]))
    # what the discounts take off is shared by all words and one unknown word
    unseen = (low[0] * n1 + low[1] * n2 + low[2] * many) / pairs / (size + 1)

    def smoothing_slice(table: pa.Table) -> pa.Table:
        part, (once, twice, more, contexts) = novel(table)
        words = _opened(Words, word_files, total)
        weight = (off[0] * once + off[1] * twice + off[2] * more) / np.diff(words.parts[part][2])
        chance = np.maximum(contexts - _taken(contexts, low), 0) / pairs + unseen
        head = struct.pack("<qq", part, len(contexts))
        return pa.table({"content": pa.array([head + weight.tobytes() + chance.tobytes()], pa.binary())})

    write_blobs(stats.groupBy("slice").applyInArrow(smoothing_slice, "content binary"), "content", f"{folder}/smoothing")
    return Model(word_files, blob_files(spark, f"{folder}/pairs"), blob_files(spark, f"{folder}/smoothing"), total, off, unseen)


class Pairs:
    """The pair slices, mapped: counts by key."""

    def __init__(self, files: list[str]):
        parts = []
        for name in files:
            blob = map_blob(name)
            number, size = struct.unpack("<qq", blob[:16].tobytes())
            parts.append((number, blob[16:16 + 8 * size].view(np.uint64), blob[16 + 8 * size:16 + 12 * size].view(np.uint32)))
        self.parts = sorted(parts, key=lambda p: p[0])
        self.firsts = np.array([p[1][0] for p in self.parts], np.uint64)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The counts of ascending keys."""
        count, edges = np.zeros(len(keys), np.int64), np.append(np.searchsorted(keys, self.firsts), len(keys))
        for (_, own, counts), a, b in zip(self.parts, edges[:-1], edges[1:]):
            at = np.minimum(np.searchsorted(own, keys[a:b]), len(own) - 1)
            count[a:b] = np.where(own[at] == keys[a:b], counts[at], 0)
        return count


class Smoothing:
    """The smoothing slices, mapped: context weight and novel probability by word number."""

    def __init__(self, files: list[str], starts: np.ndarray):
        self.parts, self.starts = {}, starts
        for name in files:
            blob = map_blob(name)
            number, size = struct.unpack("<qq", blob[:16].tobytes())
            self.parts[number] = blob[16:16 + 16 * size].view(np.float64).reshape(2, size)

    def look_up(self, numbers: np.ndarray) -> np.ndarray:
        """Two rows, weight and probability, for ascending word numbers."""
        out, edges = np.zeros((2, len(numbers))), np.searchsorted(numbers, self.starts)
        for part, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            if b > a:
                out[:, a:b] = self.parts[part][:, numbers[a:b] - int(self.starts[part])]
        return out


def pair_chances(model: Model, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token: its probability after the one before it, its own count, and whether it is known.

    ``hashes`` are whole texts, each closed by ``END``.
    """
    words = _opened(Words, model.words, model.total)
    keys, _, numbers = distinct(hashes)
    number, count, _ = words.look_up(keys)
    known = number >= 0
    weight, chance = np.ones(len(keys)), np.full(len(keys), model.unseen)
    weight[known], chance[known] = _opened(Smoothing, model.smoothing, words.starts).look_up(number[known])
    first, second = np.roll(numbers, 1), numbers
    both = np.flatnonzero(known[first] & known[second])
    pair = (number[first[both]].astype(np.uint64) << np.uint64(32)) | number[second[both]].astype(np.uint64)
    ordered = np.argsort(pair)
    seen = np.zeros(len(hashes), np.int64)
    seen[both[ordered]] = _opened(Pairs, model.pairs).look_up(pair[ordered])
    direct = np.maximum(seen - _taken(seen, model.discounts), 0) / np.maximum(count[first], 1)
    return direct + weight[first] * chance[second], count[numbers], known[numbers]


def score(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` for every row's whole text.

    ``score`` is the log10 probability of the text's tokens, its end included;
    10 to the power ``-score / n_tokens`` is the perplexity. ``base_score`` is
    that of a unigram model with 0.1 added to each count, one unknown word
    included. A null text counts as empty. Without a model the table must be empty too,
    or every token is unknown and scores 0.
    """
    spark = bounded_batches(docs.sparkSession)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            hashes, offsets = tokens(batch.column(1))
            if model is None:
                chance, count, known, total = np.ones(len(hashes)), np.zeros(len(hashes)), np.zeros(len(hashes), bool), 0
                base = np.zeros(len(hashes))
            else:
                chance, count, known = pair_chances(model, hashes)
                total, size = model.total, _opened(Words, model.words, model.total).size
                base = np.log10((count + BASE_EXTRA) / (total + BASE_EXTRA * (size + 1)))
            sums = [np.add.reduceat(v, offsets[:-1]) for v in (known.astype(np.int64), base, np.log10(chance))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets)), pa.array(sums[0]), pa.array(np.full(batch.num_rows, total, np.int64)),
                 pa.array(sums[1]), pa.array(sums[2])],
                names=[id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a model of nine tenths of them; the rest are held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = score(docs, train(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
