"""Find documents that share most of their word shingles, with b-bit MinHash."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refmark.llm.components import components, join_least
from refmark.llm.staging import beside, bounded_batches, read_table, stored
from refmark.llm.words import mix, pair, split_words

# 192 minima in 32 bands of 6: two documents at similarity 0.8 share no band
# 6 times in 100,000.
MINIMA, BAND = 192, 6
# One bit is kept of each of the first 128 minima. A pair whose bits differ in more places than
# this is below similarity 0.5 as estimated, six deviations short of 0.8.
MOST_DIFFERENT = 32

_random = np.random.default_rng(20)
_FACTORS = (_random.integers(0, 1 << 32, (MINIMA, 1), dtype=np.uint32) | np.uint32(1))
_SHIFTS = _random.integers(0, 1 << 32, (MINIMA, 1), dtype=np.uint32)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` words as sorted hashes.

    A text with fewer words has one shingle of all of them; without words, none.
    """
    words = split_words(texts)
    grams = words.hashes
    for k in range(1, width):
        grams = pair(grams[:-1], words.hashes[k:]) if len(grams) else grams
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= width:
            own = np.sort(grams[a:b - width + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            own = words.hashes[a:min(a + 1, b)]
            for k in range(a + 1, b):
                own = pair(own, words.hashes[k:k + 1])
            sets.append(own)
    return sets


def _minima(grams: np.ndarray) -> np.ndarray:
    least = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    high = (grams >> np.uint64(32)).astype(np.uint32)
    for a in range(0, len(high), 512):
        least = np.minimum(least, (_FACTORS * high[a:a + 512] + _SHIFTS).min(axis=1))
    return least


SKETCH = "id bigint, n_shingles bigint, set_a bigint, set_b bigint, bits_a bigint, bits_b bigint, bands array<bigint>"


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """Per document its number of shingles, a 128-bit digest of the set, packed minima and band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(1), width)
            least = np.stack([_minima(s) for s in sets])
            bits = np.packbits((mix(least[:, :128].astype(np.uint64)) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
            keys = np.tile(np.arange(MINIMA // BAND, dtype=np.uint64), (len(sets), 1))
            for k in range(BAND):
                keys = pair(keys, least[:, k::BAND].astype(np.uint64))
            full = np.array([len(s) for s in sets], np.int64)
            digests = [pa.array(np.array([mix(s ^ salt).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64), mask=full == 0)
                       for salt in (np.uint64(1), np.uint64(2))]
            offsets = np.arange(len(sets) + 1, dtype=np.int32) * (MINIMA // BAND)
            bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(full), *digests, pa.array(bits[:, 0]), pa.array(bits[:, 1]), bands],
                names=["id", "n_shingles", "set_a", "set_b", "bits_a", "bits_b", "bands"])

    return docs.mapInArrow(run, SKETCH)


def word_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``(id, grams)``: the whole shingle set of each document named in ``ids``, as packed sorted hashes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [s.tobytes() for s in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.binary())], names=["id", "grams"])

    wanted = docs.join(beside(ids), "id", "left_semi")
    return stored(wanted.mapInArrow(sets, "id bigint, grams binary").dropDuplicates(["id"]))


def _with_sets(pairs: DataFrame, grams: DataFrame) -> DataFrame:
    return (pairs.join(grams.select(F.col("id").alias("a"), F.col("grams").alias("x")), "a")
            .join(grams.select(F.col("id").alias("b"), F.col("grams").alias("y")), "b"))


def _found(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which values of ``x`` are in ``y``, both sorted and not empty."""
    return y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x


def confirmed(pairs: DataFrame, grams: DataFrame, percent: int) -> DataFrame:
    """The ``(a, b)`` of ``pairs`` whose full shingle sets are at least ``percent`` % alike."""

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (one, other))
                x, y = (x, y) if len(x) <= len(y) else (y, x)
                common = int(_found(x, y).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return _with_sets(stored(pairs.select("a", "b").distinct()), grams).select("a", "b", "x", "y").mapInArrow(alike, "a bigint, b bigint")


def differences(members: DataFrame, grams: DataFrame, percent: int) -> DataFrame:
    """How each member ``a`` differs from its hub ``b``, as far as links between members need it.

    Take two members that are linked, the first of them not linked to the hub.
    If they share a shingle the hub lacks, the least such shingle is among the
    first few in both sets (``added``), as enough of what follows must agree.
    If they share none, all they share is the hub's. The second must then be
    smaller than the hub, and lack hardly anything that the first has: one of
    its first few missing shingles (``lacks``) is missing in the first as well
    (``missing``).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, added, missing, lacks = [], [], [], []
            for one, other in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (one, other))
                inside = _found(x, y)
                common = int(inside.sum())
                near = 100 * common >= percent * (len(x) + len(y) - common)
                absent = y[~_found(y, x)].view(np.int64)
                could = 100 * common >= percent * len(x)
                linked.append(near)
                added.append(x[~inside][:len(x) * (100 - percent) // 100 + 1].view(np.int64))
                missing.append(absent if could and not near else absent[:0])
                lacks.append(absent[:(len(y) - len(x)) * percent // (100 + percent) + 1] if could and len(x) < len(y) else absent[:0])
            lists = [pa.array(v, pa.list_(pa.int64())) for v in (added, missing, lacks)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked, pa.bool_()), *lists],
                                             names=["a", "b", "linked", "added", "missing", "lacks"])

    return _with_sets(members, grams).select("a", "b", "x", "y").mapInArrow(
        run, "a bigint, b bigint, linked boolean, added array<bigint>, missing array<bigint>, lacks array<bigint>")


def _likely(percent: int) -> Column:
    """Whether packed minima and set sizes allow the similarity asked for."""
    different = F.bit_count(F.col("bits_a").bitwiseXOR(F.col("other.bits_a"))) + F.bit_count(
        F.col("bits_b").bitwiseXOR(F.col("other.bits_b")))
    least, most = (f(F.col("n_shingles"), F.col("other.n_shingles")) for f in (F.least, F.greatest))
    return (different <= MOST_DIFFERENT) & (least * 100 >= most * percent)


def _apart(members: DataFrame, one: str, other: str, percent: int) -> DataFrame:
    """Likely pairs of different components that share a hub and a value of their lists ``one`` and ``other``."""
    own = ("id", "n_shingles", "bits_a", "bits_b", "component")

    def listed(name: str) -> DataFrame:
        return members.select(*own, "b", F.posexplode(name).alias("at", "gram")).select(*own, "at", F.xxhash64("b", "gram").alias("key"))

    left, right = listed(one), listed(other)
    both = left if one == other else left.union(right)
    keys = both.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    keys = stored(keys)
    left = stored(join_least(left, keys, "key"))
    right = left if one == other else stored(join_least(right, keys, "key"))
    pairs = (left.join(right.select("key", F.struct(*own, "at").alias("other")), "key")
             .where("component != other.component").where(_likely(percent)))
    if one == other:
        # The first shingle two sets share leaves enough behind it in both.
        shared = (F.col("n_shingles") + F.col("other.n_shingles")) * percent
        pairs = pairs.where("id < other.id").where(
            ((F.col("n_shingles") - F.col("at")) * (100 + percent) >= shared)
            & ((F.col("other.n_shingles") - F.col("other.at")) * (100 + percent) >= shared))
    return pairs.select(F.col("id").alias("a"), F.col("other.id").alias("b"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents are linked when the intersection of their shingle sets is at
    least ``percent`` % of the union; A-Z counts as a-z. ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the rows that have it.

    Documents with equal sets fall together first. The others meet in bands of
    their minima, among sets of similar size. There each is compared with one
    hub, the member that meets most others, which links most near copies of a
    text. Members that the hub leaves apart are compared where they differ from
    it in the same way (see ``differences``), so very many copies, each with its
    own changes, don't list their pairs. Each link is confirmed on full sets.

    Rows without words, null ids included, are linked with nothing and kept;
    repeated rows share their result. An empty table gives an empty result.
    """
    bounded_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(sketch(texts, width))
    own = ("id", "n_shingles", "bits_a", "bits_b")
    classes = stored(sketches.where("id is not null and n_shingles > 0").groupBy("set_a", "set_b")
                   .agg(F.min(F.struct(*own, "bands")).alias("first")))
    # Linked sets lie in the same or in neighbouring steps of size, so each set joins the band of its step and of the next.
    step = F.floor(F.log("first.n_shingles") / F.log(F.lit(100 / percent))).cast("long")
    entries = (classes.select("first.id", step.alias("step"), F.explode("first.bands").alias("band"))
               .select("id", F.explode(F.array(F.xxhash64("band", "step"), F.xxhash64("band", F.col("step") + 1))).alias("bucket")))
    sizes = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    crowded = stored(join_least(entries, sizes, "bucket"))
    met = crowded.groupBy("id").agg(F.sum("n").alias("met"))
    hubs = crowded.join(met, "id").groupBy("bucket").agg(F.max(F.struct("met", F.bitwise_not("id").alias("least"))).alias("hub"))
    members = stored(join_least(crowded, hubs.select("bucket", F.bitwise_not("hub.least").alias("b")), "bucket")
                     .where("id != b").select(F.col("id").alias("a"), "b").distinct())

    grams = word_sets(texts, met.select("id"), width)
    compared = stored(differences(members, grams, percent))
    links = compared.where("linked").select("a", "b")
    groups = components(links)
    tagged = (compared.withColumnRenamed("a", "id").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")))
    split = tagged.groupBy("b").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("b")
    rest = stored(join_least(tagged, split, "b").join(classes.select(*[f"first.{c}" for c in own]), "id"))
    apart = _apart(rest, "added", "added", percent).union(_apart(rest, "missing", "lacks", percent))
    links = stored(links.union(confirmed(apart, grams, percent)))
    groups = components(links)

    found = classes.select("set_a", "set_b", F.col("first.id").alias("id")).join(groups, "id", "left")
    found = found.select(F.bitwise_not("set_a").alias("_a"), F.bitwise_not("set_b").alias("_b"), F.coalesce("component", "id").alias("component"))
    return (
        sketches.select("id", "n_shingles", F.bitwise_not("set_a").alias("_a"), F.bitwise_not("set_b").alias("_b")).join(found, ["_a", "_b"], "left")
        .select(F.col("id").alias(id_col), "n_shingles",
                F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by their shingles of two words."""
    return near_duplicates(read_table(spark, folder, "documents"), width=2)
