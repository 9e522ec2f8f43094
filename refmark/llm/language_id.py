"""Tell the language of texts by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refmark.llm.staging import bounded_batches, read_table
from refmark.llm.words import text_bytes

# Byte n-grams of these lengths are hashed to this many features.
GRAMS = (2, 3)
FEATURES = 1 << 11
# The classifier is fitted on about this many different labelled texts per language.
FIT_ROWS = 600
CENTROIDS = 4
# A text is rejected when its cosine to the nearest centroid is below this part
# of what all but the LOWEST share reach among the SIMILAR texts of that language
# whose numbers of different n-grams are nearest to its own. Short and repetitive
# texts have few of them and lie far out, so they are only judged by their like.
REACH = 0.5
LOWEST = 0.05
SIMILAR = 50
UNKNOWN = "und"

# Letters as they are (A-Z as a-z, bytes outside ASCII unchanged), all else a space.
_SIGNS = np.full(256, 0x20, dtype=np.uint8)
_SIGNS[0x80:] = np.arange(0x80, 0x100)
for _case in (0x41, 0x61):
    _SIGNS[_case:_case + 26] = np.arange(0x61, 0x61 + 26)

_GROUP, _SEGMENT = 256, 1 << 20


def gram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each text has each hashed n-gram, a row per text."""
    rows = len(offsets) - 1
    counts = np.zeros(rows * FEATURES, np.float64)
    signs = _SIGNS[data].astype(np.uint32)
    for low in range(0, len(signs), _SEGMENT):
        part = signs[low:low + _SEGMENT + max(GRAMS) - 1]
        for n in GRAMS:
            size = min(len(part) - n + 1, _SEGMENT)
            if size <= 0:
                continue
            code = np.zeros(size, np.uint32)
            for i in range(n):
                code = code * np.uint32(257) + part[i:i + size]
            code = (code * np.uint32(2654435761)) >> np.uint32(32 - 11)
            at = np.arange(low, low + size)
            row = np.searchsorted(offsets, at, side="right") - 1
            inside = at + n <= offsets[row + 1]
            first, last = int(row[0]), int(row[-1]) + 1
            flat = (row[inside] - first) * FEATURES + code[inside]
            counts[first * FEATURES:last * FEATURES] += np.bincount(flat, minlength=(last - first) * FEATURES)
    return counts.reshape(rows, FEATURES)


class Centroids(NamedTuple):
    """Unit centroids with their languages and the least cosines they accept.

    ``least`` has a row per centroid and a column per ``variety`` of a text.
    """

    languages: list[str]
    vectors: np.ndarray
    least: np.ndarray
    idf: np.ndarray


def unit(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)


def variety(counts: np.ndarray) -> np.ndarray:
    """The binary logarithm of how many different n-grams each text has; 0 for none."""
    return np.log2(np.maximum((counts > 0).sum(axis=1), 1))


VARIETIES = FEATURES.bit_length()


def held_out_cosines(own: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Each text's cosine to the nearest centroid, its own centroid taken without it."""
    near = own @ centre.T
    nearest, rows = near.argmax(axis=1), np.arange(len(own))
    sums = np.stack([own[nearest == i].sum(axis=0) for i in range(len(centre))])
    near[rows, nearest] = (own * unit(np.round(sums[nearest] - own, 12))).sum(axis=1)
    return near.max(axis=1)


def least_cosines(cosines: np.ndarray, varieties: np.ndarray) -> np.ndarray:
    """The least cosine to accept for each whole variety, from a language's own texts.

    Where only texts of more variety are known, their cosines are lowered by the
    root of the ratio, the most that a text loses with its n-grams.
    """
    least = np.zeros(VARIETIES)
    for v in range(VARIETIES):
        similar = np.argsort(np.abs(varieties - v), kind="stable")[:SIMILAR]
        least[v] = REACH * np.quantile(cosines[similar] * np.minimum(1, 2 ** ((v - varieties[similar]) / 2)), LOWEST)
    return least


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for a in range(0, batch.num_rows, _GROUP):
            part = offsets[a:a + _GROUP + 1]
            counts = gram_counts(data[part[0]:part[-1]], part - part[0]).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, _GROUP), pa.array([row.tobytes() for row in counts], pa.binary())], names=["lang", "grams"])


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", seed: int = 0) -> Centroids:
    """Centroids of the languages of ``labelled``, from a bounded sample of each.

    Rows without a label or a letter don't count, and copies of a text count
    once. The sample's n-gram counts (8 KB a text) are clustered per language by
    cosine.
    """
    spark = bounded_batches(labelled.sparkSession)
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where(r"lang is not null and text is not null")
    # within 2 %, which a sample of about so many texts can bear
    sizes = {r["lang"]: r["texts"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("text", 0.02).alias("texts")).collect()}
    empty = Centroids([], np.zeros((0, FEATURES)), np.zeros((0, VARIETIES)), np.zeros(FEATURES))
    if not sizes:
        return empty
    odds = spark.createDataFrame([(k, FIT_ROWS / n) for k, n in sizes.items()], "lang string, odds double")
    draw = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 30)) / F.lit(1 << 30)
    chosen = rows.join(F.broadcast(odds), "lang").where(draw < F.col("odds")).where(r"text rlike '\\p{L}'").select("lang", "text").distinct()
    sample = sorted((r["lang"], bytes(r["grams"])) for r in chosen.mapInArrow(_grams, "lang string, grams binary").collect())
    if not sample:
        return empty
    labels = np.array([s[0] for s in sample], dtype=object)
    counts = np.stack([np.frombuffer(s[1], np.float32) for s in sample]).astype(np.float64)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.1
    vectors, varieties = unit(np.log1p(counts) * idf), variety(counts)
    random = np.random.default_rng(seed)
    languages, centres, least = [], [], []
    for language in sorted(set(labels)):
        own = vectors[labels == language]
        centre = own[random.choice(len(own), min(CENTROIDS, len(own)), replace=False)]
        for _ in range(12):
            nearest = (own @ centre.T).argmax(axis=1)
            centre = unit(np.stack([own[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centre)]))
        languages += [language] * len(centre)
        centres += list(centre)
        # a single text doesn't tell how far others of its language lie
        known = least_cosines(held_out_cosines(own, centre), varieties[labels == language]) if len(own) > 1 else np.full(VARIETIES, np.inf)
        least += [known] * len(centre)
    limits = np.stack(least)
    loosest = limits.min(axis=0)
    limits = np.where(np.isinf(limits), np.where(np.isinf(loosest), 0, loosest), limits)
    return Centroids(languages, np.stack(centres), limits, idf)


def identify(docs: DataFrame, model: Centroids, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine to the nearest centroid) and ``rejected``.

    Whole texts are read. A null text or one without a letter gets ``und``,
    score 0, and is rejected; so is every text if the model knows no language.
    Others get the nearest language even when they are too far from it to be
    accepted. Other columns stay; those with the result's names are replaced.
    """
    spark = bounded_batches(docs.sparkSession)
    shared = spark.sparkContext.broadcast(model)
    carried = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score", "rejected", "_letters")]
    schema = type(docs.schema)([*carried]).add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    place = [f.name for f in carried].index(text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            data, offsets = text_bytes(batch.column(place))
            nearest, score = np.full(batch.num_rows, -1), np.zeros(batch.num_rows)
            varieties = np.zeros(batch.num_rows, np.int64)
            letters = batch.column(len(carried)).to_numpy(zero_copy_only=False).astype(bool)
            for a in range(0, batch.num_rows if model.languages else 0, _GROUP):
                part = offsets[a:a + _GROUP + 1]
                counts = gram_counts(data[part[0]:part[-1]], part - part[0])
                near = unit(np.log1p(counts) * model.idf) @ model.vectors.T
                nearest[a:a + _GROUP], score[a:a + _GROUP] = near.argmax(axis=1), near.max(axis=1)
                varieties[a:a + _GROUP] = variety(counts)
            nearest[~letters], score[~letters] = -1, 0
            limits = np.vstack([model.least, np.full(VARIETIES, np.inf)])[nearest, varieties]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(carried)], pa.array(names[nearest], pa.string()),
                 pa.array(np.clip(score, 0, 1)), pa.array(score < limits)],
                names=schema.names)

    columns = [F.col(f"`{f.name}`") for f in carried]
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("_letters")
    return docs.select(*columns, letters).mapInArrow(predict, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is held out of the fitting."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", (fold == 2).alias("held_out"))
    found = identify(docs.select("doc_id", "held_out", "text"), fit(docs.where("not held_out")))
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")
