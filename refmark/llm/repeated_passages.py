"""Find passages that documents repeat from others, and cut them out.

Documents are parsed relative to reference blocks, as in relative Lempel-Ziv
compression: a factor is the longest run of text that a block shows to have
begun in an earlier document. Blocks are cut where the text says so, at the same
words in every copy of a passage, so equal text lies in equal blocks and each
block is indexed once, however many documents hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refmark.llm.components import join_least
from refmark.llm.staging import beside, bounded_batches, read_table, stored
from refmark.llm.words import pair, split_words, text_bytes

# Words that must repeat in a row before any of them counts as copied.
WINDOW = 50
# Words of the mark by which copies find each other; each window holds WINDOW - MARK + 1 marks and goes by the least.
MARK = 25


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words."""
    made, length, doubled, width = None, 0, words, 1
    while True:
        if size & width:
            if made is None:
                made = doubled
            else:
                count = max(len(words) - length - width + 1, 0)
                made = pair(made[:count], doubled[length:length + count])
            length += width
        if length == size:
            return made
        doubled = pair(doubled[:-width], doubled[width:]) if len(doubled) > width else doubled[:0]
        width *= 2


def least_of(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        width += step
    return values


def _blocks(docs: DataFrame, id_col: str, text: str, windows: bool) -> DataFrame:
    """Each document's blocks: consecutive windows that go by the same mark.

    ``start`` is the number of a block's first word in its document, ``block``
    names its whole content, and ``windows`` (if asked for) has the hash of each window.
    """
    schema = "doc_id bigint, version bigint, start bigint, mark bigint, block bigint" + ", windows array<bigint>" * windows
    names = ["doc_id", "version", "start", "mark", "block", "windows"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column(2), lower=False)
            whole = grams(words.hashes, WINDOW)
            mark = least_of(grams(words.hashes, MARK), WINDOW - MARK + 1)
            counts = np.diff(words.first)
            row = np.repeat(np.arange(len(counts)), counts)[:len(whole)]
            at = np.flatnonzero(np.arange(len(whole)) + WINDOW <= words.first[1:][row])
            if not len(at):
                continue
            whole, mark, row = whole[at], mark[at], row[at]
            new = np.ones(len(at), bool)
            new[1:] = (mark[1:] != mark[:-1]) | (row[1:] != row[:-1])
            # A mark that repeats on and on is cut too: the first and last window then cover all words between.
            begin = np.flatnonzero(new)
            new[(np.arange(len(at)) - np.repeat(begin, np.diff(np.append(begin, len(at))))) % WINDOW == 0] = True
            begin = np.flatnonzero(new)
            end = np.append(begin[1:], len(at))
            block = pair(pair(whole[begin], whole[end - 1]), (end - begin).astype(np.uint64))
            rows = pa.array(row[begin])
            columns = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(at[begin] - words.first[row[begin]]),
                       pa.array(mark[begin].view(np.int64)), pa.array(block.view(np.int64))]
            if windows:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(begin, len(at)).astype(np.int32)), pa.array(whole.view(np.int64))))
            yield pa.RecordBatch.from_arrays(columns, names[:len(columns)])

    ids = docs.where(F.col(id_col).isNotNull() & F.col(text).isNotNull())
    return ids.select(F.col(id_col).cast("long"), F.xxhash64(text), text).mapInArrow(run, schema)


def _factors(indexed: DataFrame) -> DataFrame:
    """The greedy parse of each block: how far the text goes on as in the document it was first seen in."""
    schema = "doc_id bigint, version bigint, start bigint, words bigint, source bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, version, start, seen in zip(*(c.to_pylist() for c in batch.columns)):
                begin = last = source = None
                for at, first in sorted((s["at"], s["source"]) for s in seen if s["source"] < doc):
                    # At a factor's end the next window is looked up anew, so copies across the boundary are found.
                    if source != first or at != last + 1:
                        if source is not None:
                            found.append((doc, version, start + begin, last - begin + WINDOW, source))
                        begin, source = at, first
                    last = at
                if source is not None:
                    found.append((doc, version, start + begin, last - begin + WINDOW, source))
            columns = list(zip(*found)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "version", "start", "words", "source"])

    return indexed.select("doc_id", "version", "start", "seen").mapInArrow(run, schema)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Every passage of at least 50 words that also stands in a document with a smaller id.

    A row is one factor: ``doc_id``; ``version``, a hash of the text, which tells
    rows with the same id apart; ``start``, its first word's number; its length in
    ``words``; and ``source``, the smallest id of a document that holds each of its
    windows of 50 words. Factors may overlap. Words are separated by ASCII white
    space and compared exactly. Rows without an id or text neither have passages
    nor lend them. Passages repeated within one document only don't count.

    Only marks (about one for every 13 words) are compared between all documents.
    Windows are looked up where documents share a mark, once for each different
    block, so a passage with very many copies costs one row a copy and no pairs.
    """
    marks = _blocks(docs, id_col, text, windows=False).groupBy("mark").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    marks = beside(marks.where("low < high").select("mark"))
    shared = stored(join_least(_blocks(docs, id_col, text, windows=True), marks, "mark"))
    blocks = stored(shared.groupBy("block").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.first("windows").alias("windows"))
        .select("block", "low", "high", F.posexplode("windows").alias("at", "window")))
    sources = blocks.groupBy("window").agg(F.min("low").alias("source"), F.max("high").alias("last")).where("source < last").drop("last")
    seen = (join_least(blocks, sources, "window").where("source < high")
            .groupBy("block").agg(F.collect_list(F.struct("at", "source")).alias("seen")))
    return _factors(join_least(shared.drop("windows"), seen, "block"))


def without_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words outside ``passages`` joined by one space.

    One row for each row of ``docs``; a null text has no words.
    """
    spans = (passages.groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"))
             .agg(F.collect_list(F.struct("start", "words")).alias("_spans")))
    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, _ = text_bytes(batch.column(1))
            words = split_words(batch.column(1), lower=False)
            totals, removed, kept = np.diff(words.first), [], []
            for row, (count, first) in enumerate(zip(totals.tolist(), words.first.tolist())):
                edges = np.zeros(count + 1, np.int64)
                for span in batch.column(2)[row].as_py() or ():
                    edges[span["start"]] += 1
                    edges[span["start"] + span["words"]] -= 1
                stays = np.flatnonzero(np.cumsum(edges[:count]) == 0) + first
                removed.append(count - len(stays))
                kept.append(b" ".join(data[a:b].tobytes() for a, b in zip(words.starts[stays].tolist(), words.ends[stays].tolist())).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text).alias("_text"))
    found = texts.join(spans, (texts["_id"] == spans["_doc"]) & (F.xxhash64("_text") == spans["_version"]), "left")
    return found.select("_id", "_text", "_spans").mapInArrow(run, schema)


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, how many of them repeat earlier documents, and a hash of the rest."""
    docs = read_table(bounded_batches(spark), folder, "documents").select("doc_id", "text")
    return without_passages(docs, repeated_passages(docs)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
