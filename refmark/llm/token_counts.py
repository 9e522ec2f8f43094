"""Count the tokens of whole texts without encoding every word again."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refmark.llm.pieces import PieceTable, distinct, load_tokenizer, read_definition
from refmark.llm.staging import bounded_batches, read_table
from refmark.llm.words import split_words, text_bytes

# The table of frequent pieces is built from this many texts of at most so many
# bytes, and holds at most this many pieces (12 bytes each). It only saves work;
# counts don't depend on it.
SAMPLE_TEXTS, SAMPLE_BYTES = 1000, 1 << 15
TABLE_SIZE = 1 << 16
# Pieces a worker remembers before it starts anew.
CACHE_SIZE = 1 << 23

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_workers: dict[int, tuple] = {}


def piece_lengths(tokenizer, pieces: list[str]) -> np.ndarray:
    encoded = tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
    return np.fromiter((len(e) for e in encoded), np.uint32, len(pieces))


def frequent_lengths(docs: DataFrame, text: str, definition: str) -> PieceTable:
    """Token counts of the pieces most frequent in a bounded sample of ``docs``."""
    seen = Counter()
    for row in docs.select(text).where(F.octet_length(text) <= SAMPLE_BYTES).take(SAMPLE_TEXTS):
        seen.update(_WORD.findall(row[0]))
    pieces = [piece for piece, _ in seen.most_common(TABLE_SIZE)]
    hashes, places, _ = distinct(split_words(pa.array(pieces, pa.string()), lower=False).hashes)
    return PieceTable(hashes, piece_lengths(load_tokenizer(definition), [pieces[i] for i in places]))


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens)`` per row: the tokens of its whole text.

    Counts equal the tokenizer's own on the whole text, without begin or end
    tokens; strings of special tokens inside a text count as the tokenizer
    reads them. Lengths of frequent words come from a small broadcast table,
    those of the others from each worker's memory, which encodes a word when it
    first meets it. No word is ever shuffled.

    Null and empty texts have 0 bytes and 0 tokens. Null ids, repeated rows and
    other columns don't matter; only the id column is carried along.
    """
    spark = bounded_batches(docs.sparkSession)
    definition = read_definition(tokenizer_file)
    shared = spark.sparkContext.broadcast((definition, frequent_lengths(docs, text_col, definition)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, frequent = shared.value
        key = hash(definition)
        if key not in _workers:
            _workers[key] = load_tokenizer(definition), PieceTable(np.zeros(0, np.uint64), np.zeros(0, np.uint32))
        tokenizer, rare = _workers[key]
        for batch in batches:
            texts = batch.column(1)
            data, offsets = text_bytes(texts)
            words = split_words(texts, lower=False)
            hashes, places, numbers = distinct(words.hashes)
            lengths = np.zeros(len(hashes), np.int64)
            rows, common = frequent.find(hashes)
            lengths[common] = frequent.columns[0][rows[common]]
            missed = np.flatnonzero(~common)
            if len(rare.keys) > CACHE_SIZE:
                rare.__init__(np.zeros(0, np.uint64), np.zeros(0, np.uint32))
            _, known = rare.find(hashes[missed])
            new = missed[~known]
            if len(new):
                at = places[new]
                pieces = [str(data[a:b], "utf-8") for a, b in zip(words.starts[at], words.ends[at])]
                rare.add(hashes[new], piece_lengths(tokenizer, pieces))
            if len(missed):
                rows, _ = rare.find(hashes[missed])
                lengths[missed] = rare.columns[0][rows]
            sums = np.concatenate([[0], np.cumsum(lengths[numbers])])[words.first]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets)), pa.array(np.diff(sums))], names=[id_col, "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(count, f"`{id_col}` {kind}, n_bytes bigint, n_tokens bigint")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, marking those that exceed a context of 2048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)
