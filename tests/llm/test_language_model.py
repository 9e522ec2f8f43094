"""The language model: exact counts, probabilities that sum to 1, better than unigrams."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from refmark.llm.language_model import END, Words, pair_chances, score, train
from refmark.llm.words import split_words


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_base_counts_and_held_out_perplexity(documents):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    learned = Counter(w for r in documents.where(~held_out).collect() for w in words(r.text))
    total = sum(learned.values())
    texts = {r.doc_id: r.text for r in documents.collect()}
    rows = score(documents, train(documents.where(~held_out))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = words(texts[r.doc_id])
        base = sum(math.log10((learned[w] + 0.1) / (total + 0.1 * (len(learned) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in learned for w in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
    out = {r.doc_id for r in documents.where(held_out).collect()}
    assert sum(r.score for r in rows if r.doc_id in out) > sum(r.base_score for r in rows if r.doc_id in out)


def test_probabilities_after_any_word_sum_to_one(spark):
    texts = ["a b a b c", "a b d", "b a c a b", None, "", "c", "d d d d a", "e"] * 3 + ["f a", "g b a", "h"]
    model = train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    known = Words(model.words, model.total)
    everything = np.concatenate([p[1] for p in known.parts])
    assert known.size == len(everything) == 9 and model.total == int(known.before[-1])
    for context in split_words(pa.array(["a", "b", "h", "never"])).hashes.tolist() + [int(END)]:
        chances = [pair_chances(model, np.array([context, w, END], np.uint64))[0][1] for w in [*everything.tolist(), 12345]]
        assert sum(chances) == pytest.approx(1)


def test_odd_and_empty_tables(odd_docs, no_docs):
    rows = score(odd_docs, train(odd_docs)).collect()
    assert len(rows) == odd_docs.count() and all(math.isfinite(r.score) and r.score < 0 and r.n_known == r.n_tokens for r in rows)
    assert train(no_docs) is None and score(no_docs, None).count() == 0
