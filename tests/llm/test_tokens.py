"""Token counts and packed sequences against the tokenizer run on whole texts."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from refmark.llm.packing import cut_documents, cutting_patterns, pack, pack_documents
from refmark.llm.token_counts import count_tokens


@pytest.mark.parametrize("table", ["odd_docs", "documents", "no_docs"])
def test_counts_equal_the_tokenizer(request, tokenizer_dir, table):
    docs = request.getfixturevalue(table)
    file = f"{tokenizer_dir}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(file)
    expected = sorted(
        (str(r.doc_id), len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids))
        for r in docs.collect())
    assert sorted((str(r[0]), r[1], r[2]) for r in count_tokens(docs, file).collect()) == expected


@pytest.mark.parametrize("table", ["odd_docs", "documents"])
def test_pieces_hold_each_id_once_and_fill_sequences(request, tokenizer_dir, table):
    docs = request.getfixturevalue(table).where("doc_id is not null").dropDuplicates(["doc_id"])
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    ids = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    sequences, starts = defaultdict(list), defaultdict(list)
    for p in pack_documents(docs).collect():
        own = np.array(ids[p.doc_id][p.start:p.start + p.length], "<u4")
        assert len(own) == p.length and zlib.crc32(own.tobytes()) == p.ids_crc32 and p.doc_tokens == len(ids[p.doc_id])
        sequences[p.sequence_id].append((p.offset, p.length))
        starts[p.doc_id].append((p.start, p.length))
    for spans in [*sequences.values(), *starts.values()]:
        end = 0
        for at, length in sorted(spans):
            assert at == end
            end += length
    assert all(sum(n for _, n in s) <= 1024 for s in sequences.values())
    assert {k: sum(n for _, n in v) for k, v in starts.items()} == {k: len(v) for k, v in ids.items()}
    assert sorted(sequences) == list(range(len(sequences)))
    if table == "documents":
        least = -(-sum(map(len, ids.values())) // 1024)
        assert len(sequences) <= 1.03 * least + 1


def test_packing_nothing(no_docs, tokenizer_dir):
    assert pack_documents(no_docs).count() == 0


def test_a_length_held_by_most_pieces(spark):
    pieces = spark.range(3000).selectExpr("id doc_id", "0L start", "if(id % 3 = 0, 400L, 10L) length")
    rows = pack(pieces, 1024).groupBy("sequence_id").sum("length").collect()
    assert sum(r[1] for r in rows) == 1000 * 400 + 2000 * 10 and max(r[1] for r in rows) <= 1024 and len(rows) <= 505
    with pytest.raises(ValueError):
        pack(pieces, 1023)


def test_patterns_meet_demand_near_the_bound():
    random = np.random.default_rng(5)
    sizes, demand = np.arange(1, 257), random.integers(0, 5000, 256)
    patterns = cutting_patterns(sizes, demand, 256)
    assert all(p @ sizes <= 256 for p, _ in patterns)
    assert (sum(p * n for p, n in patterns) == demand).all()
    big = sizes > 128
    least = max(demand @ sizes / 256, demand[big].sum())
    assert sum(n for _, n in patterns) <= 1.03 * least + 5
    assert cutting_patterns(np.zeros(0, np.int64), np.zeros(0, np.int64), 256) == []
