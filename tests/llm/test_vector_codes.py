"""Vector codes against the same steps on one table in memory."""

from __future__ import annotations

import numpy as np
import pytest

from refmark.llm.vector_codes import embedding_codes, encode, learn_codebooks, whole_numbers


def plain(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    cut = np.floor(vectors * 256).astype(np.int64).reshape(len(vectors), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    near = lambda: ((cut[:, :, None] - books[None]) ** 2).sum(-1)
    for _ in range(rounds):
        chosen = near().argmin(-1)
        for p in range(parts):
            for e in range(entries):
                mine = cut[chosen[:, p] == e, p]
                if len(mine):
                    books[p, e] = mine.sum(0) // len(mine)
    return books, near().argmin(-1), near().min(-1).sum(-1)


@pytest.mark.parametrize("scale", [1, 1 << 16])  # the larger one needs whole-number arithmetic
def test_codes_equal_the_plain_steps(spark, monkeypatch, scale):
    monkeypatch.setattr("refmark.llm.vector_codes.MEMBERS", 100)
    vectors = np.random.default_rng(3).standard_normal((700, 12)) * scale
    vectors[200:450] = vectors[5]
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    rows += [(-1, None, "x", 1), (-2, [float("nan")] * 12, "x", 1), (-3, [None] * 12, "x", 1), (-4, [float("inf")] * 12, "x", 1), (-5, [], "x", 1)]
    table = whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>, entry string, position int").repartition(5))
    books, codes, errors = plain(vectors, 4, 8, 2)
    found = learn_codebooks(table, parts=4, entries=8)
    assert (found == books).all()
    assert {r.vec_id: (r.code, r.error) for r in encode(table, found).collect()} == {
        i: ("".join(f"{c:02x}" for c in codes[i]), errors[i]) for i in range(700)}
    with pytest.raises(ValueError, match="one length"):
        learn_codebooks(table, parts=5)
    none = table.where("vec_id > 1000")
    assert encode(none, learn_codebooks(none)).count() == 0


def test_registered_columns_and_totals(spark, odd):
    result = embedding_codes(spark, odd)
    assert result.dtypes == [("vec_id", "bigint"), ("code", "string"), ("error", "bigint"), ("label_error", "bigint"), ("codebooks_sha256", "string")]
    rows = result.collect()
    assert rows and {len(r.code) for r in rows} == {32}
    assert sum(r.error for r in rows) == sum({r.label_error for r in rows})
