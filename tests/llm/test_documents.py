"""Sharding, mixing, language identification and near-duplicates of documents."""

from __future__ import annotations

import base64
import random
import re
import string
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from refmark.llm.components import components
from refmark.llm.language_id import fit, identify
from refmark.llm.mixing import mix
from refmark.llm.near_duplicates import near_duplicates
from refmark.llm.sharding import shard_by_bytes


def test_shards_are_contiguous_and_balanced(documents, odd_docs, no_docs):
    for docs, shards in ((documents, 7), (odd_docs, 3)):
        rows = shard_by_bytes(docs, F.octet_length("text"), shards).collect()
        assert len(rows) == docs.count()
        sizes, slots = Counter(), defaultdict(list)
        for r in rows:
            sizes[r.shard] += len((r.text or "").encode())
            slots[r.shard].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        largest = max(len((r.text or "").encode()) for r in rows)
        assert all(abs(sizes[i] - sum(sizes.values()) / shards) <= largest for i in range(shards))
    assert shard_by_bytes(no_docs, F.octet_length("text"), 3).count() == 0


def test_mixing_fills_siblings_first_and_repeats_scarce_leaves(spark, no_docs):
    rows = [(i, "a", "x", 10) for i in range(300)] + [(1000 + i, "a", "y", 10) for i in range(20)] + [(2000 + i, "b", "z", 10) for i in range(680)]
    rows.append((3000, None, None, None))
    docs = spark.createDataFrame(rows, "doc_id long, top string, leaf string, n long")
    levels = {"top": F.col("top"), "leaf": F.col("leaf")}

    def tokens(share, epochs, seed=3):
        out = mix(docs, levels, {("a",): 3.0, ("b",): 1.0, ("",): 0.001}, F.col("n"), share, epochs, seed).collect()
        return Counter({k: sum(r.n or 0 for r in out if r.leaf == k) for k in "xyz"}), out

    # a is owed 3,000 of 4,000; y holds 200 an epoch, so x makes up the rest
    got, out = tokens(0.4, 2)
    assert got["y"] == 400 and abs(got["x"] - 2600) <= 20 and abs(got["z"] - 1000) <= 20
    assert max(Counter(r.doc_id for r in out if r.leaf == "y").values()) == 2
    # without repeats a runs dry at 3,200 of 6,000 and b gets what a lacks
    got, _ = tokens(0.8, 1)
    assert got["x"] == 3000 and got["y"] == 200 and abs(got["z"] - 4800) <= 20
    assert sorted(tokens(0.4, 2)[1]) == sorted(out) != sorted(tokens(0.4, 2, seed=4)[1])
    assert mix(no_docs, {"l": F.col("lang")}, {}, F.length("text"), 0.5, 1).count() == 0
    with pytest.raises(ValueError):
        mix(docs, levels, {("a",): 0.0}, F.col("n"), 0.5, 1)


def test_mixing_comes_as_near_to_a_budget_as_whole_rows_allow(spark):
    # in each leaf one long row holds two fifths of the tokens
    rows = [(leaf, i, 400 if i == 0 else 10) for leaf in range(40) for i in range(61)]
    docs = spark.createDataFrame(rows, "leaf long, i long, n long")
    out = mix(docs, {"leaf": F.col("leaf")}, {}, F.col("n"), 0.9, 1).groupBy("leaf").agg(F.sum("n").alias("n")).collect()
    assert len(out) == 40 and all(abs(r.n - 900) <= 200 for r in out)


def test_languages_of_held_out_documents(documents, odd_docs, no_docs):
    fold = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify(documents.where(fold), fit(documents.where(~fold))).collect()
    clear = [r for r in found if len(r.text) > 200]
    assert sum(r.lang == r.lang_pred for r in clear) >= 0.95 * len(clear)
    assert not any(r.rejected for r in clear)
    odd = {r.text: r for r in identify(odd_docs, fit(documents)).collect()}
    assert all(odd[t].lang_pred == "und" and odd[t].rejected for t in (None, "", " ", "\n\n  \t"))
    assert odd["one"].lang_pred != "und" and all(0 <= r.score <= 1 for r in odd.values())
    assert identify(no_docs, fit(no_docs)).count() == 0
    assert {r.lang_pred for r in identify(odd_docs, fit(no_docs)).collect()} == {"und"}


def test_long_texts_in_no_learned_language_are_rejected(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    short = spark.createDataFrame([(text, lang) for lang in ("en", "de", "fr", "es") for text in ("A", "A.", "Re.")], "text string, lang string")
    model = fit(documents.select("text", "lang").union(short))
    draw = random.Random(5)
    # made up for the test: a foreign language, encoded bytes and random letters
    finnish = (
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja "
        "omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä. ")
    foreign = [finnish * 3, finnish * 60, *[base64.b64encode(draw.randbytes(n)).decode() for n in (600, 3000, 30000)],
               *["".join(draw.choices(string.ascii_lowercase + "  ", k=n)) for n in (600, 3000, 30000)]]
    found = identify(spark.createDataFrame([(t,) for t in foreign], "text string"), model).collect()
    assert len(found) == len(foreign) and all(r.rejected for r in found)
    clean = identify(documents, model)
    assert clean.where("rejected and length(text) > 200").count() == 0
    assert clean.where("rejected").count() <= 0.002 * documents.count()


def test_copies_of_a_text_do_not_change_what_languages_are_fitted_on(documents):
    copies = documents.orderBy("doc_id").limit(1).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(3000)))).drop("copy")
    once, often = fit(documents), fit(documents.union(copies))
    assert once.languages == often.languages and (once.vectors == often.vectors).all() and (once.least == often.least).all()


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))}


def expected_groups(docs, width):
    sets = {i: shingles(t, width) for i, t in docs.items()}
    group = {i: i for i in docs}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(docs)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(spark, documents, odd_docs, width):
    draw = random.Random(width)
    base = [str(draw.randrange(10_000)) for _ in range(120)]
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    for i in range(120):  # copies with edits in growing numbers, so that some link only through others
        words = list(base)
        for _ in range(i % 12):
            words[draw.randrange(120)] = "new"
        rows.append((10_000 + i, " ".join(words)))
    rows += [(20_000 + i, t) for i, t in enumerate(r.text for r in odd_docs.collect())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, width).collect()}
    assert found == expected_groups(dict(rows), width)


def test_large_groups_that_link_only_in_chains_equal_brute_force(spark):
    draw = random.Random(4)
    base = [str(n) for n in range(100)]
    texts = [base[:n] for n in range(60, 101)]  # cut short, so that far ones link through those between
    for edits in range(4, 24):  # each with its own changes, or with some that others have too
        for _ in range(10):
            words = list(base[:draw.choice([100, 100, 97, 90])])
            for at in draw.sample(range(len(words)), edits):
                words[at] = draw.choice([f"own{draw.random()}", f"same{at}"])
            texts.append(words)
    rows = [(i, " ".join(words)) for i, words in enumerate(draw.sample(texts, len(texts)))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 1)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected_groups(dict(rows), 1)


def test_near_duplicates_of_odd_tables(odd_docs, no_docs):
    rows = near_duplicates(odd_docs, 2).collect()
    assert len(rows) == odd_docs.count() and [r.kept for r in rows if r.doc_id is None] == [True]
    assert near_duplicates(no_docs).count() == 0


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7), (200, 200), (None, 3)] + [(300, i) for i in range(301, 330)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | dict.fromkeys((90, 95, 100), 90) | dict.fromkeys(range(300, 330), 300)


def test_checksums_read_null_as_empty(spark, small):
    from refmark.llm.sharding import document_shards

    rows = {r.doc_id: r for r in document_shards(spark, small).collect()}
    text = spark.read.parquet(f"{small}/documents.parquet").where("doc_id = 3").first().text
    assert rows[3].text_crc32 == zlib.crc32(text.encode()) and rows[3].size == len(text.encode()) + 1
