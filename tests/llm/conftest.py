"""Fixtures of the language-model data tests."""

from __future__ import annotations

import os

import pytest

ODD_TEXTS = [
    None, "", " ", "\n\n  \t", "one", "Two words", "two  words ", "  lead and trail\n", "Élan vital, naïve café.",
    "a b  c　 d", "tabs\tand\r\nlines\x0b\x0c", "don't we'll I'M", "x<|endoftext|>y  <|endoftext|> z",
    "١٢٣ 12345 6", "emoji 👩‍👩‍👧 and café", "word " * 3000, "z" * 5000, "end  ", "Two words", "\x00\x1c\x1f odd",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with null and repeated ids, and columns whose names operators also use."""
    rows = [(i, text, "en", None, i) for i, text in enumerate(ODD_TEXTS)]
    rows += [(None, "null id", None, "s", 1), (4, "one", "en", "s", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, length long").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id > 1000000")


@pytest.fixture(scope="session")
def documents(spark, small):
    return spark.read.parquet(f"{small}/documents.parquet")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
