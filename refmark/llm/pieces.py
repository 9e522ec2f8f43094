"""Tokenize each distinct piece of text once, and look the rest up by hash.

A piece is a white-space separated word. Tokenizers never merge across white
space, so a text's tokens are those of its pieces in order; the exceptions are
named where they are handled.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa

from refmark.llm.words import split_words, text_bytes


class PieceTable:
    """Sorted 64-bit piece hashes with columns of what is known of each piece."""

    def __init__(self, keys: np.ndarray, *columns: np.ndarray):
        self.keys = keys
        self.columns = columns

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's row, and whether the table has it."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        rows = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return rows, self.keys[rows] == keys

    def add(self, keys: np.ndarray, *columns: np.ndarray) -> None:
        """Insert new ``keys``, given in order."""
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.columns = tuple(np.insert(old, at, new) for old, new in zip(self.columns, columns))


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in order, one place of each, and each input's distinct number."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    numbers = np.empty(len(hashes), np.int64)
    numbers[order] = np.cumsum(new) - 1
    return ordered[new], order[new], numbers


def load_tokenizer(definition: str):
    """A tokenizer from its JSON text, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_definition(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()


# White space outside ASCII: U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000 in UTF-8.
WIDE_SPACE = rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
WIDE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)

# The split rule of byte-level tokenizers: contractions, then letters, digits
# or other signs with the space before them, then white space.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _ranked(definition: str):
    """The same encoding from merge ranks, several times faster; None if the ids aren't ranks.

    That holds for a plain byte-level vocabulary whose ids follow its merges.
    """
    import tiktoken

    spec = json.loads(definition)
    model, splitter = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (
        model["type"] == "BPE" and spec.get("normalizer") is None and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
        and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    )
    vocabulary = model["vocab"]
    merged = [vocabulary.get("".join(m if isinstance(m, list) else m.split(" "))) for m in model["merges"]]
    if not plain or merged != list(range(256, 256 + len(merged))):
        return None
    alphabet, special = _byte_alphabet(), {t["content"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(alphabet[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("ranked", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})


class PieceEncoder:
    """Token ids of whole texts under a byte-level tokenizer.

    Each distinct piece (a word with the white-space character before it) is
    encoded once per worker; texts are put together from those ids. Texts with
    white space outside ASCII or with a special token's string are encoded
    whole, since their pieces would not split as the text does. When the
    memory of pieces is full it starts anew.
    """

    def __init__(self, definition: str, room: int = 1 << 25):
        self.tokenizer = load_tokenizer(definition)
        self.ranked = _ranked(definition)
        special = [re.escape(t["content"].encode()) for t in json.loads(definition).get("added_tokens", [])]
        self.special = re.compile(b"|".join(special)) if special else None
        self.whole = re.compile(b"|".join([WIDE_SPACE, *special]))
        self.room = room
        self._forget()

    def _forget(self) -> None:
        self.table = PieceTable(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        self.pool = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def _ids(self, texts: list[str]) -> list[list[int]]:
        if self.ranked is not None:
            return [self.ranked.encode_ordinary(t) for t in texts]
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        ids = self._ids(texts)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for x in ids for i in x), np.uint32, int(lengths.sum()))
        while self.used + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used:self.used + len(flat)] = flat
        self.table.add(keys, self.used + np.cumsum(lengths) - lengths, lengths)
        self.used += len(flat)

    def _whole_texts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Numbers of the texts that must be encoded whole."""
        suspects = np.flatnonzero(np.isin(data, WIDE_LEADS))
        rows = set(np.unique(np.searchsorted(offsets, suspects, side="right") - 1).tolist())
        if self.special is not None:
            rows |= {int(np.searchsorted(offsets, m.start(), side="right") - 1) for m in self.special.finditer(data)}
        return np.array(sorted(i for i in rows if self.whole.search(data[offsets[i]:offsets[i + 1]])), np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the ``n + 1`` offsets between texts."""
        data, offsets = text_bytes(texts)
        words = split_words(texts, lower=False, lead=True)
        if self.used > self.room:
            self._forget()
        keys, places, numbers = distinct(words.hashes)
        _, known = self.table.find(keys)
        if not known.all():
            new = places[~known]
            self._learn(keys[~known], [str(data[a:b], "utf-8") for a, b in zip(words.starts[new], words.ends[new])])
        rows, _ = self.table.find(keys)
        begins, lengths = (column[rows][numbers] for column in self.table.columns)
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.pool[np.repeat(begins - ends + lengths, lengths) + np.arange(total)]
        at = np.concatenate([[0], ends])[words.first]
        whole = self._whole_texts(data, offsets)
        if not len(whole):
            return ids, at
        parts = [ids[a:b] for a, b in zip(at[:-1], at[1:])]
        encoded = self.tokenizer.encode_batch_fast(
            [str(data[offsets[i]:offsets[i + 1]], "utf-8") for i in whole], add_special_tokens=False)
        for i, e in zip(whole, encoded):
            parts[i] = np.array(e.ids, np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
