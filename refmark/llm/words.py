"""Words of whole texts as 64-bit hashes, computed over Arrow batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. The functions work on the UTF-8 buffer of a whole
column at once, so no Python object is made per word and memory stays bounded
by the batch, however long a single text or a single word is.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Bytes hashed at a time; temporary arrays hold a few words per byte.
SEGMENT = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWER = _powers(_BASE, SEGMENT + 1)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), SEGMENT + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for two in order."""
    return mix(left * np.uint64(0xC2B2AE3D27D4EB4F) + right)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the ``n + 1`` offsets of its texts; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    """The words of a column of texts, text after text."""

    hashes: np.ndarray  # uint64
    starts: np.ndarray  # byte offsets into the column's bytes
    ends: np.ndarray
    first: np.ndarray  # n + 1 positions: words first[i]:first[i + 1] belong to text i


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``data[start:end]`` for spans in order that do not overlap."""
    at_start = np.empty(len(starts), np.uint64)
    at_end = np.empty(len(ends), np.uint64)
    inverse = np.empty(len(starts), np.uint64)
    total, scale, unscale = 0, 1, 1
    for low in range(0, max(len(data), 1), SEGMENT):
        part = data[low:low + SEGMENT]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _POWER[:len(part)], out=sums[1:])
        high = low + len(part)
        last = high == len(data)
        for places, out in ((starts, at_start), (ends, at_end)):
            a, b = np.searchsorted(places, (low, high))
            b = len(places) if last else b
            local = places[a:b] - low
            out[a:b] = sums[local] * np.uint64(scale) + np.uint64(total)
            if out is at_start:
                inverse[a:b] = _INVERSE[local] * np.uint64(unscale)
        total = (total + int(sums[-1]) * scale) & _MASK
        scale = scale * int(_POWER[len(part)]) & _MASK
        unscale = unscale * int(_INVERSE[len(part)]) & _MASK
    return mix((at_end - at_start) * inverse)


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = True, lead: bool = False) -> Words:
    """All words of ``texts``; ``lower`` reads A-Z as a-z.

    With ``lead`` the pieces cover every byte: a word takes the one white-space
    byte before it, and what is left of a white-space run is a piece of its own.
    """
    data, offsets = text_bytes(texts)
    space = SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    if not lead:
        before = np.ones(len(data) + 1, dtype=bool)
        before[1:] = space
        after = np.append(space, True)
        starts = np.flatnonzero(~after & (before | edge))
        ends = np.flatnonzero(~before & (after | edge))
    else:
        cut = edge
        if len(data) > 1:
            # before the last white-space byte of a run that a word follows, and before a run
            next_word = np.zeros(len(data), dtype=bool)
            next_word[:-1] = ~space[1:] & ~edge[1:-1]
            run_start = np.zeros(len(data), dtype=bool)
            run_start[1:] = space[1:] & ~space[:-1]
            cut[:-1] |= (space & next_word) | run_start
        places = np.flatnonzero(cut)
        starts, ends = places[:-1], places[1:]
        keep = ends > starts
        starts, ends = starts[keep], ends[keep]
    hashes = hash_spans(LOWER[data] if lower else data, starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))
