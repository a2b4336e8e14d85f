"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A worker sees an Arrow column of texts as one run of UTF-8 bytes. Word limits
and hashes come from a few array operations over that run, never from a loop
over words. A word is a run of ASCII letters and digits and of all characters
outside ASCII; letters A to Z count as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _tables() -> tuple[np.ndarray, np.ndarray]:
    code = np.arange(256)
    digit = (code >= 0x30) & (code <= 0x39)
    upper = (code >= 0x41) & (code <= 0x5A)
    lower = (code >= 0x61) & (code <= 0x7A)
    return digit | upper | lower | (code >= 0x80), np.where(upper, code + 32, code).astype(np.uint8)


IN_WORD, LOWER = _tables()
NOT_BLANK = np.arange(256) > 0x20


class TextBlock(NamedTuple):
    """Rows ``first`` to ``last`` of a batch; row i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a block in order; row i has those from ``rows[i]`` to ``rows[i + 1]``."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a column of texts into blocks of whole texts. NULL reads as an empty text.

    A block holds about ``block_bytes`` bytes, or one text that is longer.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextBlock(first, last, data[offsets[first]: offsets[last]],
                        offsets[first: last + 1] - offsets[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can serve as a hash."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_powers: dict[int, np.ndarray] = {}


def _power(base: int, count: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, BLOCK_BYTES * 2), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if count <= BLOCK_BYTES * 2:
            _powers[base] = known
    return known[:count]


def hashed_words(block: TextBlock, in_word: np.ndarray = IN_WORD) -> Words:
    """Find and hash every word of a block."""
    data, offsets = block.data, block.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(offsets), np.int64), none, none)
    inside = in_word[data]
    edges = offsets[offsets < len(data)]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    edges = offsets[offsets > 0] - 1
    finishes[edges] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((LOWER[data] + np.uint64(1)) * _power(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(data))[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends)


def word_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words that start at each position, without regard to rows."""
    count = max(0, len(hashes) - length + 1)
    runs = np.full(count, length, np.uint64)
    for k in range(length):
        runs *= np.uint64(0xD6E8FEB86659FD93)
        runs += hashes[k: k + count]
    return mix(runs)
