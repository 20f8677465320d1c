"""Words, shingles and their 64-bit hashes, computed over whole Arrow batches with NumPy.

A word is a maximal run of characters other than space and the control characters tab to
carriage return. A to Z are lower-cased; other letters stay as they are. Texts are cut into
slices of about ``SLICE_BYTES`` so that the working arrays stay small; a longer text is one slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base modulo 2**64, and of its inverse."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    up, down = np.full(size, BASE), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of many spans of one array; equal spans get equal hashes wherever they stand."""
    up, down = _powers(1 << max(18, int(len(symbols)).bit_length()))
    total = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * up[: len(symbols)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of consecutive texts (null: empty) and where each text starts and ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
        yield data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def word_spans(data: np.ndarray, offsets: np.ndarray, letters: bool = False) -> tuple[np.ndarray, ...]:
    """Of a slice of texts: the lower-cased bytes, where words start and end in them, and each text's first word.

    With ``letters`` set, every ASCII character other than a letter parts words as well.
    """
    data = data + ((data - np.uint8(65) < 26).astype(np.uint8) << np.uint8(5))
    space = (data < 128) & (data - np.uint8(97) >= 26) if letters else (data == 32) | (data - np.uint8(9) < 5)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    starts = np.flatnonzero(~space & before)
    return data.astype(np.uint64), starts, np.flatnonzero(~space & after) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice of texts, and each text's first word."""
    symbols, starts, ends, bounds = word_spans(data, offsets)
    return span_hashes(symbols, starts, ends), bounds


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words; a text of fewer words has its whole sequence as one."""
    at = np.arange(len(words))
    end = np.repeat(offsets[1:], np.diff(offsets))
    first = np.repeat(offsets[:-1], np.diff(offsets))
    out = words.copy()
    for k in range(1, size):
        there = at + k < end
        out[there] = mix(out[there]) * BASE + words[at[there] + k]
    kept = (at + size <= end) | (at == first)
    return mix(out[kept]), np.concatenate([[0], np.cumsum(kept)])[offsets]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for data, offsets in text_slices(texts):
        values, bounds = shingle_hashes(*word_hashes(data, offsets), size)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(values[a:b])
