"""Hashes of words and windows over whole Arrow batches, without a Python step per word.

A window's hash is a polynomial in its symbols modulo 2**64, read off from running
sums, so any window of any length costs the same few operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
"""Texts are processed in runs of about this size, which keeps the arrays in the processor's cache."""

BASE = 0x9E3779B97F4A7C15
SYMBOLS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype="u8") | np.uint64(1)
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], "u1")

_powers = np.ones(1, "u8")
_inverse = np.ones(1, "u8")


def _grow(n: int) -> None:
    global _powers, _inverse
    if len(_powers) < n:
        size = 1 << int(n).bit_length()
        _powers = np.full(size, BASE, "u8")
        _inverse = np.full(size, pow(BASE, -1, 1 << 64), "u8")
        _powers[0] = _inverse[0] = 1
        np.cumprod(_powers, out=_powers)
        np.cumprod(_inverse, out=_inverse)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Windows:
    """Hashes of any windows of a sequence of 64-bit symbols."""

    def __init__(self, symbols: np.ndarray):
        _grow(len(symbols) + 1)
        self.sums = np.zeros(len(symbols) + 1, "u8")
        np.cumsum(symbols * _powers[:len(symbols)], out=self.sums[1:])

    def hash(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Equal windows have equal hashes; the length counts too."""
        return mix((self.sums[start + length] - self.sums[start]) * _inverse[start]
                   + np.asarray(length).astype("u8") * np.uint64(0xD6E8FEB86659FD93))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of texts; a NULL text is an empty one."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], "i8")[texts.offset:texts.offset + len(texts) + 1]
    content = np.frombuffer(texts.buffers()[2] or b"", "u1")
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield first, content[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def words_of(content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's first word (with one entry more at the end)."""
    visible = ~IS_SPACE[content]
    before, after = np.ones(len(content) + 1, bool), np.ones(len(content) + 1, bool)
    before[1:] = after[:-1] = False
    before[1:-1] = ~visible[:-1]
    after[:-2] = ~visible[1:]
    before[offsets[:-1]] = True
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    starts = np.flatnonzero(visible & before[:-1])
    ends = np.flatnonzero(visible & after[:-1]) + 1
    return starts, ends, np.searchsorted(starts, offsets)
