"""Find stretches of a text that repeat themselves with one period, and cut them to their first period.

A run is a stretch of consecutive words in which words one period apart are equal, which
holds at least ``copies`` periods and cannot be extended.  Comparing a text with itself at every
distance would take the square of its length.  Instead, at each scale L = 8, 16, 32, ... the
text is cut into blocks of L words.  A run with a period from L to 2 L - 1 holds a whole block that
appears again one period later, so it is enough to know where each block appears again
in the two blocks' lengths after it.

Those places come from one convolution per block.  Words are numbers, and the sum of the
squared differences between the block and the text under it is zero where they agree.
A number-theoretic transform takes the sums exactly, modulo a prime.  A sum can be zero by chance,
so a distance found only says where to look: the words themselves are then compared at that distance,
which gives the run's true ends.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscan.llm.rolling import SYMBOLS, Windows, text_slices, words_of

PRIME = 7 * 2**20 + 1
"""Small enough that 32 products of two residues add up exactly in a double."""

SMALLEST, LARGEST = 8, 512
"""Block lengths.  Above LARGEST a block is represented by its first LARGEST words."""

BLOCKS_AT_ONCE = 1 << 18
"""Words transformed at a time."""

RUN = "struct<start:long,length:long,period:long>"


def _reduce(x: np.ndarray) -> np.ndarray:
    """Residues between -PRIME / 2 and PRIME / 2, so a multiple of PRIME becomes 0."""
    whole = x * (1 / PRIME)
    np.rint(whole, out=whole)
    whole *= PRIME
    return np.subtract(x, whole, out=whole)


@lru_cache(maxsize=64)
def _powers(rows: int, columns: int, order: int, inverse: bool) -> np.ndarray:
    """root ** (row * column) for a root of unity of this order."""
    root = pow(3, (PRIME - 1) // order * (-1 if inverse else 1), PRIME)
    table = [1]
    for _ in range(order - 1):
        table.append(table[-1] * root % PRIME)
    return _reduce(np.array(table, "f8")[np.outer(np.arange(rows), np.arange(columns)) % order])


def _transform(x: np.ndarray) -> np.ndarray:
    """The transform of each row; its coefficients stay in the two-dimensional order that `_back` reads."""
    n = x.shape[1]
    a = 1 << (n.bit_length() // 2)
    b = n // a
    x = _reduce(_powers(a, a, a, False) @ x.reshape(-1, a, b))
    return _reduce(_reduce(x * _powers(a, b, n, False)) @ _powers(b, b, b, False))


def _back(x: np.ndarray) -> np.ndarray:
    """The inverse of `_transform`, times the row length."""
    _, a, b = x.shape
    x = _reduce(x @ _powers(b, b, b, True))
    return _reduce(_powers(a, a, a, True) @ _reduce(x * _powers(a, b, a * b, True))).reshape(-1, a * b)


def _sums(squares: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return (squares[starts + length] - squares[starts]).astype("f8")


def appearances(values: np.ndarray, starts: np.ndarray, offset: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) wherever the block at a start seems to appear again offset..offset + length words later."""
    squares = np.zeros(len(values) + 1, "i8")
    np.cumsum(_reduce(values * values).astype("i8"), out=squares[1:])
    found = [(starts[:0], starts[:0])]
    for at in range(0, len(starts), BLOCKS_AT_ONCE // length):
        some = starts[at:at + BLOCKS_AT_ONCE // length]
        block = np.zeros((len(some), 2 * length))
        block[:, :length] = values[some[:, None] + np.arange(length)[::-1]]
        under = values[some[:, None] + offset + np.arange(2 * length)]
        products = _back(_reduce(_transform(block) * _transform(under)))[:, length - 1:]
        products = _reduce(products * float(pow(2 * length, -1, PRIME)))
        shifted = some[:, None] + offset + np.arange(length + 1)
        apart = _sums(squares, some, length)[:, None] + _sums(squares, shifted, length) - 2 * products
        row, distance = np.nonzero(_reduce(apart) == 0)
        found.append((some[row], distance + offset))
    start, distance = map(np.concatenate, zip(*found))
    return start[distance > 0], distance[distance > 0]


class _Runs:
    """Runs found so far in a sequence of words; periods are added from small to large."""

    def __init__(self):
        self.found: dict[tuple[int, int], int] = {}

    def cover(self, starts: np.ndarray, ends: np.ndarray, largest_period: int) -> np.ndarray:
        """Which stretches lie within a run of at most this period."""
        known = sorted(span for span, period in self.found.items() if period <= largest_period)
        if not known:
            return np.zeros(len(starts), bool)
        low, high = np.array(known).T
        reach = np.append(0, np.maximum.accumulate(high))
        return reach[np.searchsorted(low, starts, "right")] >= ends


def find_runs(words: np.ndarray, first: np.ndarray, shortest: int, copies: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of all runs, ordered by start and period.

    ``words`` numbers the words of several texts, ``first`` says where each text begins, with one entry more at the end.
    """
    lengths = np.diff(first)
    longest = int(lengths.max(initial=0))
    # What lies behind the last text is read but never taken for a run, as no run crosses the end of its text.
    values = _reduce((np.append(words, np.zeros(2 * longest + 4 * LARGEST, "u8"))
                      % np.uint64(PRIME)).astype("f8"))
    runs, scale = _Runs(), SMALLEST
    while max(shortest, copies * (1 if scale == SMALLEST else scale)) <= longest:
        size = min(scale, LARGEST)
        starts = np.arange(0, len(words), scale)
        text = np.searchsorted(first, starts, "right") - 1
        starts = starts[(lengths[text] >= max(shortest, copies * (1 if scale == SMALLEST else scale)))
                        & (starts + size < first[text + 1])]
        offsets = [0, scale] if scale == SMALLEST else range(scale, 2 * scale, size)
        seeds = [appearances(values, starts, offset, size) for offset in offsets]
        start, distance = map(np.concatenate, zip(*seeds))
        end = start + distance + size
        inside = end <= first[np.searchsorted(first, start, "right")]
        # Within a run of a smaller period every larger distance is a multiple of it, or no period at all.
        open_ = inside & ~runs.cover(start, end, size)
        start, distance = start[open_], distance[open_]
        for period in np.unique(distance).tolist():
            at = np.unique(start[distance == period])
            at = at[~runs.cover(at, at + period + size, size)] if scale == SMALLEST else at
            if not len(at) or period >= len(words):
                continue
            change = np.concatenate([[-1], np.flatnonzero(words[:-period] != words[period:]), [len(words) - period]])
            next_change = np.searchsorted(change, at)
            text = np.searchsorted(first, at, "right") - 1
            low = np.maximum(change[next_change - 1] + 1, first[text])
            high = np.minimum(change[np.minimum(next_change, len(change) - 1)] + period, first[text + 1])
            whole = high - low >= max(shortest, copies * period)
            for span in set(zip(low[whole].tolist(), high[whole].tolist())):
                runs.found.setdefault(span, period)
        scale *= 2
    return sorted((low, high, period) for (low, high), period in runs.found.items())


def _strongest(runs: list[dict]) -> dict | None:
    """The run with the most periods; ties go to the earlier start, then the smaller period."""
    best = None
    for run in runs:
        if best is None or run["length"] * best["period"] > best["length"] * run["period"]:
            best = run
    return best


def collapse_runs(docs: DataFrame, shortest: int = 24, copies: int = 3) -> DataFrame:
    """The input's columns with ``runs``, ``strongest`` and ``collapsed``.

    ``runs`` lists (start, length, period) of every run of at least ``shortest`` words and
    ``copies`` periods, in words counted from 0, by start and period.  ``copies`` is at
    least 3 and ``shortest`` at least 24.  ``strongest`` is the run with the greatest length / period (ties: smallest
    start, then period), NULL without runs.  ``collapsed`` is the text without the words
    that lie in any run after its first period, joined by single spaces.

    NULL, empty and blank texts have no runs and collapse to an empty text.  Words are
    told apart by 64-bit hashes within one text.  Rows are independent, so repeated rows get equal
    results, and an empty frame stays empty.  Input columns named like the new ones are replaced.
    """

    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for _, content, offsets in text_slices(texts):
            starts, ends, first = words_of(content, offsets)
            words = Windows(SYMBOLS[content]).hash(starts, ends - starts)
            runs = [[] for _ in range(len(first) - 1)]
            change = np.zeros(len(words) + 1, "i4")
            for low, high, period in find_runs(words, first, shortest, copies):
                text = int(np.searchsorted(first, low, "right")) - 1
                runs[text].append({"start": low - int(first[text]), "length": high - low, "period": period})
                change[low + period] += 1
                change[high] -= 1
            kept = np.cumsum(change)[:-1] == 0
            for i, found in enumerate(runs):
                left = content[offsets[i]:offsets[i + 1]].tobytes().split()
                if found:
                    left = [w for w, k in zip(left, kept[first[i]:first[i + 1]].tolist()) if k]
                rows.append({"runs": found, "strongest": _strongest(found), "collapsed": b" ".join(left).decode()})
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        return pa.array(rows, pa.struct([("runs", pa.list_(run)), ("strongest", run), ("collapsed", pa.string())]))

    new = ["runs", "strongest", "collapsed"]
    found = F.arrow_udf(find, f"struct<runs:array<{RUN}>,strongest:{RUN},collapsed:string>")("text")
    return docs.select(F.struct(*[c for c in docs.columns if c not in new]).alias("doc"), found.alias("found")).select(
        "doc.*", "found.*")
