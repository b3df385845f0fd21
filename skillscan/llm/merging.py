"""Byte-pair merging of many short strings at once, as array operations."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

NONE = 1 << 30
"""The rank of a pair that is never merged."""


def merge_table(spec: dict) -> list[tuple[int, int, int]]:
    """(left id, right id, id of both) for every merge of a tokenizer file, in order of rank."""
    vocab = spec["model"]["vocab"]
    pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in spec["model"]["merges"])
    return [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]


class Merger:
    """Merges in each string the pair of lowest rank, leftmost first, until no pair is in the table."""

    def __init__(self, merges: Iterable[tuple[int, int, int]]):
        left, right, self.merged = np.array([*merges], "i8").reshape(-1, 3).T
        pairs = left << 32 | right
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.ranks]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if not len(self.pairs):
            return np.full(len(left), NONE)
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], NONE)

    def merge(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The merged ids of all strings in a row, and how many each string has.

        ``ids`` holds the first ids of all strings, ``lengths`` their numbers.  Every round merges one pair in each
        string that still has one, so the number of rounds is that of the longest string's merges.
        """
        ids, string = ids.astype("i8"), np.repeat(np.arange(len(lengths)), lengths)
        rank = np.full(len(ids), NONE)
        inside = np.flatnonzero(string[1:] == string[:-1])
        rank[inside] = self._rank(ids[inside], ids[inside + 1])
        done = [(string[:0], ids[:0])]
        while len(ids):
            starts = np.flatnonzero(np.diff(string, prepend=-1))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(ids)), starts)
            going = best < NONE << 32
            keep = np.repeat(going, np.diff(starts, append=len(ids)))
            done.append((string[~keep], ids[~keep]))
            at = best[going] & 0xFFFFFFFF
            ids[at] = self.merged[rank[at]]
            keep[at + 1] = False
            rank[at] = NONE
            follows = at[at + 2 < len(ids)]
            follows = follows[string[follows + 2] == string[follows]]
            rank[follows] = self._rank(ids[follows], ids[follows + 2])
            led = at[at > 0]
            led = led[string[led - 1] == string[led]]
            rank[led - 1] = self._rank(ids[led - 1], ids[led])
            ids, string, rank = ids[keep], string[keep], rank[keep]
        string, ids = (np.concatenate(parts) for parts in zip(*done))
        return ids[np.argsort(string, kind="stable")], np.bincount(string, minlength=len(lengths))
