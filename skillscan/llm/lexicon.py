"""A word lexicon as a minimal acyclic transducer: words in, token ids out.

Words that share an ending share the states that spell it.  Every arc carries
how many lexicon words sort before the ones behind it, so the sum along a word's
path is the word's number, and the number points at its ids.  The whole lexicon
is one flat file of 32-bit integers that readers map into memory and share.
"""

from __future__ import annotations

import numpy as np


def compile_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """The flat form of a lexicon; states are merged as the sorted words come in."""
    register: dict[tuple, int] = {}
    weight: list[int] = []  # words that can be finished from a state
    open_path: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]
    before = b""

    def close(depth: int) -> None:
        while len(open_path) > depth + 1:
            final, arcs = open_path.pop()
            state = register.setdefault((final, tuple(arcs)), len(weight))
            if state == len(weight):
                weight.append(final + sum(weight[to] for _, to in arcs))
            above = open_path[-1][1]
            above.append((before[len(open_path) - 1], state))

    words = sorted(w for w in entries if w)
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
        close(shared)
        open_path += [(False, []) for _ in word[shared:]]
        open_path[-1] = (True, open_path[-1][1])
        before = word
    close(0)
    root = len(weight)
    register[(False, tuple(open_path[0][1]), "root")] = root

    arcs, finals = [], np.zeros(root + 1, "i4")
    for (final, out, *_), state in register.items():
        finals[state], passed = final, int(final)
        for label, to in out:
            arcs.append((state << 8 | label, to, passed))
            passed += weight[to]
    table = np.array(arcs, "i4").reshape(-1, 3).T
    ends = np.cumsum([0, *(len(entries[w]) for w in words)]).astype("i4")
    ids = np.array([i for w in words for i in entries[w]], "i4")
    header = np.array([table.shape[1], len(finals), len(ends), len(ids), max(map(len, words), default=0)], "i4")
    return np.concatenate([header, *table, finals, ends, ids]).astype("<i4")


class Lexicon:
    """Looks words up in a compiled lexicon, many at once."""

    def __init__(self, flat: np.ndarray):
        n_arcs, n_states, n_ends, n_ids, self.longest = map(int, flat[:5])
        sizes = [n_arcs, n_arcs, n_arcs, n_states, n_ends, n_ids]
        self.arcs, self.to, self.passed, self.final, self.ends, self.ids = np.split(flat[5:], np.cumsum(sizes)[:-1])
        self.root = n_states - 1

    @classmethod
    def open(cls, path: str) -> Lexicon:
        return cls(np.memmap(path, "<i4", mode="r"))

    def find(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, or -1 where the lexicon lacks it."""
        lengths = np.fromiter(map(len, words), "i8", len(words))
        starts = np.cumsum(lengths) - lengths
        letters = np.frombuffer(b"".join(words), "u1")
        state, number = np.full(len(words), self.root, "i8"), np.zeros(len(words), "i8")
        alive = np.flatnonzero((lengths > 0) & (lengths <= self.longest))
        lost = np.ones(len(words), bool)
        lost[alive] = False
        for at in range(self.longest):
            alive = alive[lengths[alive] > at]
            if not alive.size:
                break
            wanted = (state[alive] << 8 | letters[starts[alive] + at]).astype("i4")
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            there = self.arcs[arc] == wanted
            lost[alive[~there]] = True
            alive, arc = alive[there], arc[there]
            state[alive], number[alive] = self.to[arc], number[alive] + self.passed[arc]
        return np.where(lost | (self.final[state] == 0), -1, number)

    def ids_of(self, number: int) -> bytes:
        return self.ids[self.ends[number]:self.ends[number + 1]].tobytes()
