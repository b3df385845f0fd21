"""Find benchmark items in training texts with a BM25 index and block-max WAND.

The test items are few and the texts are many, so the items are indexed and
every passage of every text is a query.  Scores are shares of what an item scores
against itself, which makes one threshold fit all items.  What the index returns
is verified: the item's question and its answer must both stand in the text.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscan.llm.common import staged

WORDS = re.compile(r"\w+")
PASSAGE, STRIDE = 100, 50
"""Words in a query passage and between passage starts: any run of 50 words lies whole in one passage."""

SEGMENT = 50
"""Longer items are indexed in segments of so many words."""

BLOCK = 4
ITEMS_AT_ONCE = 2_000
"""Items of one index; larger benchmarks are searched in several passes."""

K1, B = 1.2, 0.75
SHINGLE = 5


def _segments(text: str) -> list[list[str]]:
    w = [m.lower() for m in WORDS.findall(text)]
    return [w[at:at + SEGMENT] for at in range(0, max(1, len(w) - SEGMENT // 2), SEGMENT) if w]


class LeakIndex:
    """An inverted index over item segments, with the largest score of every block of postings.

    ``benchmark``: number of segments, their mean length and the segments that hold each term, over
    a benchmark of which ``items`` are a part; by default ``items`` are all of it.
    """

    def __init__(self, items: list[tuple[int, str]], benchmark: tuple[int, float, dict[str, int]] | None = None):
        self.items = {i: [m.lower() for m in WORDS.findall(text)] for i, text in items}
        self.answers = {i: self._answer(text) for i, text in items}
        self.segments = [(i, s) for i, text in dict(items).items() for s in _segments(text)]
        held = defaultdict(list)
        n = len(self.segments)
        total, mean, holders = benchmark or (n, sum(len(w) for _, w in self.segments) / max(1, n), None)
        for s, (_, w) in enumerate(self.segments):
            for term, tf in Counter(w).items():
                held[term].append((s, tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(w) / mean))))
        holders = holders or {t: len(p) for t, p in held.items()}
        idf = {t: math.log(1 + (total - holders[t] + 0.5) / (holders[t] + 0.5)) for t in held}
        own = np.zeros(n)
        for t, p in held.items():
            for s, x in p:
                own[s] += x * idf[t]
        self.terms = {t: k for k, t in enumerate(held)}
        self.docs = [[s for s, _ in p] for p in held.values()]
        self.shares = [[float(x * idf[t] / own[s]) for s, x in p] for t, p in held.items()]
        self.block_max = [[max(x[i:i + BLOCK]) for i in range(0, len(x), BLOCK)] for x in self.shares]
        self.most = [max(b) for b in self.block_max]
        # By term and block of neighbouring segments: the most that the term can give there.
        self.reach = np.zeros((len(held) + 1, n // BLOCK + 1), "f4")
        for t, (segments, shares) in enumerate(zip(self.docs, self.shares)):
            np.maximum.at(self.reach[t], np.array(segments) // BLOCK, shares)

    @staticmethod
    def _answer(text: str) -> list[str]:
        """The last sentence; an item of one sentence is its own answer."""
        parts = [p for p in re.split(r"(?<=[.?!:])\s+|\n", text) if WORDS.search(p)]
        return [w.lower() for w in WORDS.findall(parts[-1])] if parts else []

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """All segments that score at least ``threshold`` against a set of terms: block-max WAND."""
        lists = [[0, self.docs[t], self.shares[t], self.block_max[t], self.most[t]] for t in terms]
        found, eps = [], 1e-9
        while lists:
            lists.sort(key=lambda x: x[1][x[0]])
            bound, pivot = 0.0, None
            for k, x in enumerate(lists):
                bound += x[4]
                if bound >= threshold - eps:
                    pivot = k
                    break
            if pivot is None:
                break
            at = lists[pivot][1][lists[pivot][0]]
            while pivot + 1 < len(lists) and lists[pivot + 1][1][lists[pivot + 1][0]] == at:
                pivot += 1
            ahead = lists[:pivot + 1]
            places = [bisect_left(x[1], at, x[0]) for x in ahead]
            in_blocks = sum(x[3][p // BLOCK] for x, p in zip(ahead, places) if p < len(x[1]))
            step = at + 1
            if in_blocks >= threshold - eps:
                score = sum(x[2][p] for x, p in zip(ahead, places) if p < len(x[1]) and x[1][p] == at)
                if score >= threshold - eps:
                    found.append((at, score))
            else:
                # No segment of these blocks can reach the threshold: go on behind the first block to end.
                ends = [x[1][min(len(x[1]), (p // BLOCK + 1) * BLOCK) - 1] + 1
                        for x, p in zip(ahead, places) if p < len(x[1])]
                behind = [x[1][x[0]] for x in lists[pivot + 1:]]
                step = max(at + 1, min(ends + behind))
            for x in ahead:
                x[0] = bisect_left(x[1], step, x[0])
            lists = [x for x in lists if x[0] < len(x[1])]
        return found

    def leaks(self, text: str, threshold: float, min_overlap: float) -> list[dict]:
        """The items that stand in a text, each by its best passage that holds question and answer."""
        words = WORDS.findall(text.lower())
        get, none = self.terms.get, len(self.terms)
        terms = np.array([get(w, none) for w in words], "i8")
        starts = np.arange(0, max(1, len(words) - PASSAGE + STRIDE), STRIDE)
        padded = np.concatenate([terms, np.full(PASSAGE + STRIDE, none)])
        passages = np.sort(np.lib.stride_tricks.sliding_window_view(padded, PASSAGE)[starts], axis=1)
        passages[:, 1:][passages[:, 1:] == passages[:, :-1]] = none  # a term counts once
        hits: dict[int, dict[int, float]] = defaultdict(dict)  # by item and passage
        # A passage that can't reach the threshold in any block of segments needs no search.
        hopeful = [k + i for i in range(0, len(passages), 64) for k in np.flatnonzero(
            self.reach[passages[i:i + 64]].sum(axis=1).max(axis=1) >= threshold - 1e-5).tolist()]
        for k in hopeful:
            at = int(starts[k])
            for segment, score in self.search([t for t in set(passages[k].tolist()) if t != none], threshold):
                item = self.segments[segment][0]
                hits[item][at] = max(hits[item].get(at, 0.0), score)
        found = []
        for item, passages_hit in sorted(hits.items()):
            own, answer = self.items[item], self.answers[item]
            shingles = self._shingles(own)
            for at, score in sorted(passages_hit.items(), key=lambda x: (-x[1], -x[0])):
                near = words[max(0, at - len(own)):at + PASSAGE + len(own)]
                question = len(shingles & self._shingles(near)) / len(shingles)
                replied = sum(w in near for w in answer) / max(1, len(answer))
                if question >= min_overlap and replied >= min_overlap:
                    found.append({"item_id": item, "score": score, "question_overlap": question,
                                  "answer_overlap": replied})
                    break
        return found

    @staticmethod
    def _shingles(words: list[str]) -> set[tuple[str, ...]]:
        return {tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))}


LEAKS = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


def _segment_terms(items: DataFrame) -> DataFrame:
    """(item_id, length, terms): the number of words and the distinct terms of every segment."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame([(i, len(s), sorted(set(s))) for i, text in zip(b["item_id"], b["text"])
                                for s in _segments(text)], columns=["item_id", "length", "terms"])

    # An item_id that comes twice stands for the text that the index keeps.
    return items.groupBy("item_id").agg(F.max("text").alias("text")).mapInPandas(
        cut, "item_id long, length long, terms array<string>")


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, min_overlap: float = 0.5) -> DataFrame:
    """The input's columns with ``leaks``: the benchmark items found in each text.

    ``items`` needs item_id and text.  An item is found when a passage scores at least
    ``threshold`` of the item's own score, and ``min_overlap`` of its five-word
    shingles and of its answer's words stand near that passage.  Items without
    words, or without an item_id, are left out; a NULL or empty text holds none.
    No document is moved between tasks, so repeated rows and hot sources cost nothing extra.
    An input column named leaks is replaced.
    """
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    passes = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    out = docs.withColumn("leaks", F.array().cast(LEAKS))
    benchmark = None
    if passes > 1:  # words weigh the same in every part
        segments = staged(_segment_terms(items), "benchmark-segments")
        total, mean = segments.agg(F.count("*"), F.avg("length")).first()
        terms = segments.select("item_id", F.explode("terms").alias("term"))
        holders = staged(terms.groupBy("term").agg(F.count("*").alias("n")), "benchmark-terms")
    for part in range(passes):
        in_part = F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part
        some = items.where(in_part)
        rows = [(r["item_id"], r["text"]) for r in some.toLocalIterator() if WORDS.search(r["text"])]
        if not rows:
            continue
        if passes > 1:
            held = holders.join(terms.where(in_part).select("term").distinct(), "term")
            benchmark = total, mean, {r["term"]: r["n"] for r in held.toLocalIterator()}
        shipped = docs.sparkSession.sparkContext.broadcast((sorted(rows), benchmark))
        out = out.withColumn("leaks", F.concat("leaks", F.pandas_udf(
            _searcher(shipped, threshold, min_overlap), LEAKS)("text")))
    return out


def _searcher(shipped: Broadcast, threshold: float, min_overlap: float) -> Callable:
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = LeakIndex(*shipped.value)
        for texts in batches:
            yield texts.map(lambda t: index.leaks(t or "", threshold, min_overlap))

    return search
