"""Periodic runs against a comparison of every text with itself at every distance."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from skillscan.llm import periodic_runs


def plain_runs(words, shortest=24, copies=3):
    """(start, length, period) by comparing all words at all distances."""
    found = {}
    for period in range(1, len(words) // copies + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i + period - start >= max(shortest, copies * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def made_up_texts(seed):
    """Random words with repeated stretches of many periods, some next to and within each other."""
    rng = random.Random(seed)
    texts = []
    for _ in range(40):
        words = []
        while rng.random() < 0.9:
            letters = rng.choice(["ab", "abc", "abcdefghijklmnop"])
            unit = [rng.choice(letters) for _ in range(rng.choice([1, 2, 3, 5, 7, 8, 9, 15, 16, 17, 40]))]
            stretch = (unit * 9)[:rng.randrange(1, 9 * len(unit) + 1)]
            words += stretch * rng.choice([1, 1, 1, 4]) + [rng.choice("xyz")] * rng.randrange(3)
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("seed", range(3))
def test_runs_equal_those_of_a_full_comparison(spark, seed):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    total = 0
    for i, text in enumerate(texts):
        words = text.split()
        runs = plain_runs(words)
        total += len(runs)
        assert [tuple(r) for r in got[i].runs] == runs
        gone = {j for a, n, p in runs for j in range(a + p, a + n)}
        assert got[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in gone)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert (got[i].strongest and tuple(got[i].strongest)) == best
    assert total > 20


def test_periods_longer_than_the_largest_block():
    rng = np.random.default_rng(1)
    unit = rng.integers(0, 1 << 62, 1500, dtype="u8")
    before, after = rng.integers(0, 1 << 62, (2, 777), dtype="u8")
    words = np.concatenate([before, np.tile(unit, 4)[:5000], after])
    assert periodic_runs.find_runs(words, np.array([0, len(words)]), 24, 3) == [(777, 5777, 1500)]
    same = np.full(200_000, 5, "u8")
    assert periodic_runs.find_runs(same, np.array([0, 100_000, 200_000]), 24, 3) == [
        (0, 100_000, 1), (100_000, 200_000, 1)]


def test_odd_rows(spark):
    text = "go on " * 20
    rows = [(None, text), (1, None), (2, ""), (3, " \n\t"), (4, text), (4, text), (5, "one two three")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("own"))
    got = periodic_runs.collapse_runs(docs.withColumn("found", F.lit("own")))
    assert got.columns == ["doc_id", "text", "found", "runs", "strongest", "collapsed"]
    assert sorted((str(r.doc_id), len(r.runs), r.collapsed) for r in got.collect()) == [
        ("1", 0, ""), ("2", 0, ""), ("3", 0, ""), ("4", 1, "go on"), ("4", 1, "go on"), ("5", 0, "one two three"),
        ("None", 1, "go on")]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
