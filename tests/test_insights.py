"""Wording, survival and salary reports against plain loops over small made-up logs."""

from __future__ import annotations

import datetime as dt
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skillscan.operators import searches, wording
from skillscan.operators.flags import Vocabulary, with_flags
from skillscan.schemas import POSTING_LOG

T0 = dt.datetime(2026, 6, 1, 6)
VOCAB = Vocabulary.from_rows([
    {"term": "sql", "label": "SQL", "reported": True, "ordinal": 1, "position": 1},
    {"term": "python", "label": "Python", "reported": True, "ordinal": 2, "position": 2},
    {"term": "aws", "label": None, "reported": False, "ordinal": None, "position": 3}])


def row(job_id, description, day=1, place="p", salary=None):
    return (job_id, "t", "c", "l", salary, salary, None, description, "k", place, T0 + dt.timedelta(days=day),
            f"data/raw/2026-06-{day:02d}_k_{place}.json", 0)


@pytest.mark.parametrize("counters", [4, 40, 10_000])
def test_frequent_candidates_hold_the_top_and_its_ties(spark, counters):
    rng = random.Random(counters)
    lists = [sorted({f"w{int(rng.paretovariate(0.6))}" for _ in range(12)}) for _ in range(400)]
    frame = spark.createDataFrame([(x,) for x in lists], "items array<string>").repartition(5)
    counts = Counter(w for x in lists for w in x)
    top = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:10]
    found = {r.item for r in wording.frequent_candidates(frame, 10, counters).collect()}
    assert {w for w, n in counts.items() if n >= top[-1][1]} <= found
    bounds = {r.item: r.at_least for r in wording.frequent_items(frame, counters).collect()}
    missed = bounds.pop(None)
    assert all(bounds.get(w, 0) <= n <= bounds.get(w, 0) + missed for w, n in counts.items())


def test_spark_knows_the_size_of_few_candidates(spark):
    """Only then does it send them to the tasks that hold the phrases, instead of shuffling every phrase."""
    frame = spark.range(20_000).select(F.array(F.sha1(F.col("id").cast("string")), F.lit("often")).alias("items"))
    found = wording.frequent_candidates(frame, 1)
    assert [r.item for r in found.collect()] == ["often"]
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 20_000


def test_candidates_of_few_and_of_no_items(spark):
    few = spark.createDataFrame([(["a", "b"],), (["a"],), ([],), (None,)], "items array<string>")
    assert {r.item for r in wording.frequent_candidates(few, 10).collect()} == {"a", "b"}
    assert wording.frequent_candidates(few.limit(0), 10).count() == 0


def test_phrases_and_words_of_odd_texts(spark):
    texts = ["One, two--three FOUR", "one two three", "ONE two\nthree one two three", "two words", "", None,
             "Straße 42 große", "one two three sql", "laws of PostgreSQL, sql"]
    log = spark.createDataFrame([row(str(i), t) for i, t in enumerate(texts)], POSTING_LOG)
    got = [tuple(r) for r in wording.phrases_without_tools(log, VOCAB, top=3).collect()]
    assert got == [(1, "one two three", 3, 1), (2, "straße 42 große", 1, 0), (3, "three one two", 1, 0)]
    words = {(r.term, r.word): (r.postings, r.only_postings) for r in wording.matched_words(log, VOCAB).collect()}
    assert words == {("sql", "sql"): (2, 1), ("sql", "postgresql"): (1, 0), ("aws", "laws"): (1, 1)}


@pytest.mark.parametrize("budget", [0, 3, 100])
def test_budget_plan_equals_picking_one_by_one(spark, monkeypatch, budget):
    """Few candidates a pass, so that picking needs many passes; small counts, so that many searches tie."""
    monkeypatch.setattr(searches, "CANDIDATES", 3)
    rng = random.Random(5)
    found = [(f"k{rng.randrange(4)}", f"p{rng.randrange(5)}", str(rng.randrange(60))) for _ in range(150)]
    found += [("k0", "p0", None), ("idle", "p", None)] + [(f"k{k}", f"p{p}", "everywhere") for k in range(4) for p in range(5)]
    log = spark.createDataFrame(found, "search_keyword string, search_location string, job_id string")
    held = {}
    for keyword, place, job in found:
        held.setdefault((keyword, place), set()).update({job} - {None})
    want, seen = [], set()
    while len(want) < budget:
        best = min(held, key=lambda s: (-len(held[s] - seen), s))
        gain = len(held[best] - seen)
        if not gain:
            break
        seen |= held[best]
        want.append((len(want) + 1, *best, gain, len(seen)))
    assert [tuple(r) for r in searches.budget_plan(log, budget).orderBy("pick").collect()] == want


def test_budget_plan_of_an_empty_log(spark):
    assert searches.budget_plan(spark.createDataFrame([], POSTING_LOG), 5).count() == 0


def test_phrases_of_a_long_text_take_time_in_proportion(spark):
    text = " ".join(f"w{i}" for i in range(20_000))
    frame, start = spark.createDataFrame([(text,)], "text string"), time.monotonic()
    assert frame.select(F.size(wording.phrases(F.col("text")))).first()[0] == 19_998
    assert time.monotonic() - start < 20
