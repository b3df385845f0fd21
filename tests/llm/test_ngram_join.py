"""The n-gram join against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from skillscan.llm import change_links, ngram_join


def plain_components(texts, size=5, percent=80):
    """(number of n-grams, smallest connected id) of every text, by comparing all pairs."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [(len(s), find(i)) for i, s in enumerate(sets)]


def edited_copies(rng, n, words, edits, vocabulary):
    """Copies of one made-up text with words replaced, deleted or added; few choices make many copies share edits."""
    original = [f"w{rng.randrange(10**6)}" for _ in range(words)]
    texts = []
    for _ in range(n):
        copy = list(original)
        for _ in range(rng.randrange(edits)):
            at = rng.randrange(len(copy))
            copy[at:at + rng.choice([0, 1, 1, 1])] = rng.choice([[], [rng.choice(vocabulary)], [rng.choice(vocabulary)]])
        if rng.random() < 0.3:
            copy += [f"tail{i}" for i in range(words // 6)]
        texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("paired", [2, 64])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, paired):
    monkeypatch.setattr(change_links, "PAIRED", paired)
    rng = random.Random(paired)
    rare = [f"r{i}" for i in range(10**4)]
    texts = [t for words, edits in ((60, 6), (90, 5), (200, 14), (7, 2)) for t in
             edited_copies(rng, 70, words, edits, ["x", "y", "z"]) + edited_copies(rng, 40, words, edits, rare)]
    texts += ["", None, " \n", "one", "ONE", "one two", "two one", texts[0], texts[0].upper()]
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.join_similar(docs).collect()}
    want = plain_components(texts)
    assert [got[i] for i in range(len(texts))] == want
    assert len({c for _, c in want}) > 20


def test_copies_with_edits_of_their_own_stay_in_one_group(spark, monkeypatch):
    """What many copies lack must not put each of them into a group for every missing n-gram."""
    monkeypatch.setattr(change_links, "PAIRED", 4)
    rng, words = random.Random(5), [f"w{i}" for i in range(100)]
    texts = []
    for i in range(150):
        copy = list(words)
        for at in rng.sample(range(100), 1 + i % 5):
            copy[at] = f"edit{i}at{at}"
        texts.append(" ".join(copy))
    sizes, subgroups = [], change_links._subgroups

    def counted(found):
        groups = subgroups(found)
        sizes.append(groups.count())
        return groups

    monkeypatch.setattr(change_links, "_subgroups", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in ngram_join.join_similar(docs).collect()}
    assert [got[i] for i in range(len(texts))] == [c for _, c in plain_components(texts)]
    assert sizes[0] < 2 * len(texts)


@pytest.mark.parametrize("block_changes", [200, 3000, 1 << 16])
def test_versions_that_share_edits_are_compared_in_blocks(spark, monkeypatch, block_changes):
    """Members far from each other must not get a group for every edit that many of them share."""
    monkeypatch.setattr(change_links, "PAIRED", 4)
    monkeypatch.setattr(change_links, "BLOCK_CHANGES", block_changes)
    rng, texts = random.Random(8), []
    for i in range(80):  # made-up versions of one text, some with a near copy
        copy = [f"w{at}" if at % 9 or rng.random() < 0.7 else f"edit{at}" for at in range(180)]
        texts.append(" ".join(copy))
        if i % 8 == 0:
            texts.append(" ".join([*copy, f"end{i}"]))
    members, measured = [], change_links._measured

    def counted(changes, percent):
        members.append(changes.select("id", "node").distinct().count())
        return measured(changes, percent)

    monkeypatch.setattr(change_links, "_measured", counted)
    sets = spark.createDataFrame([(i, 0, sorted(hash(tuple(t.split()[j:j + 5])) for j in range(len(t.split()) - 4)))
                                  for i, t in enumerate(texts)], "node long, fragment int, elements array<long>")
    groups = sets.selectExpr("0L AS id", "0L AS center", "node")
    edges = [(r.a, r.b) for r in change_links.link_groups(groups, sets, 80).collect()]
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    assert root == [c for _, c in plain_components(texts)]
    assert 10 < len(set(root)) < len(texts)
    assert sum(members) == len(texts)


def test_odd_frames(spark):
    text = "a text of some words that several rows hold"
    rows = [(None, text), (None, None), (1, text), (1, text), (2, ""), (3, None), (None, "alone in the world")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for clash in ["row", "digest", "node", "component_id", "doc", "n"]:
        docs = docs.withColumn(clash, F.lit("own"))
    got = ngram_join.join_similar(docs)
    assert len(set(got.columns)) == len(got.columns)
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got.collect()) == [
        ("1", 5, "1"), ("1", 5, "1"), ("2", 0, "2"), ("3", 0, "3"), ("None", 0, "None"), ("None", 1, "None"), ("None", 5, "1")]
    assert ngram_join.join_similar(docs.limit(0)).count() == 0
