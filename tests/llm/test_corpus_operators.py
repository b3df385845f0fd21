"""Operators on empty frames, missing ids, repeated rows and columns named like their own, and taking counts back."""

from __future__ import annotations

import random
import re
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skillscan.llm import (
    change_links,
    jobs,
    leaks,
    line_dedup,
    near_duplicates,
    ngram_join,
    quality,
    repeats,
    secrets,
    sharding,
    token_files,
    word_bpe,
)
from skillscan.llm.cuckoo import CuckooFilter
from skillscan.llm.lexicon import Lexicon, compile_lexicon

SCHEMA = "doc_id long, text string, source string"


def items(spark):
    return spark.createDataFrame([(7, "which town has the old bridge made of seven kinds of stone? the town of hollow")],
                                 "item_id long, text string")


OPERATORS = {
    "quality": quality.apply_rules,
    "near duplicates": near_duplicates.link_documents,
    "repeated bytes": repeats.cut_repeated_bytes,
    "repeated words": repeats.cut_repeated_words,
    "secrets": secrets.find_secrets,
    "lines": jobs.frequent_lines,
    "leaks": lambda docs: leaks.find_leaks(docs, items(docs.sparkSession)),
    "shards": sharding.assign_shards,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_frames(spark, name):
    operator = OPERATORS[name]
    empty = operator(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0

    text = "a text that several rows hold\n" * 3
    rows = [(None, text, None), (None, None, "h"), (1, text, "h"), (1, text, "h"), (2, "", None), (3, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for clash in ["row", "kept", "n_words", "n_lines", "key", "found", "doc", "leaks", "plain", "lows", "group", "shard",
                  "carried"]:
        docs = docs.withColumn(clash, F.lit("own"))
    result = operator(docs)
    assert len(set(result.columns)) == len(result.columns)
    got = result.select("doc_id").collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in rows)


def test_deleted_documents_leave_no_trace_in_line_counts(spark):
    first = spark.createDataFrame([(i, f"shared\nown {i}", "h") for i in range(6)], SCHEMA)
    later = spark.createDataFrame([(10 + i, f"shared\nnew\nlater {i}", "h") for i in range(4)], SCHEMA)
    before = line_dedup.count_lines(first)
    filters = line_dedup.build_filters(before, 4)
    grown = line_dedup.change_counts(before, added=later)
    with_later = line_dedup.change_filters(filters, before, grown, 4)
    cut = line_dedup.drop_frequent_lines(later, grown, with_later, 4)
    assert {r.text for r in cut.collect()} == {f"later {i}" for i in range(4)}

    back = line_dedup.change_counts(grown, deleted=later)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, before.collect()))
    again = line_dedup.change_filters(with_later, grown, back, 4)
    cut = line_dedup.drop_frequent_lines(first, back, again, 4)
    assert {r.text for r in cut.collect()} == {f"own {i}" for i in range(6)}


def test_cuckoo_filter_holds_what_was_added_and_forgets_what_was_deleted():
    keys = np.random.default_rng(3).integers(-(1 << 62), 1 << 62, 3000)
    table = CuckooFilter.sized_for(len(keys))
    assert table.insert(keys) and table.contains(keys).all()
    table.delete(keys[:1500])
    assert table.contains(keys[1500:]).all() and table.contains(keys[:1500]).mean() < 0.01


def test_lexicon_returns_the_ids_of_its_words_alone():
    entries = {w.encode(): [n, n + 1] for n, w in enumerate(["tap", "taps", "top", "tops", "stop", "é"])}
    lexicon = Lexicon(compile_lexicon(entries))
    found = lexicon.find([*entries, b"to", b"topss", b"", b"x"])
    assert (found[-4:] == -1).all()
    assert [np.frombuffer(lexicon.ids_of(i), "<i4").tolist() for i in found[:-4]] == list(entries.values())


def test_ids_do_not_depend_on_the_lexicon(spark):
    docs = spark.createDataFrame([(1, "common common words and unseenword", "h"), (2, None, "h")], SCHEMA)
    tokenizer = jobs.tokenizer_json("word_bpe_49k.json", os.environ["TOKENIZER_DIR"])
    full = word_bpe.build_lexicon(docs, tokenizer)
    none = word_bpe.build_lexicon(docs.limit(0), tokenizer)
    encoded = word_bpe.encode_documents(docs, tokenizer, full)
    assert sorted(map(tuple, encoded.collect())) == sorted(
        map(tuple, word_bpe.encode_documents(docs, tokenizer, none).collect()))
    texts = {r.doc_id: r.text for r in word_bpe.decode_documents(encoded, tokenizer).collect()}
    assert texts[2] == "" and "common" in texts[1]


def test_lines_repeated_over_a_host_are_cut_and_documents_of_nothing_else_rejected(spark):
    banner = "cookie notice of this site " * 8
    own = "words {0} of {1} the page that {2} only this {3} document has {4} written {5} down in {6} full {7} here {8}"
    rows = [(i, "\n".join([banner, *[own.format(*range(i * 100 + k, i * 100 + k + 9)) for k in range(0, 10 * (i % 30 + 2), 10)]]), "h")
            for i in range(60)]
    got = {r.doc_id: r for r in quality.apply_rules(
        spark.createDataFrame([*rows, (99, f"{' '.join(f'w{k}' for k in range(30))}", "h")], SCHEMA)).collect()}
    assert got[99].kept and "cookie" not in got[5].text and got[5].n_boilerplate_words == 40


def test_boilerplate_is_found_on_pages_of_one_layout_and_copies_keep_their_lines(spark):
    """Made-up pages: 30 short ones under one banner, and one text with 400 edited copies, each changed in one line."""
    banner = "cookie notice of this site and all that it stores"
    rows = [(i, "\n".join([banner, " ".join(f"p{i}x{k}" for k in range(30))]), "h") for i in range(30)]
    lines = [[f"t{n}x{k}" for k in range(20)] for n in range(5)]
    for i in range(400):
        edited = [list(x) for x in lines]
        edited[i % 5][i // 5 % 20] = f"edit{i}"
        rows.append((100 + i, "\n".join(map(" ".join, edited)), "h"))
    got = {r.doc_id: r for r in quality.apply_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[i].kept and "cookie" not in got[i].text and got[i].n_boilerplate_words == 10 for i in range(30))
    assert all(got[i].kept and got[i].n_boilerplate_words == 0 for i in range(100, 500))


def test_a_text_copied_often_outlives_the_line_stage(spark):
    rows = [(i, "first line\nsecond line", "h") for i in range(12)] + [(20, "first line\nof its own", "h")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("lang", F.lit("en"))
    got = {r.doc_id: r.text for r in corpus_pipeline.drop_shared_lines(spark, docs, "").collect()}
    assert got == {**{i: "first line\nsecond line" for i in range(12)}, 20: "of its own"}


def test_an_edited_copy_is_found_behind_a_passage_that_only_shares_its_words():
    """The item and both passages are made up for the test."""
    item = [f"q{k}" for k in range(40)]
    edited = [w if k % 13 else "changed" for k, w in enumerate(item)]
    text = " ".join([*item[::-1], *["filler"] * 400, *edited, *["filler"] * 400])
    found = leaks.LeakIndex([(7, " ".join(item)), (8, "another item")]).leaks(text, 0.6, 0.5)
    assert [x["item_id"] for x in found] == [7] and found[0]["score"] < 0.99


def test_a_key_that_one_owner_copies_often_is_live_and_one_of_two_owners_is_not(spark):
    """Both keys are made up for the test."""
    one, two = "qT7xLm2Vw9ZkR4bN8cYd", "Hs5Jg3Pf6XvB1nMq0WzK"
    rows = [(i, f"see {one} here {i}", "a") for i in range(8)] + [(10, f"see {two}", "a"), (11, f"see {two}", "b")]
    got = {r.doc_id: len(r.findings) for r in secrets.find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {**{i: 1 for i in range(8)}, 10: 0, 11: 0}


def test_scores_do_not_depend_on_how_a_benchmark_is_split(spark, monkeypatch):
    texts = [" ".join(f"w{(k * (i + 3)) % 37}" for k in range(20 + 9 * i)) for i in range(8)]
    held = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = spark.createDataFrame([(i, " ".join(t.split()[:-3]), "h") for i, t in enumerate(texts)], SCHEMA)

    def scores():
        return {(r.doc_id, x.item_id): round(x.score, 9) for r in leaks.find_leaks(docs, held).collect() for x in r.leaks}

    whole = scores()
    monkeypatch.setattr(leaks, "ITEMS_AT_ONCE", 3)
    assert whole and scores() == whole


def test_candidates_apart_from_findings_equal_comparing_all():
    rng = random.Random(8)
    for _ in range(200):
        text = "".join(rng.choice("a.") for _ in range(60))
        findings = sorted((start, 0, start + rng.randrange(1, 9)) for start in rng.sample(range(60), rng.randrange(8)))
        want = [m.span() for m in re.finditer("a+", text) if not any(s < m.end() and m.start() < e for s, _, e in findings)]
        assert [m.span() for m in secrets.apart(re.finditer("a+", text), findings)] == want


def test_secrets_in_a_very_long_text(spark):
    """Made-up credentials: 60,000 assigned ones in one text, each followed by a candidate of its own."""
    text = " ".join(f"token=abcd{i:06d} Zq{i:06d}xW7kP2mT9vB4nR" for i in range(60_000))
    found = secrets.find_secrets(spark.createDataFrame([(1, text, "h")], SCHEMA))
    kinds = found.select(F.explode("findings.kind").alias("kind")).groupBy("kind").count().collect()
    assert {r.kind: r["count"] for r in kinds} == {0: 60_000, 3: 60_000}


def test_special_tokens_inside_texts_keep_their_ids():
    from tokenizers import Tokenizer

    spec = jobs.tokenizer_json("byte_bpe_50k.json")
    texts = ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>y  z", "plain words", ""]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in token_files.ByteEncoder(spec).encode(texts)]
    assert got == [Tokenizer.from_str(spec).encode(t, add_special_tokens=False).ids for t in texts]


def test_new_words_are_merged_together_and_keep_their_ids(monkeypatch):
    codec = word_bpe.WordCodec(jobs.tokenizer_json("word_bpe_49k.json"))
    rng = random.Random(3)
    words = sorted({"".join(rng.choices("aeiounrstlmAEé'.,-;0129", k=rng.randrange(1, 39))) for _ in range(3000)})
    one_by_one = [np.array(codec.encode_word(w), "<i4").tobytes() for w in words]
    monkeypatch.setattr(codec, "encode_word", None)
    assert codec.encode(words) == one_by_one
    assert codec.encode([" ".join(words), "", " "]) == [b"".join(one_by_one), b"", b""]


def test_texts_are_not_shuffled_to_find_the_few_that_are_compared(spark, monkeypatch):
    """Joined by key while the keys are few, even where the planner cannot tell that they are."""
    plans, stage = {}, quality.staged

    def noted(df, purpose):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return stage(df, purpose)

    for module in (quality, near_duplicates, change_links):
        monkeypatch.setattr(module, "staged", noted)
    rows = [(i, f"{filler(i % 40)}\nthe same line on every page", "host") for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        quality.apply_rules(docs)
        near_duplicates.link_documents(docs)
        ngram_join.join_similar(docs)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    for purpose in ("line-marks", "shingle-sets", "lists"):
        assert "BroadcastHashJoin" in plans[purpose], purpose


def test_words_are_not_counted_to_find_frequent_lines(spark, monkeypatch):
    """Lines of white space alone hold no words and are never boilerplate, however many texts have them."""
    plans, stage = {}, quality.staged

    def noted(df, purpose):
        plans[purpose] = df._jdf.queryExecution().optimizedPlan().toString()
        return stage(df, purpose)

    monkeypatch.setattr(quality, "staged", noted)
    rows = [(i, f"{filler(i)}\n \t\n\nOn every page", "host") for i in range(25)]
    got = quality.apply_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.text, r.n_boilerplate_words) for r in got} == {(f"{filler(i)}\n \t\n", 3) for i in range(25)}
    assert f"[{quality.SPACE}]+" in plans["held-lines"]
    assert f"[{quality.SPACE}]+" not in plans["frequent-lines"]


def filler(seed: int) -> str:
    """Made-up words; equal seeds give equal texts."""
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, 40))
