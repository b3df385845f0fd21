"""Term discovery against a brute-force count over the same staged descriptions.

The descriptions are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest

from skillscan.operators import flags as fl
from skillscan.operators import terms
from skillscan.schemas import SKILL_TERMS

VOCAB_ROWS = [(1, "python", "Python", True, 1, 1), (2, "sql", "SQL", True, 2, 2),
              (3, "spark", None, False, None, 3)]

TEXTS = (["Python and dbt with c++ on node.js"] * 6 + ["SQL, dbt and ci/cd"] * 4
         + ["Warehouse work, dbt optional"] * 2 + ["Office work only"] * 8 + [None] * 3
         + ["Spark with c++ and 2026 plans"] * 2)


def brute_force(texts, known, skilled, min_postings, max_share, min_lift):
    token = re.compile(terms.TOKEN)
    described = [(set(token.findall(t.lower())), s) for t, s in zip(texts, skilled) if t is not None]
    n, n_skilled = len(described), sum(s for _, s in described)
    out = {}
    for word in set().union(*(toks for toks, _ in described)):
        if word in known or re.fullmatch(r"[0-9./-]+", word):
            continue
        postings = sum(word in toks for toks, _ in described)
        with_skill = sum(word in toks and s for toks, s in described)
        lift = (with_skill / postings) / (n_skilled / n)
        if postings >= min_postings and postings / n <= max_share and lift >= min_lift:
            out[word] = (postings, with_skill)
    return out


def test_candidates_match_brute_force(spark):
    vocab = fl.Vocabulary.from_table(spark.createDataFrame(VOCAB_ROWS, SKILL_TERMS))
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(TEXTS)], "job_id STRING, description STRING")
    flagged = terms.with_tokens(fl.with_flags(df, vocab))
    got = {r["term"]: (r["postings"], r["with_skill"])
           for r in terms.candidate_terms(flagged, vocab, min_postings=2, max_share=0.6, min_lift=1.2, min_score=0).collect()}
    skilled = [t is not None and ("python" in t.lower() or "sql" in t.lower()) for t in TEXTS]
    want = brute_force(TEXTS, {"python", "sql", "spark"}, skilled, 2, 0.6, 1.2)
    assert got == want
    assert {"c++", "node.js", "ci/cd", "dbt"} <= set(got)
    assert "2026" not in got and "office" not in got


def test_job_matches_brute_force_over_staged_log(spark, data_dir):
    """Tokens taken before staging give the same candidates as staging first, then tokenising."""
    import pandas as pd

    from skillscan.plans.term_discovery import skill_term_extraction
    from skillscan.sources.tables import table_path

    tables = f"{data_dir}/sf0.01"
    log = pd.read_parquet(table_path(tables, "posting_log"))
    order = ["loaded_at", "source_file", "result_pos", "search_keyword"]
    staged = log.sort_values(order, ascending=False, na_position="last").drop_duplicates("job_id", keep="first")
    vocab = pd.read_parquet(table_path(tables, "skill_terms"))
    reported = list(vocab[vocab["reported"]]["term"])
    texts = [t if isinstance(t, str) else None for t in staged["description"]]
    skilled = [t is not None and any(term in t.lower() for term in reported) for t in texts]
    want = brute_force(texts, set(vocab["term"]), skilled, 1, 0.5, 1.2)
    got = {r["term"]: (r["postings"], r["with_skill"]) for r in skill_term_extraction(spark, tables, min_score=0).collect()}
    assert got == want


def test_planted_skills_rank_above_noise(spark):
    """Words that go with a reported skill come first; words used once or anywhere are no candidates."""
    rng = random.Random(3)
    texts = []
    for i in range(400):
        skilled = i % 4 == 0
        planted = [w for w in ("dbt", "airflow") if rng.random() < (0.5 if skilled else 0.02)]
        texts.append(" ".join([*planted, f"once{i}", f"common{rng.randrange(5)}", "sql" if skilled else "work"]))
    vocab = fl.Vocabulary.from_table(spark.createDataFrame(VOCAB_ROWS, SKILL_TERMS))
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "job_id STRING, description STRING")
    flagged = terms.with_tokens(fl.with_flags(df, vocab))
    assert {r.term for r in terms.candidate_terms(flagged, vocab).collect()} == {"dbt", "airflow"}


def test_score_of_a_small_table(spark):
    """Expected counts are 6, 4, 24 and 16 for 9 of 10 against 21 of 40."""
    import math

    want = 2 * sum(seen * math.log(seen / due) for seen, due in [(9, 6), (1, 4), (21, 24), (19, 16)])
    columns = spark.range(1).selectExpr("9L AS both", "10L AS first", "30L AS second", "50D AS n")
    assert columns.select(terms.log_likelihood_ratio(*map(columns.__getitem__, columns.columns))).first()[0] == pytest.approx(want)
