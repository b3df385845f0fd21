"""Staging, skill flags, counts, shares and page metrics on built logs.

Postings below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from skillscan.operators import flags as fl
from skillscan.operators import metrics as mt
from skillscan.operators.staging import latest_postings
from skillscan.schemas import POSTING_LOG, SKILL_TERMS

T0 = dt.datetime(2026, 6, 1)

VOCAB_ROWS = [
    (1, "python", "Python", True, 2, 1), (2, "sql", "SQL", True, 1, 2),
    (3, "airflow", "Airflow", True, 4, 3), (4, "dbt", "dbt", True, 5, 4),
    (5, "snowflake", "Snowflake", True, 3, 5), (6, "aws", None, False, None, 6),
    (7, "spark", None, False, None, 7), (8, "kafka", None, False, None, 8),
]


@pytest.fixture(scope="module")
def vocab(spark):
    return fl.Vocabulary.from_table(spark.createDataFrame(VOCAB_ROWS, SKILL_TERMS))


def log_row(job_id, description, loaded_at=T0, source_file="data/raw/2026-06-01_k_p.json", result_pos=0,
            keyword="k", location="p", salary=(None, None), company=None):
    return (job_id, "t", company, "l", salary[0], salary[1], None, description, keyword, location,
            loaded_at, source_file, result_pos)


def test_staging_takes_the_latest_load_then_lineage(spark):
    rows = [
        log_row("1", "old", loaded_at=T0),
        log_row("1", "new", loaded_at=T0 + dt.timedelta(days=1)),
        log_row("2", "a", source_file="data/raw/2026-06-01_a.json"),
        log_row("2", "b", source_file="data/raw/2026-06-02_a.json"),
        log_row("3", "p0", result_pos=0), log_row("3", "p5", result_pos=5),
        log_row(None, "n1", loaded_at=T0), log_row(None, "n2", loaded_at=T0 + dt.timedelta(hours=1)),
        log_row(" 1", "space", loaded_at=T0),
    ]
    got = {r["job_id"]: r["description"] for r in latest_postings(spark.createDataFrame(rows, POSTING_LOG)).collect()}
    assert got == {"1": "new", "2": "b", "3": "p5", None: "n2", " 1": "space"}


def test_flags_are_substrings_and_null_for_null_text(spark, vocab):
    rows = [log_row("1", "Knows PostgreSQL and laws"), log_row("2", None), log_row("3", "PYTHON, dbt")]
    flags = {r["job_id"]: r for r in fl.skill_flags(spark.createDataFrame(rows, POSTING_LOG), vocab).collect()}
    assert flags["1"]["mentions_sql"] and flags["1"]["mentions_aws"] and not flags["1"]["mentions_python"]
    assert all(flags["2"][f"mentions_{t.term}"] is None for t in vocab.terms)
    assert flags["3"]["mentions_python"] and flags["3"]["mentions_dbt"]


def test_totals_shares_and_rank(spark, vocab):
    # 16 postings: 1 names python, 1 has no text, 14 name nothing reported (two name only spark).
    rows = [log_row("p", "python")] + [log_row("n", None)] + [
        log_row(str(i), "spark only" if i < 2 else "nothing") for i in range(14)]
    flags = fl.skill_flags(spark.createDataFrame(rows, POSTING_LOG), vocab)
    totals = mt.skill_totals(flags, vocab).first().asDict()
    assert totals == {"python": 1, "sql": 0, "airflow": 0, "snowflake": 0, "dbt": 0, "total": 16,
                      "none_mentioned": 14}
    ranked = {r["label"]: r for r in mt.ranked_skills(flags, vocab).collect()}
    assert ranked["Python"]["pct"] == 6.2  # 1/16 = 6.25 rounds half to even
    assert ranked["Python"]["rank"] == 1
    # Ties (all zero) keep vocabulary order: SQL, Snowflake, Airflow, dbt.
    assert [ranked[k]["rank"] for k in ["SQL", "Snowflake", "Airflow", "dbt"]] == [2, 3, 4, 5]
    assert ranked["SQL"]["none_mentioned_pct"] == 87.5
    cover = mt.coverage_share(mt.skill_totals(flags, vocab)).first()
    assert (cover["none_mentioned_pct"], cover["any_pct"]) == (87.5, 12.5)


@pytest.mark.parametrize("counts,ratio,verdict", [
    ({"sql": 23, "python": 20}, 1.2, "leads"),    # 1.15 rounds up to 1.2
    ({"sql": 21, "python": 20}, 1.1, "similar"),
    ({"sql": 5}, None, "only_one"),
])
def test_leader_ratio(spark, vocab, counts, ratio, verdict):
    rows, i = [], 0
    for term, n in counts.items():
        for _ in range(n):
            rows.append(log_row(str(i), term))
            i += 1
    flags = fl.skill_flags(spark.createDataFrame(rows, POSTING_LOG), vocab)
    got = mt.leader_ratio(mt.ranked_skills(flags, vocab)).first()
    assert (got["ratio"], got["verdict"]) == (ratio, verdict)
