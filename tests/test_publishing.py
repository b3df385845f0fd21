"""The daily refresh publishes only checked results; merges into current postings are idempotent.

Postings below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from skillscan.operators import quality as qa
from skillscan.plans import publishing as pb
from skillscan.schemas import POSTING_LOG, SKILL_TERMS, STAGED_COLUMNS
from skillscan.sources.tables import table_path

T0 = dt.datetime(2026, 6, 1, 6)
TERMS = [(1, "python", "Python", True, 2, 1), (2, "sql", "SQL", True, 1, 2),
         (3, "airflow", "Airflow", True, 4, 3), (4, "dbt", "dbt", True, 5, 4),
         (5, "snowflake", "Snowflake", True, 3, 5), (6, "aws", None, False, None, 6)]


def row(job_id, description, loaded_at=T0, pos=0):
    return (job_id, "t", "c", "l", None, None, None, description, "k", "p", loaded_at,
            "data/raw/2026-06-01_k_p.json", pos)


def write_tables(spark, folder, rows):
    spark.createDataFrame(rows, POSTING_LOG).write.mode("overwrite").parquet(table_path(folder, "posting_log"))
    spark.createDataFrame(TERMS, SKILL_TERMS).write.mode("overwrite").parquet(table_path(folder, "skill_terms"))


def test_refresh_publishes_then_keeps_it_when_a_check_fails(spark, tmp_path):
    good, bad, publish = str(tmp_path / "good"), str(tmp_path / "bad"), str(tmp_path / "published")
    write_tables(spark, good, [row("1", "sql"), row("2", "python sql"), row("2", "old", T0 - dt.timedelta(days=1))])
    snap = pb.refresh_snapshot(spark, good, as_of="2026-06-02", publish_dir=publish).first()
    assert snap["last_updated"] == "2026-06-02" and snap["total_postings"] == 2
    assert [(s["label"], s["count"], s["pct"]) for s in snap["skills"]][:2] == [("SQL", 2, 100.0), ("Python", 1, 50.0)]

    write_tables(spark, bad, [row("1", "sql"), row(None, "python")])
    with pytest.raises(qa.DataCheckError):
        pb.refresh_snapshot(spark, bad, as_of="2026-06-03", publish_dir=publish)
    kept = pb.read_snapshot(spark, f"{publish}/snapshot").first()
    assert kept["last_updated"] == "2026-06-02"
    assert pb.refresh_snapshot_report(spark, bad).isEmpty()


def test_upsert_replaces_only_winning_rows_and_is_idempotent(spark, tmp_path):
    table = str(tmp_path / "current")
    pb.storage.publish(spark.createDataFrame([row("1", "a"), row("2", "b"), row(None, "n")], POSTING_LOG), table)
    batch = spark.createDataFrame([row("1", "newer", T0 + dt.timedelta(days=1)),
                                   row("2", "older", T0 - dt.timedelta(days=1)),
                                   row("3", "new", T0)], POSTING_LOG)
    pb.upsert(spark, table, batch)
    once = sorted(map(tuple, pb.storage.read_current(spark, table, POSTING_LOG).select(*STAGED_COLUMNS).collect()),
                  key=repr)
    pb.upsert(spark, table, batch)
    twice = sorted(map(tuple, pb.storage.read_current(spark, table, POSTING_LOG).select(*STAGED_COLUMNS).collect()),
                   key=repr)
    assert once == twice
    assert {r[0]: r[7] for r in once} == {"1": "newer", "2": "b", "3": "new", None: "n"}
