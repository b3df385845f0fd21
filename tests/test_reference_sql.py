"""Every job that has reference SQL returns exactly what the SQL returns.

Jobs over the raw logs run over the sf0.01 tables and over the odd tables,
which carry NULL ids, repeated rows, repeated keys and other awkward values.
Jobs over the staged postings, and the version history, which also walks
rows in load order, run over sf0.001 and sf0.01: the odd log holds rows that
tie on every ordering column yet differ in content, where either order is
right, so on it staging is checked by its own rules instead
(test_staging_keeps_a_latest_row).
"""

from __future__ import annotations

import pytest
from skillscan.plans import skill_reports as sr
from skillscan.schemas import STAGED_COLUMNS
from support import duck


def test_staging_keeps_a_latest_row(spark, data_dir):
    """On the odd log: one row per id (NULL one group), each a log row with the greatest order key."""
    tables = f"{data_dir}/odd"
    con = duck(tables)
    staged = [tuple(r) for r in sr.latest_postings(spark, tables).collect()]
    ids = [r[0] for r in staged]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r[0] for r in con.sql("SELECT DISTINCT job_id FROM posting_log").fetchall()}
    best = dict(con.sql("""
        SELECT job_id, max(loaded_at) FROM posting_log GROUP BY job_id""").fetchall())
    log_rows = set(con.sql(f"SELECT {', '.join(STAGED_COLUMNS)} FROM posting_log").fetchall())
    for row in staged:
        assert row in log_rows
        assert row[10] == best[row[0]]
