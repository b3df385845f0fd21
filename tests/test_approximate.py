"""Sketch-based jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import bisect

import pytest

from skillscan.plans import log_reports as lr
from skillscan.plans import skill_reports as sr
from support import duck


def _rank_ok(value, values, q):
    """value is one of the sorted values with a rank within q*n +- (0.01*n + 1)."""
    n = len(values)
    lo, hi = bisect.bisect_left(values, value), bisect.bisect_right(values, value)
    if lo == hi:
        return False
    slack = 0.01 * n + 1
    return lo + 1 <= q * n + slack and hi >= q * n - slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_postings_within_five_percent(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = {r["day"]: r["postings"] for r in lr.distinct_postings_approx(spark, tables).collect()}
    exact = dict(duck(tables).sql(rf"""
        SELECT TRY_CAST(regexp_extract(source_file, 'data/raw/(\d{{4}}-\d{{2}}-\d{{2}})', 1) AS DATE) AS day,
               count(DISTINCT job_id)
        FROM posting_log GROUP BY 1 HAVING day IS NOT NULL""").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_quantiles_within_rank_bounds(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    con = duck(tables)
    values = {}
    for loc, ms in con.sql("""
            SELECT search_location, elapsed_ms FROM (SELECT DISTINCT * FROM fetch_attempts)
            WHERE elapsed_ms IS NOT NULL""").fetchall():
        values.setdefault(loc, []).append(float(ms))
    rows = lr.fetch_latency_quantiles(spark, tables).collect()
    assert {r["search_location"] for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[r["search_location"]])
        assert r["attempts"] == len(vals)
        assert _rank_ok(r["p50_ms"], vals, 0.5) and _rank_ok(r["p95_ms"], vals, 0.95)


def test_salary_quantiles_within_rank_bounds(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    con = duck(tables)
    mids = {}
    for label, mid in con.sql(f"""
            WITH {sr.STAGED_POSTINGS_CTE}
            SELECT r.label, (s.salary_min + s.salary_max) / 2
            FROM reported r JOIN staged s ON contains(lower(s.description), r.term)
            WHERE s.salary_min IS NOT NULL AND s.salary_max IS NOT NULL""").fetchall():
        mids.setdefault(label, []).append(mid)
    rows = sr.salary_quantiles_approx(spark, tables).collect()
    assert {r["label"] for r in rows} == set(mids)
    for r in rows:
        vals = sorted(mids[r["label"]])
        assert r["postings"] == len(vals)
        assert _rank_ok(r["p50"], vals, 0.5) and _rank_ok(r["p90"], vals, 0.9)
