"""Log history jobs against brute-force pandas versions over the sf0.01 log.

The brute-force versions follow the definitions literally (restage the log
for every day, rescan every seven-day window, walk every posting's rows in
order), which is what the Spark plans avoid doing.
"""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
import pytest

from skillscan.operators import history as hi
from skillscan.plans import log_reports as lr
from skillscan.schemas import POSTING_LOG
from skillscan.sources.tables import read_table
from skillscan.sources.tables import table_path

ORDER = ["loaded_at", "source_file", "result_pos", "search_keyword"]
CONTENT = ["title", "company", "location", "salary_min", "salary_max", "description"]


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def log(tables):
    return pd.read_parquet(table_path(tables, "posting_log"))


@pytest.fixture(scope="module")
def terms(tables):
    t = pd.read_parquet(table_path(tables, "skill_terms"))
    return t[t["reported"]].sort_values("ordinal")[["term", "label", "ordinal"]].to_records(index=False)


def _file_day(name):
    m = re.search(r"data/raw/(\d{4}-\d{2}-\d{2})", name or "")
    return dt.date.fromisoformat(m.group(1)) if m else None


def _pct(n, total):
    return float(f"{n / total * 100:.1f}") if total else 0.0


def _mentions(text, term):
    return text is not None and term in text.lower()


def test_snapshot_backfill_matches_restaging_every_day(spark, tables, log, terms):
    got = {(r["day"], r["label"]): (r["rank"], r["count"], r["pct"], r["total"])
           for r in lr.snapshot_backfill(spark, tables).collect()}
    days = pd.to_datetime(log["loaded_at"]).dt.date
    want = {}
    for day in pd.date_range(days.min(), days.max()).date:
        upto = log[days <= day].sort_values(ORDER, ascending=False, na_position="last")
        staged = upto.drop_duplicates("job_id", keep="first")
        total = len(staged)
        counts = [(label, ordinal, int(sum(_mentions(d, term) for d in staged["description"])))
                  for term, label, ordinal in terms]
        for rank, (label, _, count) in enumerate(sorted(counts, key=lambda c: (-c[2], c[1])), start=1):
            want[(day, label)] = (rank, count, _pct(count, total), total)
    assert got == want


def test_rolling_shares_match_rescanning_each_window(spark, tables, log, terms):
    got = {(r["day"], r["label"]): (r["count"], r["postings"], r["pct"])
           for r in lr.rolling_7day_shares(spark, tables).collect()}
    rows = log[log["job_id"].notna()].assign(day=log["source_file"].map(_file_day))
    rows = rows[rows["day"].notna()]
    want = {}
    for day in sorted(set(rows["day"])):
        window = rows[(rows["day"] >= day - dt.timedelta(days=6)) & (rows["day"] <= day)]
        postings = window["job_id"].nunique()
        for term, label, _ in terms:
            hit = window[window["description"].map(lambda d, t=term: _mentions(d, t))]
            count = hit["job_id"].nunique()
            want[(day, label)] = (count, postings, _pct(count, postings))
    assert got == want


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_change_history_matches_walking_each_posting(spark, tables, log, reuse):
    """The result does not depend on whether the two branches of the plan share a shuffle."""
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    result = hi.posting_change_history(read_table(spark, tables, "posting_log"))
    got = sorted((r["job_id"], r["version"], r["valid_from"], r["valid_to"], r["description"])
                 for r in result.collect())
    spark.conf.set("spark.sql.exchange.reuse", before)
    want = []
    rows = log[log["job_id"].notna()].sort_values(["job_id", *ORDER])
    for job_id, part in rows.groupby("job_id", sort=False):
        starts, prev = [], None
        for rec in part.itertuples(index=False):
            content = tuple(None if pd.isna(getattr(rec, c)) else getattr(rec, c) for c in CONTENT)
            if prev is None or content != prev:
                starts.append((rec.loaded_at.to_pydatetime(), rec.description if isinstance(rec.description, str) else None))
            prev = content
        for i, (start, text) in enumerate(starts):
            end = starts[i + 1][0] if i + 1 < len(starts) else None
            want.append((job_id, i + 1, start, end, text))
    assert got == sorted(want)


def test_change_history_orders_sightings_without_their_texts(spark, tables):
    """Windows shuffle and sort every sighting, so descriptions stay out of them."""

    def nodes(plan):
        yield plan
        for i in range(plan.children().size()):
            yield from nodes(plan.children().apply(i))

    plan = hi.posting_change_history(read_table(spark, tables, "posting_log"))._jdf.queryExecution().optimizedPlan()
    windows = [n.schema().catalogString() for n in nodes(plan) if n.nodeName() == "Window"]
    assert windows and not [w for w in windows if "description" in w]


def test_change_history_of_odd_rows(spark):
    """NULL and empty texts differ, copies of a row add nothing, and a change may fall between two hours."""
    at = [dt.datetime(2026, 3, 1, 5, 10), dt.datetime(2026, 3, 1, 5, 50), dt.datetime(2026, 3, 1, 6, 0), dt.datetime(2026, 3, 2, 5, 0)]
    seen = [("a", at[0], None), ("a", at[1], ""), ("a", at[2], ""), ("a", at[3], None), ("a", at[3], None),
            ("b", at[1], "x"), ("b", at[2], "y"), ("b", at[3], "x"), (None, at[0], "x"), ("", at[0], "x")]
    rows = [(job, "t", None, None, 0.0 if i % 2 else -0.0, None, None, text, "k", "p", when, "f", 0)
            for i, (job, when, text) in enumerate(seen)]
    log = spark.createDataFrame(rows, POSTING_LOG)
    got = sorted(tuple(r) for r in hi.posting_change_history(log).collect())
    assert got == [("", 1, at[0], None, "x"), ("a", 1, at[0], at[1], None), ("a", 2, at[1], at[3], ""), ("a", 3, at[3], None, None),
                   ("b", 1, at[1], at[2], "x"), ("b", 2, at[2], at[3], "y"), ("b", 3, at[3], None, "x")]


def test_stale_reload_winners_match_definition(spark, tables, log):
    got = {r["job_id"]: (r["winner_file"], r["winner_day"], r["newest_day"])
           for r in lr.stale_reload_winners(spark, tables).collect()}
    staged = log.sort_values(ORDER, ascending=False, na_position="last").drop_duplicates("job_id", keep="first")
    newest = log[log["job_id"].notna()].assign(day=log["source_file"].map(_file_day)).groupby("job_id")["day"].max()
    want = {}
    for rec in staged[staged["job_id"].notna()].itertuples(index=False):
        day = _file_day(rec.source_file)
        if day is not None and day < newest[rec.job_id]:
            want[rec.job_id] = (rec.source_file, day, newest[rec.job_id])
    assert got == want
