"""The daily run from requests to the published snapshot, against a made-up search service."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from skillscan.operators.flags import Vocabulary
from skillscan.plans import daily_run, landing_jobs, stream_jobs
from skillscan.plans import publishing as pb
from skillscan.schemas import SNAPSHOT
from skillscan.sources import storage

VOCAB = Vocabulary.from_rows([{"term": t, "label": t, "reported": True, "ordinal": i, "position": i}
                              for i, t in enumerate(["python", "sql", "airflow", "snowflake", "dbt"])])
DAY = dt.date(2026, 6, 1)


def service(answers):
    """A transport that answers each keyword with these posting ids; None is a failing search."""
    def transport(row, attempt):
        ids = answers[row["search_keyword"]]
        if ids is None or (attempt == 1 and row["search_keyword"] == "slow"):
            return 503, "busy"
        return 200, json.dumps({"count": len(ids), "results": [{"id": i, "description": "sql and more"} for i in ids]})
    return lambda: transport


def run(spark, work_dir, day, answers):
    grid = spark.createDataFrame([(day, k, "Remote") for k in answers],
                                 "run_date date, search_keyword string, search_location string")
    time = dt.datetime.combine(day, dt.time(6))
    return daily_run.fetch_to_snapshot(grid, service(answers), VOCAB, work_dir, time, delay_s=0)


def test_runs_publish_what_they_can_and_end_as_failed(spark, tmp_path):
    work_dir, later = str(tmp_path / "work"), DAY + dt.timedelta(1)
    report = run(spark, work_dir, DAY, {"data": ["1", "2"], "slow": ["2", "3"], "a b": ["4"], "a_b": ["4"]})
    assert [tuple(r) for r in report.collect()] == [(DAY, 4, 0, 3, 5, 4, True)]

    with pytest.raises(daily_run.RunFailed, match="'gone' in 'Remote'"):
        run(spark, work_dir, later, {"data": ["1", "5"], "gone": None})
    assert [tuple(r) for r in daily_run.read_runs(spark, work_dir).collect()] == [(later, 2, 1, 1, 2, 5, True)]
    published = f"{work_dir}/published"
    assert pb.read_snapshot(spark, f"{published}/snapshot").first().total_postings == 5
    summary = spark.read.json(storage.version_path(f"{published}/summary", 1)).first()
    assert (summary.last_updated, summary.total_postings, summary.top_label) == ("2026-06-02", 5, "sql")

    # The same run again asks nobody, as its answers are stored, and appends nothing twice.
    with pytest.raises(daily_run.RunFailed):
        run(spark, work_dir, later, {"data": None, "gone": None})
    assert daily_run.read_runs(spark, work_dir).first().postings == 2

    with pytest.raises(daily_run.RunFailed, match="nothing published"):
        run(spark, work_dir, DAY + dt.timedelta(2), {"data": [None, "6"]})
    last = daily_run.read_runs(spark, work_dir).first()
    assert (last.staged, last.published) == (7, False)
    assert storage.read_current(spark, f"{published}/snapshot", SNAPSHOT, fmt="json").first().last_updated == "2026-06-02"


def test_landing_folder_is_streamed_once_oldest_first(spark, tmp_path):
    landing_dir, work_dir = str(tmp_path / "landing"), str(tmp_path / "stream")

    def land(keyword, ids, hour):
        fetched = spark.createDataFrame(
            [(DAY, keyword, "Remote", True, json.dumps({"results": [{"id": i} for i in ids]}))],
            "run_date date, search_keyword string, search_location string, ok boolean, body string")
        landing_jobs.land_answers(fetched, landing_dir, dt.datetime(2026, 6, 1, hour))

    def loaded(**options):
        rows = stream_jobs.incremental_folder_load(spark, landing_dir, work_dir, **options)
        return [r.job_id for r in rows.orderBy("loaded_at", "result_pos").collect()]

    land("one", ["1", "2"], 6)
    land("two", ["3"], 7)
    assert loaded(max_files_per_trigger=1) == ["1", "2", "3"]
    land("one", ["4"], 8)
    land("three", ["5"], 9)
    assert loaded(max_files_per_trigger=1) == ["1", "2", "3", "4", "5"]
    assert loaded() == ["1", "2", "3", "4", "5"]
