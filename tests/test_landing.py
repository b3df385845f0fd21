"""Landing documents: validation, flattening, typing and drift checks on built documents.

All documents below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from skillscan.operators import landing as ld
from skillscan.plans import landing_jobs as lj
from skillscan.schemas import FETCH_ATTEMPTS, LANDING_FILES
from skillscan.sources.landing import add_documents, scan_landing_folder

T0 = dt.datetime(2026, 6, 1, 8, 0, 0)


def _doc(results, keyword="data engineer", location="Remote", **response):
    return json.dumps({"search_keyword": keyword, "search_location": location,
                       "response": {"count": response.get("count", len(results)), "results": results}},
                      indent=2)


def _landing(spark, rows):
    return spark.createDataFrame(rows, LANDING_FILES)


def test_folder_keeps_the_latest_write_of_each_name(spark):
    name = "data/raw/2026-06-01_data_engineer_Remote.json"
    landing = _landing(spark, [(1, name, T0, "a"), (2, name, T0 + dt.timedelta(hours=1), "b"),
                               (3, name, T0 + dt.timedelta(hours=1), "c"),
                               (4, "data/raw/2026-06-01_x_Remote.json", T0, "d")])
    got = {r["source_file"]: (r["file_id"], r["content"], r["writes"])
           for r in ld.landing_folder(landing).collect()}
    assert got[name] == (3, "c", 3)
    assert got["data/raw/2026-06-01_x_Remote.json"] == (4, "d", 1)


def test_invalid_documents_are_quarantined_with_a_reason(spark):
    good = _doc([{"id": "1"}])
    rows = [
        (1, "f1", T0, good),
        (2, "f2", T0, good[: len(good) // 2]),  # cut off in the middle
        (3, "f3", T0, json.dumps({"search_keyword": "k", "response": {"results": []}})),
        (4, "f4", T0, json.dumps({"search_keyword": "k", "search_location": "l", "response": {}})),
        (5, "f5", T0, "[1, 2]"),
        (6, "f6", T0, _doc([])),
    ]
    got = {r["file_id"]: r["reason"] for r in ld.quarantine(_landing(spark, rows)).collect()}
    assert got == {2: "not_json", 3: "missing_key", 4: "missing_key", 5: "not_json"}
    counts = ld.load_counts(_landing(spark, rows)).first()
    assert (counts["files"], counts["rows"], counts["invalid"]) == (2, 1, 4)


def test_postings_are_flattened_and_typed(spark):
    results = [
        {"id": 123456789012, "title": "Engineer", "company": {"display_name": "Acme"},
         "location": {"display_name": "Lakeport, OH", "area": ["US", "OH"]},
         "salary_min": 100000, "salary_max": "120000.5", "created": "2026-05-30T03:00:00+02:00",
         "description": "Python and SQL", "extra_key": {"nested": True}},
        {"id": "77", "company": None, "created": "2026-05-30 01:00:00"},
        {"created": "not a date", "description": "café — ☃"},
        {"id": "9", "created": "2026-05-30T01:00:00.123456Z"},
    ]
    landing = _landing(spark, [(1, "data/raw/2026-06-01_data_engineer_Remote.json", T0, _doc(results))])
    rows = sorted(ld.postings_of(landing).collect(), key=lambda r: r["result_pos"])
    assert [r["result_pos"] for r in rows] == [0, 1, 2, 3]
    first = rows[0]
    assert first["job_id"] == "123456789012"
    assert (first["company"], first["location"]) == ("Acme", "Lakeport, OH")
    assert (first["salary_min"], first["salary_max"]) == (100000.0, 120000.5)
    assert first["created_date"] == dt.datetime(2026, 5, 30, 1, 0, 0)
    assert (first["search_keyword"], first["search_location"]) == ("data engineer", "Remote")
    assert rows[1]["job_id"] == "77" and rows[1]["company"] is None
    assert rows[1]["created_date"] == dt.datetime(2026, 5, 30, 1, 0, 0)
    assert rows[2]["job_id"] is None and rows[2]["created_date"] is None
    assert rows[2]["description"] == "café — ☃"
    assert rows[3]["created_date"] == dt.datetime(2026, 5, 30, 1, 0, 0, 123456)

    exploded = ld.explode_results(ld.valid_documents(landing))
    failures = ld.created_parse_failures(exploded).collect()
    assert [(r["result_pos"], r["created"]) for r in failures] == [(2, "not a date")]
    unknown = {r["key_name"]: r["postings"] for r in ld.unknown_keys(exploded).collect()}
    assert unknown == {"extra_key": 1}


def test_truncated_searches_and_key_collisions(spark):
    name = "data/raw/2026-06-01_bi_developer_Remote.json"
    rows = [(1, name, T0, _doc([{"id": "1"}], keyword="bi developer", count=50)),
            (2, name, T0 + dt.timedelta(minutes=5), _doc([{"id": "2"}], keyword="bi_developer")),
            (3, "data/raw/2026-06-01_x_Remote.json", T0, _doc([{"id": "3"}], keyword="x"))]
    landing = _landing(spark, rows)
    collisions = [(r["source_file"], r["searches"], r["writes"]) for r in ld.key_collisions(landing).collect()]
    assert collisions == [(name, 2, 2)]
    truncated = ld.truncated_searches(ld.valid_documents(landing)).collect()
    assert [(r["search_keyword"], r["reported"], r["returned"]) for r in truncated] == [("bi developer", 50, 1)]


def test_landing_folder_round_trip(spark, data_dir, tmp_path):
    """Documents written by land_envelopes load to the same postings as the landing table."""
    from skillscan.sources.landing import scan_landing_folder

    tables = f"{data_dir}/sf0.001"
    landing_dir = str(tmp_path / "landing")
    landed = lj.land_envelopes(spark, tables, landing_dir)
    back = scan_landing_folder(spark, landing_dir)
    assert back.count() == landed.count()
    assert {tuple(r) for r in back.select("source_file", "content").collect()} == {
        tuple(r) for r in lj.folder(spark, tables).select("source_file", "content").collect()}

    load_time = dt.datetime(2026, 7, 1)
    from_folder = lj.load_landed_files(spark, tables, str(tmp_path / "loads_a"), str(tmp_path / "q_a"),
                                       load_time, landing_dir=landing_dir)
    from_table = lj.load_landed_files(spark, tables, str(tmp_path / "loads_b"), str(tmp_path / "q_b"), load_time)
    assert sorted(map(tuple, from_folder.collect()), key=repr) == sorted(map(tuple, from_table.collect()), key=repr)
    # A rerun with the same load time replaces its load instead of appending it again.
    appended = from_table.count()
    lj.load_landed_files(spark, tables, str(tmp_path / "loads_b"), str(tmp_path / "q_b"), load_time)
    assert spark.read.parquet(str(tmp_path / "loads_b")).count() == appended


def test_only_whole_json_documents_load(spark):
    # Made up for the test: text after the object, two joined objects, odd salaries and a numeric date.
    whole = ('{"search_keyword": "k", "search_location": "l", "response": {"results": [{"id": "1", "salary_min": true,'
             ' "salary_max": "12d", "created": 5}, {"id": "2", "salary_min": "7.5", "salary_max": 9, "created": "x"}]}}')
    rows = [(1, "a", whole), (2, "b", whole + " xx"), (3, "c", whole + whole), (4, "d", None), (5, "e", "")]
    docs = spark.createDataFrame(rows, "file_id long, source_file string, content string")
    assert {r.file_id: r.reason for r in ld.quarantine(docs).collect()} == dict.fromkeys([2, 3, 4, 5], "not_json")
    postings = ld.project_postings(ld.explode_results(ld.valid_documents(docs)))
    got = {r.job_id: (r.salary_min, r.salary_max) for r in postings.collect()}
    assert got == {"1": (None, None), "2": (7.5, 9.0)}
    late = ld.created_parse_failures(ld.explode_results(ld.valid_documents(docs))).collect()
    assert [(r.job_id, r.created) for r in late] == [("2", "x")]


def test_loads_within_one_second_both_stay(spark):
    at = dt.datetime(2024, 1, 2, 3, 4, 5)
    assert lj.load_dir("x", at) != lj.load_dir("x", at + dt.timedelta(microseconds=1))


def test_mended_folder_holds_every_served_search_once(spark, tmp_path):
    name = "data/raw/2026-06-01_bi_developer_Remote.json"
    spaced, joined = _doc([{"id": "1"}], "bi developer"), _doc([{"id": "2"}], "bi_developer")
    writes = [(1, name, T0, spaced), (2, name, T0 + dt.timedelta(hours=1), joined),
              # A cut-off write replaced a good one, and one document lies under the wrong day.
              (3, "data/raw/2026-06-01_sql_Remote.json", T0, _doc([], "sql")),
              (4, "data/raw/2026-06-01_sql_Remote.json", T0 + dt.timedelta(hours=1), _doc([], "sql")[:40]),
              (5, "data/raw/2026-06-02_etl_Remote.json", T0, _doc([], "dbt"))]
    _landing(spark, writes).write.parquet(f"{tmp_path}/landing_files.parquet")
    runs = [(1, k) for k in ("bi developer", "bi_developer", "sql", "etl", "etl")] + [(2, "etl"), (3, "etl")]
    rows = [(i, dt.date(2026, 6, day), k, "Remote", 1, 200, T0, 10, None) for i, (day, k) in enumerate(runs)]
    spark.createDataFrame(rows, FETCH_ATTEMPTS).write.parquet(f"{tmp_path}/fetch_attempts.parquet")

    plan = lj.mend_landing_folder(spark, str(tmp_path), f"{tmp_path}/mended").collect()
    assert {(r.run_date.day, r.search_keyword, r.file_id, r.state) for r in plan} == {
        (1, "bi developer", 1, "restored"), (1, "bi_developer", 2, "kept"), (1, "sql", 3, "restored"),
        (1, "etl", None, "request"), (2, "etl", None, "request")}
    assert len(plan) == 5
    landed = {r.source_file: r.content for r in scan_landing_folder(spark, f"{tmp_path}/mended/landing").collect()}
    assert landed == {name: joined, name.replace(".json", "~1.json"): spaced,
                      "data/raw/2026-06-01_sql_Remote~3.json": _doc([], "sql")}
    again = spark.read.parquet(f"{tmp_path}/mended/requests").collect()
    assert sorted((r.run_date.day, r.search_keyword) for r in again) == [(1, "etl"), (2, "etl")]


def test_landing_folder_packs_documents_and_replaces_names(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    names = spark.range(0, 500, 1, 2).select(F.concat(F.lit("n"), "id").alias("source_file"), F.lit("old\n").alias("content"))
    add_documents(names, landing_dir)
    add_documents(names.where("source_file IN ('n1', 'n2')").withColumn("content", F.lit("new")).coalesce(1), landing_dir)
    assert len(list((tmp_path / "landing").rglob("*.parquet"))) == 3
    landed = {r.source_file: r.content for r in scan_landing_folder(spark, landing_dir).collect()}
    assert landed == {f"n{i}": "new" if i in (1, 2) else "old\n" for i in range(500)}
