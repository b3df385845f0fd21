"""Streaming jobs: exactly-once loads across restarts, and state equal to the batch result.

Input files arrive in a folder in steps; each step is followed by a run of
the job with the same work folder, as a daily schedule would do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skillscan.operators import flags as fl
from skillscan.operators import landing as ld
from skillscan.operators import metrics as mt
from skillscan.operators.staging import latest_postings
from skillscan.plans import stream_jobs
from skillscan.schemas import LOG_COLUMNS, POSTING_LOG, STAGED_COLUMNS
from skillscan.sources import storage
from skillscan.sources.tables import read_table
from skillscan.streaming import current as current_table
from skillscan.streaming import totals


def _arrive(df, period, out_dir, parts):
    """Write the rows of the given periods as one new file per period."""
    for value in parts:
        (df.where(period == F.lit(value)).coalesce(1)
           .write.mode("overwrite").parquet(f"{out_dir}/arrival={value}"))


def _rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_incremental_load_is_exactly_once_across_restarts(spark, data_dir, tmp_path):
    landing = read_table(spark, f"{data_dir}/sf0.001", "landing_files")
    day = F.date_format("landed_at", "yyyyMMdd")
    days = sorted(r[0] for r in landing.select(day).distinct().collect())
    landing_dir, work_dir = str(tmp_path / "landing"), str(tmp_path / "work")
    half = len(days) // 2

    _arrive(landing, day, landing_dir, days[:half])
    first = stream_jobs.incremental_load(spark, landing_dir, work_dir, max_files_per_trigger=1)
    expected_first = ld.postings_of(landing.where(day.isin(days[:half])))
    assert first.count() == expected_first.count()

    _arrive(landing, day, landing_dir, days[half:])
    second = stream_jobs.incremental_load(spark, landing_dir, work_dir, max_files_per_trigger=2)
    columns = [c for c in LOG_COLUMNS if c != "loaded_at"]
    assert _rows(second, columns) == _rows(ld.postings_of(landing), columns)

    again = stream_jobs.incremental_load(spark, landing_dir, work_dir)
    assert again.count() == second.count()
    quarantined = spark.read.parquet(f"{work_dir}/quarantine")
    assert quarantined.count() == ld.quarantine(landing).count()


def test_streamed_totals_and_current_postings_equal_batch(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    log = read_table(spark, tables, "posting_log")
    terms = read_table(spark, tables, "skill_terms")
    vocab = fl.Vocabulary.from_table(terms)
    week = F.date_format(F.date_trunc("week", "loaded_at"), "yyyyMMdd")
    weeks = sorted(r[0] for r in log.select(week).distinct().collect())
    log_dir = str(tmp_path / "log")
    totals_dir, current_dir = str(tmp_path / "totals"), str(tmp_path / "current")

    # Later weeks arrive first, so older rows must not displace newer winners.
    order = weeks[::-1]
    _arrive(log, week, log_dir, order[: len(order) // 2])
    stream_jobs.skill_counts(spark, log_dir, terms, totals_dir, max_files_per_trigger=2)
    first = stream_jobs.latest_postings(spark, log_dir, current_dir, max_files_per_trigger=2)
    first_rows = _rows(first, STAGED_COLUMNS)
    # Compact between runs: later reads combine the base with newer changes only.
    last = max(int(n.split("=")[1]) for n in storage.list_names(spark, f"{current_dir}/table/changes"))
    current_table.compact(spark, f"{current_dir}/table", through_batch=last)
    assert _rows(current_table.current_postings(spark, f"{current_dir}/table"), STAGED_COLUMNS) == first_rows
    _arrive(log, week, log_dir, order[len(order) // 2:])
    streamed = stream_jobs.skill_counts(spark, log_dir, terms, totals_dir, max_files_per_trigger=3)
    current = stream_jobs.latest_postings(spark, log_dir, current_dir, max_files_per_trigger=3)

    batch_totals = mt.skill_totals(fl.skill_flags(latest_postings(log), vocab), vocab)
    assert streamed.first().asDict() == batch_totals.first().asDict()
    assert _rows(current, STAGED_COLUMNS) == _rows(latest_postings(log), STAGED_COLUMNS)


def test_batches_keep_no_state_but_their_tables(spark, data_dir, tmp_path, monkeypatch):
    """A late older row changes nothing, and a compacted table counts the same."""
    monkeypatch.setattr(totals, "COMPACT_EVERY", 1)
    tables = f"{data_dir}/sf0.001"
    terms, log_dir = read_table(spark, tables, "skill_terms"), str(tmp_path / "log")
    # Made-up rows: one posting loses its skill in a newer load, which arrives before the older one.
    rows = [(2, "1", "cooking"), (1, "1", "python"), (1, "2", "sql"), (3, None, None)]
    for day, job_id, text in rows:
        values = {"job_id": job_id, "description": text, "loaded_at": dt.datetime(2026, 6, day)}
        spark.createDataFrame([tuple(values.get(c) for c in LOG_COLUMNS)], POSTING_LOG).coalesce(1).write.mode(
            "append").parquet(log_dir)
    counts = stream_jobs.skill_counts(spark, log_dir, terms, str(tmp_path / "totals"), max_files_per_trigger=2).first()
    current = stream_jobs.latest_postings(spark, log_dir, str(tmp_path / "current"), max_files_per_trigger=2)
    assert (counts.python, counts.sql, counts.total, counts.none_mentioned) == (0, 1, 3, 1)
    assert {r.job_id: r.description for r in current.collect()} == {"1": "cooking", "2": "sql", None: None}
    assert not any((tmp_path / job / "checkpoint" / "state").exists() for job in ("totals", "current"))


def test_packed_order_sorts_like_the_winner_order(spark):
    import datetime as dt
    import itertools

    from skillscan.streaming.winners import packed_order, rank

    # Made-up values chosen to stress the encoding: NULLs, text that is a
    # prefix of other text, embedded NUL characters, non-ASCII text and
    # negative or extreme positions.
    times = [None, dt.datetime(2024, 1, 2, 3, 4, 5, 6), dt.datetime(2024, 1, 2, 3, 4, 5, 7)]
    texts = [None, "", "a", "ab", "a\x00", "a\x00b", "é", "z"]
    positions = [None, -2147483648, -1, 0, 7, 2147483647]
    rows = [(i, t, s, p, k) for i, (t, s, p, k) in enumerate(
        itertools.product(times, texts, positions, [None, "ab", "a"]))]
    df = spark.createDataFrame(
        rows, "id INT, loaded_at TIMESTAMP, source_file STRING, result_pos INT, search_keyword STRING")
    packed = dict(df.select("id", packed_order(F.col("loaded_at"), F.col("source_file"),
                                               F.col("result_pos"), F.col("search_keyword"))).collect())
    for a, b in itertools.combinations(rows, 2):
        ra, rb = rank(a[1:]), rank(b[1:])
        pa, pb = packed[a[0]], packed[b[0]]
        assert (ra < rb) == (pa < pb) and (ra == rb) == (pa == pb), (a, b)
