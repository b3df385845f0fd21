"""Data checks, the published snapshot and the jobs that keep tables current.

The daily refresh stages the whole log, writes the staged postings and skill
flags tables, checks job_id on both and only then replaces the published
snapshot.  Every table is a versioned folder (``sources.storage``): a new
version becomes visible only once complete, so readers never see a half
written table and a failed run leaves the previous snapshot in place.
"""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skillscan.operators import flags as fl
from skillscan.operators import quality as qa
from skillscan.operators import snapshots as sn
from skillscan.operators.staging import latest_postings as stage
from skillscan.operators.staging import latest_rows
from skillscan.plans import landing_jobs as lj
from skillscan.plans.skill_reports import RANK_SKILLS_SQL, SKILL_SHARES_SQL, STAGED_POSTINGS_CTE
from skillscan.schemas import FLAG_ATTRIBUTES, LOG_COLUMNS, POSTING_LOG, SNAPSHOT, STAGED_COLUMNS
from skillscan.sources import storage
from skillscan.sources.tables import read_table

log = logging.getLogger(__name__)

STAGED_SCHEMA = StructType([POSTING_LOG[c] for c in STAGED_COLUMNS])


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posting_log")


# ---------------------------------------------------------------------------
# Data checks


def _reported(failing: DataFrame, check: str) -> DataFrame:
    """Store the rows that fail a check, and log the check as failed when there are any."""
    spark = failing.sparkSession
    path = storage.new_work_dir(spark, check)
    failing.write.parquet(path)
    stored = spark.read.schema(failing.schema).parquet(path)
    count = stored.count()
    if count:
        log.error("check %s failed: %d rows", check, count)
    return stored


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows whose job_id is NULL (at most one); the check passes when empty."""
    return _reported(qa.check_not_null(stage(_log(spark, tables_dir))), "job_id-not-null")


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL job_ids occurring more than once among the staged rows, with their count."""
    return _reported(qa.check_unique(stage(_log(spark, tables_dir))), "job_id-unique")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null and unique checks on job_id of the staged postings and the skill flags."""
    vocab = fl.Vocabulary.from_table(read_table(spark, tables_dir, "skill_terms"))
    staged = stage(_log(spark, tables_dir))
    return qa.quality_report({"staged_postings": staged,
                              "skill_flags": fl.skill_flags(staged, vocab)})


# ---------------------------------------------------------------------------
# The published snapshot


def _as_of(log_df: DataFrame, as_of) -> date:
    """The given date, else the day of the newest load in the log (today when it is empty)."""
    if as_of is not None:
        return as_of if isinstance(as_of, date) else date.fromisoformat(str(as_of))
    newest = log_df.agg(F.max("loaded_at")).first()[0]
    return newest.date() if newest is not None else date.today()


def build_snapshot(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The results document row for the whole log, as of ``as_of``."""
    log_df = _log(spark, tables_dir)
    vocab = fl.Vocabulary.from_table(read_table(spark, tables_dir, "skill_terms"))
    flags = fl.latest_flags(log_df, vocab, keep=["job_id"])
    return sn.snapshot_from_flags(flags, vocab, _as_of(log_df, as_of))


def read_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The currently published snapshot; no row when nothing is published yet."""
    return storage.read_current(spark, snapshot_dir, SNAPSHOT, fmt="json")


def refresh_from_log(spark: SparkSession, log_df: DataFrame, vocab: fl.Vocabulary, as_of,
                     publish_dir: str) -> DataFrame:
    """Stage, flag, check and publish; raise DataCheckError before publishing on a failed check.

    Layout of ``publish_dir``: ``staged_postings``, ``skill_flags``,
    ``checks``, ``snapshot`` and its ``summary``, each a versioned table.  The staged and flag
    tables are written first and checked as written, so the checks see
    exactly what downstream readers would.  The snapshot document is
    replaced only when every check passed.
    """
    as_of = _as_of(log_df, as_of)
    staged_dir = f"{publish_dir}/staged_postings"
    flags_dir = f"{publish_dir}/skill_flags"
    version = storage.publish(stage(log_df), staged_dir)
    staged = storage.read_current(spark, staged_dir, STAGED_SCHEMA, before=version + 1)
    storage.publish(fl.skill_flags(staged, vocab), flags_dir, version=version)
    flags = spark.read.parquet(storage.version_path(flags_dir, version))

    report = qa.quality_report({"staged_postings": staged, "skill_flags": flags})
    storage.publish(report, f"{publish_dir}/checks", version=version)
    report = spark.read.parquet(storage.version_path(f"{publish_dir}/checks", version))
    qa.require_passed(report)

    snapshot = sn.snapshot_from_flags(flags, vocab, as_of)
    storage.publish(snapshot.coalesce(1), f"{publish_dir}/snapshot", version=version, fmt="json")
    published = read_snapshot(spark, f"{publish_dir}/snapshot")
    storage.publish(sn.summary(published).coalesce(1), f"{publish_dir}/summary", version=version, fmt="json")
    log.info("published snapshot version %d as of %s", version, as_of)
    return published


def refresh_snapshot(spark: SparkSession, tables_dir: str, as_of=None, publish_dir: str | None = None) -> DataFrame:
    """Daily refresh over the whole log of ``tables_dir``.

    Returns the published snapshot.  When a data check fails, DataCheckError
    is raised and the snapshot published before stays.
    """
    publish_dir = publish_dir or storage.new_work_dir(spark, "published")
    vocab = fl.Vocabulary.from_table(read_table(spark, tables_dir, "skill_terms"))
    return refresh_from_log(spark, _log(spark, tables_dir), vocab, as_of, publish_dir)


def daily_refresh(spark: SparkSession, tables_dir: str, load_time: datetime | None = None, as_of=None,
                  work_dir: str | None = None, landing_dir: str | None = None) -> DataFrame:
    """Load the landing folder into the log, then refresh the snapshot from the whole log.

    ``landing_dir`` is a landed folder to load instead of the landing table.
    ``work_dir`` holds ``loads`` (appended log folders), ``quarantine`` and
    the published tables.  A load is written under its load time, so a rerun
    after a failure rewrites the same load instead of appending it twice.
    """
    work_dir = work_dir or storage.new_work_dir(spark, "daily")
    load_time = load_time or lj.default_load_time(spark, tables_dir)
    loads_dir = f"{work_dir}/loads"
    lj.load_landed_files(spark, tables_dir, loads_dir=loads_dir, quarantine_dir=f"{work_dir}/quarantine",
                         load_time=load_time, landing_dir=landing_dir)
    whole_log = lj.read_log(spark, lj.log_paths(tables_dir, loads_dir))
    vocab = fl.Vocabulary.from_table(read_table(spark, tables_dir, "skill_terms"))
    publish_dir = f"{work_dir}/published"
    return refresh_from_log(spark, whole_log, vocab, as_of or load_time.date(), publish_dir)


def _unless_stopped(spark: SparkSession, refresh, tables_dir: str) -> DataFrame:
    try:
        return refresh(spark, tables_dir)
    except qa.DataCheckError as error:
        log.error("nothing published: %s", error)
        return spark.createDataFrame([], SNAPSHOT)


def refresh_snapshot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What ``refresh_snapshot`` publishes; no row when a data check stops it."""
    return _unless_stopped(spark, refresh_snapshot, tables_dir)


def daily_refresh_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What ``daily_refresh`` publishes; no row when a data check stops it."""
    return _unless_stopped(spark, daily_refresh, tables_dir)


# ---------------------------------------------------------------------------
# Current postings and the compacted log


def upsert(spark: SparkSession, table_dir: str, batch: DataFrame) -> int:
    """Merge log rows into a current-postings table keyed by job_id; returns the new version.

    The merge is staging over the current rows and the batch together: a
    posting's row changes only when a batch row wins over it, and merging
    the same batch again gives the same rows.  It is one shuffle on job_id,
    with the per-task group limit applied before it.  The lineage columns
    stay in the table because later merges break load-time ties with them.
    """
    current = storage.read_current(spark, table_dir, POSTING_LOG)
    merged = latest_rows(current.unionByName(batch.select(*LOG_COLUMNS)))
    return storage.publish(merged, table_dir)


def upsert_current_postings(spark: SparkSession, tables_dir: str, table_dir: str | None = None,
                            load_time: datetime | None = None) -> DataFrame:
    """Merge the landing folder's postings into the current-postings table.

    A table that does not exist yet is seeded with the staged log.  Returns
    the table after the merge with the eleven staged columns.
    """
    table_dir = table_dir or storage.new_work_dir(spark, "current_postings")
    if storage.current_version(spark, table_dir) is None:
        storage.publish(latest_rows(_log(spark, tables_dir)), table_dir)
    load_time = load_time or lj.default_load_time(spark, tables_dir)
    upsert(spark, table_dir, lj.batch_rows(spark, tables_dir, load_time))
    return storage.read_current(spark, table_dir, POSTING_LOG).select(*STAGED_COLUMNS)


def compact_posting_log(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write the log without exact repeated rows as a new version and read it back.

    Readers of the versioned folder keep the previous version until the new
    one is complete.  Rows differing in any column, such as a reload with a
    new loaded_at, stay.
    """
    table_dir = table_dir or storage.new_work_dir(spark, "posting_log")
    storage.publish(_log(spark, tables_dir).distinct(), table_dir)
    return storage.read_current(spark, table_dir, POSTING_LOG)


def latest_postings_table(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write the staged postings as a new version of ``table_dir`` and read it back."""
    table_dir = table_dir or storage.new_work_dir(spark, "staged_postings")
    storage.publish(stage(_log(spark, tables_dir)), table_dir)
    return storage.read_current(spark, table_dir, STAGED_SCHEMA)


def skill_flags_table(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write the skill flags of the staged postings as a new version of ``table_dir``."""
    table_dir = table_dir or storage.new_work_dir(spark, "skill_flags")
    vocab = fl.Vocabulary.from_table(read_table(spark, tables_dir, "skill_terms"))
    storage.publish(fl.latest_flags(_log(spark, tables_dir), vocab, keep=FLAG_ATTRIBUTES), table_dir)
    return spark.read.parquet(storage.version_path(table_dir, storage.current_version(spark, table_dir)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the data checks; see skill_reports for the staging.

CHECK_NOT_NULL_SQL = f"""
WITH {STAGED_POSTINGS_CTE}
SELECT job_id, title, company, location, salary_min, salary_max, created_date, description,
       search_keyword, search_location, loaded_at
FROM staged WHERE job_id IS NULL"""

CHECK_UNIQUE_SQL = f"""
WITH {STAGED_POSTINGS_CTE}
SELECT job_id, count(*) AS rows FROM staged WHERE job_id IS NOT NULL GROUP BY job_id HAVING count(*) > 1"""

# As of the day of the newest load, the job's default.
BUILD_SNAPSHOT_SQL = f"""
WITH ranked AS ({RANK_SKILLS_SQL}),
shares AS ({SKILL_SHARES_SQL})
SELECT (SELECT strftime(CAST(max(loaded_at) AS DATE), '%Y-%m-%d') FROM posting_log) AS last_updated,
       (SELECT max(total) FROM shares) AS total_postings,
       (SELECT list({{'label': label, 'count': count, 'pct': pct}} ORDER BY rank) FROM ranked) AS skills,
       (SELECT max(none_mentioned) FROM shares) AS none_mentioned,
       (SELECT max(none_mentioned_pct) FROM shares) AS none_mentioned_pct"""

UPSERT_CURRENT_POSTINGS_SQL = f"""
WITH batch AS ({lj.LOAD_LANDED_FILES_SQL}),
merged AS (SELECT * FROM posting_log UNION ALL BY NAME SELECT * FROM batch)
SELECT job_id, title, company, location, salary_min, salary_max, created_date, description,
       search_keyword, search_location, loaded_at
FROM merged
QUALIFY row_number() OVER (
    PARTITION BY job_id
    ORDER BY loaded_at DESC NULLS LAST, source_file DESC NULLS LAST,
             result_pos DESC NULLS LAST, search_keyword DESC NULLS LAST) = 1"""

STAGED_CHECKS_CTE = f"""
{STAGED_POSTINGS_CTE},
per_id AS (SELECT job_id, count(*) AS n FROM staged GROUP BY job_id),
failures AS (
    SELECT coalesce(sum(CASE WHEN job_id IS NULL THEN n END), 0)::BIGINT AS nulls,
           count_if(job_id IS NOT NULL AND n > 1) AS repeats
    FROM per_id
)"""

QUALITY_REPORT_SQL = f"""
WITH {STAGED_CHECKS_CTE},
checks AS (
    SELECT m.model, 'job_id' AS "column", k.name AS "check",
           CASE k.name WHEN 'not_null' THEN f.nulls ELSE f.repeats END AS failures
    FROM (VALUES ('staged_postings'), ('skill_flags')) AS m(model),
         (VALUES ('not_null'), ('unique')) AS k(name),
         failures f
)
SELECT model, "column", "check", failures, failures = 0 AS passed FROM checks"""

COMPACT_POSTING_LOG_SQL = "SELECT DISTINCT * FROM posting_log"

REFRESH_SNAPSHOT_SQL = f"""
WITH {STAGED_CHECKS_CTE},
snapshot AS ({BUILD_SNAPSHOT_SQL})
SELECT snapshot.* FROM snapshot, failures WHERE failures.nulls + failures.repeats = 0"""
