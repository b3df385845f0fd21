"""Reports over the posting log, the fetch log, the search lists and published snapshots.

Each job takes the table folder and returns a DataFrame; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillscan.operators import fetching as fe
from skillscan.operators import history as hi
from skillscan.operators import snapshots as sn
from skillscan.operators.flags import Vocabulary
from skillscan.operators.staging import latest_rows
from skillscan.plans.skill_reports import RANK_SKILLS_SQL, STAGED_POSTINGS_CTE, _ranked
from skillscan.sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posting_log")


def _vocab(spark: SparkSession, tables_dir: str) -> Vocabulary:
    return Vocabulary.from_table(read_table(spark, tables_dir, "skill_terms"))


def new_postings_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.new_postings_per_day(_log(spark, tables_dir))


def distinct_postings_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.distinct_postings_approx(_log(spark, tables_dir))


def keyword_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.keyword_overlap(_log(spark, tables_dir))


def promoted_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.promoted_postings(_log(spark, tables_dir))


def late_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.late_loads(_log(spark, tables_dir))


def reloaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.reloaded_files(_log(spark, tables_dir))


def daily_load_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.daily_load_volume(_log(spark, tables_dir))


def posting_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.posting_lifetimes(_log(spark, tables_dir))


def posting_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.posting_change_history(_log(spark, tables_dir))


def stale_reload_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = _log(spark, tables_dir)
    return hi.stale_reload_winners(log, latest_rows(log))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.exact_duplicate_rows(_log(spark, tables_dir))


def rolling_7day_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.rolling_shares(_log(spark, tables_dir), _vocab(spark, tables_dir))


def company_name_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.company_name_keys(_log(spark, tables_dir))


def keyword_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.keyword_collisions(read_table(spark, tables_dir, "search_keywords"))


def search_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.search_grid(read_table(spark, tables_dir, "search_keywords"),
                          read_table(spark, tables_dir, "search_places"))


def _attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_attempts")


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.fetch_outcomes(_attempts(spark, tables_dir))


def failed_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs still failing after all retries; a scheduler marks the day failed when any exist."""
    return fe.failed_searches(fe.run_outcomes(_attempts(spark, tables_dir)))


def fetch_retry_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.fetch_retry_summary(_attempts(spark, tables_dir))


def fetch_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.fetch_latency_quantiles(_attempts(spark, tables_dir))


def fetch_landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.landing_reconciliation(fe.run_outcomes(_attempts(spark, tables_dir)),
                                     read_table(spark, tables_dir, "landing_files"))


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshot_history")


def scan_snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.snapshot_skills(_history(spark, tables_dir))


def results_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.results_summary(_history(spark, tables_dir))


def snapshot_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.snapshot_trend(_history(spark, tables_dir))


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.snapshot_diff(_ranked(spark, tables_dir), _history(spark, tables_dir))


def snapshot_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.ranking_by_day(_log(spark, tables_dir), _vocab(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views under their
# names), written independently of the DataFrame plans; the tests compare.

# The date that follows 'data/raw/' in a landing file name.
FILE_DAY_SQL = r"TRY_CAST(NULLIF(regexp_extract(source_file, 'data/raw/(\d{4}-\d{2}-\d{2})', 1), '') AS DATE)"

NEW_POSTINGS_PER_DAY_SQL = f"""
WITH sightings AS (
    SELECT DISTINCT job_id, {FILE_DAY_SQL} AS day FROM posting_log WHERE job_id IS NOT NULL
),
dated AS (SELECT * FROM sightings WHERE day IS NOT NULL),
firsts AS (SELECT job_id, min(day) AS first_day FROM dated GROUP BY job_id)
SELECT d.day, count(*) AS seen, count_if(d.day = f.first_day) AS new_postings,
       count(*) - count_if(d.day = f.first_day) AS returning
FROM dated d JOIN firsts f USING (job_id)
GROUP BY d.day"""

LATE_LOADS_SQL = f"""
WITH files AS (
    SELECT source_file, {FILE_DAY_SQL} AS file_day, min(loaded_at) AS first_loaded
    FROM posting_log GROUP BY source_file
)
SELECT source_file, file_day, first_loaded,
       CAST(date_diff('day', file_day, CAST(first_loaded AS DATE)) AS INTEGER) AS delay_days
FROM files WHERE date_diff('day', file_day, CAST(first_loaded AS DATE)) >= 2"""

RELOADED_FILES_SQL = """
SELECT source_file, count(DISTINCT CAST(loaded_at AS DATE)) AS load_days,
       min(CAST(loaded_at AS DATE)) AS first_load_day, max(CAST(loaded_at AS DATE)) AS last_load_day
FROM posting_log GROUP BY source_file HAVING count(DISTINCT CAST(loaded_at AS DATE)) > 1"""

DAILY_LOAD_VOLUME_SQL = """
SELECT CAST(loaded_at AS DATE) AS day, count(*) AS rows, count(DISTINCT source_file) AS files,
       count(DISTINCT job_id) AS postings, count_if(job_id IS NULL) AS null_ids
FROM posting_log GROUP BY 1"""

POSTING_LIFETIMES_SQL = f"""
SELECT job_id, min({FILE_DAY_SQL}) AS first_day, max({FILE_DAY_SQL}) AS last_day,
       count(DISTINCT {FILE_DAY_SQL}) AS days_seen,
       count(DISTINCT (source_file, result_pos, search_keyword)) AS sightings,
       count(DISTINCT (search_keyword, search_location)) AS searches
FROM posting_log WHERE job_id IS NOT NULL GROUP BY job_id"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT job_id, source_file, result_pos, search_keyword, loaded_at, count(*) AS copies
FROM posting_log
GROUP BY job_id, title, company, location, salary_min, salary_max, created_date, description,
         search_keyword, search_location, loaded_at, source_file, result_pos
HAVING count(*) > 1"""

KEYWORD_OVERLAP_SQL = """
WITH pairs AS (SELECT DISTINCT job_id, search_keyword FROM posting_log WHERE job_id IS NOT NULL)
SELECT a.search_keyword AS keyword_a, b.search_keyword AS keyword_b, count(*) AS shared
FROM pairs a JOIN pairs b ON a.job_id = b.job_id AND a.search_keyword < b.search_keyword
GROUP BY 1, 2"""

SEARCH_GRID_SQL = """
SELECT k.keyword AS search_keyword, p.place AS search_location
FROM search_keywords k JOIN search_places p ON k.active"""

RUN_OUTCOMES_CTE = """
attempts AS (SELECT DISTINCT * FROM fetch_attempts),
runs AS (
    SELECT run_date, search_keyword, search_location, count(DISTINCT attempt_id) AS attempts,
           arg_max_null(status, (attempt, requested_at)) AS last_status,
           count(DISTINCT CASE WHEN status IS NULL THEN attempt_id END) AS connection_errors
    FROM attempts GROUP BY run_date, search_keyword, search_location
),
outcomes AS (
    SELECT *, coalesce(last_status BETWEEN 200 AND 299, false) AS ok FROM runs
)"""

FETCH_OUTCOMES_SQL = f"""
WITH {RUN_OUTCOMES_CTE}
SELECT run_date, search_keyword, search_location, attempts, CAST(last_status AS INTEGER) AS last_status, ok
FROM outcomes"""

FAILED_SEARCHES_SQL = f"""
WITH {RUN_OUTCOMES_CTE}
SELECT run_date, search_keyword, search_location, CAST(last_status AS INTEGER) AS status, attempts
FROM outcomes WHERE NOT ok"""

FETCH_RETRY_SUMMARY_SQL = f"""
WITH {RUN_OUTCOMES_CTE}
SELECT run_date, count(*) AS searches,
       count_if(ok AND attempts = 1) AS ok_first_try,
       count_if(ok AND attempts > 1) AS ok_after_retry,
       count_if(NOT ok) AS failed,
       sum(attempts)::BIGINT AS attempts,
       sum(connection_errors)::BIGINT AS connection_errors
FROM outcomes GROUP BY run_date"""

FETCH_LANDING_RECONCILIATION_SQL = f"""
WITH {RUN_OUTCOMES_CTE},
names AS (SELECT DISTINCT source_file FROM landing_files),
span AS (
    SELECT min(TRY_CAST(substr(source_file, 10, 10) AS DATE)) AS lo,
           max(TRY_CAST(substr(source_file, 10, 10) AS DATE)) AS hi
    FROM names
),
expected AS (
    SELECT DISTINCT 'data/raw/' || strftime(run_date, '%Y-%m-%d') || '_' || replace(search_keyword, ' ', '_')
                    || '_' || replace(search_location, ' ', '_') || '.json' AS source_file
    FROM outcomes JOIN span ON run_date BETWEEN span.lo AND span.hi
    WHERE ok
)
SELECT source_file, 'missing_file' AS issue FROM expected
WHERE source_file NOT IN (SELECT source_file FROM names)
UNION ALL
SELECT source_file, 'no_ok_fetch' AS issue FROM names
WHERE source_file NOT IN (SELECT source_file FROM expected)"""

KEYWORD_COLLISIONS_SQL = r"""
WITH active AS (
    SELECT keyword, trim(regexp_replace(replace(lower(keyword), '_', ' '), '\s+', ' ', 'g')) AS normal_form
    FROM search_keywords WHERE active
)
SELECT keyword, normal_form, count(*) OVER (PARTITION BY normal_form) AS group_size
FROM active
QUALIFY count(*) OVER (PARTITION BY normal_form) > 1"""

COMPANY_NAME_KEYS_SQL = r"""
SELECT DISTINCT company,
       rtrim(regexp_replace(trim(regexp_replace(lower(company), '\s+', ' ', 'g')), '(, inc\.| inc\.)$', ''))
           AS company_key
FROM posting_log WHERE company IS NOT NULL"""

PROMOTED_POSTINGS_SQL = """
WITH files AS (
    SELECT job_id, count(DISTINCT source_file) AS files FROM posting_log WHERE job_id IS NOT NULL GROUP BY job_id
),
all_files AS (SELECT count(DISTINCT source_file) AS n FROM posting_log)
SELECT CAST(row_number() OVER (ORDER BY files DESC, job_id) AS INTEGER) AS rank, job_id, files,
       files / all_files.n AS file_share
FROM files, all_files
ORDER BY files DESC, job_id
LIMIT 10"""

SNAPSHOT_SKILLS_CTE = """
documents AS (
    SELECT published_on, document,
           json_extract_string(document, '$.last_updated') AS last_updated,
           CAST(json_extract(document, '$.total_postings') AS BIGINT) AS total_postings,
           CAST(json_extract(document, '$.none_mentioned') AS BIGINT) AS none_mentioned,
           CAST(json_extract(document, '$.none_mentioned_pct') AS DOUBLE) AS none_mentioned_pct
    FROM snapshot_history
),
listed AS (
    SELECT d.*, CAST(s.pos AS INTEGER) AS rank,
           json_extract_string(s.skill, '$.label') AS label,
           CAST(json_extract(s.skill, '$.count') AS BIGINT) AS count,
           CAST(json_extract(s.skill, '$.pct') AS DOUBLE) AS pct
    FROM documents d, unnest(json_extract(d.document, '$.skills[*]')) WITH ORDINALITY AS s(skill, pos)
)"""

SCAN_SNAPSHOT_HISTORY_SQL = f"""
WITH {SNAPSHOT_SKILLS_CTE}
SELECT published_on, last_updated, rank, label, count, pct, total_postings, none_mentioned, none_mentioned_pct
FROM listed"""

SNAPSHOT_TREND_SQL = f"""
WITH {SNAPSHOT_SKILLS_CTE}
SELECT published_on, label, count, pct,
       count - lag(count) OVER (PARTITION BY label ORDER BY published_on) AS count_change,
       pct - lag(pct) OVER (PARTITION BY label ORDER BY published_on) AS pct_change
FROM listed"""

RESULTS_SUMMARY_SQL = f"""
WITH {SNAPSHOT_SKILLS_CTE},
newest AS (SELECT * FROM documents ORDER BY published_on DESC LIMIT 1)
SELECT n.published_on, n.last_updated, n.total_postings, n.none_mentioned, n.none_mentioned_pct,
       CAST(coalesce(json_array_length(n.document, '$.skills'), 0) AS INTEGER) AS tools,
       l.label AS top_label, l.pct AS top_pct
FROM newest n LEFT JOIN listed l ON l.published_on = n.published_on AND l.rank = 1"""

SNAPSHOT_DIFF_SQL = f"""
WITH {SNAPSHOT_SKILLS_CTE},
now AS ({RANK_SKILLS_SQL}),
prev AS (SELECT label, count AS prev_count, pct AS prev_pct FROM listed
         WHERE published_on = (SELECT max(published_on) FROM snapshot_history))
SELECT coalesce(now.label, prev.label) AS label, now.count, now.pct, prev.prev_count, prev.prev_pct,
       now.count - prev.prev_count AS count_change
FROM now FULL OUTER JOIN prev ON now.label = prev.label"""

STALE_RELOAD_WINNERS_SQL = f"""
WITH {STAGED_POSTINGS_CTE},
newest AS (
    SELECT job_id, max({FILE_DAY_SQL}) AS newest_day FROM posting_log WHERE job_id IS NOT NULL GROUP BY job_id
),
winners AS (
    SELECT job_id, source_file AS winner_file, {FILE_DAY_SQL} AS winner_day FROM staged WHERE job_id IS NOT NULL
)
SELECT w.job_id, w.winner_file, w.winner_day, n.newest_day
FROM winners w JOIN newest n USING (job_id)
WHERE w.winner_day < n.newest_day"""

POSTING_CHANGE_HISTORY_SQL = """
WITH ordered AS (
    SELECT job_id, loaded_at, source_file, result_pos, search_keyword, description,
           (title, company, location, salary_min, salary_max, description) AS content,
           lag((title, company, location, salary_min, salary_max, description)) OVER w AS previous,
           row_number() OVER w AS n
    FROM posting_log
    WHERE job_id IS NOT NULL
    WINDOW w AS (PARTITION BY job_id ORDER BY loaded_at, source_file, result_pos, search_keyword)
),
starts AS (SELECT * FROM ordered WHERE n = 1 OR content IS DISTINCT FROM previous)
SELECT job_id,
       CAST(row_number() OVER v AS INTEGER) AS version,
       loaded_at AS valid_from,
       lead(loaded_at) OVER v AS valid_to,
       description
FROM starts
WINDOW v AS (PARTITION BY job_id ORDER BY loaded_at, source_file, result_pos, search_keyword)"""

ROLLING_7DAY_SHARES_SQL = f"""
WITH reported AS (SELECT term, label FROM skill_terms WHERE reported),
dated AS (
    SELECT job_id, {FILE_DAY_SQL} AS day, description FROM posting_log WHERE job_id IS NOT NULL
),
days AS (SELECT DISTINCT day FROM dated WHERE day IS NOT NULL),
windowed AS (
    SELECT d.day, x.job_id, x.description
    FROM days d JOIN dated x ON x.day BETWEEN d.day - INTERVAL 6 DAY AND d.day
),
totals AS (SELECT day, count(DISTINCT job_id) AS postings FROM windowed GROUP BY day),
counts AS (
    SELECT t.day, r.label, t.postings,
           (SELECT count(DISTINCT w.job_id) FROM windowed w
            WHERE w.day = t.day AND contains(lower(w.description), r.term)) AS n
    FROM totals t JOIN reported r ON TRUE
)
SELECT day, label, n AS count, postings, CAST(printf('%.1f', (n::DOUBLE / postings) * 100) AS DOUBLE) AS pct
FROM counts"""

SNAPSHOT_BACKFILL_SQL = """
WITH reported AS (SELECT term, label, ordinal FROM skill_terms WHERE reported),
days AS (
    SELECT CAST(unnest(generate_series(min(CAST(loaded_at AS DATE)), max(CAST(loaded_at AS DATE)), INTERVAL 1 DAY))
                AS DATE) AS day
    FROM posting_log
),
staged AS (
    SELECT d.day, p.job_id, p.description
    FROM days d JOIN posting_log p ON CAST(p.loaded_at AS DATE) <= d.day
    QUALIFY row_number() OVER (
        PARTITION BY d.day, p.job_id
        ORDER BY p.loaded_at DESC NULLS LAST, p.source_file DESC NULLS LAST,
                 p.result_pos DESC NULLS LAST, p.search_keyword DESC NULLS LAST) = 1
),
totals AS (SELECT day, count(*) AS total FROM staged GROUP BY day),
counts AS (
    SELECT t.day, r.label, r.ordinal, t.total,
           (SELECT count(*) FROM staged s WHERE s.day = t.day AND contains(lower(s.description), r.term)) AS count
    FROM totals t JOIN reported r ON TRUE
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY count DESC, ordinal) AS INTEGER) AS rank,
       label, count, CAST(printf('%.1f', (count::DOUBLE / total) * 100) AS DOUBLE) AS pct, total
FROM counts"""
