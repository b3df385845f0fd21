"""Jobs over the landing area: the landing folder, validation, flattening and loads.

Each job takes the table folder holding ``landing_files.parquet`` (one row
per document written by the fetcher) and works on the landing folder as
readers see it: the latest write of every file name.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscan.operators import fetching as fe
from skillscan.operators import landing as ld
from skillscan.schemas import LOG_COLUMNS, POSTING_LOG
from skillscan.sources import storage
from skillscan.sources.landing import add_documents, scan_landing_folder
from skillscan.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


def folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.landing_folder(read_table(spark, tables_dir, "landing_files"))


def land_answers(fetched: DataFrame, landing_dir: str, landed_at: datetime) -> None:
    """Land every good answer of a stored fetch; of searches that share a file name one document is landed."""
    envelopes = fe.build_envelopes(fetched).where("reason IS NULL").select(
        F.xxhash64("search_keyword", "search_location").alias("file_id"), "source_file",
        F.lit(landed_at).cast("timestamp_ntz").alias("landed_at"), "content")
    add_documents(ld.landing_folder(envelopes), landing_dir)


def land_fetched(fetched: DataFrame, landing_dir: str, landed_at: datetime) -> None:
    """Land every good answer of a stored fetch, then raise FailedSearches if searches are left without one.

    The folder can be loaded with ``load_landed_files(landing_dir=...)`` either way.
    """
    land_answers(fetched, landing_dir, landed_at)
    fe.require_fetched(fetched.where("NOT ok"))


def landing_file_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every landed document against the bytes its sender noted; fewer mean it was cut off."""
    files = spark.read.parquet(table_path(tables_dir, "landing_files")).select(
        "file_id", "source_file", F.octet_length("content").cast("long").alias("bytes"))
    notes = spark.read.parquet(table_path(tables_dir, "landing_manifest")).select("file_id", "sent_bytes")
    return files.join(notes, "file_id", "left").withColumn("cut_off", F.col("bytes") < F.col("sent_bytes"))


def land_envelopes(spark: SparkSession, tables_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Write the landing folder, one document per file name, and list what was landed.

    Documents are written byte for byte, and a rerun replaces exactly the names
    it writes and leaves the others (see ``sources.landing``).  Returns per name the winning write and
    the number of writes.
    """
    landing_dir = landing_dir or storage.new_work_dir(spark, "landing")
    written = read_table(spark, tables_dir, "landing_files")
    landed = ld.landing_folder(written)
    add_documents(landed, landing_dir)
    shared = storage.stage(ld.key_collisions(written), "shared-names")
    count = shared.count()
    if count:
        some = [r.source_file for r in shared.select("source_file").orderBy("source_file").limit(20).collect()]
        log.warning("%d file names were written by more than one search: %s", count, ", ".join(some))
    return landed.select("source_file", "file_id", "landed_at", "writes")


def mend_landing_folder(spark: SparkSession, tables_dir: str, mended_dir: str | None = None) -> DataFrame:
    """Bring back usable documents that later writes replaced, and list the searches to request again.

    Writes two folders under ``mended_dir``: ``landing``, which ``load_landed_files`` and ``scan_landing_folder`` read like
    any landing folder, and ``requests``, a Parquet table of searches for ``fetch_searches``.  Returns what became of each search.
    """
    mended_dir = mended_dir or storage.new_work_dir(spark, "mended")
    written = read_table(spark, tables_dir, "landing_files")
    plan = storage.stage(ld.mend_plan(written, read_table(spark, tables_dir, "fetch_attempts")), "mend-plan")
    add_documents(ld.mended_documents(written, plan), f"{mended_dir}/landing")
    plan.where("state = 'request'").select(*fe.RUN).write.mode("overwrite").parquet(f"{mended_dir}/requests")
    return plan


def landing_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.key_collisions(read_table(spark, tables_dir, "landing_files"))


def quarantine_bad_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.quarantine(read_table(spark, tables_dir, "landing_files"))


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.load_counts(folder(spark, tables_dir))


def explode_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    exploded = ld.explode_results(ld.valid_documents(folder(spark, tables_dir)))
    return exploded.select("source_file", F.col("result_pos").cast("int").alias("result_pos"),
                           "search_keyword", "search_location",
                           F.try_variant_get("job", "$.id", "string").alias("id"))


def project_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.project_postings(ld.explode_results(ld.valid_documents(folder(spark, tables_dir))))


def conform_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.postings_of(folder(spark, tables_dir))


def created_date_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.created_parse_failures(ld.explode_results(ld.valid_documents(folder(spark, tables_dir))))


def landing_unknown_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.unknown_keys(ld.explode_results(ld.valid_documents(folder(spark, tables_dir))))


def truncated_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.truncated_searches(ld.valid_documents(folder(spark, tables_dir)))


def landing_posting_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed day: distinct posting ids, those already in the log, and new ones."""
    ids = ld.landed_ids_by_day(ld.valid_documents(folder(spark, tables_dir)))
    known = read_table(spark, tables_dir, "posting_log").select("job_id").where(F.col("job_id").isNotNull())
    seen = ids.join(known.distinct().withColumn("known", F.lit(True)), "job_id", "left")
    return (seen.groupBy("day")
                .agg(F.count(F.lit(1)).alias("postings"), F.count_if(F.col("known")).alias("returning"))
                .withColumn("new_postings", F.col("postings") - F.col("returning")))


# ---------------------------------------------------------------------------
# Loads into the posting log.  The log is the union of its folders: the
# history it started from and a folder of loads, each load in its own
# subfolder named by its load time, so rewriting a load replaces it.


def log_paths(tables_dir: str, loads_dir: str | None) -> list[str]:
    paths = [table_path(tables_dir, "posting_log")]
    return paths + [loads_dir] if loads_dir else paths


def read_log(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The posting log stored under one or more folders, existing ones only."""
    found = [p for p in paths if storage.exists(spark, p)]
    if not found:
        return spark.createDataFrame([], POSTING_LOG)
    # Each folder is read on its own: the load folders carry a partition
    # column (load=...) that a single file or history folder lacks.
    frames = [spark.read.schema(POSTING_LOG).parquet(p).select(*LOG_COLUMNS) for p in found]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def default_load_time(spark: SparkSession, tables_dir: str) -> datetime:
    """A load time after everything known: one second past the newest load or landing."""
    loaded = read_table(spark, tables_dir, "posting_log").agg(F.max("loaded_at")).first()[0]
    landed = read_table(spark, tables_dir, "landing_files").agg(F.max("landed_at")).first()[0]
    newest = max([t for t in (loaded, landed) if t is not None], default=datetime(1970, 1, 1))
    return newest.replace(microsecond=0) + timedelta(seconds=1)


def load_dir(loads_dir: str, load_time: datetime) -> str:
    return f"{loads_dir}/load={load_time.strftime('%Y%m%dT%H%M%S%f')}"


def batch_rows(spark: SparkSession, tables_dir: str, load_time: datetime) -> DataFrame:
    """The rows one batch load appends: every posting of every valid landed document."""
    return ld.stamp(ld.postings_of(folder(spark, tables_dir)), load_time)


def load_landed_files(spark: SparkSession, tables_dir: str, loads_dir: str | None = None,
                      quarantine_dir: str | None = None, load_time: datetime | None = None,
                      landing_dir: str | None = None) -> DataFrame:
    """Daily batch load: validate the landing folder and append its postings to the log.

    The documents come from ``landing_dir`` when given (a folder written by
    ``land_envelopes``), else from the landing table of ``tables_dir``.
    Invalid documents are written to ``quarantine_dir`` with their reason;
    the postings of valid documents are written as one new load folder under
    ``loads_dir``, leaving earlier loads untouched.  Writing the same load
    time again replaces that load, so a retried run never appends twice.
    Returns the appended rows as read back from the log.
    """
    loads_dir = loads_dir or storage.new_work_dir(spark, "loads")
    quarantine_dir = quarantine_dir or storage.new_work_dir(spark, "quarantine")
    load_time = load_time or default_load_time(spark, tables_dir)
    if landing_dir:
        docs = scan_landing_folder(spark, landing_dir)
    else:
        docs = folder(spark, tables_dir)
    return load_documents(docs, loads_dir, quarantine_dir, load_time)


def load_documents(docs: DataFrame, loads_dir: str, quarantine_dir: str, load_time: datetime) -> DataFrame:
    """Append the postings of documents as the load of ``load_time``, set invalid documents aside, return the new rows."""
    spark = docs.sparkSession
    flattened = storage.stage(ld.flatten_documents(docs), "flattened-documents")
    counts = ld.flattened_counts(flattened).first()
    log.info("landing folder: %d valid documents, %d postings, %d invalid",
             counts["files"], counts["rows"], counts["invalid"])
    (flattened.where("reason IS NOT NULL").select("file_id", "source_file", "reason")
     .write.mode("overwrite").parquet(load_dir(quarantine_dir, load_time)))
    target = load_dir(loads_dir, load_time)
    ld.stamp(flattened.where("result_pos IS NOT NULL"), load_time).write.mode("overwrite").parquet(target)
    return spark.read.schema(POSTING_LOG).parquet(target)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views under their
# names), written independently of the DataFrame plans; the tests compare.

LANDING_FOLDER_CTE = """
folder AS (
    SELECT source_file, arg_max(content, (landed_at, file_id)) AS content
    FROM landing_files GROUP BY source_file
),
valid AS (
    SELECT source_file, content FROM folder
    WHERE json_valid(content) AND json_type(content) = 'OBJECT'
      AND json_exists(content, '$.search_keyword') AND json_exists(content, '$.search_location')
      AND json_type(content, '$.response.results') = 'ARRAY'
),
elements AS (
    SELECT v.source_file, e.pos - 1 AS result_pos, e.elem
    FROM valid v, unnest(json_extract(v.content, '$.response.results[*]')) WITH ORDINALITY AS e(elem, pos)
)"""

LANDING_POSTING_OVERLAP_SQL = f"""
WITH {LANDING_FOLDER_CTE},
ids AS (
    SELECT DISTINCT TRY_CAST(substr(source_file, 10, 10) AS DATE) AS day, json_extract_string(elem, '$.id') AS job_id
    FROM elements
),
known AS (SELECT DISTINCT job_id FROM posting_log WHERE job_id IS NOT NULL)
SELECT day, count(*) AS postings, count(known.job_id) AS returning, count(*) - count(known.job_id) AS new_postings
FROM ids LEFT JOIN known USING (job_id)
WHERE ids.job_id IS NOT NULL
GROUP BY day"""

LANDING_FILE_SIZES_SQL = """
SELECT file_id, source_file, strlen(content) AS bytes, sent_bytes, strlen(content) < sent_bytes AS cut_off
FROM landing_files LEFT JOIN landing_manifest USING (file_id)"""

LOAD_COUNTS_SQL = f"""
WITH {LANDING_FOLDER_CTE}
SELECT (SELECT count(*) FROM valid) AS files,
       (SELECT count(*) FROM elements) AS rows,
       (SELECT count(*) FROM folder) - (SELECT count(*) FROM valid) AS invalid"""

EXPLODE_RESULTS_SQL = f"""
WITH {LANDING_FOLDER_CTE}
SELECT e.source_file, CAST(e.result_pos AS INTEGER) AS result_pos,
       json_extract_string(v.content, '$.search_keyword') AS search_keyword,
       json_extract_string(v.content, '$.search_location') AS search_location,
       json_extract_string(e.elem, '$.id') AS id
FROM elements e JOIN valid v USING (source_file)"""

QUARANTINE_BAD_DOCUMENTS_SQL = """
WITH checked AS (
    SELECT file_id, source_file,
           CASE WHEN NOT json_valid(content) THEN 'not_json'
                WHEN json_type(content) <> 'OBJECT' THEN 'not_json'
                WHEN NOT json_exists(content, '$.search_keyword') OR NOT json_exists(content, '$.search_location')
                     OR coalesce(json_type(content, '$.response.results'), '') <> 'ARRAY' THEN 'missing_key'
           END AS reason
    FROM landing_files
)
SELECT file_id, source_file, reason FROM checked WHERE reason IS NOT NULL"""

LANDING_UNKNOWN_KEYS_SQL = f"""
WITH {LANDING_FOLDER_CTE},
objects AS (SELECT elem FROM elements WHERE json_type(elem) = 'OBJECT')
SELECT key_name, count(*) AS postings
FROM objects, unnest(json_keys(elem)) AS k(key_name)
WHERE key_name NOT IN ('id', 'title', 'company', 'location', 'salary_min', 'salary_max', 'created', 'description')
GROUP BY key_name"""

TRUNCATED_SEARCHES_SQL = f"""
WITH {LANDING_FOLDER_CTE},
counted AS (
    SELECT source_file,
           json_extract_string(content, '$.search_keyword') AS search_keyword,
           json_extract_string(content, '$.search_location') AS search_location,
           CASE WHEN json_type(content, '$.response.count') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(json_extract(content, '$.response.count') AS DOUBLE) END AS given,
           CAST(json_array_length(content, '$.response.results') AS INTEGER) AS returned
    FROM valid
)
SELECT source_file, search_keyword, search_location, CAST(trunc(given) AS BIGINT) AS reported, returned
FROM counted WHERE given > returned"""

CREATED_DATE_PARSE_FAILURES_SQL = rf"""
WITH {LANDING_FOLDER_CTE},
created AS (
    SELECT source_file, CAST(result_pos AS INTEGER) AS result_pos, json_extract_string(elem, '$.id') AS job_id,
           json_extract_string(elem, '$.created') AS created
    FROM elements WHERE json_type(elem, '$.created') = 'VARCHAR'
)
SELECT * FROM created
WHERE created <> ''
  AND (NOT regexp_matches(created, '^\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})?$')
       OR TRY_CAST(created AS TIMESTAMPTZ) IS NULL)"""

PROJECT_POSTINGS_SQL = f"""
WITH {LANDING_FOLDER_CTE}
SELECT json_extract_string(e.elem, '$.id') AS job_id,
       json_extract_string(e.elem, '$.title') AS title,
       json_extract_string(e.elem, '$.company.display_name') AS company,
       json_extract_string(e.elem, '$.location.display_name') AS location,
       TRY_CAST(json_extract_string(e.elem, '$.salary_min') AS DOUBLE) AS salary_min,
       TRY_CAST(json_extract_string(e.elem, '$.salary_max') AS DOUBLE) AS salary_max,
       json_extract_string(e.elem, '$.created') AS created,
       json_extract_string(e.elem, '$.description') AS description,
       json_extract_string(v.content, '$.search_keyword') AS search_keyword,
       json_extract_string(v.content, '$.search_location') AS search_location,
       e.source_file, CAST(e.result_pos AS INTEGER) AS result_pos
FROM elements e JOIN valid v USING (source_file)"""

# ISO-8601 date-time as landed: date, T or space, time, optional fraction and zone.
ISO_DATETIME_SQL = r"'^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$'"

CONFORM_POSTINGS_SQL = f"""
WITH projected AS ({PROJECT_POSTINGS_SQL})
SELECT job_id, title, company, location, salary_min, salary_max,
       CASE WHEN regexp_matches(created, {ISO_DATETIME_SQL})
            THEN CAST(TRY_CAST(created AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS created_date,
       description, search_keyword, search_location, source_file, result_pos
FROM projected"""

# The default load time: one second past the newest load or landing, whole seconds.
LOAD_TIME_SQL = """
(SELECT date_trunc('second', greatest((SELECT max(loaded_at) FROM posting_log),
                                      (SELECT max(landed_at) FROM landing_files))) + INTERVAL 1 SECOND)"""

LOAD_LANDED_FILES_SQL = f"""
WITH conformed AS ({CONFORM_POSTINGS_SQL})
SELECT job_id, title, company, location, salary_min, salary_max, created_date, description,
       search_keyword, search_location, {LOAD_TIME_SQL} AS loaded_at, source_file, result_pos
FROM conformed"""

LAND_ENVELOPES_SQL = """
SELECT source_file, arg_max(file_id, (landed_at, file_id)) AS file_id, max(landed_at) AS landed_at,
       count(*) AS writes
FROM landing_files GROUP BY source_file"""

LANDING_KEY_COLLISIONS_SQL = """
WITH parsed AS (
    SELECT source_file,
           CASE WHEN json_valid(content) THEN json_extract_string(content, '$.search_keyword') END AS k,
           CASE WHEN json_valid(content) THEN json_extract_string(content, '$.search_location') END AS l
    FROM landing_files
)
SELECT source_file, count(DISTINCT CASE WHEN k IS NOT NULL AND l IS NOT NULL THEN (k, l) END) AS searches,
       count(*) AS writes
FROM parsed GROUP BY source_file
HAVING count(DISTINCT CASE WHEN k IS NOT NULL AND l IS NOT NULL THEN (k, l) END) > 1"""

MEND_LANDING_FOLDER_SQL = r"""
WITH writes AS (
    SELECT *, TRY_CAST(regexp_extract(source_file, 'data/raw/(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS run_date,
           row_number() OVER (PARTITION BY source_file ORDER BY landed_at DESC, file_id DESC) = 1 AS seen
    FROM landing_files
),
serving AS (
    SELECT run_date, content ->> '$.search_keyword' AS search_keyword, content ->> '$.search_location' AS search_location,
           landed_at, file_id, seen
    FROM (SELECT * REPLACE (CASE WHEN json_valid(content) THEN content END AS content) FROM writes)
    WHERE json_type(content) = 'OBJECT' AND json_type(content, '$.response.results') = 'ARRAY'
      AND json_type(content, '$.search_keyword') = 'VARCHAR' AND json_type(content, '$.search_location') = 'VARCHAR'
),
served AS (
    SELECT * FROM serving
    QUALIFY row_number() OVER (PARTITION BY run_date, search_keyword, search_location ORDER BY landed_at DESC, file_id DESC) = 1
)
SELECT a.run_date, a.search_keyword, a.search_location, s.file_id,
       CASE WHEN s.file_id IS NULL THEN 'request' WHEN s.seen THEN 'kept' ELSE 'restored' END AS state
FROM (SELECT DISTINCT run_date, search_keyword, search_location FROM fetch_attempts) a
LEFT JOIN served s USING (run_date, search_keyword, search_location)
WHERE a.run_date IN (SELECT run_date FROM writes)"""
