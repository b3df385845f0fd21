"""Skill reports over the staged postings of a posting log.

Each job reads ``posting_log`` and ``skill_terms`` from a table folder,
stages the log (latest row per job_id) and reports on the skill flags.
Flags are computed before staging (see ``flags.latest_flags``), so only
narrow rows cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillscan.operators import flags as fl
from skillscan.operators import metrics as mt
from skillscan.operators.staging import latest_postings as stage
from skillscan.functions.rounding import share_pct
from skillscan.functions.text import company_key
from skillscan.schemas import FLAG_ATTRIBUTES
from skillscan.sources.tables import read_table


def load_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, fl.Vocabulary]:
    log = read_table(spark, tables_dir, "posting_log")
    vocab = fl.Vocabulary.from_table(read_table(spark, tables_dir, "skill_terms"))
    return log, vocab


def staged_flags(spark: SparkSession, tables_dir: str, keep=FLAG_ATTRIBUTES):
    log, vocab = load_inputs(spark, tables_dir)
    return fl.latest_flags(log, vocab, keep), vocab


def _ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    flags, vocab = staged_flags(spark, tables_dir, keep=["job_id"])
    return mt.ranked_skills(flags, vocab)


def latest_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged postings: the most recently loaded row of every job_id."""
    return stage(read_table(spark, tables_dir, "posting_log"))


def skill_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged posting attributes with one mention flag per vocabulary term."""
    return staged_flags(spark, tables_dir)[0]


def no_skill_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    flags, vocab = staged_flags(spark, tables_dir)
    return fl.no_skill_postings(flags, vocab)


def any_skill_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    flags, vocab = staged_flags(spark, tables_dir)
    return fl.any_skill_postings(flags, vocab)


def flag_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    flags, vocab = staged_flags(spark, tables_dir, keep=["job_id"])
    return mt.flag_combinations(flags, vocab)


def skill_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    flags, vocab = staged_flags(spark, tables_dir, keep=["job_id"])
    return mt.skill_totals(flags, vocab)


def unpivot_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    flags, vocab = staged_flags(spark, tables_dir, keep=["job_id"])
    return mt.unpivot_totals(mt.skill_totals(flags, vocab), vocab)


def skill_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    flags, vocab = staged_flags(spark, tables_dir, keep=["job_id"])
    return mt.skill_shares(mt.unpivot_totals(mt.skill_totals(flags, vocab), vocab))


def rank_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ranked(spark, tables_dir).select("rank", "label", "count", "pct")


def top_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.top_skill(_ranked(spark, tables_dir))


def leader_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.leader_ratio(_ranked(spark, tables_dir))


def relative_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.relative_share(_ranked(spark, tables_dir))


def coverage_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    flags, vocab = staged_flags(spark, tables_dir, keep=["job_id"])
    return mt.coverage_share(mt.skill_totals(flags, vocab))


def mentions_by_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    flags, vocab = staged_flags(spark, tables_dir, keep=["job_id"])
    return mt.mentions_by_skill(flags, vocab)


def skill_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    flags, vocab = staged_flags(spark, tables_dir, keep=["job_id"])
    return mt.skill_cooccurrence(flags, vocab)


def skill_shares_by_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    flags, vocab = staged_flags(spark, tables_dir, keep=["job_id", "search_keyword"])
    return mt.shares_by_group(flags, vocab, "search_keyword")


def skill_shares_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    flags, vocab = staged_flags(spark, tables_dir, keep=["job_id", "search_location"])
    return mt.shares_by_group(flags, vocab, "search_location")


def skill_trend_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    flags, vocab = staged_flags(spark, tables_dir, keep=["job_id", "created_date"])
    return mt.weekly_shares(flags, vocab)


def salary_by_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    flags, vocab = staged_flags(spark, tables_dir, keep=["job_id", "salary_min", "salary_max"])
    return mt.salary_by_skill(flags, vocab)


def salary_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    flags, vocab = staged_flags(spark, tables_dir, keep=["job_id", "salary_min", "salary_max"])
    return mt.salary_quantiles(flags, vocab)


def salary_inversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged postings whose minimum salary is above their maximum."""
    staged = latest_postings(spark, tables_dir)
    return (staged.where(F.col("salary_min") > F.col("salary_max"))
                  .select("job_id", "salary_min", "salary_max", "search_keyword"))


def top_companies(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    """The companies with the most staged postings, exact text, ties by name."""
    staged = latest_postings(spark, tables_dir)
    counts = (staged.where(F.col("company").isNotNull())
                    .groupBy("company").agg(F.count(F.lit(1)).alias("postings")))
    top = counts.orderBy(F.col("postings").desc(), F.col("company").asc()).limit(limit)
    order = Window.orderBy(F.col("postings").desc(), F.col("company").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "company", "postings")



def skills_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company (spelling variants grouped by their matching key) and reported skill: count and share.

    ``total`` tells how many staged postings a share rests on.  One aggregation
    on the key, partially combined in every task, so a company with a large
    share of the postings still moves one partial row per task.
    """
    flags, vocab = staged_flags(spark, tables_dir, keep=["job_id", "company"])
    keyed = flags.where(F.col("company").isNotNull()).withColumn("company_key", company_key(F.col("company")))
    return mt.shares_by_group(keyed, vocab, "company_key")


def skill_shares_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of staged postings mentioning each reported skill, per region of the search place.

    The region comes from search_places (place = the posting's search
    location); remote searches have no region and form the group
    'remote', postings of a place missing from the list the group NULL.
    The place list is a dimension that grows with the searches, so it is
    joined, not broadcast blindly: Spark broadcasts it only below its
    broadcast threshold and AQE splits a skewed place.  Postings are
    counted per place first, so the join sees one row per place.
    """
    flags, vocab = staged_flags(spark, tables_dir, keep=["job_id", "search_location"])
    per_place = flags.groupBy("search_location").agg(
        *[F.count_if(F.col(t.column)).alias(t.column) for t in vocab.reported],
        F.count(F.lit(1)).alias("postings"))
    places = (read_table(spark, tables_dir, "search_places")
              .select(F.col("place").alias("search_location"),
                      F.when(F.col("is_remote"), F.lit("remote")).otherwise(F.col("region")).alias("region"))
              .groupBy("search_location").agg(F.min("region").alias("region")))
    joined = per_place.join(places, "search_location", "left")
    per_region = joined.groupBy("region").agg(
        *[F.sum(t.column).alias(f"c{i}") for i, t in enumerate(vocab.reported)],
        F.sum("postings").alias("total"))
    rows = F.inline(F.array(*[F.struct(F.lit(t.label).alias("label"), F.col(f"c{i}").alias("count"))
                              for i, t in enumerate(vocab.reported)]))
    return (per_region.select("region", rows, "total")
                      .select("region", "label", F.col("count").cast("long").alias("count"),
                              F.col("total").cast("long").alias("total"),
                              share_pct(F.col("count"), F.col("total")).alias("pct")))

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views under their
# names).  Each constant states what the job of the same name returns, written
# independently of the DataFrame plan; the tests run both and compare.

STAGED_POSTINGS_CTE = """
staged AS (
    SELECT * FROM posting_log
    QUALIFY row_number() OVER (
        PARTITION BY job_id
        ORDER BY loaded_at DESC NULLS LAST, source_file DESC NULLS LAST,
                 result_pos DESC NULLS LAST, search_keyword DESC NULLS LAST) = 1
),
reported AS (SELECT term, label, ordinal FROM skill_terms WHERE reported),
staged_none AS (
    SELECT s.*, s.description IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM reported r WHERE contains(lower(s.description), r.term)) AS names_none
    FROM staged s
)"""

LATEST_POSTINGS_SQL = f"""
WITH {STAGED_POSTINGS_CTE}
SELECT job_id, title, company, location, salary_min, salary_max, created_date, description,
       search_keyword, search_location, loaded_at
FROM staged"""

SKILL_TOTALS_SQL = f"""
WITH {STAGED_POSTINGS_CTE}
SELECT count_if(contains(lower(description), 'python')) AS python,
       count_if(contains(lower(description), 'sql')) AS sql,
       count_if(contains(lower(description), 'airflow')) AS airflow,
       count_if(contains(lower(description), 'snowflake')) AS snowflake,
       count_if(contains(lower(description), 'dbt')) AS dbt,
       count(*) AS total,
       count_if(names_none) AS none_mentioned
FROM staged_none"""

SKILL_SHARES_SQL = f"""
WITH {STAGED_POSTINGS_CTE},
totals AS (SELECT count(*) AS total, count_if(names_none) AS none_mentioned FROM staged_none),
counts AS (
    SELECT r.label, r.ordinal, count(s.loaded_at) AS count
    FROM reported r LEFT JOIN staged s ON contains(lower(s.description), r.term)
    GROUP BY r.label, r.ordinal
)
SELECT c.label, c.ordinal, c.count,
       CASE WHEN t.total > 0 THEN CAST(printf('%.1f', (c.count::DOUBLE / t.total) * 100) AS DOUBLE) ELSE 0.0 END AS pct,
       t.total, t.none_mentioned,
       CASE WHEN t.total > 0 THEN CAST(printf('%.1f', (t.none_mentioned::DOUBLE / t.total) * 100) AS DOUBLE) ELSE 0.0 END
           AS none_mentioned_pct
FROM counts c, totals t"""

RANK_SKILLS_SQL = f"""
WITH shares AS ({SKILL_SHARES_SQL})
SELECT CAST(row_number() OVER (ORDER BY count DESC, ordinal) AS INTEGER) AS rank, label, count, pct
FROM shares"""

FLAG_COMBINATIONS_SQL = f"""
WITH {STAGED_POSTINGS_CTE}
SELECT contains(lower(description), 'python') AS mentions_python,
       contains(lower(description), 'sql') AS mentions_sql,
       contains(lower(description), 'airflow') AS mentions_airflow,
       contains(lower(description), 'dbt') AS mentions_dbt,
       contains(lower(description), 'snowflake') AS mentions_snowflake,
       count(*) AS how_many
FROM staged
GROUP BY ALL"""

MENTIONS_BY_SKILL_SQL = f"""
WITH {STAGED_POSTINGS_CTE}
SELECT t.term AS skill, count(*) AS mentions
FROM skill_terms t JOIN staged s ON contains(lower(s.description), t.term)
GROUP BY t.term"""

SKILL_COOCCURRENCE_SQL = f"""
WITH {STAGED_POSTINGS_CTE}
SELECT a.label AS label_a, b.label AS label_b,
       (SELECT count(*) FROM staged s
        WHERE contains(lower(s.description), a.term) AND contains(lower(s.description), b.term)) AS both
FROM reported a JOIN reported b ON a.ordinal < b.ordinal"""

SKILL_SHARES_BY_KEYWORD_SQL = f"""
WITH {STAGED_POSTINGS_CTE},
groups AS (SELECT search_keyword, count(*) AS total FROM staged GROUP BY search_keyword),
counts AS (
    SELECT g.search_keyword, r.label, g.total,
           (SELECT count(*) FROM staged s
            WHERE s.search_keyword IS NOT DISTINCT FROM g.search_keyword
              AND contains(lower(s.description), r.term)) AS count
    FROM groups g JOIN reported r ON TRUE
)
SELECT search_keyword, label, count, total,
       CAST(printf('%.1f', (count::DOUBLE / total) * 100) AS DOUBLE) AS pct
FROM counts"""

SALARY_BY_SKILL_SQL = f"""
WITH {STAGED_POSTINGS_CTE}
SELECT r.label,
       count(s.loaded_at) AS postings,
       avg((s.salary_min + s.salary_max) / 2) AS avg_mid
FROM reported r LEFT JOIN staged s
  ON contains(lower(s.description), r.term) AND s.salary_min IS NOT NULL AND s.salary_max IS NOT NULL
GROUP BY r.label"""

SALARY_INVERSIONS_SQL = f"""
WITH {STAGED_POSTINGS_CTE}
SELECT job_id, salary_min, salary_max, search_keyword FROM staged WHERE salary_min > salary_max"""

TOP_COMPANIES_SQL = f"""
WITH {STAGED_POSTINGS_CTE},
counts AS (SELECT company, count(*) AS postings FROM staged WHERE company IS NOT NULL GROUP BY company)
SELECT CAST(row_number() OVER (ORDER BY postings DESC, company) AS INTEGER) AS rank, company, postings
FROM counts
ORDER BY postings DESC, company
LIMIT 20"""


SKILLS_BY_COMPANY_SQL = f"""
WITH {STAGED_POSTINGS_CTE},
keyed AS (
    SELECT *, rtrim(regexp_replace(trim(regexp_replace(lower(company), '\\s+', ' ', 'g')), '(, inc\\.| inc\\.)$', ''))
                  AS company_key
    FROM staged WHERE company IS NOT NULL
),
groups AS (SELECT company_key, count(*) AS total FROM keyed GROUP BY company_key),
counts AS (
    SELECT g.company_key, r.label, g.total,
           (SELECT count(*) FROM keyed k
            WHERE k.company_key = g.company_key AND contains(lower(k.description), r.term)) AS n
    FROM groups g JOIN reported r ON TRUE
)
SELECT company_key, label, n AS count, total, CAST(printf('%.1f', (n::DOUBLE / total) * 100) AS DOUBLE) AS pct
FROM counts"""

SKILL_SHARES_BY_REGION_SQL = f"""
WITH {STAGED_POSTINGS_CTE},
places AS (
    SELECT place, min(CASE WHEN is_remote THEN 'remote' ELSE region END) AS region
    FROM search_places GROUP BY place
),
tagged AS (SELECT s.*, p.region FROM staged s LEFT JOIN places p ON p.place = s.search_location),
groups AS (SELECT region, count(*) AS total FROM tagged GROUP BY region),
counts AS (
    SELECT g.region, r.label, g.total,
           (SELECT count(*) FROM tagged t
            WHERE t.region IS NOT DISTINCT FROM g.region AND contains(lower(t.description), r.term)) AS n
    FROM groups g JOIN reported r ON TRUE
)
SELECT region, label, n AS count, total, CAST(printf('%.1f', (n::DOUBLE / total) * 100) AS DOUBLE) AS pct
FROM counts"""

UNPIVOT_TOTALS_SQL = f"""
WITH shares AS ({SKILL_SHARES_SQL})
SELECT label, ordinal, count, total, none_mentioned FROM shares"""

TOP_SKILL_SQL = f"""
WITH ranked AS ({RANK_SKILLS_SQL})
SELECT label, count, pct FROM ranked WHERE rank = 1"""

RELATIVE_SHARE_SQL = f"""
WITH ranked AS ({RANK_SKILLS_SQL}),
top AS (SELECT CASE WHEN max(pct) = 0 THEN 1.0 ELSE max(pct) END AS m FROM ranked)
SELECT rank, label, pct, pct / m * 100 AS relative FROM ranked, top"""

LEADER_RATIO_SQL = f"""
WITH ranked AS ({RANK_SKILLS_SQL}),
top2 AS (
    SELECT max(CASE WHEN rank = 1 THEN label END) AS leader, max(CASE WHEN rank = 2 THEN label END) AS runner_up,
           max(CASE WHEN rank = 1 THEN count END) AS c1, max(CASE WHEN rank = 2 THEN count END) AS c2
    FROM ranked
),
rated AS (
    SELECT *, CASE WHEN c1 > 0 AND c2 > 0 THEN floor((c1::DOUBLE / c2) * 10 + 0.5) / 10 END AS ratio FROM top2
)
SELECT leader, runner_up, ratio,
       CASE WHEN ratio IS NOT NULL AND ratio >= 1.15 THEN 'leads'
            WHEN ratio IS NOT NULL THEN 'similar'
            WHEN c1 > 0 THEN 'only_one'
            ELSE 'none' END AS verdict
FROM rated"""

COVERAGE_SHARE_SQL = f"""
WITH shares AS ({SKILL_SHARES_SQL}),
one AS (SELECT DISTINCT none_mentioned_pct FROM shares)
SELECT none_mentioned_pct, floor((100 - none_mentioned_pct) * 10 + 0.5) / 10 AS any_pct FROM one"""

SKILL_SHARES_BY_LOCATION_SQL = SKILL_SHARES_BY_KEYWORD_SQL.replace("search_keyword", "search_location")

SKILL_TREND_BY_WEEK_SQL = f"""
WITH {STAGED_POSTINGS_CTE},
weekly AS (SELECT *, CAST(date_trunc('week', created_date) AS DATE) AS week FROM staged WHERE created_date IS NOT NULL),
groups AS (SELECT week, count(*) AS total FROM weekly GROUP BY week),
counts AS (
    SELECT g.week, r.label, g.total,
           (SELECT count(*) FROM weekly w WHERE w.week = g.week AND contains(lower(w.description), r.term)) AS n
    FROM groups g JOIN reported r ON TRUE
)
SELECT week, label, n AS count, total, CAST(printf('%.1f', (n::DOUBLE / total) * 100) AS DOUBLE) AS pct
FROM counts"""

SKILL_FLAGS_SQL = f"""
WITH {STAGED_POSTINGS_CTE}
SELECT job_id, title, company, location, salary_min, salary_max, search_keyword, search_location,
       contains(lower(description), 'python') AS mentions_python,
       contains(lower(description), 'sql') AS mentions_sql,
       contains(lower(description), 'airflow') AS mentions_airflow,
       contains(lower(description), 'dbt') AS mentions_dbt,
       contains(lower(description), 'snowflake') AS mentions_snowflake,
       contains(lower(description), 'aws') AS mentions_aws,
       contains(lower(description), 'spark') AS mentions_spark,
       contains(lower(description), 'kafka') AS mentions_kafka
FROM staged"""

NO_SKILL_POSTINGS_SQL = f"""
WITH flags AS ({SKILL_FLAGS_SQL})
SELECT * FROM flags
WHERE NOT mentions_python AND NOT mentions_sql AND NOT mentions_airflow AND NOT mentions_dbt
  AND NOT mentions_snowflake"""

ANY_SKILL_POSTINGS_SQL = f"""
WITH flags AS ({SKILL_FLAGS_SQL})
SELECT * FROM flags
WHERE mentions_python OR mentions_sql OR mentions_airflow OR mentions_dbt OR mentions_snowflake"""
