"""Column layouts of the tables the jobs read and write."""

from pyspark.sql.types import (ArrayType, BooleanType, DataType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType)

# Schemas are built from type objects, not DDL text, so that modules importing
# them also load on executors, where no session exists to parse DDL.
STRING, BIGINT, INT, DOUBLE = StringType(), LongType(), IntegerType(), DoubleType()
BOOLEAN, DATE, TIMESTAMP_NTZ = BooleanType(), DateType(), TimestampNTZType()


def struct(*fields: tuple[str, DataType]) -> StructType:
    """A StructType of nullable fields given as (name, type) pairs."""
    return StructType([StructField(name, type_, True) for name, type_ in fields])


POSTING_LOG = struct(
    ("job_id", STRING), ("title", STRING), ("company", STRING), ("location", STRING),
    ("salary_min", DOUBLE), ("salary_max", DOUBLE), ("created_date", TIMESTAMP_NTZ), ("description", STRING),
    ("search_keyword", STRING), ("search_location", STRING), ("loaded_at", TIMESTAMP_NTZ),
    ("source_file", STRING), ("result_pos", INT),
)

LANDING_FILES = struct(
    ("file_id", BIGINT), ("source_file", STRING), ("landed_at", TIMESTAMP_NTZ), ("content", STRING),
)

FETCH_ATTEMPTS = struct(
    ("attempt_id", BIGINT), ("run_date", DATE), ("search_keyword", STRING), ("search_location", STRING),
    ("attempt", INT), ("status", INT), ("requested_at", TIMESTAMP_NTZ), ("elapsed_ms", INT), ("error", STRING),
)

SEARCH_PLACES = struct(
    ("place_id", BIGINT), ("place", STRING), ("region", STRING), ("is_remote", BOOLEAN), ("added_on", DATE),
)

SEARCH_KEYWORDS = struct(
    ("keyword_id", BIGINT), ("keyword", STRING), ("active", BOOLEAN), ("added_on", DATE),
)

SKILL_TERMS = struct(
    ("term_id", BIGINT), ("term", STRING), ("label", STRING), ("reported", BOOLEAN), ("ordinal", INT),
    ("position", INT),
)

LANDING_MANIFEST = struct(("file_id", BIGINT), ("sent_at", TIMESTAMP_NTZ), ("sent_bytes", BIGINT))

SALARY_PERIODS = struct(("note_id", BIGINT), ("job_id", STRING), ("period", STRING), ("noted_at", TIMESTAMP_NTZ))

SNAPSHOT_HISTORY = struct(("published_on", DATE), ("document", STRING))

# The published results document.
SNAPSHOT = struct(
    ("last_updated", STRING), ("total_postings", BIGINT),
    ("skills", ArrayType(struct(("label", STRING), ("count", BIGINT), ("pct", DOUBLE)), True)),
    ("none_mentioned", BIGINT), ("none_mentioned_pct", DOUBLE),
)

TABLES = {
    "posting_log": POSTING_LOG,
    "landing_files": LANDING_FILES,
    "fetch_attempts": FETCH_ATTEMPTS,
    "search_places": SEARCH_PLACES,
    "search_keywords": SEARCH_KEYWORDS,
    "skill_terms": SKILL_TERMS,
    "snapshot_history": SNAPSHOT_HISTORY,
    "landing_manifest": LANDING_MANIFEST,
    "salary_periods": SALARY_PERIODS,
}

# Columns of a staged posting: the log's columns without the lineage columns.
STAGED_COLUMNS = [
    "job_id", "title", "company", "location", "salary_min", "salary_max",
    "created_date", "description", "search_keyword", "search_location", "loaded_at",
]

# Posting attributes kept next to the skill flags.
FLAG_ATTRIBUTES = [
    "job_id", "title", "company", "location", "salary_min", "salary_max",
    "search_keyword", "search_location",
]

# Order that picks the winning row of a posting: newest load first, then the
# lineage columns, all descending.
STAGE_ORDER = ["loaded_at", "source_file", "result_pos", "search_keyword"]

LOG_COLUMNS = [f.name for f in POSTING_LOG.fields]
