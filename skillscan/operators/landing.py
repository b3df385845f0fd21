"""Landed search documents: the landing folder, validation and flattening.

A landed document is the JSON text of one search run:
{"search_keyword", "search_location", "response": {"count", "results": [...]}}.
Documents are parsed once into VARIANT, so every field can be read with its
own cast and unknown keys survive for drift checks.  Each step is a narrow
transformation over documents except ``landing_folder``, which groups the
writes of one file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillscan.functions import documents as doc
from skillscan.functions.text import file_day
from skillscan.functions.timestamps import iso_to_utc
from skillscan.schemas import LOG_COLUMNS

# Posting keys the load reads; anything else is drift.
KNOWN_POSTING_KEYS = ("id", "title", "company", "location", "salary_min", "salary_max",
                      "created", "description")


def landing_folder(landing: DataFrame) -> DataFrame:
    """The folder as readers see it: per source_file the latest write wins.

    Latest landed_at, ties by greater file_id.  ``max_by`` is a plain
    aggregate, so every task keeps one candidate per name before the shuffle;
    the output also counts the writes of each name.
    """
    order = F.struct("landed_at", "file_id")
    return (landing.groupBy("source_file")
                   .agg(F.max_by(F.struct("file_id", "landed_at", "content"), order).alias("w"),
                        F.count(F.lit(1)).alias("writes"))
                   .select("source_file", "w.file_id", "w.landed_at", "w.content", "writes"))


def _has(path: str) -> Column:
    """The parsed document has the key at ``path``, whatever its value (JSON null included)."""
    return F.try_variant_get(F.col("doc"), path, "variant").isNotNull()


def parse_documents(docs: DataFrame) -> DataFrame:
    """Adds ``doc`` (VARIANT, NULL when not JSON), ``results`` and a validity ``reason``.

    reason is NULL for a loadable document, 'not_json' when the content is not
    one JSON object, else 'missing_key' when search_keyword, search_location
    or an array response.results is missing.
    """
    parsed = docs.withColumn("doc", doc.parse(F.col("content")))
    is_object = doc.looks_like_object(F.col("content")) & F.col("doc").isNotNull()
    results = doc.results_array(F.col("doc"))
    reason = (F.when(~is_object | is_object.isNull(), F.lit("not_json"))
               .when(~_has("$.search_keyword") | ~_has("$.search_location") | results.isNull(),
                     F.lit("missing_key")))
    return parsed.withColumn("results", results).withColumn("reason", reason)


def valid_documents(docs: DataFrame) -> DataFrame:
    """Loadable documents with their search terms and results array."""
    return (parse_documents(docs).where(F.col("reason").isNull())
            .withColumn("search_keyword", doc.field(F.col("doc"), "$.search_keyword"))
            .withColumn("search_location", doc.field(F.col("doc"), "$.search_location")))


def quarantine(docs: DataFrame) -> DataFrame:
    """Documents that cannot be loaded: file_id, source_file, reason."""
    return (parse_documents(docs).where(F.col("reason").isNotNull())
            .select("file_id", "source_file", "reason"))


def explode_results(valid: DataFrame) -> DataFrame:
    """One row per results element (empty arrays give none), with its 0-based position."""
    return valid.select("source_file", "search_keyword", "search_location", "doc",
                        F.posexplode("results").alias("result_pos", "job"))


def _posting_fields(job: Column) -> list[Column]:
    return [
        doc.field(job, "$.id").alias("job_id"),
        doc.field(job, "$.title").alias("title"),
        doc.field(job, "$.company.display_name").alias("company"),
        doc.field(job, "$.location.display_name").alias("location"),
        doc.number(job, "$.salary_min").alias("salary_min"),
        doc.number(job, "$.salary_max").alias("salary_max"),
        doc.field(job, "$.created").alias("created"),
        doc.field(job, "$.description").alias("description"),
    ]


def project_postings(exploded: DataFrame) -> DataFrame:
    """The eight posting fields (created kept as text), the search terms and lineage."""
    return exploded.select(*_posting_fields(F.col("job")), "search_keyword", "search_location",
                           "source_file", F.col("result_pos").cast("int").alias("result_pos"))


def conform_postings(projected: DataFrame) -> DataFrame:
    """Log column types: created becomes created_date, a UTC TIMESTAMP_NTZ."""
    return projected.select(
        "job_id", "title", "company", "location", "salary_min", "salary_max",
        iso_to_utc(F.col("created")).alias("created_date"), "description",
        "search_keyword", "search_location", "source_file", "result_pos")


def stamp(conformed: DataFrame, load_time) -> DataFrame:
    """Adds loaded_at and puts the columns in log order."""
    stamped = conformed.withColumn("loaded_at", F.lit(load_time).cast("timestamp_ntz"))
    return stamped.select(*LOG_COLUMNS)


def postings_of(docs: DataFrame) -> DataFrame:
    """Validate, explode, project and conform landed documents (no load stamp)."""
    return conform_postings(project_postings(explode_results(valid_documents(docs))))


def flatten_documents(docs: DataFrame) -> DataFrame:
    """Everything a load needs from one parse: a row per posting, and one for each document without postings.

    ``reason`` is that of `parse_documents`; result_pos is NULL in the rows that hold no posting.
    """
    parsed = parse_documents(docs)
    results = F.when(F.col("reason").isNull(), F.col("results"))
    elements = parsed.select(
        "file_id", "source_file", "reason", doc.field(F.col("doc"), "$.search_keyword").alias("search_keyword"),
        doc.field(F.col("doc"), "$.search_location").alias("search_location"),
        F.posexplode_outer(results).alias("result_pos", "job"))
    fields = elements.select("file_id", "reason", *_posting_fields(F.col("job")), "search_keyword", "search_location",
                             "source_file", F.col("result_pos").cast("int").alias("result_pos"))
    return fields.withColumn("created_date", iso_to_utc(F.col("created"))).drop("created")


def flattened_counts(flattened: DataFrame) -> DataFrame:
    """files, rows and invalid, as `load_counts` gives them, from flattened documents."""
    good = F.col("reason").isNull()
    return flattened.agg(F.count_if(good & (F.coalesce("result_pos", F.lit(0)) == 0)).alias("files"),
                         F.count("result_pos").alias("rows"), F.count_if(~good).alias("invalid"))


def load_counts(folder: DataFrame) -> DataFrame:
    """files (valid documents), rows (their results elements) and invalid documents."""
    parsed = parse_documents(folder)
    valid = F.col("reason").isNull()
    return parsed.agg(
        F.count_if(valid).alias("files"),
        F.coalesce(F.sum(F.when(valid, F.size("results"))), F.lit(0)).cast("long").alias("rows"),
        F.count_if(~valid).alias("invalid"),
    )


def created_parse_failures(exploded: DataFrame) -> DataFrame:
    """Elements whose created text is present, non-empty and gives no date-time, such as the 31st of February."""
    created = F.when(doc.is_text(F.col("job"), "$.created"), doc.field(F.col("job"), "$.created"))
    return (exploded.select("source_file", F.col("result_pos").cast("int").alias("result_pos"),
                            doc.field(F.col("job"), "$.id").alias("job_id"),
                            created.alias("created"))
                    .where((F.col("created") != "") & iso_to_utc(F.col("created")).isNull()))


def unknown_keys(exploded: DataFrame, known=KNOWN_POSTING_KEYS) -> DataFrame:
    """Top-level posting keys outside ``known``, with the number of elements carrying each."""
    keys = F.json_object_keys(F.to_json(F.col("job")))
    return (exploded.select(F.explode(F.array_distinct(keys)).alias("key_name"))
                    .where(~F.col("key_name").isin(*known))
                    .groupBy("key_name").agg(F.count(F.lit(1)).alias("postings")))


def mend_plan(landing: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per search of the landed days: the latest write that serves it, and whether readers of the folder see that write.

    A write serves the search that its own terms and the date in its file name give, if it holds a results array.
    ``state`` is 'kept' if the write is also the latest of its file name, 'restored' if another one replaced it, and
    'request' if no write serves the search.  Only ids and times are grouped; the documents stay where they are.
    """
    search = ["run_date", "search_keyword", "search_location"]
    latest = F.max(F.struct("landed_at", "file_id")).alias("latest")
    parsed = parse_documents(landing).where("reason IS NULL")
    terms = [F.when(doc.is_text(F.col("doc"), f"$.{c}"), doc.field(F.col("doc"), f"$.{c}")).alias(c) for c in search[1:]]
    serving = parsed.select(file_day(F.col("source_file")).alias("run_date"), *terms, "landed_at", "file_id")
    served = serving.groupBy(*search).agg(latest).select(*search, "latest.file_id")
    seen = landing.groupBy("source_file").agg(latest).select("latest.file_id", F.lit(True).alias("seen"))
    days = landing.select(file_day(F.col("source_file")).alias("run_date")).distinct()
    state = F.when(F.col("file_id").isNull(), "request").when(F.col("seen"), "kept").otherwise("restored")
    return (attempts.select(*search).distinct().join(days, "run_date", "left_semi")
            .join(served, search, "left").join(seen, "file_id", "left").select(*search, "file_id", state.alias("state")))


def mended_documents(landing: DataFrame, plan: DataFrame) -> DataFrame:
    """The document of every served search; one brought back gets its file_id in its name, so that it replaces no other."""
    own_name = F.concat(F.regexp_replace("source_file", r"\.json$", ""), F.lit("~"), F.col("file_id"), F.lit(".json"))
    name = F.when(F.col("state") == "restored", own_name).otherwise(F.col("source_file"))
    return landing.join(plan.select("file_id", "state").where("file_id IS NOT NULL"), "file_id").select(
        "file_id", name.alias("source_file"), "landed_at", "content")


def truncated_searches(valid: DataFrame) -> DataFrame:
    """Documents whose response.count is a number above the results returned on the one page."""
    count, path = F.col("doc"), "$.response.count"
    given = F.when(doc.is_number(count, path), F.try_variant_get(count, path, "double"))
    return (valid.where(given > F.size("results"))
                 .select("source_file", "search_keyword", "search_location",
                         F.try_variant_get(count, path, "bigint").alias("reported"), F.size("results").alias("returned")))


def key_collisions(landing: DataFrame) -> DataFrame:
    """File names whose parsable documents carry more than one (keyword, location) pair."""
    parsed = landing.select("source_file", doc.parse(F.col("content")).alias("doc"))
    kw = doc.field(F.col("doc"), "$.search_keyword")
    loc = doc.field(F.col("doc"), "$.search_location")
    pair = F.when(kw.isNotNull() & loc.isNotNull(), F.struct(kw.alias("k"), loc.alias("l")))
    return (parsed.groupBy("source_file")
                  .agg(F.count_distinct(pair).alias("searches"), F.count(F.lit(1)).alias("writes"))
                  .where(F.col("searches") > 1))


def landed_ids_by_day(valid: DataFrame) -> DataFrame:
    """Distinct non-NULL posting ids per landing day (the date in the file name)."""
    exploded = explode_results(valid)
    return (exploded.select(file_day(F.col("source_file")).alias("day"),
                            doc.field(F.col("job"), "$.id").alias("job_id"))
                    .where(F.col("job_id").isNotNull())
                    .distinct())
