"""What the posting log says about the searches over time.

These reports read the raw log, not the staged postings: sightings per day,
load delays, reloads, repeated rows and posting lifetimes.  Days come from
the landing file name (``file_day``), load days from ``loaded_at``.  Every
grouping is a hash aggregate, so each task combines its rows before the
shuffle; a promoted posting that sits in most result files therefore moves
one partial row per task, not all of its sightings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillscan.functions.rounding import share_pct
from skillscan.functions.text import company_key, file_day, keyword_normal_form
from skillscan.operators.flags import Vocabulary, mention



def _with_ids(log: DataFrame) -> DataFrame:
    return log.where(F.col("job_id").isNotNull())


def new_postings_per_day(log: DataFrame) -> DataFrame:
    """Per file day: postings seen, seen for the first time, and seen again."""
    pairs = (_with_ids(log).select("job_id", file_day(F.col("source_file")).alias("day"))
                           .where(F.col("day").isNotNull())
                           .distinct())
    # A posting has one row per day it was seen, so this window holds at most
    # one row per calendar day, however often the posting was sighted.
    first = F.min("day").over(Window.partitionBy("job_id"))
    return (pairs.withColumn("is_new", F.col("day") == first)
                 .groupBy("day")
                 .agg(F.count(F.lit(1)).alias("seen"), F.count_if("is_new").alias("new_postings"))
                 .withColumn("returning", F.col("seen") - F.col("new_postings")))


def distinct_postings_approx(log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct postings per file day from mergeable HyperLogLog sketches.

    Each task builds one sketch per day and only sketches are shuffled.  With
    lg_k = 14 the relative standard error is about 0.8%; small days stay in
    the sketch's exact list mode.  The ids get a prefix because sketches ignore
    empty strings; a day whose rows all lack an id counts 0.
    """
    days = log.select(F.concat(F.lit("#"), "job_id").alias("job_id"), file_day(F.col("source_file")).alias("day"))
    return (days.where(F.col("day").isNotNull())
                .groupBy("day").agg(F.coalesce(
                    F.hll_sketch_estimate(F.hll_sketch_agg("job_id", lg_k)), F.lit(0)).alias("postings")))


def keyword_overlap(log: DataFrame) -> DataFrame:
    """Postings found by both keywords of every pair of search keywords.

    Each posting is reduced to its sorted set of keywords (bounded by the
    keyword list), postings are counted per distinct set, and only those few
    sets are expanded into keyword pairs.
    """
    per_job = (_with_ids(log).groupBy("job_id")
                             .agg(F.array_sort(F.collect_set("search_keyword")).alias("kws")))
    per_set = (per_job.where(F.size("kws") > 1)
                      .groupBy("kws").agg(F.count(F.lit(1)).alias("n")))
    idx = F.sequence(F.lit(0), F.size("kws") - 1)
    pairs = F.flatten(F.transform(idx, lambda i: F.transform(
        F.slice("kws", i + 2, F.size("kws")),
        lambda b: F.struct(F.col("kws")[i].alias("keyword_a"), b.alias("keyword_b")))))
    return (per_set.select(F.explode(pairs).alias("p"), "n")
                   .groupBy("p.keyword_a", "p.keyword_b").agg(F.sum("n").alias("shared")))


def promoted_postings(log: DataFrame, top: int = 10) -> DataFrame:
    """The postings present in the most result files, with their share of all files."""
    files = (_with_ids(log).select("job_id", "source_file").distinct()
                           .groupBy("job_id").agg(F.count(F.lit(1)).alias("files")))
    all_files = log.agg(F.count_distinct("source_file")).scalar()
    order = [F.col("files").desc(), F.col("job_id").asc()]
    leaders = files.orderBy(*order).limit(top)
    return leaders.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                          "job_id", "files", (F.col("files") / all_files).alias("file_share"))


def late_loads(log: DataFrame, min_delay_days: int = 2) -> DataFrame:
    """Files whose rows first reached the log ``min_delay_days`` or more after the search day."""
    per_file = log.groupBy("source_file").agg(F.min("loaded_at").alias("first_loaded"))
    return (per_file.withColumn("file_day", file_day(F.col("source_file")))
                    .withColumn("delay_days",
                                F.date_diff(F.to_date("first_loaded"), F.col("file_day")).cast("int"))
                    .where(F.col("delay_days") >= min_delay_days)
                    .select("source_file", "file_day", "first_loaded", "delay_days"))


def reloaded_files(log: DataFrame) -> DataFrame:
    """Files loaded on more than one day, with the first and last load day."""
    day = F.to_date("loaded_at")
    return (log.groupBy("source_file")
               .agg(F.count_distinct(day).alias("load_days"), F.min(day).alias("first_load_day"),
                    F.max(day).alias("last_load_day"))
               .where(F.col("load_days") > 1))


def daily_load_volume(log: DataFrame) -> DataFrame:
    """Per load day: rows, distinct files, distinct postings and rows without an id."""
    return (log.groupBy(F.to_date("loaded_at").alias("day"))
               .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file").alias("files"),
                    F.count_distinct("job_id").alias("postings"),
                    F.count_if(F.col("job_id").isNull()).alias("null_ids")))


def posting_lifetimes(log: DataFrame) -> DataFrame:
    """Per posting: first and last file day, days seen, distinct sightings and searches."""
    day = file_day(F.col("source_file"))
    return (_with_ids(log).groupBy("job_id").agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day"),
        F.count_distinct(day).alias("days_seen"),
        F.count_distinct(F.struct("source_file", "result_pos", "search_keyword")).alias("sightings"),
        F.count_distinct(F.struct("search_keyword", "search_location")).alias("searches")))


CONTENT = ["title", "company", "location", "salary_min", "salary_max", "description"]
VERSION_ORDER = ["loaded_at", "source_file", "result_pos", "search_keyword"]


def posting_change_history(log: DataFrame) -> DataFrame:
    """Spans of unchanged content per posting, in load order.

    A version starts at a posting's first row and at every row whose content
    differs from the row before it (NULL equal to NULL).  Rows are compared by
    the SHA-256 digest of their description, and each version gets its text at
    the end: a task sends a description once per posting, not once per sighting.

    A posting's rows are split by the hour of their load, so a posting sighted
    in most result files spreads over many tasks instead of meeting in one
    window.  From each hour only its first and last row and its changes go on
    to be compared across hours.
    """
    rows = _with_ids(log).withColumn("digest", F.unhex(F.sha2("description", 256)))
    content = F.struct(*["digest" if c == "description" else c for c in CONTENT])
    in_hour = Window.partitionBy("job_id", F.date_format("loaded_at", "yyyy-MM-dd HH")).orderBy(*VERSION_ORDER)
    starts_version = F.col("previous").isNull() | ~F.col("previous").eqNullSafe(F.col("content"))
    edges = (rows.select("job_id", *VERSION_ORDER, content.alias("content"))
                 .select("job_id", "loaded_at", "content", F.row_number().over(in_hour).alias("place"),
                         F.lag("content").over(in_hour).alias("previous"), F.lead("content").over(in_hour).alias("next"))
                 .where(starts_version | F.col("next").isNull()))
    by_job = Window.partitionBy("job_id").orderBy("loaded_at", "place")
    starts = edges.withColumn("previous", F.lag("content").over(by_job)).where(starts_version)
    versions = starts.select(
        "job_id", F.row_number().over(by_job).cast("int").alias("version"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(by_job).alias("valid_to"), F.col("content.digest").alias("digest"))
    texts = rows.groupBy("job_id", "digest").agg(F.any_value("description").alias("description"))
    return versions.join(texts, ["job_id", "digest"], "left").drop("digest")


def stale_reload_winners(log: DataFrame, staged: DataFrame) -> DataFrame:
    """Postings whose staged row comes from an older file day than their newest sighting."""
    newest = (_with_ids(log).groupBy("job_id")
                            .agg(F.max(file_day(F.col("source_file"))).alias("newest_day")))
    winners = (staged.where(F.col("job_id").isNotNull())
                     .select("job_id", F.col("source_file").alias("winner_file"),
                             file_day(F.col("source_file")).alias("winner_day")))
    return (winners.join(newest, "job_id")
                   .where(F.col("winner_day") < F.col("newest_day"))
                   .select("job_id", "winner_file", "winner_day", "newest_day"))


def exact_duplicate_rows(log: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) that occur at least twice."""
    return (log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("copies"))
               .where(F.col("copies") > 1)
               .select("job_id", "source_file", "result_pos", "search_keyword", "loaded_at", "copies"))


def compact(log: DataFrame) -> DataFrame:
    """Every distinct row once; reloads (another loaded_at) are different rows and stay."""
    return log.distinct()


def rolling_shares(log: DataFrame, vocab: Vocabulary, days: int = 7) -> DataFrame:
    """Per file day d and reported skill: postings seen in days d-6..d and those mentioning it.

    Each (posting, day) is reduced to per-term 'any row mentions' flags, then
    copied to the ``days`` windows it belongs to, so the shuffle carries
    narrow rows and each posting is counted once per window.
    """
    terms = vocab.reported
    per_day = (_with_ids(log)
               .select("job_id", file_day(F.col("source_file")).alias("day"),
                       *[F.coalesce(mention(F.col("description"), t.term), F.lit(False)).alias(f"m{i}")
                         for i, t in enumerate(terms)])
               .where(F.col("day").isNotNull())
               .groupBy("job_id", "day")
               .agg(*[F.bool_or(f"m{i}").alias(f"m{i}") for i in range(len(terms))]))
    present = log.select(file_day(F.col("source_file")).alias("day")).where(F.col("day").isNotNull()).distinct()
    spread = (per_day.select("job_id", *[f"m{i}" for i in range(len(terms))],
                             F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("day"))
                     .join(present, "day", "left_semi")
                     .groupBy("day", "job_id")
                     .agg(*[F.bool_or(f"m{i}").alias(f"m{i}") for i in range(len(terms))]))
    per_window = spread.groupBy("day").agg(
        F.count(F.lit(1)).alias("postings"),
        *[F.count_if(f"m{i}").alias(f"c{i}") for i in range(len(terms))])
    # A day whose window holds no posting with an id still has its rows, with counts of 0.
    per_window = present.join(per_window, "day", "left").fillna(0)
    rows = F.inline(F.array(*[F.struct(F.lit(t.label).alias("label"), F.col(f"c{i}").alias("count"))
                              for i, t in enumerate(terms)]))
    return (per_window.select("day", rows, "postings")
                      .withColumn("pct", share_pct(F.col("count"), F.col("postings"))))


def company_name_keys(log: DataFrame) -> DataFrame:
    """Every distinct company text with the key that groups its spelling variants."""
    return (log.where(F.col("company").isNotNull()).select("company").distinct()
               .select("company", company_key(F.col("company")).alias("company_key")))


def keyword_collisions(keywords: DataFrame) -> DataFrame:
    """Active keywords whose normal form is shared with another active keyword."""
    active = keywords.where(F.col("active")).select(
        "keyword", keyword_normal_form(F.col("keyword")).alias("normal_form"))
    size = F.count(F.lit(1)).over(Window.partitionBy("normal_form"))
    return (active.withColumn("group_size", size)
                  .where(F.col("group_size") > 1))
