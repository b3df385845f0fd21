"""The whole daily run in one chain: request every search, land the answers, load them, check them and publish.

A failed search never stops the others.  What was answered is landed, loaded and published first; the run ends
as failed after that, naming the searches left without an answer, so a scheduler can request them again.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillscan.functions.text import file_day, landing_name
from skillscan.operators import fetching as fe
from skillscan.operators.flags import Vocabulary
from skillscan.operators.quality import DataCheckError
from skillscan.plans import landing_jobs as lj
from skillscan.plans import publishing as pb
from skillscan.schemas import BIGINT, BOOLEAN, DATE, struct
from skillscan.sources import storage
from skillscan.sources.landing import scan_landing_folder

RUNS = struct(("run_date", DATE), ("searches", BIGINT), ("failed", BIGINT), ("documents", BIGINT), ("postings", BIGINT),
              ("staged", BIGINT), ("published", BOOLEAN))


class RunFailed(RuntimeError):
    """A run that is over, with searches left without an answer or with a snapshot kept back by a data check."""


def run_report(fetched: DataFrame, postings: DataFrame) -> DataFrame:
    """One row per run_date of a fetch: searches, answers, postings, and how many staged postings the log then had.

    ``postings`` is the whole log.  A posting is staged from the first day that has it, so the log is read once and
    the numbers of new postings are summed over the days, however many days there are.  published says whether the log
    was without a NULL job_id, which the data checks require.
    """
    name = landing_name(F.col("run_date"), F.col("search_keyword"), F.col("search_location"))
    runs = fetched.groupBy(F.col("run_date").alias("day")).agg(
        F.count("*").alias("searches"), F.count_if(~F.col("ok")).alias("failed"),
        F.count_distinct(F.when(F.col("ok"), name)).alias("documents"))
    seen = postings.groupBy("job_id", file_day(F.col("source_file")).alias("day")).agg(F.count("*").alias("postings"))
    loaded = seen.groupBy("day").agg(F.sum("postings").alias("postings"))
    new = seen.groupBy("job_id").agg(F.min("day").alias("day")).groupBy("day").agg(
        F.count("*").alias("new"), F.count_if(F.col("job_id").isNull()).alias("nameless"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (runs.join(loaded, "day", "left").join(new, "day", "full_outer")
            .withColumn("staged", F.sum(F.coalesce("new", F.lit(0))).over(so_far))
            .withColumn("published", F.sum(F.coalesce("nameless", F.lit(0))).over(so_far) == 0))
    return days.where("searches IS NOT NULL").select(
        F.col("day").alias("run_date"), "searches", "failed", "documents",
        F.coalesce("postings", F.lit(0)).alias("postings"), "staged", "published")


def read_runs(spark: SparkSession, work_dir: str) -> DataFrame:
    """The report of the newest run in a work folder."""
    return storage.read_current(spark, f"{work_dir}/runs", RUNS)


def fetch_to_snapshot(grid: DataFrame, transport_factory: Callable[[], fe.Transport], vocab: Vocabulary, work_dir: str,
                      run_time: datetime, attempts: int = 3, delay_s: float = 5.0, answers_dir: str | None = None) -> DataFrame:
    """Run every search of ``grid`` (run_date, search_keyword, search_location) and publish what the log then says.

    ``work_dir`` keeps everything: ``answers`` and ``landing`` per run, the log in ``loads``, documents that cannot
    be loaded in ``quarantine``, ``published`` with the staged postings, skill flags, checks, snapshot and summary, and
    a report in ``runs``, which is returned.  A grid may hold several run dates, as when days are caught up on.

    Started again with the same ``run_time``, a run that was interrupted goes on: stored answers are not requested again, and its load
    replaces itself.  With ``answers_dir`` that also holds within a fetch that was cut short (see `fetch_searches`).  Raises RunFailed at the end, when all of this is written, if a search is left without an
    answer or a data check kept the snapshot back.
    """
    spark, stamp = grid.sparkSession, f"run={run_time.strftime('%Y%m%dT%H%M%S%f')}"
    answers, landing_dir = f"{work_dir}/answers/{stamp}", f"{work_dir}/landing/{stamp}"
    if not storage.exists(spark, f"{answers}/_SUCCESS"):
        fe.fetch_searches(grid, transport_factory, attempts, delay_s,
                          answers_dir=answers_dir and f"{answers_dir}/{stamp}").write.mode("overwrite").parquet(answers)
    fetched = spark.read.parquet(answers)

    lj.land_answers(fetched, landing_dir, run_time)
    lj.load_documents(scan_landing_folder(spark, landing_dir), f"{work_dir}/loads", f"{work_dir}/quarantine", run_time)
    whole_log = lj.read_log(spark, [f"{work_dir}/loads"])
    storage.publish(run_report(fetched, whole_log), f"{work_dir}/runs")

    problems = []
    try:
        pb.refresh_from_log(spark, whole_log, vocab, run_time.date(), f"{work_dir}/published")
    except DataCheckError as error:
        problems.append(f"nothing published: {error}")
    try:
        fe.require_fetched(fetched.where("NOT ok"))
    except fe.FailedSearches as error:
        problems.append(str(error))
    if problems:
        raise RunFailed("; ".join(problems))
    return read_runs(spark, work_dir)
