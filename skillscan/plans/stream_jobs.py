"""Runs of the streaming jobs over folders that files arrive in.

Each function starts its query with ``trigger(availableNow=True)``, waits
until everything that has arrived is processed and returns the table the job
maintains.  Calling it again with the same ``work_dir`` resumes from the
checkpoint: files already processed are skipped and new ones are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillscan.operators.flags import Vocabulary
from skillscan.schemas import POSTING_LOG
from skillscan.sources import storage
from skillscan.sources.landing import stream_landing_folder
from skillscan.operators.metrics import TOTALS_LAYOUT
from skillscan.streaming import current as cur
from skillscan.streaming import loads as st
from skillscan.streaming import totals as tt


def _wait(query) -> None:
    """Block until everything that has arrived is processed; a failed query raises its error."""
    query.awaitTermination()


def incremental_load(spark: SparkSession, landing_dir: str, work_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Load newly arrived rows of a landing table into this job's own log folder; return that log."""
    return _load(spark, st.landing_stream(spark, landing_dir, max_files_per_trigger), work_dir)


def incremental_folder_load(spark: SparkSession, landing_dir: str, work_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """The same for the landing folder that ``land_envelopes`` and the daily run write."""
    return _load(spark, stream_landing_folder(spark, landing_dir, max_files_per_trigger), work_dir)


def _load(spark: SparkSession, stream: DataFrame, work_dir: str | None) -> DataFrame:
    work_dir = work_dir or storage.new_work_dir(spark, "incremental-load")
    _wait(st.incremental_load(stream, f"{work_dir}/log", f"{work_dir}/quarantine", f"{work_dir}/checkpoint"))
    return st.read_batches(spark, f"{work_dir}/log", POSTING_LOG)


def latest_postings(spark: SparkSession, log_dir: str, work_dir: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the current-postings table up to date from log files arriving in ``log_dir``."""
    work_dir = work_dir or storage.new_work_dir(spark, "latest-postings")
    stream = st.log_stream(spark, log_dir, max_files_per_trigger)
    _wait(cur.maintain_current_postings(stream, f"{work_dir}/table", f"{work_dir}/checkpoint"))
    return cur.current_postings(spark, f"{work_dir}/table")


def skill_counts(spark: SparkSession, log_dir: str, skill_terms: DataFrame, work_dir: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep running skill totals up to date from log files arriving in ``log_dir``."""
    work_dir = work_dir or storage.new_work_dir(spark, "skill-counts")
    vocab = Vocabulary.from_table(skill_terms)
    stream = st.log_stream(spark, log_dir, max_files_per_trigger)
    _wait(tt.maintain_skill_totals(stream, vocab, f"{work_dir}/totals", f"{work_dir}/checkpoint", TOTALS_LAYOUT))
    return tt.current_totals(spark, f"{work_dir}/totals", vocab, TOTALS_LAYOUT)
