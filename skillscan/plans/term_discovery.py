"""Skill names learned from the staged descriptions, beyond the fixed vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscan.operators import flags as fl
from skillscan.operators import terms
from skillscan.sources.tables import read_table


def skill_term_extraction(spark: SparkSession, tables_dir: str, min_postings: int = 1,
                          max_share: float = 0.5, min_lift: float = 1.2, min_score: float = terms.UNLIKELY) -> DataFrame:
    """Candidate skill tokens of the staged postings, those most tied to reported skills first.

    Staging keeps one description per posting, so a posting sighted in many
    result files counts once.  The flags are computed before staging; the
    description goes through the staging shuffle (after the per-task group
    limit, so one row per posting and task) and only the winners are
    tokenised.  Tokenising every sighting before the shuffle would run the
    token pattern over all rows instead, which costs more than it saves.
    """
    log = read_table(spark, tables_dir, "posting_log")
    vocab = fl.Vocabulary.from_table(read_table(spark, tables_dir, "skill_terms"))
    staged = terms.with_tokens(fl.latest_flags(log, vocab, keep=["job_id", "description"]))
    found = terms.candidate_terms(staged, vocab, min_postings, max_share, min_lift, min_score=min_score)
    return found.orderBy(F.col("score").desc(), F.col("term"))
