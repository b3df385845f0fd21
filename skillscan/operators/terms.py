"""Discovering skill names that the fixed vocabulary does not list yet.

Descriptions are split into word tokens that keep the characters technology
names use (``c++``, ``c#``, ``node.js``, ``ci/cd``).  Each posting
contributes each distinct token once, so a token's count is the number of
postings that use it.  A token is a candidate skill when

* enough postings use it (``min_postings``) but not almost all of them
  (``max_share``: common words appear everywhere),
* it is not already a vocabulary term, and
* postings that use it name a reported skill more often than postings in
  general: its lift, the share of its postings with a reported skill divided
  by that share over all postings, is at least ``min_lift``, and
* that is no accident: its log-likelihood ratio is at least ``min_score``.  A word
  used once may have a high lift, but never a high score.

Tokens are counted with one hash aggregation: every task combines its own
(token, counts) pairs before the shuffle, so a token found in every posting
moves one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillscan.operators.flags import Vocabulary, any_reported
from skillscan.schemas import BIGINT, DOUBLE, STRING, struct

CANDIDATES = struct(("term", STRING), ("postings", BIGINT), ("with_skill", BIGINT), ("share", DOUBLE),
                    ("lift", DOUBLE), ("score", DOUBLE))

UNLIKELY = 10.83
"""Log-likelihood ratio that one word in a thousand reaches by chance."""

# A token: letters or digits, optionally joined by . / - or followed by + or #.
TOKEN = r"[a-z0-9]+(?:[./-][a-z0-9]+)*[+#]*"


def tokens(text: Column) -> Column:
    """Distinct lower-case tokens of a text; an empty array for NULL."""
    found = F.regexp_extract_all(F.lower(text), F.lit(TOKEN), 0)
    return F.coalesce(F.array_distinct(found), F.array().cast("array<string>"))


def with_tokens(df: DataFrame, text: str = "description") -> DataFrame:
    """Adds ``tokens`` (distinct tokens) and ``described`` (the text is not NULL)."""
    return df.withColumn("tokens", tokens(F.col(text))).withColumn("described", F.col(text).isNotNull())


def log_likelihood_ratio(both: Column, first: Column, second: Column, n: Column) -> Column:
    """How far two properties of n things are from independent; ``both`` have the two, ``first`` and ``second`` each one."""
    cells = [(both, first, second), (first - both, first, n - second), (second - both, n - first, second),
             (n - first - second + both, n - first, n - second)]
    terms = [F.when(seen > 0, seen * F.log(seen * n / (row * column))).otherwise(0.0) for seen, row, column in cells]
    return 2 * sum(terms[1:], terms[0])


def candidate_terms(flags: DataFrame, vocab: Vocabulary, min_postings: int = 1, max_share: float = 0.5,
                    min_lift: float = 1.2, min_length: int = 1, min_score: float = UNLIKELY) -> DataFrame:
    """Ranked candidate skill tokens of postings with ``tokens``, ``described`` and reported flags.

    Columns: term, postings (using it), with_skill (of those, naming a
    reported skill), share (postings / all postings), lift, and score, the
    log-likelihood ratio of using the token and naming a reported skill.
    Postings without a description take no part.
    """
    known = [t.term for t in vocab.terms]
    described = flags.where(F.col("described")).select(
        "tokens", F.coalesce(any_reported(vocab), F.lit(False)).alias("skilled"))
    base = described.agg(F.count(F.lit(1)).alias("n"), F.count_if("skilled").alias("n_skilled")).first()
    n, n_skilled = base["n"], base["n_skilled"]
    if not n_skilled:
        return flags.sparkSession.createDataFrame([], CANDIDATES)
    per_token = (described.select(F.explode("tokens").alias("term"), "skilled")
                          .where((F.length("term") >= min_length) & ~F.col("term").isin(*known)
                                 & ~F.col("term").rlike(r"^[0-9./-]+$"))
                          .groupBy("term")
                          .agg(F.count(F.lit(1)).alias("postings"), F.count_if("skilled").alias("with_skill")))
    share = F.col("postings") / F.lit(n)
    lift = (F.col("with_skill") / F.col("postings")) / F.lit(n_skilled / n)
    score = log_likelihood_ratio(F.col("with_skill"), F.col("postings"), F.lit(n_skilled), F.lit(n).cast("double"))
    return (per_token.where((F.col("postings") >= min_postings) & (share <= max_share))
                  .select("term", "postings", "with_skill", share.alias("share"), lift.alias("lift"), score.alias("score"))
                  .where((F.col("lift") >= min_lift) & (F.col("score") >= min_score)))
