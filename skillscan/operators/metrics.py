"""Counts, shares and rankings of skill mentions over staged skill flags.

Every measure over the postings is one aggregation with conditional counts
(``count_if``), so the flags table is scanned once and partially aggregated
in every task before anything moves; what follows works on one row per
skill.  Windows without a partition below run over those few rows only.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillscan.functions.rounding import round_half_up_1, share_pct
from skillscan.operators.flags import Vocabulary, none_reported

# Column order of the published totals row: the five reported skills as the
# export lists them, then total and none_mentioned.
TOTALS_LAYOUT = ("python", "sql", "airflow", "snowflake", "dbt")


def flag_combinations(flags: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Postings per distinct combination of the reported flags (at most 2^k + 1 groups)."""
    cols = [t.column for t in vocab.reported_by_position]
    return flags.groupBy(*cols).agg(F.count(F.lit(1)).alias("how_many"))


def _count_measures(vocab: Vocabulary, terms) -> list:
    return [F.count_if(F.col(t.column)).alias(t.term) for t in terms] + [
        F.count(F.lit(1)).alias("total"),
        F.count_if(none_reported(vocab)).alias("none_mentioned"),
    ]


def skill_totals(flags: DataFrame, vocab: Vocabulary, layout=TOTALS_LAYOUT) -> DataFrame:
    """One row: postings per reported skill, total and none_mentioned; zeros when empty."""
    reported = {t.term: t for t in vocab.reported}
    ordered = [reported[name] for name in layout if name in reported]
    ordered += [t for t in vocab.reported_by_position if t.term not in layout]
    return flags.agg(*_count_measures(vocab, ordered))


def unpivot_totals(totals: DataFrame, vocab: Vocabulary) -> DataFrame:
    """One labelled row per reported skill, zero counts included."""
    rows = F.inline(F.array(*[
        F.struct(F.lit(t.label).alias("label"), F.lit(t.ordinal).cast("int").alias("ordinal"),
                 F.col(f"`{t.term}`").alias("count"))
        for t in vocab.reported
    ]))
    return totals.select(rows, "total", "none_mentioned")


def skill_shares(counts: DataFrame) -> DataFrame:
    """Adds pct and none_mentioned_pct, half-even to one decimal, 0.0 on an empty total."""
    return counts.select(
        "label", "ordinal", "count",
        share_pct(F.col("count"), F.col("total")).alias("pct"),
        "total", "none_mentioned",
        share_pct(F.col("none_mentioned"), F.col("total")).alias("none_mentioned_pct"),
    )


def rank_skills(shares: DataFrame) -> DataFrame:
    """Adds rank: count descending, ties in vocabulary (ordinal) order."""
    order = Window.orderBy(F.col("count").desc(), F.col("ordinal").asc())
    return shares.withColumn("rank", F.row_number().over(order).cast("int"))


def ranked_skills(flags: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Totals, unpivot, shares and rank in one plan."""
    return rank_skills(skill_shares(unpivot_totals(skill_totals(flags, vocab), vocab)))


def top_skill(ranked: DataFrame) -> DataFrame:
    """Label, count and pct of rank 1, even when its count is 0."""
    return ranked.where(F.col("rank") == 1).select("label", "count", "pct")


def leader_ratio(ranked: DataFrame, threshold: float = 1.15) -> DataFrame:
    """How many times the leader's count is the runner-up's, with a verdict.

    Both counts positive: ratio rounded half up to one decimal and 'leads'
    when it is at least ``threshold``, else 'similar'.  Only the leader
    positive: 'only_one'; no mentions: 'none'; the ratio is NULL in both.
    """
    top2 = ranked.agg(
        F.max(F.when(F.col("rank") == 1, F.col("label"))).alias("leader"),
        F.max(F.when(F.col("rank") == 2, F.col("label"))).alias("runner_up"),
        F.max(F.when(F.col("rank") == 1, F.col("count"))).alias("c1"),
        F.max(F.when(F.col("rank") == 2, F.col("count"))).alias("c2"),
    )
    both = (F.col("c1") > 0) & (F.col("c2") > 0)
    ratio = F.when(both, round_half_up_1(F.col("c1") / F.col("c2")))
    return top2.select(
        "leader", "runner_up", ratio.alias("ratio"),
        F.when(both & (ratio >= threshold), F.lit("leads"))
         .when(both, F.lit("similar"))
         .when(F.col("c1") > 0, F.lit("only_one"))
         .otherwise(F.lit("none")).alias("verdict"),
    )


def relative_share(ranked: DataFrame) -> DataFrame:
    """Each rounded pct as a percentage of the largest one (1 when that is 0), for bar lengths."""
    top = F.max("pct").over(Window.partitionBy())
    scale = F.when(top == 0, F.lit(1.0)).otherwise(top)
    return ranked.select("rank", "label", "pct", (F.col("pct") / scale * 100).alias("relative"))


def coverage_share(totals: DataFrame) -> DataFrame:
    """none_mentioned_pct and any_pct = 100 - that share, rounded half up again.

    A NULL-description posting is in neither count, so it is counted here as
    naming a tool, as the results page shows it.
    """
    none_pct = share_pct(F.col("none_mentioned"), F.col("total"))
    return totals.select(none_pct.alias("none_mentioned_pct")).select(
        "none_mentioned_pct", round_half_up_1(100 - F.col("none_mentioned_pct")).alias("any_pct"))


def mentions_by_skill(flags: DataFrame, vocab: Vocabulary) -> DataFrame:
    """(skill, mentions) for every term, reported or not, that some posting mentions."""
    counts = flags.agg(*[F.count_if(F.col(t.column)).alias(t.term) for t in vocab.terms])
    rows = F.inline(F.array(*[
        F.struct(F.lit(t.term).alias("skill"), F.col(f"`{t.term}`").alias("mentions"))
        for t in vocab.terms
    ]))
    return counts.select(rows).where(F.col("mentions") > 0)


def skill_cooccurrence(flags: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Postings mentioning both skills, for every pair of reported skills."""
    pairs = list(combinations(vocab.reported, 2))
    counts = flags.agg(*[
        F.count_if(F.col(a.column) & F.col(b.column)).alias(f"p{i}") for i, (a, b) in enumerate(pairs)
    ])
    rows = F.inline(F.array(*[
        F.struct(F.lit(a.label).alias("label_a"), F.lit(b.label).alias("label_b"),
                 F.col(f"p{i}").alias("both"))
        for i, (a, b) in enumerate(pairs)
    ]))
    return counts.select(rows)


def shares_by_group(flags: DataFrame, vocab: Vocabulary, group: str) -> DataFrame:
    """Per value of ``group`` (NULL is a group) and reported skill: count, total and pct."""
    per_group = flags.groupBy(group).agg(
        *[F.count_if(F.col(t.column)).alias(f"c{i}") for i, t in enumerate(vocab.reported)],
        F.count(F.lit(1)).alias("total"),
    )
    rows = F.inline(F.array(*[
        F.struct(F.lit(t.label).alias("label"), F.col(f"c{i}").alias("count"))
        for i, t in enumerate(vocab.reported)
    ]))
    return per_group.select(group, rows, "total").select(
        group, "label", "count", "total", share_pct(F.col("count"), F.col("total")).alias("pct"))


def weekly_shares(flags: DataFrame, vocab: Vocabulary, created: str = "created_date") -> DataFrame:
    """shares_by_group over the Monday-starting week of the creation time; NULL times skipped."""
    weekly = (flags.where(F.col(created).isNotNull())
                   .withColumn("week", F.to_date(F.date_trunc("week", F.col(created)))))
    return shares_by_group(weekly, vocab, "week")


def _salary_mid():
    both = F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull()
    return F.when(both, (F.col("salary_min") + F.col("salary_max")) / 2)


def salary_by_skill(flags: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Per reported skill: postings with a salary midpoint, and the average midpoint."""
    mid = _salary_mid()
    sums = flags.agg(*[
        m for i, t in enumerate(vocab.reported)
        for m in (F.count(F.when(F.col(t.column), mid)).alias(f"n{i}"),
                  F.avg(F.when(F.col(t.column), mid)).alias(f"a{i}"))
    ])
    rows = F.inline(F.array(*[
        F.struct(F.lit(t.label).alias("label"), F.col(f"n{i}").alias("postings"),
                 F.col(f"a{i}").alias("avg_mid"))
        for i, t in enumerate(vocab.reported)
    ]))
    return sums.select(rows)


def salary_quantiles(flags: DataFrame, vocab: Vocabulary, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of salary midpoints per reported skill.

    ``percentile_approx`` keeps a mergeable sketch per skill, built in every
    task and merged after one small shuffle; the returned values are input
    values whose rank is within n / accuracy of the exact one.
    """
    mid = _salary_mid()
    sums = flags.agg(*[
        m for i, t in enumerate(vocab.reported)
        for m in (F.count(F.when(F.col(t.column), mid)).alias(f"n{i}"),
                  F.percentile_approx(F.when(F.col(t.column), mid), [0.5, 0.9], accuracy).alias(f"q{i}"))
    ])
    rows = F.inline(F.array(*[
        F.struct(F.lit(t.label).alias("label"), F.col(f"n{i}").alias("postings"),
                 F.col(f"q{i}")[0].alias("p50"), F.col(f"q{i}")[1].alias("p90"))
        for i, t in enumerate(vocab.reported)
    ]))
    return sums.select(rows).where(F.col("postings") > 0)
