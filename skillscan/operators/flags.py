"""Skill vocabulary and mention flags.

A term is mentioned when the lower-cased description contains it as a plain
substring: 'PostgreSQL' counts for sql and 'laws' for aws, and the title is
never searched.  A NULL description gives NULL flags, never FALSE, so such a
posting counts in the total but neither as naming a skill nor as naming none.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillscan.operators.staging import latest_rows
from skillscan.schemas import FLAG_ATTRIBUTES, STAGE_ORDER


@dataclass(frozen=True)
class Term:
    term: str
    label: str | None
    reported: bool
    ordinal: int | None
    position: int

    @property
    def column(self) -> str:
        return f"mentions_{self.term}"


@dataclass(frozen=True)
class Vocabulary:
    """Terms in flag-column order; ``reported`` in ranking tie order."""

    terms: tuple[Term, ...]

    @property
    def reported(self) -> tuple[Term, ...]:
        return tuple(sorted((t for t in self.terms if t.reported), key=lambda t: t.ordinal))

    @property
    def reported_by_position(self) -> tuple[Term, ...]:
        return tuple(t for t in self.terms if t.reported)

    @classmethod
    def from_rows(cls, rows) -> "Vocabulary":
        terms = [Term(r["term"], r["label"], bool(r["reported"]), r["ordinal"], r["position"])
                 for r in rows]
        return cls(tuple(sorted(terms, key=lambda t: (t.position, t.term))))

    @classmethod
    def from_table(cls, skill_terms: DataFrame) -> "Vocabulary":
        """Read the vocabulary table; it has one row per term, so it is small by design."""
        rows = skill_terms.select("term", "label", "reported", "ordinal", "position").collect()
        return cls.from_rows([r.asDict() for r in rows])


def mention(description: Column, term: str) -> Column:
    return F.lower(description).contains(F.lit(term))


def with_flags(df: DataFrame, vocab: Vocabulary, text: str = "description") -> DataFrame:
    """Add one mentions_<term> column per vocabulary term."""
    return df.select("*", *[mention(F.col(text), t.term).alias(t.column) for t in vocab.terms])


def flag_columns(vocab: Vocabulary) -> list[str]:
    return [t.column for t in vocab.terms]


def skill_flags(staged: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Posting attributes plus one flag per term; description and times are dropped."""
    return with_flags(staged, vocab).select(*FLAG_ATTRIBUTES, *flag_columns(vocab))


def latest_flags(log: DataFrame, vocab: Vocabulary, keep=FLAG_ATTRIBUTES) -> DataFrame:
    """Skill flags of the staged postings, computed before staging.

    Flags depend on one row only, so evaluating them on every log row and then
    staging gives the same rows as staging first; the shuffle on job_id then
    carries booleans instead of description texts of up to 20,000 characters.
    """
    needed = list(dict.fromkeys(["job_id", *STAGE_ORDER, *keep]))
    narrow = log.select(*needed, *[mention(F.col("description"), t.term).alias(t.column)
                                   for t in vocab.terms])
    return latest_rows(narrow).select(*keep, *flag_columns(vocab))


def none_reported(vocab: Vocabulary) -> Column:
    """TRUE when every reported flag is FALSE; NULL when the flags are NULL."""
    return reduce(and_, [~F.col(t.column) for t in vocab.reported])


def any_reported(vocab: Vocabulary) -> Column:
    return reduce(or_, [F.col(t.column) for t in vocab.reported])


def no_skill_postings(flags: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Postings whose reported flags are all FALSE (NULL descriptions excluded)."""
    return flags.where(none_reported(vocab))


def any_skill_postings(flags: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Postings with at least one reported flag TRUE (NULL descriptions excluded)."""
    return flags.where(any_reported(vocab))
