"""Staging: the most recently loaded row of every posting.

The winner of a posting is chosen by load time, never by creation date, with
the lineage columns breaking ties (newest landing file, then position, then
keyword, all descending).  NULL ids form one group and keep one row.

The plan is ``row_number() ... = 1`` over ``partitionBy(job_id)``, which Spark
turns into a WindowGroupLimit that keeps one row per id in every map task
before the shuffle and again after it.  A promoted posting that appears on
most result pages therefore sends one row per task across the network, not
all of its sightings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillscan.schemas import STAGE_ORDER, STAGED_COLUMNS


def latest_rows(df: DataFrame, key: str | Sequence[str] = "job_id",
                order: Sequence[str] = STAGE_ORDER) -> DataFrame:
    """Keep the first row of every key under ``order`` (all descending, NULLs last)."""
    keys = [key] if isinstance(key, str) else list(key)
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return (df.withColumn("__rank", F.row_number().over(window))
              .where(F.col("__rank") == 1)
              .drop("__rank"))


def latest_postings(log: DataFrame) -> DataFrame:
    """One row per job_id of the posting log, with the eleven staged columns."""
    return latest_rows(log).select(*STAGED_COLUMNS)
