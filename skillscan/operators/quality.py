"""Data checks on the staged tables: job_id is never NULL and never repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataCheckError(RuntimeError):
    """A declared data check found failing rows."""


def check_not_null(df: DataFrame, column: str = "job_id") -> DataFrame:
    """Rows whose key is NULL; the check passes when there are none."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str = "job_id") -> DataFrame:
    """Each non-NULL key occurring more than once, with its number of rows."""
    return (df.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
              .where(F.col("rows") > 1))


def check_results(df: DataFrame, model: str, column: str = "job_id") -> DataFrame:
    """Both checks of one table from a single aggregation on the key.

    Rows: model, column, check, failures, passed.  not_null counts NULL-key
    rows; unique counts distinct non-NULL keys that occur more than once.
    """
    per_key = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    sums = per_key.agg(
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
        F.count_if(F.col(column).isNotNull() & (F.col("n") > 1)).alias("repeats"),
    )
    rows = F.inline(F.array(
        F.struct(F.lit("not_null").alias("check"), F.col("nulls").alias("failures")),
        F.struct(F.lit("unique").alias("check"), F.col("repeats").alias("failures")),
    ))
    return (sums.select(rows)
                .select(F.lit(model).alias("model"), F.lit(column).alias("column"), "check",
                        "failures", (F.col("failures") == 0).alias("passed")))


def quality_report(models: dict[str, DataFrame], column: str = "job_id") -> DataFrame:
    """Results of both checks on every named table."""
    frames = [check_results(df, name, column) for name, df in models.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def require_passed(report: DataFrame) -> None:
    """Raise DataCheckError when any check of a materialised report failed."""
    failed = [r.asDict() for r in report.where(~F.col("passed")).collect()]
    if failed:
        names = ", ".join(f"{r['model']}.{r['column']} {r['check']} ({r['failures']})" for r in failed)
        raise DataCheckError(f"data checks failed: {names}")
