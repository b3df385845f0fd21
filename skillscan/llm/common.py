"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscan.sources import storage

SPACE = r"\x20\x09-\x0D"
"""The characters that part words, as a regular-expression class body."""

WORD = rf"[^{SPACE}]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


staged = storage.stage


def row_key() -> Column:
    """A key for one document row: equal only for rows with equal doc_id and text.

    Rows without a doc_id and rows that repeat one still get results of their
    own text; exact repeats of a row share a key and get the same result.
    """
    return F.xxhash64("doc_id", "text")


SENT = 1 << 20
"""Up to that many keys of documents, about 50 MB, are sent to every task."""


def sent(keys: DataFrame) -> DataFrame:
    """Keys of documents to join with their texts: while they fit every task, the texts are not shuffled to find them."""
    return F.broadcast(keys) if keys.count() <= SENT else keys


def plain_text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))
