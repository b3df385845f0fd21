"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written and read again before the next stage starts, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscan.llm import jobs, leaks, near_duplicates, quality, word_bpe
from skillscan.llm.common import documents, staged


def _as_documents(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject short, repetitive and boilerplate documents; cut boilerplate lines from the others."""
    return _as_documents(quality.apply_rules(docs).where("kept"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that ten documents or more share.

    A text made of such lines alone stays whole: it is a copied text, of which near-dedup keeps one.
    """
    return _as_documents(jobs.frequent_lines(docs, spare_whole=True))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return _as_documents(near_duplicates.link_documents(docs).where("kept"))


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _as_documents(leaks.find_leaks(docs, items).where(F.size("leaks") == 0))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, ids and n_tokens of every document left."""
    tokenizer = jobs.tokenizer_json("word_bpe_49k.json")
    encoded = word_bpe.encode_documents(docs, tokenizer, word_bpe.build_lexicon(docs, tokenizer))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
