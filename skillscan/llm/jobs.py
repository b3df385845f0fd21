"""Corpus jobs over a folder of tables; each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscan.llm import (
    leaks,
    line_dedup,
    near_duplicates,
    ngram_join,
    quality,
    repeats,
    secrets,
    sharding,
    token_files,
    word_bpe,
)
from skillscan.llm.common import documents, staged
from skillscan.sources import storage

END_OF_DOCUMENT = 2


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _flat_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a batch as one little-endian array, and where each document's ids begin and end."""
    return ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()


def token_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files and describe each document's place in them.

    start counts the ids of all documents before it in doc_id order, n_tokens
    includes the end id, ids_crc32 is the checksum of its ids as read back.
    """
    path = storage.new_work_dir(spark, "token-stream")
    token_files.write_tokens(documents(spark, tables_dir), tokenizer_json("byte_bpe_50k.json"), END_OF_DOCUMENT, path)

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            flat, ends = _flat_ids(b["ids"])
            crcs = [zlib.crc32(flat[i:j]) for i, j in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["part"], b["part_start"], b["n_tokens"], pa.array(crcs, pa.int64())],
                names=["doc_id", "part", "part_start", "n_tokens", "ids_crc32"])

    rows = token_files.read_tokens(spark, path).mapInArrow(
        checksums, "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long")
    return rows.join(token_files.read_offsets(spark, path), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the word vocabulary, decode the ids again, and fingerprint both.

    The fingerprints let two runs, or two implementations, be compared without moving ids or texts.
    """
    docs, tokenizer = documents(spark, tables_dir), tokenizer_json("word_bpe_49k.json")
    encoded = word_bpe.encode_documents(docs, tokenizer, word_bpe.build_lexicon(docs, tokenizer))

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = word_bpe.WordCodec(tokenizer)
        for b in batches:
            flat, ends = _flat_ids(b["ids"])
            spans = [flat[i:j] for i, j in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array(np.diff(ends), pa.int64()),
                 pa.array([hashlib.sha256(s).hexdigest() for s in spans], pa.string()),
                 pa.array([hashlib.sha256(codec.decode(s).encode()).hexdigest() for s in spans], pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.mapInArrow(fingerprints, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.apply_rules(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_boilerplate_words")


def frequent_lines(docs: DataFrame, min_docs: int = 10, spare_whole: bool = False) -> DataFrame:
    """Drop the lines that at least ``min_docs`` of these documents share; ``spare_whole`` leaves no text empty."""
    counts = staged(line_dedup.count_lines(docs), "line-counts")
    filters = staged(line_dedup.build_filters(counts, min_docs), "line-filters")
    return line_dedup.drop_frequent_lines(docs, counts, filters, min_docs, spare_whole)


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before and dropped, and a fingerprint of what is left, for every document."""
    return frequent_lines(documents(spark, tables_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, all spans, and a fingerprint of the certain ones."""
    found = secrets.find_secrets(documents(spark, tables_dir))
    names = F.array(*[F.lit(k) for k in secrets.KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("findings", lambda s: s["kind"] != secrets.KINDS.index("live"))
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards whose document counts differ by one at most, copies kept together where they fit."""
    return sharding.assign_shards(documents(spark, tables_dir), 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document and benchmark item found in it."""
    found = leaks.find_leaks(documents(spark, tables_dir).select("doc_id", "text"),
                             spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document, over two-word shingles."""
    return near_duplicates.link_documents(documents(spark, tables_dir), shingle_words=2).select(
        "doc_id", "n_shingles", "component_id", "kept")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of every document, linked by similar sets of five-word shingles."""
    return ngram_join.join_similar(documents(spark, tables_dir)).select("doc_id", "n_shingles", "component_id")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur twice.

    A character that a cut splits shows as U+FFFD in ``text``; the fingerprint is that of the exact bytes.
    """
    left = repeats.cut_repeated_bytes(documents(spark, tables_dir).select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("content").cast("string")).alias("text"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 35-word passages that occur twice."""
    return repeats.cut_repeated_words(documents(spark, tables_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
