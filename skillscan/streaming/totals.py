"""Running skill totals over a streamed posting log.

The totals count staged postings: one row per job_id, the one with the
latest load (ties by source_file, result_pos, search_keyword, all
descending).  A late row can replace a posting's winner, and then the
posting's counts move from the old flags to the new ones.

Per micro-batch:

1. Every log row is cut to its posting id, the columns of the winner order and
   one flag per reported term.
2. The batch's winners are put into a narrow table of all postings so far
   (``streaming.current``).
3. That table is counted, and the totals are written as version ``batch_id``,
   so a replayed batch rewrites its own version and never adds twice.

The narrow table holds no texts, so counting it anew costs little; every few batches it is compacted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skillscan.operators.flags import Vocabulary, mention
from skillscan.operators.metrics import skill_totals
from skillscan.schemas import BIGINT, BOOLEAN, POSTING_LOG, STAGE_ORDER, struct
from skillscan.sources import storage
from skillscan.streaming.current import compact, upsert_batch, winners

COMPACT_EVERY = 16
"""Batches from one base version of the narrow table to the next."""


def _narrow(rows: DataFrame, vocab: Vocabulary) -> DataFrame:
    return rows.select("job_id", *STAGE_ORDER, *[mention(F.col("description"), t.term).alias(t.column) for t in vocab.reported])


def _narrow_schema(vocab: Vocabulary):
    return struct(*[(c, POSTING_LOG[c].dataType) for c in ("job_id", *STAGE_ORDER)], *[(t.column, BOOLEAN) for t in vocab.reported])


def totals_layout(vocab: Vocabulary, layout: tuple[str, ...]) -> list[str]:
    reported = [t.term for t in vocab.reported]
    ordered = [name for name in layout if name in reported]
    ordered += [t.term for t in vocab.reported_by_position if t.term not in layout]
    return ordered + ["total", "none_mentioned"]


def zero_totals(spark: SparkSession, vocab: Vocabulary, layout: tuple[str, ...]) -> DataFrame:
    columns = totals_layout(vocab, layout)
    return spark.range(1).select(*[F.lit(0).cast("long").alias(c) for c in columns])


def maintain_skill_totals(stream: DataFrame, vocab: Vocabulary, totals_dir: str, checkpoint_dir: str,
                          layout: tuple[str, ...], trigger: dict | None = None) -> StreamingQuery:
    """Start the query that keeps ``totals_dir`` equal to the skill totals of the streamed log."""
    spark, postings_dir, schema = stream.sparkSession, f"{totals_dir}/postings", _narrow_schema(vocab)

    def count(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, postings_dir, batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            compact(spark, postings_dir, batch_id, schema)
        postings = winners(spark, postings_dir, schema, through_batch=batch_id)
        storage.publish(skill_totals(postings, vocab, layout).coalesce(1), totals_dir, version=batch_id)

    writer = _narrow(stream, vocab).writeStream.foreachBatch(count).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _totals_schema(columns: list[str]):
    return struct(*[(c, BIGINT) for c in columns])


def current_totals(spark: SparkSession, totals_dir: str, vocab: Vocabulary, layout: tuple[str, ...]) -> DataFrame:
    """The newest totals written by ``maintain_skill_totals``; zeros before the first batch."""
    columns = totals_layout(vocab, layout)
    version = storage.current_version(spark, totals_dir)
    if version is None:
        return zero_totals(spark, vocab, layout)
    return spark.read.schema(_totals_schema(columns)).parquet(storage.version_path(totals_dir, version))
