"""Tables with the winning row of every posting, kept up to date from a streamed posting log.

A posting's winning row is the one with the latest load (ties by source_file, result_pos,
search_keyword, all descending).  A late row with an older load never replaces a newer winner.

Each micro-batch is staged by itself, and its winners are written as the folder
``changes/batch=<id>``, which replaces itself when a batch is replayed.  A batch therefore
costs its own size, however many postings the table holds.  The table is the same staging rule applied
to the changes of all batches; ``compact`` writes it as a base version, and
later reads combine the newest base with the changes of the batches after it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skillscan.operators.staging import latest_rows
from skillscan.schemas import LOG_COLUMNS, POSTING_LOG, STAGED_COLUMNS
from skillscan.sources import storage

_BATCH = re.compile(r"^batch=(\d+)$")


def upsert_batch(rows: DataFrame, table_dir: str, batch_id: int) -> None:
    """Put the winners of one batch into a table; the same batch again replaces itself."""
    latest_rows(rows).write.mode("overwrite").parquet(f"{table_dir}/changes/batch={batch_id:012d}")


def maintain_current_postings(stream: DataFrame, table_dir: str, checkpoint_dir: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Start the query that keeps the current-postings table of ``table_dir`` up to date."""

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch.select(*LOG_COLUMNS), table_dir, batch_id)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _change_batches(spark: SparkSession, table_dir: str, after: int | None, through: int | None) -> list[str]:
    found = []
    for name in storage.list_names(spark, f"{table_dir}/changes"):
        m = _BATCH.match(name)
        if m and (after is None or int(m.group(1)) > after) and (through is None or int(m.group(1)) <= through) and \
                storage.exists(spark, f"{table_dir}/changes/{name}/_SUCCESS"):
            found.append(f"{table_dir}/changes/{name}")
    return found


def winners(spark: SparkSession, table_dir: str, schema: StructType = POSTING_LOG,
            through_batch: int | None = None) -> DataFrame:
    """The winning row of every job_id, optionally as the table stood after ``through_batch``."""
    before = None if through_batch is None else through_batch + 1
    base_version = storage.current_version(spark, f"{table_dir}/base", before)
    base = storage.read_current(spark, f"{table_dir}/base", schema, before=before)
    changes = _change_batches(spark, table_dir, base_version, through_batch)
    if changes:
        base = base.unionByName(spark.read.schema(schema).parquet(*changes).select(*schema.fieldNames()))
    return latest_rows(base)


def current_postings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table: the winning row of every job_id, with the eleven staged columns."""
    return winners(spark, table_dir).select(*STAGED_COLUMNS)


def compact(spark: SparkSession, table_dir: str, through_batch: int, schema: StructType = POSTING_LOG) -> int:
    """Write the table as it stands after ``through_batch`` as the base for later reads.

    Later reads take the base and only the changes of later batches.
    """
    return storage.publish(winners(spark, table_dir, schema, through_batch), f"{table_dir}/base", version=through_batch)
