"""Streaming jobs over landed documents and the posting log.

Each job is a ``foreachBatch`` sink whose writes are keyed by the batch id:
a batch replayed after a failure overwrites its own output instead of adding
a second copy, and the checkpoint records which input files were consumed,
so a restart neither loses nor repeats rows.  Jobs run with
``trigger(availableNow=True)`` by default: they process what has arrived and
stop, which suits a daily schedule; pass another trigger to run continuously.

The current-postings table lives in ``streaming.current`` and the running
skill totals in ``streaming.totals``; both put each batch's winning rows into
a table keyed by job_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skillscan.operators import landing as ld
from skillscan.schemas import LANDING_FILES, POSTING_LOG
from skillscan.sources import storage


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed documents (rows of the landing table layout) arriving as Parquet files."""
    reader = spark.readStream.schema(LANDING_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def log_stream(spark: SparkSession, log_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Posting-log rows arriving as Parquet files."""
    reader = spark.readStream.schema(POSTING_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(log_dir)


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """Everything a batch-keyed sink has written, without the batch folder column."""
    if not storage.exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())


def _start(stream: DataFrame, handler, checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def incremental_load(stream: DataFrame, log_dir: str, quarantine_dir: str, checkpoint_dir: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Append the postings of every newly landed document to ``log_dir`` exactly once.

    Every landed row is a new document, so a same-name rewrite is loaded too.
    Invalid documents go to ``quarantine_dir`` with their reason.  loaded_at
    is the processing time of the batch.  The log folder belongs to this job
    alone; batch loads write elsewhere.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        flattened = storage.stage(ld.flatten_documents(batch), "arrived-documents")
        rows = ld.stamp(flattened.where("result_pos IS NOT NULL"), F.localtimestamp())
        rows.write.mode("overwrite").parquet(_batch_dir(log_dir, batch_id))
        (flattened.where("reason IS NOT NULL").select("file_id", "source_file", "reason")
         .write.mode("overwrite").parquet(_batch_dir(quarantine_dir, batch_id)))
    return _start(stream, load, checkpoint_dir, trigger)
