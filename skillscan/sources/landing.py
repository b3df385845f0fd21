"""Landing folders: documents by file name, packed many to a file.

A folder takes any number of writes, each of which adds Parquet files with a row per document.  Of documents with one
name, readers see the one written last, so writing some names again replaces those and leaves the others.  Packed, a folder of a
million documents is as quick to list as one of ten.  A document reads back byte for byte.  The modification time of its file
stands for the landing time, and a hash of that file's path and its own name for its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscan.operators.landing import landing_folder
from skillscan.schemas import LANDING_FILES
from skillscan.sources import storage


LAYOUT = "source_file string, content string"


def add_documents(documents: DataFrame, landing_dir: str) -> None:
    """Write documents (source_file, content) into a landing folder; they replace earlier ones of their names."""
    documents.select("source_file", "content").write.mode("append").parquet(landing_dir)


def scan_landing_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per landed document, in the landing table layout; no row for a missing folder."""
    if not storage.exists(spark, landing_dir):
        return spark.createDataFrame([], LANDING_FILES)
    written = _documents(spark.read.schema(LAYOUT).parquet(landing_dir))
    return landing_folder(written).select("file_id", "source_file", "landed_at", "content")


def stream_landing_folder(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The documents of a landing folder as a stream, oldest first; a name written again arrives again."""
    reader = spark.readStream.schema(LAYOUT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _documents(reader.parquet(landing_dir))


def _documents(files: DataFrame) -> DataFrame:
    return files.select(
        F.xxhash64(F.col("_metadata.file_path"), "source_file").alias("file_id"), "source_file",
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"), "content")
