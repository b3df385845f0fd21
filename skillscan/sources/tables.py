"""Reading the job tables of a table folder under their fixed schemas."""

from pyspark.sql import DataFrame, SparkSession

from skillscan.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder holding <name>.parquet files, read under its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A posting log stored as a Parquet folder or file, under the log schema."""
    return spark.read.schema(TABLES["posting_log"]).parquet(path)
