"""Work folders and versioned tables on the cluster's shared file system.

Plain Parquet folders have no transactions, so tables that readers must see
whole are written as versions: each write goes to a new folder
``<table>/v=<n>`` and becomes current only once Spark's committer has
written its ``_SUCCESS`` marker.  Readers always open the newest complete
version, so a failed or half-done write is never seen and the previous
version stays readable until the switch.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v=(\d+)$")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    A local session without one gets a private temporary folder; a cluster
    session must name a shared folder, since executors on other machines
    cannot see a local one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="skillscan-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/skillscan/{purpose}-{uuid.uuid4().hex}"


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame that several later steps read to a fresh work folder, and read it back.

    The files lie in the shared folder of ``spark.checkpoint.dir``, so a lost executor costs a reread, not a second
    run of what made the frame.  That also makes the frame's shuffle files useless, and they are deleted at once.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write one small file to the shared file system."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath)
    try:
        out.write(content)
    finally:
        out.close()


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Complete versions of a versioned table, oldest first."""
    done = []
    for name in list_names(spark, table_dir):
        m = _VERSION.match(name)
        if m and exists(spark, f"{table_dir}/{name}/_SUCCESS"):
            done.append(int(m.group(1)))
    return sorted(done)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir}/v={version:012d}"


def current_version(spark: SparkSession, table_dir: str, before: int | None = None) -> int | None:
    """Newest complete version, optionally only among those below ``before``."""
    found = [v for v in versions(spark, table_dir) if before is None or v < before]
    return found[-1] if found else None


def publish(df: DataFrame, table_dir: str, version: int | None = None, fmt: str = "parquet") -> int:
    """Write ``df`` as a new version of a table and return its number.

    Writing the same version number again replaces that version, so a job
    retried with the same number (such as a streaming batch id) leaves one copy.
    """
    spark = df.sparkSession
    if version is None:
        latest = current_version(spark, table_dir)
        version = 0 if latest is None else latest + 1
    df.write.mode("overwrite").format(fmt).save(version_path(table_dir, version))
    return version


def read_current(spark: SparkSession, table_dir: str, schema: StructType, fmt: str = "parquet",
                 before: int | None = None) -> DataFrame:
    """The current version of a table; an empty frame when none is complete yet."""
    version = current_version(spark, table_dir, before)
    if version is None:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "json":
        reader = reader.option("multiLine", True)
    return reader.load(version_path(table_dir, version))
