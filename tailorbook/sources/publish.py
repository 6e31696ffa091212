"""Writing published tables, and the shared working folder for checkpoints.

The working folder is the cluster's ``spark.checkpoint.dir``; it must be a
shared file system on a cluster. Only in local mode, when it is unset, a fresh
local folder is taken.

Tables are published as immutable versions ``<root>/<name>/v=<stamp>``; a new
version replaces the previous one for readers, who always take the newest
committed version. Nothing is deleted, so a reader mid-scan never loses files
and a stopped job leaves the last good version in place.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        d = tempfile.mkdtemp(prefix="tailorbook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared working folder (survives executor loss)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stage(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as Parquet under the shared working folder and read it back.

    For a large intermediate that several branches of one plan read: it is
    computed in a single pass (a checkpoint of an unpersisted plan computes it
    again to write it), columnar and compressed, and the read-back plan starts
    at the files, so a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/stage-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return spark.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Paths of the data files in a folder, in the order of their names."""
    fs, p = _fs(spark, path)
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isFile() and s.getPath().getName()[0] not in "_.")


def read_bytes(spark: SparkSession, path: str, start: int, size: int) -> bytes:
    """``size`` bytes of a file from ``start`` on, without reading what stands before them."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        stream.seek(start)
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream, size))
    finally:
        stream.close()


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def new_version() -> str:
    return f"v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def publish_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> str:
    """Write a new version of a table and return its path."""
    path = f"{root.rstrip('/')}/{name}/{new_version()}"
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w = w.option("header", True).option("nullValue", "")
    w.save(path)
    return path


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    base = f"{root.rstrip('/')}/{name}"
    done = [v for v in list_dirs(spark, base) if v.startswith("v=")
            and exists(spark, f"{base}/{v}/_SUCCESS")]
    return f"{base}/{done[-1]}" if done else None


def read_published(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    path = latest_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    r = spark.read.format(fmt)
    if fmt == "csv":
        r = r.option("header", True).option("inferSchema", True)
    return r.load(path)


def export_csv(df: DataFrame, root: str, name: str) -> str:
    """A report extract as CSV with a header; nulls are written as empty fields."""
    return publish_table(df, root, name, fmt="csv")
