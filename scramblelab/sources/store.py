"""Versioned table folders with an atomic switch to the newest version.

A table lives in ``<root>/v=<version>/``.  A version counts only once its
write has finished and a commit marker ``_COMMITTED`` sits beside the data,
so readers never see a half-written or failed load and the previous version
stays readable.  File-system calls go through the Hadoop ``FileSystem`` API
so the same code works on HDFS, object stores and local disk.
"""

from __future__ import annotations

import time
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file (a marker or a bound) with the given text."""
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    rows = spark.read.text(path, wholetext=True).collect()
    return rows[0][0] if rows else ""


def committed_versions(spark: SparkSession, root: str) -> list:
    """Version folder names under ``root`` that carry a commit marker, oldest first."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), MARKER)):
            out.append(name)
    return sorted(out)


def new_version_name() -> str:
    return f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_batch(df: DataFrame, root: str, number: int) -> None:
    """Write a stream's batch as one committed version, unless an earlier run has committed it.

    A table kept this way is the union of all its committed versions, so the cost of a
    batch doesn't grow with the table.
    """
    spark, batch = df.sparkSession, f"{root.rstrip('/')}/v={number:020d}"
    fs, _, jvm = _fs(spark, root)
    if not fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{batch}-*/{MARKER}")):
        path = f"{batch}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        write_text_file(spark, f"{path}/{MARKER}", "")


def read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """All rows of a table's committed versions; None if there are none."""
    versions = committed_versions(spark, root)
    return spark.read.parquet(*[f"{root.rstrip('/')}/{v}" for v in versions]) if versions else None


def write_version(df: DataFrame, root: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version of the table at ``root`` and commit it.

    If the write fails, no marker is written and the earlier version stays
    current.  Returns the version path.
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{new_version_name()}"
    df.write.mode("errorifexists").format(fmt).options(**options).save(path)
    write_text_file(spark, f"{path}/{MARKER}", "")
    return path


def current_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return f"{root.rstrip('/')}/{versions[-1]}" if versions else None


def read_current(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame | None:
    path = current_path(spark, root)
    return spark.read.format(fmt).load(path) if path else None


def name_single_files(spark: SparkSession, path: str, partition: str, pattern: str) -> list:
    """Give each ``partition=<v>`` folder's single data file the name ``pattern.format(v)``.

    Used after a ``partitionBy`` write where every partition was written by
    one task; the files move to ``path`` itself.  Returns the new names.
    """
    fs, p, jvm = _fs(spark, path)
    names = []
    for st in fs.listStatus(p):
        folder = st.getPath().getName()
        if not (st.isDirectory() and folder.startswith(partition + "=")):
            continue
        value = unquote(folder.split("=", 1)[1])
        data = [f for f in fs.listStatus(st.getPath())
                if f.isFile() and not f.getPath().getName().startswith((".", "_"))]
        for i, f in enumerate(sorted(data, key=lambda x: x.getPath().getName())):
            name = pattern.format(value) if i == 0 else pattern.format(f"{value}-{i}")
            fs.rename(f.getPath(), jvm.org.apache.hadoop.fs.Path(p, name))
            names.append(name)
    return names
