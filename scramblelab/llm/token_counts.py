"""Document lengths in flat token files that have no index.

A token file is a plain run of unsigned ids in which a separator id closes each
document.  Files follow each other in the order of their paths, and a document may go
on from one file into the next.  Each file is searched block by block with array
operations; a prefix scan over one small row a file then joins up the documents that
cross a boundary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .common import kept

BLOCK = 1 << 20


def separator_places(content: bytes, separator: int, kind: str = "<u2", block: int = BLOCK) -> np.ndarray:
    """Positions of the separator in a file's ids."""
    ids = np.frombuffer(content, kind)
    found = [k + np.flatnonzero(ids[k:k + block] == separator) for k in range(0, len(ids), block)]
    return np.concatenate(found) if found else np.empty(0, np.int64)


def document_lengths(spark: SparkSession, folder: str, separator: int, kind: str = "<u2") -> DataFrame:
    """``document`` (a number from 0), ``start`` and ``tokens`` of every document in a folder's token files.

    ``start`` counts the ids before it in all files, separators included; ``tokens`` leaves
    the separator out, so two separators in a row hold an empty document.  Ids after
    the last separator are a last document that is not ``closed``.  ``kind`` is the NumPy type of
    an id; a file whose size is no multiple of it is an error.  Empty files count for
    nothing.  One task reads a file at a time, so files should stay within a few
    hundred MB, as sharded corpora do.
    """
    ship_package(spark)
    width = np.dtype(kind).itemsize
    files = spark.read.format("binaryFile").load(folder)

    def scan(batches):
        for b in batches:
            for path, content in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                at = separator_places(content, separator, kind)
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(at), pa.string()), pa.array(np.arange(len(at))), pa.array(at)], ["path", "nth", "at"])

    ends = kept(files.select("path", "content").mapInArrow(scan, "path string, nth long, at long"))
    before = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (files.select("path", F.expr(f"length div {width}").alias("size"))
             .join(ends.groupBy("path").agg(F.count("*").alias("n"), F.max("at").alias("last")), "path", "left")
             .withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0))))
    scanned = kept(sizes.select(
        "path", "size", "offset", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max(F.col("offset") + F.col("last") + 1).over(before), F.lit(0)).alias("open_since")))
    own = Window.partitionBy("path").orderBy("at")
    closed = (ends.withColumn("previous", F.lag("at").over(own)).join(scanned, "path")
              .withColumn("start", F.coalesce(F.col("offset") + F.col("previous") + 1, F.col("open_since")))
              .select((F.col("documents") + F.col("nth")).alias("document"), "start",
                      (F.col("offset") + F.col("at") - F.col("start")).alias("tokens"), F.lit(True).alias("closed")))
    total = scanned.agg(F.sum("size").alias("size"))
    rest = (closed.agg(F.count("*").alias("document"), F.coalesce(F.max(F.col("start") + F.col("tokens") + 1), F.lit(0)).alias("start"))
            .join(total, F.col("start") < F.col("size"))
            .select("document", "start", (F.col("size") - F.col("start")).alias("tokens"), F.lit(False).alias("closed")))
    return closed.union(rest)
