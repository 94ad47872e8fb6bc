"""Structured Streaming ingest of result files and polled grid reads.

Both jobs read their table as a file stream.  Each micro-batch is written as one
committed folder named by its number, so a batch that stops half way leaves
nothing behind that counts, and one that runs again after its commit adds nothing.
``trigger(availableNow=True)`` drains what is there and stops, so a run is also a
restartable batch job.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import grid
from ..operators import results as res
from ..session import checkpoint_root
from ..sources import store
from ..sources.tables import GRID_COLUMNS_RAW, table_path

MERGED_COLUMNS = ["file_name", "line_no", "id", "metrics"]
MERGED_SCHEMA = "file_name string, line_no int, id long, metrics array<int>"
CHECKED_SCHEMA = "file_name string, saved_at timestamp, lines int, width int, max_width int, accepted boolean"
FILES_SCHEMA = "file_name string, content string, saved_at timestamp"
GRID_SCHEMA = "scramble_id long, read_no int, col_name string, row_no int, cell string, read_at timestamp"
METRICS_SCHEMA = "scramble_id long, cells int, read_no int, last_read_at timestamp, metrics array<int>"
FILES_PER_BATCH = 20


def work_folder(spark: SparkSession, tables_dir: str, job: str) -> str:
    """The folder that keeps a job's progress for one input."""
    return f"{checkpoint_root(spark)}/scramblelab/streams/{job}-{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}"


def drain(spark: SparkSession, path: str, schema: str, base: str, tables: dict, gather=None) -> None:
    """Write everything new under ``path`` to the tables under ``base``.

    ``tables`` maps each table's name to the step that makes its rows from a batch; a batch is done once all
    have it.  ``path`` may be one Parquet file or a folder of them.  With ``gather``, an aggregation of the stream,
    a batch holds the groups that it changed, each with all its rows so far.
    """
    def write(batch: DataFrame, number: int) -> None:
        for name, convert in tables.items():
            store.write_batch(convert(batch), f"{base}/{name}", number)

    pattern = path[:-1] + f"[{path[-1]}]"  # a stream takes a single file only through a pattern
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(pattern)
    ((gather(rows).writeStream.outputMode("update") if gather else rows.writeStream).foreachBatch(write)
     .option("checkpointLocation", f"{base}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def _read(spark: SparkSession, table: str, schema: str) -> DataFrame:
    rows = store.read_batches(spark, table)
    return spark.createDataFrame([], schema) if rows is None else rows


def stream_result_files(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Ingest result files as they arrive; returns the accepted lines of all files so far.

    Each file, accepted or rejected, also goes on record with its width (see ``ingested_files``).
    """
    base = work_dir or work_folder(spark, tables_dir, "result_files")
    drain(spark, table_path(tables_dir, "result_files"), FILES_SCHEMA, base, {
        "files": lambda files: res.check_widths(files).select("file_name", "saved_at", "lines", "width", "max_width", "accepted"),
        "batches": lambda files: res.merge_lines(files).select(*MERGED_COLUMNS)})
    return _read(spark, f"{base}/batches", MERGED_SCHEMA)


def ingested_files(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every file that the stream has taken in, and whether its lines were accepted."""
    return _read(spark, f"{work_dir or work_folder(spark, tables_dir, 'result_files')}/files", CHECKED_SCHEMA)


def _cells_by_scramble(reads: DataFrame) -> DataFrame:
    return reads.groupBy("scramble_id").agg(F.collect_set(F.struct(*GRID_COLUMNS_RAW[1:])).alias("cells"))


def _current_metrics(changed: DataFrame) -> DataFrame:
    """One row a changed scramble: the metrics of its latest complete read, null if there is none, and its number of cells."""
    changed = changed.checkpoint()  # the stream's state may be read only once a batch
    latest = grid.latest_complete(grid.read_summaries(changed.select("scramble_id", F.inline("cells"))))
    return changed.select("scramble_id", F.size("cells").alias("cells")).join(latest, "scramble_id", "left")


def stream_grid_reads(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Follow grid reads as they arrive; returns each scramble's latest complete metrics.

    The stream's state keeps each scramble's cells, so a read that spans batches is judged on all of them.  A batch
    writes one row for each scramble that it changed.  That row replaces the scramble's earlier ones, as it rests on more cells.
    """
    base = work_dir or work_folder(spark, tables_dir, "grid_metrics")
    drain(spark, table_path(tables_dir, "grid_reads"), GRID_SCHEMA, base, {"metrics": _current_metrics}, _cells_by_scramble)
    rows = _read(spark, f"{base}/metrics", METRICS_SCHEMA)
    return (rows.groupBy("scramble_id").agg(F.max_by(F.struct("read_no", "last_read_at", "metrics"), "cells").alias("r"))
            .where("r.read_no is not null").select("scramble_id", "r.*"))
