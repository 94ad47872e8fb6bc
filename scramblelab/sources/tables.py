"""Scans of the three raw tables.

Each scan selects the named columns explicitly, so Parquet column pruning
and predicate pushdown reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import EXPORT_COLUMNS

RESULT_COLUMNS = ["file_name", "content", "saved_at"]
GRID_COLUMNS_RAW = ["scramble_id", "read_no", "col_name", "row_no", "cell", "read_at"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upstream scramble export: one row per official scramble record."""
    return spark.read.parquet(table_path(tables_dir, "scramble_export")).select(*EXPORT_COLUMNS)


def scan_result_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloaded solver result files, one row per file with its whole text."""
    return spark.read.parquet(table_path(tables_dir, "result_files")).select(*RESULT_COLUMNS)


def scan_grid_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polled reads of the solver's result grid, one row per cell per read."""
    return spark.read.parquet(table_path(tables_dir, "grid_reads")).select(*GRID_COLUMNS_RAW)
