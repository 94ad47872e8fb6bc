"""Jobs over polled solver grid reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import grid
from ..sources.tables import scan_grid_reads


def parse_grid_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every polled cell with its metric name and integer value."""
    return grid.parse_cells(scan_grid_reads(spark, tables_dir)).select(
        "scramble_id", "read_no", "metric", "value")


def latest_complete_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scramble, the 90 values of its latest complete read."""
    return grid.latest_complete(grid.read_summaries(scan_grid_reads(spark, tables_dir)))


def unfinished_grid_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scrambles whose grid never became complete, with the last read's progress."""
    return grid.unfinished(grid.read_summaries(scan_grid_reads(spark, tables_dir)))


def fast_solve_warnings(spark: SparkSession, tables_dir: str, threshold_ms: int = 1499) -> DataFrame:
    """Scrambles whose grid became complete suspiciously fast."""
    return grid.fast_solves(grid.read_summaries(scan_grid_reads(spark, tables_dir)), threshold_ms)


# DuckDB SQL stating what ``parse_grid_cells`` returns.
PARSE_GRID_CELLS_SQL = r"""
SELECT scramble_id, read_no,
       CASE WHEN list_position(['None', 'z2', 'z''', 'z', 'x''', 'x'], col_name) IS NOT NULL
             AND row_no BETWEEN 1 AND 15
            THEN ['Y', 'W', 'O', 'R', 'G', 'B'][list_position(['None', 'z2', 'z''', 'z', 'x''', 'x'], col_name)]
                 || '_' ||
                 ['C', 'BL', 'BR', 'FR', 'FL', 'BL_BR', 'BL_FR', 'BL_FL', 'BR_FR', 'BR_FL', 'FR_FL',
                  'BL_BR_FR', 'BL_BR_FL', 'BL_FR_FL', 'BR_FR_FL'][row_no]
       END AS metric,
       TRY_CAST(NULLIF(regexp_extract(cell, '^\s*([+-]?[0-9]+)', 1), '') AS INTEGER) AS value
FROM grid_reads
"""
