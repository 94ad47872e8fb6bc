"""Report jobs over the scored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import history, reports
from ..operators.results import check_widths
from ..sources.tables import scan_result_files
from .prepare import pieces
from .results import merged_lines, scored


def metric_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of 16 exact averages over the scored table."""
    return reports.metric_averages(scored(spark, tables_dir))


def move_distribution(spark: SparkSession, tables_dir: str, column: str = "W_BL") -> DataFrame:
    """Distribution of one scored column with rarity and share."""
    return reports.move_distribution(scored(spark, tables_dir), column)


def easiest_scrambles(spark: SparkSession, tables_dir: str, by: str = "DUAL_XXXC", k: int = 25) -> DataFrame:
    """The k scored scrambles lowest in ``by``."""
    return reports.easiest(scored(spark, tables_dir), by, k)


def event_level_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact averages of white, dual and neutral at every level, per event."""
    return reports.event_level_averages(scored(spark, tables_dir))


def competition_cross_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per competition: scrambles, mean and best dual and neutral cross."""
    return reports.competition_cross_summary(scored(spark, tables_dir))


def level_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distributions of all 26 derived columns in long form."""
    return reports.level_distributions(scored(spark, tables_dir))


def colour_neutral_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often dual beats white and neutral beats dual, per level."""
    return reports.colour_neutral_gain(scored(spark, tables_dir))


def average_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reported averages after each moment at which result files were saved, to find the download behind a jump."""
    replaced = history.replacements(pieces(spark, tables_dir), merged_lines(spark, tables_dir))
    return history.average_history(replaced, check_widths(scan_result_files(spark, tables_dir)).where("accepted"))


def running_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value counts of all derived columns over scrambles with results, after each moment that changed them."""
    return history.level_count_history(history.replacements(pieces(spark, tables_dir), merged_lines(spark, tables_dir)))
