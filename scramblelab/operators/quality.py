"""Data-quality checks on the export; each returns a table of findings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import EXPORT_COLUMNS, TEXT_WIDTHS


def repeated_rows(export: DataFrame) -> DataFrame:
    """Rows that occur more than once (all eight columns equal, nulls equal)."""
    return (export.groupBy(*EXPORT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).select("id", "copies"))


def constraint_violations(export: DataFrame) -> DataFrame:
    """(id, rule) pairs breaking the target table's rules.

    Rules: id_null, id_repeated, id_negative, and one width rule per text
    column (``<column>_too_long``).  Lengths count characters.
    """
    rules = [
        F.when(F.col("id").isNull(), F.lit("id_null")),
        F.when(F.col("id") < 0, F.lit("id_negative")),
    ] + [
        F.when(F.char_length(F.col(c)) > w, F.lit(f"{c}_too_long")) for c, w in TEXT_WIDTHS.items()
    ]
    per_row = (export.select("id", F.explode(F.array(*rules)).alias("rule"))
               .where(F.col("rule").isNotNull()))
    repeated = (export.where(F.col("id").isNotNull()).groupBy("id").count()
                .where(F.col("count") > 1).select("id", F.lit("id_repeated").alias("rule")))
    return per_row.unionByName(repeated).distinct()


def row_count_check(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: both row counts and whether they agree."""
    a = left.agg(F.count(F.lit(1)).alias("n_left"))
    b = right.agg(F.count(F.lit(1)).alias("n_right"))
    return a.crossJoin(b).select("n_left", "n_right", (F.col("n_left") == F.col("n_right")).alias("equal"))
