"""Attach solver metrics to scramble metadata and derive the best-of columns.

Metrics are kept as one 90-element array in colour-major order; derived
columns are small arrays too (per colour or per level), which keeps the
row narrow enough for whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import least_strict
from ..geometry import COLOURS
from ..schema import EXPORT_COLUMNS, LEVELS, META_COLUMNS, N_METRICS, TARGETS

ENRICHED_COLUMNS = EXPORT_COLUMNS + ["metrics"]
SCORED_COLUMNS = ENRICHED_COLUMNS + ["xc", "xxc", "xxxc", "dual", "cn"]
N_TARGETS = len(TARGETS)


def latest_metrics(lines: DataFrame) -> DataFrame:
    """One metrics row per id: the line saved last, then the greatest line_no.

    Lines with equal values give the same answer whichever wins.  The
    aggregation is partial (map-side), so a repeated id costs no extra
    shuffle volume.
    """
    return (lines.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.max_by("metrics", F.struct("saved_at", "line_no", "file_name")).alias("metrics")))


def attach_by_id(pieces: DataFrame, lines: DataFrame) -> DataFrame:
    """The enriched table: each single scramble with its metrics (or null)."""
    m = latest_metrics(lines)
    left = pieces.select(F.col("sub_id").alias("id"), "scramble", *META_COLUMNS)
    return left.join(m, "id", "left").select(*ENRICHED_COLUMNS)


def unmatched_pieces(pieces: DataFrame, lines: DataFrame) -> DataFrame:
    """Scramble ids with no metrics line."""
    ids = lines.where(F.col("id").isNotNull()).select(F.col("id").alias("sub_id"))
    return pieces.join(ids, "sub_id", "left_anti").select("sub_id")


def orphan_metric_ids(pieces: DataFrame, lines: DataFrame) -> DataFrame:
    """Metric ids with no scramble; they are left out of the enriched table."""
    ids = pieces.select(F.col("sub_id").alias("id"))
    return lines.where(F.col("id").isNotNull()).select("id").distinct().join(ids, "id", "left_anti")


def attach_by_position(pieces: DataFrame, lines_positioned: DataFrame,
                       pieces_positioned: DataFrame) -> DataFrame:
    """Pair the i-th piece with the i-th merged line; the shorter side is null-padded."""
    left = pieces_positioned.select("pos", "scramble", *META_COLUMNS)
    right = lines_positioned.select("pos", "id", "metrics")
    return (left.join(right, "pos", "full")
            .select("pos", "id", "scramble", *META_COLUMNS, "metrics"))


def _m(i: int, metrics: str = "metrics") -> Column:
    return F.element_at(F.col(metrics), i + 1)


def add_best_of(enriched: DataFrame, columns: list = ENRICHED_COLUMNS) -> DataFrame:
    """Add xc, xxc, xxxc (per colour), then dual and cn (per level) to ``columns``.

    Every least is null when any input is.  dual and cn read the per-colour
    values computed first, as two successive projections.
    """
    def per_colour(lo: int, hi: int) -> Column:
        return F.array(*[least_strict(*[_m(c * N_TARGETS + t) for t in range(lo, hi)])
                         for c in range(len(COLOURS))])

    step1 = enriched.select(
        *columns,
        per_colour(1, 5).alias("xc"),
        per_colour(5, 11).alias("xxc"),
        per_colour(11, 15).alias("xxxc"),
    )

    def level(col_of_colour) -> list:
        return [col_of_colour(c) for c in range(len(COLOURS))]

    by_level = [
        lambda c: _m(c * N_TARGETS),
        lambda c: F.element_at("xc", c + 1),
        lambda c: F.element_at("xxc", c + 1),
        lambda c: F.element_at("xxxc", c + 1),
    ]
    dual = F.array(*[least_strict(*level(f)[:2]) for f in by_level])
    cn = F.array(*[least_strict(*level(f)) for f in by_level])
    return step1.select("*", dual.alias("dual"), cn.alias("cn"))


def scored_value(name: str, within: str = "") -> Column:
    """A named scored value: ``W_BL``, ``Y_C``, ``G_XXC``, ``DUAL_XC``, ``CN_C`` ...

    ``within`` names the struct column that holds the scored arrays, if they aren't columns themselves.
    """
    prefix = f"{within}." if within else ""
    head, _, tail = name.partition("_")
    if head in ("DUAL", "CN"):
        return F.element_at(F.col(prefix + head.lower()), LEVELS.index(tail) + 1)
    c = COLOURS.index(head)
    if tail in ("XC", "XXC", "XXXC"):
        return F.element_at(F.col(prefix + tail.lower()), c + 1)
    return _m(c * N_TARGETS + TARGETS.index(tail), f"{prefix}metrics")


DERIVED_NAMES = (
    [f"{c}_XC" for c in COLOURS] + [f"{c}_XXC" for c in COLOURS] + [f"{c}_XXXC" for c in COLOURS]
    + [f"DUAL_{lv}" for lv in LEVELS] + [f"CN_{lv}" for lv in LEVELS]
)

__all__ = [
    "ENRICHED_COLUMNS", "SCORED_COLUMNS", "DERIVED_NAMES", "N_METRICS", "latest_metrics",
    "attach_by_id", "unmatched_pieces", "orphan_metric_ids", "attach_by_position",
    "add_best_of", "scored_value",
]
