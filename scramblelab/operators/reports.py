"""Reports over the scored table: averages, distributions and top-k.

Every report is one aggregation with map-side partial aggregation; the
results are tiny (one row per value, level, event or competition), so
windows that rank them run over the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import mean_half_up, round_ratio_half_up
from ..schema import LEVELS
from .enrich import DERIVED_NAMES, scored_value

AVERAGE_NAMES = ["W_BL", "W_BL_BR", "W_BL_FR", "W_BL_BR_FR"] + [
    f"{who}_{lv}" for lv in LEVELS for who in ("W", "DUAL", "CN")
]
EVENT_AVERAGE_NAMES = [f"{who}_{lv}" for who in ("W", "DUAL", "CN") for lv in LEVELS]


def _exact_avg(name: str, alias: str):
    v = scored_value(name)
    return mean_half_up(F.sum(v), F.count(v), 4).alias(alias)


def metric_averages(scored: DataFrame, names: list = AVERAGE_NAMES) -> DataFrame:
    """One row: the exact mean of each named value, rounded half up to 4 decimals."""
    return scored.agg(*[_exact_avg(n, f"avg_{n}") for n in names])


def move_distribution(scored: DataFrame, column: str = "W_BL") -> DataFrame:
    """Frequency of each value of one scored column, null a group of its own.

    Adds the one-in-N rarity (total / frequency, rounded half up) and the
    percentage share (2 decimals), and a position ordered by value, nulls first.
    """
    hist = scored.groupBy(scored_value(column).alias("move_count")).agg(F.count(F.lit(1)).alias("frequency"))
    total = F.sum("frequency").over(Window.partitionBy())
    return (hist.withColumn("_total", total)
            .select(
                F.row_number().over(Window.orderBy(F.asc_nulls_first("move_count"))).cast("int").alias("position"),
                F.col("move_count").cast("int").alias("move_count"),
                F.col("frequency").cast("long").alias("frequency"),
                round_ratio_half_up(F.col("_total"), F.col("frequency"), 0).alias("reciprocal_of_percentage"),
                round_ratio_half_up(F.col("frequency") * 100, F.col("_total"), 2).alias("percentage"),
            ))


def easiest(scored: DataFrame, by: str = "DUAL_XXXC", k: int = 25) -> DataFrame:
    """The k rows lowest in ``by`` (nulls first, then id), with the four dual values."""
    key = scored_value(by)
    duals = [scored_value(f"DUAL_{lv}").alias(f"DUAL_{lv}") for lv in LEVELS]
    meta = ["id", "scramble", "competition_id", "event_id", "round_type_id", "group_id", "is_extra", "scramble_num"]
    top = (scored.select(*meta, *duals, key.alias("_by"))
           .orderBy(F.asc_nulls_first("_by"), F.asc("id")).limit(k))
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_first("_by"), F.asc("id")))
    return top.select(*meta, *[f"DUAL_{lv}" for lv in LEVELS], rank.cast("int").alias("rank"))


def event_level_averages(scored: DataFrame) -> DataFrame:
    """Per event (null its own group): rows and 12 exact means."""
    return scored.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("scrambles"),
        *[_exact_avg(n, f"avg_{n}") for n in EVENT_AVERAGE_NAMES],
    )


def competition_cross_summary(scored: DataFrame) -> DataFrame:
    """Per competition: scrambles, mean and best dual and neutral cross."""
    dual_c, cn_c = scored_value("DUAL_C"), scored_value("CN_C")
    return scored.groupBy("competition_id").agg(
        F.count(F.lit(1)).alias("scrambles"),
        mean_half_up(F.sum(dual_c), F.count(dual_c), 4).alias("avg_DUAL_C"),
        mean_half_up(F.sum(cn_c), F.count(cn_c), 4).alias("avg_CN_C"),
        F.min(dual_c).cast("int").alias("min_DUAL_C"),
        F.min(cn_c).cast("int").alias("min_CN_C"),
    )


def level_distributions(scored: DataFrame, names: list = DERIVED_NAMES) -> DataFrame:
    """Value counts of all derived columns at once, in long form."""
    pairs = F.array(*[F.struct(F.lit(n).alias("column"), scored_value(n).alias("move_count")) for n in names])
    long = scored.select(F.inline(pairs))
    hist = long.groupBy("column", "move_count").agg(F.count(F.lit(1)).alias("frequency"))
    return (hist.withColumn("_rows", F.sum("frequency").over(Window.partitionBy("column")))
            .select("column", F.col("move_count").cast("int").alias("move_count"),
                    F.col("frequency").cast("long").alias("frequency"),
                    round_ratio_half_up(F.col("frequency") * 100, F.col("_rows"), 2).alias("percentage")))


def colour_neutral_gain(scored: DataFrame) -> DataFrame:
    """Per level: rows with W, DUAL and CN present; how often DUAL beats W and CN beats DUAL."""
    per_level = F.array(*[
        F.struct(F.lit(lv).alias("level"), scored_value(f"W_{lv}").alias("w"),
                 scored_value(f"DUAL_{lv}").alias("d"), scored_value(f"CN_{lv}").alias("c"))
        for lv in LEVELS
    ])
    long = scored.select(F.inline(per_level)).where(
        F.col("w").isNotNull() & F.col("d").isNotNull() & F.col("c").isNotNull())
    agg = long.groupBy("level").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("d") < F.col("w")).alias("dual_better"),
        F.count_if(F.col("c") < F.col("d")).alias("cn_better_than_dual"),
        F.sum(F.col("w") - F.col("c")).alias("_saving"),
    )
    levels = scored.sparkSession.createDataFrame([(lv,) for lv in LEVELS], "level string")
    return (levels.join(agg, "level", "left")
            .select("level",
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("dual_better", F.lit(0)).cast("long").alias("dual_better"),
                    F.coalesce("cn_better_than_dual", F.lit(0)).cast("long").alias("cn_better_than_dual"),
                    mean_half_up(F.col("_saving"), F.col("rows"), 4).alias("mean_saving")))
