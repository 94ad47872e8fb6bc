"""Whether scrambles are as random, and groups as equal, as they should be.

All steps take exact cross lengths: one row a single scramble with its export columns and
``lengths``, the cross lengths of the six colours in the order of ``COLOURS``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..geometry import COLOURS

ROUND = ["competition_id", "event_id", "round_type_id"]
#: A cross of so many moves is easy to plan.
EASY_MOVES = 5


def measures() -> dict:
    """Lengths for a solver of white crosses, of white or yellow ones, and of any colour."""
    of = lambda c: F.element_at("lengths", COLOURS.index(c) + 1)
    return {"W_C": of("W"), "DUAL_C": F.least(of("Y"), of("W")), "CN_C": F.array_min("lengths")}


def counts_by_moves() -> Column:
    """The counts ``n`` of a group as one small map ``counts``, so that lengths that don't occur are filled in without a second pass."""
    return F.map_from_entries(F.collect_list(F.struct(F.col("moves").cast("int"), "n"))).alias("counts")


def count_at(moves: Column) -> Column:
    return F.coalesce(F.try_element_at("counts", moves.cast("int")), F.lit(0))


def length_fit(lengths: DataFrame, exact: DataFrame) -> DataFrame:
    """Observed shares of cross lengths per event and colour beside the exact shares over all states.

    ``exact`` has the number of ``states`` at each ``dist``.  ``chi_square`` is Pearson's measure over
    all distances; lengths that no scramble has count too.
    """
    seen = (lengths.select("event_id", F.posexplode("lengths").alias("c", "moves"))
            .groupBy("event_id", "c", "moves").agg(F.count("*").alias("n"))
            .groupBy("event_id", "c").agg(F.sum("n").alias("total"), counts_by_moves()))
    shares = exact.select(F.col("dist").alias("moves"), (F.col("states") / F.sum("states").over(Window.partitionBy())).alias("exact_share"))
    colour = F.get(F.array(*map(F.lit, COLOURS)), F.col("c")).alias("colour")
    row = (seen.join(F.broadcast(shares))
           .withColumns({"n": count_at(F.col("moves")), "expected": F.col("exact_share") * F.col("total")}))
    part = (F.col("n") - F.col("expected")) ** 2 / F.col("expected")
    return row.select("event_id", colour, F.col("moves").cast("int").alias("moves"), F.col("n").cast("long").alias("scrambles"),
                      (F.col("n") / F.col("total")).alias("share"), "exact_share",
                      F.sum(part).over(Window.partitionBy("event_id", "c")).alias("chi_square"))


def length_tails(lengths: DataFrame, longest: int) -> DataFrame:
    """How many scrambles of each event need exactly, and at least, every number of moves up to ``longest``."""
    values = F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("moves")) for name, value in measures().items()])
    seen = (lengths.select("event_id", F.explode(values).alias("v")).groupBy("event_id", "v.measure", "v.moves").agg(F.count("*").alias("n")))
    full = (seen.groupBy("event_id", "measure").agg(counts_by_moves())
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(longest))).alias("moves")))
    n = count_at(F.col("moves"))
    return full.select("event_id", "measure", "moves", n.alias("scrambles"),
                       F.sum(n).over(Window.partitionBy("event_id", "measure").orderBy(F.desc("moves"))).alias("at_least"))


def group_gaps(lengths: DataFrame) -> DataFrame:
    """How far the mean cross lengths of a round's groups lie apart, for rounds with at least two groups.

    Spare scrambles and those without a group don't count.  ``easiest_group`` has the least mean white cross.
    """
    used = lengths.where("group_id is not null and coalesce(is_extra, 0) != 1")
    groups = used.groupBy(*ROUND, "group_id").agg(F.count("*").alias("n"), *[F.avg(m).alias(name) for name, m in measures().items()])
    return (groups.groupBy(*ROUND).agg(
        F.count("*").cast("int").alias("groups"), F.sum("n").alias("scrambles"),
        *[(F.max(m) - F.min(m)).alias(f"gap_{m}") for m in measures()], F.min(F.struct("W_C", "group_id"))["group_id"].alias("easiest_group"))
        .where("groups > 1"))


def disjoint_pairs(lengths: DataFrame, easy: int = EASY_MOVES) -> DataFrame:
    """Per round, the pairs of scrambles that share no colour with an easy cross.

    A scramble's easy colours are six bits.  So a round is counted in at most 64 masks, and pairs of
    masks without a common bit give the pairs of scrambles.
    """
    bits = [F.when(F.element_at("lengths", k + 1) <= easy, 1 << k).otherwise(0) for k in range(len(COLOURS))]
    masks = lengths.groupBy(*ROUND, reduce(Column.__add__, bits).alias("mask")).agg(F.count("*").alias("n"))

    def partners(a: Column) -> Column:
        free = F.filter("masks", lambda b: (b["mask"] > a["mask"]) & (b["mask"].bitwiseAND(a["mask"]) == 0))
        own = F.when(a["mask"] == 0, a["n"] * (a["n"] - 1) / 2).otherwise(0).cast("long")
        return F.aggregate(free, own, lambda total, b: total + a["n"] * b["n"])

    total = F.sum("n")
    return (masks.groupBy(*ROUND).agg(total.alias("scrambles"), F.collect_list(F.struct("mask", "n")).alias("masks"))
            .select(*ROUND, "scrambles", (F.col("scrambles") * (F.col("scrambles") - 1) / 2).cast("long").alias("pairs"),
                    F.aggregate("masks", F.lit(0).cast("long"), lambda total, a: total + partners(a)).alias("disjoint")))
