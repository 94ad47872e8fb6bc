"""Scoring jobs: exact fewest-move lengths of every single scramble.

A scramble is replayed once, many scrambles at a time, and its pieces are then looked at with
each colour at the bottom.  Lengths come from the stored distance tables, whose size is set by
cube geometry: small ones are broadcast for a join, those with slots or flips as packed arrays.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import replay
from ..functions.numeric import least_strict, mean_half_up
from ..geometry import COLOURS, SLOTS
from ..operators import prepare as prep
from ..operators import xcross as xc
from ..session import ship_package
from ..sources.tables import scan_export
from . import graph


def work_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single scrambles of solved events with their plain-turn work text."""
    return (prep.split_scrambles(scan_export(spark, tables_dir))
            .transform(prep.with_work_text).select("sub_id", "work_text"))


def named(place: Column, names: list) -> Column:
    """The name at a place from 0."""
    return F.get(F.array(*map(F.lit, names)), place)


def scramble_states(pieces: DataFrame) -> DataFrame:
    """The cross key ``state`` of each scramble in each colour's frame."""
    ship_package(pieces.sparkSession)
    kept = [c for c in pieces.columns if c != "work_text"]
    return (pieces.select(*kept, F.posexplode(replay.cross_states(F.col("work_text"))).alias("_c", "state"))
            .select(*kept, named(F.col("_c"), COLOURS).alias("colour"), "state"))


def _lookup(states: DataFrame, table: DataFrame) -> DataFrame:
    return states.join(F.broadcast(table), "state", "left")


# ---------------------------------------------------------------------------
# Jobs of (spark, tables_dir)
# ---------------------------------------------------------------------------

def scramble_cross_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every single scramble's cross key for each of the six bottom colours."""
    return scramble_states(work_pieces(spark, tables_dir))


def cross_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Optimal cross length of every single scramble on each bottom colour."""
    states = scramble_states(work_pieces(spark, tables_dir))
    return _lookup(states, graph.cross_table(spark)).select(
        "sub_id", "colour", F.col("dist").cast("int").alias("moves"))


def solved_by(pieces: DataFrame, table: DataFrame) -> DataFrame:
    return _lookup(scramble_states(pieces), table).select("sub_id", "colour", F.col("dist").cast("int").alias("moves"), "solution")


def cross_solutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One shortest cross solution for every single scramble and bottom colour.

    Moves are named with the colour turned down.  Of all shortest solutions, it is the first
    in the order of the moves U U2 U' D D2 D' L ... B'.
    """
    return solved_by(work_pieces(spark, tables_dir), graph.solution_table(spark))


def pseudo_cross_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Optimal cross up to a turn of the bottom layer, per scramble and colour."""
    states = scramble_states(work_pieces(spark, tables_dir))
    return _lookup(states, graph.pseudo_cross_table(spark)).select(
        "sub_id", "colour", F.col("dist").cast("int").alias("moves"))


def cross_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean optimal cross for white, dual (best of white and yellow) and
    colour-neutral (best of six) solvers, exact and rounded half up to 4 places."""
    lengths = cross_lengths(spark, tables_dir)
    per = lengths.groupBy("sub_id").agg(
        F.max(F.when(F.col("colour") == "W", F.col("moves"))).alias("w"),
        F.max(F.when(F.col("colour") == "Y", F.col("moves"))).alias("y"),
        F.min("moves").alias("cn"))
    dual = least_strict(F.col("w"), F.col("y"))
    return per.agg(
        mean_half_up(F.sum("w"), F.count("w"), 4).alias("avg_W_C"),
        mean_half_up(F.sum(dual), F.count(dual), 4).alias("avg_DUAL_C"),
        mean_half_up(F.sum("cn"), F.count("cn"), 4).alias("avg_CN_C"))


def slot_lookup(pieces: DataFrame, table: DataFrame, apart: int = 0) -> DataFrame:
    """Distances of every scramble, colour and slot.

    Column ``corner`` names the slot of the corner, ``apart`` slots from that of the edge.
    """
    corners = [SLOTS[(k + apart) % 4] for k in range(4)]
    return (pieces.select("sub_id", F.posexplode(xc.slot_lengths(F.col("work_text"), table, apart)).alias("_i", "moves"))
            .select("sub_id", named(F.floor(F.col("_i") / 4).cast("int"), COLOURS).alias("colour"), named(F.col("_i") % 4, SLOTS).alias("slot"),
                    named(F.col("_i") % 4, corners).alias("corner"), "moves"))


def exact_lengths(spark: SparkSession, pieces: DataFrame) -> DataFrame:
    """(sub_id, colour, target, moves): lengths of the cross (``C``) and of the cross with each slot."""
    text = F.col("work_text")
    cases = [F.struct(F.lit(c).alias("colour"), F.lit(t).alias("target")) for c, t in [*product(COLOURS, "C"), *product(COLOURS, SLOTS)]]
    moves = F.concat(xc.cross_lengths(text, graph.cross_table(spark)), xc.slot_lengths(text, graph.xcross_dense(spark)))
    return (pieces.select("sub_id", F.posexplode(moves).alias("_i", "moves"))
            .select("sub_id", F.get(F.array(*cases), F.col("_i")).alias("_case"), "moves").select("sub_id", "_case.colour", "_case.target", "moves"))


def xcross_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Optimal cross-plus-one-slot length per scramble, colour and slot."""
    return slot_lookup(work_pieces(spark, tables_dir), graph.xcross_dense(spark)).drop("corner")


def cross_pair_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Optimal length per scramble, colour and slot to a cross and a pair ready to insert.

    The pair is ready if at most one U turn and one three-move insert bring it into its slot
    with the cross solved; those moves aren't counted.  Columns are ``sub_id``, ``colour``, ``slot`` and ``moves``.
    """
    return slot_lookup(work_pieces(spark, tables_dir), graph.pair_dense(spark)).drop("corner")


def pseudo_lookup(spark: SparkSession, pieces: DataFrame, ready: bool = False) -> DataFrame:
    """Lengths to a pseudo cross with every middle edge and bottom corner, solved or ready to insert."""
    parts = [slot_lookup(pieces, graph.pseudo_dense(spark, apart, ready), apart) for apart in range(4)]
    return reduce(DataFrame.union, parts).select("sub_id", "colour", F.col("slot").alias("edge"), "corner", "moves")


def pseudo_xcross_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Optimal length to a pseudo cross with one middle edge and one bottom corner, 16 pairs per scramble and colour.

    The cross and the corner are solved up to one turn of the bottom layer, the edge to its centres.
    ``edge`` and ``corner`` name their slots, which may differ.
    """
    return pseudo_lookup(spark, work_pieces(spark, tables_dir))


def pseudo_pair_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``pseudo_xcross_lengths``, but at most one U turn and one three-move insert may be left to do; they aren't counted."""
    return pseudo_lookup(spark, work_pieces(spark, tables_dir), ready=True)


def oriented_lookup(spark: SparkSession, pieces: DataFrame) -> DataFrame:
    return (pieces.select("sub_id", F.posexplode(xc.flip_lengths(F.col("work_text"), graph.oriented_dense(spark))).alias("_c", "moves"))
            .select("sub_id", named(F.col("_c"), COLOURS).alias("colour"), "moves"))


def eo_cross_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Optimal length to a solved cross with all twelve edges oriented.

    Orientation is read in each colour's frame (F/B quarter turns flip).
    """
    return oriented_lookup(spark, work_pieces(spark, tables_dir))
