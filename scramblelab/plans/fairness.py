"""Fairness jobs: randomness of scrambles, equality of groups, reuse and slot costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.replay import cube_states
from ..functions.text import has_move
from ..geometry import CORNER_NAMES, EDGE_NAMES
from ..operators import fairness, graph as g
from ..operators import prepare as prep
from ..operators import xcross as xc
from ..schema import META_COLUMNS
from ..session import ship_package
from . import graph, scoring
from . import prepare as prep_plans


def scrambled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single scrambles that hold a move, with their export columns and plain-turn text."""
    return (prep_plans.pieces(spark, tables_dir).where(has_move(F.col("scramble")))
            .transform(prep.with_work_text).select("sub_id", *META_COLUMNS, "work_text"))


def piece_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each of these scrambles with its six cross lengths, in the order of the colours."""
    pieces = scrambled_pieces(spark, tables_dir)
    return pieces.select("sub_id", *META_COLUMNS, xc.cross_lengths(F.col("work_text"), graph.cross_table(spark)).alias("lengths"))


def cross_length_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each event's scrambles are as random as they should be: observed and exact shares of cross lengths."""
    return fairness.length_fit(piece_lengths(spark, tables_dir), g.profile(graph.cross_table(spark)))


def length_tails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many scrambles of each event need at least k moves for the cross, for every k."""
    longest = graph.cross_table(spark).agg(F.max("dist")).first()[0]
    return fairness.length_tails(piece_lengths(spark, tables_dir), longest)


def round_group_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unequal the groups of each competition round were, by their mean optimal cross lengths."""
    return fairness.group_gaps(piece_lengths(spark, tables_dir))


def disjoint_easy_colours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round, how many pairs of scrambles share no colour with a cross of at most five moves."""
    return fairness.disjoint_pairs(piece_lengths(spark, tables_dir))


def pair_place_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many moves a slot adds to the cross, by where its corner and edge lie after the scramble.

    Places are named with the slot turned to BL; orientation doesn't matter.
    """
    costs = xc.slot_costs(F.col("work_text"), graph.xcross_dense(spark), graph.cross_table(spark))
    cases = scrambled_pieces(spark, tables_dir).select(F.explode(costs).alias("c")).select("c.*")
    return (cases.groupBy("corner", "edge").agg(F.count("*").alias("cases"), F.avg("extra").alias("avg_extra"), F.count_if(F.col("extra") == 0).alias("free"))
            .withColumns({"corner": scoring.named(F.col("corner"), CORNER_NAMES), "edge": scoring.named(F.col("edge"), EDGE_NAMES)}))


def reused_scrambles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scrambles that give the same cube state as one with a lower id, however they are written."""
    ship_package(spark)
    states = scrambled_pieces(spark, tables_dir).select("sub_id", "competition_id", cube_states(F.col("work_text")).alias("state"))
    first = F.min(F.struct("sub_id", "competition_id")).over(Window.partitionBy("state"))
    return (states.withColumn("first", first).where("sub_id > first.sub_id")
            .select("sub_id", F.col("first.sub_id").alias("first_sub_id"), "competition_id", F.col("first.competition_id").alias("first_competition_id")))
