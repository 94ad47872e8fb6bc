"""The stored distance tables: cross, pseudo cross and cross plus one slot.

The tables depend only on cube geometry, so they are built once per
checkpoint folder and stored as committed table versions; scoring jobs read
the stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph as g
from ..operators import xcross as xc
from ..session import store_dir
from ..sources import store

CROSS_TABLE = "cross_distance"
PSEUDO_CROSS_TABLE = "pseudo_cross_distance"
XCROSS_LEVELS = "xcross_levels"
XCROSS_DENSE = "xcross_dense"
ORIENTED_LEVELS = "oriented_cross_levels"
ORIENTED_DENSE = "oriented_cross_dense"


def stored_table(spark: SparkSession, name: str, build) -> str:
    """Path of the committed table ``name``, building it first if there is none.

    ``build(path)`` writes the table to a fresh version folder; the version
    is committed only after the build has finished, so a failed build is
    never read and the next call builds again.
    """
    root = f"{store_dir(spark)}/{name}"
    current = store.current_path(spark, root)
    if current is None:
        current = f"{root}/{store.new_version_name()}"
        build(current)
        store.write_text_file(spark, f"{current}/{store.MARKER}", "")
    return current


def cross_table(spark: SparkSession) -> DataFrame:
    """The stored cross distance table: (state, dist) for all 190,080 states."""
    path = stored_table(spark, CROSS_TABLE,
                        lambda out: g.breadth_first(spark, g.solved_cross(spark), g.expand_cross, out))
    return spark.read.parquet(path).select("state", F.col("dist").cast("byte").alias("dist"))


def solution_table(spark: SparkSession) -> DataFrame:
    """The first shortest cross solution of every state: (state, dist, solution)."""
    path = stored_table(spark, "cross_solutions", lambda out: g.first_solutions(cross_table(spark), out))
    return spark.read.parquet(path)


def pseudo_cross_table(spark: SparkSession) -> DataFrame:
    """Distances to the solved cross up to a turn of the bottom layer."""
    path = stored_table(spark, PSEUDO_CROSS_TABLE,
                        lambda out: g.breadth_first(spark, g.pseudo_cross_goals(spark), g.expand_cross, out))
    return spark.read.parquet(path).select("state", F.col("dist").cast("byte").alias("dist"))


def xcross_levels(spark: SparkSession) -> DataFrame:
    """Level sets of the BL cross-plus-slot search: (dist, state, m0..m23)."""
    path = stored_table(spark, XCROSS_LEVELS, lambda out: xc.breadth_first_sets(xc.solved_slot_row(spark), xc.slot_moves(), out))
    return spark.read.parquet(path)


def xcross_dense(spark: SparkSession) -> DataFrame:
    """One row per cross state with the 576 BL slot distances as a string."""
    def build(out: str) -> None:
        xc.dense_table(xcross_levels(spark)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(stored_table(spark, XCROSS_DENSE, build))


def _slot_distances(spark: SparkSession, name: str, start) -> DataFrame:
    """As ``xcross_dense``, with the distances to the goals that ``start()`` gives."""
    def levels(out: str) -> None:
        xc.breadth_first_sets(start(), xc.slot_moves(), out)

    def build(out: str) -> None:
        xc.dense_table(spark.read.parquet(stored_table(spark, f"{name}_levels", levels))).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(stored_table(spark, f"{name}_dense", build))


def pair_dense(spark: SparkSession) -> DataFrame:
    """Distances to a solved cross and a pair ready to insert."""
    return _slot_distances(spark, "ready_pair", lambda: xc.ready_pair_row(spark))


def pseudo_dense(spark: SparkSession, apart: int, ready: bool = False) -> DataFrame:
    """Distances to a pseudo cross with the BL edge and the corner ``apart`` slots further, solved or ready to insert."""
    return _slot_distances(spark, f"pseudo_{'pair' if ready else 'xcross'}_{apart}", lambda: xc.pseudo_rows(spark, apart, ready))


def oriented_levels(spark: SparkSession) -> DataFrame:
    """Level sets of the search for a cross with all edges oriented."""
    path = stored_table(spark, ORIENTED_LEVELS, lambda out: xc.breadth_first_sets(xc.solved_flips_row(spark), xc.flip_moves(), out))
    return spark.read.parquet(path)


def oriented_dense(spark: SparkSession) -> DataFrame:
    """One row per placement of the cross edges with the distances of all 2,048 flips as a string."""
    def build(out: str) -> None:
        xc.dense_table(oriented_levels(spark)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(stored_table(spark, ORIENTED_DENSE, build))
