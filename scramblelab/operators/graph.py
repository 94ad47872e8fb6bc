"""State graphs of the bottom-layer pieces and breadth-first distances.

States are keyed by a base-24 mixed-radix number of tracked piece codes.
The graph is never materialised as a whole: each search level expands only
the current frontier by the 18 face turns (a union of 18 narrow
projections), de-duplicates, and subtracts the two previous levels, which is
enough because every move has an inverse.  Each level is written to the
shared checkpoint folder and read back, so lineage stays one level deep and
a lost executor costs at most the current level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cube import all_moves, apply_move_to_key, int_array, key_code
from ..geometry import (
    CROSS_POSITIONS, KEY_BASE, MOVE_NAMES, SOLVED_CROSS_KEY, cross_rotation, move_index,
)


def enumerate_cross_states(spark: SparkSession) -> DataFrame:
    """Every placement of the four cross edges with any flips (190,080 rows)."""
    keys = spark.range(KEY_BASE ** 4).withColumnRenamed("id", "state")
    codes = [key_code(F.col("state"), i) for i in range(4)]
    positions = [F.floor(c / 2) for c in codes]
    distinct = reduce(lambda a, b: a & b, [
        positions[i] != positions[j] for i in range(4) for j in range(i + 1, 4)])
    return keys.where(distinct).select("state", F.array(*codes).alias("pieces"))


def cross_moves(states: DataFrame) -> DataFrame:
    """The edge table of the cross graph: (src, move, dst) for all 18 turns."""
    names = F.array(*[F.lit(n) for n in MOVE_NAMES])
    return (states.select(F.col("state").alias("src"), F.explode(all_moves()).alias("_m"))
            .select("src", F.element_at(names, F.col("_m") + 1).alias("move"),
                    apply_move_to_key(F.col("src"), F.col("_m")).alias("dst")))


def rotate_cross(states: DataFrame, rotation: str = "y2") -> DataFrame:
    """Map each cross key to the key of the same cube turned by ``rotation``."""
    src, edge_map = cross_rotation(rotation)
    emap = int_array(edge_map)
    codes = [key_code(F.col("state"), src[i]) for i in range(4)]
    rotated = sum((F.element_at(emap, codes[i] + 1).cast("long") * F.lit(KEY_BASE ** i) for i in range(4)),
                  F.lit(0).cast("long"))
    return states.select("state", rotated.alias("rotated"))


def expand_cross(frontier: DataFrame) -> DataFrame:
    """All neighbours of a frontier of cross keys (with repeats)."""
    return (frontier.select("state", F.explode(all_moves()).alias("_m"))
            .select(apply_move_to_key(F.col("state"), F.col("_m")).alias("state")))


def breadth_first(spark: SparkSession, goals: DataFrame, expand, out_dir: str,
                  max_depth: int | None = None) -> DataFrame:
    """Distances from a goal set: (state, dist) for every reachable state.

    ``goals`` has one column ``state``; ``expand`` maps a frontier to its
    neighbours.  Levels are written to ``out_dir/dist=<d>`` and the search
    stops when a level adds nothing (or at ``max_depth``).
    """
    level = goals.select("state").distinct()
    level.write.mode("errorifexists").parquet(f"{out_dir}/dist=0")
    current = spark.read.parquet(f"{out_dir}/dist=0")
    previous = None
    depth = 0
    while max_depth is None or depth < max_depth:
        cand = expand(current).distinct()
        new = cand.join(current, "state", "left_anti")
        if previous is not None:
            new = new.join(previous, "state", "left_anti")
        path = f"{out_dir}/dist={depth + 1}"
        new.write.mode("errorifexists").parquet(path)
        nxt = spark.read.parquet(path)
        if nxt.limit(1).count() == 0:
            break
        previous, current = current, nxt
        depth += 1
    return spark.read.parquet(out_dir).select("state", F.col("dist").cast("byte").alias("dist"))


def first_solutions(table: DataFrame, out_dir: str) -> DataFrame:
    """Write one shortest solution a state, from the distances of all states.

    A state's first move is the first one that leads a step nearer; the rest is the solution of
    the state that it leads to.  So solutions are built a distance at a time, like the distances.
    """
    spark = table.sparkSession
    names = F.array(*map(F.lit, MOVE_NAMES))
    nearer = table.select(F.col("state").alias("next"), (F.col("dist") + 1).alias("dist"))
    steps = (table.where("dist > 0").select("state", "dist", F.explode(all_moves()).alias("m"))
             .select("state", "dist", "m", apply_move_to_key(F.col("state"), F.col("m")).alias("next"))
             .join(nearer, ["next", "dist"]).groupBy("state", "dist").agg(F.min(F.struct("m", "next")).alias("s")))
    level, depth = table.where("dist = 0").select("state", F.lit("").alias("solution")), 0
    steps.write.mode("errorifexists").parquet(f"{out_dir}/_steps")
    steps = spark.read.parquet(f"{out_dir}/_steps")
    while not level.isEmpty():
        path = f"{out_dir}/dist={depth}"
        level.write.mode("errorifexists").parquet(path)
        solved = spark.read.parquet(path).select(F.col("state").alias("next"), "solution")
        depth += 1
        level = (steps.where(F.col("dist") == depth).select("state", "s.m", "s.next").join(solved, "next")
                 .select("state", F.trim(F.concat_ws(" ", F.get(names, F.col("m")), "solution")).alias("solution")))
    return spark.read.parquet(out_dir)


def solved_cross(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(SOLVED_CROSS_KEY,)], "state long")


def pseudo_cross_goals(spark: SparkSession) -> DataFrame:
    """The solved cross followed by none, D, D2 or D'."""
    s = solved_cross(spark)
    turned = [s.select(apply_move_to_key(F.col("state"), move_index(m)).alias("state"))
              for m in ("D", "D2", "D'")]
    return reduce(DataFrame.unionByName, [s] + turned)


def profile(table: DataFrame) -> DataFrame:
    """States per distance, and the greatest distance on every row."""
    counts = table.groupBy(F.col("dist").cast("int").alias("dist")).agg(F.count(F.lit(1)).alias("states"))
    top = counts.agg(F.max("dist").alias("max_dist"))
    return counts.crossJoin(F.broadcast(top))


__all__ = [
    "enumerate_cross_states", "cross_moves", "rotate_cross", "expand_cross", "breadth_first",
    "solved_cross", "pseudo_cross_goals", "profile", "CROSS_POSITIONS",
]
