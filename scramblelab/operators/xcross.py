"""Distances of the cross with one slot, or with all edges oriented, as bit sets per cross state.

The 72,990,720 states of the cross and one slot (BL) are grouped by their
cross key: one row per cross state carries a 576-bit set (nine longs), bit
``24 * corner + edge`` standing for the slot's corner and edge codes.  A
breadth-first level is then at most 190,080 rows.  A face turn moves the
cross key and permutes the bits; that step runs vectorised in NumPy inside
``mapInPandas``.

For lookups the levels are folded into one dense row per cross state: a
576-character string whose character ``24 * corner + edge`` encodes the
distance (``'a' + dist``; ``'.'`` where the edge position is taken by the
cross).  That table has a fixed size (190,080 rows of 576 bytes) whatever
the data.  Scoring jobs share it with their tasks packed, two distances a byte.

The cross with all edges oriented works alike: one row per placement of the
cross edges (11,880) carries a set over the 2,048 possible flips of the twelve
edges, as the number of flipped edges is always even.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import replay
from ..session import ship_package
from ..geometry import (
    CROSS_POSITIONS, KEY_BASE, SOLVED_CROSS, SOLVED_CROSS_KEY, apply_moves_to_codes, corner_move_table, cross_key, edge_move_table, inverse_move,
    move_index, slot_solved_codes,
)

N_CODES = 24
DENSE_WIDTH = N_CODES * N_CODES
N_FLIPS = 2048
N_EDGES = 12
UNREACHED = "."
#: Short inserts of a pair into the BL slot; each leaves the cross solved.
INSERTS = ["", "L U L'", "L U' L'", "B' U B", "B' U' B"]


def words_of(df: DataFrame) -> list:
    """The columns that hold a level's bit sets, in order."""
    return [c for c in df.columns if c.startswith("w")]


def _moved(codes: list, moves: list) -> tuple:
    """Codes of four cross edges, a corner and an edge after ``moves``, as a cross key and a bit."""
    edges, corners = apply_moves_to_codes([*codes[:4], codes[5]], [codes[4]], moves)
    return cross_key(edges[:4]), corners[0] * N_CODES + edges[4]


def _rows(spark: SparkSession, found: set) -> DataFrame:
    """One row for each cross key among the (key, bit) pairs ``found``."""
    keys = sorted({key for key, _ in found})
    return reduce(DataFrame.union, [_row(spark, key, {bit for k, bit in found if k == key}, DENSE_WIDTH) for key in keys])


def _row(spark: SparkSession, state: int, bits: set, width: int) -> DataFrame:
    """One state with a set of ``width`` bits."""
    marks = np.zeros(width, np.uint8)
    marks[list(bits)] = 1
    words = np.packbits(marks, bitorder="little").view(np.int64)
    cols = [F.lit(int(w)).cast("long").alias(f"w{i}") for i, w in enumerate(words)]
    return spark.range(1).select(F.lit(state).cast("long").alias("state"), *cols)


def _flip_sources() -> np.ndarray:
    """``src[m, j]``: the flips that move m turns into flips j.

    Flips are numbered by the bits of edge positions 0-10; the last follows from the even sum.
    """
    et = np.array(edge_move_table()).reshape(N_CODES, 18)
    idx = np.arange(N_FLIPS)
    flips = (idx[:, None] >> np.arange(N_EDGES - 1)) & 1
    flips = np.column_stack([flips, flips.sum(axis=1) % 2])
    out = np.zeros((18, N_FLIPS), dtype=np.int64)
    for m in range(18):
        codes = et[2 * np.arange(N_EDGES) + flips, m]
        out[m, ((codes % 2) << (codes // 2)).sum(axis=1) % N_FLIPS] = idx
    return out


def slot_moves() -> tuple:
    """Face turns of cross edges (base-24 codes) with the slot's corner and edge, for ``breadth_first_sets``.

    A set has three bytes for each corner code, one bit for each edge code.  So a turn puts
    the corners' bytes in another order, and looks up where each byte's edges go.
    """
    ct, et = (np.array(t()).reshape(N_CODES, 18) for t in (corner_move_table, edge_move_table))
    on = np.arange(256)[:, None] >> np.arange(8) & 1
    edges = np.array([[(on << et[8 * k:8 * k + 8, m]).sum(axis=1) for k in range(3)] for m in range(18)]).astype("<u4")
    corners = np.argsort(ct, axis=0)

    def permute(sets: np.ndarray, m: int) -> np.ndarray:
        at = sets.reshape(len(sets), N_CODES, 3)[:, corners[:, m]]
        moved = edges[m, 0][at[..., 0]] | edges[m, 1][at[..., 1]] | edges[m, 2][at[..., 2]]
        return np.ascontiguousarray(moved).view(np.uint8).reshape(len(sets), N_CODES, 4)[..., :3].reshape(len(sets), -1)

    return permute, et, KEY_BASE


def flip_moves() -> tuple:
    """Face turns of cross edges (base-12 positions) with the flips of all edges."""
    src = _flip_sources()

    def permute(sets: np.ndarray, m: int) -> np.ndarray:
        return np.packbits(np.unpackbits(sets, axis=1, bitorder="little")[:, src[m]], axis=1, bitorder="little")

    return permute, np.array(edge_move_table()).reshape(N_CODES, 18)[::2] // 2, N_EDGES


def _by_state(level: DataFrame, base: int) -> np.ndarray:
    """A level's bit sets as bytes, one row for each possible state key: at most 24 MB, whatever the data."""
    table, words = level.toArrow(), words_of(level)
    out = np.zeros((base ** 4, len(words)), np.int64)
    if len(table):
        out[table["state"].to_numpy()] = np.column_stack([table[w].to_numpy() for w in words])
    return out.view(np.uint8)


def solved_slot_row(spark: SparkSession, slot_index: int = 0) -> DataFrame:
    corner, edge = slot_solved_codes(slot_index)
    return _row(spark, SOLVED_CROSS_KEY, {corner * N_CODES + edge}, DENSE_WIDTH)


def _undone(moves: str) -> list:
    return [inverse_move(move_index(m)) for m in reversed(moves.split())]


def _ready(goals: list) -> set:
    """States from which at most one U turn and a short insert lead to one of the solved ``goals``."""
    return {_moved(goal, _undone(f"{turn} {insert}")) for goal in goals for insert in INSERTS for turn in ("", "U", "U2", "U'")}


def ready_pair_row(spark: SparkSession) -> DataFrame:
    """The solved cross with the BL pair solved, or a U turn and a short insert away from it."""
    return _rows(spark, _ready([[*SOLVED_CROSS, *slot_solved_codes(0)]]))


def pseudo_goals(corner_slot: int) -> list:
    """Piece codes with the cross and one slot's corner solved up to a turn of the bottom layer, and the BL edge solved.

    The corner turns with the layer; the edge lies above it and stays.
    """
    corner, edge = slot_solved_codes(corner_slot)[0], slot_solved_codes(0)[1]
    out = []
    for turn in ([], ["D"], ["D2"], ["D'"]):
        edges, corners = apply_moves_to_codes([*SOLVED_CROSS, edge], [corner], [move_index(m) for m in turn])
        out.append([*edges[:4], corners[0], edges[4]])
    return out


def pseudo_rows(spark: SparkSession, corner_slot: int, ready: bool = False) -> DataFrame:
    """The pseudo goals of the BL edge with one slot's corner; with ``ready``, also what a U turn and a short insert make of them."""
    goals = pseudo_goals(corner_slot)
    return _rows(spark, _ready(goals) if ready else {_moved(g, []) for g in goals})


def solved_flips_row(spark: SparkSession) -> DataFrame:
    return _row(spark, sum(p * N_EDGES ** i for i, p in enumerate(CROSS_POSITIONS)), {0}, N_FLIPS)


def breadth_first_sets(start: DataFrame, moves: tuple, out_dir: str, max_depth: int | None = None) -> DataFrame:
    """Level sets of the search from ``start``: (dist, state, w0, w1, ...) per level.

    Levels go to ``out_dir/dist=<d>``; the search stops when a level is empty.  The states are dealt
    out to tasks, and each looks up what its 18 neighbours held in the last level.  A level has a fixed
    size, so it is broadcast, and nothing is shuffled.  Every move has an inverse, so a new level only
    needs the current and the previous level subtracted.
    """
    spark = start.sparkSession
    ship_package(spark)
    permute, digits, base = moves
    words, powers = words_of(start), np.array([base ** i for i in range(4)], dtype=np.int64)
    start.write.mode("errorifexists").parquet(f"{out_dir}/dist=0")
    current = _by_state(spark.read.parquet(f"{out_dir}/dist=0"), base)
    previous = np.zeros_like(current)
    depth = 0
    while (max_depth is None or depth < max_depth) and current.any():
        shared = spark.sparkContext.broadcast((current, previous))

        def reached(batches):
            last, before = shared.value
            live = last.any(axis=1)
            for pdf in batches:
                state = pdf["id"].to_numpy()
                codes = state[:, None] // powers % base
                found = np.zeros((len(state), last.shape[1]), np.uint8)
                for m in range(18):
                    near = (digits[codes, m] * powers).sum(axis=1)
                    at = np.flatnonzero(live[near])
                    if len(at):
                        found[at] |= permute(last[near[at]], inverse_move(m))
                found &= ~(last[state] | before[state])
                some = found.any(axis=1)
                frame = pd.DataFrame(found[some].view(np.int64), columns=words)
                frame.insert(0, "state", state[some])
                yield frame

        depth += 1
        path = f"{out_dir}/dist={depth}"
        (spark.range(base ** 4).mapInPandas(reached, "state long, " + ", ".join(f"{w} long" for w in words))
         .write.mode("errorifexists").parquet(path))
        previous, current = current, _by_state(spark.read.parquet(path), base)
        shared.destroy()
    return spark.read.parquet(out_dir)


def level_profile(levels: DataFrame) -> DataFrame:
    """States per distance: the sum of set bits per level."""
    bits = reduce(lambda a, b: a + b, [F.bit_count(F.col(c)).cast("long") for c in words_of(levels)])
    return levels.groupBy(F.col("dist").cast("int").alias("dist")).agg(F.sum(bits).alias("states"))


DENSE_SCHEMA = T.StructType([
    T.StructField("state", T.LongType()),
    T.StructField("dists", T.StringType()),
])


def _fold_levels(batches):
    """Per state: the string of distances from its level sets, a character for each bit."""
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        out = np.full((n, 64 * len(pdf["levels"].iloc[0][0]["words"])), ord(UNREACHED), dtype=np.uint8)
        for i, levels in enumerate(pdf["levels"]):
            for lv in levels:
                words = np.asarray(lv["words"], dtype=np.int64)
                bits = np.unpackbits(words.view(np.uint8), bitorder="little").astype(bool)
                out[i, bits] = ord("a") + int(lv["dist"])
        yield pd.DataFrame({"state": pdf["state"].to_numpy(),
                            "dists": [row.tobytes().decode("ascii") for row in out]})


def dense_table(levels: DataFrame) -> DataFrame:
    """One row per state with the distance of each bit of its sets."""
    ship_package(levels.sparkSession)
    grouped = (levels.select("state", F.struct(F.col("dist").cast("int").alias("dist"),
                                               F.array(*[F.col(c) for c in words_of(levels)]).alias("words")).alias("lv"))
               .groupBy("state").agg(F.collect_list("lv").alias("levels")))
    return grouped.mapInPandas(_fold_levels, DENSE_SCHEMA)


def _packed(batches):
    """Two distances a byte, as all are below 15."""
    for b in batches:
        rows = [np.frombuffer(d, np.uint8) for d in b.column(1).to_pylist()]
        dists = np.where(np.array(rows) == ord(UNREACHED), 15, np.array(rows) - ord("a")).astype(np.uint8)
        packed = dists[:, ::2] | dists[:, 1::2] << 4
        yield pa.RecordBatch.from_arrays([b.column(0), pa.array([row.tobytes() for row in packed], pa.binary())], ["state", "dists"])


def shared_distances(table: DataFrame, base: int = KEY_BASE) -> Broadcast:
    """A dense table for Python tasks: the row of each state key, and the packed distances of each row.

    At most 56 MB, whatever the data.
    """
    spark = table.sparkSession
    ship_package(spark)
    found = table.select("state", F.col("dists").cast("binary")).mapInArrow(_packed, "state long, dists binary").toArrow()
    row_of = np.zeros(base ** 4, np.int32)
    row_of[found["state"].to_numpy()] = np.arange(len(found))
    packed = np.concatenate([np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(len(c), -1) for c in found["dists"].chunks if len(c)])
    return spark.sparkContext.broadcast((row_of, packed))


def distance_at(shared: tuple, state: np.ndarray, bit: np.ndarray) -> np.ndarray:
    row_of, packed = shared
    return packed[row_of[state], bit >> 1] >> (bit & 1) * 4 & 15


def slot_lengths(text: Column, table: DataFrame, apart: int = 0) -> Column:
    """The distances of a scramble's 24 cases: each colour with each of the four slots."""
    shared = shared_distances(table)

    @F.arrow_udf("array<int>")
    def lengths(texts: pa.Array) -> pa.Array:
        cases = replay.slot_cases(replay.replayed(texts), apart)
        return replay.lists([distance_at(shared.value, state, corner * N_CODES + edge).astype(np.int32) for state, corner, edge in cases])

    return lengths(text)


def flip_lengths(text: Column, table: DataFrame) -> Column:
    """A scramble's distances to the cross with all edges oriented, for each colour."""
    shared = shared_distances(table, N_EDGES)

    @F.arrow_udf("array<int>")
    def lengths(texts: pa.Array) -> pa.Array:
        return replay.lists([distance_at(shared.value, state, flips).astype(np.int32) for state, flips in replay.flip_cases(replay.replayed(texts))])

    return lengths(text)


def shared_cross(table: DataFrame) -> Broadcast:
    """The cross distances for Python tasks, at the places of their state keys."""
    found = table.toArrow()
    dists = np.zeros(KEY_BASE ** 4, np.int32)
    dists[found["state"].to_numpy()] = found["dist"].to_numpy()
    ship_package(table.sparkSession)
    return table.sparkSession.sparkContext.broadcast(dists)


def cross_lengths(text: Column, table: DataFrame) -> Column:
    """The cross lengths of a scramble's six colours."""
    shared = shared_cross(table)

    @F.arrow_udf("array<int>")
    def lengths(texts: pa.Array) -> pa.Array:
        return replay.lists([shared.value[state] for state in replay.cross_keys(replay.replayed(texts))])

    return lengths(text)


def slot_costs(text: Column, slots: DataFrame, cross: DataFrame) -> Column:
    """For a scramble's 24 cases, the places of the slot's corner and edge and the moves that the slot adds to the cross."""
    shared, dists = shared_distances(slots), shared_cross(cross)

    @F.arrow_udf("array<struct<corner: int, edge: int, extra: int>>")
    def costs(texts: pa.Array) -> pa.Array:
        corners, edges, extras = [], [], []
        for state, corner, edge in replay.slot_cases(replay.replayed(texts)):
            corners.append(corner // 3)
            edges.append(edge // 2)
            extras.append(distance_at(shared.value, state, corner * N_CODES + edge).astype(np.int32) - dists.value[state])
        parts = [replay.lists(c) for c in (corners, edges, extras)]
        return pa.ListArray.from_arrays(parts[0].offsets, pa.StructArray.from_arrays([p.values for p in parts], ["corner", "edge", "extra"]))

    return costs(text)
