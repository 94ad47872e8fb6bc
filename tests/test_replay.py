"""Replayed scrambles against single moves, and how their lengths are looked up."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scramblelab import geometry as G
from scramblelab.functions import replay
from scramblelab.operators import ordering, results, xcross
from scramblelab.plans import fairness, scoring


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_replay_equals_single_moves_in_every_frame():
    rng = random.Random(3)
    texts = [" ".join(rng.choice(G.MOVE_NAMES) for _ in range(rng.randrange(25))) for _ in range(40)] + [None, "", "RU'é x F2"]
    codes = replay.replayed(pa.array(texts))
    moves = [[G.move_index(m) for m in (t or "").split()] for t in texts[:-1]] + [[G.move_index(m) for m in ("R", "U'", "F2")]]
    keys, cases, flips = replay.cross_keys(codes), replay.slot_cases(codes, 1), replay.flip_cases(codes)
    for c, (_, turn) in enumerate(G.COLOUR_ROTATIONS):
        for i, m in enumerate(moves):
            relabel = G.relabel_move_table(G.relabel_for_rotation(turn))
            edges, _ = G.apply_moves_to_codes([2 * p for p in range(12)], [], [relabel[k] for k in m])
            assert keys[c][i] == G.cross_key(edges[8:]) and flips[c][1][i] == sum((e & 1) << (e >> 1) for e in edges) % 2048
            for s, slot in enumerate(G.SLOTS):
                relabel = G.relabel_move_table(G.frame_relabel(turn, slot))
                edges, corners = G.apply_moves_to_codes([*G.SOLVED_CROSS, 0], [G.slot_solved_codes(1)[0]], [relabel[k] for k in m])
                assert [v[i] for v in cases[4 * c + s]] == [G.cross_key(edges[:4]), corners[0], edges[4]]


@pytest.fixture
def pieces(spark):
    return spark.createDataFrame([(1, ""), (2, None)], "sub_id long, work_text string")


@pytest.mark.parametrize("apart", [0, 3])
def test_slot_tables_are_not_broadcast_as_rows(spark, pieces, apart):
    corner, edge = G.slot_solved_codes(apart)[0], G.slot_solved_codes(0)[1]
    dists = ["."] * 576
    dists[24 * corner + edge] = "l"
    found = scoring.slot_lookup(pieces, spark.createDataFrame([(G.SOLVED_CROSS_KEY, "".join(dists))], "state long, dists string"), apart)
    rows = found.collect()
    assert len(rows) == 48 and {r.moves for r in rows} == {11}
    assert all(G.SLOTS.index(r.corner) == (G.SLOTS.index(r.slot) + apart) % 4 for r in rows)
    assert "Broadcast" not in plan(found)


def test_flips_are_looked_up_without_a_join(spark, pieces):
    state = sum(p * 12 ** i for i, p in enumerate(G.CROSS_POSITIONS))
    table = spark.createDataFrame([(state, "c" + "." * 2047)], "state long, dists string")
    assert [r.v for r in pieces.select(xcross.flip_lengths(F.col("work_text"), table).alias("v")).collect()] == [[2] * 6] * 2


def test_lengths_of_a_scramble_are_not_shuffled_apart(spark, tmp_path):
    rows = [(i, s, "Comp", "333", "1", "A", 0, 1) for i, s in enumerate(["R", "R", "D2 L", ""], 1)]
    spark.createDataFrame(rows, "id long, scramble string, competition_id string, event_id string, round_type_id string, group_id string, "
                                "is_extra tinyint, scramble_num int").write.parquet(f"{tmp_path}/scramble_export.parquet")
    found = fairness.piece_lengths(spark, str(tmp_path))
    assert {r.sub_id: r.lengths[0] for r in found.collect()} == {1001: 1, 2001: 1, 3001: 2}
    assert plan(found).split("Initial Plan")[0].count("Exchange hashpartitioning") == 1


def test_positions_with_many_buckets(spark):
    rows = [(i * 37 % 1000, None if i % 50 == 0 else i % 7) for i in range(1000)]
    df = spark.createDataFrame(rows, "a long, b int")
    got = {r.p: (r.b, r.a) for r in ordering.running_offset(df, ["b", "a"], name="p", buckets=45).collect()}
    assert [got[i] for i in range(1000)] == sorted(((b, a) for a, b in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))


def test_fields_that_are_no_integers(spark):
    texts = [["1", " 2 ", "", "3 4", "+5", "-6"], ["1", "\t2", "x", "1.5", "99999999999", "7"]]
    files = spark.createDataFrame([("a.csv", [",".join(t) for t in texts])], "file_name string, _lines array<string>").withColumn("saved_at", F.current_timestamp())
    rows = results.parse_lines(files, 7).orderBy("line_no").collect()
    assert [(r.id, r.metrics) for r in rows] == [(1, [2, None, None, 5, -6, None]), (1, [2, None, None, None, 7, None])]
