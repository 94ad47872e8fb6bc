"""Fairness reports and cross solutions, on made-up scrambles and lengths."""

from itertools import combinations

import pytest

from scramblelab import geometry as G
from scramblelab.operators import fairness, results
from scramblelab.plans import fairness as jobs
from scramblelab.plans import graph, scoring

SCHEMA = "sub_id long, competition_id string, event_id string, round_type_id string, group_id string, is_extra int, lengths array<int>"


def lengths(spark, rows):
    return spark.createDataFrame([(i, "C1", "333", r, g, extra, v) for i, (r, g, extra, v) in enumerate(rows)], SCHEMA)


def test_cross_solutions_are_first_and_solve(spark):
    texts = {1: "F R U2 B' L", 2: "", 3: None, 4: "B2 U' L2 U F2 L2 D2 L2 U F2 L F2 L D U L' D2 F' U2 B"}
    pieces = spark.createDataFrame(list(texts.items()), "sub_id long, work_text string")
    rows = scoring.solved_by(pieces, graph.solution_table(spark)).collect()
    found = {(r.sub_id, r.colour): r.solution for r in rows}
    assert found[1, "Y"] == "L' R' F' B" and found[1, "R"] == "B D' F'" and found[2, "Y"] == found[3, "B"] == ""
    assert len(found) == 24 and [len(found[4, c].split()) for c in "YWORGB"] == [6, 6, 6, 5, 7, 5]
    for r in rows:
        relabel = G.relabel_move_table(G.relabel_for_rotation(dict(G.COLOUR_ROTATIONS)[r.colour]))
        moves = [relabel[G.move_index(m)] for m in (texts[r.sub_id] or "").split()] + [G.move_index(m) for m in r.solution.split()]
        assert G.apply_moves_to_codes(G.SOLVED_CROSS, [], moves)[0] == list(G.SOLVED_CROSS) and r.moves == len(r.solution.split())


def test_fit_of_lengths_drawn_from_exact_shares(spark):
    exact = spark.createDataFrame([(0, 1), (1, 3), (2, 4)], "dist int, states long")
    rows = fairness.length_fit(lengths(spark, [("1", "A", 0, [d] * 5 + [0]) for d in (0, 1, 1, 1, 2, 2, 2, 2)]), exact).collect()
    assert len(rows) == 18 and {r.chi_square for r in rows if r.colour != "B"} == {0.0}
    assert {(r.moves, r.scrambles, r.share, r.exact_share) for r in rows if r.colour == "B"} == {(0, 8, 1.0, .125), (1, 0, 0.0, .375), (2, 0, 0.0, .5)}
    assert {r.chi_square for r in rows if r.colour == "B"} == {49 / 1 + 3 + 4}


def test_tails_give_back_the_counts(spark):
    rows = fairness.length_tails(lengths(spark, [("1", "A", 0, v) for v in ([5, 3, 6, 6, 6, 2], [2, 6, 6, 6, 6, 6], [6] * 6)]), 7).collect()
    tails = {(r.measure, r.moves): (r.scrambles, r.at_least) for r in rows}
    assert len(tails) == 24 and tails["W_C", 3] == (1, 3) and tails["W_C", 4] == (0, 2) and tails["W_C", 7] == (0, 0)
    assert tails["DUAL_C", 3] == (1, 2) and tails["CN_C", 2] == (2, 3)
    assert all(at - tails.get((m, k + 1), (0, 0))[1] == n for (m, k), (n, at) in tails.items())


def test_group_gaps(spark):
    six = lambda y, w, b: [y, w, 7, 7, 7, b]
    rows = [("1", "A", 0, six(6, 5, 4)), ("1", "A", None, six(4, 6, 4)), ("1", "B", 0, six(7, 7, 7)), ("1", "B", 1, six(0, 0, 0)), ("1", None, 0, six(0, 0, 0)),
            ("2", "A", 0, six(1, 1, 1)), (None, "B", 0, six(5, 5, 5)), (None, "A", 0, six(5, 5, 5))]
    found = {r.round_type_id: tuple(r)[3:] for r in fairness.group_gaps(lengths(spark, rows)).collect()}
    assert found == {"1": (2, 3, 1.5, 2.5, 3.0, "A"), None: (2, 2, 0.0, 0.0, 0.0, "A")}


def test_disjoint_pairs_equal_all_pairs(spark):
    rows = [("1", "A", 0, [4 + (i * k + i // 3) % 5 for k in range(1, 7)]) for i in range(60)] + [("1", "A", 0, [8] * 6)] * 3
    easy = [{k for k, n in enumerate(v) if n <= 5} for *_, v in rows]
    (r,) = fairness.disjoint_pairs(lengths(spark, rows)).collect()
    assert (r.scrambles, r.pairs, r.disjoint) == (63, 63 * 31, sum(not a & b for a, b in combinations(easy, 2)))


def export(spark, folder, scrambles):
    rows = [(i, s, f"Comp{i}", "333bf", "1", "A", 0, 1) for i, s in enumerate(scrambles, 1)]
    spark.createDataFrame(rows, "id long, scramble string, competition_id string, event_id string, round_type_id string, group_id string, "
                                "is_extra tinyint, scramble_num int").write.parquet(f"{folder}/scramble_export.parquet")
    return str(folder)


def test_reused_scrambles(spark, tmp_path):
    folder = export(spark, tmp_path, ["R L", "L R", "R L' L2", "Rw", "L", "R L2", "", None])
    assert {tuple(r) for r in jobs.reused_scrambles(spark, folder).collect()} == {
        (2001, 1001, "Comp2", "Comp1"), (3001, 1001, "Comp3", "Comp1"), (5001, 4001, "Comp5", "Comp4")}


def test_reports_replay_each_scramble_once(spark, tmp_path):
    folder = export(spark, tmp_path, ["R L", "U"])
    for job in (jobs.length_tails, jobs.cross_length_fit, jobs.reused_scrambles):
        plan = job(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [id#") == 1, job.__name__


@pytest.mark.slow
def test_slot_costs_by_place(spark, tmp_path):
    rows = {(r.corner, r.edge): r for r in jobs.pair_place_costs(spark, export(spark, tmp_path, ["U", "R"])).collect()}
    assert sum(r.cases for r in rows.values()) == 48 and all(0 <= r.free <= r.cases and r.avg_extra >= 0 for r in rows.values())
    assert rows["DBL", "BL"].avg_extra == 0


def test_scrambles_to_solve_again(spark):
    full, other, holed = [5] * 90, [6] * 90, [None] + [5] * 89
    lines = [("a_part_1.csv", 1, 1, full), ("a_part_1.csv", 2, 2, full), ("a_part_1.csv", 3, 3, holed), ("a_part_1.csv", 4, 2, holed),
             ("a_part_2.csv", 1, 4, other), ("a_part_2.csv", 2, 5, other), ("a_part_2.csv", 3, 5, full), ("a_part_2.csv", 4, None, full)]
    found = results.unsolved(spark.createDataFrame([(i,) for i in range(1, 7)], "sub_id long"),
                             spark.createDataFrame(lines, "file_name string, line_no int, id long, metrics array<int>"))
    assert {tuple(r) for r in found.collect()} == {(2, "stale"), (3, "incomplete"), (6, "missing")}
