import pytest

from scramblelab import geometry as G
from scramblelab.operators import graph as g
from scramblelab.operators import xcross
from scramblelab.plans import graph, scoring

CROSS_PROFILE = [1, 15, 158, 1394, 9809, 46381, 97254, 34966, 102]
PSEUDO_PROFILE = [4, 48, 440, 3576, 21492, 74660, 81780, 8064, 16]
XCROSS_PROFILE = [1, 15, 172, 1950, 21535, 220368, 1989591, 13431990, 40963892, 16325184, 36022]
# Two published competition scrambles used as worked examples.
S22 = "B2 U' L2 U F2 L2 D2 L2 U F2 L F2 L D U L' D2 F' U2 B"
S23 = "D2 U L2 B2 R2 F2 R2 U2 R2 D' R' D B2 U B' R B' D B' L'"


@pytest.fixture(scope="module")
def pieces(spark):
    return spark.createDataFrame([(22001, S22), (23001, S23), (1, "R U R'"), (2, "R"), (3, "D"),
                                  (4, None), (5, "")], "sub_id long, work_text string")


def _by_colour(rows, key="moves"):
    out = {}
    for r in rows:
        out.setdefault(r.sub_id, {})[r.colour] = r[key]
    return out


def test_cross_profiles(spark):
    got = sorted((r.dist, r.states, r.max_dist) for r in g.profile(graph.cross_table(spark)).collect())
    assert [s for _, s, _ in got] == CROSS_PROFILE and {m for _, _, m in got} == {8}
    got = sorted((r.dist, r.states) for r in g.profile(graph.pseudo_cross_table(spark)).collect())
    assert [s for _, s in got] == PSEUDO_PROFILE


def test_cross_graph_laws(spark):
    edges = g.cross_moves(g.enumerate_cross_states(spark).select("state"))
    assert edges.count() == 190_080 * 18
    rot = g.rotate_cross(g.enumerate_cross_states(spark).select("state"), "y2")
    a = rot.selectExpr("state AS s0", "rotated AS s1")
    b = rot.selectExpr("state AS s1", "rotated AS s2")
    assert a.join(b, "s1").where("s0 != s2").count() == 0
    assert a.join(b, "s1").count() == 190_080


def test_cross_lengths_of_examples(spark, pieces):
    states = scoring.scramble_states(pieces)
    got = _by_colour(states.join(graph.cross_table(spark), "state").collect(), "dist")
    assert [got[22001][c] for c in "YWORGB"] == [6, 6, 6, 5, 7, 5]
    assert [got[23001][c] for c in "YWORGB"] == [6, 6, 6, 6, 5, 5]
    assert [got[1][c] for c in "YWORGB"] == [0, 3, 1, 3, 2, 3]
    assert set(got[4].values()) == {0} and set(got[5].values()) == {0}


@pytest.mark.slow
def test_one_slot_lengths(spark, pieces):
    got = sorted((r.dist, r.states) for r in xcross.level_profile(graph.xcross_levels(spark)).collect())
    assert [s for _, s in got] == XCROSS_PROFILE
    single = {}
    for r in scoring.slot_lookup(pieces, graph.xcross_dense(spark)).collect():
        single.setdefault((r.sub_id, r.colour), {})[r.slot] = r.moves
    assert [single[(22001, "Y")][s] for s in G.SLOTS] == [7, 8, 8, 8]
    assert [single[(23001, "B")][s] for s in G.SLOTS] == [5, 8, 7, 7]
    pairs = {}
    for r in scoring.slot_lookup(pieces, graph.pair_dense(spark)).collect():
        pairs.setdefault((r.sub_id, r.colour), {})[r.slot] = r.moves
        assert single[(r.sub_id, r.colour)][r.slot] - 4 <= r.moves <= single[(r.sub_id, r.colour)][r.slot]
    # R U R' takes the pair at BR or FR out of its slot; a short insert brings it back.
    assert pairs[(1, "Y")] == {"BL": 0, "BR": 0, "FR": 0, "FL": 0}
    assert set(pairs[(2, "Y")].values()) == {1}


@pytest.mark.slow
def test_cross_with_oriented_edges(spark, pieces):
    assert xcross.level_profile(graph.oriented_levels(spark)).agg({"states": "sum"}).first()[0] == 11_880 * 2048
    got = _by_colour(scoring.oriented_lookup(spark, pieces).collect())
    cross = _by_colour(scoring.scramble_states(pieces).join(graph.cross_table(spark), "state").collect(), "dist")
    assert all(got[i][c] >= cross[i][c] for i in got for c in got[i])
    # R U R' flips no edge with yellow or white below, and only Y has its cross solved.
    assert got[1]["Y"] == 0 and got[1]["W"] == 3
    assert set(got[4].values()) == {0} and set(got[3].values()) == {0, 1}


@pytest.mark.slow
def test_pseudo_cross_with_edge_and_corner(spark, pieces):
    found, ready = ({(r.sub_id, r.colour, r.edge, r.corner): r.moves for r in scoring.pseudo_lookup(spark, pieces, ready).collect()}
                    for ready in (False, True))
    assert len(found) == len(ready) == 7 * 6 * 16
    exact = {(r.sub_id, r.colour, r.slot): r.moves for r in scoring.slot_lookup(pieces, graph.xcross_dense(spark)).collect()}
    assert all(found[i, c, s, s] <= moves for (i, c, s), moves in exact.items())
    assert all(0 <= found[k] - ready[k] <= 4 for k in found)
    # A turn of the bottom layer alone is no change; with yellow below, R takes the BR and FR pieces away.
    assert {m for (i, c, _, _), m in found.items() if i in (3, 4, 5) and c == "Y"} == {0}
    assert {m for (i, c, _, _), m in found.items() if i == 2 and c == "Y"} == {1}
    # R U R' leaves the yellow cross and takes DFR and the edge FR out of their places, from where one insert brings them back.
    assert found[1, "Y", "BL", "BL"] == 0 and found[1, "Y", "FR", "FR"] == 3 and ready[1, "Y", "FR", "FR"] == 0
