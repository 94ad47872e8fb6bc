from pyspark.sql import functions as F

from scramblelab.functions.numeric import least_strict
from scramblelab.operators import enrich, reports
from scramblelab.schema import METRIC_NAMES


def test_least_is_null_when_any_input_is(spark):
    df = spark.createDataFrame([(7, 8, 6, 9), (7, None, 6, 9)], "a int, b int, c int, d int")
    got = [r[0] for r in df.select(least_strict(*[F.col(c) for c in "abcd"])).collect()]
    assert got == [6, None]


def _scored(spark, w_bl_values):
    rows = []
    for i, v in enumerate(w_bl_values):
        metrics = [5] * 90
        metrics[15 + 1] = v
        rows.append((i + 1, "R", "C", "333", "1", "A", 0, 1, metrics))
    df = spark.createDataFrame(rows, "id long, scramble string, competition_id string, event_id string, "
                                     "round_type_id string, group_id string, is_extra tinyint, "
                                     "scramble_num int, metrics array<int>")
    return enrich.add_best_of(df)


def test_move_distribution_rarity_and_share(spark):
    got = reports.move_distribution(_scored(spark, [5, 5, 5, 6, 6, 6, 6, 7]), "W_BL").orderBy("position").collect()
    assert [(r.move_count, r.frequency, r.reciprocal_of_percentage, r.percentage) for r in got] == [
        (5, 3, 3, 37.5), (6, 4, 2, 50.0), (7, 1, 8, 12.5)]


def test_null_is_its_own_group_and_sorts_first(spark):
    got = reports.move_distribution(_scored(spark, [None, 4, 4]), "W_BL").orderBy("position").collect()
    assert [(r.position, r.move_count, r.frequency) for r in got] == [(1, None, 1), (2, 4, 2)]


def test_neutral_never_above_dual_never_above_white(spark):
    df = _scored(spark, [3, 4, 9])
    for r in df.collect():
        for lv in range(4):
            assert r.cn[lv] <= r.dual[lv] <= [r.metrics[15], r.xc[1], r.xxc[1], r.xxxc[1]][lv]


def _two_competitions(spark):
    """Four made-up scrambles: one with an easy yellow cross, one with an easy red one, one without values, one plain."""
    rows = [(1, "c1", "333", 5, {"Y_C": 3}), (2, "c1", "333", 6, {"R_C": 2}), (3, "c2", None, None, {}), (4, "c2", "333oh", 4, {})]
    values = [(i, "R", comp, event, "1", "A", 0, 1, [changed.get(name, v) for name in METRIC_NAMES]) for i, comp, event, v, changed in rows]
    return enrich.add_best_of(spark.createDataFrame(values, "id long, scramble string, competition_id string, event_id string, round_type_id string, "
                                                            "group_id string, is_extra tinyint, scramble_num int, metrics array<int>"))


def test_summary_of_competitions(spark):
    found = reports.competition_cross_summary(_two_competitions(spark)).collect()
    assert {tuple(r) for r in found} == {("c1", 2, 4.5, 2.5, 3, 2), ("c2", 2, 4.0, 4.0, 4, 4)}


def test_averages_of_events(spark):
    found = {r.event_id: r for r in reports.event_level_averages(_two_competitions(spark)).collect()}
    assert {e: (r.scrambles, r.avg_W_C, r.avg_DUAL_C, r.avg_CN_C, r.avg_CN_XXXC) for e, r in found.items()} == {
        "333": (2, 5.5, 4.5, 2.5, 5.5), "333oh": (1, 4.0, 4.0, 4.0, 4.0), None: (1, None, None, None, None)}


def test_easiest_scrambles_come_first_with_missing_values_ahead(spark):
    found = reports.easiest(_two_competitions(spark), "DUAL_C", 3).collect()
    assert sorted((r["rank"], r.id, r.DUAL_C) for r in found) == [(1, 3, None), (2, 1, 3), (3, 4, 4)]


def test_gain_of_choosing_the_colour(spark):
    found = {r.level: tuple(r)[1:] for r in reports.colour_neutral_gain(_two_competitions(spark)).collect()}
    assert found == {"C": (3, 1, 1, 2.0), "XC": (3, 0, 0, 0.0), "XXC": (3, 0, 0, 0.0), "XXXC": (3, 0, 0, 0.0)}


def test_distribution_of_each_level(spark):
    found = {(r.move_count, r.frequency, r.percentage) for r in reports.level_distributions(_two_competitions(spark)).where("column = 'CN_C'").collect()}
    assert found == {(None, 1, 25.0), (2, 1, 25.0), (3, 1, 25.0), (4, 1, 25.0)}
