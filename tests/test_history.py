"""Reports over time, and what a new merge changes; all result files are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scramblelab.operators import history, reports
from scramblelab.operators import results as res
from scramblelab.operators.enrich import add_best_of, attach_by_id

FILES = "file_name string, content string, saved_at timestamp"
T = [dt.datetime(2026, 3, 1, 10, 5), dt.datetime(2026, 3, 1, 10, 40), dt.datetime(2026, 3, 1, 12), dt.datetime(2026, 3, 4)]


def text(*lines):
    return "".join(f"{i}{f',{v}' * 90}\n" for i, v in lines)


@pytest.fixture
def saved(spark):
    """Results that arrive twice, at one moment, for unknown scrambles, without values and in a rejected file."""
    rows = [("a_part_1.csv", text((1, 5), (2, 7), (99, 1)), T[0]), ("b_part_1.csv", text((2, 6), (2, 7), (3, "")), T[1]),
            ("c_part_1.csv", text((1, 4)), T[2]), ("c_part_2.csv", text((3, 8)), T[2]), ("d_part_1.csv", "1,2,3\n", T[2]),
            ("e_part_1.csv", text((99, 3)), T[3]), ("f_part_1.csv", "1,2\n", dt.datetime(2026, 3, 5))]
    return spark.createDataFrame(rows, FILES)


@pytest.fixture
def pieces(spark):
    meta = "'c' competition_id, '333' event_id, '1' round_type_id, 'A' group_id, 0 is_extra, 1 scramble_num"
    return spark.range(1, 5).selectExpr("id sub_id", "'R' scramble", *meta.split(", "))


def test_averages_follow_the_files(saved, pieces):
    accepted = res.check_widths(saved).where("accepted")
    found = history.average_history(history.replacements(pieces, res.merge_lines(saved)), accepted).orderBy("saved_at").collect()
    assert [tuple(r)[:6] for r in found] == [(T[0], 1, 2, 2, 0, 6.0), (T[1], 1, 3, 1, 0, 6.0), (T[2], 2, 3, 0, 2, 6.3333), (T[3], 1, 3, 0, 0, 6.3333)]
    for r in found:
        then = res.merge_lines(saved.where(F.col("saved_at") <= r.saved_at))
        now = reports.metric_averages(add_best_of(attach_by_id(pieces, then)), reports.EVENT_AVERAGE_NAMES).first()
        assert tuple(r)[5:] == tuple(now)


def test_level_counts_follow_the_files(saved, pieces):
    log = history.level_count_history(history.replacements(pieces, res.merge_lines(saved))).collect()
    for when in T:
        counts = {}
        for r in sorted((r for r in log if r.saved_at <= when), key=lambda r: r.saved_at):
            counts[r.column, r.move_count] = r.frequency
        then = res.merge_lines(saved.where(F.col("saved_at") <= when))
        table = add_best_of(attach_by_id(pieces, then)).where("metrics is not null")
        assert {k: n for k, n in counts.items() if n} == {(r.column, r.move_count): r.frequency for r in reports.level_distributions(table).collect()}


def test_changes_of_the_merged_output(spark):
    same, short = text((1, 5)), "2" + ",5" * 89 + "\n"
    rows = [("cross.csv", "id,header\r\n" + text((3, 9), (3, 4), (4, 4), ("", 1)).replace("\n", "\r\n") + same + short, T[3]),
            ("a_part_1.csv", text((3, 4), (5, 1), ("x", 2)) + same, T[1]), ("a_part_2.csv", text((2, 5), (5, 2)), T[0])]
    files = spark.createDataFrame(rows, FILES)
    assert {tuple(r) for r in res.output_changes(files).collect()} == {(2, "changed", 1), (4, "removed", None), (5, "added", None)}
    found = res.output_changes(files.where("file_name != 'cross.csv'")).groupBy("change").count().collect()
    assert [tuple(r) for r in found] == [("added", 4)]
