"""Checks on solver results: planted errors are found among correct lines."""

from datetime import datetime

from scramblelab.operators import results
from scramblelab.schema import COLOURS, METRIC_NAMES, TARGETS

#: Made-up lengths that break no rule: 5 moves for the cross and one more for each slot.
GOOD = [5 + (0 if t == "C" else 1 + t.count("_")) for _ in COLOURS for t in TARGETS]


def _lines(spark, *metrics):
    return spark.createDataFrame([("a_part_1.csv", i, 7000 + i, m) for i, m in enumerate(metrics, 1)],
                                 "file_name string, line_no int, id long, metrics array<int>")


def _changed(**values):
    return [values.get(name, v) for name, v in zip(METRIC_NAMES, GOOD)]


def test_law_violations(spark):
    lines = _lines(spark, GOOD, _changed(W_BL_BR=5), _changed(Y_C=None, Y_BL=None), [None] * 90)
    got = {(r.line_no, r.colour, r.smaller, r.larger, r.smaller_moves, r.larger_moves) for r in results.law_violations(lines).collect()}
    assert got == {(2, "W", "BL", "BL_BR", 6, 5), (2, "W", "BR", "BL_BR", 6, 5)}


def test_length_mismatches(spark):
    exact = spark.createDataFrame([(7000 + i, c, t, 5 if t == "C" else 6) for i in (1, 2) for c in COLOURS for t in TARGETS[:5]],
                                  "sub_id long, colour string, target string, moves int")
    lines = _lines(spark, GOOD, _changed(R_C=6, B_FL=5, G_BL_BR_FR=5, Y_BL_BR=None), _changed(R_C=1))
    got = {(r.id, r.metric, r.reported, r.expected) for r in results.length_mismatches(lines, exact).collect()}
    assert got == {(7002, "R_C", 6, 5), (7002, "B_FL", 5, 6), (7002, "G_BL_BR_FR", 5, 6)}


def test_missing_columns(spark):
    def missing(*rows):
        files = spark.createDataFrame(list(rows), "file_name string, content string, saved_at timestamp")
        return {(r.position, r.column) for r in results.missing_columns(files).collect()}

    day = datetime(2026, 3, 1)
    names = ["id", *METRIC_NAMES]
    assert missing(("cross.csv", " " + " , ".join(names) + "\r\n1,2", day)) == set()
    assert missing(("cross.csv", ",".join(n for n in names if n != "Y_BL").replace("id", "ID"), day)) == {(1, "id"), (10, "Y_BL")}
    assert len(missing(("cross.csv", None, day))) == 91
    assert missing(("other.csv", "id", day)) == set()
