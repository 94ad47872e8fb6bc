from datetime import datetime

from pyspark.sql import functions as F

from scramblelab.functions.text import leading_int
from scramblelab.operators import results as res


def _line(sub_id, vals):
    return ",".join([str(sub_id)] + [str(v) for v in vals])


def _files(spark, items):
    t = datetime(2026, 3, 1)
    return spark.createDataFrame([(n, c, t) for n, c in items], "file_name string, content string, saved_at timestamp")


def test_width_check_accepts_only_91_fields(spark):
    ok = _line(1001, range(90))
    files = _files(spark, [("a_part_1.csv", ok + "\n"), ("b_part_1.csv", _line(1, range(89))),
                           ("c_part_1.csv", "1,2,3,4,5,6,7,8"), ("d_part_1.csv", ""),
                           ("cross.csv", ok), ("e_part_1.csv", ok + "\r\n" + _line(2, range(91)) + "\r\n")])
    got = {r.file_name: (r.width, r.accepted) for r in res.check_widths(files).collect()}
    assert got == {"a_part_1.csv": (91, True), "b_part_1.csv": (90, False), "c_part_1.csv": (8, False),
                   "d_part_1.csv": (None, False), "e_part_1.csv": (91, False)}


def test_short_lines_are_padded_and_bad_cells_null(spark):
    content = _line(7001, range(90)) + "\n" + "7002,1, x ,3\n"
    lines = {r.line_no: r for r in res.merge_lines(_files(spark, [("s_part_1.csv", content)])).collect()}
    assert lines[2].id == 7002
    assert lines[2].metrics[:3] == [1, None, 3] and len(lines[2].metrics) == 90
    assert lines[2].metrics[3:] == [None] * 87


def test_stale_lines_across_files(spark):
    a, b = list(range(90)), list(range(1, 91))
    f1 = "\n".join([_line(1, a), _line(2, a)])
    f2 = "\n".join([_line(3, a), _line(4, b), _line(5, a)])
    files = _files(spark, [("s_part_1.csv", f1), ("s_part_2.csv", f2)])
    got = sorted(r.line_no_merged for r in res.stale_lines(res.merge_lines(files)).collect())
    assert got == [3, 4]


def test_null_values_never_match(spark):
    a = ["" if i == 5 else i for i in range(90)]
    files = _files(spark, [("s_part_1.csv", _line(1, a) + "\n" + _line(2, a))])
    assert res.stale_lines(res.merge_lines(files)).count() == 0


def test_part_numbers_sort_as_numbers(spark):
    files = _files(spark, [(f"s_part_{n}.csv", _line(n, range(90))) for n in (1, 2, 10)])
    pos = {r.file_name: r.pos for r in res.with_merged_position(res.merge_lines(files)).collect()}
    assert pos == {"s_part_1.csv": 0, "s_part_2.csv": 1, "s_part_10.csv": 2}


def test_leading_integer_of_cells(spark):
    df = spark.createDataFrame([("7",), (" 8 (x)",), ("-",), ("",), ("...",)], "c string")
    assert [r[0] for r in df.select(leading_int(F.col("c"))).collect()] == [7, 8, None, None, None]


def test_repeated_downloads(spark):
    t1, t2 = datetime(2026, 3, 1), datetime(2026, 3, 2)
    files = spark.createDataFrame([("a_part_1.csv", "x", t1), ("a_part_1 (1).csv", "x", t2),
                                   ("b_part_1.csv", "", t1), ("c_part_1.csv", "", t2)],
                                  "file_name string, content string, saved_at timestamp")
    got = [(r.file_name, r.first_file) for r in res.repeated_downloads(files).collect()]
    assert got == [("a_part_1 (1).csv", "a_part_1.csv")]
