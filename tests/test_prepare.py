import pytest
from pyspark.sql import functions as F

from scramblelab.functions.text import normalize_wide_moves
from scramblelab.operators import prepare as prep
from scramblelab.schema import EXPORT_SCHEMA

WIDE_CASES = [
    ("R U R'", "R U R'"), ("Rw U", "L F"), ("Rw' U", "L' B"), ("Rw2 U", "L2 D"),
    ("Lw U", "R B"), ("Uw F", "D R"), ("Dw F", "U L"), ("Fw U", "B L"), ("Bw U", "F R"),
    ("Rw Uw", "L B"), ("Fw' Uw2", "B' L2"), ("RUR'", "R U R'"), ("x M r U", "U"),
    ("R2'", "R2"), ("3Rw U", "L F"), ("", ""),
]


def _export(spark, rows):
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


def test_wide_moves_rewrite(spark):
    df = spark.createDataFrame([(i, a) for i, (a, _) in enumerate(WIDE_CASES)], "i int, s string")
    got = dict(df.select("i", normalize_wide_moves(F.col("s")).alias("w")).collect())
    assert [got[i] for i in range(len(WIDE_CASES))] == [b for _, b in WIDE_CASES]


def test_other_signs_are_dropped_from_plain_moves(spark):
    texts = ["R U2 F'", "R U2 F'\n", " R U2  F'", "RU2F'", "R U2 F' "]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert {r.w for r in df.select(normalize_wide_moves(F.col("s")).alias("w")).collect()} == {"R U2 F'"}


def test_wide_rewrite_is_idempotent_and_keeps_null(spark):
    df = spark.createDataFrame([("Rw U Fw' D",), (None,)], "s string")
    once = df.select(normalize_wide_moves(F.col("s")).alias("s"))
    twice = once.select(normalize_wide_moves(F.col("s")).alias("s"))
    assert once.collect() == twice.collect()
    assert once.collect()[1]["s"] is None


def test_explode_and_rekey(spark):
    rows = [
        (22, "R U", "C2020", "333", "1", "A", 0, 1),
        (30, "R U\nF2\nD'", "C2020", "333mbf", "f", "A", 0, 1),
        (32, "R\n\nU", "C2020", "333mbf", "f", "A", 0, 2),
        (33, "F", "C2020", None, "1", "A", 0, 1),
        (35, "\nR \r\nU\n", "C2020", "333mbf", "f", "A", 0, 3),
        (36, None, "C2020", "333", "1", "A", 0, 1),
        (37, "R", "C2020", "444", "1", "A", 0, 1),
        (22, "R U", "C2020", "333", "1", "A", 0, 1),
    ]
    got = {r.sub_id: r.scramble for r in prep.split_scrambles(_export(spark, rows)).collect()}
    assert got == {22001: "R U", 30001: "R U", 30002: "F2", 30003: "D'",
                   32001: "R", 32002: "", 32003: "U", 35001: "R", 35002: "U", 36001: None}


def test_thousand_pieces_get_four_digit_suffix(spark):
    text = "\n".join(["R"] * 1000)
    df = prep.split_scrambles(_export(spark, [(34, text, "C", "333mbf", "f", "A", 0, 1)]))
    assert df.agg(F.max("sub_id")).first()[0] == 341000


@pytest.mark.parametrize("n,labels,sizes", [
    (25, ["1", "2", "3"], [10, 10, 5]),
    (100, [f"{i:02d}" for i in range(1, 11)], [10] * 10),
])
def test_chunks(spark, n, labels, sizes):
    df = spark.createDataFrame([(i + 1, 1) for i in range(n)], "id long, sub_index int")
    got = prep.assign_chunks(df, rows=10).groupBy("chunk").count().orderBy("chunk").collect()
    assert [r["chunk"] for r in got] == labels
    assert [r["count"] for r in got] == sizes


def test_no_rows_no_chunks(spark):
    df = spark.createDataFrame([], "id long, sub_index int")
    assert prep.assign_chunks(df, rows=10).count() == 0
