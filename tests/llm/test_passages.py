"""Shared passages: windows against brute force, and planted passages in made-up texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from scramblelab.llm import passages

SCHEMA = "doc_id long, text string, start int, sign string, lang string"


def all_windows(h, width):
    out = []
    for c in range(len(h)):
        first = last = c
        while first > 0 and h[first - 1] > h[c]:
            first -= 1
        while last + 1 < len(h) and h[last + 1] >= h[c]:
            last += 1
        if last - first + 1 >= width:
            out.append((c, first, last))
    return out


def test_windows_equal_brute_force():
    rng = np.random.default_rng(4)
    for _ in range(500):
        h = rng.integers(0, rng.choice([2, 9, 1 << 40]), rng.integers(0, 50)).astype(np.uint64)
        width = int(rng.integers(1, 12))
        assert sorted(passages.compact_windows(h, width)) == all_windows(h, width)


def made_up(rng, n):
    return [f"{rng.choice('bcdfg')}{rng.randrange(4000)}é" for _ in range(n)]


def planted(spark):
    """Sixty texts; every third holds one passage of 60 words, every sixth a version with three words changed."""
    rng = random.Random(8)
    passage = made_up(rng, 60)
    rows = []
    for i in range(60):
        body = passage.copy()
        if i % 6 == 3:
            for at in (5, 25, 45):
                body[at] = "changed"
        if i % 3:
            body = passage[:20]  # too short to count
        rows.append((i, " ".join(made_up(rng, rng.randrange(5, 200)) + body + made_up(rng, 80)), 1, "s", "xx"))
    rows += [(100, None, 1, "s", None), (101, "", 1, "s", None), (102, "one word " * 300, 1, "s", None), (None, rows[0][1], 1, "s", None)]
    return spark.createDataFrame(rows, SCHEMA), " ".join(passage), dict(r[:2] for r in rows)


def test_planted_passages_are_found_and_cut(spark):
    docs, passage, texts = planted(spark)
    found = passages.repeated_passages(docs)
    rows = found.collect()
    assert {r.doc_id for r in rows} == set(range(3, 60, 3)) and all(r.similarity >= 0.8 for r in rows)
    exact = [texts[r.doc_id][r.start:r.end] for r in rows if r.doc_id % 6 == 0 and r.kept_id % 6 == 0]
    assert exact and set(exact) == {passage}
    left = passages.without_passages(docs, found)
    assert left.columns == docs.columns and left.count() == docs.count()
    assert left.where(F.contains("text", F.lit(passage))).where("doc_id is not null").select("doc_id").collect() == [(0,)]
    unchanged = left.where("doc_id % 3 > 0 or doc_id in (0, 100, 101, 102) or doc_id is null")
    assert unchanged.exceptAll(docs).count() == 0


def test_only_texts_with_cuts_are_shuffled(spark):
    docs, _, _ = planted(spark)
    cuts = spark.createDataFrame([(3, 0, 5)], "doc_id long, start int, end int")
    plan = passages.without_passages(docs, cuts)._jdf.queryExecution().optimizedPlan().toString()
    assert "marked(" in plan.split("Join LeftOuter")[1]


def test_passages_made_of_common_parts(spark):
    """Each passage is three made-up sentences that many earlier texts have one by one."""
    rng = random.Random(5)
    rows, expected = [], {}
    for k in range(12):
        parts = [made_up(rng, 20) for _ in range(3)]
        rows += [" ".join(made_up(rng, 40) + part + made_up(rng, 40)) for part in parts for _ in range(8)]
        for _ in range(2):
            rows.append(" ".join(made_up(rng, 60) + sum(parts, []) + made_up(rng, 60)))
        expected[len(rows) - 1] = len(rows) - 2, " ".join(sum(parts, []))
    docs = spark.createDataFrame([(i, text, 1, "s", "xx") for i, text in enumerate(rows)], SCHEMA).repartition(5)
    found = passages.repeated_passages(docs).collect()
    assert {r.doc_id: (r.kept_id, rows[r.doc_id][r.start:r.end]) for r in found} == expected and len(found) == len(expected)


def test_changed_passages_made_of_common_parts(spark):
    """As above, with sentences of 25 words and one word changed in each last copy."""
    rng = random.Random(6)
    rows, expected = [], set()
    for k in range(40):
        parts = [made_up(rng, 25) for _ in range(3)]
        rows += [" ".join(made_up(rng, 40) + part + made_up(rng, 40)) for part in parts for _ in range(8)]
        for last in (False, True):
            body = sum(parts, [])
            if last:
                body[rng.randrange(75)] = "changed"
            rows.append(" ".join(made_up(rng, 60) + body + made_up(rng, 60)))
        expected.add((len(rows) - 1, len(rows) - 2))
    docs = spark.createDataFrame([(i, text, 1, "s", "xx") for i, text in enumerate(rows)], SCHEMA).repartition(5)
    found = {(r.doc_id, r.kept_id) for r in passages.repeated_passages(docs).collect()}
    assert found <= expected and len(found) >= 36


def test_common_sentences_add_no_runs(spark):
    """Made-up texts that share a sentence of seven words have no common run of fifty to look for."""
    rng = random.Random(9)
    sentence = made_up(rng, 7)
    docs = spark.createDataFrame([(i, " ".join(made_up(rng, 80) + sentence + made_up(rng, 80)), 1, "s", "xx") for i in range(60)], SCHEMA)
    assert passages.exact_runs(docs).count() == 0


def test_signatures_are_those_of_the_windows():
    rng = np.random.default_rng(6)
    for _ in range(50):
        h = rng.integers(0, rng.choice([5, 1 << 40]), 80).astype(np.uint64)
        lows = passages.sliding_minima(h, 11)
        assert lows.tolist() == [h[i:i + 11].min() for i in range(70)]
        assert set(lows) == {h[at] for at, _, _ in passages.compact_windows(h, 11)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert passages.repeated_passages(docs).count() == 0
