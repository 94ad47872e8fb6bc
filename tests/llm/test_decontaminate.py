"""Benchmark passages in made-up documents: exact, reworded, partial and missing ones."""

import random

import numpy as np

from scramblelab.llm import decontaminate

SCHEMA = "doc_id long, text string, cosine string, item_id long"


def made_up(rng, n):
    return [rng.choice(["the", "of", "and"]) if rng.random() < 0.4 else f"{rng.choice('bcdfg')}{rng.randrange(9000)}" for _ in range(n)]


def test_planted_items(spark):
    rng = random.Random(6)
    items = {i: made_up(rng, 30) + ["asked."] + made_up(rng, 8) for i in range(12)}
    rows, expected = [], set()
    for d in range(300):
        words = made_up(rng, rng.randrange(0, 400))
        if d % 10 == 0:
            item = items[d // 10 % 12]
            if d % 20 == 0:  # one word in seven is another one
                item = [w if k % 7 else "other" for k, w in enumerate(item)]
            words[len(words) // 2:len(words) // 2] = [w.upper() + "," for w in item]
            expected.add((d, d // 10 % 12))
        elif d % 10 == 5:
            words += items[d // 10 % 12][:12]  # too little of it
        rows.append((d, " ".join(words), "", 0))
    docs = spark.createDataFrame([*rows, (900, None, "", 0), (901, "", "", 0), (902, "the of and " * 500, "", 0)], SCHEMA)
    benchmark = spark.createDataFrame([*((i, " ".join(w), "x") for i, w in items.items()), (50, None, "x"), (51, "", "x"), (None, "lost", "x")],
                                      "item_id long, text string, doc_id string")
    found = decontaminate.contaminated(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    assert all(r.overlap >= 0.6 for r in found)
    assert decontaminate.contaminated(docs.limit(0), benchmark).count() == 0
    assert decontaminate.contaminated(docs, benchmark.limit(0)).count() == 0


def test_long_items(spark):
    """Made-up items of 100 to 1500 words, word for word or with one word in seven changed, and a fifth of one."""
    rng = random.Random(12)
    items = {i: made_up(rng, n) + ["asked."] + made_up(rng, 8) for i, n in enumerate([100, 300, 600, 1000, 1500])}
    rows = [(d, " ".join(made_up(rng, 300)), "", 0) for d in range(200)]
    for i, item in items.items():
        changed = [w if k % 7 else "other" for k, w in enumerate(item)]
        for d, held in ((1000 + i, item), (2000 + i, changed), (3000 + i, item[:len(item) // 5])):
            rows.append((d, " ".join(made_up(rng, 77) + held + made_up(rng, 90)), "", 0))
    found = decontaminate.contaminated(spark.createDataFrame(rows, SCHEMA),
                                       spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(d + i, i) for d in (1000, 2000) for i in items]


def test_common_subsequence_equals_dynamic_programme():
    rng = np.random.default_rng(9)
    for _ in range(300):
        a, b = (rng.integers(0, 6, rng.integers(1, 25)) for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert decontaminate.common_subsequence(a, b) == table[-1, -1]


def test_items_that_end_in_a_blank(spark):
    item = "What is the capital of the made-up land of Farrow? ____"
    docs = spark.createDataFrame([(1, f"Some words before. {item} And some words after it."), (2, "Nothing of the kind stands here.")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "____")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, benchmark).collect()] == [(1, 7)]
