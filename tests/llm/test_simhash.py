"""SimHash near-duplicates against a brute-force version on small made-up texts."""

import random

import xxhash
from pyspark.sql import types as T

from scramblelab.llm import simhash
from scramblelab.llm.components import connected

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("fp", T.StringType()), T.StructField("a", T.LongType())])


def plain_fingerprint(text):
    words = bytes((text or "").encode()).lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) * 2 > len(hashes))


def plain_classes(rows, bits):
    prints = {i: plain_fingerprint(t) for i, t in rows}
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= bits and root[j] < root[i]:
                    root[i], changed = root[j], True
    return {i: (f"{prints[i]:016x}", root[i]) for i in prints}


def made_up_texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(0, 240, 4):
        text = [rng.choice(words) for _ in range(rng.choice([2, 40, 400]))]
        rows += [(i, " ".join(text)), (i + 1, "  ".join(text).upper())]
        text[rng.randrange(len(text))] = "changed"
        rows += [(i + 2, " ".join(text)), (i + 3, " ".join(rng.sample(words, 30)))]
    return rows + [(300, None), (301, ""), (302, " \t\n"), (303, "é É one"), (304, "x")]


def test_equals_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "extra", 7) for i, t in rows], SCHEMA)
    for bits in (2, 5):
        got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs, bits=bits).collect()}
        assert got == plain_classes(rows, bits)


def test_tree_finds_all_near_pairs():
    import numpy as np
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 1 << 63, 40).astype(np.uint64)
    points = np.concatenate([seeds ^ (np.uint64(1) << rng.integers(0, 64, 40).astype(np.uint64)) for _ in range(60)])
    a, b = simhash.near_links(points, 2)
    expected = simhash._roots(len(points), *np.nonzero(np.bitwise_count(points[:, None] ^ points[None, :]) <= 2))
    assert (simhash._roots(len(points), a, b) == expected).all()


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(empty).count() == 0
    twice = spark.createDataFrame([(5, "a b c d", "", 0), (5, "a b c d", "", 0), (None, "a b c d", "", 0)], SCHEMA)
    assert sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(twice).collect()) == [(0, 5), (5, 5), (5, 5)]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (100, 95), (7, 7), (None, 3)]
    found = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 95: 90, 100: 90}
