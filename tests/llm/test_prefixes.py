"""Prefix tries against conversations that are written out in full. All turns are made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from scramblelab.llm import prefixes

SCHEMA = "conv_id long, turn int, role string, text string, a int, depth int"


def trie(df):
    conv = F.col("conv_id")
    return prefixes.prefix_trie(df, conv - F.pmod(conv, F.lit(20)), F.crc32(conv.cast("string")) % 4, 3)


def written_out(rows: list) -> set:
    """All nodes by brute force."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 4
        whole = tuple(own.get(c - c % 20, [])[:h] + turns[h:])
        ends[whole].append(c)
        for d in range(len(whole) + 1):
            members[whole[:d]].add(c)
    rows = set()
    for node, convs in members.items():
        below = [x for x in members if x[:len(node)] == node]
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(x) == len(node) + 1 for x in below),
                  sum(not any(len(y) == len(x) + 1 and y[:len(x)] == x for y in members) for x in below),
                  sum((len(members[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) for x in below if x),
                  hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return rows


def made_up_turns() -> list:
    rng, rows = random.Random(3), []
    for conv in [c for c in range(130) if c not in (40, 61)]:
        n = rng.choice([1, 1, 2, 3, 4, 6]) if conv != 77 else 400
        rows += [(conv, t if t != 2 else None, rng.choice(["user", None]), rng.choice(["hi there", "a b\tc", "", None, "é  x"])) for t in range(n)]
    return rows


def test_trie_equals_written_out_conversations(spark):
    rows = made_up_turns()
    df = spark.createDataFrame([(*r, 5, 6) for r in rows], SCHEMA)
    found = [tuple(r) for r in trie(df.repartition(7)).collect()]
    assert len(found) == len(set(found)) and set(found) == written_out(rows)


def test_running_totals_across_tasks(spark):
    values = [(c, i, (i * 7919 + c) << 38) for c in (1, 2, 3) for i in range(3000 if c == 2 else 4)]
    df = spark.createDataFrame(values, "conv_id long, i int, x long")
    rows = prefixes.running(df, ["i"], ["x"], prefixes.BASE).collect()
    total = dict.fromkeys((1, 2, 3), 0)
    assert len(rows) == len(values)
    for r in sorted(rows):
        assert r.position == r.i + 1 and r.x_before % 2**64 == total[r.conv_id]
        total[r.conv_id] = (total[r.conv_id] + r.x * pow(prefixes.BASE, r.i, 2**64)) % 2**64
        assert r.x_upto % 2**64 == total[r.conv_id]


def test_missing_conversations_and_empty_table(spark):
    df = spark.createDataFrame([(None, 0, "user", "lost", 0, 0), (7, 0, None, None, 0, 0)], SCHEMA)
    assert {r.conv_id for r in trie(df).collect()} == {7}
    assert trie(df.limit(0)).count() == 0
