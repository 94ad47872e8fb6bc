"""Secrets: places against a plain search, and ownership counts. All credentials here are made up for the tests."""

import hashlib
import re

from pyspark.sql import functions as F

from scramblelab.llm import secrets

HEX = "0123456789abcdef" * 2
KEY = "AKIA" + "Q7" * 9
OPAQUE = "Zx9" + "aB3_" * 6
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
SCHEMA = "doc_id long, text string, source string, row int, spans int"


def plain(text: str) -> list:
    """Spans of the base patterns, by start and kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def searched(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, s, 0, 0) for i, t, s in rows], SCHEMA)
    return secrets.find_secrets(docs, F.col("source"), F.col("source"), **options)


def test_places_equal_a_plain_search(spark):
    texts = [
        None, "", "no secrets at all", f'é👍 token = "{HEX}" and {KEY}, {KEY[:19]}', f"{HEX}{HEX} {HEX[:23]}",
        "api_key=token:abcdefgh", "PassWord:'hunter2.x' passwd=ab secret  :  =x", "apikey=" + "a=" * 9,
        f"{KEY}AKIA {HEX}g{HEX}", "toKen=abcdefgh", "token" + " " * 5000 + "= abcdef", "".join(f"token={i:06d} é" for i in range(3000)),
    ]
    found = {r.doc_id: r.spans for r in searched(spark, [(i, t, "a") for i, t in enumerate(texts)]).collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        assert [(s.start, s.kind, s.end) for s in found[i] if s.kind < 3] == plain(t or ""), t
    assert found[3][0].secret == hashlib.sha256(HEX.encode()).hexdigest()


def test_examples_and_live_values(spark):
    rows = [(i, f"key {OPAQUE} token={HEX}", f"site{i % 4}") for i in range(40)]
    rows += [(50 + i, f"key {OPAQUE[::-1]} token={HEX[::-1]}", "site9") for i in range(60)] + [(200, f"token=x{OPAQUE}y", None)]
    for r in searched(spark, rows).collect():
        live = r.doc_id >= 50
        assert {s.live for s in r.spans} == {live}
        assert [s.kind for s in r.spans] == ([0] if r.doc_id == 200 else [3, 0, 2] if live else [0, 2])
        assert {s.owners for s in r.spans} == ({1} if live else {4})


def test_repeated_rows_and_empty_table(spark):
    found = searched(spark, [(1, f"token={HEX}", "a")] * 3 + [(None, None, None)])
    assert sorted(len(r.spans) for r in found.collect()) == [0, 2, 2, 2]
    assert searched(spark, []).count() == 0
