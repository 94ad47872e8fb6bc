"""Merkle fingerprints: exact edits, equality, located edits and likeness on small made-up texts."""

import hashlib

from pyspark.sql import functions as F

from scramblelab.llm import fingerprint as fp

SCHEMA = "doc_id long, text string, part int, ghost int"


def test_edited_texts_and_equality(spark):
    texts = {i * 3: f"Paragraph {i}. More of it!\nLine {i % 5} é👍\n\nNext section {i}" for i in range(150)}
    texts |= {451: None, 452: "", 453: "x", 454: texts[3], 455: "no " * 2000, 456: texts[3]}
    docs = spark.createDataFrame([(i, t, 1, 1) for i, t in texts.items()], SCHEMA)
    rows = {r.doc_id: r for r in fp.fingerprint_documents(docs).collect()}
    ids = sorted(texts)
    assert sorted(rows) == ids
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, following = texts[i] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
        assert (rows[i].fingerprint == rows[i].edited_fingerprint) == (text == edited)
    for i in ids:
        for j in ids:
            assert (rows[i].fingerprint == rows[j].fingerprint) == ((texts[i] or "") == (texts[j] or ""))
    assert 0.6 < rows[455].near_edited < 0.7  # half of its pieces stay; the short next text adds few
    assert rows[451].near_next == 1


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "last one"), (2, "c d")]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], SCHEMA)
    found = sorted((r.doc_id or 9, r.near_next) for r in fp.fingerprint_documents(docs).collect())
    assert [i for i, _ in found] == [1, 1, 2, 9] and {x for i, x in found if i == 1} == {0, 1}
    assert fp.fingerprint_documents(docs.limit(0)).count() == 0


def test_pieces_cover_the_text_and_edits_are_located(spark):
    before = "One. Two!  three four five six seven eight nine ten\n \n\nlast\tline \n\n\nend"
    df = spark.createDataFrame([(before, before.replace("last", "first"))], "a string, b string")
    row = df.select(F.regexp_extract_all("a", F.lit(fp.PIECE), F.lit(0)).alias("cut"),
                    fp.edited_paragraphs(fp.merkle(F.col("a")), fp.merkle(F.col("b"))).alias("edits")).first()
    assert "".join(row.cut) == before
    assert [(e.section, e.paragraph) for e in row.edits] == [(1, 0)]


def test_very_large_ids(spark):
    ids = [(1 << 60) + 3 * i for i in range(400)]
    docs = spark.createDataFrame([(i, f"text {i}", 0, 0) for i in ids], SCHEMA)
    found = {r.doc_id: r.edited_sha256 for r in fp.fingerprint_documents(docs).collect()}
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, half = f"text {i}", len(f"text {i}") // 2
        assert found[i] == hashlib.sha256((text[:len(text) - half] + f"text {after}"[:half]).encode()).hexdigest()
