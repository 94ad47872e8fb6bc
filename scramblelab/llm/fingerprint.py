"""Document fingerprints: Merkle trees over sections and paragraphs.

A text is cut into pieces that cover every character: a piece ends with its
sentence, with its line, or after eight words.  Pieces are hashed; a paragraph
(a line) is hashed from its pieces, a section (up to a blank line) from its
paragraphs, and the root from the sections.  Equal roots mean equal texts, and
where two trees differ, the branches that differ show which section and
paragraph were edited.  Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table

#: Up to seven words that don't end a sentence or a line, and one more with the white space after it.
PIECE = r"(?:\S*[^\s.!?][^\S\n]+){0,7}\S+\s*|\s+"
PARTS_PER_PARTITION = 4
SAMPLED = 50


def _joined(hashes: Column) -> Column:
    return F.xxhash64(F.concat_ws(",", F.transform(hashes, lambda h: h.cast("string"))))


def merkle(text: Column) -> Column:
    """The tree of a text, a null one taken as empty: ``root`` and ``sections``.

    A section has its ``hash`` and its ``paragraphs``; a paragraph has its ``hash``
    and the hashes of its ``pieces``.
    """
    def paragraph(line: Column) -> Column:
        pieces = F.transform(F.regexp_extract_all(line, F.lit(PIECE), F.lit(0)), lambda p: F.xxhash64(p))
        return F.struct(F.xxhash64(line).alias("hash"), pieces.alias("pieces"))

    def section(block: Column) -> Column:
        paragraphs = F.transform(F.split(block, r"(?<=\n)"), paragraph)
        return F.struct(_joined(paragraphs["hash"]).alias("hash"), paragraphs.alias("paragraphs"))

    whole = F.coalesce(text, F.lit(""))
    return F.transform(F.array(F.transform(F.split(whole, r"(?<=\n\n)(?!\n)"), section)),
                       lambda s: F.struct(F.sha2(F.concat_ws(",", F.transform(s["hash"], lambda h: F.hex(h))), 256)
                                          .alias("root"), s.alias("sections")))[0]


def pieces(tree: Column) -> Column:
    """The hashes of all pieces of a tree, in text order."""
    return F.flatten(F.transform(tree["sections"], lambda s: F.flatten(s["paragraphs"]["pieces"])))


def printed(tree: Column) -> Column:
    """A tree as text: the root, then eight hex digits a piece, ``.`` after a paragraph, ``/`` after a section."""
    short = lambda h: F.lpad(F.hex(h.bitwiseAND(0xFFFFFFFF)), 8, "0")
    line = lambda p: F.array_join(F.transform(p["pieces"], short), "")
    block = lambda s: F.array_join(F.transform(s["paragraphs"], line), ".")
    return F.concat(tree["root"], F.lit(":"), F.array_join(F.transform(tree["sections"], block), "/"))


def edited_paragraphs(before: Column, after: Column) -> Column:
    """Places (``section``, ``paragraph``, from 0) of ``after`` whose paragraph isn't in ``before``.

    Sections with a hash that ``before`` has too are passed over whole.
    """
    old_sections = before["sections"]["hash"]
    old = F.flatten(F.transform(before["sections"], lambda s: s["paragraphs"]["hash"]))
    places = F.transform(after["sections"], lambda s, i: F.when(
        F.array_contains(old_sections, s["hash"]), F.array().cast("array<struct<section:int,paragraph:int,hash:bigint>>"))
        .otherwise(F.transform(s["paragraphs"], lambda p, j: F.struct(
            i.alias("section"), j.alias("paragraph"), p["hash"].alias("hash")))))
    return F.transform(F.filter(F.flatten(places), lambda p: ~F.array_contains(old, p["hash"])),
                       lambda p: F.struct(p["section"], p["paragraph"]))


def _counted(hashes: Column) -> Column:
    """Hashes with repeats told apart: the k-th copy of a value gets a value of its own."""
    def runs(s: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: (i == 0) | (F.get(s, i) != F.get(s, i - 1)))
        return F.transform(F.array(starts), lambda t: F.flatten(F.transform(t, lambda at, j: F.transform(
            F.sequence(F.lit(0), F.coalesce(F.get(t, j + 1), F.size(s)) - at - 1),
            lambda k: F.xxhash64(F.get(s, at), k)))))[0]

    return F.when(F.size(hashes) > 0, F.transform(F.array(F.array_sort(hashes)), runs)[0]).otherwise(
        F.array().cast("array<bigint>"))


def likeness(a: Column, b: Column) -> Column:
    """The share of pieces that two trees have in common, repeats included (Dice); 1 for two empty texts."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(_counted(a), _counted(b))) / total)


def _parts(docs: DataFrame, key: Column) -> tuple:
    """Columns for the range part of a key, and whether the key opens its part.

    Bounds are keys that occur in the table, evenly spaced in a sample of ``SAMPLED`` keys a part.
    They are held in rows of about equal length, so that finding a part takes two short searches.
    """
    n = PARTS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = sorted(r[0] for r in docs.select(key.alias("key")).orderBy(F.xxhash64("key")).limit(SAMPLED * n).collect())
    bounds = sorted({sample[i * len(sample) // n] for i in range(1, n)}) if sample else [0]
    width = int(len(bounds) ** 0.5) + 1
    rows = [bounds[i:i + width] for i in range(0, len(bounds), width)]
    upto = lambda values: F.size(F.filter(values, lambda b: b <= key))
    row = upto(F.lit([r[0] for r in rows]).cast("array<bigint>"))
    own = F.coalesce(F.get(F.array(*map(F.lit, rows)).cast("array<array<bigint>>"), row - 1), F.array().cast("array<bigint>"))
    return F.greatest((row - 1) * width, F.lit(0)) + upto(own), F.coalesce(F.get(own, upto(own) - 1) == key, F.lit(False)), len(bounds)


def with_next(docs: DataFrame, extra: dict) -> DataFrame:
    """Add to each document the next one's columns (``next_text`` and so on), by ascending id.

    The last document is followed by the first; documents without an id come last,
    rows with equal ids in the order of their texts' hashes.  ``extra`` has columns
    to work out once a text has reached its task.  Texts are shuffled once, in
    ranges of ids; the document that opens a range is also sent to the range before.
    """
    key = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    part, opens, last = _parts(docs, key)
    first = docs.agg(F.min(key)).first()[0]
    places = F.array(F.struct(F.lit(0).alias("ghost"), part.alias("part")),
                     F.when(opens, F.struct(F.lit(1).alias("ghost"), (part - 1).alias("part"))),
                     F.when(key == F.lit(first), F.struct(F.lit(2).alias("ghost"), F.lit(last).alias("part"))))
    dealt = (docs.select("doc_id", "text", F.explode(F.array_compact(places)).alias("place"))
             .select("doc_id", "text", "place.ghost", "place.part").repartition("part").withColumns(extra))
    order = Window.partitionBy("part").orderBy("ghost", F.coalesce("doc_id", F.lit((1 << 63) - 1)), F.xxhash64("text"))
    return (dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in ("text", *extra)})
            .where("ghost = 0").drop("ghost", "part"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each.

    The edited text has its last half (rounded down) replaced by as many characters
    from the start of the next document.  Returns ``doc_id``, ``n_chars``, the edited
    text's SHA-256, both fingerprints, and the likeness of the document to its edited
    version and to the next document.  A null text counts as empty.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next_text", F.lit(1), half))
    return (with_next(docs, {"tree": merkle(F.col("text"))})
            .withColumn("edited", edited).withColumn("edited_tree", merkle(F.col("edited")))
            .select("doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                    printed(F.col("tree")).alias("fingerprint"), printed(F.col("edited_tree")).alias("edited_fingerprint"),
                    likeness(pieces(F.col("tree")), pieces(F.col("edited_tree"))).alias("near_edited"),
                    likeness(pieces(F.col("tree")), pieces(F.col("next_tree"))).alias("near_next")))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited version."""
    return fingerprint_documents(read_table(spark, tables_dir, "documents"))
