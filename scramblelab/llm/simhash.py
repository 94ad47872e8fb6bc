"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A vantage-point tree splits fingerprints by their Hamming distance to a chosen
fingerprint.  Two fingerprints that differ in at most ``r`` bits have a point
between them within ``ceil(r / 2)`` bits of both.  So a fingerprint goes to each
side that its ball of that radius touches, and every close pair meets in some
leaf.  The upper levels of the tree, fit on a bounded sample, deal all
fingerprints out to tasks; each task goes on splitting its own share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import kept, read_table
from .components import connected

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SAMPLE = 8192
#: Fingerprints sampled for each leaf of a tree with very many; a leaf stands for some 50,000.
LEAF_SAMPLE = 32
SHARDS = 64
SHARD_ROWS = 50_000
LEAF = 256
CHUNK = 1 << 16


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text; 0 if it has no words.

    Bit i is set if it is set in more than half of the XXH64 hashes of the
    text's ``size``-word shingles, repeats included.  A shorter text is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    first, last = starts[:max(1, len(words) - size + 1)].tolist(), ends[min(size, len(words)) - 1:].tolist()
    votes = np.zeros(64, np.int64)
    for k in range(0, len(first), CHUNK):
        h = np.array([hashed(joined[a:b], SEED) for a, b in zip(first[k:k + CHUNK], last[k:k + CHUNK])], "<u8")
        votes += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > len(first), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the SimHash ``fp`` (its 64 bits as a signed long) of every row."""
    def run(batches):
        for b in batches:
            fps = np.array([fingerprint(t, size) for t in b.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fp long")


def _distance(points: np.ndarray, to: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ to).astype(np.int64)


def _split(points: np.ndarray, rng) -> tuple | None:
    """A vantage point and the median distance to it; None if the points lie equally far from each tried."""
    best = None
    for v in points[rng.integers(0, len(points), 8)]:
        d = _distance(points, v)
        m = int(np.median(d))
        if m >= d.max():
            m = int(d.max()) - 1
        if m >= d.min() and (best is None or d.std() > best[0]):
            best = d.std(), v, m
    return best and best[1:]


def _sides(points: np.ndarray, split: tuple, reach: int) -> tuple:
    """Which points' balls touch the inside and the outside of a split."""
    d = _distance(points, split[0])
    return d - reach <= split[1], d + reach > split[1]


def _grow(points: np.ndarray, leaves: int, rng):
    """A tree of nested (vantage point, distance, inside, outside); None is a leaf."""
    split = _split(points, rng) if leaves > 1 and len(points) > 8 else None
    if not split:
        return None
    inside = _distance(points, split[0]) <= split[1]
    return (*split, _grow(points[inside], leaves // 2, rng), _grow(points[~inside], leaves - leaves // 2, rng))


def _route(tree, points: np.ndarray, rows: np.ndarray, reach: int, at: int = 1):
    """Yield each leaf's number with the rows whose balls touch it."""
    if tree is None:
        yield at, rows
        return
    for k, side in enumerate(_sides(points[rows], tree[:2], reach)):
        yield from _route(tree[2 + k], points, rows[side], reach, 2 * at + k)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest reachable index for each of ``n`` nodes linked by ``a``-``b``."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root


def _near(points: np.ndarray, rows: np.ndarray, bits: int, rng, found: list) -> None:
    """Append links that connect all ``rows`` within ``bits`` of each other, directly or in steps."""
    split = _split(points[rows], rng) if len(rows) > LEAF else None
    if split:
        sides = [rows[s] for s in _sides(points[rows], split, -(-bits // 2))]
        if max(map(len, sides)) < 0.95 * len(rows):
            for side in sides:
                _near(points, side, bits, rng, found)
            return
    for k in range(0, len(rows), LEAF):
        block = rows[k:k + LEAF]
        i, j = np.nonzero(np.bitwise_count(points[block][:, None] ^ points[rows[k:]][None, :]) <= bits)
        root = _roots(len(rows) - k, i, j)
        found.append((rows[k:], rows[k:][root]))


def near_links(points: np.ndarray, bits: int) -> tuple:
    """Links (row, smaller row) that connect the same rows as all pairs within ``bits``; at most one a row."""
    found: list = []
    _near(points, np.arange(len(points)), bits, np.random.default_rng(7), found)
    a, b = (np.concatenate(x) for x in zip(*found))
    root = _roots(len(points), a, b)
    a = np.flatnonzero(root != np.arange(len(points)))
    return a, root[a]


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """Every document's fingerprint and near-duplicate class.

    Two documents are linked if their fingerprints differ in at most ``bits``
    bits; links carry on through other documents.  Returns ``doc_id``,
    ``fingerprint`` (16 hex digits) and ``component_id`` (the smallest doc_id
    reachable), one row for each input row.  Null and blank texts have the
    fingerprint zero and are linked like any other; a document without an id takes
    part through its fingerprint.  Equal fingerprints are merged before the search,
    so a large group of copies costs one row there.
    """
    spark = docs.sparkSession
    prints = kept(fingerprints(docs, size))
    distinct = kept(prints.groupBy("fp").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")))
    points = distinct.where("first is not null").select("fp", "first")
    leaves = max(SHARDS, points.count() // SHARD_ROWS)
    sample = points.select("fp").orderBy(F.xxhash64("fp")).limit(max(SAMPLE, LEAF_SAMPLE * leaves)).toArrow()["fp"].to_numpy()
    tree = _grow(sample.view(np.uint64), leaves, np.random.default_rng(7))
    reach = -(-bits // 2)

    def deal(batches):
        for b in batches:
            fp, first = (b.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for leaf, rows in _route(tree, fp.view(np.uint64), np.arange(len(fp)), reach):
                if len(rows):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), leaf)), pa.array(fp[rows]), pa.array(first[rows])], ["leaf", "fp", "first"])

    def search(table: pa.Table) -> pa.Table:
        first = table.column("first").to_numpy()
        order = np.argsort(first)
        a, b = near_links(table.column("fp").to_numpy()[order].view(np.uint64), bits)
        return pa.table({"a": first[order][a], "b": first[order][b]})

    links = (points.mapInArrow(deal, "leaf long, fp long, first long")
             .groupBy("leaf").applyInArrow(search, "a long, b long"))
    roots = connected(links)
    classes = (distinct.join(roots, distinct["first"] == roots["node"], "left")
               .where("n > 1 or root is not null")
               .select("fp", F.coalesce("root", "first").alias("component_id")))
    return (prints.join(classes, "fp", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def one_of_each(docs: DataFrame, size: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with the first document of each near-duplicate class.

    Repeated rows count once.  A document without an id goes only if it repeats another
    such row, as nothing can refer to it.
    """
    later = near_duplicates(docs, size, bits).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])
