"""Passages that documents share, found by compact windows.

Every passage has a min-hash under each of several hash functions: the smallest hash
among its five-word shingles.  The passages of a text with the same min-hash form a
compact window: all that hold a certain shingle and stay within the nearest smaller
ones on both sides.  Only windows wide enough for a passage matter, about two for each
passage length of text.  Their signatures are the sliding minima of the hashes, which are taken
for many texts at once; ``compact_windows`` gives the windows of one text with their places.
Texts that hold a passage with the same signatures under two hash functions are paired up
and then compared word by word.

Parts of a passage may be common by themselves, and then its signatures lead to texts
that have only those parts.  So passages that are repeated word for word are also found
by hashes of all their words, taken wherever a window's signature occurs in several texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import is_marked, kept, likely_in, marked_bits, mixed, read_table, shingle_hashes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
MIN_WORDS = 50
HASHES = 5
#: Short texts are hashed together in parts of this size.
JOINED_BYTES = 1 << 20
#: Bits that mark signatures of repeated runs: 32 MB, as there may be very many.
RUN_BITS = 1 << 28


def wide_minima(h: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest value (the first, if equal) of some ``width`` values in a row."""
    n = len(h)
    if n < width:
        return np.empty(0, np.int64)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = h
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    low = np.minimum(behind[:n - width + 1], ahead[width - 1:n])
    values, first = np.unique(h, return_index=True)
    if len(values) == n:
        return np.unique(first[np.searchsorted(values, np.unique(low))])
    change = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
    found = set()
    for start, end in zip(change, [*change[1:], len(low)]):
        at = start + np.flatnonzero(h[start:end + width - 1] == low[start])
        found.add(int(at[0]))
        reach = int(at[0])
        for x in at[1:].tolist():  # a later copy counts where the earlier one has left the window
            if reach < end - 1:
                found.add(x)
                reach = x
    return np.array(sorted(found), np.int64)


def compact_windows(h: np.ndarray, width: int) -> list:
    """(position, first, last) of every compact window at least ``width`` wide.

    The nearest smaller value beside a wide minimum is a wide minimum too, so the
    Cartesian tree is built over those positions alone, with a stack.
    """
    at = wide_minima(h, width).tolist()
    values = h[at].tolist()
    out, stack = [], []
    for i, (p, v) in enumerate(zip(at, values)):
        while stack and values[stack[-1][0]] > v:
            k, first = stack.pop()
            out.append((at[k], first, p - 1))
        stack.append((i, at[stack[-1][0]] + 1 if stack else 0))
    out.extend((at[k], first, len(h) - 1) for k, first in stack)
    return [w for w in out if w[2] - w[1] + 1 >= width]


def sliding_minima(h: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every ``width`` values in a row."""
    if len(h) < width:
        return h[:0]
    span = 1
    while 2 * span <= width:
        h = np.minimum(h[:-span], h[span:])
        span *= 2
    return np.minimum(h[:len(h) - width + span], h[width - span:])


def salted(shingles: np.ndarray, salt: np.uint64) -> np.ndarray:
    """The shingles' values under one hash function."""
    return (shingles ^ (shingles >> np.uint64(29))) * salt


def joined_texts(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Ids, word hashes and each word's text (by its place among the ids), for about a megabyte of texts at a time.

    Most texts are short, so array operations take many of them at once.
    """
    ids, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
    ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + JOINED_BYTES, "right")))
        words, starts, _ = word_hashes(b"\n".join(texts[first:last]).lower())
        yield ids[first:last], words, np.searchsorted(ends[first:last] - before, starts, "right")
        first = last


def passage_starts(texts: np.ndarray, min_words: int) -> np.ndarray:
    """Whether ``min_words`` words from each word on are of one text; ``texts`` has the text of each word."""
    return texts[:max(len(texts) - min_words + 1, 0)] == texts[min_words - 1:]


def signature_pairs(words: np.ndarray, inside: np.ndarray, salts: np.ndarray, width: int) -> list:
    """Keys of every two signatures, of neighbouring hash functions, for the passages that start at the places ``inside``."""
    shingles = shingle_hashes(words, SHINGLE_WORDS)
    lows = [sliding_minima(salted(shingles, salt), width)[inside] for salt in salts]
    return [(low, other) for low, other in zip(lows, lows[1:] + lows[:1])]


def pair_keys(low: np.ndarray, other: np.ndarray) -> np.ndarray:
    return mixed(mixed(low) + other)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Places where one of the columns differs from the row before, the first row included."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def passage_keys(batch: pa.RecordBatch, salts: np.ndarray, min_words: int) -> tuple:
    """Ids and keys: one key for every two signatures, of neighbouring hash functions, that some passage of a text has.

    Passages that start side by side mostly have the same two, which are taken once.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
    for ids, words, texts in joined_texts(batch):
        inside = np.flatnonzero(passage_starts(texts, min_words))
        owner = ids[texts[inside]]
        for low, other in signature_pairs(words, inside, salts, min_words - SHINGLE_WORDS + 1):
            at = changes(owner, low, other)
            found.append((owner[at], pair_keys(low[at], other[at])))
    return tuple(map(np.concatenate, zip(*found)))


def key_groups(ids: np.ndarray, keys: np.ndarray) -> tuple:
    """``ids`` and ``keys`` sorted by key, and the places where a new key begins."""
    order = np.argsort(keys)
    return ids[order], keys[order], changes(keys[order])


def holder_rows(ids: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """``doc_id``, ``run`` and ``kept_id`` for the keys of a batch's documents.

    A key is listed with the smallest id that has it in the batch.  Other documents with the key are listed
    beside that one, in ``kept_id``, under a key of their own and once for all keys.  So a passage that very
    many documents share reaches the shuffle once a batch, not once a document.
    """
    ids, keys, opens = key_groups(ids, keys)
    first = np.minimum.reduceat(ids, opens) if len(opens) else ids
    earlier = np.repeat(first, np.diff(opens, append=len(ids)))
    later = np.flatnonzero(ids != earlier)
    later = later[np.lexsort((earlier[later], ids[later]))]
    later = later[changes(ids[later], earlier[later])]
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate((first, ids[later]))),
        pa.array(np.concatenate((keys[opens].view(np.int64), mixed(ids[later].astype(np.uint64)).view(np.int64)))),
        pa.array(np.concatenate((first, earlier[later])), mask=np.arange(len(first) + len(later)) < len(first))], ["doc_id", "run", "kept_id"])


def id_texts(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))


def hash_salts(hashes: int) -> np.ndarray:
    return np.random.default_rng(23).integers(1, 1 << 62, hashes).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(docs: DataFrame, min_words: int = MIN_WORDS, hashes: int = HASHES) -> DataFrame:
    """The keys of all passages' signatures, two by two, as ``holder_rows`` gives them."""
    salts = hash_salts(hashes)

    def run(batches):
        for b in batches:
            yield holder_rows(*passage_keys(b, salts, min_words))

    return id_texts(docs).mapInArrow(run, "doc_id long, run long, kept_id long")


def first_holders(rows: DataFrame) -> DataFrame:
    """Pairs of documents to compare: each document with the first one that has one of its keys.

    A passage that m documents share gives at most m - 1 pairs for each key, not all m * m.  Texts that have only
    parts of a passage seldom share two signatures of it, so they don't hide the document that has it all.
    """
    first = F.coalesce("kept_id", F.min("doc_id").over(Window.partitionBy("run")))
    return rows.select("doc_id", first.alias("kept_id")).where("doc_id > kept_id").distinct()


def exact_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Keys of all runs of ``min_words`` words that other documents may have word for word, as ``holder_rows`` gives them.

    Such a run has the same two signatures in both documents.  The pairs of signatures that several
    documents have are marked in a bitmap, and only runs with a marked pair are hashed as a whole.
    Rows grow with the text and not with the pairs.
    """
    salts = hash_salts(2)
    texts = id_texts(docs)

    def pairs(batch):
        for ids, words, owners in joined_texts(batch):
            inside = np.flatnonzero(passage_starts(owners, min_words))
            yield ids[owners[inside]], words, inside, *signature_pairs(words, inside, salts, min_words - SHINGLE_WORDS + 1)[0]

    def holders(batches):
        for b in batches:
            found = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
            for owner, _, _, low, other in pairs(b):
                at = changes(owner, low, other)
                found.append((owner[at], pair_keys(low[at], other[at])))
            ids, signs, opens = key_groups(*map(np.concatenate, zip(*found)))
            ends = [f.reduceat(ids, opens) if len(opens) else ids for f in (np.minimum, np.maximum)]
            yield pa.RecordBatch.from_arrays([pa.array(signs[opens].view(np.int64)), *map(pa.array, ends)], ["sign", "low", "high"])

    several = (texts.mapInArrow(holders, "sign long, low long, high long").groupBy("sign")
               .agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high"))
    marks = docs.sparkSession.sparkContext.broadcast(marked_bits(several.select((F.pmod("sign", F.lit(RUN_BITS)) + 1).alias("bit")), RUN_BITS))

    def runs(batches):
        for b in batches:
            found = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
            for owner, words, inside, low, other in pairs(b):
                at = changes(owner, low, other)
                marked = is_marked(marks.value, (pair_keys(low[at], other[at]) % np.uint64(RUN_BITS)).astype(np.int64))
                marked = np.repeat(marked, np.diff(at, append=len(owner)))
                found.append((owner[marked], shingle_hashes(words, min_words)[inside[marked]]))
            yield holder_rows(*map(np.concatenate, zip(*found)))

    return texts.mapInArrow(runs, "doc_id long, run long, kept_id long")


def dense_runs(match: np.ndarray, width: int, similarity: float = SIMILARITY) -> list:
    """(first, last) of runs of at least ``width`` that match in a share of ``similarity`` or more.

    A run that falls short is cut at its longest gap until its parts pass or are too short.
    """
    todo, out = [np.flatnonzero(match)], []
    while todo:
        run = todo.pop()
        if not len(run) or run[-1] - run[0] + 1 < width:
            continue
        if len(run) >= similarity * (run[-1] - run[0] + 1):
            out.append((int(run[0]), int(run[-1])))
            continue
        cut = int(np.diff(run).argmax()) + 1
        todo += [run[:cut], run[cut:]]
    return sorted(out)


def shared_spans(text: bytes, other: bytes, min_words: int = MIN_WORDS) -> list:
    """(start, end, similarity), in bytes of ``text``, of its passages that ``other`` has too.

    Takes runs of shingles of which a share of 0.8 or more occur in the other text.
    """
    words, starts, ends = word_hashes(text.lower())
    mine = shingle_hashes(words, SHINGLE_WORDS)
    theirs = shingle_hashes(word_hashes(other.lower())[0], SHINGLE_WORDS)
    match = np.isin(mine, theirs)
    return [(int(starts[a]), int(ends[z + SHINGLE_WORDS - 1]), float(match[a:z + 1].mean()))
            for a, z in dense_runs(match, min_words - SHINGLE_WORDS + 1)]


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document has too.

    Returns ``doc_id``, ``start`` and ``end`` (characters of its text), ``kept_id`` (the
    document with a smaller id that keeps the passage) and ``similarity``, the share of
    the passage's five-word shingles found there, 0.8 or more.  Words are compared in
    lower case.  Every passage repeated word for word is found; one with changed words is
    looked for in the first documents that share two of its signatures.  Null, empty and shorter texts and rows without an id have no
    passages.  Rows that repeat an id are not compared with each other.
    """
    pairs = kept(first_holders(signatures(docs, min_words).union(exact_runs(docs, min_words))))
    wanted = likely_in(pairs.select("doc_id").union(pairs.select("kept_id")), "doc_id")
    texts = (docs.where("doc_id is not null").where(wanted(F.col("doc_id")))
             .select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text")))
    both = (pairs.join(texts, F.col("doc_id") == F.col("id")).drop("id")
            .join(texts.withColumnRenamed("text", "other"), F.col("kept_id") == F.col("id"))
            .select("doc_id", "kept_id", "text", "other"))

    def verify(batches):
        for b in batches:
            rows = []
            for doc, first, text, other in zip(*(c.to_pylist() for c in b.columns)):
                for start, end, share in shared_spans(text or b"", other or b"", min_words):
                    at = len(text[:start].decode())
                    rows.append((doc, at, at + len(text[start:end].decode()), first, share))
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 5, kinds)],
                                             ["doc_id", "start", "end", "kept_id", "similarity"])

    return both.mapInArrow(verify, "doc_id long, start int, end int, kept_id long, similarity double").distinct()


def without_passages(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the ``found`` passages cut out of their texts; all rows and columns stay.

    Only texts that may have such a passage are shuffled to meet their cuts.
    """
    cuts = kept(found.groupBy(F.col("doc_id").alias("_cut_id"))
                .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_cuts")))
    may_have = likely_in(cuts, "_cut_id")(F.col("doc_id"))

    @F.arrow_udf("string")
    def cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), cuts.to_pylist()):
            at, parts = 0, []
            for span in spans or ():
                parts.append(text[at:max(at, span["start"])])
                at = max(at, span["end"])
            out.append("".join(parts) + text[at:] if spans else text)
        return pa.array(out, pa.string())

    joined = docs.where(may_have).join(cuts, F.col("doc_id") == F.col("_cut_id"), "left")
    return joined.withColumn("text", cut("text", "_cuts")).select(*docs.columns).union(docs.where(~may_have))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of 50 or more words that repeats one in an earlier document."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
