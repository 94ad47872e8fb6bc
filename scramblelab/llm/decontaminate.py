"""Benchmark passages in training documents, found by latent semantic retrieval.

Documents and benchmark items are compared in the space that a randomised singular
value decomposition of TF-IDF passages spans.  Passages close to an item are then
checked word by word: the longest common subsequence with the item must cover most
of it, and where the wording differs, the item's last sentence, which holds the
answer, must be there too.  An item longer than a passage is searched for by each of its
pieces of passage length, and checked as a whole.

Items are taken in blocks of bounded size.  Only words of a block's items take part in
its search, so its matrices are bounded as well; counts, decomposition and search
cover all documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import BLANK, kept, read_table, stored, word_hashes

ITEMS = 1000
PASSAGE = 64
HALF = PASSAGE // 2
ROWS = 1 << 14
RANK = 32
#: Words found in a larger share of passages don't tell passages apart; each piece of an item keeps its rarer half all the same.
COMMON = 0.003
COSINE = 0.5
OVERLAP = 0.6
VERBATIM = 0.9
ANSWER = 0.5
WORDS_PER_PART = 512
_ascii = np.arange(256) < 128
GAP = BLANK | (_ascii & ~np.array([chr(i).isalnum() for i in range(256)]))
#: A blank to fill in is no sentence.
LAST_SENTENCE = re.compile(r"[.!?\n]\s*(?=[^.!?\n]*[^\W_])")


def word_keys(text: bytes) -> np.ndarray:
    """Hashes of a UTF-8 text's words, without punctuation and with A to Z in lower case."""
    return word_hashes(text.lower(), GAP)[0]


@dataclass
class Items:
    """A block of benchmark items as positions in the block's vocabulary."""

    ids: list
    words: list
    answers: list
    vocabulary: np.ndarray

    def pieces(self) -> list:
        """(item, words) for pieces of equal length, none longer than a passage, that make up each item."""
        return [(i, part) for i, words in enumerate(self.words) for part in np.array_split(words, -(-len(words) // PASSAGE))]

    def encode(self, text: bytes) -> np.ndarray:
        """Vocabulary positions of a text's words; -1 for words that no item has."""
        h = word_keys(text)
        at = np.minimum(np.searchsorted(self.vocabulary, h), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == h, at, -1).astype(np.int32)


def item_blocks(benchmark: DataFrame, size: int = ITEMS):
    """The benchmark's items in blocks of about ``size``.  Items without words are left out."""
    rows = benchmark.where("text is not null and item_id is not null").select("item_id", "text").distinct()
    parts = -(-rows.count() // size)
    for part in range(parts):
        texts = rows.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        texts = [(r.item_id, r.text) for r in texts if len(word_keys(r.text.encode()))]
        if texts:
            block = Items([i for i, _ in texts], [], [], np.unique(np.concatenate([word_keys(t.encode()) for _, t in texts])))
            for _, text in texts:
                last = max([0, *(m.end() for m in LAST_SENTENCE.finditer(text))])
                block.words.append(block.encode(text.encode()))
                block.answers.append(len(word_keys(text[last:].encode())))
            yield block


def encoded(docs: DataFrame, items: Items) -> DataFrame:
    """``doc_id`` and ``words`` (vocabulary positions, 32-bit) of the documents that share words with the items."""
    def run(batches):
        for b in batches:
            found = [(d, items.encode(t)) for d, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist())]
            found = [(d, w.tobytes()) for d, w in found if len(w) and w.max() >= 0]
            yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in found], pa.int64()), pa.array([w for _, w in found], pa.binary())], ["doc_id", "words"])

    return docs.where("text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, words binary")


def joined(documents: list) -> np.ndarray:
    """The words of several documents in one array, each filled up to whole passages."""
    return np.frombuffer(b"".join(w + b"\xff" * (-len(w) % (4 * PASSAGE)) for w in documents), np.int32)


def _summed(docs: DataFrame, contribute, size: int, width: int) -> np.ndarray:
    """The sum over all documents of a ``size`` by ``width`` matrix.

    ``contribute(total, words)`` adds the share of some joined documents to a task's
    matrix.  Matrices are added up in parts of ``WORDS_PER_PART`` rows, so that no task
    receives whole ones.
    """
    def run(batches):
        total = np.zeros((size, width))
        for b in batches:
            contribute(total, joined(b.column(0).to_pylist()))
        parts = range(0, size, WORDS_PER_PART)
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array([total[p:p + WORDS_PER_PART].tobytes() for p in parts], pa.binary())], ["part", "total"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x) for x in table.column("total").to_pylist())
        return pa.table({"part": table.column("part")[:1], "total": pa.array([total.tobytes()], pa.binary())})

    rows = docs.select("words").mapInArrow(run, "part long, total binary").groupBy("part").applyInArrow(add, "part long, total binary")
    out = np.zeros((size, width))
    for r in rows.collect():
        part = np.frombuffer(bytes(r.total)).reshape(-1, width)
        out[r.part:r.part + len(part)] = part
    return out


def _count(total: np.ndarray, words: np.ndarray) -> None:
    """Passages that have each word, and in the last row all passages."""
    at = np.flatnonzero(words >= 0)
    pairs = np.sort(at // PASSAGE * len(total) + words[at])
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    total[:, 0] += np.bincount(pairs % len(total), minlength=len(total))
    total[-1] += len(words) // PASSAGE


def group_sums(vectors: np.ndarray, words: np.ndarray, width: int) -> tuple:
    """Summed vectors of each stretch of ``width`` words, the stretches' numbers, and the words that have vectors."""
    known = vectors.any(axis=1)
    at = np.flatnonzero((words >= 0) & known[words])
    opens = np.flatnonzero(np.diff(at // width, prepend=-1))
    sums = np.add.reduceat(vectors[words[at]], opens) if len(at) else np.empty((0, vectors.shape[1]), vectors.dtype)
    return sums, at[opens] // width, at, np.diff(opens, append=len(at))


def latent_space(docs: DataFrame, items: Items, rank: int = RANK) -> np.ndarray:
    """A vector for each word: its weight in the leading right singular vectors of the TF-IDF passages.

    The items are passages too, weighted to count as much as all documents together, so
    that the space tells them apart.  A random matrix is multiplied by the passages'
    Gram matrix in one pass; as that matrix is positive, the product alone gives its
    leading eigenvectors (the Nystroem form of the randomised decomposition).
    """
    words = len(items.vocabulary)
    counts = _summed(docs, _count, words + 1, 1)[:, 0]
    telling = counts[:-1] <= COMMON * counts[-1]
    pieces = [words for _, words in items.pieces()]
    for piece in pieces:
        own = np.unique(piece)
        telling[own[np.argsort(counts[own], kind="stable")[:-(-len(own) // 2)]]] = True
    idf = np.where(telling, np.log((counts[-1] + 1) / (counts[:-1] + 0.5)), 0)
    test = np.random.default_rng(31).normal(size=(words, min(rank, words)))
    weighted = (test * idf[:, None]).astype(np.float32)

    def contribute(total, joined_words):
        sums, _, at, sizes = group_sums(weighted, joined_words, PASSAGE)
        np.add.at(total, joined_words[at], np.repeat(sums, sizes, axis=0))

    total, own = _summed(docs, contribute, *test.shape), np.zeros(test.shape)
    for piece in pieces:
        contribute(own, piece)
    gram = (total / max(1e-9, np.linalg.norm(total)) + own / max(1e-9, np.linalg.norm(own))) * idf[:, None]
    small = test.T @ gram
    values, turn = np.linalg.eigh((small + small.T) / 2)
    good = values > 1e-9 * values.max()
    left = np.linalg.svd(gram @ (turn[:, good] / np.sqrt(values[good])), full_matrices=False)[0]
    return (left * idf[:, None]).astype(np.float32)


def common_subsequence(item: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    places: dict = {}
    for i, w in enumerate(item.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in words.tolist():
        if w in places:
            hit = row & places[w]
            row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def close_passages(latent: np.ndarray, queries: np.ndarray, words: np.ndarray):
    """Yield (place, query, cosine) for the passages of joined documents that lie near a piece of an item.

    Passages start at every half passage.  One must also be as long in the piece's
    direction as a quarter of the piece, or it has too few of its words.
    """
    halves, number, _, _ = group_sums(latent, words, HALF)
    passages, follows = halves.copy(), np.flatnonzero(np.diff(number) == 1)
    passages[follows] += halves[follows + 1]
    lengths, sizes = np.linalg.norm(passages, axis=1), np.linalg.norm(queries, axis=1)
    large = np.flatnonzero(lengths >= COSINE / 2 * sizes.min())
    step = max(1, ROWS * ITEMS // max(ITEMS, len(queries)))
    for k in range(0, len(large), step):
        rows = large[k:k + step]
        along = passages[rows] @ (queries / sizes[:, None] ** 2).T
        for p, i in zip(*np.nonzero((along >= COSINE / 2) & (along * sizes >= COSINE * lengths[rows][:, None]))):
            yield number[rows[p]] * HALF, i, float(along[p, i] * sizes[i] / lengths[rows[p]])


def matches(items: Items, latent: np.ndarray, queries: np.ndarray, item_of: list, documents: list) -> dict:
    """(cosine, overlap, answer) for each pair (document, item) of a batch that holds.

    ``item_of`` has the item of each query.
    """
    ends = np.cumsum([-(-len(w) // (4 * PASSAGE)) * PASSAGE for w in documents])
    best: dict = {}
    for place, query, cosine in close_passages(latent, queries, joined(documents)):
        d, i = int(np.searchsorted(ends, place, "right")), item_of[query]
        if best.get((d, i), (0, 0))[1] == 1:
            continue
        words = np.frombuffer(documents[d], np.int32)
        item, start = items.words[i], place - (ends[d - 1] if d else 0)
        near = words[max(0, start - len(item)):start + PASSAGE + len(item)]
        overlap = common_subsequence(item, near) / len(item)
        if overlap >= OVERLAP and overlap > best.get((d, i), (0, 0))[1]:
            answer = common_subsequence(item[-items.answers[i]:], near) / items.answers[i]
            if overlap >= VERBATIM or answer >= ANSWER:
                best[d, i] = cosine, overlap, answer
    return best


def search(docs: DataFrame, items: Items) -> DataFrame:
    """The documents that hold an item of one block."""
    spark = docs.sparkSession
    with stored(encoded(docs, items), "encoded") as words:
        latent = latent_space(words, items)
        item_of, pieces = zip(*items.pieces())
        queries = np.array([latent[w].sum(axis=0) for w in pieces])
        shared = spark.sparkContext.broadcast((items, latent, queries, item_of))

        def run(batches):
            for b in batches:
                doc = b.column(0).to_pylist()
                found = matches(*shared.value, b.column(1).to_pylist())
                rows = [(doc[d], shared.value[0].ids[i], *m) for (d, i), m in found.items()]
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 5, kinds)],
                                                 ["doc_id", "item_id", "cosine", "overlap", "answer"])

        return kept(words.mapInArrow(run, "doc_id long, item_id long, cosine double, overlap double, answer double"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, word for word or in other words.

    Returns ``doc_id``, ``item_id``, the best passage's ``cosine``, ``overlap`` (the share of the
    item's words in the longest common subsequence) and ``answer`` (that share of its last
    sentence).  Null and empty texts hold nothing.
    """
    found = [search(docs, items) for items in item_blocks(benchmark)]
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, cosine double, overlap double, answer double")
    return reduce(DataFrame.union, found)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = contaminated(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
