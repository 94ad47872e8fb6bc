"""Spelling variants of words, grouped under the form that most texts use.

Words stand in a trie by how often each letter group occurs in them: the first branch
counts the first group, the next one the second, and so on.  One inserted, deleted or
replaced letter adds at most one to one group and takes at most one from another.  So a
depth-first search for a word's neighbours spends a surplus of one and a deficit of one,
and only the words at the leaves that it reaches are compared letter by letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import kept, read_table

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A form occurs at least so many times as often as the words that it stands for.
RATIO = 10
#: One in so many pairs of document and word loses a letter.
DAMAGED = 31
RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: The commonest letters of European languages count alone, the others in eight groups by their code.
ALONE = "enatoirh"
GROUPS = 16
#: Words that a task should hold, and words sampled for each such share to lay out the top of the trie.
SHARD_WORDS = 20_000
SAMPLED = 64
#: A branch with so few words isn't divided further.
FEW = 8
#: Distinct words that a task counts before it hands them on, letters of a long text, and letters compared at once.
COUNTED = 500_000
LONG = 1 << 20
COMPARED = 1 << 22


def damaged(word: str, doc_id: int | None) -> str:
    """The word, without one of its letters in one of 31 documents."""
    h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
    at = h % len(word)
    return word if h % DAMAGED else word[:at] + word[at + 1:]


def runs_of(text: str | None) -> Counter:
    """The runs of letters in a text with their numbers; only A-Z become small letters."""
    small = (text or "").encode().lower().decode()
    return Counter(RUN.findall(small) if len(small) < LONG else (m[0] for m in RUN.finditer(small)))


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over whole texts."""
    def run(batches):
        counts: Counter = Counter()
        for b in batches:
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                for word, n in runs_of(text).items():
                    if len(word) >= LEAST_LETTERS and len(word := damaged(word, doc_id)) >= LEAST_LETTERS:
                        counts[word] += n
                if len(counts) >= COUNTED:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT))


def _groups() -> np.ndarray:
    of = len(ALONE) + np.arange(256) % (GROUPS - len(ALONE))
    of[[ord(c) for c in ALONE]] = np.arange(len(ALONE))
    return of


class Words:
    """Words as letters in one array, with their letter-group counts."""

    def __init__(self, words: pa.Array):
        text = [w.encode("latin-1") for w in words.to_pylist()]
        self.letters = np.frombuffer(b"".join(text), np.uint8)
        self.size = np.fromiter(map(len, text), np.int64, len(text))
        self.start = np.cumsum(self.size) - self.size
        cell = np.repeat(np.arange(len(text)), self.size) * GROUPS + _groups()[self.letters]
        self.counts = np.bincount(cell, minlength=len(text) * GROUPS).reshape(-1, GROUPS)


def _spend(have: np.ndarray, count: int, state: np.ndarray) -> tuple:
    """Which searches may take the branch ``count``, and their new states.

    A state has bit 1 once the surplus is spent and bit 2 once the deficit is.  The surplus must
    be spent first: of two neighbours, only the one with fewer letters in the first group in which
    they differ looks for the other, so that each pair is found once.
    """
    more, fewer = have + 1 == count, have - 1 == count
    open_ = (have == count) | (more & (state & 1 == 0)) | (fewer & (state == 1))
    return open_, state + more + 2 * fewer


def shards(split: set, counts: np.ndarray) -> Iterator:
    """Search the top of the trie for all words at once: yield each shard with the rows whose neighbours may be there.

    ``split`` has the branches (tuples of counts) whose words are dealt out further down.
    """
    def search(branch: tuple, rows: np.ndarray, state: np.ndarray):
        if branch not in split:
            yield branch, rows, state
            return
        have = counts[rows, len(branch)]
        for count in range(max(0, int(have.min()) - 1), int(have.max()) + 2) if len(rows) else ():
            open_, spent = _spend(have, count, state)
            if open_.any():
                yield from search((*branch, count), rows[open_], spent[open_])

    yield from search((), np.arange(len(counts)), np.zeros(len(counts), np.int64))


def top_of_trie(words: DataFrame) -> set:
    """Branches with too many words for one task, from a sample that grows with the number of tasks."""
    share = min(1.0, SAMPLED / SHARD_WORDS)
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < share * (1 << 20)).select("word").toArrow()["word"]
    counts = Words(sample).counts.tolist()
    split, level = set(), Counter({(): len(counts)})
    for depth in range(GROUPS):
        heavy = {branch for branch, n in level.items() if n > SAMPLED}
        split |= heavy
        level = Counter(tuple(c[:depth + 1]) for c in counts if tuple(c[:depth]) in heavy)
    return split


def _one_edit(words: Words, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each word ``b``, as long as ``a`` or a letter longer, is one edit away from it."""
    near = np.zeros(len(a), bool)
    longer = words.size[b] - words.size[a]
    order = np.lexsort((longer, words.size[a]))
    edges = np.flatnonzero(np.diff(words.size[a][order] * 2 + longer[order], prepend=-1, append=-1))
    for lo, hi in zip(edges, edges[1:]):
        size, more = int(words.size[a[order[lo]]]), int(longer[order[lo]])
        step = max(1, COMPARED // size)
        for k in range(lo, hi, step):
            at = order[k:min(hi, k + step)]
            x = words.letters[words.start[a[at]][:, None] + np.arange(size)]
            y = words.letters[words.start[b[at]][:, None] + np.arange(size + more)]
            if more:
                head = np.logical_and.accumulate(x == y[:, :-1], axis=1).sum(1)
                tail = np.logical_and.accumulate((x == y[:, 1:])[:, ::-1], axis=1).sum(1)
                near[at] = head + tail >= size
            else:
                near[at] = (x != y).sum(1) == 1
    return near


def _leaf_pairs(counts: np.ndarray, rows: np.ndarray, leaf: np.ndarray, state: np.ndarray, depth: int) -> tuple:
    """Pairs of searches and leaf words whose remaining groups keep to the budget."""
    steps = counts[leaf, depth:][None] - counts[rows, depth:][:, None]
    more, fewer = np.maximum(steps, 0).sum(2), np.maximum(-steps, 0).sum(2)
    state, first = state[:, None], np.zeros(more.shape, np.int64)
    for k in reversed(range(steps.shape[2])):
        first = np.where(steps[..., k] != 0, steps[..., k], first)
    open_ = (more + (state & 1) <= 1) & (fewer + (state >> 1) <= 1) & ((state > 0) | (first > 0) | (first == 0) & (rows[:, None] < leaf))
    i, j = np.nonzero(open_)
    return rows[i], leaf[j]


def near_pairs(words: Words, state: np.ndarray, depth: int) -> Iterator:
    """All pairs (``a``, ``b``) one edit apart, in blocks of two arrays.

    ``state`` says what each word's search has spent on the way to this part of the trie, ``depth`` branches down.
    Those that have spent nothing stand in this part themselves.
    """
    counts, own = words.counts, np.flatnonzero(state == 0)
    order = own[np.lexsort(counts[own].T[::-1])]
    found, waiting = [], 0

    def search(depth: int, lo: int, hi: int, rows: np.ndarray, state: np.ndarray):
        if depth == GROUPS or hi - lo <= FEW:
            step = max(1, COMPARED // (GROUPS * (hi - lo)))
            for k in range(0, len(rows), step):
                yield _leaf_pairs(counts, rows[k:k + step], order[lo:hi], state[k:k + step], depth)
            return
        column, have = counts[order[lo:hi], depth], counts[rows, depth]
        edges = [lo, *(np.flatnonzero(np.diff(column)) + lo + 1).tolist(), hi]
        for start, end in zip(edges, edges[1:]):
            open_, spent = _spend(have, column[start - lo], state)
            if open_.any():
                yield from search(depth + 1, start, end, rows[open_], spent[open_])

    for pair in search(depth, 0, len(order), np.arange(len(counts)), state) if len(order) else ():
        found.append(pair)
        waiting += len(pair[0])
        if waiting > COMPARED // 16:
            yield _near_only(words, found)
            found, waiting = [], 0
    if found:
        yield _near_only(words, found)


def _near_only(words: Words, found: list) -> tuple:
    a, b = (np.concatenate(x) for x in zip(*found))
    near = _one_edit(words, a, b)
    return a[near], b[near]


def _neighbours(table: pa.Table) -> pa.Table:
    """For each word of one shard that has near words there: their number, and the one with the largest count."""
    words, state = table["word"].combine_chunks(), table["state"].to_numpy()
    order = pc.sort_indices(table, [("n", "descending"), ("word", "ascending")]).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    number, best = np.zeros(len(order), np.int64), np.full(len(order), len(order))
    shard = table["shard"][0].as_py()
    for a, b in near_pairs(Words(words), state, len(shard.split(",")) if shard else 0):
        for x, y in ((a, b), (b, a)):
            number += np.bincount(x, minlength=len(order))
            np.minimum.at(best, x, place[y])
    at = np.flatnonzero(number)
    form = order[best[at]]
    return pa.table({"word": words.take(pa.array(at)), "n_near": number[at], "form": words.take(pa.array(form)),
                     "form_n": table["n"].to_numpy()[form]})


def near_words(words: DataFrame) -> DataFrame:
    """For each word that has near words: their number ``n_near``, and the ``form`` among them with the largest ``form_n``.

    Equal counts go to the first word in code-point order.
    """
    split = top_of_trie(words)

    def deal(batches):
        for b in batches:
            for branch, rows, state in shards(split, Words(b.column(0)).counts):
                part = b.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(state), pa.array([",".join(map(str, branch))] * len(rows))],
                                                 ["word", "n", "state", "shard"])

    return (words.select("word", "n").mapInArrow(deal, "word string, n long, state long, shard string")
            .groupBy("shard").applyInArrow(_neighbours, "word string, n_near long, form string, form_n long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")))


def roots(forms: DataFrame) -> DataFrame:
    """The last form that each ``word`` leads to, from a table of words and their ``form``.

    Each pass doubles the steps that a word has gone.  As counts grow tenfold with a step, few passes do.
    """
    links = kept(forms.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = kept(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def group_variants(words: DataFrame) -> DataFrame:
    """The form and the root of every word, from ``word`` and its count ``n``.

    Two words are near if one inserted, deleted or replaced letter turns one into the other.  The
    ``form`` of a word is its near word with the largest count, if that is at least ten times its own.
    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    words = kept(words)
    near = words.join(near_words(words), "word", "left")
    usual = F.col("form_n") >= RATIO * F.col("n")
    formed = kept(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                              F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")))
    return (formed.join(roots(formed.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``group_variants`` over the words of seven or more letters that occur at least twice in all texts.

    To give every word variants, one in 31 pairs of a document and a word loses one letter.
    Null and empty texts have no words, repeated rows count each time, a missing id counts as empty text,
    and an empty table gives no rows.
    """
    return group_variants(count_words(docs))


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(read_table(spark, tables_dir, "documents"))
