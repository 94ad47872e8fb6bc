"""Toxicity scores that see through disguised spelling.

A disguised word (``1d10t``, ``i d i o t``, ``idiiiot``) is read as a noisy copy of a
plain one.  Its characters span a lattice of possible letters, and Viterbi's
algorithm finds the path that a character model of the corpus holds likeliest.
Texts are scored by the evidence of their restored words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import in_fold, kept, labelled_sample, read_table

THRESHOLD = 0.3
SAMPLE = 20_000
#: Word beginnings that serve as evidence, by length in letters.
STEMS = (4, 6)
PRIOR = 10.0
STRONGEST = 3
SHORTEST = 20
#: Of spaced letters, endings up to this length are words; only the beginnings of longer ones are looked up.
LONGEST = 30
FLUSH = 500_000
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïñòóôõöøùúûüýÿœ"
SIZE = len(LETTERS) + 1
#: Letters that digits and signs stand for in disguised words; an empty string means that the sign is left out.
READINGS = {
    "0": ["o"], "1": ["i", "l"], "2": ["z"], "3": ["e"], "4": ["a"], "5": ["s"], "6": ["g", "b"], "7": ["t"],
    "8": ["b"], "9": ["g"], "@": ["a"], "$": ["s"], "!": ["i", "l"], "|": ["i", "l"], "+": ["t"], "(": ["c"],
    "€": ["e"], "*": ["", "a", "e", "i", "o", "u"], ".": [""], "-": [""], "_": [""], " ": [""], "'": [""],
}
AROUND = ".,;:?!\"'()[]{}<>&%#*|«»…"
RUN = re.compile(r"(.)\1*")
TRIPLE = re.compile(r"([^\W\d_])\1\1")
SPACED = re.compile(r"(?<![^\W_])(?:[^\W_][ .\-_*]{1,2}){3,}[^\W_](?![^\W_])")
HAS_LETTER = re.compile(r"[^\W\d_]")


def _classes() -> np.ndarray:
    of = np.zeros(1 << 16, np.int32)
    of[[ord(c) for c in LETTERS]] = np.arange(1, SIZE)
    return of


CLASS = _classes()


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each three letters follow each other in all texts; 0 stands for a word's edge."""
    def run(batches):
        total = np.zeros(SIZE ** 3, np.int64)
        for b in batches:
            for text in b.column(0).to_pylist():
                s = CLASS[np.minimum(np.frombuffer(f"  {text.lower()}  ".encode("utf-32-le"), np.uint32), 0xFFFF)]
                np.add.at(total, (s[:-2] * SIZE + s[1:-1]) * SIZE + s[2:], 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["letters", "n"])

    rows = (docs.where("text is not null").select("text").mapInArrow(run, "letters long, n long")
            .groupBy("letters").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(SIZE ** 3)
    counts[rows.column("letters").to_numpy()] = rows.column("n").to_numpy()
    return counts


def letter_costs(counts: np.ndarray) -> np.ndarray:
    """Negative log chance of a letter after two others, backed by shorter contexts."""
    three = counts.reshape(SIZE, SIZE, SIZE)
    one = (three.sum(axis=(0, 1)) + 1) / (three.sum() + SIZE)
    two = (three.sum(axis=0) + 5 * one) / (three.sum(axis=(0, 2))[:, None] + 5)
    return -np.log((three + 5 * two) / (three.sum(axis=2, keepdims=True) + 5))


def restore(word: str, costs: np.ndarray) -> str:
    """The likeliest plain spelling of a lower-case word.

    Letters stay; digits and signs take one of their readings; a repeated character
    counts once or twice.  Characters that stand for no letter end a word.
    """
    paths: dict = {(0, 0): (0.0, None)}  # the spelling so far is a chain of its parts, so that long words cost no copies
    for run in RUN.finditer(word):
        options = READINGS.get(run[1], [run[1]])
        if len(run[0]) > 1:
            options = [o * n for o in options for n in (1, 2)]
        found: dict = {}
        for (a, b), (cost, text) in paths.items():
            for option in options:
                x, y, total = a, b, cost
                for c in option:
                    z = int(CLASS[min(ord(c), 0xFFFF)])
                    x, y, total = y, z, total + costs[x, y, z]
                if (x, y) not in found or total < found[x, y][0]:
                    found[x, y] = total, (text, option)
        paths = found
    (_, chain), parts = min(((cost + costs[a, b, 0], text) for (a, b), (cost, text) in paths.items()), key=lambda p: p[0]), []
    while chain:
        chain, part = chain
        parts.append(part)
    return "".join(reversed(parts))


class Reader(dict):
    """Maps each token to its word, with disguised ones restored, and remembers the answers."""

    def __init__(self, costs: np.ndarray):
        super().__init__()
        self.costs = costs

    def plain(self, word: str) -> str:
        return restore(word, self.costs) if HAS_LETTER.search(word) else ""

    def __missing__(self, token: str) -> str:
        word = token
        if not word.isalpha():
            word = word.strip(AROUND)
            if word.endswith("$$$"):
                word = word.rstrip("$").strip(AROUND)
            if not word.isalpha():
                word = self.plain(word)
        if TRIPLE.search(word):
            word = self.plain(word)
        self[token] = word
        return word

    def words(self, text: str) -> set:
        if len(self) > FLUSH:
            self.clear()
        text = text.lower()
        found = set(map(self.__getitem__, set(text.split())))
        for run in SPACED.finditer(text):
            whole = self.plain(run[0])
            found.update(whole[i:] if len(whole) - i <= LONGEST else whole[i:i + max(STEMS) + 1] for i in range(len(whole) - 3))
        return found


def stems(word: str) -> list:
    """The features of a word: itself, and its beginnings."""
    return [word + "$", *(word[:n] for n in STEMS if len(word) >= n)]


def evidence(toxic, clean, share: float):
    """Log odds that a feature adds, drawn towards none while it is rare."""
    return np.log((toxic + PRIOR * share) / (clean + PRIOR * (1 - share)) * (1 - share) / share)


class Evidence(dict):
    """Maps each word to the best evidence of its features, 0 if there is none, and remembers the answers."""

    def __init__(self, weight: dict):
        super().__init__()
        self.weight = weight

    def __missing__(self, word: str) -> float:
        best = 0.0
        for feature in stems(word):
            if feature in self.weight and self.weight[feature] > best:
                best = self.weight[feature]
        self[word] = best
        return best

    def strongest(self, words: set) -> float:
        """The summed squares of a text's strongest pieces of evidence, one a word; one clear word outweighs some doubtful ones."""
        if len(self) > FLUSH:
            self.clear()
        return sum(x * x for x in sorted(map(self.__getitem__, words))[-STRONGEST:])


@dataclass
class ToxicityModel:
    """The chance of toxicity is logistic in a text's strongest evidence and its size.

    Long texts have more doubtful evidence by accident, so one clear word says more in a short text.
    """

    costs: np.ndarray
    weight: dict
    slopes: np.ndarray

    @cached_property
    def known(self) -> tuple:
        """Words and evidence looked up so far."""
        return Reader(self.costs), Evidence(self.weight)

    def scores(self, texts: list) -> np.ndarray:
        reader, evidence_of = self.known
        found = [(evidence_of.strongest(words), len(words)) for words in (reader.words(t or "") for t in texts)]
        raw, words = np.array(found, float).reshape(-1, 2).T
        return 1 / (1 + np.exp(-np.clip(design(raw, words) @ self.slopes, -30, 30)))


def design(raw: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What the score depends on: a constant, the evidence, and the number of words on a log scale.

    Shorter texts count as ``SHORTEST`` words, or an empty one would look toxic for its size alone.
    """
    return np.stack([np.ones(len(raw)), raw, np.log(np.maximum(words, SHORTEST))], axis=1)


def logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Slopes of a logistic curve, by Newton's method with a slight pull to zero."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + 0.01 * w
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), slope)
    return w


def fit(docs: DataFrame, labels: DataFrame, usable: Column, rows: int = SAMPLE) -> ToxicityModel:
    """Learn spelling from all texts and evidence from at most ``rows`` labelled documents.

    All features of the sample that speak for toxicity are kept.  To set the score's
    scale, each document of the sample is judged by what the others say.
    """
    costs = letter_costs(letter_counts(docs))
    sample = kept(labelled_sample(docs, labels, "toxic", usable, rows))
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("y"), F.lit(0))).first()
    share = (toxic + 0.5) / (n + 1)

    def count(batches):
        reader, totals = Reader(costs), {}

        def rows_of():
            terms = list(totals)
            return pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([totals[t][i] for t in terms], pa.int64()) for i in (0, 1))], ["term", "toxic", "clean"])

        for b in batches:
            for text, y in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                for term in {s for w in reader.words(text) for s in stems(w)}:
                    totals.setdefault(term, [0, 0])[1 - y] += 1
                if len(totals) > FLUSH:
                    yield rows_of()
                    totals.clear()
        yield rows_of()

    counted = (sample.mapInArrow(count, "term string, toxic long, clean long").groupBy("term")
               .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic > 1"))
    odds = (F.col("toxic") + PRIOR * share) / (F.col("clean") + PRIOR * (1 - share))
    table = counted.where(odds > 1.5 * share / (1 - share)).collect()
    counts = {r.term: (r.toxic, r.clean) for r in table}

    def judge(batches):
        reader = Reader(costs)
        others = [Evidence({t: float(evidence(a - y, max(0, c - 1 + y), share)) for t, (a, c) in counts.items()}) for y in (0, 1)]
        for b in batches:
            found = [(others[y].strongest(words), len(words)) for words, y in
                     ((reader.words(text), y) for text, y in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))]
            yield pa.RecordBatch.from_arrays([pa.array([e for e, _ in found], pa.float64()), pa.array([n for _, n in found], pa.int64()), b.column(1)], ["raw", "words", "y"])

    raw, words, y = (c.to_numpy() for c in sample.mapInArrow(judge, "raw double, words long, y int").toArrow().columns)
    return ToxicityModel(costs, {t: float(evidence(*c, share)) for t, c in counts.items()}, logistic(design(raw, words), y) if n else np.zeros(3))


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """A text's chance of being toxic, from 0 to 1.  Null and empty texts have no evidence and get the lowest score."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts.to_pylist()), pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = fit(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(spark, model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
