"""Document quality by a factorisation machine.

A text is described by its hashed words and by statistics of its structure and
size.  The machine gives each of these a weight and a short vector; the products
of all pairs of vectors stand for interactions.  Their sum is half of (the square
of the summed vectors less the sum of the squared vectors), so a text is scored in
time linear in its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import in_fold, labelled_sample, read_table, shingle_hashes, word_hashes

WORD_BITS = 12
BINS = 12
RANK = 8
SAMPLE = 20_000
EPOCHS = 12
BATCH = 256
THRESHOLD = 0.5
_codes = np.arange(256)
UPPER = (_codes >= 65) & (_codes <= 90)
DIGIT = (_codes >= 48) & (_codes <= 57)
LETTER = UPPER | (_codes >= 97) & (_codes <= 122) | (_codes >= 128)
SYMBOL = (_codes > 32) & ~LETTER & ~DIGIT


def structure(data: bytes, words: np.ndarray, distinct: int) -> list:
    """Shares from 0 to 1 that describe a text's make-up, and its size on a log scale."""
    codes = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n, m, lines = max(1, len(data)), max(1, len(words)), codes[10] + 1
    runs = shingle_hashes(words, 3)
    return [
        codes[UPPER].sum() / max(1, codes[LETTER].sum()), codes[SYMBOL].sum() / n, codes[DIGIT].sum() / n,
        codes[SYMBOL].max() / n, distinct / m, (words[1:] == words[:-1]).sum() / m,
        len(np.unique(runs)) / max(1, len(runs)), min(1, n / m / 20), min(1, np.log2(m + 1) / 16),
        min(1, np.log2(n) / 20), min(1, lines * 5 / m),
    ]


def features(text: bytes | None) -> tuple:
    """Feature numbers and values of a text: words share a length of 1, each statistic sets one bin."""
    data = text or b""
    words = word_hashes(data.lower())[0]
    distinct = np.unique(words)
    stats = np.array(structure(data, words, len(distinct)))
    bins = np.minimum((np.sqrt(stats) * BINS).astype(np.int64), BINS - 1)
    ids = np.concatenate(((distinct >> np.uint64(64 - WORD_BITS)).astype(np.int64),
                          (1 << WORD_BITS) + np.arange(len(stats)) * BINS + bins))
    return ids, np.concatenate((np.full(len(distinct), len(distinct) ** -0.5 if len(distinct) else 0), np.ones(len(stats))))


SIZE = (1 << WORD_BITS) + len(structure(b"", np.empty(0, np.uint64), 0)) * BINS


@dataclass
class FactorisationMachine:
    """``bias``, one weight and one vector of ``RANK`` numbers for each feature."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def raw(self, rows: list) -> tuple:
        """Scores before the logistic function, with what a training step reuses."""
        ids, values = (np.concatenate(x) for x in zip(*rows))
        at = np.cumsum([0] + [len(r[0]) for r in rows[:-1]])
        parts = self.vectors[ids] * values[:, None]
        sums = np.add.reduceat(parts, at)
        pairs = 0.5 * (sums ** 2 - np.add.reduceat(parts ** 2, at)).sum(axis=1)
        return self.bias + np.add.reduceat(self.weights[ids] * values, at) + pairs, ids, values, parts, sums

    def score(self, rows: list) -> np.ndarray:
        raw = [self.raw(rows[k:k + BATCH])[0] for k in range(0, len(rows), BATCH)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate(raw or [np.empty(0)]), -30, 30)))


def train(rows: list, y: np.ndarray, epochs: int = EPOCHS, rate: float = 0.1, decay: float = 1e-4) -> FactorisationMachine:
    """Fit by AdaGrad steps on the logistic loss.  Without rows, or with one class only, the bias says it all."""
    rng = np.random.default_rng(11)
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(SIZE), rng.normal(0, 0.05, (SIZE, RANK)))
    if len(set(y.tolist())) < 2:
        model.vectors[:] = 0
        return model
    seen_w, seen_v, seen_b = np.full(SIZE, 1e-6), np.full((SIZE, RANK), 1e-6), 1e-6
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for k in range(0, len(rows), BATCH):
            part = order[k:k + BATCH]
            batch = [rows[i] for i in part]
            raw, ids, values, parts, sums = model.raw(batch)
            slope = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y[part]) / len(part)
            of = np.repeat(np.arange(len(batch)), [len(r[0]) for r in batch])
            touched, where = np.unique(ids, return_inverse=True)
            step = slope[of] * values
            gw = np.bincount(where, step) + decay * model.weights[touched]
            each = step[:, None] * (sums[of] - parts)
            gv = np.stack([np.bincount(where, each[:, f]) for f in range(RANK)], axis=1) + decay * model.vectors[touched]
            seen_w[touched] += gw ** 2
            seen_v[touched] += gv ** 2
            seen_b += slope.sum() ** 2
            model.weights[touched] -= rate * gw / np.sqrt(seen_w[touched])
            model.vectors[touched] -= rate * gv / np.sqrt(seen_v[touched])
            model.bias -= rate * slope.sum() / seen_b ** 0.5
    return model


def fit(docs: DataFrame, labels: DataFrame, usable: Column, rows: int = SAMPLE) -> FactorisationMachine:
    """Learn from at most ``rows`` labelled documents among those that ``usable`` allows."""
    def describe(batches):
        for b in batches:
            found = [features(t) for t in b.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([i.astype("<i2").tobytes() for i, _ in found], pa.binary()), b.column(1)], ["ids", "y"])

    sample = labelled_sample(docs, labels, "quality", usable, rows)
    table = sample.select(F.col("text").cast("binary"), "y").mapInArrow(describe, "ids binary, y int").toArrow()
    learned, stats = [], (SIZE - (1 << WORD_BITS)) // BINS
    for ids in table.column("ids").to_pylist():
        ids = np.frombuffer(ids, "<i2").astype(np.int64)
        words = len(ids) - stats
        learned.append((ids, np.concatenate((np.full(words, words ** -0.5 if words else 0), np.ones(stats)))))
    return train(learned, table.column("y").to_numpy().astype(float))


def quality(model: FactorisationMachine, text: Column) -> Column:
    """A text's chance of being good, from 0 to 1; null and empty texts are scored like any other."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score([features(t) for t in texts[k:k + BATCH].to_pylist()]) for k in range(0, len(texts), BATCH)]
        return pa.array(np.concatenate(parts or [np.empty(0)]), pa.float64())

    return score(text.cast("binary"))


def learnable(doc_id: Column) -> Column:
    """The documents whose labels may be learned from; the others measure the result."""
    return ~in_fold(doc_id, 3, 1)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(docs, read_table(spark, tables_dir, "labels"), learnable(F.col("doc_id")))
    return (docs.select("doc_id", (~learnable(F.col("doc_id"))).alias("held_out"), quality(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
