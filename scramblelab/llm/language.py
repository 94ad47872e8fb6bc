"""Language identification by prediction by partial matching.

For each language a tree of byte contexts, up to three bytes long, predicts the next
byte.  A byte not seen after a context costs an escape and is then predicted by the
next shorter one.  The statistics are frozen before scoring, so each pair of
context and byte has a fixed code length; a text belongs to the language that
codes it in the fewest bits.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import in_fold, read_table

UNKNOWN = "und"
BLOCK = 1 << 16
HAS_LETTER = re.compile(r"[^\W\d_]")


def _symbols() -> tuple:
    """Case-folded bytes as small numbers: space, digit, other ASCII sign, letters, other bytes."""
    of = np.full(256, 2, np.int32)
    of[:33] = 0
    of[48:58] = 1
    of[65:91] = of[97:123] = np.arange(3, 29)
    of[128:192] = np.arange(29, 93)
    of[192:] = 93 + np.arange(64) % 16
    return of, int(of.max()) + 1


SYMBOL, SIZE = _symbols()


def strings(data: bytes) -> np.ndarray:
    """The number of the four-symbol string that ends at each byte; the text follows three spaces."""
    s = SYMBOL[np.frombuffer(b"   " + data, np.uint8)]
    return ((s[:-3] * SIZE + s[1:-2]) * SIZE + s[2:-1]) * SIZE + s[3:]


def string_counts(docs: DataFrame) -> DataFrame:
    """How often each string occurs in each language (``lang``, ``string``, ``n``), over all rows with both."""
    def run(batches):
        totals: dict = {}
        for b in batches:
            texts: dict = {}
            for lang, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                texts.setdefault(lang, []).append(strings(text))
            for lang, found in texts.items():
                new, n = np.unique(np.concatenate(found), return_counts=True)
                if lang in totals:
                    old, m = totals[lang]
                    new, at = np.unique(np.concatenate((old, new)), return_inverse=True)
                    n = np.bincount(at, np.concatenate((m, n))).astype(np.int64)
                totals[lang] = new, n
        for lang, (new, n) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(new), pa.string()), pa.array(new, pa.int32()), pa.array(n, pa.int64())], ["lang", "string", "n"])

    return (docs.where("lang is not null and text is not null").select("lang", F.col("text").cast("binary"))
            .mapInArrow(run, "lang string, string int, n long").groupBy("lang", "string").agg(F.sum("n").alias("n")))


@dataclass
class ByteContexts:
    """Code lengths in bits of four-symbol strings, each the last symbol's after the three before it.

    ``shorter`` has the code lengths after two symbols, by string of three and language.  A context of
    three adds its ``escape``; ``row`` has its place there, the last one for contexts never seen.  Where a
    language has the whole string, ``saving`` corrects that.  The savings of a string
    lie together, from ``opens`` on, with their languages in ``lang``.  ``seen`` is a bitmap of all
    strings that have any, and ``before`` counts those ahead of each of its words.
    """

    langs: list
    shorter: np.ndarray
    escape: np.ndarray
    row: np.ndarray
    seen: np.ndarray
    before: np.ndarray
    opens: np.ndarray
    lang: np.ndarray
    saving: np.ndarray

    def string_bits(self, s: np.ndarray) -> np.ndarray:
        """Code lengths by string and language."""
        bits = self.shorter[s % SIZE ** 3] + self.escape[self.row[s // SIZE]]
        word, bit = self.seen[s >> 6], (s & 63).astype(np.uint64)
        known = np.flatnonzero(word >> bit & np.uint64(1))
        ahead = np.bitwise_count(word[known] & ((np.uint64(1) << bit[known]) - np.uint64(1)))
        place = self.before[s[known] >> 6] + ahead
        first, n = self.opens[place], self.opens[place + 1] - self.opens[place]
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        bits[np.repeat(known, n), self.lang[at]] += self.saving[at]
        return bits

    def code_lengths(self, data: bytes) -> np.ndarray:
        """Bits that each language's model needs for a text."""
        total = np.zeros(len(self.langs))
        for k in range(0, len(data), BLOCK):
            total += self.string_bits(strings(data[max(0, k - 3):k + BLOCK])[min(k, 3):]).sum(axis=0, dtype=np.float64)
        return total


def _predictions(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chances of each symbol after each context; the escape's share goes to the shorter context's."""
    kinds = (counts > 0).sum(axis=1, keepdims=True)
    total = counts.sum(axis=1, keepdims=True) + kinds
    escape = np.where(total > 0, kinds / np.maximum(total, 1), 1)
    return counts / np.maximum(total, 1) + escape * shorter


def build(langs: list, lang: np.ndarray, string: np.ndarray, n: np.ndarray) -> ByteContexts:
    """Trees for ``langs`` from counts of four-symbol strings (``lang`` holds positions in ``langs``)."""
    order = np.lexsort((lang, string))
    lang, string, n = lang[order], string[order], n[order]
    three, last = string // SIZE, string % SIZE
    contexts, where = np.unique(three, return_inverse=True)
    row = np.full(SIZE ** 3, len(contexts), np.int32)
    row[contexts] = np.arange(len(contexts))
    pairs = SIZE * SIZE
    shorter = np.empty((SIZE ** 3, len(langs)), np.float32)
    escape = np.zeros((len(contexts) + 1, len(langs)), np.float32)
    saving = np.empty(len(string), np.float32)
    for i in range(len(langs)):
        at = np.flatnonzero(lang == i)
        table = lambda key, rows, at=at: np.bincount(key[at] * SIZE + last[at], n[at], rows * SIZE).reshape(rows, SIZE)
        order0 = _predictions(table(np.zeros_like(last), 1), np.full((1, SIZE), 1 / SIZE))
        order1 = _predictions(table(three % SIZE, SIZE), order0)
        order2 = _predictions(table(three % pairs, pairs), np.tile(order1, (SIZE, 1))).ravel()
        kinds = np.bincount(where[at], minlength=len(contexts))
        total = np.bincount(where[at], n[at], len(contexts)) + kinds
        share = np.where(kinds > 0, kinds / np.maximum(total, 1), 1)
        shorter[:, i], escape[:-1, i] = -np.log2(order2), -np.log2(share)
        saving[at] = -np.log2(1 + n[at] / total[where[at]] / (share[where[at]] * order2[string[at] % SIZE ** 3]))
    known, opens = np.unique(string, return_index=True)
    seen = np.zeros(SIZE ** 4 // 64 + 1, np.uint64)
    words, starts = np.unique(known >> 6, return_index=True)
    if len(known):
        seen[words] = np.bitwise_or.reduceat(np.uint64(1) << (known & 63).astype(np.uint64), starts)
    count = np.bitwise_count(seen).astype(np.int32)
    return ByteContexts(langs, shorter, escape, row, seen, np.cumsum(count, dtype=np.int32) - count,
                        np.append(opens, len(string)), lang.astype(np.int32), saving)


def fit(docs: DataFrame) -> ByteContexts:
    """Trees for every value of ``lang``, from the whole texts of all given rows.

    All counts reach the driver, one for each language and string that it has.  Their number
    follows the languages' spelling and levels off as texts are added.
    """
    counts = string_counts(docs).toArrow()
    langs = sorted(counts.column("lang").unique().to_pylist())
    lang = pc.index_in(counts.column("lang"), value_set=pa.array(langs, pa.string())).to_numpy().astype(np.int64)
    return build(langs, lang, counts.column("string").to_numpy().astype(np.int64), counts.column("n").to_numpy())


def identify(model: ByteContexts, text: str | None) -> tuple:
    """Language and score; ``und`` and 0 for a text without letters, or if no language was learned."""
    if not text or not model.langs or not HAS_LETTER.search(text):
        return UNKNOWN, 0.0
    bits = model.code_lengths(text.encode())
    best = int(bits.argmin())
    return model.langs[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def language(spark: SparkSession, model: ByteContexts, text: Column) -> Column:
    """A struct of ``lang_pred`` and ``score``.  The model is broadcast."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [identify(shared.value, t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())], ["lang_pred", "score"])

    return predict(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = fit(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language(spark, model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.*"))
