"""Helpers shared by the text jobs: scans, folds, label samples, checkpoints, hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, fresh_dir, ship_package
from ..sources.tables import table_path

MIX = np.uint64(0x9E3779B97F4A7C15)
#: An odd base, so that its powers have inverses modulo 2**64.
BASE = 0x100000001B3
INVERSE = pow(BASE, -1, 1 << 64)
BLANK = np.zeros(256, bool)
BLANK[[32, 9, 10, 11, 12, 13]] = True


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a table and make this package importable in Python workers."""
    ship_package(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def kept(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, with its lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id as text leaves the remainder ``fold``; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                    rows: int) -> DataFrame:
    """Texts and labels (``text``, ``y``) of at most ``rows`` labelled documents.

    ``usable`` says which ids may be learned from.  The sample is the rows with
    the smallest id hashes; only its ids are broadcast, so their number is
    bounded by ``rows``.  Repeated ids count once, with their largest label.
    """
    picked = (labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).alias("y"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select(F.coalesce("text", F.lit("")).alias("text"), F.col("y").cast("int").alias("y")))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a finaliser with two multiplications)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers_to(n: int) -> tuple:
    """Powers of the base and of its inverse, kept between calls."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, INVERSE)):
            factors = np.full(2 * n, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers[0], _powers[1]


def word_spans(data: bytes, blank: np.ndarray = BLANK) -> tuple:
    """Start and end byte offsets of the runs of bytes that ``blank`` doesn't mark."""
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = blank[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: bytes, blank: np.ndarray = BLANK) -> tuple:
    """A 64-bit hash for each word of ``data``, with the words' start and end offsets.

    Word hashes come from differences of one running polynomial sum, so a text
    costs a few array operations and no loop over its words.
    """
    starts, ends = word_spans(data, blank)
    up, down = powers_to(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts] * MIX), starts, ends


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; none if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    h = words[:n].copy()
    for i in range(1, size):
        h = h * np.uint64(BASE) + words[i:n + i]
    return mixed(h)


@contextmanager
def stored(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` written as Parquet under the shared checkpoint folder; the files go when the block ends.

    For tables too large for a checkpoint, which keeps whole rows uncompressed.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


#: Bits of a membership filter: 4 MB, whatever the number of ids.
FILTER_BITS = 1 << 25


def marked_bits(bits: DataFrame, size: int = FILTER_BITS) -> np.ndarray:
    """A bitmap of ``size`` bits with the places in the column ``bit`` (from 1) set, gathered in parts of 4 KB.

    The places are dealt out by part first, so that each part is shuffled as its few places and never as a bitmap.
    """
    parts = (bits.select(F.bitmap_bucket_number("bit").alias("part"), F.bitmap_bit_position("bit").alias("at")).repartition("part")
             .groupBy("part").agg(F.bitmap_construct_agg("at").alias("bits")).collect())
    marks = np.zeros(size // 8, np.uint8)
    for r in parts:
        marks[(r.part - 1) * 4096:r.part * 4096] = np.frombuffer(bytes(r.bits), np.uint8)
    return marks


def is_marked(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the bits at the places ``at`` (from 0) are set."""
    return (marks[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def likely_in(ids: DataFrame, column: str) -> Callable:
    """A test whether an id may be among ``ids[column]``, to thin out a large side before a join shuffles it.

    The ids' hashes are marked in a bitmap of fixed size.
    The test has no false negatives; with very many ids it lets more rows through.
    """
    place = lambda c: F.pmod(F.xxhash64(c.cast("long")), F.lit(FILTER_BITS)) + 1
    shared = ids.sparkSession.sparkContext.broadcast(marked_bits(ids.select(place(F.col(column)).alias("bit"))))

    @F.arrow_udf("boolean")
    def marked(bits: pa.Array) -> pa.Array:
        return pa.array(is_marked(shared.value, bits.to_numpy(zero_copy_only=False).astype(np.int64) - 1))

    return lambda c: marked(place(c))


def spread_join(rows: DataFrame, table: DataFrame, keys: list) -> DataFrame:
    """Left join with a table that has one row a key, also where a few keys hold most of ``rows``.

    A key with over a thousandth of all rows is frequent, so there are at most 1,000 of
    them, and their part of the table is broadcast.  The other rows meet the table in
    a shuffle.  ``rows`` is read three times.  No key column may be null.
    """
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_n"))
    share = rows.count() / 1000
    frequent = kept(counts.where(F.col("_n") > share).select(*keys))
    return (rows.join(F.broadcast(frequent.join(table, keys, "left")), keys)
            .unionByName(rows.join(F.broadcast(frequent), keys, "left_anti").join(table, keys, "left")))
