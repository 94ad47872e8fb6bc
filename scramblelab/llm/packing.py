"""Packing token sequences into fixed windows with minimum bin slack.

A window is filled by choosing, among the lengths still to be placed, a
multiset whose sum comes closest to the capacity.  Only the number of pieces of
each length matters for that, so the choice is made on a table with one row a
length, whatever the number of documents.  A chosen multiset is used as often as
its lengths last.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import kept, read_table

CAPACITY = 2048
END = 1
RANKS = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: The fast encoder's pattern search runs out of stack in very long white space.
LONG_GAP = re.compile(r"\s{5000}")
_encoders: dict = {}


def encoder(path: str, special: bool = True) -> Callable:
    """Text to ids with the byte-level BPE of a rank file, loaded once in each process.

    With ``special``, the text of a special token gives that token's id, as in the tokenizer's own file; else
    it is text like any other.  Texts with very long white space go through that file, which lies beside the ranks.
    """
    if (path, special) not in _encoders:
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)
        whole = Tokenizer.from_file(path.removesuffix(".tiktoken") + ".json")
        whole.encode_special_tokens = not special

        def encode(text: str) -> list:
            if LONG_GAP.search(text):
                return whole.encode(text, add_special_tokens=False).ids
            return fast.encode(text, allowed_special="all") if special else fast.encode_ordinary(text)

        _encoders[path, special] = encode
    return _encoders[path, special]


def rank_file(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def token_pieces(docs: DataFrame, ranks: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Cut each document's ids, closed by ``end``, into pieces of ``capacity`` and a rest.

    A null text counts as empty, so it has the id ``end`` alone.
    """
    def run(batches):
        encode = encoder(ranks)
        for b in batches:
            out: list = [[] for _ in range(5)]
            for doc, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                ids = np.array([*encode(text or ""), end], "<u4")
                for at in range(0, len(ids), capacity):
                    piece = ids[at:at + capacity]
                    for x, v in zip(out, (doc, at, len(piece), zlib.crc32(piece), len(ids))):
                        x.append(v)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def padding(fill: int, capacity: int) -> int:
    """Ids added to a sequence of ``fill`` ids: none at a power of two, else up to the capacity."""
    return 0 if fill & (fill - 1) == 0 else capacity - fill


def fill_window(counts: dict, capacity: int) -> dict:
    """The multiset of remaining lengths, the longest included, with the least padding.

    Bit s of a bitset says whether the lengths tried so far can add up to s.  The
    bitset before each copy is kept, and the choice is read back from those.
    """
    lengths = sorted(counts, reverse=True)
    full = (1 << capacity + 1) - 1
    reached, steps = 1 << lengths[0], []
    for length in lengths:
        left = min(counts[length] - (length == lengths[0]), (capacity - lengths[0]) // length)
        share = 1
        while left > 0:  # copies in ones, twos, fours ... reach every number of them
            share = min(share, left)
            steps.append((reached, length, share))
            reached |= reached << length * share & full
            left -= share
            share *= 2
        if reached >> capacity:
            break
    at = min((s for s in range(lengths[0], capacity + 1) if reached >> s & 1), key=lambda s: (padding(s, capacity), -s))
    chosen = {lengths[0]: 1}
    for before, length, share in reversed(steps):
        if not before >> at & 1:
            at -= length * share
            chosen[length] = chosen.get(length, 0) + share
    return chosen


def plan_windows(counts: dict, capacity: int = CAPACITY) -> np.ndarray:
    """Rows (length, first rank, first sequence, copies a sequence, offset) that place every piece.

    ``counts`` has the number of pieces of each length.  The pieces of a length are
    used in the order of their ranks.
    """
    counts = {k: v for k, v in counts.items() if v}
    used, rows, sequence = dict.fromkeys(counts, 0), [], 0
    while counts:
        chosen = fill_window(counts, capacity)
        times, offset = min(counts[k] // n for k, n in chosen.items()), 0
        for length, n in chosen.items():
            rows.append((length, used[length], sequence, n, offset))
            offset += length * n
            used[length] += n * times
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def ranked(pieces: DataFrame, spread: int) -> DataFrame:
    """Add ``rank``, a number from 0 within each length.

    A length that very many pieces share is counted in ``spread`` parts.
    """
    parts = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(spread)))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (parts.groupBy("length", "part").agg(F.count("*").alias("n"))
             .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return (parts.withColumn("own", F.row_number().over(own) - 1).join(sizes, ["length", "part"])
            .withColumn("rank", F.col("own") + F.col("before")).drop("part", "own", "before"))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` ids.

    Every piece lies in one sequence, without gaps.  An empty table gives an empty
    one; repeated rows are separate pieces.
    """
    pieces = kept(pieces)
    plan = plan_windows(dict(pieces.groupBy("length").count().collect()), capacity)
    keys = plan[:, 0] << 44 | plan[:, 1]
    spread = max(64, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def place(batches):
        for b in batches:
            length, rank = (b.column(b.schema.get_field_index(x)).to_numpy() for x in ("length", "rank"))
            _, first, sequence, copies, offset = plan[np.searchsorted(keys, length << 44 | rank, "right") - 1].T
            nth = rank - first
            b = b.append_column("sequence_id", pa.array(sequence + nth // copies))
            yield b.append_column("offset", pa.array(offset + nth % copies * length))

    numbered = ranked(pieces, spread)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema)
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long").drop("rank")


def pack_documents(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Tokenise all documents and pack their ids into sequences."""
    return pack(token_pieces(docs, ranks or rank_file()))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
