"""A prefix trie of conversations that share their first turns.

A conversation may take its head, some first turns, from another one and go on with its
own turns.  Such conversations are never written out.  A run of turns has a fingerprint
``t1 + B t2 + B^2 t3 + ...`` modulo 2^64, and that of two runs in a row is ``first + B^length *
second``.  So the fingerprints of a stored head and a stored rest give that of every prefix
of the rebuilt conversation.  Prefixes with one fingerprint are a node of the trie once the
stored references (digests) of their last turns agree as well.
"""

from __future__ import annotations

import hashlib
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from .common import BASE, INVERSE, kept, powers_to, read_table, spread_join

WORD = r"[^\x20\x09-\x0D]+"
NODE = ["depth", "a", "b"]
ALL = (1 << 64) - 1
EMPTY = hashlib.sha256(b"").hexdigest()


def _composed(first: tuple, second: tuple, base: int) -> tuple:
    """Length and totals of two runs of rows, one after the other."""
    shift = pow(base, first[0], 1 << 64)
    return first[0] + second[0], [(x + shift * y) & ALL for x, y in zip(first[1], second[1])]


def _scan(batches, columns: int, base: int, carried: dict):
    """For each batch of (conv_id, part, numbers...): the batch, positions, and totals before and up to each row."""
    run = None
    for b in batches:
        if not len(b):
            continue
        ids, row = b.column(0).to_numpy(), np.arange(len(b))
        if run is None:
            run = carried.get(b.column(1)[0].as_py(), (None, 0, [0] * columns))
        opens = np.concatenate(([True], ids[1:] != ids[:-1]))
        start = np.maximum.accumulate(np.where(opens, row, 0))
        first = (start == 0) & (ids[0] == run[0])
        position = row - start + np.where(first, run[1], 0)
        weight = powers_to(len(b))[0][row - start] if base != 1 else np.ones(len(b), np.uint64)
        shift = np.where(first, np.uint64(pow(base, run[1], 1 << 64)), np.uint64(1))
        before, upto = [], []
        for k in range(columns):
            terms = b.column(2 + k).to_numpy().view(np.uint64) * weight * shift
            sums = np.cumsum(terms) + np.where(first, np.uint64(run[2][k]), np.uint64(0))
            sums -= np.where(first, np.uint64(0), (np.cumsum(terms) - terms)[start])
            upto.append(sums)
            before.append(sums - terms)
        run = int(ids[-1]), int(position[-1]) + 1, [int(x[-1]) for x in upto]
        yield b, position + 1, before, upto


def running(df: DataFrame, order: list, columns: list, base: int = 1) -> DataFrame:
    """Add running totals of long columns within each ``conv_id``.

    A row gets its ``position`` (from 1) and, for each column x, ``x_before`` and ``x_upto``: the sums
    ``x1 + base x2 + base^2 x3 ...`` over the rows before it, and up to it, modulo 2^64.  Rows
    are sorted in ranges, so a conversation of any length is spread over tasks.  Each
    task first reports the totals of its last conversation, one row a task, and then starts
    from what the tasks before it have reported.
    """
    ranged = kept(df.repartitionByRange("conv_id", *order).sortWithinPartitions("conv_id", *order)
                  .withColumn("part", F.spark_partition_id()))
    narrow = ranged.select("conv_id", "part", *columns)

    def ends(batches):
        first = None
        for b, position, _, upto in _scan(batches, len(columns), base, {}):
            first = b.column(0)[0].as_py() if first is None else first
            last = b.column(0)[-1].as_py(), b.column(1)[0].as_py(), int(position[-1]), [str(x[-1]) for x in upto]
        if first is not None:
            yield pa.RecordBatch.from_pylist([{"part": last[1], "conv_id": last[0], "alone": first == last[0], "n": last[2], "totals": last[3]}])

    carried, run = {}, (None, 0, [0] * len(columns))
    for r in sorted(narrow.mapInArrow(ends, "part long, conv_id long, alone boolean, n long, totals array<string>").collect()):
        carried[r.part] = run
        own = r.n, [int(x) for x in r.totals]
        run = (r.conv_id, *(_composed(run[1:], own, base) if r.alone and r.conv_id == run[0] else own))

    added = ["position", *[f"{c}_{x}" for c in columns for x in ("before", "upto")]]
    rest = [f for f in ranged.schema if f.name not in ("conv_id", "part", *columns)]

    def totals(batches):
        for b, position, before, upto in _scan(batches, len(columns), base, carried):
            sums = [pa.array(x.view(np.int64)) for pair in zip(before, upto) for x in pair]
            yield pa.RecordBatch.from_arrays([b.column(0), *b.columns[2:], pa.array(position), *sums],
                                             ["conv_id", *columns, *[f.name for f in rest], *added])

    schema = ", ".join(["conv_id long", *[f"{c} long" for c in columns], *[f"{f.name} {f.dataType.simpleString()}" for f in rest],
                        *[f"{c} long" for c in added]])
    return ranged.select("conv_id", "part", *columns, *[f.name for f in rest]).mapInArrow(totals, schema)


@F.arrow_udf(LongType())
def _joined(head: pa.Array, upto: pa.Array, skipped: pa.Array, back: pa.Array) -> pa.Array:
    """Fingerprint of a head followed by own turns, of which ``skipped`` are left out and the others move ``back`` places."""
    h, u, s = (x.to_numpy(zero_copy_only=False).view(np.uint64) for x in (head, upto, skipped))
    return pa.array((h + (u - s) * powers_to(64)[1][back.to_numpy(zero_copy_only=False)]).view(np.int64))


def stored_turns(conversations: DataFrame, seed: int) -> DataFrame:
    """Each turn with its place, reference and number of words, and the fingerprints before and up to it.

    Turns come by ``turn`` (null first), then role, then reference.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("ref"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"), F.xxhash64(F.lit(seed), role, text).alias("a"),
        F.xxhash64(text, role, F.lit(seed)).alias("b"))
    return running(turns, [F.col("turn").asc_nulls_first(), "role", "ref"], ["a", "b"], BASE).drop("turn", "role", "a", "b")


def rebuilt_paths(turns: DataFrame, base: Column, head: Column, longest: int) -> DataFrame:
    """One row for every prefix of every rebuilt conversation, the empty one included.

    Conversation ``conv_id`` has the first ``head`` (at most ``longest``) turns of conversation ``base``, then its
    own turns after its first ``head``.  A row has the node's ``depth`` and fingerprint (``a``, ``b``), that of the node above
    (``up_a``, ``up_b``), the last turn's ``ref`` and ``words``, and whether it is the ``last`` of its conversation.
    """
    first = F.when(F.col("position") <= longest, F.struct("position", "a_before", "b_before", "a_upto", "b_upto", "ref", "words"))
    heads = kept(turns.groupBy("conv_id").agg(F.max("position").alias("n"), F.sort_array(F.collect_list(first)).alias("head"))
                 .withColumns({"base": base, "h": head.cast("int")}))
    given = heads.select(F.col("conv_id").alias("base"), F.col("head").alias("given"))
    none = F.array().cast(heads.schema["head"].dataType)
    upto = lambda turns, n, x: F.coalesce(F.get(turns, n - 1)[f"{x}_upto"], F.lit(0))
    shape = (heads.join(given, "base", "left").withColumn("given", F.when(F.col("h") > 0, F.slice(F.coalesce("given", none), 1, F.greatest("h", F.lit(1)))).otherwise(none))
             .select("conv_id", "h", "given", F.size("given").alias("g"), (F.size("given") + F.greatest(F.col("n") - F.col("h"), F.lit(0))).alias("end"),
                     *[upto(F.col("given"), F.size("given"), x).alias(f"{x}_head") for x in "ab"],
                     *[upto(F.col("head"), F.least("h", F.size("head")), x).alias(f"{x}_skipped") for x in "ab"]))
    shape = kept(shape)
    zero, last = F.lit(0).cast("long"), (F.col("depth") == F.col("end")).alias("last")
    top = shape.select("conv_id", zero.alias("depth"), "end", *[zero.alias(c) for c in ("a", "b", "up_a", "up_b")], F.unhex(F.lit("")).alias("ref"), zero.alias("words"))
    taken = (shape.select("conv_id", "end", F.explode("given").alias("t"))
             .select("conv_id", F.col("t.position").alias("depth"), "end", F.col("t.a_upto").alias("a"), F.col("t.b_upto").alias("b"),
                     F.col("t.a_before").alias("up_a"), F.col("t.b_before").alias("up_b"), "t.ref", "t.words"))
    after = lambda x, y: _joined(F.col(f"{x}_head"), F.col(f"{x}_{y}"), F.col(f"{x}_skipped"), F.col("h") - F.col("g"))
    own = (spread_join(turns, shape.drop("given"), ["conv_id"]).where("position > h")
           .select("conv_id", (F.col("position") - F.col("h") + F.col("g")).alias("depth"), "end", after("a", "upto").alias("a"), after("b", "upto").alias("b"),
                   after("a", "before").alias("up_a"), after("b", "before").alias("up_b"), "ref", "words"))
    return top.unionByName(taken).unionByName(own).select("conv_id", *NODE, "up_a", "up_b", "ref", "words", last)


def ends_digest(paths: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids, ascending and joined by commas.

    Ids are sorted in ranges and joined to blocks first, so that very many equal conversations
    are few rows when their blocks meet; these are then digested one after the other.
    """
    ends = paths.where("last").select(*NODE, "conv_id")

    def blocks(batches):
        for b in batches:
            keys = [b.column(k).to_numpy() for k in range(3)]
            edges = [0, *(np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1).tolist(), len(b)]
            ids = b.column(3).to_pylist()
            part = b.take(pa.array(edges[:-1], pa.int64())) if len(b) else b
            texts = [",".join(map(str, ids[i:j])) for i, j in zip(edges, edges[1:])] if len(b) else []
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*NODE, "first", "ids"])

    def digests(batches):
        node = digest = None
        for b in batches:
            done = []
            for *key, ids in zip(*(b.column(k).to_pylist() for k in (0, 1, 2, 4))):
                if key == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], d)) for d in done], schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], (*node, digest.hexdigest())))], schema)

    schema = pa.schema([*[(c, pa.int64()) for c in NODE], ("ends_sha256", pa.string())])
    key = "depth long, a long, b long"
    return (ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id").mapInArrow(blocks, f"{key}, first long, ids string")
            .repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(digests, f"{key}, ends_sha256 string"))


def prefix_trie(conversations: DataFrame, base: Column, head: Column, longest: int) -> DataFrame:
    """The trie of all rebuilt conversations, one row a node; see ``rebuilt_paths`` for how they are made.

    A node is a distinct sequence of turns (role and text) with which at least one conversation starts; the
    root is the empty one.  Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (words that needn't be stored or read again, over the subtree) and
    ``ends_sha256`` (see ``ends_digest``).  Null roles and texts are empty, rows without a conversation are left out,
    equal turns are put in order by role and reference, repeated rows are turns of their own, and an empty table has no nodes.
    """
    for seed in count(1):
        paths = kept(rebuilt_paths(kept(stored_turns(conversations, seed)), base, head, longest))
        nodes = kept(paths.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("last").alias("ends"),
                                              (F.min("ref") != F.max("ref")).alias("unlike")))
        if nodes.where("unlike").isEmpty():
            break
    # The smallest member of a node speaks for it: each node is counted in one conversation only.
    spoken = (paths.join(nodes.select("conv_id", "depth", "n_convs", "ends"), ["conv_id", "depth"], "left")
              .select("conv_id", *NODE, "up_a", "up_b", F.col("n_convs").isNotNull().cast("long").alias("speaks"),
                      F.coalesce((F.col("n_convs") - 1) * F.col("words"), F.lit(0)).alias("saved"),
                      F.coalesce(F.col("last") & (F.col("ends") == F.col("n_convs")), F.lit(False)).cast("long").alias("leaf")))
    below = running(spoken, [F.desc("depth")], ["speaks", "saved", "leaf"])
    # A conversation speaks for all its deeper nodes from some depth on, so also for the next one if for all.
    child = (F.col("position") > 1) & (F.col("speaks_before") == F.col("position") - 1)
    summed = kept(below.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if(child).alias("n_children"), F.sum("leaf_upto").alias("n_leaves"),
        F.sum("saved_upto").alias("saved_tokens"), F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b")))
    above = summed.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    return (spread_join(summed, above, ["depth", "up_a", "up_b"]).join(ends_digest(paths), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(EMPTY)).alias("ends_sha256")))


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix trie of all conversations, each with a head of up to three turns from the first of its twenty."""
    conv = F.col("conv_id")
    return prefix_trie(read_table(spark, tables_dir, "conversations"), conv - F.pmod(conv, F.lit(20)), F.crc32(conv.cast("string")) % 4, 3)
