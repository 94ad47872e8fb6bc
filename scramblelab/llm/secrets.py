"""Secrets in texts, told apart from copied examples by who owns them.

Patterns find candidates with their places in the text.  All documents then say in how
many repositories, and with how many owners, each value stands.  A value that many owners
have is an example out of some manual; one that a single owner has looks like a live
credential.  Everything here is a column expression or a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import kept, read_table, spread_join

#: Kinds of base patterns in the order in which spans with one start are listed.
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}",
}
BASE_KINDS = list(PATTERNS)
#: Long runs of key characters with a digit, a capital and a small letter; they count only if they look live.
OPAQUE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
LEAST_VALUE = 6
#: From so many owners on, a value is an example.
WIDE = 3


def running_total(numbers: Column) -> Column:
    """The sums of an int array's first 1, 2, ... elements, in log2(n) passes over the array."""
    passes = F.when(F.size(numbers) > 1, F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers))).cast("int") - 1)).otherwise(
        F.array().cast("array<int>"))
    return F.aggregate(passes, numbers, lambda sums, k: F.transform(
        sums, lambda x, i: x + F.coalesce(F.get(sums, i - F.call_function("shiftleft", F.lit(1), k)), F.lit(0))))


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: ``value``, ``start`` and ``end`` in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(values: Column) -> Column:
        steps = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(values)), values,
                           lambda gap, value: F.char_length(gap) + F.char_length(value))
        return F.transform(F.array(running_total(steps)), lambda ends: F.zip_with(values, ends, lambda value, end: F.struct(
            value.alias("value"), (end - F.char_length(value)).alias("start"), end.alias("end"))))[0]

    none = F.array().cast("array<struct<value:string,start:int,end:int>>")
    return F.transform(F.array(found), lambda values: F.when(F.size(values) > 0, placed(values)).otherwise(none))[0]


def candidates(text: Column) -> Column:
    """All spans that may hold a secret, as an array of ``start``, ``kind`` (a number), ``end`` and ``secret``.

    ``secret`` is the SHA-256 of the value, so that no credential leaves its text.
    """
    def spans(kind: int, matches: Column, value) -> Column:
        return F.transform(matches, lambda m: F.struct(
            m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"), F.sha2(value(m["value"]), 256).alias("secret")))

    assigned = lambda v: F.regexp_extract(v, ASSIGNED, 2)
    mixed = lambda v: v.rlike("[0-9]") & v.rlike("[a-z]") & v.rlike("[A-Z]")
    found = [spans(0, F.filter(_matches(text, ASSIGNED), lambda m: F.char_length(assigned(m["value"])) >= LEAST_VALUE), assigned)]
    found += [spans(k, _matches(text, PATTERNS[kind]), lambda v: v) for k, kind in enumerate(BASE_KINDS) if k]
    found += [spans(len(BASE_KINDS), F.filter(_matches(text, OPAQUE), lambda m: mixed(m["value"])), lambda v: v)]
    return F.array_sort(F.concat(*found))


def ownership(found: DataFrame) -> DataFrame:
    """In how many ``repositories`` and with how many ``owners`` each ``secret`` stands.

    Repeats are merged first, a task at a time, so a value that very many documents have costs few rows.
    """
    return (found.groupBy("secret", "owner", "repository").agg(F.lit(1).alias("one"))
            .groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("secret").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners")))


def find_secrets(docs: DataFrame, owner: Column, repository: Column, wide: int = WIDE) -> DataFrame:
    """The secrets of every document, one row for each input row.

    ``owner`` and ``repository`` say who a document belongs to; a null is an owner or repository
    of its own.  Returns ``doc_id`` and ``spans``, an array of ``start``, ``kind``, ``end``,
    ``secret``, ``repositories``, ``owners`` and ``live`` (fewer than ``wide`` owners), by place.
    Spans of the base patterns stay in any case; an opaque run is kept only if it is live and overlaps
    no base span.  Null and empty texts have no spans, repeated rows count as one repository, and an
    empty table gives no rows.
    """
    rows = kept(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), owner.cast("string").alias("owner"),
        repository.cast("string").alias("repository"), candidates(F.coalesce("text", F.lit(""))).alias("found")))
    found = kept(rows.where(F.size("found") > 0).select("row", "owner", "repository", F.explode("found").alias("s"))
                 .select("row", "owner", "repository", "s.*"))
    span = F.struct("start", "kind", "end", "secret", "repositories", "owners", (F.col("owners") < wide).alias("live"))
    judged = (spread_join(found.drop("owner", "repository"), ownership(found), ["secret"])
              .groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans")))
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    free = lambda s, taken: ~F.exists(taken, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    kept_spans = F.transform(F.array(base), lambda taken: F.filter(
        "spans", lambda s: (s["kind"] < len(BASE_KINDS)) | (s["live"] & free(s, taken))))[0]
    spans = judged.select("row", kept_spans.alias("spans"))
    return (rows.select("row", "doc_id").join(spans, "row", "left")
            .select("doc_id", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans")))


def _listed(spans: Column) -> Column:
    name = F.array(*map(F.lit, [*BASE_KINDS, "opaque"]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(name, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document, in numbers and as ``kind:start:end``.

    A document's owner is its source; the repository is the source's part in one language.
    ``base_sha256`` is the digest of the spans that the base patterns find; ``live`` and
    ``examples`` count the spans by their values' owners.
    """
    found = find_secrets(read_table(spark, tables_dir, "documents"), F.col("source"), F.concat_ws("/", "source", "lang"))
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    of_kind = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", *[of_kind(k).alias(f"n_{kind}") for k, kind in enumerate(BASE_KINDS)], F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"), F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("live"),
        F.size(F.filter("spans", lambda s: ~s["live"])).cast("long").alias("examples"))
