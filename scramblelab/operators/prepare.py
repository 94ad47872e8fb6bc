"""Preparation: from the raw export to single scrambles and solver work.

The steps are narrow transformations (one stage, no shuffle) except the
de-duplication of repeated export rows and the ordinal behind work chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_wide_moves, strip
from ..schema import EXPORT_COLUMNS, META_COLUMNS, MULTI_EVENT, SOLVED_EVENTS
from .ordering import running_offset

CHUNK_ROWS = 10_000


def filter_events(df: DataFrame, events: list = SOLVED_EVENTS) -> DataFrame:
    """Keep rows of the given events; a null event is never kept."""
    return df.where(F.col("event_id").isin(list(events)))


def filter_after_id(df: DataFrame, last_id: int) -> DataFrame:
    """Keep rows with id strictly above a bound (incremental extract)."""
    return df.where(F.col("id") > F.lit(last_id))


def drop_repeated_rows(df: DataFrame) -> DataFrame:
    """Count exactly repeated export rows once (all eight columns, nulls equal)."""
    return df.dropDuplicates(EXPORT_COLUMNS)


def is_multi(col: Column = None) -> Column:
    """Multi-blind rows; a null event goes with the single-scramble rows."""
    return F.col("event_id").eqNullSafe(MULTI_EVENT)


def explode_pieces(df: DataFrame) -> DataFrame:
    """One row per single scramble, with ``sub_index`` from 1.

    A multi-blind cell is stripped at both ends, split on line feeds and each
    piece stripped, carriage returns included; interior empty pieces stay.
    Other rows give one piece with the text unchanged; a null text gives one
    piece with null text.
    """
    scr = F.col("scramble")
    pieces = F.when(
        is_multi() & scr.isNotNull(),
        F.transform(F.split(strip(scr), "\n"), lambda p: strip(p)),
    ).otherwise(F.array(scr))
    return (df.select("*", F.posexplode(pieces).alias("_pos", "_piece"))
            .withColumn("sub_index", (F.col("_pos") + 1).cast("int"))
            .withColumn("scramble", F.col("_piece"))
            .drop("_pos", "_piece"))


def derive_sub_id(df: DataFrame) -> DataFrame:
    """``sub_id`` = decimal digits of id followed by the sub-index padded to 3 digits."""
    return df.withColumn(
        "sub_id",
        F.concat(F.col("id").cast("string"), F.format_string("%03d", F.col("sub_index"))).cast("long"),
    )


def split_scrambles(export: DataFrame) -> DataFrame:
    """Solved events only, repeats once, multi-blind rows exploded and re-keyed.

    Columns: sub_id, sub_index, id, scramble (the piece), then the six other
    export columns.
    """
    df = export.transform(filter_events).transform(drop_repeated_rows)
    df = df.transform(explode_pieces).transform(derive_sub_id)
    return df.select("sub_id", "sub_index", "id", "scramble", *META_COLUMNS)


def with_work_text(pieces: DataFrame) -> DataFrame:
    """Add ``work_text``: the piece rewritten with plain face turns only."""
    return pieces.withColumn("work_text", normalize_wide_moves(F.col("scramble")))


def assign_chunks(pieces: DataFrame, rows: int = CHUNK_ROWS) -> DataFrame:
    """Number pieces by (id, sub_index) and cut them into chunks of ``rows``.

    chunk = ordinal div rows + 1 as text, zero-padded to the digit count of
    the number of chunks; line_no = ordinal mod rows + 1.
    """
    ordered = running_offset(pieces, ["id", "sub_index"], name="_ord")
    n_chunks = pieces.agg(
        F.length(F.ceil(F.count(F.lit(1)) / F.lit(rows)).cast("string")).alias("_digits")
    )
    chunk_no = F.floor(F.col("_ord") / F.lit(rows)).cast("long") + 1
    return (ordered.crossJoin(F.broadcast(n_chunks))
            .withColumn("chunk", F.lpad(chunk_no.cast("string"), F.col("_digits"), "0"))
            .withColumn("line_no", (F.col("_ord") % F.lit(rows) + 1).cast("int"))
            .drop("_digits", "_ord"))


def work_chunks(export: DataFrame, rows: int = CHUNK_ROWS) -> DataFrame:
    """Solver work: (chunk, line_no, sub_id, work_text, ...) for every piece."""
    return split_scrambles(export).transform(with_work_text).transform(assign_chunks, rows)
