"""Polled reads of the solver's 15 x 6 result grid.

A read is (scramble_id, read_no).  Cells are de-duplicated per grid position
(the later read_at wins), and a read is complete when all 90 positions have
a value.  Every aggregation is keyed by scramble and read, so groups hold at
most a few hundred cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import leading_int
from ..geometry import COLOURS
from ..schema import GRID_COLUMNS, N_METRICS, TARGETS

N_ROWS = len(TARGETS)


def parse_cells(reads: DataFrame) -> DataFrame:
    """Add ``colour_no`` (0-5), ``pos`` (0-89), ``metric`` and ``value`` to each cell."""
    colour_no = F.array_position(F.array(*[F.lit(c) for c in GRID_COLUMNS]), F.col("col_name")) - 1
    valid = (colour_no >= 0) & F.col("row_no").between(1, N_ROWS)
    pos = F.when(valid, colour_no * N_ROWS + F.col("row_no") - 1)
    colours = F.array(*[F.lit(c) for c in COLOURS])
    targets = F.array(*[F.lit(t) for t in TARGETS])
    metric = F.when(valid, F.concat(F.element_at(colours, (colour_no + 1).cast("int")), F.lit("_"),
                                    F.element_at(targets, F.col("row_no"))))
    return reads.select("*", pos.cast("int").alias("pos"), metric.alias("metric"),
                        leading_int(F.col("cell")).alias("value"))


def read_summaries(reads: DataFrame) -> DataFrame:
    """One row per read: first and last read_at, filled cells, and the 90 values."""
    cells = parse_cells(reads)
    per_pos = (cells.where(F.col("pos").isNotNull())
               .groupBy("scramble_id", "read_no", "pos")
               .agg(F.max_by("value", F.struct("read_at", F.col("value").isNotNull(), "value")).alias("value")))
    values = (per_pos.groupBy("scramble_id", "read_no")
              .agg(F.count("value").cast("int").alias("filled"),
                   F.map_from_entries(F.collect_list(F.struct("pos", "value"))).alias("_cells")))
    times = cells.groupBy("scramble_id", "read_no").agg(
        F.min("read_at").alias("first_read_at"), F.max("read_at").alias("last_read_at"))
    metrics = F.transform(F.sequence(F.lit(0), F.lit(N_METRICS - 1)), lambda p: F.element_at(F.col("_cells"), p))
    return (times.join(values, ["scramble_id", "read_no"], "left")
            .select("scramble_id", "read_no", "first_read_at", "last_read_at",
                    F.coalesce("filled", F.lit(0)).alias("filled"),
                    F.when(F.col("_cells").isNotNull(), metrics).alias("metrics"))
            .withColumn("complete", F.col("filled") == N_METRICS))


def latest_complete(summaries: DataFrame) -> DataFrame:
    """Per scramble, its complete read with the greatest read_no."""
    done = summaries.where("complete")
    return (done.groupBy("scramble_id")
            .agg(F.max_by(F.struct("read_no", "last_read_at", "metrics"), "read_no").alias("r"))
            .select("scramble_id", "r.read_no", "r.last_read_at", "r.metrics"))


def unfinished(summaries: DataFrame) -> DataFrame:
    """Scrambles with no complete read: reads, last read_no and its filled cells."""
    return (summaries.groupBy("scramble_id")
            .agg(F.count_if("complete").alias("_done"),
                 F.count(F.lit(1)).cast("int").alias("reads"),
                 F.max("read_no").alias("last_read_no"),
                 F.max_by("filled", "read_no").cast("int").alias("filled"))
            .where(F.col("_done") == 0)
            .drop("_done"))


def solve_times(summaries: DataFrame) -> DataFrame:
    """Per scramble with a complete read: ms from the first read's start to the first complete read's end."""
    agg = summaries.groupBy("scramble_id").agg(
        F.min_by("first_read_at", "read_no").alias("_start"),
        F.min_by(F.when(F.col("complete"), F.col("last_read_at")),
                 F.when(F.col("complete"), F.col("read_no"))).alias("_end"),
        F.count_if("complete").alias("_done"),
    )
    ms = (F.unix_micros("_end") - F.unix_micros("_start")).__truediv__(1000)
    return (agg.where(F.col("_done") > 0)
            .select("scramble_id", F.floor(ms).cast("long").alias("solve_ms")))


def fast_solves(summaries: DataFrame, threshold_ms: int = 1499) -> DataFrame:
    """Scrambles whose grid was complete in under ``threshold_ms``."""
    return solve_times(summaries).where(F.col("solve_ms") < threshold_ms)
