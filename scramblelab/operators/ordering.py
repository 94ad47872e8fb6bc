"""Positions over a total order, without a single-partition window.

Rows are cut into range buckets at bounds taken from a bounded sample of the
sort key (about 20 sampled keys per bucket), numbered with a window per
bucket, and shifted by the totals of the buckets before them.  The bounds
are fetched once and embedded in the plan, so every use of the bucket column
sees the same bounds; the bucket-total table has one row per bucket and is
broadcast.  Buckets hold about ``rows / buckets`` rows as long as the sort
key is close to unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES_PER_BUCKET = 20
BOUNDS_PER_STEP = 16


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _key(order_cols: list) -> Column:
    return F.struct(*[_col(c).alias(f"k{i}") for i, c in enumerate(order_cols)])


def range_buckets(df: DataFrame, order_cols: list, buckets: int) -> DataFrame:
    """Add ``_bucket``: the range bucket of the row's sort key."""
    if buckets <= 1:
        return df.withColumn("_bucket", F.lit(0))
    key = _key(order_cols)
    keyed = df.select(key.alias("_k"))
    n = keyed.count()
    if n == 0:
        return df.withColumn("_bucket", F.lit(0))
    frac = min(1.0, SAMPLES_PER_BUCKET * buckets / n)
    sample = keyed.sample(False, frac, seed=17) if frac < 1.0 else keyed
    # A sort of a bounded sample; only the bucket bounds reach the driver.
    picked = (sample.withColumn("_r", F.row_number().over(Window.orderBy("_k")))
              .where(F.col("_r") % F.lit(SAMPLES_PER_BUCKET) == 0)
              .select("_k").collect())
    bounds = [r["_k"] for r in picked]
    if not bounds:
        return df.withColumn("_bucket", F.lit(0))
    schema = keyed.schema["_k"].dataType

    def literal(rows: list) -> Column:
        return F.array(*[F.struct(*[F.lit(v).cast(f.dataType).alias(f.name)
                                    for v, f in zip(b, schema.fields)]) for b in rows])

    # The bounds are sorted, so every 16th one tells which 16 to compare with.
    before = F.greatest(F.size(F.filter(literal(bounds[::BOUNDS_PER_STEP]), lambda b: b < key)) - 1, F.lit(0)) * BOUNDS_PER_STEP
    near = F.slice(literal(bounds), before + 1, F.lit(BOUNDS_PER_STEP))
    return df.withColumn("_bucket", before + F.size(F.filter(near, lambda b: b < key)))


def running_offset(df: DataFrame, order_cols: list, weight: Column | None = None,
                   name: str = "ord", buckets: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``weight`` (default 1) over all earlier rows.

    With the default weight this is a dense 0-based position.  One shuffle
    (the per-bucket window) plus a small aggregate over bucket totals.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    w_col = F.lit(1).cast("long") if weight is None else weight.cast("long")
    with_b = range_buckets(df, order_cols, max(1, buckets)).withColumn("_w", w_col)
    win = Window.partitionBy("_bucket").orderBy(*[_col(c) for c in order_cols])
    numbered = with_b.withColumn(
        "_rn", F.sum("_w").over(win.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_w"))
    totals = with_b.groupBy("_bucket").agg(F.sum("_w").alias("_n"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_bucket", "_offset")
    return (numbered.join(F.broadcast(offsets), "_bucket")
            .withColumn(name, (F.col("_offset") + F.col("_rn")).cast("long"))
            .drop("_bucket", "_rn", "_offset", "_w"))


def dense_ordinal(df: DataFrame, order_cols: list, name: str = "ord",
                  buckets: int | None = None) -> DataFrame:
    """Add a dense 0-based position ``name`` in the order of ``order_cols``."""
    return running_offset(df, order_cols, None, name, buckets)


def attach_count(df: DataFrame, name: str = "_total", source: DataFrame | None = None) -> DataFrame:
    """Attach the row count of ``source`` (default ``df``) as a column.

    The count is a one-row aggregate broadcast to every task, like the
    scalar subquery of a SQL report.
    """
    src = source if source is not None else df
    return df.crossJoin(F.broadcast(src.agg(F.count(F.lit(1)).alias(name))))
