"""How reports moved as result files came in.

A result that arrives replaces the one its scramble had.  Each replacement adds the
new values to the totals and withdraws the old ones, so a report at every moment
needs one pass over the results, not one pass a moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import mean_half_up
from ..session import checkpoint_root
from .enrich import DERIVED_NAMES, add_best_of, scored_value
from .reports import EVENT_AVERAGE_NAMES


def replacements(pieces: DataFrame, lines: DataFrame) -> DataFrame:
    """Each moment at which a scramble got a result: ``id``, ``saved_at``, ``new`` and ``old`` scored values.

    ``old`` is null at a scramble's first result.  Of several lines of one moment the greatest line_no counts, then
    the last file name.  Results of unknown scrambles are left out.
    """
    latest = (lines.where("id is not null").groupBy("id", "saved_at")
              .agg(F.max_by("metrics", F.struct("line_no", "file_name")).alias("metrics")))
    scored = F.struct("metrics", "xc", "xxc", "xxxc", "dual", "cn")
    values = add_best_of(latest, ["id", "saved_at", "metrics"]).select("id", "saved_at", scored.alias("new"))
    return (values.withColumn("old", F.lag("new").over(Window.partitionBy("id").orderBy("saved_at")))
            .join(pieces.select(F.col("sub_id").alias("id")), "id"))


def running_totals(changes: DataFrame, keys: list, names: list) -> DataFrame:
    """Sum each of ``names`` over all rows of the same ``keys`` up to ``saved_at``.

    Sums run inside each hour and start from the totals of the hours before it, so no
    task holds more than the moments of one hour, or one row an hour.  ``changes`` is worked out once and kept.
    """
    checkpoint_root(changes.sparkSession)
    hourly = changes.checkpoint().withColumn("_hour", F.date_trunc("hour", "saved_at"))
    before = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    starts = (hourly.groupBy(*keys, "_hour").agg(*[F.sum(n).alias(n) for n in names])
              .select(*keys, "_hour", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"_before_{n}") for n in names]))
    inside = Window.partitionBy(*keys, "_hour").orderBy("saved_at").rowsBetween(Window.unboundedPreceding, 0)
    return (hourly.join(starts, [*keys, "_hour"])
            .select(*[c for c in changes.columns if c not in names],
                    *[(F.sum(n).over(inside) + F.col(f"_before_{n}")).alias(n) for n in names]))


def average_history(replaced: DataFrame, accepted: DataFrame) -> DataFrame:
    """The reported averages after each moment at which accepted files were saved.

    ``scored`` counts the scrambles with a result by then, ``added`` those that had none before and ``replaced``
    those whose values changed.  An average without values is null.
    """
    sums = []
    for name in EVENT_AVERAGE_NAMES:
        new, old = (scored_value(name, side) for side in ("new", "old"))
        sums += [F.sum(F.coalesce(new, F.lit(0)) - F.coalesce(old, F.lit(0))).alias(f"sum_{name}"),
                 F.sum(new.isNotNull().cast("int") - old.isNotNull().cast("int")).alias(f"n_{name}")]
    first = F.col("old").isNull()
    changes = replaced.groupBy("saved_at").agg(
        F.count_if(first).alias("added"), F.count_if(~first & ~F.col("new.metrics").eqNullSafe(F.col("old.metrics"))).alias("replaced"), *sums)
    moments = accepted.groupBy("saved_at").agg(F.count(F.lit(1)).alias("files")).join(changes, "saved_at", "left").na.fill(0)
    totals = [f"{kind}_{name}" for name in EVENT_AVERAGE_NAMES for kind in ("sum", "n")]
    running = running_totals(moments.withColumn("scored", F.col("added")), [], ["scored", *totals])
    return running.select("saved_at", "files", "scored", "added", "replaced", *[
        mean_half_up(F.col(f"sum_{n}"), F.col(f"n_{n}"), 4).alias(f"avg_{n}") for n in EVENT_AVERAGE_NAMES])


def level_count_history(replaced: DataFrame) -> DataFrame:
    """How many scrambles with a result had each value of each derived column, after every moment that changed the number."""
    def counts(side: str, step: int):
        return [F.struct(F.lit(n).alias("column"), scored_value(n, side).alias("move_count"), F.lit(step).alias("frequency"))
                for n in DERIVED_NAMES]

    steps = F.when(F.col("old").isNull(), F.array(*counts("new", 1))).otherwise(F.array(*counts("new", 1), *counts("old", -1)))
    changes = (replaced.select("saved_at", F.inline(steps)).groupBy("saved_at", "column", "move_count")
               .agg(F.sum("frequency").alias("frequency")).where("frequency != 0"))
    # Nulls inside a struct are equal, so missing values keep a count of their own.
    keyed = changes.select("saved_at", F.struct("column", "move_count").alias("level"), "frequency")
    return running_totals(keyed, ["level"], ["frequency"]).select("saved_at", "level.*", "frequency")
