"""Solver result files: width checks, merge, audits and write-back.

A result file is one row holding its whole text (at most a few thousand
lines), so every per-file check is a narrow array expression on that row and
needs no shuffle.  Only the merged-order position and the previous-line
comparison need a sort, done with bucketed windows (see ``ordering``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strict_int
from ..schema import COLOURS, EXPORT_COLUMNS, METRIC_NAMES, N_METRICS, SINGLE_TARGETS, TARGETS
from ..session import checkpoint_root
from .ordering import running_offset

# File names the merge never reads: the merged output and the two metadata
# files that share its folder.
RESERVED_RESULT_NAMES = ["cross.csv", "wca_scrambles_split_mbf.csv", "wca_scrambles_info_cross.csv"]
RESULT_WIDTH = 1 + N_METRICS
PART_ROWS = 2_000


def _lines(content: Column) -> Column:
    """Lines split on LF (a CR before it dropped), without a final empty line."""
    parts = F.split(content, "\r?\n", -1)
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def _width(line: Column) -> Column:
    return F.length(line) - F.length(F.translate(line, ",", "")) + 1


def candidate_files(files: DataFrame) -> DataFrame:
    """Files the merge considers: ``*.csv`` except the reserved names."""
    name = F.col("file_name")
    return files.where(name.endswith(".csv") & ~name.isin(RESERVED_RESULT_NAMES))


def check_widths(files: DataFrame, width: int = RESULT_WIDTH) -> DataFrame:
    """Per file: line count, first-line width, greatest width and acceptance.

    A file is accepted when its first line has exactly ``width`` fields and
    no later line has more; an empty file is rejected.  Keeps ``_lines``
    (the split text) for the merge.  Files are dealt out first, as one Parquet
    row group may hold very many of them.
    """
    split = candidate_files(files).repartition("file_name").select(
        "file_name", "saved_at", _lines(F.col("content")).alias("_lines"))
    widths = split.select("*", F.transform("_lines", _width).alias("_widths"))
    return (widths.select(
                "file_name", "saved_at", "_lines",
                F.size("_lines").cast("int").alias("lines"),
                F.try_element_at("_widths", F.lit(1)).cast("int").alias("width"),
                F.array_max("_widths").cast("int").alias("max_width"))
            .withColumn("accepted", F.coalesce((F.col("width") == width) & (F.col("max_width") <= width),
                                               F.lit(False))))


def file_order_columns(name: Column | None = None) -> list:
    """Merged order of files: stem, part number (as a number), file name."""
    name = F.col("file_name") if name is None else name
    stem = F.regexp_extract(name, r"^(.*)_part_[0-9]", 1)
    part = F.regexp_extract(name, r"^.*_part_([0-9]+)", 1)
    return [
        F.when(stem != "", stem).otherwise(F.regexp_replace(name, r"\.csv$", "")).alias("stem"),
        F.when(part != "", part.cast("decimal(38,0)")).alias("part_no"),
    ]


def parse_lines(split: DataFrame, width: int = RESULT_WIDTH) -> DataFrame:
    """Every line of files split into ``_lines``: file_name, line_no, id, metrics, saved_at.

    ``id`` is the first field as a bigint, ``metrics`` the next 90 fields,
    trimmed, as ints; short lines are padded with nulls.
    """
    exploded = split.select("file_name", "saved_at", F.posexplode("_lines").alias("_pos", "_line"))
    with_fields = exploded.select("*", F.split(F.col("_line"), ",", -1).alias("_fields"))
    texts = F.slice(F.col("_fields"), 2, width - 1)
    # In a line of digits, signs and blanks a plain cast accepts the same fields; it takes the whole array at once.
    values = F.when(F.col("_line").rlike("^[-+0-9, ]*$"), texts.try_cast("array<int>")).otherwise(F.transform(texts, lambda v: strict_int(v)))
    pad = F.array_repeat(F.lit(None).cast("int"), F.greatest(F.lit(0), F.lit(width - 1) - F.size(values)))
    return with_fields.select(
        "file_name",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        strict_int(F.element_at(F.col("_fields"), 1), "bigint").alias("id"),
        F.concat(values, pad).alias("metrics"),
        "saved_at",
    )


def merge_lines(files: DataFrame, width: int = RESULT_WIDTH) -> DataFrame:
    """Every line of an accepted file, as ``parse_lines`` gives it."""
    return parse_lines(check_widths(files, width).where("accepted"), width)


def file_starts(lines: DataFrame, *columns: Column) -> DataFrame:
    """One row a file: its lines ``_n``, the lines ``_file_off`` before it in merged order, and the aggregates ``columns``.

    The sort runs over files, not lines.  It needs several passes, so the counts are kept first.
    """
    per_file = (lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"), *columns)
                .select("*", *file_order_columns()))
    checkpoint_root(lines.sparkSession)
    return running_offset(per_file.checkpoint(), ["stem", "part_no", "file_name"], F.col("_n"), name="_file_off")


def with_merged_position(lines: DataFrame) -> DataFrame:
    """Add ``pos``: 0-based position in merged order (stem, part, file, line)."""
    return (lines.join(file_starts(lines).drop("_n"), "file_name")
            .withColumn("pos", F.col("_file_off") + F.col("line_no") - 1)
            .drop("_file_off"))


def _all_equal_no_null(a: Column, b: Column) -> Column:
    both = F.zip_with(a, b, lambda x, y: x.isNotNull() & y.isNotNull() & (x == y))
    return (F.size(a) == F.size(b)) & F.forall(both, lambda v: v)


def stale_lines(lines: DataFrame) -> DataFrame:
    """Lines whose 90 values equal the previous line's in merged order.

    A null never matches.  ``line_no_merged`` is the 1-based merged position
    plus one, counting the header of the merged file.  Neighbours are compared
    inside each file, then each file's first line with the last one of the file before it.
    """
    starts = file_starts(lines, F.min_by(F.struct("id", "line_no", "metrics"), "line_no").alias("_first"),
                         F.max_by("metrics", "line_no").alias("_end"))
    before = F.lag("metrics").over(Window.partitionBy("file_name").orderBy("line_no"))
    inside = lines.select("id", "file_name", "line_no", "metrics", before.alias("_prev")).where(_all_equal_no_null(F.col("metrics"), F.col("_prev")))
    ends = starts.select((F.col("_file_off") + F.col("_n")).alias("_file_off"), F.col("_end").alias("_prev"))
    across = starts.join(ends, "_file_off").where(_all_equal_no_null(F.col("_first.metrics"), F.col("_prev")))
    return (inside.join(starts.select("file_name", "_file_off"), "file_name").select("id", "file_name", "line_no", "_file_off")
            .unionByName(across.select("_first.id", "file_name", "_first.line_no", "_file_off"))
            .select("id", "file_name", "line_no", (F.col("_file_off") + F.col("line_no") + 1).alias("line_no_merged")))


def unsolved(pieces: DataFrame, lines: DataFrame) -> DataFrame:
    """Pieces that no line with all 90 values and a fresh read covers, each with the ``reason``.

    The reason is ``missing`` if there is no line at all, ``incomplete`` if none has all values, else ``stale``.
    """
    stale = stale_lines(lines).select("file_name", "line_no", F.lit(True).alias("stale"))
    full = F.forall("metrics", lambda v: v.isNotNull())
    covered = (lines.where("id is not null").select("file_name", "line_no", "id", full.alias("full")).join(stale, ["file_name", "line_no"], "left")
               .groupBy(F.col("id").alias("sub_id")).agg(F.max("full").alias("full"), F.max(F.col("full") & F.col("stale").isNull()).alias("good")))
    reason = F.when(F.col("good").isNull(), "missing").when(~F.col("full"), "incomplete").otherwise("stale")
    return pieces.join(covered, "sub_id", "left").where("good is null or not good").withColumn("reason", reason).drop("full", "good")


def incomplete_lines(lines: DataFrame) -> DataFrame:
    """Merged lines with fewer than 90 non-null metric values."""
    present = F.size(F.filter("metrics", lambda v: v.isNotNull())).cast("int")
    return (lines.withColumn("present", present)
            .where(F.col("present") < N_METRICS)
            .select("file_name", "line_no", "id", "present"))


def slots_of(target: str) -> set:
    return set() if target == "C" else set(target.split("_"))


def law_violations(lines: DataFrame) -> DataFrame:
    """Line values that fall when one more slot has to be solved, which no true length does.

    One row per line, colour and pair of targets of which ``larger`` has one slot more.
    """
    rules = []
    for c, colour in enumerate(COLOURS):
        for i, smaller in enumerate(TARGETS):
            for j, larger in enumerate(TARGETS):
                if slots_of(smaller) < slots_of(larger) and len(slots_of(larger)) == len(slots_of(smaller)) + 1:
                    value = [F.element_at("metrics", c * len(TARGETS) + k + 1) for k in (i, j)]
                    rules.append(F.struct(F.lit(colour).alias("colour"), F.lit(smaller).alias("smaller"), F.lit(larger).alias("larger"),
                                          value[0].alias("smaller_moves"), value[1].alias("larger_moves")))
    broken = F.filter(F.array(*rules), lambda x: x.larger_moves < x.smaller_moves)
    return lines.select("file_name", "line_no", "id", F.explode(broken).alias("r")).select("file_name", "line_no", "id", "r.*")


def length_mismatches(lines: DataFrame, exact: DataFrame) -> DataFrame:
    """Line values that can't be right for their scramble.

    ``exact`` holds true lengths (``sub_id``, ``colour``, ``target``, ``moves``) of the cross and of single slots.
    Values of several slots are only checked against the longest of these slots.
    """
    known = ["C", *SINGLE_TARGETS]
    per_id = exact.groupBy(F.col("sub_id").alias("id")).agg(*[
        F.max(F.when((F.col("colour") == c) & (F.col("target") == t), F.col("moves"))).alias(f"{c}_{t}")
        for c in COLOURS for t in known])
    checks = []
    for i, name in enumerate(METRIC_NAMES):
        colour, target = name.split("_", 1)
        least = [F.col(f"{colour}_{t}") for t in known if t == target or t in slots_of(target)]
        checks.append(F.struct(F.lit(name).alias("metric"), F.element_at("metrics", i + 1).alias("reported"),
                               (least[0] if len(least) == 1 else F.greatest(*least)).alias("expected"),
                               F.lit(target in known).alias("fixed")))
    wrong = F.filter(F.array(*checks), lambda x: (x.reported < x.expected) | (x.fixed & (x.reported > x.expected)))
    return (lines.join(per_id, "id").select("file_name", "line_no", "id", F.explode(wrong).alias("r"))
            .select("file_name", "line_no", "id", "r.metric", "r.reported", "r.expected"))


def missing_columns(files: DataFrame, merged_name: str = "cross.csv") -> DataFrame:
    """Columns of the final table that neither the export nor an earlier merged file's header has.

    Without such a file there are no rows; of several, the one saved last counts.
    """
    newest = (files.where(F.col("file_name") == merged_name)
              .groupBy("file_name").agg(F.max(F.struct("saved_at", "content")).alias("f")))
    header = F.split(F.element_at(F.split(F.coalesce("f.content", F.lit("")), "\r?\n"), 1), ",")
    names = F.transform(header, lambda n: F.regexp_replace(n, r"^\s+|\s+$", ""))
    declared = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("column"))
                         for i, c in enumerate([*EXPORT_COLUMNS, *METRIC_NAMES], 1) if c not in EXPORT_COLUMNS[1:]])
    return (newest.select(names.alias("names"))
            .select(F.explode(F.filter(declared, lambda d: ~F.array_contains("names", d.column))).alias("d")).select("d.*"))


def repeated_downloads(files: DataFrame) -> DataFrame:
    """Files whose non-empty content also belongs to an earlier-saved file.

    Contents are compared by their SHA-256 and length, so no text is shuffled.
    """
    f = files.where(F.length("content") > 0).select(
        "file_name", "saved_at", F.sha2("content", 256).alias("_hash"), F.length("content").alias("_length"))
    first = f.groupBy("_hash", "_length").agg(F.min(F.struct("saved_at", "file_name")).alias("_first"))
    return (f.join(first, ["_hash", "_length"])
            .where(F.col("file_name") != F.col("_first.file_name"))
            .select("file_name", F.col("_first.file_name").alias("first_file")))


def output_changes(files: DataFrame, merged_name: str = "cross.csv") -> DataFrame:
    """What a new merge of all files would change in the earlier merged output.

    One row per id that isn't the same in both: ``added`` (only new), ``removed`` (only earlier) or
    ``changed``, with the number of ``differing`` values.  The earlier output is the file ``merged_name``
    without its header; of several lines of an id its last one counts, and among new lines the one
    saved last.  Lines without an id are left out.
    """
    earlier = parse_lines(files.where(F.col("file_name") == merged_name).select("file_name", "saved_at", _lines(F.col("content")).alias("_lines")))
    old = (earlier.where("line_no > 1 and id is not null").groupBy("id")
           .agg(F.max_by("metrics", F.struct("saved_at", "line_no")).alias("old")))
    new = (merge_lines(files).where("id is not null").groupBy("id")
           .agg(F.max_by("metrics", F.struct("saved_at", "line_no", "file_name")).alias("new")))
    differing = F.size(F.filter(F.zip_with("old", "new", lambda a, b: ~a.eqNullSafe(b)), lambda d: d))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (old.join(new, "id", "full").select("id", change.alias("change"), F.when(change == "changed", differing).alias("differing"))
            .where("differing is null or differing > 0"))


def part_layout(lines: DataFrame, rows: int = PART_ROWS) -> DataFrame:
    """Assign merged lines to write-back parts of at most ``rows`` lines per stem.

    Lines are numbered per stem from 0 in merged order; part n = number div
    rows + 1.  Adds file_name (``stem_part_n.csv``), line_no and the CSV text.
    """
    positioned = with_merged_position(lines)
    stem_start = positioned.groupBy("stem").agg(F.min("pos").alias("_stem_start"))
    k = F.col("pos") - F.col("_stem_start")
    text = F.concat_ws(",", F.coalesce(F.col("id").cast("string"), F.lit("")),
                       F.array_join(F.transform("metrics", lambda v: F.coalesce(v.cast("string"), F.lit(""))), ","))
    return (positioned.join(stem_start, "stem")
            .select(
                F.concat(F.col("stem"), F.lit("_part_"), (F.floor(k / rows) + 1).cast("string"), F.lit(".csv")).alias("out_file"),
                (k % rows + 1).cast("int").alias("out_line"),
                "id", text.alias("text"), "pos"))


def write_parts(layout: DataFrame, out_dir: str) -> None:
    """Write one headerless CSV text per part, lines in order.

    Each part is a partition folder ``out_file=<name>`` holding one file.
    """
    (layout.repartition("out_file").sortWithinPartitions("out_file", "out_line")
     .select("out_file", "text")
     .write.mode("errorifexists").partitionBy("out_file").text(out_dir))
