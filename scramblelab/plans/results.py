"""Result-file jobs: merge, audit, attach to metadata, score tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import enrich, quality
from ..operators import prepare as prep
from ..operators import results as res
from ..operators.ordering import running_offset
from ..schema import META_COLUMNS
from ..session import fresh_dir
from ..sources import files as files_io
from ..sources import store
from ..sources.tables import scan_result_files
from . import prepare as prep_plans
from . import scoring

MERGED_COLUMNS = ["file_name", "line_no", "id", "metrics"]


def merged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of accepted result files (with saved_at, for latest-wins rules)."""
    return res.merge_lines(scan_result_files(spark, tables_dir))


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written once, for jobs that read it several times."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def check_result_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candidate result file with its width and whether the merge accepts it."""
    return res.check_widths(scan_result_files(spark, tables_dir)).select(
        "file_name", "lines", "width", "max_width", "accepted")


def merge_result_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge accepted result files into one metrics table and write it.

    Writes ``files/`` (each file's width and accepted flag) and ``merged/``
    (one row per accepted line); returns the merged table read back.
    """
    out = out_dir or fresh_dir(spark, "merged")
    files = scan_result_files(spark, tables_dir)
    res.check_widths(files).select("file_name", "lines", "width", "max_width", "accepted") \
        .write.mode("errorifexists").parquet(f"{out}/files")
    res.merge_lines(files).write.mode("errorifexists").parquet(f"{out}/merged")
    return spark.read.parquet(f"{out}/merged").select(*MERGED_COLUMNS)


def audit_stale_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines repeating the previous line's 90 values, in merged order."""
    return res.stale_lines(merged_lines(spark, tables_dir))


def result_law_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Solver values that fall when one more slot has to be solved."""
    return res.law_violations(merged_lines(spark, tables_dir))


def result_length_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Solver values that differ from, or are below, the exact lengths of their scramble."""
    lines = merged_lines(spark, tables_dir)
    solved = scoring.work_pieces(spark, tables_dir).join(lines.select(F.col("id").alias("sub_id")), "sub_id", "left_semi")
    return res.length_mismatches(lines, scoring.exact_lengths(spark, solved))


def missing_final_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared columns that the final table would lack with the earlier merged output."""
    return res.missing_columns(scan_result_files(spark, tables_dir))


def merged_output_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scrambles that a new merge would add to the earlier merged output, remove from it or change."""
    return res.output_changes(scan_result_files(spark, tables_dir))


def incomplete_result_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged lines lacking one of their 90 integer values."""
    return res.incomplete_lines(merged_lines(spark, tables_dir))


def repeated_result_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result files whose content an earlier-saved file already holds."""
    return res.repeated_downloads(scan_result_files(spark, tables_dir))


def write_result_parts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write merged lines back as headerless parts of at most 2,000 lines per stem."""
    out = out_dir or fresh_dir(spark, "parts")
    layout = res.part_layout(merged_lines(spark, tables_dir))
    staged = f"{out}/layout"
    layout.write.mode("errorifexists").parquet(staged)
    layout = spark.read.parquet(staged)
    res.write_parts(layout, f"{out}/files")
    store.name_single_files(spark, f"{out}/files", "out_file", "{}")
    return layout.select(F.col("out_file").alias("file_name"), F.col("out_line").alias("line_no"), "id")


def compare_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single scrambles versus merged solver lines: both counts and whether they agree."""
    return quality.row_count_check(prep_plans.pieces(spark, tables_dir), merged_lines(spark, tables_dir))


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every single scramble with its latest metrics, or null metrics."""
    return enrich.attach_by_id(prep_plans.pieces(spark, tables_dir), merged_lines(spark, tables_dir))


def attach_results_by_id(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 98-column enriched table, written with its two mismatch lists.

    Writes ``unscored/`` (scramble ids with no metrics), ``orphans/`` (metric
    ids with no scramble) and ``enriched/``; returns the enriched table.
    """
    out = out_dir or fresh_dir(spark, "enriched")
    p = prep_plans.pieces(spark, tables_dir)
    lines = merged_lines(spark, tables_dir)
    enrich.unmatched_pieces(p, lines).write.mode("errorifexists").parquet(f"{out}/unscored")
    enrich.orphan_metric_ids(p, lines).write.mode("errorifexists").parquet(f"{out}/orphans")
    enrich.attach_by_id(p, lines).write.mode("errorifexists").parquet(f"{out}/enriched")
    return spark.read.parquet(f"{out}/enriched")


def attach_results_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The positional merge: i-th scramble by sub_id with the i-th merged line.

    Numbering takes several passes, so the scrambles and the lines are written once before it.
    """
    out = fresh_dir(spark, "position")
    p = running_offset(written(prep_plans.pieces(spark, tables_dir), f"{out}/pieces"), ["sub_id"], name="pos")
    lines = res.with_merged_position(written(merged_lines(spark, tables_dir), f"{out}/lines"))
    return enrich.attach_by_position(None, lines, p)


def scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched table with the 26 best-of values (as five small arrays)."""
    return enriched(spark, tables_dir).transform(enrich.add_best_of)


def build_scored_table(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Build the scored table and replace the stored one as a whole.

    The new table is written as a fresh version under ``table_root`` and
    becomes current only once fully written.
    """
    root = table_root or fresh_dir(spark, "scored")
    path = store.write_version(scored(spark, tables_dir), root)
    return spark.read.parquet(path)


def unscored_scrambles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work pieces no accepted solver line covers yet, with chunk and line."""
    w = prep_plans.work(spark, tables_dir)
    ids = merged_lines(spark, tables_dir).where(F.col("id").isNotNull()).select(F.col("id").alias("sub_id"))
    return w.join(ids, "sub_id", "left_anti").select("sub_id", "chunk", "line_no")


def prepare_rescore_chunks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """New solver work for every single scramble whose results are missing, incomplete or stale.

    Writes ``chunks/``, one headerless ``id,scramble`` file for each 10,000 scrambles, and returns the rows written.
    The result lines are parsed once, into ``lines/``, and then compared, checked and counted.
    """
    out = out_dir or fresh_dir(spark, "rescore")
    lines = written(merged_lines(spark, tables_dir), f"{out}/lines")
    found = res.unsolved(prep_plans.pieces(spark, tables_dir), lines)
    found.transform(prep.with_work_text).write.mode("errorifexists").parquet(f"{out}/found")
    spark.read.parquet(f"{out}/found").transform(prep.assign_chunks).write.mode("errorifexists").parquet(f"{out}/work")
    work = spark.read.parquet(f"{out}/work")
    files_io.write_work_files(work, f"{out}/chunks")
    return work.select("chunk", "line_no", "sub_id", "work_text", "reason")


def chunk_result_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per work chunk: pieces, pieces with results, and the covered share."""
    from ..functions.numeric import round_ratio_half_up
    w = prep_plans.work(spark, tables_dir)
    ids = (merged_lines(spark, tables_dir).where(F.col("id").isNotNull())
           .select(F.col("id").alias("sub_id")).distinct().withColumn("_hit", F.lit(1)))
    return (w.join(ids, "sub_id", "left").groupBy("chunk")
            .agg(F.count(F.lit(1)).cast("int").alias("lines"),
                 F.count("_hit").cast("int").alias("scored"))
            .withColumn("share", round_ratio_half_up(F.col("scored"), F.col("lines"), 4)))


__all__ = [
    "check_result_widths", "merge_result_files", "audit_stale_results", "incomplete_result_rows",
    "repeated_result_downloads", "write_result_parts", "compare_row_counts", "attach_results_by_id",
    "attach_results_by_position", "build_scored_table", "unscored_scrambles", "chunk_result_coverage",
    "META_COLUMNS",
]


SOURCE = "struct<saved_at:timestamp,line_no:int,file_name:string>"


def merge_scored_batch(current: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge new lines into the scored table by id.

    A row's metrics are replaced when there is a line for its id that is newer by
    (saved_at, line_no, file_name) than the line the row came from, the rule of the
    full build; ids with no metadata are ignored, and no id is ever duplicated.
    Applying the same lines twice gives the same table.
    """
    source = F.struct("saved_at", "line_no", "file_name")
    newest = (lines.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.max_by("metrics", source).alias("_metrics"), F.max(source).alias("_newest")))
    newer = F.col("_newest").isNotNull() & (F.col("_src").isNull() | (F.col("_newest") > F.col("_src")))
    return current.join(newest, "id", "left").select(
        "id", "scramble", *META_COLUMNS,
        F.when(newer, F.col("_metrics")).otherwise(F.col("metrics")).alias("metrics"),
        F.when(newer, F.col("_newest")).otherwise(F.col("_src")).alias("_src"))


def upsert_scored_table(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Bring the scored table up to date with the result files that it doesn't hold yet.

    Each run takes every single scramble of the export, new ones included, keeps the
    metrics that the table has, and merges the lines of all files whose names aren't
    recorded as applied, however late they were saved.  The table is committed first
    and the names after it; a run that stops in between applies those files again,
    which changes nothing.  The table equals the one built from all files at once.
    """
    root = table_root or fresh_dir(spark, "upsert")
    files, applied = scan_result_files(spark, tables_dir), store.read_batches(spark, f"{root}/applied")
    fresh = files if applied is None else files.join(applied, "file_name", "left_anti")
    current = store.read_current(spark, f"{root}/table")
    pieces = prep_plans.pieces(spark, tables_dir).select(F.col("sub_id").alias("id"), "scramble", *META_COLUMNS)
    if current is None:
        held = pieces.withColumn("metrics", F.lit(None).cast("array<int>")).withColumn("_src", F.lit(None).cast(SOURCE))
    else:
        held = pieces.join(current.select("id", "metrics", "_src"), "id", "left")
    store.write_version(merge_scored_batch(held, res.merge_lines(fresh)), f"{root}/table")
    store.write_version(fresh.select("file_name"), f"{root}/applied")
    return (store.read_current(spark, f"{root}/table")
            .select("id", "scramble", *META_COLUMNS, "metrics").transform(enrich.add_best_of))


def load_enriched_csv(spark: SparkSession, csv_path: str, table_root: str) -> DataFrame:
    """Bulk-load the enriched table from headed CSV, replacing the stored one atomically."""
    return files_io.load_enriched_table(spark, csv_path, table_root)
