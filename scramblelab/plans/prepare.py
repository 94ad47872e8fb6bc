"""Preparation jobs: export -> single scrambles -> solver work chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import prepare as prep
from ..operators import quality
from ..schema import EXPORT_COLUMNS, META_COLUMNS
from ..session import fresh_dir, store_dir
from ..sources import files, store
from ..sources.tables import scan_export


def pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single scrambles of solved events, re-keyed (internal, with the export id)."""
    return prep.split_scrambles(scan_export(spark, tables_dir))


def split_scramble_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multi-blind rows exploded into single scrambles, each re-keyed by sub_id."""
    return pieces(spark, tables_dir).select("sub_id", "sub_index", "scramble", *META_COLUMNS)


def work(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece with its chunk, line number and rewritten work text."""
    return prep.work_chunks(scan_export(spark, tables_dir))


def prepare_work_chunks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepare solver work and write it.

    Writes ``metadata/`` (the split 8-column table keyed by sub_id, original
    piece text kept) and ``chunks/chunk=<label>/`` (one headerless
    ``id,scramble`` text file per chunk).  Returns the work rows read back
    from the written metadata and chunk layout.
    """
    out = out_dir or fresh_dir(spark, "work")
    w = work(spark, tables_dir)
    staged = f"{out}/work"
    (w.select("chunk", "line_no", "sub_id", "work_text", "id", "sub_index", "scramble", *META_COLUMNS)
     .write.mode("errorifexists").parquet(staged))
    w = spark.read.parquet(staged)
    (w.select(F.col("sub_id").alias("id"), "scramble", *META_COLUMNS)
     .write.mode("errorifexists").parquet(f"{out}/metadata"))
    files.write_work_files(w, f"{out}/chunks")
    return w.select("chunk", "line_no", "sub_id", "work_text")


def normalize_wide_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every single scramble rewritten with plain face turns."""
    return (pieces(spark, tables_dir).transform(prep.with_work_text)
            .select("sub_id", "work_text"))


def tokenize_scrambles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move tokens of every single scramble: face, wide flag and quarter turns."""
    from ..functions.text import move_tokens, token_turns
    p = pieces(spark, tables_dir)
    t = p.select("sub_id", F.posexplode(move_tokens(F.col("scramble"))).alias("pos", "tok"))
    return t.select("sub_id", F.col("pos").cast("int").alias("pos"),
                    F.substring("tok", 1, 1).alias("face"),
                    F.col("tok").contains("w").alias("wide"),
                    token_turns(F.col("tok")).cast("int").alias("turns"))


def incremental_export_extract(spark: SparkSession, tables_dir: str, last_id: int = 5_000_000,
                               state_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Export rows of solved events above the committed id bound; then advance it.

    The bound lives in ``state_dir/bound``.  It is written only after the
    extract has been written, so a failed run leaves it unchanged and a
    rerun yields the same rows; the next run starts above the new bound.
    """
    state = state_dir or fresh_dir(spark, "extract-state")
    saved = store.read_text_file(spark, f"{state}/bound")
    bound = int(saved.strip()) if saved and saved.strip() else last_id
    rows = (scan_export(spark, tables_dir).transform(prep.filter_after_id, bound)
            .transform(prep.filter_events).transform(prep.drop_repeated_rows))
    out = out_dir or fresh_dir(spark, "extract")
    rows.write.mode("errorifexists").parquet(out)
    written = spark.read.parquet(out).select(*EXPORT_COLUMNS)
    top = written.agg(F.max("id")).first()[0]
    if top is not None:
        store.write_text_file(spark, f"{state}/bound", str(top))
    return written


def prepare_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row counting what preparation read, split and wrote."""
    ex = scan_export(spark, tables_dir)
    solved = ex.transform(prep.filter_events).transform(prep.drop_repeated_rows)
    p = pieces(spark, tables_dir)
    a = ex.agg(F.count(F.lit(1)).alias("rows_read"))
    b = solved.agg(F.count(F.lit(1)).alias("rows_solved"),
                   F.count_if(F.col("event_id") == "333mbf").alias("multi_rows"))
    c = p.agg(F.count(F.lit(1)).alias("pieces"),
              F.count_if(F.col("scramble").isNull() | (F.col("scramble") == "")).alias("empty_pieces"),
              F.ceil(F.count(F.lit(1)) / F.lit(prep.CHUNK_ROWS)).cast("int").alias("chunks"))
    return a.crossJoin(b).crossJoin(c).select(
        F.col("rows_read").cast("long"), F.col("rows_solved").cast("long"), F.col("multi_rows").cast("long"),
        F.col("pieces").cast("long"), F.col("empty_pieces").cast("long"), "chunks")


def duplicate_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows occurring more than once, with their number of copies."""
    return quality.repeated_rows(scan_export(spark, tables_dir))


def export_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows breaking the target table's id and width rules."""
    return quality.constraint_violations(scan_export(spark, tables_dir))


# DuckDB SQL over the raw table, stating what ``duplicate_export_rows`` returns.
DUPLICATE_EXPORT_ROWS_SQL = """
SELECT id, count(*)::BIGINT AS copies
FROM scramble_export
GROUP BY id, scramble, competition_id, event_id, round_type_id, group_id, is_extra, scramble_num
HAVING count(*) > 1
"""

# DuckDB SQL stating what ``export_constraint_violations`` returns.
EXPORT_CONSTRAINT_VIOLATIONS_SQL = """
SELECT DISTINCT id, rule FROM (
    SELECT id, 'id_null' AS rule FROM scramble_export WHERE id IS NULL
    UNION ALL SELECT id, 'id_negative' FROM scramble_export WHERE id < 0
    UNION ALL SELECT id, 'id_repeated' FROM scramble_export WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    UNION ALL SELECT id, 'competition_id_too_long' FROM scramble_export WHERE length(competition_id) > 32
    UNION ALL SELECT id, 'event_id_too_long' FROM scramble_export WHERE length(event_id) > 6
    UNION ALL SELECT id, 'round_type_id_too_long' FROM scramble_export WHERE length(round_type_id) > 1
    UNION ALL SELECT id, 'group_id_too_long' FROM scramble_export WHERE length(group_id) > 3
)
"""
