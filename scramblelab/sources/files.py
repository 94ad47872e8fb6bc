"""CSV and text file formats around the jobs.

* The export as headed CSV, every text cell quoted, multi-line cells intact.
* Work files: headerless ``id,scramble`` lines, one file per chunk.
* The enriched table as headed 98-column CSV, loaded by position.

Multi-line CSV cannot be split inside a file, so it is read with
``multiLine``; convert such files to Parquet once and keep working there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import strip
from ..schema import ENRICHED_FLAT_SCHEMA, EXPORT_COLUMNS, EXPORT_TEXT_SCHEMA, METRIC_NAMES
from . import store

# Read-side null marker: an unquoted empty field is null, a quoted "" stays an
# empty string (the parser reports the two apart only when they differ).
NULL_MARK = "\u0000"


def write_export_csv(export: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header; doubled quotes inside quoted text; nulls empty and unquoted, empty text quoted."""
    (export.select(*EXPORT_COLUMNS).write.mode("errorifexists")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("emptyValue", '""').option("lineSep", "\n")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def _read_headed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Bind the fields of a headed CSV by position to ``schema``; fail on any bad row.

    Fields are read as text first, so an unquoted empty field (null) and a
    quoted empty string stay apart; then each is cast to its declared type
    with ANSI casts, so a value that does not fit fails the whole load, as
    does a row with the wrong number of fields.
    """
    raw = (spark.read.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
           .option("header", True).option("enforceSchema", True)
           .option("quote", '"').option("escape", '"').option("multiLine", True)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("emptyValue", "").option("nullValue", NULL_MARK).option("mode", "FAILFAST").csv(path))

    def typed(f):
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            return c.alias(f.name)
        return F.when(c == "", F.lit(None)).otherwise(c).cast(f.dataType).alias(f.name)

    return raw.select(*[typed(f) for f in schema.fields])


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the headed export CSV with the declared schema (id as text), no inference."""
    return _read_headed_csv(spark, path, EXPORT_TEXT_SCHEMA)


def write_work_files(work: DataFrame, path: str) -> None:
    """One headerless ``sub_id,work_text`` text file per chunk, lines in order.

    A chunk holds at most 10,000 lines, so one task writes each chunk; the
    file is then named ``part_<label>.txt``.  No file is written for an
    empty chunk.
    """
    line = F.concat_ws(",", F.col("sub_id").cast("string"), F.coalesce(F.col("work_text"), F.lit("")))
    (work.select("chunk", "line_no", line.alias("value"))
     .repartition("chunk").sortWithinPartitions("chunk", "line_no")
     .select("chunk", "value")
     .write.mode("errorifexists").partitionBy("chunk").text(path))
    store.name_single_files(work.sparkSession, path, "chunk", "part_{}.txt")


def read_work_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Read work text files line by line: stem, id and scramble.

    Lines are trimmed and blank ones dropped; the line splits once at the
    first comma and both fields are trimmed.  A line with no comma gives a
    null id and the whole line as scramble.
    """
    raw = (spark.read.option("recursiveFileLookup", recursive).text(path)
           .select(F.col("value"), F.col("_metadata.file_name").alias("_file")))
    line = strip(F.col("value"))
    has_comma = line.contains(",")
    return (raw.withColumn("_line", line).where(F.length("_line") > 0)
            .select(
                F.regexp_replace("_file", r"\.[^.]*$", "").alias("stem"),
                F.when(has_comma, strip(F.substring_index("_line", ",", 1))).alias("id"),
                F.when(has_comma, strip(F.regexp_extract("_line", r"^[^,]*,(.*)$", 1)))
                 .otherwise(F.col("_line")).alias("scramble"),
            ))


def flatten_enriched(enriched: DataFrame) -> DataFrame:
    """The 98 flat columns: eight metadata columns, then one column per metric."""
    return enriched.select(
        *EXPORT_COLUMNS,
        *[F.element_at("metrics", i + 1).alias(n) for i, n in enumerate(METRIC_NAMES)],
    )


def write_enriched_csv(enriched: DataFrame, path: str, line_sep: str = "\r\n") -> None:
    """Headed CSV of the flat enriched table; nulls as empty fields."""
    (flatten_enriched(enriched).write.mode("errorifexists")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", '""')
     .option("lineSep", line_sep).csv(path))


def read_enriched_csv(spark: SparkSession, path: str) -> DataFrame:
    """The enriched table from its headed CSV with 98 fields; fail on any bad row."""
    flat = _read_headed_csv(spark, path, ENRICHED_FLAT_SCHEMA)
    values = F.array(*[F.col(n) for n in METRIC_NAMES])
    # A row written from null metrics has 90 empty fields; it reads back as null.
    metrics = F.when(F.exists(values, lambda v: v.isNotNull()), values)
    return flat.select(*EXPORT_COLUMNS, metrics.alias("metrics"))


def load_enriched_table(spark: SparkSession, csv_path: str, table_root: str) -> DataFrame:
    """Replace the enriched table with the rows of a CSV load, atomically.

    The load is written as a new table version; a malformed row fails the
    write, so no commit marker appears and the previous version stays current.
    """
    version = store.write_version(read_enriched_csv(spark, csv_path), table_root)
    return spark.read.parquet(version)
