"""Ingest that survives restarts, late files and tables stored as folders."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from scramblelab.operators import results as res
from scramblelab.plans import grid, results, streams
from scramblelab.schema import GRID_COLUMNS
from scramblelab.sources import files, store
from scramblelab.sources.tables import scan_export

FILES = "file_name string, content string, saved_at timestamp"


def made_up_file(name, ids, value, day):
    """A solver result file invented for the test: one line an id, all 90 values equal."""
    return name, "".join(f"{i}{f',{value}' * 90}\n" for i in ids), dt.datetime(2026, 3, day)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture
def folder_tables(spark, tmp_path):
    """Tables kept as folders of part files."""
    rows = [made_up_file(f"s_part_{n}.csv", range(n * 10, n * 10 + 5), n, n) for n in range(1, 7)]
    spark.createDataFrame(rows, FILES).repartition(3).write.parquet(f"{tmp_path}/result_files.parquet")
    return str(tmp_path)


def test_stream_reads_folders_and_goes_on(spark, folder_tables, small_dir):
    first = streams.stream_result_files(spark, folder_tables)
    assert first.count() == 30 and same(first, results.merged_lines(spark, folder_tables).select(*first.columns))
    assert streams.stream_result_files(spark, small_dir).count() > 0  # another input has its own progress
    late = [made_up_file("late_part_1.csv", [7, 8], 3, 1)]
    spark.createDataFrame(late, FILES).write.mode("append").parquet(f"{folder_tables}/result_files.parquet")
    assert streams.stream_result_files(spark, folder_tables).count() == 32
    assert streams.stream_result_files(spark, folder_tables).count() == 32


def test_rejected_files_go_on_record(spark, tmp_path):
    when = dt.datetime(2026, 3, 1)
    rows = [made_up_file("good_part_1.csv", [1, 2], 3, 1), ("short_part_1.csv", "1,2,3\n", when), ("empty_part_1.csv", "", when)]
    spark.createDataFrame(rows, FILES).write.parquet(f"{tmp_path}/result_files.parquet")
    for _ in range(2):
        assert streams.stream_result_files(spark, str(tmp_path)).count() == 2
        found = [(r.file_name, r.width, r.accepted) for r in streams.ingested_files(spark, str(tmp_path)).collect()]
        assert sorted(found, key=str) == [("empty_part_1.csv", None, False), ("good_part_1.csv", 91, True), ("short_part_1.csv", 3, False)]


def test_written_parts_keep_their_names(spark, tmp_path):
    rows = [made_up_file("a [x]_part_1.csv", range(2500), 3, 1)]
    spark.createDataFrame(rows, FILES).write.parquet(f"{tmp_path}/result_files.parquet")
    written = results.write_result_parts(spark, str(tmp_path), f"{tmp_path}/out").groupBy("file_name").count().collect()
    assert {tuple(r) for r in written} == {("a [x]_part_1.csv", 2000), ("a [x]_part_2.csv", 500)}
    for name, n in written:
        with open(tmp_path / "out" / "files" / name) as f:
            assert [line.split(",")[0] for line in f] == [str(i + (2000 if n == 500 else 0)) for i in range(n)]


def test_batch_that_stopped_before_its_commit_is_written_again(spark, tmp_path):
    root = str(tmp_path / "batches")
    spark.range(3).write.parquet(f"{root}/v={0:020d}-stopped")
    assert store.read_batches(spark, root) is None
    for _ in range(2):
        store.write_batch(spark.range(5), root, 0)
    assert store.read_batches(spark, root).count() == 5


def test_grid_stream_equals_batch(spark, small_dir):
    streamed = streams.stream_grid_reads(spark, small_dir)
    assert same(streamed, grid.latest_complete_grid(spark, small_dir).select(*streamed.columns))


def test_grid_stream_goes_on_with_unfinished_reads(spark, tmp_path):
    """Made-up reads whose cells arrive in several runs, the newer read first."""
    def cells(scramble, read, value, rows, minute):
        when = dt.datetime(2026, 3, 1, 10, minute)
        return [(scramble, read, c, r, str(value), when) for c in GRID_COLUMNS for r in rows]

    def arrive(rows):
        spark.createDataFrame(rows, streams.GRID_SCHEMA).write.mode("append").parquet(f"{tmp_path}/grid_reads.parquet")
        return {r.scramble_id: (r.read_no, set(r.metrics)) for r in streams.stream_grid_reads(spark, str(tmp_path)).collect()}

    assert arrive(cells(1, 2, 5, range(1, 9), 2) + cells(2, 1, 4, range(1, 16), 1)) == {2: (1, {4})}
    assert arrive(cells(1, 1, 9, range(1, 16), 1)) == {1: (1, {9}), 2: (1, {4})}
    for _ in range(2):
        assert arrive(cells(1, 2, 5, range(9, 16), 2)) == {1: (2, {5}), 2: (1, {4})}
    assert arrive(cells(2, 1, "-", [3], 5)) == {1: (2, {5})}
    streamed = streams.stream_grid_reads(spark, str(tmp_path))
    assert same(streamed, grid.latest_complete_grid(spark, str(tmp_path)).select(*streamed.columns))


def test_upsert_takes_late_files_and_new_scrambles(spark, small_dir, tmp_path):
    export = scan_export(spark, small_dir).where("event_id = '333'")
    ids = [r.id * 1000 + 1 for r in export.select("id").distinct().orderBy("id").limit(20).collect()]
    tables, root = str(tmp_path / "tables"), str(tmp_path / "scored")
    export.where(F.col("id") < ids[10] // 1000).write.parquet(f"{tables}/scramble_export.parquet")
    steps = [[made_up_file("a_part_2.csv", ids[:8], 9, 20)], [made_up_file("a_part_1.csv", ids[4:15], 5, 2)],
             [made_up_file("b_part_1.csv", ids[:2], 4, 20)]]
    for n, rows in enumerate(steps):
        spark.createDataFrame(rows, FILES).write.mode("append").parquet(f"{tables}/result_files.parquet")
        if n == 1:
            export.where(F.col("id") >= ids[10] // 1000).write.mode("append").parquet(f"{tables}/scramble_export.parquet")
        found = results.upsert_scored_table(spark, tables, root)
        assert same(found, results.scored(spark, tables))
    values = {r.id: r.metrics[0] for r in found.where("metrics is not null").collect()}
    assert [values.get(i) for i in ids[:16]] == [4, 4] + [9] * 6 + [5] * 7 + [None]


def test_export_csv_keeps_empty_texts_and_nulls_apart(spark, data_root, tmp_path):
    export = scan_export(spark, os.path.join(data_root, "odd"))
    assert export.where("scramble = ''").count() and export.where("scramble is null").count()
    files.write_export_csv(export, str(tmp_path / "csv"))
    assert same(files.read_export_csv(spark, str(tmp_path / "csv")), export.withColumn("id", F.col("id").cast("string")))
