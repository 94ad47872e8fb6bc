import duckdb
import pytest

from scramblelab.plans import grid, prepare

CASES = [
    ("duplicate_export_rows", prepare.duplicate_export_rows, prepare.DUPLICATE_EXPORT_ROWS_SQL),
    ("export_constraint_violations", prepare.export_constraint_violations,
     prepare.EXPORT_CONSTRAINT_VIOLATIONS_SQL),
    ("parse_grid_cells", grid.parse_grid_cells, grid.PARSE_GRID_CELLS_SQL),
]


def _norm(rows):
    return sorted(tuple(r) for r in rows) if rows and None not in [v for r in rows for v in r] else \
        sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("name,job,sql", CASES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, name, job, sql, folder):
    path = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in ("scramble_export", "result_files", "grid_reads"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    want = _norm(con.execute(sql).fetchall())
    got = _norm([tuple(r) for r in job(spark, path).collect()])
    assert got == want
