"""Queries that SQL can state exactly, compared with DuckDB running that SQL on the same tables."""

import math
import os

import duckdb
import pytest

from ledgerloom.plans import delivery_reports, sequence_reports, status_reports

SQL_DIR = os.path.join(os.path.dirname(status_reports.__file__), "sql")
TABLES = ["bundles", "heads", "checkpoints", "progress", "timings", "chains"]
JOBS = {
    name: getattr(module, name)
    for module in (status_reports, sequence_reports, delivery_reports)
    for name in dir(module)
    if os.path.exists(os.path.join(SQL_DIR, f"{name}.sql"))
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def test_every_sql_file_has_a_job():
    names = {f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql")}
    assert names == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    df = JOBS[name](spark, root)
    got = _rows(tuple(r) for r in df.collect())
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        cur = con.execute(f.read())
    cols = [d[0] for d in cur.description]
    want = _rows(cur.fetchall())
    assert cols == df.columns
    assert got == want
