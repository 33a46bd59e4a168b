"""Row-set comparison of Spark results with DuckDB results over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "tremorlake" / "plans" / "sql"
TABLES = ("quake_catalog", "quake_submissions", "quake_messages", "stats_requests",
          "serving_snapshot", "store_cells")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def oracle(name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    return duckdb_rows((SQL_DIR / f"{name}.sql").read_text(), data_dir)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, (bytes, bytearray, memoryview)):
        return bytes(a) == bytes(b)
    return a == b


def assert_rows_equal(spark_df, expected_cols, expected_rows, keys=None, ordered=False):
    got_cols = spark_df.columns
    assert got_cols == expected_cols, (got_cols, expected_cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected_rows), (len(got), len(expected_rows))
    if not ordered:
        idx = [got_cols.index(k) for k in (keys or got_cols)]
        got = sorted(got, key=lambda r: _sort_key([r[i] for i in idx]))
        expected_rows = sorted(expected_rows, key=lambda r: _sort_key([r[i] for i in idx]))
    for g, e in zip(got, expected_rows):
        assert len(g) == len(e)
        assert all(_same(x, y) for x, y in zip(g, e)), (g, e)
