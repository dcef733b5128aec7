"""Compare a Spark DataFrame with a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb

TABLES = ["identity_lines", "profile_lines", "staged_records", "cipher_keys"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        return (1, round(value, 9))
    if hasattr(value, "asDict"):
        return (3, tuple(sorted((k, _norm(v)) for k, v in value.asDict().items())))
    if isinstance(value, dict):
        return (3, tuple(sorted((k, _norm(v)) for k, v in value.items())))
    if isinstance(value, (list, tuple)):
        return (2, tuple(_norm(v) for v in value))
    return (4, value)


def rows_of(df) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in df.collect())


def assert_same_rows(df, tables_dir: str, sql: str) -> int:
    got = rows_of(df)
    con = duck(tables_dir)
    expected = sorted(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())
    if got != expected:
        only_got = sorted(set(got) - set(expected))[:5]
        only_exp = sorted(set(expected) - set(got))[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"only in result: {only_got}; only expected: {only_exp}")
    return len(got)
