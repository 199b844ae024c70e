"""Comparing a Spark result with rows from another engine, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duck_rows(tables_dir: str, sql: str, tables: tuple[str, ...] = ("report_rows", "report_files")) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL with each table registered as a view of its Parquet file."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected_cols: list[str], expected_rows: list[tuple]) -> None:
    """The Spark frame holds exactly the expected multiset of rows (doubles to 1e-6)."""
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    got = normalized([tuple(r) for r in spark_df.collect()])
    want = normalized(expected_rows)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
