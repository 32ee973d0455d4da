"""Helpers comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("battle_plays", "battle_audit", "sheet_files", "published_diffs", "run_log")


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if hasattr(value, "tolist"):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo else value
    return value


def rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (v is pd.NA or v is pd.NaT) else v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, duck_df: pd.DataFrame) -> None:
    columns = list(spark_df.columns)
    assert sorted(columns) == sorted(duck_df.columns), (columns, list(duck_df.columns))
    left = rows(spark_df.toPandas(), columns)
    right = rows(duck_df, columns)
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from SQL"
    for a, b in zip(left, right):
        assert a == b, f"{a} != {b}"
