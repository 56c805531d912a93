"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("fixes", "pois", "fix_files", "mbr_lines", "dump_lines")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both give the same multiset of rows, else a short report."""
    cols, expected = rows_of_sql(con, sql)
    if list(cols) != list(spark_df.columns):
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = rows_of_spark(spark_df)
    a, b = Counter(got), Counter(expected)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return f"spark {len(got)} rows, sql {len(expected)} rows; only spark {only_spark}; only sql {only_sql}"
