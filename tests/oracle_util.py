"""Run a query's reference SQL in DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb

TABLES = ["position_reports", "report_lines", "speed_checks", "segment_watches", "events"]


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    a = sorted((tuple(norm(v) for v in r) for r in spark_rows), key=repr)
    b = sorted((tuple(norm(v) for v in r) for r in duck_rows), key=repr)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    return False, f"{len(a)} vs {len(b)} rows; only Spark {list(sa - sb)[:3]}; only DuckDB {list(sb - sa)[:3]}"
