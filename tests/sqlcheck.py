"""Run reference SQL in DuckDB over Parquet tables and compare with Spark rows."""

from __future__ import annotations

import math

import duckdb

TABLES = ("posts", "users", "events", "customer", "posts_xml", "users_xml")


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _key(row: tuple) -> tuple:
    return tuple((v is None, "" if v is None else (repr(v) if isinstance(v, float) else v)) for v in row)


def same_bag(left: list[tuple], right: list[tuple]) -> bool:
    """Equal as multisets of rows; doubles must match exactly (NaN equal to NaN)."""
    if len(left) != len(right):
        return False
    for a, b in zip(sorted(left, key=_key), sorted(right, key=_key)):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y):
                continue
            if x != y or type(x) is not type(y) and not (
                isinstance(x, (int, float)) and isinstance(y, (int, float))
            ):
                return False
    return True


def first_difference(left: list[tuple], right: list[tuple]) -> str:
    ls, rs = sorted(left, key=_key), sorted(right, key=_key)
    only_l = [r for r in ls if r not in rs][:5]
    only_r = [r for r in rs if r not in ls][:5]
    return f"{len(left)} vs {len(right)} rows; only spark: {only_l}; only sql: {only_r}"
