"""Helpers comparing a Spark frame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb


PROJECT_TABLES = ("members", "birthdays", "member_lines", "birthday_lines", "member_update_lines", "member_persons")


def duckdb_rows(sql: str, data_dir: str, tables=PROJECT_TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    return ("v", v)


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def same_rows(actual: list[tuple], expected: list[tuple], ordered=False) -> tuple[bool, str]:
    """Equal as multisets; with ``ordered`` (a tuple of column positions, or True for
    whole rows) the sequence of those columns must also match."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if ordered:
        keys = range(len(a[0]) if a else 0) if ordered is True else ordered
        seq_a = [tuple(r[i] for i in keys) for r in a]
        seq_e = [tuple(r[i] for i in keys) for r in e]
        if seq_a != seq_e:
            first = next((i for i, (x, y) in enumerate(zip(seq_a, seq_e)) if x != y), min(len(a), len(e)))
            return False, f"order differs at row {first}: {seq_a[first:first + 3]} vs {seq_e[first:first + 3]}"
    a, e = sorted(a, key=_key), sorted(e, key=_key)
    if a == e:
        return True, ""
    extra = [r for r in a if r not in e][:5]
    missing = [r for r in e if r not in a][:5]
    return False, f"{len(a)} vs {len(e)} rows; unexpected {extra}; missing {missing}"
