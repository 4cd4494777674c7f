"""Helpers of the tests: data folders, DuckDB views over them, and bags of rows that can be compared."""

from __future__ import annotations

import os
from pathlib import Path


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck(sql: str, data_dir: str) -> list[tuple]:
    import duckdb
    con = duckdb.connect()
    for p in Path(data_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


def norm(v):
    """Comparable form of a cell: maps as sorted items, lists as tuples."""
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def bag(rows) -> list:
    from collections import Counter
    c = Counter(tuple(norm(x) for x in r) for r in rows)
    return sorted(c.items(), key=repr)
