"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Sequence

import duckdb

TABLES = ("store_lines", "catalog_listings", "export_lines")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def close(a: tuple, b: tuple, rel: float = 1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def _sort_key(row: tuple) -> tuple:
    return tuple((str(type(v)), str(v)[:12]) for v in row)


def compare(spark_df, folder: str, sql: str, order_key: Sequence[str] = ()) -> None:
    """Assert that ``spark_df`` equals the DuckDB result of ``sql``: same
    columns and the same multiset of rows (floats to a tight tolerance).
    With ``order_key``, the rows must also come in the same sequence of
    ``order_key`` values (rows tied on the key may come in any order)."""
    cols, expected = duckdb_rows(folder, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    exp = normalise(expected)
    act = normalise([tuple(r) for r in got])
    assert len(act) == len(exp), f"{len(act)} rows, expected {len(exp)}"
    if order_key:
        idx = [cols.index(k) for k in order_key]
        for i, (x, y) in enumerate(zip(act, exp)):
            kx, ky = tuple(x[j] for j in idx), tuple(y[j] for j in idx)
            assert close(kx, ky), f"row {i}: key {kx} != {ky}"
    ca, ce = Counter(act), Counter(exp)
    if ca == ce:
        return
    # Fall back to tolerant matching of the leftovers.
    left = list((ca - ce).elements())
    right = list((ce - ca).elements())
    left.sort(key=_sort_key)
    right.sort(key=_sort_key)
    assert len(left) == len(right), (left[:3], right[:3])
    for x, y in zip(left, right):
        assert close(x, y), f"{x} != {y}"
