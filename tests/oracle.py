"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = ["calendar", "listings", "prices", "valuations", "reports", "dividends", "index_prices", "ticks",
          "limit_orders", "order_feed", "funds", "fund_trades", "customer", "orders", "lineitem", "part",
          "embeddings", "documents", "client_snapshots", "strategy_logs"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def rows_equal(got, want, rel: float = 1e-6, abs_tol: float = 1e-9) -> tuple[bool, str]:
    g = sorted([tuple(_norm(v) for v in r) for r in got], key=_key)
    w = sorted([tuple(_norm(v) for v in r) for r in want], key=_key)
    if len(g) != len(w):
        return False, f"row counts differ: {len(g)} vs {len(w)}"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False, f"{a} != {b}"
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{a} != {b}"
            elif x != y:
                return False, f"{a} != {b}"
    return True, ""


def check(df, root: str, sql: str, rel: float = 1e-6, allow_empty: bool = False):
    """Assert the DataFrame equals the statement's result, columns by position."""
    got = [tuple(r) for r in df.collect()]
    want = duck(root).execute(sql).fetchall()
    ok, msg = rows_equal(got, want, rel)
    assert ok, msg
    assert got or allow_empty, "empty result"
    if got and len(got[0]) > 2:
        # Not all NULL: some value column carries data.
        assert any(v is not None for r in got for v in r[2:]), "all values NULL"
