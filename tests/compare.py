"""Comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "loan_applications", "loan_intake_raw", "application_messages", "repayments",
    "servicing_events", "borrowers", "sentiment_lexicon", "risk_coefficients",
]


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A comparable plain value: UTC ISO text for instants, 'NaN' for NaN."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def close(a, b, rel: float, abs_: float) -> bool:
    if a == b:
        return True
    num = (int, float)
    if isinstance(a, num) and isinstance(b, num) and not isinstance(a, bool) and not isinstance(b, bool):
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return False


def _key(row: tuple):
    out = []
    for x in row:
        if isinstance(x, float):
            x = round(x, 6)
        out.append((x is None, type(x).__name__, str(x) if isinstance(x, tuple) else x))
    return tuple(out)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(v) for v in r) for r in cur.fetchall()]


def assert_same_rows(got_cols, got, exp_cols, exp, rel: float = 1e-9, abs_: float = 1e-9) -> int:
    assert list(got_cols) == list(exp_cols), (list(got_cols), list(exp_cols))
    g, e = sorted(got, key=_key), sorted(exp, key=_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    bad = [(x, y) for x, y in zip(g, e) if not close(x, y, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
    return len(g)


def assert_same(spark_df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-9) -> int:
    """Assert the Spark DataFrame equals the DuckDB query, as bags of rows."""
    gc, g = spark_rows(spark_df)
    ec, e = duck_rows(con, sql)
    return assert_same_rows(gc, g, ec, e, rel, abs_)
