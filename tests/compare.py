"""Order-insensitive comparison of a Spark result with a DuckDB query stating the expected result."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb
import pandas as pd

TABLES = [
    "cardholders", "terminals", "payments", "training_history", "payment_messages", "landed_lines",
    "terminal_watch", "client_watch", "scored_docs", "events",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return int(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalised(data: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in data]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def mismatch(sdf, tables_dir: str, sql: str) -> str | None:
    """None when equal as multisets (floats to 9 significant digits), else a short report."""
    cols = sdf.columns
    got = normalised([tuple(r) for r in sdf.collect()])
    ref_cols, ref_data = duckdb_rows(tables_dir, sql)
    lower = {c.lower(): i for i, c in enumerate(ref_cols)}
    missing = [c for c in cols if c.lower() not in lower]
    if missing:
        return f"columns missing from the expected result: {missing}"
    order = [lower[c.lower()] for c in cols]
    want = normalised([tuple(r[i] for i in order) for r in ref_data])
    if got == want:
        return None
    gs, ws = set(got), set(want)
    extra = [r for r in got if r not in ws][:3]
    lost = [r for r in want if r not in gs][:3]
    return f"rows spark={len(got)} expected={len(want)}; only spark: {extra}; only expected: {lost}"
