"""Compare a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["ad_campaigns", "tenant_usage", "deals", "hockey_shots", "orders", "customer", "pitch_log", "games", "players", "teams", "venues", "game_feeds", "concession_orders",
          "prospect_updates", "slot_plays", "quake_events", "embeddings", "documents", "pages"]


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is None else v.tz_convert("UTC").tz_localize(None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) is None else \
            pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    return v


def _eq(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_eq(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return str(a) == str(b)


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for _, r in df.iterrows()]


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(spark_df, sql: str, base_dir: str, ordered: bool = False, tol: float = 1e-6):
    """Assert a Spark DataFrame equals the DuckDB result of ``sql`` (as a bag, or in order)."""
    got_pd = spark_df.toPandas()
    want_pd = duck(base_dir, sql)
    cols = list(got_pd.columns)
    assert cols == list(want_pd.columns), (cols, list(want_pd.columns))
    got, want = rows(got_pd, cols), rows(want_pd, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert all(_eq(x, y, tol) for x, y in zip(g, w)), f"row {i}: {g} != {w}"
