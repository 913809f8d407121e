"""Brute-force views of the tables in pandas, and frame comparison."""

from __future__ import annotations

import math

import pandas as pd
import pyarrow.parquet as pq

from tests import bruteforce as bf


def table(root: str, name: str) -> pd.DataFrame:
    t = pq.read_table(f"{root}/{name}.parquet")
    df = t.to_pandas()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return df


def typed(root: str) -> pd.DataFrame:
    """Every distinct topic record decoded by the plain-Python rules."""
    t = table(root, "reaction_topic").drop_duplicates(["partition", "offset"])
    rows = []
    for p, o, ts, v in zip(t["partition"], t["offset"], t["timestamp"], t["value"]):
        state, u, e, tt = bf.decode(v)
        rows.append((p, o, ts, state, u, e, tt, bf.event_time(tt), v))
    out = pd.DataFrame(
        rows,
        columns=["partition", "offset", "create_time", "state", "user_id", "emoji_type", "timestamp_text", "event_time", "value"],
    )
    out["event_time"] = pd.to_datetime(out["event_time"])
    return out


def counted(root: str) -> pd.DataFrame:
    t = typed(root)
    return t[(t["state"] != "malformed") & t["event_time"].notna()].copy()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (bytes, str)):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v)) else None for v in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(got, expected, columns: list[str], tol: float = 1e-9) -> None:
    """Compare two frames (pandas, or Spark via toPandas) as multisets of rows."""
    if not isinstance(got, pd.DataFrame):
        got = got.toPandas()
    g = sorted(rows_of(got, columns), key=_key)
    e = sorted(rows_of(expected, columns), key=_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                else:
                    assert abs(x - y) <= tol * max(1.0, abs(y)), (a, b)
            else:
                assert x == y, (a, b)
