"""Topic-health queries against pandas versions over the decoded records."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest

from applause.plans import topic as TP
from tests import bruteforce as bf
from tests.helpers import assert_same_rows, table, typed


@pytest.fixture(scope="module")
def t(odd):
    return typed(odd)


@pytest.fixture(scope="module")
def c(t):
    return t[(t["state"] != "malformed") & t["event_time"].notna()].copy()


def test_payload_quarantine(spark, odd, t):
    bad = t[(t["state"] == "malformed") | t["event_time"].isna()].copy()
    bad["reason"] = np.where(
        bad["state"] == "malformed", "malformed", np.where(bad["timestamp_text"].isna(), "no_time", "bad_time")
    )
    bad["value_text"] = bad["value"].map(lambda v: v.decode("utf-8", "replace"))
    cols = ["partition", "offset", "create_time", "reason", "value_text"]
    assert_same_rows(TP.payload_quarantine(spark, odd), bad, cols)


def test_partition_progress(spark, odd, t):
    rows = []
    for p, g in t.groupby("partition"):
        ok = g[g["state"] != "malformed"]["event_time"].dropna()
        mx = ok.max() if len(ok) else None
        rows.append((p, len(g), g["offset"].min(), g["offset"].max(), g["offset"].max() - g["offset"].min() + 1 - len(g),
                     g["create_time"].max(), mx, None if mx is None else mx - pd.Timedelta(minutes=1)))
    e = pd.DataFrame(rows, columns=["partition", "records", "min_offset", "max_offset", "missing", "last_time", "max_event_time", "watermark"])
    assert_same_rows(TP.partition_progress(spark, odd), e, list(e.columns))


def _resends(raw: pd.DataFrame) -> set:
    out = set()
    for (p, v), g in raw.groupby(["partition", "value"]):
        g = g.sort_values("offset")
        best = None
        for o, ts in zip(g["offset"], g["timestamp"]):
            if best is not None and best >= ts - pd.Timedelta(seconds=10):
                out.add((p, o))
            best = ts if best is None else max(best, ts)
    return out


def test_dedup_resent_records(spark, odd):
    raw = table(odd, "reaction_topic").drop_duplicates(["partition", "offset"])
    resend = _resends(raw)
    keep = raw[[(p, o) not in resend for p, o in zip(raw["partition"], raw["offset"])]]
    assert_same_rows(TP.dedup_resent_records(spark, odd), keep, ["partition", "offset", "timestamp", "value"])


def time_shape(text):
    m = re.fullmatch(r"[0-9-]{10}T[0-9:]{8}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?", text)
    if not m or not re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return "other"
    fraction, zone = m.groups()
    if zone:
        return "utc_z" if zone == "Z" else "offset"
    return "naive_whole" if not fraction else "naive_micro" if len(fraction) == 7 else "naive_fraction"


def test_timestamp_shape_census(spark, odd, t):
    ok = t[t["state"] != "malformed"]
    rows = []
    for v, et in zip(ok["value"], ok["event_time"]):
        pairs = bf.parse_object(v.decode("utf-8"))
        last = {}
        for k, x in pairs:
            last[k] = x
        if "timestamp" not in last:
            shape = "absent"
        elif last["timestamp"] is None:
            shape = "null"
        elif type(last["timestamp"]) is not str:
            shape = "not_text"
        else:
            shape = time_shape(last["timestamp"])
        rows.append((shape, pd.notna(et)))
    df = pd.DataFrame(rows, columns=["shape", "ok"])
    e = df.groupby("shape").agg(records=("ok", "size"), parsed=("ok", "sum")).reset_index()
    assert_same_rows(TP.timestamp_shape_census(spark, odd), e, ["shape", "records", "parsed"])


def test_extra_key_census(spark, odd, t):
    ok = t[t["state"] != "malformed"]
    seen = {}
    for v, ct in zip(ok["value"], ok["create_time"]):
        keys = {k for k, _ in bf.parse_object(v.decode("utf-8"))} - {"user_id", "emoji_type", "timestamp"}
        for k in keys:
            n, first = seen.get(k, (0, ct))
            seen[k] = (n + 1, min(first, ct))
    e = pd.DataFrame([(k, n, f) for k, (n, f) in seen.items()], columns=["key_name", "records", "first_time"])
    assert_same_rows(TP.extra_key_census(spark, odd), e, list(e.columns))


def test_payload_size_profile(spark, odd, t):
    rows = []
    for s, g in t.groupby("state"):
        sizes = np.sort(g["value"].map(len).to_numpy())
        pick = lambda q: int(sizes[int(np.ceil(q * len(sizes))) - 1])
        rows.append((s, len(sizes), int(sizes.min()), int(sizes.max()), float(sizes.mean()), pick(0.5), pick(0.99)))
    e = pd.DataFrame(rows, columns=["state", "records", "min_bytes", "max_bytes", "mean_bytes", "p50_bytes", "p99_bytes"])
    assert_same_rows(TP.payload_size_profile(spark, odd), e, list(e.columns))


def test_ingest_lag_summary_and_quantiles(spark, odd, t):
    r = t[t["event_time"].notna()].copy()
    r["lag_s"] = (r["create_time"] - r["event_time"]).dt.total_seconds()
    r["hour_start"] = r["create_time"].dt.floor("h")
    g = r.groupby("hour_start")["lag_s"]
    e = pd.DataFrame({
        "records": g.size(), "late": g.apply(lambda s: int((s > 60).sum())), "early": g.apply(lambda s: int((s < 0).sum())),
        "min_lag_s": g.min(), "max_lag_s": g.max(), "mean_lag_s": g.mean(),
    }).reset_index()
    assert_same_rows(TP.ingest_lag_summary(spark, odd), e, list(e.columns), tol=1e-6)
    got = TP.ingest_lag_quantiles(spark, odd).toPandas()
    for row in got.itertuples(index=False):
        vals = np.sort(r[r["hour_start"] == row.hour_start]["lag_s"].to_numpy())
        assert row.records == len(vals)
        for q, v in ((0.5, row.p50_s), (0.95, row.p95_s), (0.99, row.p99_s)):
            ranks = np.nonzero(np.isclose(vals, v, rtol=0, atol=1e-9))[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - np.ceil(q * len(vals)))) <= 0.01 * len(vals) + 1e-9


def _topic_order(c):
    return c.sort_values(["create_time", "partition", "offset"]).reset_index(drop=True)


def test_late_record_audit_and_sweep(spark, odd, c):
    o = _topic_order(c)
    before = o["event_time"].cummax().shift(1)
    o["wm"] = before - pd.Timedelta(minutes=1)
    o["late"] = o["event_time"] <= o["wm"]
    o["behind"] = np.where(o["late"], (o["wm"] - o["event_time"]).dt.total_seconds(), np.nan)
    o["hour_start"] = o["create_time"].dt.floor("h")
    g = o.groupby("hour_start")
    e = pd.DataFrame({"counted": g.size(), "too_late": g["late"].sum(), "max_behind_s": g["behind"].max()}).reset_index()
    assert_same_rows(TP.late_record_audit(spark, odd), e, list(e.columns), tol=1e-6)
    rows = [(d, len(o), int((o["event_time"] <= before - pd.Timedelta(minutes=d)).sum())) for d in (1, 5, 30, 120)]
    e2 = pd.DataFrame(rows, columns=["delay_minutes", "counted", "too_late"])
    assert_same_rows(TP.lateness_sweep(spark, odd), e2, list(e2.columns))


def test_future_events_and_clock_skew(spark, odd, t, c):
    r = t[t["event_time"].notna()].copy()
    r["ahead_s"] = (r["event_time"] - r["create_time"]).dt.total_seconds()
    fut = r[r["ahead_s"] > 60]
    cols = ["partition", "offset", "create_time", "event_time", "ahead_s", "user_id", "timestamp_text"]
    assert_same_rows(TP.future_event_records(spark, odd), fut.rename(columns={}), cols, tol=1e-6)
    u = c[c["user_id"].notna()].copy()
    u["ahead_s"] = (u["event_time"] - u["create_time"]).dt.total_seconds()
    rows = []
    for uid, g in u.groupby("user_id"):
        if len(g) < 10:
            continue
        a = np.sort(g["ahead_s"].to_numpy())
        rows.append((uid, len(a), int((a > 60).sum()), a[int(np.ceil(len(a) / 2)) - 1], a.max()))
    e = pd.DataFrame(rows, columns=["user_id", "records", "ahead_records", "median_ahead_s", "max_ahead_s"])
    assert_same_rows(TP.producer_clock_skew(spark, odd), e, list(e.columns), tol=1e-6)


def test_forwardable_messages(spark, odd):
    raw = table(odd, "reaction_topic").drop_duplicates(["partition", "offset"])
    keep = []
    for p, o, ts, v in zip(raw["partition"], raw["offset"], raw["timestamp"], raw["value"]):
        try:
            pairs = bf.parse_object(v.decode("utf-8"))
        except UnicodeDecodeError:
            pairs = None
        if pairs:
            keep.append((p, o, ts))
    e = pd.DataFrame(keep, columns=["partition", "offset", "create_time"])
    assert_same_rows(TP.forwardable_messages(spark, odd), e, list(e.columns))


def test_reaction_summary_deduplicated(spark, odd):
    raw = table(odd, "reaction_topic").drop_duplicates(["partition", "offset"])
    resend = _resends(raw)
    rows = []
    for p, o, v in zip(raw["partition"], raw["offset"], raw["value"]):
        if (p, o) in resend:
            continue
        state, u, e, tt = bf.decode(v)
        et = bf.event_time(tt)
        if state != "malformed" and et is not None:
            rows.append((e, pd.Timestamp(et).floor("min")))
    d = pd.DataFrame(rows, columns=["emoji_type", "window_start"])
    e = d.groupby(["emoji_type", "window_start"], dropna=False).size().reset_index(name="count")
    e["scaled_count"] = e["count"].map(lambda n: 1.0 if n <= 1000 else n / 1000)
    assert_same_rows(TP.reaction_summary_deduplicated(spark, odd), e, list(e.columns))


