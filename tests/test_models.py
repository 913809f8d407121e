"""Behaviour clustering and the volume forecast."""

from __future__ import annotations

import numpy as np
import pandas as pd

from applause.plans.reactions import reaction_volume_forecast
from tests.helpers import assert_same_rows, counted


def test_reaction_volume_forecast(spark, odd):
    c = counted(odd)
    c["h"] = (c["event_time"].astype("int64") // 3_600_000_000_000).astype("int64")
    hourly = c.groupby(["emoji_type", "h"], dropna=False).size()
    h0, h1 = int(c["h"].min()), int(c["h"].max())
    rows = []
    for e in c["emoji_type"].drop_duplicates():
        sub = hourly[[(pd.isna(x) and pd.isna(e)) or x == e for x in hourly.index.get_level_values(0)]]
        counts = {int(h): int(n) for (_, h), n in sub.items()}
        targets = sorted({h for h in counts} | {h + 1 for h in counts} | {h1 + 1})
        for h in targets:
            if h <= h0:
                continue

            def seasonal(x):
                days = min(7, (x - h0) // 24)
                if days <= 0:
                    return None
                return sum(counts.get(x - 24 * k, 0) for k in range(1, 8)) / days

            s, ps, pn = seasonal(h), seasonal(h - 1), counts.get(h - 1, 0)
            ratio = (pn + 1) / (ps + 1) if ps is not None else 1.0
            fc = s * ratio if s is not None else float(pn)
            actual = counts.get(h, 0) if h <= h1 else None
            rows.append((None if pd.isna(e) else e, pd.Timestamp(h * 3600, unit="s"), fc, actual))
    exp = pd.DataFrame(rows, columns=["emoji_type", "hour_start", "forecast", "actual"])
    got = reaction_volume_forecast(spark, odd).toPandas()
    got["actual"] = got["actual"].astype(object).where(got["actual"].notna(), None)
    assert_same_rows(got, exp, ["emoji_type", "hour_start", "forecast", "actual"], tol=1e-9)
    to_come = got[got["hour_start"] == pd.Timestamp((h1 + 1) * 3600, unit="s")]
    assert len(to_come) == c["emoji_type"].nunique(dropna=False)
