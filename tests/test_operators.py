"""The distributed sequence operators against direct per-key computations."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from applause.operators.quantiles import exact_quantiles
from applause.operators.ranking import top_k
from tests.helpers import assert_same_rows

T0 = dt.datetime(2025, 5, 5, 0, 0, 0)


def _events(n=400, keys=("a", "b", "hot"), seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        k = "hot" if rnd.random() < 0.5 else rnd.choice(keys)
        t = T0 + dt.timedelta(seconds=rnd.choice([0, 5, 20, 21, 40, 300, 3600]) * rnd.random() * 10)
        rows.append((k, i, t, rnd.randint(0, 100)))
    # Odd rows: repeated times, a key of its own, exact gap boundaries.
    rows += [("edge", 1000, T0, 1), ("edge", 1001, T0 + dt.timedelta(seconds=20), 2),
             ("edge", 1002, T0 + dt.timedelta(seconds=40, microseconds=1), 3),
             ("edge", 1003, T0 + dt.timedelta(seconds=40, microseconds=1), 4)]
    return rows


def test_exact_quantiles_inverted_cdf(spark):
    rnd = np.random.default_rng(5)
    rows = [("g", int(v)) for v in rnd.integers(0, 50, 501)] + [("h", 7), ("h", None), ("one", 3)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = exact_quantiles(df, ["k"], "v", {"p50": 0.5, "p99": 0.99}).toPandas()
    for k, g in pd.DataFrame(rows, columns=["k", "v"]).dropna().groupby("k"):
        vals = np.sort(g["v"].to_numpy())
        row = got[got["k"] == k].iloc[0]
        for name, q in (("p50", 0.5), ("p99", 0.99)):
            assert row[name] == vals[max(int(np.ceil(q * len(vals))), 1) - 1]


def test_top_k_matches_full_sort(spark):
    rnd = random.Random(11)
    rows = [(d, f"u{rnd.randint(0, 60)}", rnd.randint(1, 5)) for d in range(3) for _ in range(200)]
    df = spark.createDataFrame(rows, "d int, u string, n long").groupBy("d", "u").agg(F.sum("n").alias("n"))
    got = top_k(df, ["d"], [F.col("n").desc(), F.col("u").asc()], 10).toPandas()
    pdf = df.toPandas().sort_values(["d", "n", "u"], ascending=[True, False, True])
    pdf["rank"] = pdf.groupby("d").cumcount() + 1
    assert_same_rows(got, pdf[pdf["rank"] <= 10], ["d", "rank", "u", "n"])


def test_exact_quantiles_many_rounds_and_hot_group(spark):
    rnd = np.random.default_rng(9)
    hot = [("hot", int(v)) for v in rnd.integers(-10**12, 10**12, 3000)]
    rows = hot + [("dup", 5)] * 7 + [("neg", -3), ("neg", -1), ("neg", -2)] + [(None, 1), (None, 9)]
    df = spark.createDataFrame(rows, "k string, v long")
    fr = {"p01": 0.01, "p50": 0.5, "p99": 0.99, "p100": 1.0}
    got = exact_quantiles(df, ["k"], "v", fr, buckets=4).toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "v"])
    for k, g in pdf.groupby("k", dropna=False):
        vals = np.sort(g["v"].to_numpy())
        row = got[got["k"].isna()].iloc[0] if pd.isna(k) else got[got["k"] == k].iloc[0]
        for name, q in fr.items():
            assert row[name] == vals[max(int(np.ceil(q * len(vals))), 1) - 1], (k, name)
