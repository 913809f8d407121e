"""Exact order statistics per group, without gathering a group in one task.

``exact_quantiles`` returns, per group and fraction q, the smallest value v
such that at least q of the group's rows are no larger than v: the value at
rank ceil(q * n).

It narrows a value range per (group, fraction) in rounds. Each round cuts
the range into ``buckets`` equal buckets, counts the rows per bucket with a
map-side-combined aggregation, and keeps the one bucket that holds the
target rank. Counts per bucket are spread over all tasks however large a
group is, and only the small per-bucket histogram is ordered per group, so a
group holding a third of all rows costs no more than any other. Integer
values need at most four rounds with the default 65,536 buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from applause.session import shared_dir

BUCKETS = 1 << 16


def _rounds_needed(buckets: int) -> int:
    """Rounds that narrow any 64-bit range to one value with ``buckets`` per round."""
    bits = max(1, buckets.bit_length() - 1)
    return -(-64 // bits) + 1


def _match(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_rk_{k}"]) for k in keys]
    if not cond:
        cond = F.lit(True)
    return left.join(r, cond, how).drop(*[f"_rk_{k}" for k in keys])


def exact_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    fractions: dict[str, float],
    buckets: int = BUCKETS,
) -> DataFrame:
    """One row per group with a column per named fraction; NULL values are
    ignored. ``value`` must be an integral column (scale decimals first)."""
    spark = df.sparkSession
    shared_dir(spark)
    data = df.filter(F.col(value).isNotNull()).select(*keys, F.col(value).cast("long").alias("_v"))
    # The data is read once per round; cut its lineage in the shared folder.
    data = data.checkpoint(eager=True)
    stats = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    wanted = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.lit(float(q)).alias("q")) for n, q in fractions.items()]))
    state = stats.select(*keys, "_n", "_lo", "_hi", wanted.alias("_f")).select(
        *keys,
        F.col("_f.name").alias("_name"),
        F.greatest(F.ceil(F.col("_n") * F.col("_f.q")), F.lit(1)).cast("long").alias("_rank"),
        "_lo",
        "_hi",
    )
    state = state.checkpoint(eager=True)
    if buckets < 2:
        raise ValueError("buckets must be at least 2")
    for _ in range(_rounds_needed(buckets) + 1):
        open_rows = state.filter(F.col("_hi") > F.col("_lo"))
        if open_rows.limit(1).count() == 0:
            break
        done = state.filter(F.col("_hi") <= F.col("_lo"))
        width = ((F.col("_hi") - F.col("_lo")) / F.lit(buckets)).cast("long") + F.lit(1)
        active = open_rows.withColumn("_w", width)
        rows = _match(data, active, keys).filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
        hist = rows.groupBy(*keys, "_name", "_rank", "_lo", "_hi", "_w", ((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("long").alias("_b")).agg(
            F.count(F.lit(1)).alias("_c")
        )
        upto = Window.partitionBy(*keys, "_name").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
        hist = hist.withColumn("_cum", F.sum("_c").over(upto))
        hit = hist.filter((F.col("_cum") - F.col("_c") < F.col("_rank")) & (F.col("_rank") <= F.col("_cum")))
        lo = F.col("_lo") + F.col("_b") * F.col("_w")
        narrowed = hit.select(
            *keys,
            "_name",
            (F.col("_rank") - (F.col("_cum") - F.col("_c"))).alias("_rank"),
            lo.alias("_lo"),
            F.least(F.col("_hi"), lo + F.col("_w") - F.lit(1)).alias("_hi"),
        )
        state = done.unionByName(narrowed).checkpoint(eager=True)
    else:
        raise RuntimeError("quantile refinement did not converge")
    aggs = [F.max(F.when(F.col("_name") == F.lit(n), F.col("_lo"))).alias(n) for n in fractions]
    return state.groupBy(*keys).agg(*aggs)
