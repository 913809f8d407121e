"""Collapse logged chat snapshots and render the rest as training text.

Chat services often log a conversation again after every turn, so the log holds
each prefix as a conversation of its own. Every turn is hashed with its position;
running sums of these hashes identify each prefix of a conversation. One that
ends where a longer one passes through the same prefix is dropped by an anti
join, and of equal ones the smallest id stays.

Prefixes and endings are reduced to distinct ones before they meet, so an
opening shared by a third of all conversations is one row. Texts are shuffled
once, for the conversations that stay.

Defined cases: lines repeated in full count once; turns order by ``turn`` (null
first), then role and text; a null text is empty, a null role is ``user``; lines
without ``conv_id`` belong to no conversation and are left out. Markers within a
text are broken up, so no text can open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from applause.llm.storage import stored
from applause.llm.text import full_text

START, END = "<|im_start|>", "<|im_end|>"
#: Hashes are cut to so many bits, which leaves room to add up millions of turns.
LANE = 1 << 40


def _turns(conversations: DataFrame) -> DataFrame:
    return conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), full_text(F.col("text")).alias("text")
    )


def _text_hashes(text: str = "text") -> list[Column]:
    return [F.xxhash64(text), F.xxhash64(text, F.lit(1))]


def maximal(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``n_snapshots`` (equal logs merged into it) of conversations that prefix no longer one."""
    lines = _turns(conversations).select("conv_id", "turn", "role", F.array(*_text_hashes()).alias("said")).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "said")
    placed = lines.withColumn("at", F.row_number().over(order))
    own = placed.withColumns({f"h{i}": F.pmod(F.xxhash64("at", "role", F.col("said")[i]), F.lit(LANE)) for i in (0, 1)})
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("conv_id")
    prefixes = stored(
        own.select(
            "conv_id",
            "at",
            F.sum("h0").over(so_far).alias("p0"),
            F.sum("h1").over(so_far).alias("p1"),
            F.count("*").over(whole).alias("n_turns"),
        ),
        "prefixes",
    )
    key = ["at", "p0", "p1"]
    ends = prefixes.filter(F.col("at") == F.col("n_turns")).groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_snapshots")
    )
    passed = prefixes.filter(F.col("at") < F.col("n_turns")).select(*key).distinct()
    return ends.join(passed, key, "left_anti").select("conv_id", F.col("at").cast("long").alias("n_turns"), "n_snapshots")


def render(conversations: DataFrame) -> DataFrame:
    """One row per maximal conversation, with its turns rendered as ``text``."""
    kept = stored(maximal(conversations), "maximal")
    lines = _turns(conversations).join(kept.select("conv_id"), "conv_id", "left_semi")
    turns = F.array_sort(F.collect_set(F.struct("turn", "role", "text")))

    def quoted(x: Column) -> Column:
        return F.regexp_replace(x, r"<\|(?=im_(start|end)\|>)", "< |")

    def turn(x: Column) -> Column:
        return F.concat(F.lit(START), quoted(x["role"]), F.lit("\n"), quoted(x["text"]), F.lit(END + "\n"))

    whole = lines.groupBy("conv_id").agg(turns.alias("turns"))
    return whole.join(kept, "conv_id").select("conv_id", "n_turns", "n_snapshots", F.array_join(F.transform("turns", turn), "").alias("text"))
