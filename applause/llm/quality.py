"""Quality rules: fixed limits, then robust multivariate outliers.

A document fails the fixed limits when it is very short or mostly repeats
itself. The others are compared with documents of the same language and source:
a minimum-covariance-determinant (MCD) estimate gives each group its centre and
covariance from the half that lies closest together, so junk cannot widen the
norm it is judged by. Each estimate runs from several starts and keeps the one of
least determinant. Documents far out by Mahalanobis distance are rejected.
All judged statistics are shares or averages, so none grows with the text and a
long document is not rejected for its length.

Everything runs as column expressions and grouped sums. What passes between
steps is one row per group, so a group holding most of the corpus is still
summed by all tasks.

Defined cases: a null text has no words and fails; null languages and sources
form groups of their own. A group under ``min_group`` rows is held against its
whole language, and a language under ``min_group`` rows against all documents,
however few. Only where these are under ``LEAST_ROWS``, too few to show a norm, do
the fixed limits alone apply. Rows are judged one by one, so repeated rows get the same verdict. Only ``doc_id``, ``text``,
``lang`` and ``source`` are read; other columns do not matter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from applause.llm.storage import numbered, stored
from applause.llm.text import WORD, full_text, words

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8

#: The judged statistics, with the least spread each is given. A group whose
#: documents are all alike would otherwise reject the first that differs at all.
FEATURES = {"word_length": 0.1, "symbols": 0.3, "repetition": 0.15, "lines": 0.15}
#: Median of the chi-squared distribution with one degree of freedom per feature.
CHI2_MEDIAN = 3.357
#: Squared distance beyond which a document is an outlier. For normal data that
#: is one in 10**20; text statistics have longer tails, and clean text must stay.
CUTOFF = 100.0
#: With fewer rows there is no norm to be far from.
LEAST_ROWS = 20
#: Estimates begin at the medians, and at the means of so many small samples of rows.
SAMPLED_STARTS, SAMPLE_SHARE = 2, 10


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the word, symbol and repetition counts of each text."""
    found = docs.select("doc_id", "lang", "source", full_text(F.col("text")).alias("text"), words(F.col("text")).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    counted = found.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        _window_hashes("words").alias("windows"),
    )
    # Most texts repeat no window; only the others have theirs put in order.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = counted.withColumns(
        {
            "n_lines": F.size("lines").cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "ordered": F.when(repeats, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
        }
    )

    def twice(x: Column, at: Column) -> Column:
        before, after = F.get("ordered", at - 1)["h"], F.get("ordered", at + 1)["h"]
        return F.coalesce(x["h"] == before, F.lit(False)) | F.coalesce(x["h"] == after, F.lit(False))

    starts = ordered.withColumn("starts", F.array_sort(F.transform(F.filter("ordered", twice), lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    return starts.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _window_hashes(name: str) -> Column:
    """A 64-bit hash for each run of ``WINDOW`` words; compared within one text only."""
    last = F.size(name) - WINDOW + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(name, i, WINDOW)))).otherwise(
        F.array().cast("array<bigint>")
    )


def judge(docs: DataFrame, cutoff: float = CUTOFF, min_group: int = 100, steps: int = 3) -> DataFrame:
    """Statistics and verdict for each document.

    Adds ``base_failed`` (the fixed limits), ``distance`` (squared, null when
    not judged) and ``kept``. ``steps`` counts the concentration steps that
    follow the starting estimate from medians and quartiles.
    """
    stats = stored(text_statistics(docs), "statistics").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    )
    grouped = _with_groups(stats, min_group)
    judged = grouped.filter(~F.col("base_failed")).select(F.explode("norms").alias("group"), *FEATURES)
    fit = stored(_from_medians(judged).unionByName(_from_samples(judged)), "groups")
    for _ in range(steps):
        fit = _concentrate(judged, fit)
    fit = _tightest(fit)
    scale = _distances(judged, fit).groupBy("group").agg(F.percentile_approx("distance", 0.5).alias("middle"), F.count("*").alias("n"))
    # The central half is too narrow a measure of the whole; its median distance says by how much.
    final = stored(fit.join(scale, "group"), "groups")
    scaled = F.when(
        ~F.col("base_failed") & (F.col("n") >= LEAST_ROWS), F.col("distance") * CHI2_MEDIAN / F.greatest("middle", F.lit(CHI2_MEDIAN / 2))
    )
    return _distances(grouped, final, "left").withColumn("distance", scaled).select(
        *stats.columns, "distance", (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)).alias("kept")
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    rows = numbered(docs)
    judged = judge(rows.select(F.col("row").alias("doc_id"), "doc.text", "doc.lang", "doc.source"))
    rejected = judged.filter(~F.col("kept")).select(F.col("doc_id").alias("row"))
    return rows.join(stored(rejected, "rejected"), "row", "left_anti").select("doc.*")


def _with_groups(stats: DataFrame, min_group: int) -> DataFrame:
    """Add the features, the ``group`` each row is judged by and the ``norms`` it helps to estimate."""
    n = F.greatest("n_words", F.lit(1)).cast("double")
    language = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("null"))
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))
    own = F.to_json(F.array(language, source))
    ready = stats.withColumns(
        {
            "own_group": own,
            "language": language,
            "word_length": F.log((F.col("word_chars") + 1) / n),
            "symbols": F.log1p(100 * F.col("n_symbols") / n),
            "repetition": F.asin(F.sqrt(F.least(F.col("n_repeat_words") / n, F.lit(1.0)))),
            "lines": F.asin(F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)))),
        }
    )
    sizes = ready.filter(~F.col("base_failed")).groupBy("own_group", "language").agg(F.count("*").alias("rows"))
    # One row per language and source from here on.
    same, everything = Window.partitionBy("language"), F.lit("all")
    group = (
        F.when(F.col("rows") >= min_group, F.col("own_group"))
        .when(F.sum("rows").over(same) >= min_group, F.col("language"))
        .otherwise(everything)
    )
    chosen = sizes.withColumn("group", group).withColumns(
        {
            "by_language": F.max(F.col("group") == F.col("language")).over(same),
            "by_all": F.max(F.col("group") == everything).over(Window.partitionBy()),
        }
    )
    norms = F.array_compact(
        F.array(
            F.when(F.col("group") == F.col("own_group"), F.col("own_group")),
            F.when(F.col("by_language"), F.col("language")),
            F.when(F.col("by_all"), everything),
        )
    )
    return ready.join(stored(chosen.select("own_group", "group", norms.alias("norms")), "sizes"), "own_group", "left")


def _from_medians(rows: DataFrame) -> DataFrame:
    """Centre each group at its medians, with a diagonal spread from its quartiles."""
    quartiles = rows.groupBy("group").agg(*(F.percentile_approx(x, [0.25, 0.5, 0.75]).alias(x) for x in FEATURES))
    names = list(FEATURES)
    return quartiles.select(
        "group",
        F.lit(0).alias("start"),
        *(F.col(x)[1].alias(f"mean_{x}") for x in names),
        *(
            (F.greatest((F.col(x)[2] - F.col(x)[0]) / 1.349, F.lit(FEATURES[x])) if x == y else F.lit(0.0)).alias(f"root_{x}_{y}")
            for i, x in enumerate(names)
            for y in names[: i + 1]
        ),
    )


def _from_samples(rows: DataFrame) -> DataFrame:
    """Further starting estimates of each group, each from a small hashed sample of its rows."""
    start = F.pmod(F.xxhash64(*FEATURES), F.lit(SAMPLE_SHARE)).cast("int") + 1
    return _moments(rows.withColumn("start", start).filter(F.col("start") <= SAMPLED_STARTS))


def _moments(rows: DataFrame) -> DataFrame:
    """Centre and root of the covariance of the rows of each group and start."""
    names = list(FEATURES)
    pairs = [(x, y) for i, x in enumerate(names) for y in names[: i + 1]]
    moments = rows.groupBy("group", "start").agg(
        *(F.avg(x).alias(f"mean_{x}") for x in names), *(F.covar_pop(x, y).alias(f"cov_{x}_{y}") for x, y in pairs)
    )
    return _with_roots(moments, names).select("group", "start", *(f"mean_{x}" for x in names), *(f"root_{x}_{y}" for x, y in pairs))


def _tightest(fit: DataFrame) -> DataFrame:
    """Of each group's estimates, the one whose covariance has the least determinant."""
    size = reduce(lambda a, b: a + b, (F.log(f"root_{x}_{x}") for x in FEATURES))
    best = F.row_number().over(Window.partitionBy("group").orderBy(size, "start"))
    return stored(fit.withColumn("place", best).filter(F.col("place") == 1).drop("place", "start"), "groups")


def _concentrate(rows: DataFrame, fit: DataFrame) -> DataFrame:
    """Estimate each group anew from the half of its rows nearest to the last estimate."""
    near = _distances(rows, fit)
    middle = near.groupBy("group", "start").agg(F.percentile_approx("distance", 0.5).alias("middle"))
    half = near.join(stored(middle, "middles"), ["group", "start"]).filter(F.col("distance") <= F.col("middle"))
    return stored(_moments(half), "groups")


def _with_roots(moments: DataFrame, names: list[str]) -> DataFrame:
    """Add the lower Cholesky root of each group's covariance, one column per entry."""
    for i, x in enumerate(names):
        for j, y in enumerate(names[: i + 1]):
            rest = reduce(lambda a, b: a + b, (F.col(f"root_{x}_{z}") * F.col(f"root_{y}_{z}") for z in names[:j]), F.lit(0.0))
            left = F.col(f"cov_{x}_{y}") - rest
            least = F.lit(FEATURES[x] ** 2)
            root = F.sqrt(F.greatest(left + least, least)) if i == j else left / F.col(f"root_{y}_{y}")
            moments = moments.withColumn(f"root_{x}_{y}", root)
    return moments


def _distances(rows: DataFrame, fit: DataFrame, how: str = "inner") -> DataFrame:
    """Add the squared Mahalanobis ``distance`` of each row to its group's centre."""
    near, names = rows.join(fit, "group", how), list(FEATURES)
    for i, x in enumerate(names):
        rest = reduce(lambda a, b: a + b, (F.col(f"root_{x}_{z}") * F.col(f"step_{z}") for z in names[:i]), F.lit(0.0))
        near = near.withColumn(f"step_{x}", (F.col(x) - F.col(f"mean_{x}") - rest) / F.col(f"root_{x}_{x}"))
    return near.withColumn("distance", reduce(lambda a, b: a + b, (F.pow(f"step_{x}", F.lit(2)) for x in names)))
