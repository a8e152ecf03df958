"""Quality rules whose cutoffs keep the share of falsely rejected texts limited.

Each rule rejects texts that have too much of something: symbols, repeated
lines, repeated phrases, capitals. How much is too much is decided on labelled
texts. For every stratum and rule, cutoffs are tested from the mildest to the
strictest against the hypothesis that they reject more than the allowed share
of good texts, with the exact binomial probability. Testing stops at the first
cutoff that fails, so the sequence needs no correction of its own; the level is
divided by the number of strata and rules (Bonferroni). With the probability
``1 - error``, all chosen cutoffs together then reject at most
``max_false_rejection`` of the good texts of every stratum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcheck.llm.tables import WORD, stored

_SPACE = r"[\x20\x09-\x0D]+"
#: Shares that rules compare, in SQL, by name.
RULES = {
    "symbols": "try_divide(n_symbols, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_phrases": "try_divide(n_repeat_words, n_words)",
    "capitals": "try_divide(n_capitals, word_chars)",
}
BROADCAST_STRATA = 20_000


def _words_in_repeats(windows: str) -> Column:
    """Words inside three-word windows found more than once.

    ``windows`` is a column of sorted ``(hash, start)``, so equal windows are neighbours.
    """

    def repeats(window: Column, at: Column) -> Column:
        before, after = F.get(windows, at - 1)["hash"], F.get(windows, at + 1)["hash"]
        return before.eqNullSafe(window["hash"]) | after.eqNullSafe(window["hash"])

    words = F.transform(
        F.filter(windows, repeats), lambda w: F.sequence(w["start"], w["start"] + 2)
    )
    return F.size(F.array_distinct(F.flatten(words)))


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the counts of every whole text that the rules use.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (such lines equal to an
    earlier one), ``n_repeat_words`` (words in three-word windows found twice
    or more) and ``n_capitals``. A NULL or empty text counts 0 throughout.
    Columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    windows = F.when(
        F.size("__words") >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size("__words") - 3),
            lambda i: F.xxhash64(F.get("__words", i), F.get("__words", i + 1), F.get("__words", i + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    in_order = F.sort_array(
        F.transform("__windows", lambda h, i: F.struct(h.alias("hash"), i.alias("start")))
    )
    counted = (
        df.withColumn("__words", F.array_remove(F.split(whole, _SPACE), ""))
        .withColumn("__lines", lines)
        .withColumn("__windows", windows)
        .withColumn(
            "__sorted",
            F.when(F.size(F.array_distinct("__windows")) < F.size("__windows"), in_order),
        )
        .withColumn("n_words", F.size("__words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("__words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long"))
        .withColumn("n_lines", F.size("__lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
        .withColumn("n_repeat_words", F.when(F.col("__sorted").isNull(), 0).otherwise(_words_in_repeats("__sorted")).cast("long"))
        .withColumn(
            "n_capitals", F.length(F.regexp_replace(whole, r"[^\p{Lu}]+", "")).cast("long")
        )
    )
    return counted.drop("__words", "__lines", "__windows", "__sorted")


def binomial_tail(successes: Column, trials: Column, share: float) -> Column:
    """P(X <= successes) for X binomial with ``trials`` and ``share``, exactly.

    Computed from the last term and the ratios of the terms before it, so that
    large numbers of trials don't underflow.
    """
    start = F.struct((trials * F.log1p(F.lit(-share))).alias("last"), F.lit(1.0).alias("sum"))

    def add(done: Column, k: Column) -> Column:
        ratio = (trials - k + 1) / k * F.lit(share / (1 - share))
        return F.struct((done["last"] + F.log(ratio)).alias("last"), (1 + done["sum"] / ratio).alias("sum"))

    terms = F.when(successes > 0, F.sequence(F.lit(1).cast("long"), successes)).otherwise(
        F.array().cast("array<bigint>")
    )
    return F.aggregate(terms, start, add, lambda done: F.exp(done["last"] + F.log(done["sum"])))


def _levels() -> Column:
    """Each rule's percentage as a whole number from 0 to 100, in the order of RULES."""
    return F.array(
        *[F.coalesce(F.floor(100 * F.least(F.lit(1.0), F.expr(share))), F.lit(0)).cast("int") for share in RULES.values()]
    )


def choose_cutoffs(
    labelled: DataFrame, stratum: str, good: str, max_false_rejection: float = 0.03, error: float = 0.05
) -> DataFrame:
    """``(stratum, cutoffs)``: the percentages from which each rule rejects.

    ``labelled`` has the counts of ``measure`` and ``good`` (1 or 0). Of the
    cutoffs that pass the tests, the one is taken that rejects the most bad
    texts less good ones. Where none passes, because the labels are too few or
    the rule separates nothing, the cutoff is NULL and the rule rejects nothing.
    """
    levels = labelled.select(
        F.col(stratum).alias("stratum"), F.col(good).alias("good"), F.posexplode(_levels()).alias("rule", "level")
    )
    found = levels.groupBy("stratum", "rule", "level").agg(
        F.count(F.when(F.col("good") == 1, 1)).alias("good"), F.count(F.when(F.col("good") == 0, 1)).alias("bad")
    )
    grid = found.select("stratum", "rule").distinct().select(
        "stratum", "rule", F.explode(F.sequence(F.lit(0), F.lit(100))).alias("level"),
        F.lit(0).alias("good"), F.lit(0).alias("bad"),
    )
    own = Window.partitionBy("stratum", "rule")
    stricter = own.orderBy(F.desc("level"))
    tests = (
        found.unionByName(grid)
        .groupBy("stratum", "rule", "level")
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        .withColumn("all_good", F.sum("good").over(own))
        .withColumn("good_lost", F.sum("good").over(stricter))
        .withColumn("bad_found", F.sum("bad").over(stricter))
        .filter("level > 0")
        .withColumn("series", F.count(F.lit(1)).over(Window.partitionBy()) / 100)
    )
    share = max_false_rejection / len(RULES)
    # Above the expected count the probability is large; the test fails without its sum.
    passes = F.when(
        F.col("good_lost") <= F.col("all_good") * share,
        binomial_tail(F.col("good_lost"), F.col("all_good"), share) <= error / F.col("series"),
    ).otherwise(False)
    gain = F.col("bad_found") - F.col("good_lost")
    best = (
        tests.withColumn("passes", F.min(passes).over(stricter))
        .groupBy("stratum", "rule")
        .agg(F.max_by("level", F.when(F.col("passes") & (gain > 0), F.struct(gain, "level"))).alias("cutoff"))
    )
    return best.groupBy("stratum").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rule", "cutoff"))), lambda r: r["cutoff"]).alias("cutoffs")
    )


def judge(
    df: DataFrame, labels: DataFrame, key: str, stratum: str, text: str = "text", good: str = "quality", **risk
) -> DataFrame:
    """``key``, the counts of ``measure``, ``base_failed`` and ``kept`` for every record.

    ``base_failed``: under 50 words, or over half of the words in repeated
    phrases. Others are kept unless a rule rejects them in their stratum (NULL
    is a stratum too). ``labels`` has ``key`` and ``good``; labels of unknown
    records are ignored.
    """
    counts = stored(measure(df.select(key, F.col(stratum).alias("stratum"), text), text).drop(text), "measures")
    labelled = counts.join(labels.select(key, F.col(good).alias("good")).dropna(), key)
    cutoffs = stored(choose_cutoffs(labelled, "stratum", "good", **risk), "cutoffs").withColumnRenamed(
        "stratum", "__stratum"
    )
    cutoffs = F.broadcast(cutoffs) if cutoffs.count() <= BROADCAST_STRATA else cutoffs
    rejected = F.exists(
        F.arrays_zip(_levels().alias("level"), F.col("cutoffs").alias("cutoff")),
        lambda r: F.coalesce(r["level"] >= r["cutoff"], F.lit(False)),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        counts.join(cutoffs, F.col("stratum").eqNullSafe(F.col("__stratum")), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(rejected, F.lit(False)))
        .drop("__stratum", "cutoffs", "stratum")
    )
