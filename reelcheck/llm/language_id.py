"""Language identification by words first, character n-grams for the rest.

The model holds how often each language uses each word and each character
n-gram of the texts it has learned from. A text's known words are scored by their log frequency in
every language. A word the model has not seen backs off to its longest
character n-grams that the model knows, four characters first, one last.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcheck.llm.tables import broadcast_numbers, stored, uniform

UNDETERMINED = "und"
#: Longest n-grams first: the order in which unseen words back off.
GRAM_SIZES = (4, 3, 2, 1)
_LETTERS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """The lower-cased runs of letters of a text."""
    return _LETTERS.findall((text or "").lower())


def grams_of(word: str, size: int) -> list[str]:
    """Character n-grams of a word with its two ends marked."""
    marked = f"<{word}>" if size > 1 else word
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


@dataclass
class LanguageModel:
    """Log frequencies by language: one matrix row per known word or n-gram."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    log_frequency: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the likelihood (0 to 1)."""
        counts = Counter(words_of(text))
        if not self.languages or not any(c.isalpha() for word in counts for c in word):
            return UNDETERMINED, 0.0
        rows, weights = [], []
        for word, n in counts.items():
            row = self.words.get(word)
            if row is not None:
                rows.append(row)
                weights.append(n)
                continue
            for size in GRAM_SIZES:
                known = [g for g in map(self.grams.get, grams_of(word, size)) if g is not None]
                if known:
                    rows.extend(known)
                    weights.extend([n / len(known)] * len(known))
                    break
        score = np.array(weights) @ self.log_frequency[rows] if rows else np.zeros(len(self.languages))
        best = int(np.argmax(score))
        return self.languages[best], float(1 / np.exp(np.maximum(score - score[best], -700)).sum())


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        known: dict[str, Counter] = {lang: Counter() for lang in batch["lang"].unique()}
        for text, lang in zip(batch["text"], batch["lang"]):
            known[lang].update(words_of(text))
        for lang, own in known.items():
            counts: Counter = Counter()
            for word, n in own.items():
                for size in GRAM_SIZES:
                    for gram in grams_of(word, size):
                        counts[size, gram] += n
            counts.update({(0, word): n for word, n in own.items()})
            rows = pd.DataFrame([(*entry, n) for entry, n in counts.items()], columns=["size", "gram", "n"])
            yield rows.assign(lang=lang)[["lang", "size", "gram", "n"]]


def sampled(rows: DataFrame, docs_per_language: int, seed: int) -> DataFrame:
    """At most ``docs_per_language`` distinct texts of each language, chosen by hash.

    The number of texts of a language tells below which hash about twice as many lie.
    Only those are compared and ranked, so no task sees all texts of a language.
    """
    hashed = rows.withColumn("hash", uniform(seed, "text"))
    shares = hashed.groupBy(F.col("lang").alias("of")).agg(
        (F.lit(2.0 * docs_per_language) / F.approx_count_distinct("hash")).alias("share")
    )
    order = Window.partitionBy("lang").orderBy("hash", "text")
    return (
        hashed.join(broadcast_numbers(stored(shares, "language-shares")), F.col("lang") == F.col("of"))
        .filter(F.col("hash") < F.col("share"))
        .select("lang", "text", "hash")
        .distinct()
        .withColumn("row", F.row_number().over(order))
        .filter(F.col("row") <= docs_per_language)
        .select("lang", "text")
    )


def fit(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    docs_per_language: int = 4000,
    least_share: float = 2e-6,
    seed: int = 11,
) -> LanguageModel:
    """Learn from at most ``docs_per_language`` distinct labelled texts of each language.

    The texts are chosen by hash, so reruns agree. A word, or an n-gram, is kept if in
    some language it makes up ``least_share`` of all words, or n-grams of its length,
    which bounds the model: a language has at most ``1 / least_share`` such entries.
    Words rarer than that are scored by their n-grams, and a language with few texts
    keeps all of its words. Rows without
    text or language teach nothing; without any labelled row the model knows no
    language and every prediction is ``und``. Between languages that are equally
    likely, the first by name wins.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    by_language = stored(
        sampled(rows, docs_per_language, seed)
        .repartition(F.xxhash64("text"))
        .mapInPandas(_count, "lang string, size int, gram string, n long")
        .groupBy("size", "gram", "lang")
        .agg(F.sum("n").alias("n")),
        "language-counts",
    )
    totals = by_language.groupBy("size", "lang").agg((F.sum("n") * least_share).alias("least"))
    in_some = F.max(F.col("n") >= F.col("least")).over(Window.partitionBy("size", "gram"))
    kept = (
        by_language.join(broadcast_numbers(stored(totals, "language-totals")), ["size", "lang"])
        .withColumn("kept", in_some)
        .filter("kept")
        .select("size", "gram", "lang", "n")
        .toPandas()
    )
    languages = sorted(kept["lang"].unique())
    kept["row"] = kept.groupby(["size", "gram"]).ngroup()
    entries = kept.drop_duplicates("row").sort_values("row", ignore_index=True)
    counts = np.zeros((len(entries), len(languages)))
    counts[kept["row"], np.searchsorted(languages, kept["lang"])] = kept["n"]
    log_frequency = np.zeros_like(counts)
    for size in entries["size"].unique():
        own = (entries["size"] == size).to_numpy()
        log_frequency[own] = np.log((counts[own] + 0.5) / (counts[own].sum(axis=0) + 0.5 * own.sum()))
    index = {True: {}, False: {}}
    for row, (size, gram) in enumerate(zip(entries["size"], entries["gram"])):
        index[size == 0][gram] = row
    return LanguageModel(languages, index[True], index[False], log_frequency)


def identify(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    NULL texts and texts without a letter are ``und`` with score 0. Columns of
    the same names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang_pred string, score double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        predictions = [shared.value.predict(value) for value in texts]
        return pd.DataFrame(predictions, columns=["lang_pred", "score"])

    found = "__language"
    return (
        df.withColumn(found, predict(text))
        .withColumn("lang_pred", F.col(f"{found}.lang_pred"))
        .withColumn("score", F.col(f"{found}.score"))
        .drop(found)
    )
