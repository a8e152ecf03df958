"""Quality classifier: an additive model with pairwise interactions.

Boosting goes round the features in a fixed cycle. Each step fits one shallow
tree on a single feature's bins to what is still unexplained and adds a small
part of it to that feature's lookup table. The pairs of features that explain
most of the rest then get tables of two dimensions in the same way. Scoring a
text means finding its bins and adding up table entries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcheck.llm.tables import uniform

FEATURES = (
    "log_words",
    "word_length",
    "distinct_words",
    "repeated_neighbours",
    "most_frequent_word",
    "repeated_lines",
    "capitals",
    "symbols",
    "exclamations",
    "digits",
    "punctuation",
    "line_length",
)
_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "symbols": b"#*$%&|<>{}\\~^=_@",
    "exclamations": b"!?",
    "digits": b"0123456789",
    "punctuation": b".,;:",
}
_CODES = {name: np.frombuffer(signs, np.uint8) for name, signs in _CLASSES.items()}


def features_of(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for one whole text; all 0 without a word."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    signs = np.bincount(data, minlength=256)
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    chars = sum(map(len, words))
    return [
        float(np.log1p(n)),
        chars / n,
        len(counts) / n**0.8,
        sum(map(eq, words, words[1:])) / n,
        max(counts.values()) / n,
        1 - len(set(lines)) / len(lines),
        *[signs[codes].sum() / chars for codes in _CODES.values()],
        float(np.log1p(n / len(lines))),
    ]


def with_features(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``(key, features)`` of every record; reads whole texts."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(features_of)

    return df.select(key, measure(text).alias("features"))


def _tree(gradient: np.ndarray, hessian: np.ndarray, leaves: int) -> np.ndarray:
    """Leaf values by bin of a tree with up to ``leaves`` leaves over ordered bins."""
    cuts = [0, len(gradient)]
    total = [np.concatenate([[0.0], np.cumsum(x)]) for x in (gradient, hessian)]

    def part(low, high):
        return total[0][high] - total[0][low], total[1][high] - total[1][low] + 1.0

    for _ in range(leaves - 1):
        best = (1e-9, None)
        for low, high in zip(cuts, cuts[1:]):
            middle = np.arange(low + 1, high)
            if len(middle):
                (gl, hl), (gr, hr), (g, h) = part(low, middle), part(middle, high), part(low, high)
                gain = gl**2 / hl + gr**2 / hr - g**2 / h
                best = max(best, (gain.max(), int(middle[gain.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    values = np.empty(len(gradient))
    for low, high in zip(cuts, cuts[1:]):
        g, h = part(low, high)
        values[low:high] = g / h
    return values


def _quadrants(gradient: np.ndarray, hessian: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of two features at once: its gain and its four values by bin pair."""
    g, h = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, hessian))

    def corners(x):
        low, high = x[1:-1, 1:-1], x[-1, -1]
        left, top = x[1:-1, -1:], x[-1:, 1:-1]
        return np.stack([low, left - low, top - low, high - left - top + low])

    g4, h4 = corners(g), corners(h) + 1.0
    gain = (g4**2 / h4).sum(0)
    if not gain.size:
        return 0.0, np.zeros_like(gradient)
    row, column = np.unravel_index(gain.argmax(), gain.shape)
    value = (g4 / h4)[:, row, column]
    table = np.empty_like(gradient)
    table[: row + 1, : column + 1], table[: row + 1, column + 1 :] = value[0], value[1]
    table[row + 1 :, : column + 1], table[row + 1 :, column + 1 :] = value[2], value[3]
    return float(gain[row, column]), table


@dataclass
class AdditiveModel:
    """Bin edges by feature, a table for each feature and for each chosen pair."""

    base: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, f], "right") for f, e in enumerate(self.edges)])

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        score = np.full(bins.shape[1], self.base)
        for table, own in zip(self.tables, bins):
            score += table[own]
        for (a, b), table in self.pairs.items():
            score += table[bins[a], bins[b]]
        return score

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        if not self.edges:
            return np.full(len(x), 1 / (1 + np.exp(-self.base)))
        return 1 / (1 + np.exp(-self.log_odds(self.bins(x))))


def train(
    x: np.ndarray,
    y: np.ndarray,
    max_bins: int = 48,
    rounds: int = 300,
    pair_rounds: int = 60,
    n_pairs: int = 6,
    rate: float = 0.1,
    leaves: int = 3,
) -> AdditiveModel:
    """Fit features ``x`` to labels ``y`` (1 or 0). Without both labels only the base rate is learned."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(set(y.tolist())) < 2:
        return model
    steps = np.linspace(0, 1, max_bins + 1)[1:-1]
    model.edges = [np.unique(np.quantile(column, steps)) for column in x.T]
    sizes = [len(e) + 1 for e in model.edges]
    model.tables = [np.zeros(n) for n in sizes]
    bins = model.bins(x)
    score = model.log_odds(bins)

    def unexplained():
        p = 1 / (1 + np.exp(-score))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for f, own in enumerate(bins):
            gradient, hessian = (np.bincount(own, v, sizes[f]) for v in unexplained())
            step = rate * _tree(gradient, hessian, leaves)
            model.tables[f] += step
            score += step[own]

    def by_pair(a, b):
        cell, shape = bins[a] * sizes[b] + bins[b], (sizes[a], sizes[b])
        return _quadrants(*(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in unexplained()))

    gains = {pair: by_pair(*pair)[0] for pair in combinations(range(len(sizes)), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:n_pairs]
    model.pairs = {(a, b): np.zeros((sizes[a], sizes[b])) for a, b in chosen}
    for _ in range(pair_rounds):
        for (a, b), table in model.pairs.items():
            step = rate * by_pair(a, b)[1]
            table += step
            score += step[bins[a], bins[b]]
    return model


def fit(features: DataFrame, labels: DataFrame, key: str, label: str, max_rows: int = 20_000) -> AdditiveModel:
    """Fit on at most ``max_rows`` labelled records, chosen by a hash of their key."""
    rows = (
        features.join(labels.select(key, F.col(label).alias("label")).dropna(), key)
        .orderBy(uniform(17, key), key)
        .limit(max_rows)
        .select("features", "label")
        .toPandas()
    )
    x = np.array(rows["features"].tolist(), dtype=float).reshape(len(rows), len(FEATURES))
    return train(x, rows["label"].to_numpy(dtype=float))


def score(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """``features`` replaced by ``score``, the probability (0 to 1) of label 1."""

    @F.pandas_udf("double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            x = np.array(batch.tolist(), dtype=float).reshape(len(batch), len(FEATURES))
            yield pd.Series(model.predict(x))

    return features.withColumn("score", predict("features")).drop("features")
