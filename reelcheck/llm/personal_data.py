"""Personal data in texts: patterns find the usual forms, a span model finds disguised ones.

The patterns cover e-mail and IP addresses, payment cards and phone numbers. What
they miss is written on purpose to be read by people only: ``name (at) host [.] org``,
a card number in groups joined by dots, a number with ``00`` for the plus sign.

The model is a semi-Markov conditional random field. A candidate is a whole span of
up to ``MAX_TOKENS`` tokens, described by features of the span itself, such as its
shape and whether its digits pass the card checksum. Dynamic programming over a run
of connected tokens picks boundaries and kinds together. It learns from the spans
that the patterns find in a bounded sample, rewritten in the ways people disguise
them, and from near misses that it has to leave alone.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcheck.llm.tables import uniform

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting at the first digit of a run changes no match, and keeps long runs linear.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
INTERNATIONAL = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others, as on payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _is_octet(number: str) -> bool:
    short = number.lstrip("0")
    return len(short) < 4 and int(short or 0) <= 255


def pattern_spans(text: str) -> list[Span]:
    """Kind, start and end of what the patterns find, by kind and place."""
    spans, taken = [], 0
    for found in DOMAIN.finditer(text):
        start = found.start()
        while start > taken and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < found.start():
            taken = found.end()
            spans.append((EMAIL, start, taken))
    for found in ADDRESS.finditer(text):
        if all(map(_is_octet, found[0].split("."))):
            spans.append((IP, *found.span()))
    for found in DIGIT_GROUPS.finditer(text):
        digits = NOT_DIGIT.sub("", found[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((CARD, *found.span()))
    for found in INTERNATIONAL.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", found[0])) <= 15:
            spans.append((PHONE, *found.span()))
    return spans


# Candidate spans ---------------------------------------------------------------------

#: Longest span that can be one item, in tokens and in characters.
MAX_TOKENS, MAX_LENGTH = 24, 80
#: Digits of items without an at sign, but for addresses of four numbers.
LEAST_DIGITS, MOST_DIGITS = 9, 19

# Pieces without white space, joined by single spaces next to brackets or between digits.
_JOIN = r"(?:(?<=[)\]]) | (?=[(\[])|(?<=[0-9]) (?=[+0-9]))"
RUN = re.compile(
    r"(?<!\S)(?:[^\s0-9@(\[]++ (?=[(\[]))?[^\s0-9@(\[]*+[0-9@(\[]\S*+(?:" + _JOIN + r"\S++)*+"
)
TOKEN = re.compile(r"[^\W_]+|[\W_]")
AT = ("@", "at")

#: Features are told apart by a hash, so that weights fit in one small table.
FEATURES = 1 << 16


@dataclass
class Lattice:
    """The tokens of a run and the spans over them that could be one item."""

    size: int
    spans: list[tuple[int, int]] = field(default_factory=list)
    places: list[tuple[int, int]] = field(default_factory=list)
    features: list[tuple[int, ...]] = field(default_factory=list)


def _shape(text: str) -> str:
    return re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", text))


def _form(text: str) -> str:
    """A span with disguised signs undone, words folded, and the parts around an at sign as one."""
    plain = re.sub(r" ?[(\[](?:dot|\.)[)\]] ?", ".", re.sub(r" ?[(\[](?:at|@)[)\]] ?", "@", text.lower()))
    return re.sub(r"@w(?:\.w)+$", "@host", re.sub(r"^w(?:\.w)*@", "name@", re.sub(r"[\w%+-]+", "w", plain)))


@lru_cache(maxsize=1 << 14)
def span_features(span: str, before: str, after: str) -> tuple[int, ...]:
    """What the model sees of a span: its shape, its digits, and the characters beside it."""
    digits = NOT_DIGIT.sub("", span)
    numbers = re.findall(r"[0-9]+", span)
    shape, form = _shape(span), _form(span)
    octets = len(numbers) == 4 and all(map(_is_octet, numbers))
    luhn = 13 <= len(digits) <= 19 and passes_luhn(digits)
    checks = f"{octets:d}{luhn:d}"
    seen = (
        "any",
        f"checks {checks}",
        f"digits {len(digits)} {checks} {shape[0]}",
        f"shape {shape}",
        f"shape {shape} {checks}",
        f"signs {''.join(sorted(set(shape) - {'a', '9'}))} {checks}",
        f"groups {' '.join(str(len(n)) for n in numbers)} {checks}",
        f"form {form}",
        f"form {form} {checks}",
        f"before {_shape(before)}",
        f"after {_shape(after)}",
    )
    return tuple(crc32(name.encode()) % FEATURES for name in seen)


def lattice(text: str, first: int, last: int, taken: Sequence[tuple[int, int]] = ()) -> Lattice:
    """Candidate spans of a run, without those that touch a place already ``taken``."""
    tokens = [found.span() for found in TOKEN.finditer(text, first, last)]
    found = Lattice(len(tokens))
    for i, (start, _) in enumerate(tokens):
        if not (text[start].isalnum() or (text[start] in "+(" and text[start + 1 : start + 2].isalnum())):
            continue
        digits = numbers = at = 0
        for j in range(i, min(i + MAX_TOKENS, len(tokens))):
            begin, end = tokens[j]
            if end - start > MAX_LENGTH or any(begin < t and s < end for s, t in taken):
                break
            token = text[begin:end]
            own = len(NOT_DIGIT.sub("", token))
            digits, numbers, at = digits + own, numbers + (own > 0), at + (token.lower() in AT)
            if at > 1 or (digits > MOST_DIGITS and not at):
                break
            if token.isalnum() and (at or digits >= LEAST_DIGITS or numbers == 4):
                found.spans.append((i, j + 1))
                found.places.append((start, end))
                found.features.append(span_features(text[start:end], text[max(start - 2, 0) : start], text[end : end + 2]))
    return found


# The model ---------------------------------------------------------------------------


@dataclass
class SpanModel:
    """Weights of span features for each kind; a token outside all items scores 0."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros((FEATURES, len(KINDS))))

    def scores(self, features: list[tuple[int, ...]]) -> np.ndarray:
        return self.weights[np.array(features)].sum(1)

    def probabilities(self, run: Lattice, scores: np.ndarray) -> np.ndarray:
        """The probability of each span and kind over all ways to divide the run."""
        any_kind = np.logaddexp.reduce(scores, axis=1)
        ending, starting = defaultdict(list), defaultdict(list)
        for s, (i, j) in enumerate(run.spans):
            ending[j].append((i, s))
            starting[i].append((j, s))
        forward, backward = np.zeros(run.size + 1), np.zeros(run.size + 1)
        for j in range(1, run.size + 1):
            forward[j] = np.logaddexp.reduce([forward[j - 1], *(forward[i] + any_kind[s] for i, s in ending[j])])
        for i in range(run.size - 1, -1, -1):
            backward[i] = np.logaddexp.reduce([backward[i + 1], *(backward[j] + any_kind[s] for j, s in starting[i])])
        around = np.array([forward[i] + backward[j] for i, j in run.spans]) - forward[-1]
        return np.exp(scores + around[:, None])

    def best(self, run: Lattice, caution: float) -> list[Span]:
        """The division of a run with the highest score, each item costing ``caution``."""
        if not run.spans:
            return []
        scores = self.scores(run.features) - caution
        kinds, gains = scores.argmax(1), scores.max(1)
        ending = defaultdict(list)
        for s, (i, j) in enumerate(run.spans):
            if gains[s] > 0:
                ending[j].append((i, s))
        total, chosen = [0.0], [None]
        for j in range(1, run.size + 1):
            options = [(total[j - 1], None), *((total[i] + gains[s], s) for i, s in ending[j])]
            value, span = max(options, key=lambda option: option[0])
            total.append(value)
            chosen.append(span)
        items, j = [], run.size
        while j:
            if chosen[j] is None:
                j -= 1
            else:
                items.append((int(kinds[chosen[j]]), *run.places[chosen[j]]))
                j = run.spans[chosen[j]][0]
        return items

    def learn(self, examples: list[tuple[Lattice, dict[tuple[int, int], int]]], rounds: int = 8, rate: float = 0.5) -> None:
        """Raise the likelihood of the right divisions, with steps that shrink by feature."""
        squares = np.full_like(self.weights, 1e-6)
        for _ in range(rounds):
            for run, items in examples:
                step = -self.probabilities(run, self.scores(run.features))
                for s, place in enumerate(run.places):
                    if place in items:
                        step[s, items[place]] += 1
                features = np.array(run.features)
                change = np.zeros((len(features), features.shape[1], len(KINDS))) + step[:, None]
                np.add.at(squares, features, change**2)
                np.add.at(self.weights, features, rate * change / np.sqrt(squares[features]))


def disguised(kind: int, item: str, chance: random.Random) -> str:
    """An item as people write it when programs should not find it."""
    if kind == EMAIL:
        at, dot = chance.choice([(" (at) ", "."), ("[at]", "."), (" [at] ", "[.]"), (" (at) ", " (dot) "), ("(at)", "(dot)")])
        if chance.random() < 0.5:
            item = re.sub(r"[0-9]", "", item)
        name, host = item.split("@")
        name = name.rstrip(".") or "me"
        return name + at + host.replace(".", dot)
    if kind == IP:
        return item.replace(".", chance.choice(["[.]", "(.)", "[dot]"]))
    digits = NOT_DIGIT.sub("", item)
    sign = chance.choice("./_")
    if kind == CARD:
        return sign.join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return chance.choice(["00" + item[1:], "00" + digits, "00" + sign.join([digits[:-7], digits[-7:-4], digits[-4:]])])


def near_miss(kind: int, item: str, chance: random.Random) -> str:
    """A text like an item of this kind that isn't one."""
    if kind == EMAIL:
        return item.replace("@", chance.choice(["", "/", "-"]))
    if kind == IP:
        return chance.choice([f"{chance.randint(256, 999)}{item[item.index('.'):]}", re.sub(r"\.", lambda _: chance.choice(" -,/:"), item)])
    if kind == CARD:
        return item[:-1] + str((int(item[-1]) + chance.randint(1, 9)) % 10)
    return "00" + NOT_DIGIT.sub("", item)[:5]


def _examples(sample: pd.DataFrame, seed: int = 11) -> list[tuple[Lattice, dict[tuple[int, int], int]]]:
    chance = random.Random(seed)
    found = []

    def add(text: str, items: dict[tuple[int, int], int]) -> None:
        run = lattice(text, 0, len(text))
        if run.spans and all(place in run.places for place in items):
            found.append((run, items))

    for run, kind, start, end in sample.itertuples(index=False):
        if kind < 0:
            add(run, {})
            continue
        item = run[start:end]
        missed = near_miss(kind, item, chance)
        for written in (item, *(disguised(kind, item, chance) for _ in range(3))):
            add(run[:start] + written + run[end:], {(start, start + len(written)): kind})
        for written in (missed, disguised(kind, missed, chance) if kind in (IP, CARD) else missed):
            add(run[:start] + written + run[end:], {})
    chance.shuffle(found)
    return found


def fit(df: DataFrame, key: str, text: str = "text", sample_texts: int = 20_000, runs_per_kind: int = 100) -> SpanModel:
    """Learn from the patterns' finds in about ``sample_texts`` texts, and from up to ``runs_per_kind`` runs a kind.

    Without any finds, the model is empty and adds nothing to the patterns.
    """
    share = sample_texts / max(df.count(), 1)
    sampled = df.filter(F.col(text).isNotNull() & (uniform(13, F.col(key)) < share)).select(F.col(text).alias("text"))

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for whole in batch["text"]:
                spans = pattern_spans(whole)
                for run in RUN.finditer(whole):
                    inside = [(k, s - run.start(), e - run.start()) for k, s, e in spans if s < run.end() and run.start() < e]
                    if len(run[0]) <= 2 * MAX_LENGTH and len(inside) < 2:
                        found.append((run[0], *(inside or [(-1, 0, 0)])[0]))
            yield pd.DataFrame(found, columns=["run", "kind", "start", "end"])

    mixed = Window.partitionBy("kind").orderBy(F.xxhash64("run"), "run")
    sample = (
        sampled.mapInPandas(runs, "run string, kind int, start int, end int")
        .distinct()
        .withColumn("row", F.row_number().over(mixed))
        .filter(F.col("row") <= runs_per_kind)
        .orderBy("kind", "row")
        .drop("row")
        .toPandas()
    )
    model = SpanModel()
    model.learn(_examples(sample))
    return model


def all_spans(text: str, model: SpanModel, caution: float) -> list[tuple[int, int, int, bool]]:
    """Kind, start, end and whether a pattern found it, by kind and place."""
    known = pattern_spans(text)
    found = [(*span, True) for span in known]
    if model.weights.any():
        places = sorted((s, e) for _, s, e in known)
        nearby = 0
        for run in RUN.finditer(text):
            first, last = run.span()
            while nearby < len(places) and places[nearby][1] <= first:
                nearby += 1
            taken = []
            for place in places[nearby:]:
                if place[0] >= last:
                    break
                taken.append(place)
            found.extend((*span, False) for span in model.best(lattice(text, first, last, taken), caution))
    return sorted(found)


def find(df: DataFrame, model: SpanModel, text: str = "text", caution: float = 1.0) -> Column:
    """The personal data of each text of ``df``: ``array<struct<kind, start, end, by_pattern>>``.

    Places are code points from 0, ends excluded; items are sorted by kind (in the
    order of ``KINDS``) and place. What the patterns find always stays, and nothing
    that the model adds overlaps it. A higher ``caution`` adds less. NULL and empty
    texts have no items.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<kind: string, start: int, end: int, by_pattern: boolean>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(
                [
                    [
                        {"kind": KINDS[kind], "start": start, "end": end, "by_pattern": by_pattern}
                        for kind, start, end, by_pattern in all_spans(text or "", shared.value, caution)
                    ]
                    for text in texts
                ]
            )

    return spans(F.col(text))
