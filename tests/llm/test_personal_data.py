"""Personal data in made-up texts: no address, card or number below belongs to anyone."""

from __future__ import annotations

import random
import re

import pytest

from reelcheck.llm import personal_data
from reelcheck.llm.personal_data import CARD, EMAIL, IP, KINDS, PHONE


def card(rng: random.Random) -> str:
    digits = "".join(rng.choices("0123456789", k=15))
    return next(digits + last for last in "0123456789" if personal_data.passes_luhn(digits + last))


def made_up(rng: random.Random) -> list[str]:
    return [
        f"{rng.choice(['ana', 'bo.li', 'c'])}.{rng.randint(1, 99)}@mail{rng.randint(1, 9)}.example.com",
        ".".join(str(rng.randint(1, 255)) for _ in range(4)),
        card(rng),
        f"+1 ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}",
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [(i, f"the order {rng.randint(0, 10**6)} of {item} came") for i in range(100) for item in made_up(rng)]
    rows += [(-1, None), (-2, ""), (-3, "no data here")]
    return personal_data.fit(spark.createDataFrame(rows, "key long, text string"), "key")


def by_plain_patterns(text):
    """The same patterns as usually written, which may take long on odd texts."""

    def digits(found):
        return re.sub("[^0-9]", "", found)

    def luhn(number):
        values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
        return sum(v - 9 if v > 9 else v for v in values) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(n) < 256 for n in t.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(digits(t)) <= 19 and luhn(digits(t))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15),
    ]
    return [(k, *m.span()) for k, (p, holds) in enumerate(rules) for m in re.finditer(p, text) if holds(m[0])]


def test_patterns_equal_their_plain_form():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choices("a@.1230-+ ()é%\n", k=rng.randint(1, 40)))
        assert personal_data.pattern_spans(text) == by_plain_patterns(text), text


def items(text, model):
    return {(kind, text[start:end], by_pattern) for kind, start, end, by_pattern in personal_data.all_spans(text, model, 1.0)}


def test_disguised_items_are_found(model):
    rng = random.Random(8)
    found = tried = 0
    for _ in range(50):
        for kind, item in enumerate(made_up(rng)):
            written = personal_data.disguised(kind, item, rng)
            found += any(k == kind and written == i for k, i, _ in items(f"please note {written} again", model))
            tried += 1
    assert found / tried > 0.9


def test_neighbours_that_confuse_a_pattern_are_told_apart(model):
    first, second = card(random.Random(1)), card(random.Random(2))
    assert items(f"pay {first} {second} now", model) == {(CARD, first, False), (CARD, second, False)}


@pytest.mark.parametrize(
    "text",
    ["", "in 2024-01-15 12:30 at 5", "version 1.2.3 (beta) of 2019", "id = 5d190bd7c06284de91015a36974748794293dd8a",
     "pages 1000-2000 and 12345678", "meet (at) noon", "300.1.2.3", "12 34 56 78 90 12 34 56", "1.234.567,89 and 10.000.000"],
)
def test_other_numbers_are_left_alone(model, text):
    assert items(text, model) == set()


def test_spans_of_a_table(spark, model):
    text = "é mail x.1@mail2.example.com or 10.0.0.1, 1.1.1.300, +1 (017) 555-7713"
    df = spark.createDataFrame([(1, text, "a"), (2, None, "b"), (3, "", "c"), (1, text, "a")], "items long, text string, kind string")
    rows = df.withColumn("found", personal_data.find(df, model)).collect()
    spans = [(EMAIL, "x.1@mail2.example.com"), (IP, "10.0.0.1"), (PHONE, "+1 (017) 555-7713")]
    expected = [(KINDS[k], text.index(t), text.index(t) + len(t), True) for k, t in spans]
    assert [[tuple(x) for x in r.found] for r in rows] == [expected, [], [], expected]


def test_without_finds_only_patterns_speak(spark):
    df = spark.createDataFrame([(1, "nothing"), (2, None)], "key long, text string")
    for table in (df, df.filter("key < 0")):
        model = personal_data.fit(table, "key")
        assert items("10.0.0.1 and 10[.]0[.]0[.]1", model) == {(IP, "10.0.0.1", True)}


def test_long_texts_take_linear_time(model):
    for text in ("7" * 200_000, "a" * 200_000, "a@" * 20_000, "+1" + "(" * 100_000, "1.2." * 30_000):
        personal_data.all_spans(text, model, 1.0)
