"""How differently the sources of a language use words, as exact sums of share differences.

Each partition folds whole documents into stripes: per language and term, the
number of documents that hold it and its occurrences by source. Stripes are
handed on when they fill their share of memory, and merged by language and term
in one shuffle. What a merged stripe says about every pair of sources is then
added up, and the terms that a source uses more than its language are ranked.

All shares are whole numbers of a billionth, so results are equal on every run.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcheck.llm.tables import stored
from reelcheck.sources.broadcast import broadcast_if_small

#: Added to every count, so that rare terms weigh little.
PRIOR = 5
#: Digits of a share are found three at a time, which keeps sums of up to 9e15 exact.
SHARE_STEPS, SHARE_BASE = 3, 1000

#: Entries of stripes that a partition holds before it hands them on, about 100 MB.
HELD_ENTRIES = 500_000
TERMS_PER_BATCH = 20_000
#: Counts (terms times sources) that one task compares at a time.
COMPARED_COUNTS = 2_000_000

#: Bytes of a term in lower case, and a space for every other byte. Bytes from 128 on are parts
#: of letters and signs beyond ASCII.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()

STRIPES = pa.schema(
    [
        ("lang", pa.string()),
        ("term", pa.string()),
        ("uses", pa.list_(pa.struct([("source", pa.string()), ("n", pa.int64())]))),
    ]
)


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, lower-cased, and of characters beyond ASCII."""
    return text.translate(TERM_BYTES).split()


def _handed_on(stripes: dict[str, dict[bytes, dict[str | None, int]]]) -> Iterator[pa.RecordBatch]:
    for lang, of_lang in stripes.items():
        names = list(of_lang)
        for first in range(0, len(names), TERMS_PER_BATCH):
            part = names[first : first + TERMS_PER_BATCH]
            uses = [of_lang[term] for term in part]
            entries = pa.StructArray.from_arrays(
                [
                    pa.array([source for use in uses for source in use], pa.string()),
                    pa.array([n for use in uses for n in use.values()], pa.int64()),
                ],
                fields=list(STRIPES.field("uses").type.value_type),
            )
            ends = np.cumsum([0, *map(len, uses)]).astype(np.int32)
            texts = [term.decode("utf-8", "replace") for term in part]
            columns = [pa.array([lang] * len(part)), pa.array(texts), pa.ListArray.from_arrays(ends, entries)]
            yield pa.RecordBatch.from_arrays(columns, schema=STRIPES)


def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (language, source, UTF-8 text) as stripes.

    In a stripe, the entry without a source counts documents, the others occurrences.
    """
    stripes: dict[str, dict[bytes, dict[str | None, int]]] = {}
    held = 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            of_lang = stripes.setdefault(lang, {})
            for term, n in Counter(terms(text)).items():
                stripe = of_lang.get(term)
                if stripe is None:
                    stripe = of_lang[term] = {None: 0}
                    held += 1
                if source not in stripe:
                    stripe[source] = 0
                    held += 1
                stripe[None] += 1
                stripe[source] += n
            if held > HELD_ENTRIES:
                yield from _handed_on(stripes)
                stripes, held = {}, 0
    yield from _handed_on(stripes)


def share(counts: np.ndarray, totals: np.ndarray, vocabulary: int) -> np.ndarray:
    """1 + floor(1e9 * (count + 5) / (total + 5 * vocabulary)), by long division."""
    whole = totals + PRIOR * vocabulary
    value, rest = np.divmod(counts + PRIOR, whole)
    for _ in range(SHARE_STEPS):
        digits, rest = np.divmod(rest * SHARE_BASE, whole)
        value = value * SHARE_BASE + digits
    return value + 1


def _compared(uses: pd.DataFrame, sources: pd.DataFrame, top: int) -> pd.DataFrame:
    """What some terms of a language add to the difference of every two sources, and their best terms."""
    names = pd.Index(sources["source"])
    totals, vocabulary = sources["total"].to_numpy(), int(sources["vocabulary"].iloc[0])
    rows, words = pd.factorize(uses["term"], sort=True)
    counts = np.zeros((len(words), len(names)), np.int64)
    counts[rows, names.get_indexer(uses["source"])] = uses["n"]
    found = []
    if len(words):
        shares = share(counts, totals, vocabulary)
        more = np.where(counts > 0, shares - share(counts.sum(1), totals.sum(), vocabulary)[:, None], 0)
    else:
        shares = more = counts
    for own, name in enumerate(names):
        apart = np.abs(shares - shares[:, [own]]).sum(0)
        found.append(pd.DataFrame({"source": name, "part": "pair", "item": names, "value": apart}).drop(index=own))
        best = np.argsort(-more[:, own], kind="stable")[:top]
        best = best[more[best, own] > 0]
        found.append(pd.DataFrame({"source": name, "part": "term", "item": words[best], "value": more[best, own]}))
    return pd.concat(found)


def audit(
    df: DataFrame,
    lang: str = "lang",
    source: str = "source",
    text: str = "text",
    min_documents: int = 30,
    top_terms: int = 50,
) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how far sources differ, and by which terms.

    Part ``pair`` has a row for each other source of the language (``item``):
    the differences of both sources' shares, summed over all terms that at least
    ``min_documents`` documents of the language hold. Part ``term`` has the up to
    ``top_terms`` terms whose share in the source exceeds that in the language most,
    and by how much. Ranks go by value, then by the item's UTF-8 bytes.

    NULL texts, languages and sources count as empty ones. A source without any
    such term has pairs, but no terms; an empty table gives no rows. Repeated rows
    count each time.
    """
    docs = df.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    stripes = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        fold, "lang string, term string, uses array<struct<source string, n bigint>>"
    )
    # One shuffle by language and term serves both groupings.
    merged = (
        stripes.repartition("lang", "term")
        .select("lang", "term", F.inline("uses"))
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang", "term")
        .agg(
            F.max(F.when(F.col("source").isNull(), F.col("n"))).alias("documents"),
            F.collect_list(F.when(F.col("source").isNotNull(), F.struct("source", "n"))).alias("uses"),
        )
    )
    kept = stored(merged.filter(F.col("documents") >= min_documents).drop("documents"), "term-stripes")
    uses = kept.select("lang", "term", F.inline("uses"))
    sources = (
        docs.select("lang", "source").distinct()
        .join(uses.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary")), "lang", "left")
        .fillna(0, ["total", "vocabulary"])
    )
    sources = stored(sources, "source-totals")
    # The terms of a language are compared in slices of bounded size.
    slices = sources.groupBy("lang").agg(
        F.greatest(F.lit(1), F.ceil(F.max("vocabulary") * F.count(F.lit(1)) / COMPARED_COUNTS)).cast("int").alias("slices")
    )
    slices = broadcast_if_small(slices, 100_000)
    dealt = uses.join(slices, "lang").withColumn("slice", F.pmod(F.xxhash64("term"), "slices").cast("int")).drop("slices")
    numbers = slices.select("lang", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    everywhere = sources.join(numbers, "lang")

    def compared(key: tuple, uses: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        return _compared(uses, sources.sort_values("source").reset_index(drop=True), top_terms).assign(lang=key[0])

    found = (
        dealt.groupBy("lang", "slice")
        .cogroup(everywhere.groupBy("lang", "slice"))
        .applyInPandas(compared, "lang string, source string, part string, item string, value bigint")
        .groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter((F.col("part") == "pair") | (F.col("rank") <= top_terms))
        .select("lang", "source", "part", "item", "value", "rank")
    )


# Reference SQL (DuckDB, ``documents`` registered as a view) for 30 documents and 50 terms.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
w AS (SELECT doc, lang, source,
    unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
kept AS (SELECT lang, term FROM w GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
v AS (SELECT lang, count(*) AS v FROM kept GROUP BY ALL),
g AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT lang, source, term, count(*) AS n FROM w JOIN kept USING (lang, term) GROUP BY ALL),
counts AS (SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n
    FROM g JOIN kept k ON g.lang = k.lang LEFT JOIN c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term),
own AS (SELECT lang, source, term, n,
    1 + (1000000000::HUGEINT * (n + 5)) // (sum(n) OVER (PARTITION BY lang, source)::HUGEINT + 5 * v) AS p
    FROM counts JOIN v USING (lang)),
all_sources AS (SELECT lang, term, sum(n) AS n FROM counts GROUP BY ALL),
overall AS (SELECT lang, term,
    1 + (1000000000::HUGEINT * (n::HUGEINT + 5)) // (sum(n) OVER (PARTITION BY lang)::HUGEINT + 5 * v) AS q
    FROM all_sources JOIN v USING (lang)),
pairs AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0) AS value
    FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN (SELECT x.lang, x.source AS one, y.source AS other, sum(abs(x.p - y.p)) AS value
        FROM own x JOIN own y ON x.lang = y.lang AND x.term = y.term GROUP BY ALL) s
    ON s.lang = a.lang AND s.one = a.source AND s.other = b.source),
best AS (SELECT lang, source, 'term' AS part, term AS item, p - q AS value
    FROM own JOIN overall USING (lang, term) WHERE n > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
    FROM (SELECT * FROM pairs UNION ALL SELECT * FROM best))
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE part = 'pair' OR rank <= 50
"""
