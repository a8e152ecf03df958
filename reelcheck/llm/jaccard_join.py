"""Near-duplicate texts: a set-similarity join filtered under several token orders.

Two sets whose Jaccard similarity reaches ``t`` share at least ``m`` tokens
among the first ``size - ceil(t * size) + m`` of each, whatever global order the
tokens are put in. The join uses that under several orders. The first one indexes the texts;
pairs that meet there often enough must also do so under the other orders
before their sets are compared. In every order, tokens that a count of all
texts' tokens finds frequent come last, so passages that many texts quote stay
out of the prefixes.

Only what connects texts matters for the groups, so a bucket of n texts is not
turned into its n * n / 2 pairs. Each text is first compared with one hub that
it shares most buckets with, and while its buckets hold other groups, with another
one. A bucket whose texts are then connected is done; in the others, the
texts outside the bucket's largest group are compared with all texts of other
groups, so no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcheck.llm.shingles import scramble, shingles
from reelcheck.llm.tables import broadcast_numbers, rows_of, stored, stored_from_texts
from reelcheck.operators.components import star_edges

ORDERS = 3
_CELLS = 1 << 18
_SLICES = 64
_PROFILE = "id long, n_shingles long, low long, high long, slice int, counts binary"
_TOKEN = "id long, token long, size int, place int, salt int"
#: Tokens that a task holds before it passes them on.
_TOKENS_PER_BATCH = 200_000
#: Further hubs that a text is compared with before all pairs that are left.
MORE_HUBS = 1
#: Texts of a frequent token that are given one hub.
_TEXTS_PER_HUB = 50_000
#: Texts compared with one hub in one go; a larger group is split.
_TEXTS_PER_PART = 500


def _cell(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(46)).astype(np.int64)


def _profiles(width: int):
    """Each text's set size and 128-bit set digest, and how often tokens fall in each cell."""

    numbers = [("id", pa.int64()), ("n_shingles", pa.int64()), ("low", pa.int64()), ("high", pa.int64())]
    schema = pa.schema([*numbers, ("slice", pa.int32()), ("counts", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(_CELLS, np.int64)
        for batch in batches:
            rows = []
            for key, text in rows_of(batch, "id", "text"):
                tokens = shingles(text, width)
                np.add.at(cells, _cell(tokens), 1)
                low, high = (int(scramble(tokens, salt).sum().view(np.int64)) for salt in (8, 9))
                rows.append({"id": key, "n_shingles": len(tokens), "low": low, "high": high})
            yield pa.RecordBatch.from_pylist(rows, schema)
        parts = np.split(cells, _SLICES)
        yield pa.RecordBatch.from_pylist([{"slice": k, "counts": x.tobytes()} for k, x in enumerate(parts)], schema)

    return run


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, counts in zip(batch["slice"], batch["counts"]):
            totals[k] = totals.get(k, 0) + np.frombuffer(counts, np.int64)
    yield pd.DataFrame({"slice": list(totals), "counts": [x.tobytes() for x in totals.values()]})


def _frequent(profiles: DataFrame) -> np.ndarray:
    """Token count of each cell that stands out from chance, 0 for all others.

    The table has a fixed number of cells, whatever the corpus holds.
    """
    parts = (
        profiles.filter("slice is not null")
        .select("slice", "counts")
        .repartition(_SLICES, "slice")
        .mapInPandas(_summed, "slice int, counts binary")
        .toPandas()
        .sort_values("slice")
    )
    cells = np.frombuffer(b"".join(parts["counts"]), np.int64) if len(parts) else np.zeros(_CELLS, np.int64)
    usual = np.median(cells)
    return np.where(cells > usual + 8 * np.sqrt(usual + 1), cells, 0)


def must_share(size):
    """How many prefix tokens similar sets share; of two sizes, the smaller number counts."""
    return size // 20 + 1


def prefix(tokens: np.ndarray, frequent: np.ndarray, order: int, similarity: int) -> np.ndarray:
    """The tokens of a set that come first under global order number ``order``."""
    n = len(tokens)
    kept = n + (-similarity * n // 100) + must_share(n)  # n - ceil(...) + must_share(n)
    count = frequent[_cell(tokens)]
    return tokens[np.lexsort((scramble(tokens, order), count))[:kept]] if n else tokens


def _prefixes(width: int, similarity: int, frequent):
    """The prefix tokens of each text under the first order, a row each, with their part of a split bucket."""

    def rows(parts: list[np.ndarray]) -> pa.RecordBatch:
        numbers = np.concatenate([np.zeros((5, 0), np.int64), *parts], axis=1)
        columns = [pa.array(x) for x in (*numbers[:2], *numbers[2:].astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, ["id", "token", "size", "place", "salt"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, held = [], 0
            for key, text in rows_of(batch, "id", "text"):
                tokens = shingles(text, width)
                first = prefix(tokens, frequent.value, 1, similarity)
                split = frequent.value[_cell(first)] // _TEXTS_PER_HUB + 1
                salt = np.where(split > 1, key % split + 1, 0)
                same = np.ones(len(first), np.int64)
                parts.append(np.stack([key * same, first.view(np.int64), len(tokens) * same, np.cumsum(same), salt]))
                held += len(first)
                if held > _TOKENS_PER_BATCH:
                    yield rows(parts)
                    parts, held = [], 0
            yield rows(parts)

    return run


def similar(a: np.ndarray, b: np.ndarray, frequent: np.ndarray, similarity: int) -> bool:
    """Whether two sets reach ``similarity`` percent; the filters of the other orders go first."""
    if 100 * min(len(a), len(b)) < similarity * max(len(a), len(b)):
        return False
    least = must_share(min(len(a), len(b)))
    for order in range(2, ORDERS + 1):
        first, second = (prefix(x, frequent, order, similarity) for x in (a, b))
        if np.intersect1d(first, second, assume_unique=True).size < least:
            return False
    shared = np.intersect1d(a, b, assume_unique=True).size
    return 100 * shared >= similarity * (len(a) + len(b) - shared)


def _compared(width: int, similarity: int, frequent):
    """Links among texts that come sorted by hub and part, each part's hub first."""

    schema = pa.schema([("u", pa.int64()), ("v", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, own = None, None
        for batch in batches:
            links = []
            for to, member, key, text in rows_of(batch, "hub", "member", "id", "text"):
                tokens = shingles(text, width)
                if not member:
                    hub, own = to, tokens
                elif hub == to and similar(own, tokens, frequent.value, similarity):
                    links.append({"u": key, "v": to})
            yield pa.RecordBatch.from_pylist(links, schema)

    return run


def _links(texts: DataFrame, pairs: DataFrame, check) -> DataFrame:
    """Those of ``pairs (id, hub)`` whose texts are similar, as ``(u, v)``.

    Every text travels once for each of its pairs. A hub with many texts is
    compared with them in several parts.
    """
    parts = pairs.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / _TEXTS_PER_PART).alias("parts"))
    members = pairs.join(parts, "hub").select(
        "id", "hub", F.pmod(F.xxhash64("id"), "parts").alias("part"), F.lit(1).alias("member")
    )
    hubs = parts.select(
        F.col("hub").alias("id"),
        "hub",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
        F.lit(0).alias("member"),
    )
    roles = stored(members.unionByName(hubs), "shingle-roles")
    compared = (
        texts.join(broadcast_numbers(roles), "id")
        .repartition("hub", "part")
        .sortWithinPartitions("hub", "part", "member")
        .select("hub", "member", "id", "text")
        .mapInArrow(check, "u long, v long")
    )
    return stored_from_texts(compared, "shingle-links")


def _open_buckets(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """Rows of the buckets whose texts are not in one group yet, with each bucket's main group."""
    groups = star_edges(links).select(F.col("u").alias("id"), F.col("v").alias("root"))
    grouped = (
        buckets.select("token", "id", "size", "place")
        .join(groups, "id", "left")
        .withColumn("group", F.coalesce("root", "id"))
        .drop("root")
    )
    mixed = (
        grouped.groupBy("token", "group")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("token")
        .agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.count(F.lit(1)).alias("groups"))
        .filter("groups > 1")
        .drop("groups")
    )
    return stored(grouped.join(mixed, "token"), "shingle-open")


def _most_shared(pairs: DataFrame) -> DataFrame:
    """For each ``id``, the ``hub`` that it meets in the most buckets."""
    return (
        pairs.groupBy("id", "hub")
        .agg(F.count(F.lit(1)).alias("shared"))
        .groupBy("id")
        .agg(F.max_by("hub", F.struct("shared", "hub")).alias("hub"))
    )


def _other_hubs(rows: DataFrame, turn: int) -> DataFrame:
    """Pairs of texts outside their bucket's main group with another text inside it."""
    inside = F.when(F.col("group") == F.col("main"), F.xxhash64(F.lit(turn), "id"))
    hubs = rows.groupBy("token").agg(F.min_by("id", inside).alias("hub"))
    return _most_shared(rows.filter(F.col("group") != F.col("main")).join(hubs, "token"))


def _open_pairs(rows: DataFrame, similarity: int) -> DataFrame:
    """All pairs ``(id, hub)`` that share a bucket but no group and could be similar."""
    # A text's tokens in other buckets are shared with no text of another group.
    earlier = Window.partitionBy("id").orderBy("place")
    rows = stored(rows.withColumn("earlier", F.row_number().over(earlier) - 1), "shingle-open")
    strays = rows.filter(F.col("group") != F.col("main")).select(
        "token",
        F.col("id").alias("hub"),
        F.col("size").alias("hub_size"),
        F.col("place").alias("hub_place"),
        F.col("earlier").alias("hub_earlier"),
        F.col("group").alias("hub_group"),
    )
    # What both can share after this token, and at most before it. If it is the first
    # token that they share, there is nothing before it.
    after = 1 + F.least(F.col("size") - F.col("place"), F.col("hub_size") - F.col("hub_place"))
    before = F.least("earlier", "hub_earlier")
    needed = similarity * (F.col("size") + F.col("hub_size"))
    both_stray = F.col("group") != F.col("main")
    low, high = F.least("id", "hub"), F.greatest("id", "hub")
    smaller = F.least("size", "hub_size")
    # Either text of a pair can be the stray one, depending on the token. All tokens that
    # the two share count together.
    return (
        rows.join(strays, "token")
        .filter(F.col("group") != F.col("hub_group"))
        .filter(100 * F.least("size", "hub_size") >= similarity * F.greatest("size", "hub_size"))
        .filter((100 + similarity) * (before + after) >= needed)
        .filter(~both_stray | (F.col("id") > F.col("hub")))
        .groupBy(low.alias("low"), high.alias("high"), smaller.alias("smaller"))
        .agg(
            F.min("hub").alias("hub"),
            F.count(F.lit(1)).alias("shared"),
            F.bool_or((100 + similarity) * after >= needed).alias("possible"),
        )
        .filter(F.col("possible") & (F.col("shared") >= F.floor(F.col("smaller") / 20) + 1))
        .select(F.when(F.col("hub") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("id"), "hub")
    )


def near_duplicates(
    df: DataFrame, key: str, text: str = "text", width: int = 5, similarity: int = 75
) -> DataFrame:
    """``(key, n_shingles, component_id)`` for every row of ``df``.

    Texts are linked if the Jaccard similarity of their word shingles is at
    least ``similarity`` percent; ``component_id`` is the smallest key reachable
    by links. ``key`` is an integer and not NULL. A text without words (or a
    NULL) is linked with nothing, also not with another such text; equal texts
    are always linked. Other columns play no part.
    """
    spark = df.sparkSession
    texts = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    profiles = stored_from_texts(texts.mapInArrow(_profiles(width), _PROFILE), "shingle-profiles")
    frequent = spark.sparkContext.broadcast(_frequent(profiles))
    # Texts with equal sets form a class; its smallest key stands for it.
    same_set = ["n_shingles", "low", "high"]
    sets = profiles.filter("slice is null").drop("slice", "counts")
    classes = sets.filter("n_shingles > 0").groupBy(same_set).agg(F.min("id").alias("class"))
    sets = stored(
        sets.join(classes, same_set, "left").select("id", "n_shingles", F.coalesce("class", "id").alias("class")),
        "shingle-sets",
    )
    copies = sets.filter((F.col("id") != F.col("class")) | (F.col("n_shingles") == 0)).select("id")
    texts = texts.join(broadcast_numbers(copies), "id", "left_anti")

    # Salt 0 is a whole bucket, so a text alone in it shares the token with no other. A text
    # alone in a part of a split bucket may share it with texts of the other parts.
    bucket = Window.partitionBy("token", "salt")
    buckets = stored_from_texts(
        texts.mapInArrow(_prefixes(width, similarity, frequent), _TOKEN)
        .withColumn("hub", F.min("id").over(bucket))
        .withColumn("last", F.max("id").over(bucket))
        .filter((F.col("hub") < F.col("last")) | (F.col("salt") > 0))
        .drop("last"),
        "shingle-buckets",
    )
    # Hubs of a frequent token's parts are compared with one of them.
    split = buckets.filter("salt > 0").groupBy("token").agg(F.min("hub").alias("first"))
    between = buckets.join(split, "token").select(F.col("hub").alias("id"), F.col("first").alias("hub")).distinct()
    check = _compared(width, similarity, frequent)
    pairs = _most_shared(buckets.filter(F.col("id") != F.col("hub"))).unionByName(between.filter("id <> hub"))
    pairs = stored(pairs.distinct(), "shingle-pairs")
    links, compared, rows = _links(texts, pairs, check), pairs, buckets
    for turn in range(MORE_HUBS + 1):
        rows = _open_buckets(rows, links)
        pairs = _other_hubs(rows, turn) if turn < MORE_HUBS else _open_pairs(rows, similarity)
        known = compared.select(F.greatest("id", "hub").alias("high"), F.least("id", "hub").alias("low"))
        is_known = (F.greatest("id", "hub") == F.col("high")) & (F.least("id", "hub") == F.col("low"))
        pairs = stored(pairs.join(known, is_known, "left_anti"), "shingle-pairs")
        links, compared = links.unionByName(_links(texts, pairs, check)), compared.unionByName(pairs)
    groups = star_edges(links).select(F.col("u").alias("class"), F.col("v").alias("root"))
    return sets.join(groups, "class", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("root", "class").alias("component_id")
    )
