"""Approximate nearest neighbours by cosine, abandoning candidates early.

Vectors are scaled to length 1, turned by a random rotation and put into the
lists of a k-means index. A query scans its nearest lists. There, distances are
summed over blocks of columns; after a rotation each block is a random sample
of the whole distance, so a candidate whose partial distance is already too
large for a place among the nearest is abandoned by a hypothesis test. What is
left is measured exactly on the original vectors.

Equal vectors are indexed once, with the smallest ids that an answer could need.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcheck.llm.tables import stored, uniform

#: Width of a column block, and how many standard deviations a candidate may stray.
COLUMNS = 16
DEVIATIONS = 2.1
ROWS_PER_BLOCK = 4096


@dataclass
class Index:
    """Rotation and list centres, fitted on a sample."""

    rotation: np.ndarray
    centres: np.ndarray
    probes: int = 1

    def turned(self, vectors: pd.Series) -> np.ndarray:
        x = np.array(vectors.tolist(), np.float64).reshape(len(vectors), len(self.rotation))
        return x / np.linalg.norm(x, axis=1, keepdims=True) @ self.rotation

    def nearest_lists(self, turned: np.ndarray, n: int) -> np.ndarray:
        distance = (self.centres**2).sum(1) - 2 * turned @ self.centres.T
        return np.argsort(distance, axis=1, kind="stable")[:, :n]

    def lists_to_scan(self, turned: np.ndarray, sizes: np.ndarray, least: int) -> list[np.ndarray]:
        """The ``probes`` nearest lists of each row, and further ones until they hold ``least`` vectors."""
        near = self.nearest_lists(turned, len(self.centres))
        needed = (np.cumsum(sizes[near], axis=1) < least).sum(axis=1) + 1
        return [row[: max(self.probes, n)] for row, n in zip(near, needed)]


def fit(sample: pd.Series, lists: int, recall: float, k: int, rounds: int = 12, seed: int = 5) -> Index:
    """A random rotation, centres by k-means, and how many lists a query has to scan.

    That number is measured on the sample: its lists must hold the share
    ``recall`` of the true ``k`` nearest neighbours of 400 sampled vectors.
    """
    random = np.random.default_rng(seed)
    rotation, _ = np.linalg.qr(random.normal(size=(len(sample.iloc[0]),) * 2))
    index = Index(rotation, np.zeros((1, len(rotation))))
    x = index.turned(sample)
    index.centres = x[random.choice(len(x), min(lists, len(x)), replace=False)]
    for _ in range(rounds):
        own = index.nearest_lists(x, 1)[:, 0]
        sizes = np.bincount(own, minlength=len(index.centres))
        sums = np.zeros_like(index.centres)
        np.add.at(sums, own, x)
        index.centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], index.centres)
    if len(index.centres) > 1:
        own = index.nearest_lists(x, 1)[:, 0]
        asked = random.choice(len(x), min(400, len(x)), replace=False)
        near = np.argsort(-(x[asked] @ x.T), axis=1, kind="stable")[:, 1 : k + 1]
        places = np.argsort(index.nearest_lists(x[asked], len(index.centres)), axis=1)
        needed = np.take_along_axis(places, own[near], axis=1)
        index.probes = int(np.quantile(needed, recall, method="higher")) + 1
    return index


def scan(query: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Rows that may be among the ``k`` nearest to ``query``, by partial distances."""
    size = len(query)
    if len(rows) <= 2 * k:
        return np.arange(len(rows))
    first = ((rows[:, :COLUMNS] - query[:COLUMNS]) ** 2).sum(1)
    # The rows that look nearest on the first block set the distance to beat.
    likely = np.argpartition(first, k - 1)[:k]
    limit = ((rows[likely] - query) ** 2).sum(1).max()
    alive, partial = np.arange(len(rows)), first
    for done in range(COLUMNS, size + COLUMNS, COLUMNS):
        seen = min(done, size)
        slack = (1 + DEVIATIONS / np.sqrt(seen)) ** 2 if seen < size else 1 + 1e-9
        keep = partial * size / seen <= limit * slack
        alive, partial = alive[keep], partial[keep]
        if seen == size:
            break
        block = slice(seen, min(seen + COLUMNS, size))
        partial = partial + ((rows[alive, block] - query[block]) ** 2).sum(1)
    # With the likely rows, at least k are left even if the test has abandoned some of them.
    return np.union1d(alive, likely)


def _usable(vector: str):
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def search(
    df: DataFrame,
    is_query,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
    sample_rows: int = 20_000,
    recall: float = 0.96,
) -> DataFrame:
    """``(query_id, rank, key, score)``: the ``k`` nearest rows found for each query row.

    ``is_query`` is a condition on ``df``. Every row but the query itself is a
    candidate. ``score`` is the cosine in double precision; ties go to the
    smaller key. Vectors that are NULL or zero, hold a NULL or a number that is
    not finite, take no part. Vectors of different lengths have no cosine, so each
    length is searched on its own, one after another. An index is
    fitted on at most ``sample_rows`` vectors and holds all of them; queries scan
    as many lists as ``recall`` needs there, and more where these hold too few
    vectors, so a query has ``k`` rows whenever there are ``k`` candidates.
    """
    spark = df.sparkSession
    rows = df.filter(_usable(vector)).select(
        F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("is_query")
    )
    schema = f"query_id {df.schema[key].dataType.simpleString()}, rank int, {key} {df.schema[key].dataType.simpleString()}, score double"
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"), F.bool_or("is_query").alias("asked"))
    found = spark.createDataFrame([], schema)
    for own in lengths.filter("asked and n > 1").orderBy("length").collect():
        found = found.unionByName(_search_length(rows.filter(F.size("vector") == own["length"]), key, k, sample_rows, recall))
    return found


def _search_length(rows: DataFrame, key: str, k: int, sample_rows: int, recall: float) -> DataFrame:
    """The search among ``rows (id, vector, is_query)`` of one length."""
    spark = rows.sparkSession
    # One row for equal vectors; k + 1 ids, as the query may be one of them.
    equal = Window.partitionBy("vector").orderBy("id")
    vectors = stored(
        rows.withColumn("row", F.row_number().over(equal))
        .filter(F.col("row") <= k + 1)
        .groupBy("vector")
        .agg(F.array_sort(F.collect_list("id")).alias("ids")),
        "vectors",
    )
    n = vectors.count()
    sample = vectors.orderBy(uniform(7, "vector"), "vector").limit(sample_rows).select("vector").toPandas()
    lists = 1 if n <= ROWS_PER_BLOCK else min(int(np.sqrt(n)), sample_rows // 20)
    index = spark.sparkContext.broadcast(fit(sample["vector"], lists, recall, k))

    @F.pandas_udf("int")
    def list_of(vectors: pd.Series) -> pd.Series:
        return pd.Series(index.value.nearest_lists(index.value.turned(vectors), 1)[:, 0])

    indexed = stored(vectors.withColumn("list", list_of("vector")), "vector-lists")
    sizes = np.zeros(len(index.value.centres), np.int64)
    for own in indexed.groupBy("list").agg(F.count(F.lit(1)).alias("n")).collect():
        sizes[own["list"]] = own["n"]

    @F.pandas_udf("array<int>")
    def lists_to_scan(vectors: pd.Series) -> pd.Series:
        return pd.Series(index.value.lists_to_scan(index.value.turned(vectors), sizes, k + 1))

    questions = stored(
        rows.filter("is_query").select("vector").distinct().withColumn("list", F.explode(lists_to_scan("vector"))),
        "vector-queries",
    )

    def blocks(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_BLOCK).cast("int").alias(name))

    # A long list is scanned in blocks, and so are many queries of one list.
    cells = blocks(indexed, "row_blocks").join(blocks(questions, "query_blocks"), "list")

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("vector"), own).cast("int").alias(own[:-1])
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1])
        return table.join(cells, "list").select(*table.columns, mine, every)

    def scanned(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(queries):
            x = np.array(candidates["vector"].tolist())
            turned, asked = (index.value.turned(t["vector"]) for t in (candidates, queries))
            length = np.linalg.norm(x, axis=1)
            first = np.array([ids[0] for ids in candidates["ids"]])
            for vector, query in zip(queries["vector"], asked):
                near = scan(query, turned, k + 1)
                score = x[near] @ vector / (length[near] * np.linalg.norm(vector))
                best = np.lexsort((first[near], -score))[: k + 1]
                found.extend(zip([vector] * len(best), candidates["ids"].iloc[near[best]], score[best]))
        return pd.DataFrame(found, columns=["vector", "ids", "score"])

    cell = ["list", "row_block", "query_block"]
    found = (
        dealt(indexed, "row_blocks", "query_blocks").groupBy(cell)
        .cogroup(dealt(questions, "query_blocks", "row_blocks").groupBy(cell))
        .applyInPandas(scanned, f"vector array<double>, ids {vectors.schema['ids'].dataType.simpleString()}, score double")
    )
    best = Window.partitionBy("vector").orderBy(F.desc("score"), F.col("ids")[0])
    answers = (
        found.withColumn("row", F.row_number().over(best))
        .filter(F.col("row") <= k + 1)
        .select("vector", F.explode("ids").alias("found"), "score")
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return (
        rows.filter("is_query").select(F.col("id").alias("query_id"), "vector")
        .join(answers, "vector")
        .filter(F.col("query_id") != F.col("found"))
        .withColumn("rank", F.row_number().over(nearest))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("found").alias(key), "score")
    )
