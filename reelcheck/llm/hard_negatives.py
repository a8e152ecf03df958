"""Hard negatives: rows of other labels that score nearly as high as an anchor's true matches.

Vectors become whole numbers, so scores are exact. Rows are packed by sorting and
tiling into leaves of nearby vectors, with boxes around leaves and around groups
of boxes. A box gives an interval of the inner product for each coordinate, and
their sum bounds the score of every row inside. A search opens the most promising
box first and passes over those that lie outside the wanted scores, or strictly
below the last row found so far.

Every block of queries meets every block of rows: the share of the work that
boxes can't save is spread over all tasks, and only a few rows per query leave them.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcheck.llm.tables import stored
from reelcheck.sources.broadcast import broadcast_if_small

#: Rows in a leaf, boxes in a box above, and the rows and queries that one task takes.
LEAF_ROWS = 128
BOXES_PER_BOX = 16
ROWS_PER_TREE = 16_384
QUERIES_PER_TASK = 1_024


def tiles(points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """Row numbers in leaves, by sorting along one coordinate after the other and cutting into slabs."""
    leaves, waiting = [], [(np.arange(len(points)), 0)]
    while waiting:
        rows, axis = waiting.pop()
        pages = math.ceil(len(rows) / leaf_rows)
        if pages <= 1 or axis == points.shape[1]:
            leaves.extend(rows[i : i + leaf_rows] for i in range(0, len(rows), leaf_rows))
            continue
        slabs = math.ceil(pages ** (1 / (points.shape[1] - axis)))
        size = math.ceil(pages / slabs) * leaf_rows
        rows = rows[np.argsort(points[rows, axis], kind="stable")]
        waiting.extend((rows[i : i + size], axis + 1) for i in reversed(range(0, len(rows), size)))
    return leaves


class PackedTree:
    """Rows packed into leaves, with the boxes of every level from the leaves up."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        leaves = tiles(points)
        order = np.concatenate(leaves)
        self.points, self.ids, self.labels = points[order], ids[order], labels[order]
        self.ends = np.cumsum([0, *map(len, leaves)])
        low = np.minimum.reduceat(self.points, self.ends[:-1])
        high = np.maximum.reduceat(self.points, self.ends[:-1])
        self.levels = [(low, high)]
        while len(low) > BOXES_PER_BOX:
            starts = np.arange(0, len(low), BOXES_PER_BOX)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((low, high))

    def search(self, query: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[list]:
        """Per window ``low`` to ``high`` of scores, the first ``k`` wanted rows as (-score, id)."""
        found: list[list] = [[] for _ in low]
        floor = low.astype(float)  # rises to the score of the k-th row found
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        queue: list[tuple[float, int, int, float]] = []

        def opened(level: int, first: int, last: int) -> None:
            least, most = (side[first:last] for side in self.levels[level])
            upper, lower = most @ up + least @ down, least @ up + most @ down
            useful = ((upper[:, None] >= floor) & (lower[:, None] <= high)).any(1)
            for box in np.flatnonzero(useful).tolist():
                heapq.heappush(queue, (-upper[box], level, first + box, lower[box]))

        opened(len(self.levels) - 1, 0, len(self.levels[-1][0]))
        while queue:
            upper, level, box, lower = heapq.heappop(queue)
            windows = np.flatnonzero((-upper >= floor) & (lower <= high)).tolist()
            if not windows:
                continue
            if level:
                opened(level - 1, box * BOXES_PER_BOX, (box + 1) * BOXES_PER_BOX)
                continue
            rows = slice(self.ends[box], self.ends[box + 1])
            scores = self.points[rows] @ query
            for w in windows:
                hits = np.flatnonzero(wanted[rows] & (scores >= floor[w]) & (scores <= high[w]))
                if len(hits):
                    best = found[w] + list(zip((-scores[hits]).tolist(), self.ids[rows][hits].tolist()))
                    found[w] = heapq.nsmallest(k, best)
                    if len(found[w]) == k:
                        floor[w] = -found[w][-1][0]
        return found


def _searched(
    rows: DataFrame, queries: DataFrame, k: int, same_label: bool, window: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """``(query, asked, id, score)``: the first ``k`` rows for each score ``asked`` about.

    ``window`` turns those scores into the lowest and highest score wanted.
    """
    id_type = rows.schema["id"].dataType.simpleString()
    blocks = queries.groupBy("width").agg(F.ceil(F.count(F.lit(1)) / QUERIES_PER_TASK).cast("int").alias("blocks"))
    trees = rows.groupBy("width").agg(F.collect_set("tree").alias("trees"))
    cells = broadcast_if_small(stored(blocks.join(trees, "width"), "search-cells"), 10_000)
    cell = ["width", "tree", "block"]
    dealt_rows = rows.join(cells, "width").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt_queries = (
        queries.join(cells, "width")
        .withColumn("block", F.pmod(F.xxhash64("query"), "blocks").cast("int"))
        .withColumn("tree", F.explode("trees"))
    )

    def searched(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            tree = PackedTree(np.array(rows["vector"].tolist()), rows["id"].to_numpy(), rows["label"].to_numpy())
            for label, alike in queries.groupby("label"):
                wanted = (tree.labels == label) == same_label
                for query, vector, asked in zip(alike["query"], alike["vector"], alike["asked"]):
                    best = tree.search(vector, wanted, *window(asked), k)
                    found.extend((query, a, i, int(-s)) for a, of_window in zip(asked, best) for s, i in of_window)
        return pd.DataFrame(found, columns=["query", "asked", "id", "score"])

    best = Window.partitionBy("query", "asked").orderBy(F.desc("score"), "id")
    return (
        dealt_rows.select(*cell, "id", "label", "vector").groupBy(cell)
        .cogroup(dealt_queries.select(*cell, "query", "label", "vector", "asked").groupBy(cell))
        .applyInPandas(searched, f"query string, asked bigint, id {id_type}, score bigint")
        .withColumn("row", F.row_number().over(best))
        .filter(F.col("row") <= k)
        .drop("row")
    )


def mine(
    df: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    lowest: int = 50,
    highest: int = 95,
    scale: int = 256,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    An anchor is a row that satisfies ``is_anchor``. Its positives are the
    ``positives`` other rows of its label with the highest scores; for each of them,
    the negatives are the first ``negatives`` rows of other labels that score
    ``lowest`` to ``highest`` percent of the positive. A score is the inner product
    of components rounded down to 1/``scale``; ties go to the smaller key.

    Rows with a NULL label or vector, or a component that is NULL or not finite,
    take no part; vectors meet only those of their length. Repeated rows count once.
    Positives without such negatives give no rows, and neither does an empty table.
    Scores are exact while they stay below 2**53, so for components up to some 10,000.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = df.filter(F.col(label).isNotNull() & F.col(vector).isNotNull() & finite & (F.size(vector) > 0)).select(
        F.col(key).alias("id"),
        F.col(label).alias("label"),
        whole.alias("vector"),
        F.size(vector).alias("width"),
        is_anchor.alias("is_anchor"),
    )
    # Equal vectors of one label have equal answers, so they are one query.
    query = F.md5(F.concat_ws(",", F.col("label").cast("string"), F.col("vector").cast("array<string>")).cast("binary"))
    usable = stored(usable.withColumn("query", query), "whole-vectors")

    # Of such rows, no answer needs more than the first few keys and the anchor's own.
    equal = Window.partitionBy("query").orderBy("id")
    rows = (
        usable.withColumn("row", F.dense_rank().over(equal))
        .filter(F.col("row") <= max(positives + 1, negatives))
        .dropDuplicates(["query", "id"])
        .select("id", "label", "vector", "width")
    )
    rows = stored(rows, "searched-vectors")
    trees = max(1, math.ceil(rows.count() / ROWS_PER_TREE))
    rows = stored(
        rows.repartitionByRange(trees, "width", F.col("vector")[0], "id").withColumn("tree", F.spark_partition_id()),
        "packed-vectors",
    )

    anchors = usable.filter("is_anchor").select("id", "query").distinct()
    queries = usable.filter("is_anchor").dropDuplicates(["query"]).select("query", "label", "vector", "width")

    def any_score(asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.full(len(asked), -np.inf), np.full(len(asked), np.inf)

    def share_of(asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return -(-asked * lowest // 100), asked * highest // 100

    # Sorted by falling score, then key.
    def listed(*columns: str) -> Column:
        return F.array_sort(F.collect_list(F.struct(*columns, (-F.col("score")).alias("order"), "id")))

    near = _searched(rows, queries.withColumn("asked", F.array(F.lit(0).cast("long"))), positives + 1, True, any_score)
    near = stored(near.groupBy("query").agg(listed().alias("near")), "positives")
    asked = F.array_distinct(F.transform("near", lambda x: -x["order"]))
    far = _searched(rows, queries.join(near, "query").withColumn("asked", asked).drop("near"), negatives, False, share_of)
    answers = near.join(far.groupBy("query").agg(listed("asked").alias("far")), "query")

    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("anchor_id")), 1, positives)
    found = F.filter("far", lambda x: x["asked"] == -F.col("positive.order"))
    return (
        anchors.withColumnRenamed("id", "anchor_id")
        .join(broadcast_if_small(stored(answers, "answers"), 50_000), "query")
        .select("anchor_id", "far", F.explode(others).alias("positive"))
        .select("anchor_id", "positive", F.posexplode(found).alias("place", "negative"))
        .select(
            "anchor_id",
            F.col("positive.id").alias("positive_id"),
            (F.col("place") + 1).cast("int").alias("rank"),
            F.col("negative.id").alias("negative_id"),
            (-F.col("positive.order")).alias("positive_score"),
            (-F.col("negative.order")).alias("negative_score"),
        )
    )
