"""Texts joined by the share of three-character pieces that they have in common.

Two texts that share enough pieces also share two of the rarest few pieces of each. Texts
meet only where both have the same two pieces, or the same one if it is rare, so the number
of texts that meet by chance stays small when ids or dates make up most of them. Those whose
sizes and sketches leave room for the similarity asked for are compared piece by piece. All
of it runs on Spark's own functions.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcheck.functions import clean_title, normalize_key
from reelcheck.functions.unicode import nfc
from reelcheck.operators.keys import LOAD_ORDER
from reelcheck.operators.matching import ROUTE_NONE, with_task_match
from reelcheck.sources.broadcast import broadcast_if_small
from reelcheck.sources.scratch import stored

PIECE = 3
#: Rows of the piece count table that are broadcast, some 50 MB.
MAX_BROADCAST_PIECES = 500_000
#: Texts that a piece may occur in to count as rare, so that sharing it alone is enough to meet.
RARE = 50
#: Bits of a piece's rank that tell apart pieces found in equally many texts.
RANK_BITS = 40
#: 64 bits, one of them set by each piece: they differ in at most as many bits as the texts do in pieces.
SKETCH = "aggregate(pieces, 0L, (bits, piece) -> bits | shiftleft(1L, pmod(hash(piece), 64)))"


def pieces(text: str) -> Column:
    """The distinct three-character pieces of a text, none for shorter ones."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - PIECE + 1, F.lit(1)))
    cut = F.array_distinct(F.transform(starts, lambda i: F.substr(F.col(text), i, F.lit(PIECE))))
    return F.when(F.length(text) >= PIECE, cut)


def meeting_keys(ranked: Column, least_common: Column) -> Column:
    """The keys under which a text meets those that share ``least_common`` or more of its pieces.

    ``ranked`` has the ranks of the text's pieces, rarest first. The first piece that two
    such texts share is among the first ``size - least_common + 1`` of each, the second one
    at most one place later. Pieces with equal ranks only make more texts meet.
    """
    last = F.size(ranked) - least_common + 1

    def keys(rank: Column, place: Column) -> Column:
        later = F.slice(ranked, place + 2, last - place)
        both = F.transform(later, lambda other: F.xxhash64(rank, other))
        is_rare = rank < F.lit((RARE + 1) << RANK_BITS)
        return F.when(is_rare, F.array(rank)).when(least_common < 2, F.concat(F.array(rank), both)).otherwise(both)

    return F.array_distinct(F.flatten(F.transform(F.slice(ranked, F.lit(1), F.greatest(last, F.lit(0))), keys)))


def pairs_to_compare(texts: DataFrame, share: Fraction) -> DataFrame:
    """Distinct ``(left, right)`` ids of texts that may have a similarity of at least ``share``.

    ``texts`` has ``id``, ``is_left`` and ``pieces``.
    """
    up, down = share.numerator, share.denominator
    sized = texts.select("id", "is_left", F.size("pieces").alias("size"), F.expr(SKETCH).alias("sketch"), "pieces")
    each = sized.withColumn("piece", F.explode("pieces")).drop("pieces")
    # Pieces of one side only are shared by no pair.
    counts = each.groupBy("piece").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_left").alias("n_left"))
    rank = F.shiftleft(F.least("n", F.lit(1 << 22)), RANK_BITS) + F.shiftrightunsigned(F.xxhash64("piece"), 64 - RANK_BITS)
    counts = stored(counts.filter("n_left > 0 and n_left < n").select("piece", rank.alias("rank")), "piece-ranks")
    least_common = F.ceil(F.col("size") * up / down - 1e-9).cast("int")
    keys = (
        each.join(broadcast_if_small(counts, MAX_BROADCAST_PIECES), "piece")
        .groupBy("id", "is_left", "size", "sketch")
        .agg(F.array_sort(F.collect_list("rank")).alias("ranked"))
        .filter(F.size("ranked") >= least_common)
        .select("id", "is_left", "size", "sketch", F.explode(meeting_keys(F.col("ranked"), least_common)).alias("key"))
    )

    def side(is_left: bool, prefix: str) -> DataFrame:
        rows = keys.filter(F.col("is_left") == is_left)
        return rows.select("key", *[F.col(c).alias(prefix + c) for c in ("id", "size", "sketch")])

    near_size = F.least("l_size", "r_size") * down >= F.greatest("l_size", "r_size") * up
    apart = F.bit_count(F.col("l_sketch").bitwiseXOR(F.col("r_sketch")))
    return (
        side(True, "l_")
        .join(side(False, "r_"), "key")
        .filter(near_size & (apart * (down + up) <= (F.col("l_size") + F.col("r_size")) * (down - up)))
        .select(F.col("l_id").alias("left"), F.col("r_id").alias("right"))
        .distinct()
    )


def texts_with_pieces(left: DataFrame, right: DataFrame) -> DataFrame:
    """The distinct texts of both sides that have pieces, as ``(id, is_left, text, pieces)``."""
    both = left.distinct().withColumn("is_left", F.lit(True)).unionByName(right.distinct().withColumn("is_left", F.lit(False)))
    cut = both.withColumn("pieces", pieces("text")).filter(F.col("pieces").isNotNull())
    # Stored, so that each text keeps its number.
    return stored(cut.select(F.monotonically_increasing_id().alias("id"), "is_left", "text", "pieces"), "text-pieces")


def similar_texts(left: DataFrame, right: DataFrame, least: str = "0.8") -> DataFrame:
    """``(left, right, similarity)`` of distinct texts with a similarity of at least ``least``.

    Both sides have one column ``text``. Similarity is the number of distinct pieces
    found in both texts over the number found in at least one.
    """
    share = Fraction(least)
    texts = texts_with_pieces(left, right)

    def side(is_left: bool, name: str) -> DataFrame:
        rows = texts.filter(F.col("is_left") == is_left)
        return rows.select(F.col("id").alias(name), F.col("text").alias(name + "_text"), F.col("pieces").alias(name + "_pieces"))

    common = F.size(F.array_intersect("left_pieces", "right_pieces"))
    union = F.size("left_pieces") + F.size("right_pieces") - common
    return (
        pairs_to_compare(texts, share)
        .join(side(True, "left"), "left")
        .join(side(False, "right"), "right")
        .filter(common * share.denominator >= union * share.numerator)
        .select(F.col("left_text").alias("left"), F.col("right_text").alias("right"), (common / union).alias("similarity"))
    )


def suggested_matches(files: DataFrame, tasks: DataFrame) -> DataFrame:
    """``(clean_name, title_key, task_id, similarity, files)``: the likeliest task of renamed recordings.

    For each name (in Unicode NFC) that finds no task by GUID or title, the most
    similar title key of at least 80% similarity; ties go to the smallest key. The
    task is the last one with that key, and ``files`` counts the recorded files of
    that name.
    """
    unmatched = with_task_match(files, tasks).filter((F.col("route") == ROUTE_NONE) & (F.col("clean_name") != ""))
    names = stored(
        unmatched.select(nfc(F.col("clean_name")).alias("clean_name"), normalize_key("id").alias("id"))
        .groupBy("clean_name")
        .agg(F.count_distinct("id").alias("files")),
        "unmatched-names",
    )
    titles = stored(
        tasks.select(clean_title("title").alias("title"), normalize_key("id").alias("task_id"), LOAD_ORDER)
        .filter(F.col("title") != "")
        .groupBy("title")
        .agg(F.max(F.struct(LOAD_ORDER, "task_id")).alias("last"))
        .groupBy(nfc(F.col("title")).alias("title_key"))
        .agg(F.max("last")["task_id"].alias("task_id")),
        "title-keys",
    )
    similar = similar_texts(names.select(F.col("clean_name").alias("text")), titles.select(F.col("title_key").alias("text")))
    best = similar.groupBy(F.col("left").alias("clean_name")).agg(
        F.min(F.struct((-F.col("similarity")).alias("order"), F.col("right").alias("title_key"))).alias("best")
    )
    return (
        best.select("clean_name", "best.title_key", (-F.col("best.order")).alias("similarity"))
        .join(names, "clean_name")
        .join(titles, "title_key")
        .select("clean_name", "title_key", "task_id", "similarity", "files")
    )
