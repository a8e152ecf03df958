"""Removal of long passages that repeat, within a text or across texts.

Every byte goes that lies in a string of ``LENGTH`` bytes which also starts
anywhere else. Comparing all suffixes of a corpus would sort far more than the
corpus; instead each text marks anchors, positions that depend only on the
bytes around them, so that any two equal strings of ``LENGTH`` bytes have an
anchor at the same place. Suffixes are compared at anchors that share their
first ``GRAM`` bytes.

There the suffixes are sorted with their longest common prefixes, and a scan
with a stack turns these into the tree of common-prefix intervals: each node
holds all places where one string occurs. What the places of a node have in
common to their left tells how far the string extends there. Where the left
extensions differ, a maximal repeat ends, and with it what its places lose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcheck.llm.shingles import RunHashes, scramble
from reelcheck.llm.tables import BROADCAST_ROWS, broadcast_numbers, stored, stored_from_texts

LENGTH = 200
GRAM = 40
#: An anchor lies at most this far behind the start of the string it stands for.
REACH = LENGTH - GRAM
#: Contexts of one anchor string that are sorted together (360 bytes each).
CONTEXTS_PER_TREE = 20_000
#: Bytes of a text that are hashed at once.
_PIECE = 1 << 20
#: Anchors that a task holds before it passes them on.
_ANCHORS_PER_BATCH = 100_000
#: Contexts that a task holds before it passes them on.
_CONTEXTS_PER_BATCH = 5_000
#: Texts whose remains are held at once.
_TEXTS_PER_CUT = 200


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def _anchor_places(data: np.ndarray) -> np.ndarray:
    """Anchor positions of a text of at least ``LENGTH`` bytes, in order.

    Every ``LENGTH`` bytes have one: where the hash of ``GRAM`` bytes is least,
    the last such place if there are several.
    """
    found, low = [], np.uint64(_PIECE - 1)
    for first in range(0, len(data) - LENGTH + 1, _PIECE - LENGTH):
        part = data[first : first + _PIECE]
        at = np.arange(len(part) - GRAM + 1)
        least = (scramble(RunHashes(part).of(at, at + GRAM)) & ~low) | (low - at.astype(np.uint64))
        size = 1
        while 2 * size <= REACH + 1:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        rest = REACH + 1 - size
        if rest:
            least = np.minimum(least[:-rest], least[rest:])
        found.append(first + np.unique(low - (least & low)).astype(np.int64))
    return np.unique(np.concatenate(found))


def anchors(data: np.ndarray) -> np.ndarray:
    """One column per anchor of a text: its position and four hashes.

    The hashes are of the ``GRAM`` bytes at the anchor, of all bytes that a
    repeat through it could need, and of the gram with half of ``REACH`` to its
    left and to its right. Places in one repeat agree in one of the last two.
    """
    if len(data) < LENGTH:
        return np.zeros((5, 0), np.int64)
    places, columns = _anchor_places(data), []
    for first in range(0, len(data), _PIECE):
        at = places[np.searchsorted(places, first) : np.searchsorted(places, first + _PIECE)]
        low = max(first - REACH, 0)
        runs = RunHashes(data[low : first + _PIECE + LENGTH])

        def around(before: int, after: int) -> np.ndarray:
            start, end = np.maximum(at - before, 0), np.minimum(at + after, len(data))
            shape = ((at - start) * 1024 + end - at).astype(np.uint64)
            return scramble(runs.of(start - low, end - low) ^ scramble(shape)).view(np.int64)

        half = REACH // 2
        sides = around(half, GRAM) >> 32, around(0, GRAM + half) >> 32
        columns.append(np.stack([at, around(0, GRAM), around(REACH, LENGTH), *sides]))
    return np.concatenate(columns, axis=1)


def _matrix(parts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    rows = np.frombuffer(b"".join(part.ljust(width, b"\0") for part in parts), np.uint8)
    return rows.reshape(len(parts), width), np.fromiter(map(len, parts), np.int64, len(parts))


def _common(rows: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row in ``order`` with the next one."""
    differ = rows[order[1:]] != rows[order[:-1]]
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return np.minimum(first, np.minimum(lengths[order[1:]], lengths[order[:-1]]))


def intervals(common: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Common-prefix intervals ``(length, first, last)`` of a sorted list of suffixes.

    ``common`` has the common prefix of each suffix with the next. Every group
    of suffixes that shares more than its neighbours do comes once, complete.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*common.tolist(), 0]):
        first = i
        while stack and stack[-1][0] > length:
            top, first = stack.pop()
            yield top, first, i
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def extents(lefts: list[bytes], rights: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """How far repeats of ``LENGTH`` bytes or more reach to both sides of each anchor.

    ``lefts`` has the bytes before each anchor, nearest first, ``rights`` those
    from it on. Both results are 0 for an anchor in no such repeat.
    """
    n = len(rights)
    reach_left, reach_right = np.zeros(n, np.int64), np.zeros(n, np.int64)
    right, left = _matrix(rights, LENGTH), _matrix(lefts, REACH)
    order = np.array(sorted(range(n), key=rights.__getitem__), np.int64)
    left_rank = np.empty(n, np.int64)
    left_rank[sorted(range(n), key=lefts.__getitem__)] = np.arange(n)

    def extend(places: np.ndarray, length: int | np.ndarray, shared: np.ndarray) -> None:
        enough = shared + length >= LENGTH
        np.maximum.at(reach_left, places[enough], shared[enough])
        np.maximum.at(reach_right, places[enough], np.broadcast_to(length, shared.shape)[enough])

    common = _common(*right, order)
    # Intervals of two suffixes are the most frequent; their left sides are compared at once.
    pairs = []
    for length, first, last in intervals(common, GRAM):
        if last == first + 1:
            pairs.append(first)
            continue
        places = order[first : last + 1]
        places = places[np.argsort(left_rank[places])]
        shared = _common(*left, places)
        extend(places[:-1], length, shared)
        extend(places[1:], length, shared)
    if pairs:
        a, b = order[pairs], order[np.array(pairs) + 1]
        shared = _common(*left, np.stack([a, b], 1).ravel())[::2]
        extend(a, common[pairs], shared)
        extend(b, common[pairs], shared)
    return reach_left, reach_right


def _anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The anchors of each text with their hashes, some texts at a time."""

    def rows(ids: list[int], parts: list[np.ndarray]) -> pd.DataFrame:
        numbers = np.concatenate([np.zeros((5, 0), np.int64), *parts], axis=1)
        table = dict(zip(("at", "gram", "context", "left", "right"), numbers))
        return pd.DataFrame({"id": np.repeat(np.array(ids, np.int64), [part.shape[1] for part in parts]), **table})

    for batch in batches:
        ids, parts, held = [], [], 0
        for key, text in zip(batch["id"], batch["text"]):
            part = anchors(_bytes(text))
            ids.append(key)
            parts.append(part)
            held += part.shape[1]
            if held > _ANCHORS_PER_BATCH:
                yield rows(ids, parts)
                ids, parts, held = [], [], 0
        if ids:
            yield rows(ids, parts)


def _contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes around the wanted anchors of each text."""
    columns, rows = ["gram", "id", "at", "hot", "before", "after"], []
    for batch in batches:
        for key, text, wanted in zip(batch["id"], batch["text"], batch["wanted"]):
            data = _bytes(text).tobytes()
            for anchor in wanted:
                at = anchor["at"]
                left = data[max(0, at - REACH) : at][::-1]
                rows.append((anchor["gram"], key, at, anchor["hot"], left, data[at : at + LENGTH]))
                if len(rows) == _CONTEXTS_PER_BATCH:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
    yield pd.DataFrame(rows, columns=columns)


def _trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Extents of anchors that come sorted by ``gram``; a group may span batches."""

    def solved(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = extents(rows["before"].tolist(), rows["after"].tolist())
        spans = pd.DataFrame({"id": rows["id"], "start": rows["at"] - left, "end": rows["at"] + right})
        return spans[right > 0]

    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        if held and held[-1]["gram"].iloc[-1] != batch["gram"].iloc[0]:
            yield solved(pd.concat(held, ignore_index=True))
            held = []
        open_group = batch["gram"] == batch["gram"].iloc[-1]
        if not open_group.all():
            yield solved(pd.concat([*held, batch[~open_group]], ignore_index=True))
            held = []
        held.append(batch[open_group])
    if held:
        yield solved(pd.concat(held, ignore_index=True))


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes of all strings of ``LENGTH`` bytes that contain an anchor."""
    columns = ["id", "at", "start", "hash"]
    for batch in batches:
        for first in range(0, len(batch), 500):
            rows = []
            part = batch.iloc[first : first + 500]
            for key, at, left, right in zip(part["id"], part["at"], part["before"], part["after"]):
                data = np.frombuffer(left[::-1] + right, np.uint8)
                starts = np.arange(max(0, len(data) - LENGTH + 1))
                hashes = scramble(RunHashes(data).of(starts, starts + LENGTH)).view(np.int64)
                rows.append(np.stack([np.full(len(starts), key), np.full(len(starts), at), at - len(left) + starts, hashes]))
            yield pd.DataFrame(np.concatenate(rows, axis=1).T, columns=columns)


def _merged(spans: DataFrame) -> DataFrame:
    """``(id, spans)``: the maximal runs that overlapping or touching ``(start, end)`` form."""
    order = Window.partitionBy("id").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start") <= F.col("reached"), 0).otherwise(1)
    runs = (
        spans.withColumn("reached", reached)
        .withColumn("run", F.sum(begins).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return runs.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def repeated_spans(texts: DataFrame, contexts_per_tree: int = CONTEXTS_PER_TREE) -> DataFrame:
    """``(id, spans)`` of the distinct texts ``(id, text)`` that share long strings.

    ``spans`` holds the maximal runs of repeated bytes as ``(start, end)``. An
    anchor string with more than ``contexts_per_tree`` contexts is too large for
    one task. Its group is split into the single strings of ``LENGTH`` bytes
    around the anchors: all places of one are alike, so a second place suffices.
    """
    found = stored_from_texts(
        texts.select("id", "text").mapInPandas(_anchors, "id long, at long, gram long, context long, left int, right int"),
        "repeat-anchors",
    )
    crowds = stored(
        found.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > contexts_per_tree).select("gram"),
        "repeat-crowds",
    )
    crowds = broadcast_numbers(crowds)
    same = Window.partitionBy("gram", "context")

    def several(side: str) -> F.Column:
        own = Window.partitionBy("gram", side)
        return F.min("context").over(own) < F.max("context").over(own)

    small = (
        found.join(crowds, "gram", "left_anti")
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("gram")))
        .filter("n > 1")
        .withColumn("several", several("left") | several("right"))
        .withColumn("last", F.max(F.struct("id", "at")).over(same))
        .withColumn("first", F.min(F.struct("id", "at")).over(same))
        .withColumn("copied", F.col("first") < F.col("last"))
        .withColumn("wanted", F.col("several") & (F.struct("id", "at") == F.col("first")))
        .filter(F.col("copied") | F.col("wanted"))
        .select("id", "at", "gram", "copied", "wanted")
    )
    small = stored(small, "repeat-shared")
    # In a crowd, equal contexts count once, and two in one repeat agree on one side of the anchor.
    crowd = found.join(crowds, "gram")
    spot = F.struct("id", "at")
    alike = stored(
        crowd.groupBy("gram", "context", "left", "right").agg(F.min(spot).alias("first"), F.max(spot).alias("last")),
        "repeat-crowd-contexts",
    )

    def shared(side: str) -> DataFrame:
        several = alike.groupBy("gram", side).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("gram", side)
        several = broadcast_numbers(stored(several, "repeat-crowd-sides"))
        return alike.join(several, ["gram", side], "left_semi").select("gram", "first")

    hot = shared("left").unionByName(shared("right")).distinct().select("first.id", "first.at", "gram", F.lit(True).alias("hot"))
    twice = stored(alike.filter(F.col("first") < F.col("last")).select("gram", "context"), "repeat-crowd-copies")
    copied = small.filter("copied").select("id", "at").unionByName(
        crowd.join(broadcast_numbers(twice), ["gram", "context"], "left_semi").select("id", "at")
    )
    wanted = small.filter("wanted").select("id", "at", "gram", F.lit(False).alias("hot")).unionByName(hot)
    wanted = stored(wanted.groupBy("id").agg(F.collect_list(F.struct("at", "gram", "hot")).alias("wanted")), "repeat-wanted")
    contexts = stored_from_texts(
        _with_lists(texts, wanted, "wanted").mapInPandas(
            _contexts, "gram long, id long, at long, hot boolean, before binary, after binary"
        ),
        "repeat-contexts",
    )
    by_tree = (
        contexts.filter("not hot")
        .repartition("gram")
        .sortWithinPartitions("gram")
        .mapInPandas(_trees, "id long, start long, end long")
    )
    strings = stored(
        contexts.filter("hot").mapInPandas(_windows, "id long, at long, start long, hash long"), "repeat-strings"
    )
    # Neighbouring anchors list the same place twice, so places are compared, not counted.
    place = F.struct("id", "start")
    again = strings.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    again = again.filter(F.col("first") < F.col("last")).select("hash")
    by_count = (
        strings.join(again, "hash")
        .groupBy("id", "at")
        .agg(F.min("start").alias("start"), (F.max("start") + LENGTH).alias("end"))
        .drop("at")
    )
    # A context that occurs twice is a repeat as a whole; ends are cut to the text later.
    by_copy = copied.select(
        "id", F.greatest(F.col("at") - REACH, F.lit(0)).alias("start"), (F.col("at") + LENGTH).alias("end")
    )

    return _merged(by_copy.unionByName(by_tree).unionByName(by_count))


def _without(text: str | None, spans) -> tuple[bytes | None, str | None]:
    """The bytes of ``text`` outside ``spans``, and what of them reads as text."""
    if text is None:
        return None, None
    data, at, kept = text.encode("utf-8", "replace"), 0, []
    for span in spans:
        kept.append(data[at : span["start"]])
        at = span["end"]
    kept = b"".join([*kept, data[at:]])
    return kept, kept.decode("utf-8", "ignore")


def _broadcast_lists(df: DataFrame, column: str) -> DataFrame:
    """A stored table with one list per row, broadcast if all lists together are small."""
    total = df.agg(F.sum(F.size(column))).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_ROWS else df


def _with_lists(texts: DataFrame, lists: DataFrame, column: str) -> DataFrame:
    """The texts that have a list in ``lists (id, column)``, with it; no others are shuffled."""
    listed = texts.join(broadcast_numbers(lists.select("id")), "id", "left_semi")
    return listed.join(_broadcast_lists(lists, column), "id")


def remove_repeats(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``df`` with repeated passages cut out of ``text``, and what was cut.

    Adds ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (maximal removed runs); columns of these names are replaced.
    ``text`` becomes the remaining bytes as text, without the parts of a
    character that a cut went through. All copies of a repeated passage go. NULL
    texts count as empty and stay NULL. ``key`` is an integer that names one
    text; a row that repeats another, key included, is a copy of it.
    """
    df = df.drop("kept", "n_bytes", "n_removed", "n_spans")
    digests = [F.xxhash64(text), F.xxhash64(F.lit(1), text)]
    rows = stored(
        df.filter(F.octet_length(text) >= LENGTH).select(
            F.col(key).cast("long").alias("id"), digests[0].alias("low"), digests[1].alias("high")
        ),
        "repeat-digests",
    )
    texts_twice = rows.groupBy("low", "high").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    copies = stored(rows.join(texts_twice, ["low", "high"]).select("id", "first").distinct(), "repeat-copies")
    texts = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).join(
        broadcast_numbers(copies.filter("id <> first").select("id")), "id", "left_anti"
    )
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit((1 << 62)).alias("end")))
    partly = repeated_spans(texts).join(copies, "id", "left_anti")
    spans = stored(partly.unionByName(copies.select("id", whole.alias("spans"))), "repeat-spans")

    @F.pandas_udf("struct<kept binary, text string>")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in batches:
            for first in range(0, len(texts), _TEXTS_PER_CUT):
                part = slice(first, first + _TEXTS_PER_CUT)
                yield pd.DataFrame(map(_without, texts.iloc[part], spans.iloc[part]), columns=["kept", "text"])

    # Spark may move a later filter on the result below this step and cut all texts for it
    # once more, in a second Python worker for each task. It leaves such functions where they are.
    cut = cut.asNondeterministic()
    spans = _broadcast_lists(spans, "spans").select(F.col("id").alias("__id"), F.col("spans").alias("__spans"))
    # Texts without repeats stay in Spark; only the others go through Python.
    is_cut = F.col("__spans").isNotNull()
    whole_text = F.coalesce(F.col(text), F.lit("")).cast("binary")
    kept = F.when(is_cut, F.col("__cut.kept")).otherwise(whole_text)
    return (
        df.join(spans, F.col(key) == F.col("__id"), "left")
        .withColumn("__cut", cut(F.when(is_cut, F.col(text)), "__spans"))
        .select(
            *[F.when(is_cut, F.col("__cut.text")).otherwise(F.col(c)).alias(c) if c == text else F.col(c) for c in df.columns],
            kept.alias("kept"),
            F.octet_length(whole_text).cast("long").alias("n_bytes"),
            (F.octet_length(whole_text) - F.octet_length(kept)).cast("long").alias("n_removed"),
            F.when(is_cut, F.size("__spans")).otherwise(0).cast("long").alias("n_spans"),
        )
    )
