"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pre-tokens by a split pattern and every pre-token is
encoded on its own, so the pieces of one long text can be encoded anywhere as
long as each begins and ends where a pre-token does. Texts over ``chunk_chars``
are therefore cut into overlapping chunks, which are pre-tokenised in parallel.
Two neighbours scan their overlap from different starting points; from the
first boundary that both find, they agree on everything after it. The text is
cut there. Where an overlap holds no common boundary (one pre-token longer than
the overlap), the neighbours are joined and encoded as one piece.

Decoding looks up each id's bytes and concatenates them; no character has to
end where a token does.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Contractions, words, numbers, other signs (each with one space before it), white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10


class Codec:
    """Encoder and decoder of one rank file (base64 token and rank on each line)."""

    def __init__(self, rank_file: bytes, pattern: str):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in rank_file.splitlines() if line)
        }
        self.split = regex.compile(pattern)
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._length = np.array([len(token) for token in tokens])
        self._start = np.cumsum(self._length) - self._length

    def encode(self, text: str) -> bytes:
        return self._encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        tokens = np.frombuffer(ids, "<u4")
        length = self._length[tokens]
        end = np.cumsum(length)
        total = int(end[-1]) if len(end) else 0
        source = np.repeat(self._start[tokens] - end + length, length) + np.arange(total)
        return self._bytes[source].tobytes()


@lru_cache(maxsize=2)
def _codec(rank_file: bytes, pattern: str) -> Codec:
    return Codec(rank_file, pattern)


def safe_cuts(split: regex.Pattern, text: str, at: int, low: int, high: int) -> list[int]:
    """Positions from ``low`` to ``high`` where a pre-token of ``text`` begins.

    ``text`` starts at position ``at`` of its document. Left out are positions
    after white space, whose grouping depends on what follows, and everything
    the end of ``text`` could have changed.
    """
    cuts = []
    for match in split.finditer(text):
        end = match.end()
        if end >= len(text):
            break
        if low <= at + end < high and not text[end - 1].isspace():
            cuts.append(at + end)
    return cuts


class ByteBpe:
    """Encodes and decodes columns with the vocabulary of ``rank_path``.

    The file is read once by the session and sent to the tasks; its size is the
    vocabulary's, whatever the corpus holds.
    """

    def __init__(
        self,
        spark,
        rank_path: str,
        pattern: str = SPLIT_PATTERN,
        chunk_chars: int = CHUNK_CHARS,
        overlap_chars: int = OVERLAP_CHARS,
    ):
        if not 0 < overlap_chars <= chunk_chars:
            raise ValueError("overlap_chars must be from 1 to chunk_chars")
        with open(rank_path, "rb") as ranks:
            self._ranks = spark.sparkContext.broadcast(ranks.read())
        self._pattern, self._chunk, self._overlap = pattern, chunk_chars, overlap_chars

    def _encode_column(self, text: Column) -> Column:
        ranks, pattern = self._ranks, self._pattern

        @F.pandas_udf(T.BinaryType())
        def encode(texts: pd.Series) -> pd.Series:
            codec = _codec(ranks.value, pattern)
            return texts.map(codec.encode)

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that a column of encoded ids stands for."""
        ranks, pattern = self._ranks, self._pattern

        @F.pandas_udf(T.BinaryType())
        def decode(values: pd.Series) -> pd.Series:
            codec = _codec(ranks.value, pattern)
            return values.map(codec.decode)

        return decode(ids)

    def encode(self, df: DataFrame, text: str = "text", ids: str = "token_ids") -> DataFrame:
        """``df`` with column ``ids``: little-endian unsigned 32-bit ids of ``text``.

        NULL and empty texts give no ids. A column already named ``ids`` is
        replaced; all other columns and repeated rows stay as they are. Each
        distinct long text is encoded once.
        """
        df = df.drop(ids) if ids != text else df
        whole = F.coalesce(F.col(text), F.lit(""))
        is_long = F.length(whole) > self._chunk
        short = df.filter(~is_long).withColumn(ids, self._encode_column(whole))
        key = "__text_key"
        long = df.filter(is_long).withColumn(key, F.sha2(F.col(text), 256))
        encoded = self._encode_long(
            long.groupBy(key).agg(F.first(text).alias("text")).withColumnRenamed(key, "key")
        )
        joined = long.join(
            encoded.select(F.col("key").alias(key), F.col("ids").alias(ids)), key
        ).drop(key)
        return short.unionByName(joined)

    def _encode_long(self, texts: DataFrame) -> DataFrame:
        """``(key, ids)`` of distinct long texts ``(key, text)``."""
        chunk, overlap = self._chunk, self._overlap
        ranks, pattern = self._ranks, self._pattern

        @F.pandas_udf("struct<head array<long>, tail array<long>>")
        def cuts(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
            split = _codec(ranks.value, pattern).split
            heads, tails = [], []
            for text, at in zip(texts, starts):
                found = safe_cuts(split, text, at, at, at + chunk + overlap)
                heads.append([c for c in found if c < at + overlap])
                tails.append([c for c in found if c >= at + chunk])
            return pd.DataFrame({"head": heads, "tail": tails})

        chunks = (
            texts.withColumn(
                "start", F.explode(F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk)))
            )
            .select(
                "key",
                F.col("start").cast("long").alias("start"),
                F.expr(f"substring(text, start + 1, {chunk + overlap})").alias("part"),
            )
            .repartition(F.col("key"), F.col("start"))
            .withColumn("cuts", cuts("part", "start"))
        )
        order = Window.partitionBy("key").orderBy("start")
        common = F.array_min(F.array_intersect(F.lag("cuts.tail").over(order), F.col("cuts.head")))
        stitched = (
            chunks.withColumn("cut", F.when(F.col("start") == 0, F.lit(0)).otherwise(common))
            .withColumn("segment", F.count("cut").over(order))
            .withColumn("next_start", F.col("start") + chunk)
            .withColumn("next_cut", F.lead("cut").over(order))
            .withColumn("from", F.coalesce("cut", "start"))
            .withColumn("to", F.coalesce("next_cut", "next_start"))
        )
        pieces = stitched.select(
            "key",
            "segment",
            "start",
            F.expr("substring(part, int(from - start + 1), int(to - from))").alias("part"),
        )
        segments = pieces.groupBy("key", "segment").agg(
            F.array_join(
                F.transform(F.array_sort(F.collect_list(F.struct("start", "part"))), lambda p: p["part"]),
                "",
            ).alias("part")
        )
        encoded = segments.select("key", "segment", self._encode_column(F.col("part")).alias("ids"))
        in_order = F.array_sort(F.collect_list(F.struct("segment", "ids")))
        return encoded.groupBy("key").agg(
            F.aggregate(in_order, F.expr("X''"), lambda done, s: F.concat(done, s["ids"])).alias("ids")
        )
