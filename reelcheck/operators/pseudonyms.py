"""Copies of the capture tables without confidential names and ids, which give the same audit.

Every pseudonym is a keyed digest: equal originals stay equal, and without the secret a
guessed name can't be confirmed. The rules of the report still hold on the copies,
because each part of a name that they read is replaced by one that reads the same:

* a GUID by another GUID, so files still name their tasks;
* a title key by another one, with the pseudonym of the GUID in it, so titles still match;
* the last segment of a path by one with the same quality tier and codec.

Digests are made in Arrow batches on the executors: as Spark expressions, they would
write the secret into query plans and logs.
"""

from __future__ import annotations

import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelcheck.functions import clean_title, codec, extract_guid, normalize_key, quality_tier
from reelcheck.functions.columns import as_col
from reelcheck.functions.paths import CODEC_ENDINGS
from reelcheck.sources.tables import Sources

# Words that keep a path's tier.
TIER_WORDS = ("", "_low", "_alta", "_mp4")


def keyed_digest(secret: bytes) -> Callable[[Column], Column]:
    """A column function that gives texts as 32 hexadecimal digits; NULL stays NULL."""

    def digest(text: str) -> str:
        return hmac.digest(secret, text.encode("utf-8", "surrogatepass"), "sha256").hex()[:32]

    @F.pandas_udf(StringType())
    def digests(texts: pd.Series) -> pd.Series:
        return texts.map(digest, na_action="ignore")

    return digests


class Pseudonyms:
    """Functions that replace names and ids under one secret."""

    def __init__(self, secret: bytes) -> None:
        self._digest = keyed_digest(secret)

    def id(self, col: str | Column) -> Column:
        """An id as a GUID; case and outer white space make no difference, blank ids stay blank."""
        key = normalize_key(col)
        digest = self._digest(F.concat(F.lit("id "), key))
        cuts = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
        guid = F.concat_ws("-", *[F.substring(digest, *cut) for cut in cuts])
        return F.when(key == "", key).when(key.isNotNull(), guid)

    def with_titles(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` with other names or titles, whose title keys are equal exactly if the original ones are.

        Columns that are read several times are made first, here and for paths, so that each
        is worked out once a row.
        """
        key, guid = F.col("_key"), F.col("_guid")
        keyed = df.withColumn("_key", clean_title(name)).withColumn("_guid", extract_guid(key))
        text = F.concat_ws("_", self.id(guid), self._digest(F.concat(F.lit("title "), key)))
        new = F.when(F.col(name).isNotNull(), F.when(key == "", key).otherwise(text))
        return keyed.withColumn(name, new).drop("_key", "_guid")

    def text(self, col: str | Column) -> Column:
        """Any other text."""
        return self._digest(F.concat(F.lit("text "), as_col(col)))

    def with_paths(self, df: DataFrame, location: str) -> DataFrame:
        """``df`` with another last segment in each path, and the same workflow, codec and quality tier.

        A pseudonym holds no word that a rule reads, so what follows it alone gives the
        codec, and together with the folders the tier.
        """
        path, segment, folders, ending, tier = map(F.col, (location, "_segment", "_folders", "_ending", "_tier"))
        endings = [F.when(codec(segment) == label, F.lit(text)) for text, label in CODEC_ENDINGS]
        parts = (
            df.withColumn("_segment", F.regexp_replace(path, r"(?s)\A.*[\\/]", ""))
            .withColumn("_folders", F.substr(path, F.lit(1), F.length(path) - F.length(segment)))
            .withColumns({"_ending": F.coalesce(*endings, F.lit("")), "_tier": quality_tier(path)})
        )
        words = F.filter(F.array(*map(F.lit, TIER_WORDS)), lambda w: quality_tier(F.concat(folders, w, ending)) == tier)
        # Most paths need no word.
        end = F.when(quality_tier(F.concat(folders, ending)) == tier, ending).otherwise(F.concat(F.get(words, F.lit(0)), ending))
        ended = parts.withColumn("_end", F.when(segment != "", F.coalesce(end, F.lit(""))))
        named = self.with_titles(ended, "_segment")
        new = F.coalesce(F.concat(folders, segment, F.col("_end")), path)
        return named.withColumn(location, new).drop("_segment", "_folders", "_ending", "_tier", "_end")


def shareable(tables: Sources, secret: bytes) -> Sources:
    """The four capture tables with pseudonyms for ids, file names, titles, job names and file names in paths."""
    new = Pseudonyms(secret)
    return Sources(
        new.with_titles(tables.files, "file_name").withColumn("id", new.id("id")),
        new.with_paths(tables.locations, "location").withColumns({"id": new.id("id"), "file_id": new.id("file_id")}),
        tables.jobs.withColumns({"id": new.id("id"), "name": new.text("name")}),
        new.with_titles(tables.tasks, "title").withColumns({"id": new.id("id"), "job_id": new.id("job_id")}),
    )
