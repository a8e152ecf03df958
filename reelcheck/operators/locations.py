"""Stored copies of recorded files: tiers, sizes and the per-file summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcheck.functions import normalize_key, quality_tier, size_bytes
from reelcheck.functions.paths import DEFAULT_TIERS, TIER_HIGH, TIER_LOW, TierRules
from reelcheck.operators.keys import LOAD_ORDER, prefixed, spread_key


def classify_locations(locations: DataFrame, rules: TierRules = DEFAULT_TIERS) -> DataFrame:
    """Each copy's quality tier: ``ALTA``, ``BAIXA`` or ``OUTRA``."""
    return locations.select(
        "dump_name", "line_no", "location", quality_tier("location", rules).alias("tier")
    )


def coerce_sizes(locations: DataFrame) -> DataFrame:
    """Each copy's size in bytes; invalid or missing sizes count as 0."""
    return locations.select(
        "dump_name", "line_no", "file_size", size_bytes("file_size").alias("size_bytes")
    )


def location_summary(
    locations: DataFrame, scope: Sequence[str] = (), rules: TierRules = DEFAULT_TIERS
) -> DataFrame:
    """Per non-NULL normalised file id: first ``ALTA`` path, first ``BAIXA`` path, largest size.

    One grouping pass computes the pivot and the maximum together. ``min_by``
    with an ordering that is NULL outside the tier picks the first path of
    that tier in load order; NULL locations are ``OUTRA`` and never picked.
    The size maximum covers every copy, whatever its tier.
    """
    def first_of(t):
        return F.min_by("location", F.when(F.col("_tier") == t, F.col(LOAD_ORDER)))

    return (
        locations.withColumn("file_id", normalize_key("file_id"))
        .filter(F.col("file_id").isNotNull())
        .withColumn("_tier", quality_tier("location", rules))
        .groupBy(*scope, "file_id")
        .agg(
            first_of(TIER_HIGH).alias("alta_path"),
            first_of(TIER_LOW).alias("baixa_path"),
            F.max(size_bytes("file_size")).alias("size_bytes"),
        )
    )


def pivot_locations(locations: DataFrame) -> DataFrame:
    """Per file id, the first high quality and the first low quality path."""
    return location_summary(locations).select("file_id", "alta_path", "baixa_path")


def max_file_size(locations: DataFrame) -> DataFrame:
    """Per file id, the largest size over all its copies."""
    return location_summary(locations).select("file_id", "size_bytes")


def file_copies(files: DataFrame, locations: DataFrame) -> DataFrame:
    """Every file row paired with each of its copies; files without copies kept once.

    Repeated file rows and repeated copies multiply, as pairs are the point of
    the output. Pairs come from an inner join, where a file with very many
    copies can be split on either side; files without copies are added after.
    """
    copies = locations.select(
        normalize_key("file_id").alias("loc_file_id"),
        F.col("dump_name").alias("loc_dump_name"),
        F.col("line_no").alias("loc_line_no"),
        "file_size",
        "location",
    )
    f = files.select(
        "dump_name", "line_no", normalize_key("id").alias("id"), LOAD_ORDER
    ).withColumn("_file_key", spread_key(F.col("id")))
    pairs = f.join(copies, F.col("id") == F.col("loc_file_id")).select(
        "dump_name", "line_no", "id", "loc_dump_name", "loc_line_no", "file_size", "location"
    )
    copied = copies.select("loc_file_id").distinct()
    alone = f.join(copied, F.col("_file_key") == F.col("loc_file_id"), "left_anti")
    return pairs.unionByName(alone.select("dump_name", "line_no", "id"), allowMissingColumns=True)


def summary_lookup(
    locations: DataFrame, scope: Sequence[str] = (), rules: TierRules = DEFAULT_TIERS
) -> DataFrame:
    """``location_summary`` with columns prefixed ``loc_`` for joining to files."""
    return prefixed(location_summary(locations, scope, rules), "loc_", keep=scope)
