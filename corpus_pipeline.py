"""From raw documents to token ids: classify, deduplicate, mix and encode.

``run`` applies the stages of ``STAGES`` in order. Each stage is a function of a
session, the documents that the stage before kept, and the folder of tables, and
its result is written before the next one starts, so a failed stage can be
repeated from the files of the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcheck.llm import byte_bpe, jaccard_join, mixing, quality_gam, repeats
from reelcheck.llm.jobs import QUALITY_THRESHOLD, rank_path
from reelcheck.llm.tables import WORD, broadcast_numbers, stored, stored_from_texts
from reelcheck.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    features = stored_from_texts(quality_gam.with_features(docs, "doc_id"), "features")
    model = quality_gam.fit(features, read_table(spark, sf_dir, "labels"), "doc_id", "quality")
    scores = stored(quality_gam.score(features, model), "scores")
    rejected = scores.filter(F.col("score") < QUALITY_THRESHOLD).select("doc_id")
    return docs.join(broadcast_numbers(rejected), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    groups = stored(jaccard_join.near_duplicates(docs, "doc_id"), "groups")
    others = groups.filter(F.col("component_id") != F.col("doc_id")).select("doc_id")
    return docs.join(broadcast_numbers(others), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that repeat; documents of which nothing is left go."""
    cut = repeats.remove_repeats(docs, "doc_id")
    return cut.filter((F.col("n_removed") == 0) | (F.length("text") > 0)).select(
        *[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c for c in docs.columns]
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources reach their weights; some come more than once."""
    sized = docs.withColumn("__size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    return mixing.mix(sized, "doc_id", size="__size").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace texts by their token ids."""
    return stored_from_texts(byte_bpe.ByteBpe(spark, rank_path()).encode(docs).drop("text"), "ids")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the documents under ``sf_dir`` after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
