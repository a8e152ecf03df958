"""Corpus jobs over a folder of Parquet tables.

Each job applies one operator with its production settings to a whole table and
returns one row per record, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcheck.llm import (
    byte_bpe,
    chat,
    hard_negatives,
    jaccard_join,
    language_id,
    mixing,
    nearest,
    personal_data,
    quality_gam,
    quality_rules,
    repeats,
    sharding,
    source_divergence,
)
from reelcheck.llm.tables import WORD, stored
from reelcheck.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
QUALITY_THRESHOLD = 0.3


def _fold(key: str, folds: int) -> Column:
    """The fold that a record belongs to by its key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def rank_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations of any known layout and digest what reads back from the result."""
    texts = chat.formatted(chat.canonical_turns(conversations))
    read = texts.withColumn("turns", chat.read_turns(F.col("formatted"))).withColumn(
        "learned", chat.read_learned(F.col("formatted"), F.col("loss_mask"))
    )
    joined = F.array_join(
        F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "layout",
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three folds of four."""
    documents = read_table(spark, root, "documents")
    held_out = _fold("doc_id", 4) == 2
    model = language_id.fit(documents.filter(~held_out))
    found = language_id.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts that decide it."""
    documents, labels = (read_table(spark, root, name) for name in ("documents", "labels"))
    return quality_rules.judge(documents, labels, "doc_id", "lang")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from four folds of five."""
    documents, labels = (read_table(spark, root, name) for name in ("documents", "labels"))
    features = stored(quality_gam.with_features(documents, "doc_id"), "features")
    model = quality_gam.fit(features, labels.filter(_fold("doc_id", 5) != 0), "doc_id", "quality")
    return quality_gam.score(features, model).select(
        "doc_id",
        (_fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of documents by rendezvous hashing, and where a ninth would take them."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    documents = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.assign(documents, "doc_id", [1.0] * 8).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix by source weights takes, and for which shards."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    documents = read_table(spark, root, "documents").select("doc_id", "source", words.alias("size"))
    return mixing.draw(stored(documents, "sizes"), "doc_id").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("draws")).alias("taken"),
        F.col("draws.shard").alias("shards"),
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    bpe = byte_bpe.ByteBpe(spark, rank_path())
    encoded = bpe.encode(read_table(spark, root, "documents").select("doc_id", "text"))
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("token_ids")), 256).alias("decoded_sha256"),
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return jaccard_join.near_duplicates(read_table(spark, root, "documents"), "doc_id")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without passages of 200 bytes found elsewhere."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return repeats.remove_repeats(documents, "doc_id").select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest.search(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def source_divergences(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of every language differ in their words, and by which ones."""
    return source_divergence.audit(read_table(spark, root, "documents"))


def embedding_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for the nearest vectors of their label of every fiftieth embedding."""
    return hard_negatives.mine(embeddings, F.col("vec_id") % 50 == 0)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data of every document: what patterns find, counted and digested, and all spans."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    model = personal_data.fit(documents, "doc_id")
    found = documents.select("doc_id", personal_data.find(documents, model).alias("items"))

    def listed(items: Column) -> Column:
        return F.array_join(F.transform(items, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    by_pattern = F.filter("items", lambda x: x["by_pattern"])

    def count(kind: str) -> Column:
        return F.size(F.filter(by_pattern, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
        listed(F.col("items")).alias("spans"),
    )
