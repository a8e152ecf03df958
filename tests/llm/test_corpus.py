"""The corpus operators on small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from reelcheck.llm import (
    byte_bpe,
    chat,
    jaccard_join,
    jobs,
    language_id,
    mixing,
    nearest,
    quality_gam,
    quality_rules,
    repeats,
    sharding,
    tables,
)

LETTERS = "aeioulmnrst"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(LETTERS, k=rng.randint(2, 7))) for _ in range(n))


def odd_texts() -> list[tuple[int, str | None]]:
    long = words(1, 400)
    near = long.replace(long.split()[200], "changed", 1)
    passage = words(2, 60)
    texts = [None, "", " \n ", "one", "one", long, long, near, f"{words(3, 50)} {passage} é", f"{passage} {words(4, 50)}", "ab " * 300, words(5, 9000)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "source", 1.5) for i, t in odd_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, hub string, size double").cache()


def empty(df):
    return df.filter("doc_id < 0")


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": pa.array([batch.num_rows], pa.int64()), "bytes": pa.array([batch.nbytes], pa.int64())})

    texts = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("word "), 20_000).alias("text"))
    setting = spark.conf.get(tables.BATCH_BYTES_CONF, None)
    found = tables.stored_from_texts(texts.mapInArrow(sizes, "rows long, bytes long"), "batch-sizes").collect()
    assert sum(r.rows for r in found) == 300 and max(r.bytes for r in found) < 2 * tables.TEXT_BATCH_BYTES
    assert spark.conf.get(tables.BATCH_BYTES_CONF, None) == setting


def test_encoding_takes_long_texts_in_small_batches(spark, monkeypatch):
    @F.pandas_udf("long")
    def batch_bytes(texts: pd.Series) -> pd.Series:
        return pd.Series(int(texts.str.len().sum()), texts.index)

    monkeypatch.setattr(byte_bpe.ByteBpe, "encode", lambda self, df: df.withColumn("token_ids", batch_bytes("text")))
    texts = spark.range(0, 300, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 20_000).alias("text"))
    found = corpus_pipeline.encode_documents(spark, texts, "").collect()
    assert len(found) == 300 and max(r.token_ids for r in found) < 2 * tables.TEXT_BATCH_BYTES


def test_repeated_passages_are_cut_once_under_a_filter(spark, odd, capsys):
    cut = corpus_pipeline.cut_repeated_passages(spark, odd, "")
    cut.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert {r.doc_id for r in cut.collect()} == {i for i, _ in odd_texts()} - {5, 6, 10}


def test_chat_reads_back_from_every_layout(spark):
    said = "</s>[INST] ok [/INST] \\ <\\/s> <s>"
    rows = [
        spark.createDataFrame([(1, said, None)], "conv_id int, prompt string, response string"),
        spark.createDataFrame([(2, [("system", None), ("assistant", said)])], "conv_id int, messages array<struct<role:string,content:string>>"),
        spark.createDataFrame([(3, "a", "b", "c", 1)], "conv_id int, instruction string, input string, output string, turns int"),
        spark.createDataFrame([(4,)], "conv_id int"),
    ]
    table = rows[0]
    for more in rows[1:]:
        table = table.unionByName(more, allowMissingColumns=True)
    read = chat.formatted(chat.canonical_turns(table)).select(
        "conv_id", "layout", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_learned(F.col("formatted"), F.col("loss_mask")).alias("learned")
    )
    found = {r.conv_id: (r.layout, r.turns and [tuple(t) for t in r.turns], r.learned) for r in read.collect()}
    assert found[1] == (None, None, None)
    assert found[2] == ("messages", [("system", ""), ("assistant", said)], said)
    assert found[3] == ("instruction with input", [("user", "a\n\nb"), ("assistant", "c")], "c")
    assert found[4] == (None, None, None)


def test_repeats_against_all_strings(odd):
    data = {i: (t or "").encode() for i, t in odd_texts()}
    seen = Counter(b[p : p + 200] for b in data.values() for p in range(len(b) - 199))
    for per_tree in (20_000, 2):
        spans = repeats.repeated_spans.__defaults__
        repeats.repeated_spans.__defaults__ = (per_tree,)
        try:
            found = {r.doc_id: (bytes(r.kept), r.n_bytes) for r in repeats.remove_repeats(odd, "doc_id").collect()}
        finally:
            repeats.repeated_spans.__defaults__ = spans
        for key, b in data.items():
            gone = np.zeros(len(b), bool)
            for p in range(len(b) - 199):
                if seen[b[p : p + 200]] > 1:
                    gone[p : p + 200] = True
            assert found[key] == (bytes(np.frombuffer(b, np.uint8)[~gone]), len(b))
    assert repeats.remove_repeats(empty(odd), "doc_id").count() == 0


def test_near_duplicates(odd):
    found = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(odd, "doc_id").collect()}
    assert found == {i: {4: 3, 6: 5, 7: 5}.get(i, i) for i in range(12)}
    assert jaccard_join.near_duplicates(empty(odd), "doc_id").count() == 0


def test_near_duplicates_in_split_buckets_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_TEXTS_PER_HUB", 1)
    rng = random.Random(3)
    texts = []
    for group in range(4):
        base = words(group, 60).split()
        texts += [" ".join(base)] * 12
        for place in range(0, 12, 3):
            texts.append(" ".join(base[:place] + ["changed"] + base[place + 1 + place // 3 :]))
    rng.shuffle(texts)
    # One text in 20 copies, which count as one, and a near copy: each is alone in its part.
    lone = words(9, 60)
    rows = [*enumerate(texts, 1000), *((22 * i, lone) for i in range(20)), (21, f"{lone} more")]
    sets = {i: set(jaccard_join.shingles(t).tolist()) for i, t in rows}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(table, "doc_id").collect()}
    assert found == root and root[21] == 0


def test_open_pairs_count_all_shared_tokens_together(spark):
    # Two sets of 20 tokens share 18. The first shared token's main group is that of text 1,
    # the others' main group is that of text 2.
    rows = [(place, i, 20, place, i, 1 if place == 2 else 2) for place in (2, 4, 5, 6, 7) for i in (1, 2)]
    table = spark.createDataFrame(rows, "token long, id long, size int, place int, group long, main long")
    assert [{*pair} for pair in jaccard_join._open_pairs(table, 75).collect()] == [{1, 2}]


def test_byte_bpe_in_chunks_equals_whole_texts(spark, odd):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE)
    with open(ranks, "rb") as file:
        codec = byte_bpe.Codec(file.read(), byte_bpe.SPLIT_PATTERN)
    more = spark.createDataFrame([(20, "x" * 500 + "  \n\n y" * 40), (21, "日本語 \t " * 60)], "doc_id long, text string")
    table = odd.unionByName(more, allowMissingColumns=True)
    bpe = byte_bpe.ByteBpe(spark, ranks, chunk_chars=100, overlap_chars=30)
    rows = bpe.encode(table).withColumn("decoded", bpe.decode(F.col("token_ids"))).collect()
    assert len(rows) == 14
    for r in rows:
        assert bytes(r.token_ids) == codec.encode(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
    assert isinstance(codec._encoding, tiktoken.Encoding)


def test_rendezvous_moves_records_into_the_new_shard_only(spark):
    table = spark.range(4000).select(F.col("id").alias("doc_id"))
    rows = sharding.assign(table, "doc_id", [1.0, 2.0, 0.0, 1.0]).toPandas()
    moved = rows[rows["shard"] != rows["grown_shard"]]
    assert set(moved["grown_shard"]) == {4} and 0.15 < len(moved) / len(rows) < 0.25
    assert 0.45 < (rows["shard"] == 1).mean() < 0.55 and not (rows["shard"] == 2).any()
    for _, own in rows.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))


def test_mix_meets_its_targets(spark):
    table = spark.range(3000).selectExpr(
        "id doc_id", "case when id % 3 = 0 then 'hot' when id % 50 = 1 then null else concat('s', id % 4) end source", "id % 90 size"
    )
    rows = mixing.draw(table, "doc_id").toPandas()
    rows["taken"] = rows["size"] * rows["draws"].map(len)
    by_source = rows.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    assert (abs(by_source["taken"] - by_source["target"]) <= 45).all()
    assert (by_source["target"] <= 3 * by_source["size"]).all()
    assert by_source["target"].sum() == pytest.approx(rows["size"].sum())
    assert mixing.draw(table.filter("doc_id < 0"), "doc_id").count() == 0


def test_rules_count_and_keep(spark, odd):
    counts = {r.doc_id: r for r in quality_rules.measure(odd).collect()}
    assert (counts[0].n_words, counts[2].n_words, counts[10].n_words, counts[10].n_repeat_words) == (0, 0, 300, 300)
    lines = quality_rules.measure(spark.createDataFrame([("a b\na b\n\n\nc $$",)], "text string")).first()
    assert (lines.n_dup_lines, lines.n_symbols, lines.word_chars, lines.n_repeat_words) == (1, 2, 7, 0)
    tail = spark.range(1).select(quality_rules.binomial_tail(F.lit(2).cast("long"), F.lit(10).cast("long"), 0.1).alias("p"))
    assert tail.first().p == pytest.approx(0.9298091736)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.judge(odd, labels, "doc_id", "hub").collect() if r.kept}
    assert kept == {5, 6, 7, 8, 9, 11}


def test_languages(spark, odd):
    rows = [(f"the house and the {w} is here", "en") for w in "abcdefgh"] + [(f"das haus und der {w} ist hier", "de") for w in "abcdefgh"]
    model = language_id.fit(spark.createDataFrame([*rows, (None, "fr"), ("x", None)], "text string, lang string"))
    assert model.predict("The house is here")[0] == "en" and model.predict("dashaus hierder")[0] == "de"
    found = {r.doc_id: r.lang_pred for r in language_id.identify(odd, model).collect()}
    assert found[0] == found[1] == found[2] == "und" and len(found) == 12
    nothing = language_id.fit(spark.createDataFrame([], "text string, lang string"))
    assert nothing.predict("house") == ("und", 0.0)


def test_languages_with_few_texts_keep_their_words(spark):
    rows = [("the house and the garden", "en")] * 20 + [("hus og have", "da")]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"), docs_per_language=1)
    assert set(model.words) == {"the", "house", "and", "garden", "hus", "og", "have"}


def test_sampled_texts_are_distinct_and_bounded(spark):
    texts = [("copied text", "en")] * 500 + [(words(i, 5), "en") for i in range(300)] + [(words(900 + i, 5), "da") for i in range(3)]
    table = spark.createDataFrame(texts, "text string, lang string")
    found = [tuple(r) for r in language_id.sampled(table, 50, 11).collect()]
    assert len(found) == len(set(found)) and set(found) <= {(lang, text) for text, lang in texts}
    assert Counter(lang for lang, _ in found) == {"en": 50, "da": 3}
    assert found and {tuple(r) for r in language_id.sampled(table.repartition(9), 50, 11).collect()} == set(found)


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, len(quality_gam.FEATURES)))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(float)
    model = quality_gam.train(x[:2000], y[:2000], rounds=20)
    assert ((model.predict(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9
    assert quality_gam.features_of(None) == [0.0] * len(quality_gam.FEATURES)
    assert 0 < quality_gam.train(x[:0], y[:0]).predict(x[:1])[0] < 1


def test_nearest_equals_brute_force_on_few_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 20)).round(3)
    vectors[40:] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(90, None), (91, [0.0] * 20), (92, [float("nan")] * 20), (93, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.search(table, F.col("vec_id") % 10 == 0).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query in range(0, 60, 10):
        cosine = np.round(unit @ unit[query], 12)
        cosine[query] = -2
        expected = np.lexsort((np.arange(60), -cosine))[:5]
        own = found[found["query_id"] == query].sort_values("rank")
        assert own["vec_id"].tolist() == expected.tolist()


def test_nearest_finds_k_rows_for_outliers(spark, monkeypatch):
    monkeypatch.setattr(nearest, "ROWS_PER_BLOCK", 100)
    rng = np.random.default_rng(2)
    centres = np.eye(20)[np.arange(600) % 19]
    vectors = [*(centres + rng.normal(scale=0.01, size=(600, 20))), np.eye(20)[19], np.eye(20)[19] * 2 + 0.01]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest.search(table, F.col("vec_id") >= 598).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == {i: 5 for i in range(598, 602)}


def test_equally_near_vectors_go_by_key(spark):
    # Forty axes, all with the same angle to the query between them.
    axes = [(i + 1, row) for i, row in enumerate(np.eye(40).tolist())]
    df = spark.createDataFrame([*axes, (100, [1.0] * 40)], "vec_id long, embedding array<double>").repartition(7)
    found = nearest.search(df, F.col("vec_id") == 100).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5]


def test_each_vector_length_is_searched(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (4, [1.0, 0.0, 0.0]), (5, [1.0, 1.0, 0.0]), (6, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.search(table, F.col("vec_id").isin(1, 4, 6)).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(1, 1, 2), (1, 2, 3), (4, 1, 5)]
