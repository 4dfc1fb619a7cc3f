"""The corpus pipeline on small documents, stage by stage and as a whole."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripline.llm import byte_pairs
from tripline.llm.numbering import numbered_as_stored

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_take_effect_and_keep_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").cache()
    kept = corpus_pipeline.keep_known_languages(spark, docs, small_dir)
    assert kept.columns == [*docs.columns, "text_lang"] and kept.count() == docs.where("text rlike '\\\\p{L}'").count()
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, docs.union(docs), small_dir)
    assert single.columns == docs.columns
    assert 0 < single.count() == single.select("doc_id").distinct().count() < docs.count()
    masked = corpus_pipeline.mask_personal_data(spark, docs, small_dir)
    assert masked.columns == docs.columns and masked.where("text rlike '<(email|ip|card|phone)>'").count() > 0
    assert masked.where("n_chars <> length(text)").count() == 0 and masked.count() == docs.count()
    mixed = corpus_pipeline.interleave_sources(spark, docs.union(docs), small_dir)
    assert mixed.columns == docs.columns and mixed.count() == 2 * docs.count()


def test_run_encodes_what_the_stages_kept(spark, small_dir):
    tokenizer = byte_pairs.Tokenizer(byte_pairs.read_vocabulary())
    rows = corpus_pipeline.run(spark, small_dir).collect()
    texts = {row["doc_id"]: row["text"] for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert rows and len({row["doc_id"] for row in rows}) == len(rows)
    assert all(len(row["tokens"]) == row["n_tokens"] for row in rows)
    decoded = {row["doc_id"]: tokenizer.decode(row["tokens"]) for row in rows}
    unchanged = [doc for doc, text in decoded.items() if text == texts[doc]]
    assert len(unchanged) > 0.8 * len(rows)


def test_languages_found_reach_the_tokens(spark, mid_dir, scratch_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    partly = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang")))
    partly.write.parquet(f"{scratch_dir}/documents.parquet")
    tokens = corpus_pipeline.run(spark, scratch_dir).select("doc_id", F.col("lang").alias("told"), "text_lang")
    compared = tokens.join(docs, "doc_id").select((F.col("told") == F.col("lang")).cast("int").alias("right"), "text_lang")
    assert compared.where("right is null or text_lang is null").count() == 0
    assert compared.agg(F.avg("right")).first()[0] > 0.98


def test_odd_documents_pass_through(spark):
    rows = [(1, None, None, None, None), (2, "", "en", "s", 0), (3, "???", "en", "s", 3), (None, "the old stone bridge", "en", None, 20),
            (4, "the old stone bridge", "en", "s", 20), (4, "the old stone bridge", "en", "s", 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, table, "").collect()
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(str(row["doc_id"]) for row in kept.collect()) == ["4", "4", "None"]


def test_tokens_keep_the_order_of_the_mix(spark, small_dir, scratch_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    corpus_pipeline.interleave_sources(spark, docs, small_dir).write.parquet(f"{scratch_dir}/mix")
    mix = spark.read.parquet(f"{scratch_dir}/mix")
    corpus_pipeline.encode(spark, mix, small_dir).write.parquet(f"{scratch_dir}/tokens")
    tokens = spark.read.parquet(f"{scratch_dir}/tokens")
    orders = [numbered_as_stored(table, "n").orderBy("n").select("doc_id", "source").collect() for table in (mix, tokens)]
    places = corpus_pipeline.mixing.mixed(docs).orderBy("slot", "offset").collect()
    assert orders[0] == orders[1] and [row["source"] for row in orders[1]] == [row["source"] for row in places]


def test_different_texts_stay_without_an_id_of_their_own(spark):
    # Made-up texts: ten without an ID and ten that share one, each twice.
    draw = random.Random(3)
    texts = [" ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(40)) for _ in range(20)]
    docs = spark.createDataFrame([(None if i < 10 else 7, text, "en", "s", 1) for i, text in enumerate(texts)] * 2, DOCUMENT)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted(row["text"] for row in kept.collect()) == sorted(texts)


def test_unknown_languages_and_gibberish_go(spark, small_dir):
    # Finnish, Polish, and made-up gibberish.
    unknown = ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
               "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
               "qwxz jkvq zzxq wvkj pqzx", "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz  ", k=500))]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    more = spark.createDataFrame([(-1 - i, text, None, "s", len(text)) for i, text in enumerate(unknown)], DOCUMENT)
    kept = corpus_pipeline.keep_known_languages(spark, docs.select(more.columns).union(more), small_dir)
    assert kept.where("doc_id < 0").count() == 0 and kept.count() == docs.where("text rlike '\\\\p{L}'").count()


@pytest.mark.parametrize("words", [10, 20])
def test_short_texts_stay(spark, mid_dir, words):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").withColumn(
        "text", F.array_join(F.slice(F.split("text", " "), 1, words), " ")).where("text rlike '\\\\p{L}'").cache()
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == docs.count()


def test_texts_stay_where_none_is_labelled(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == docs.where("text rlike '\\\\p{L}'").count()


def test_columns_named_like_the_stages_own_keep_their_values(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr(
        "*", "'mine' as _key", "'mine' as kept_key", "'mine' as placed_key", "'mine' as place_in_mix")
    for stage in (corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.interleave_sources):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert kept.select("_key", "kept_key", "placed_key", "place_in_mix").distinct().collect() == [("mine",) * 4]


def test_the_language_stage_judges_each_text_in_one_python_worker(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    known = corpus_pipeline.keep_known_languages(spark, docs, small_dir)
    plan = known._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
