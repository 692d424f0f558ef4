"""Corpus jobs over a folder of tables, each taking (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voteleague.llm import (benchmark_overlap, hard_negatives, language_id, mixing, near_duplicates, packing,
                            quality_model, quality_rules, repeated_passages, token_files, url_rules, vector_search,
                            whitening)
from voteleague.llm.tokens import tokenizer_json
from voteleague.llm.vectors import whole_vectors
from voteleague.session import checkpoint_root, work_dir

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts, base rules and the voted verdict of every document."""
    return quality_rules.quality_verdicts(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "p_good")


def page_url_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, winning rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages"), rules)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixing.source_mix(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", F.col("taken"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"),
                                  tokenizer_json("word_bpe_49k.json"), end_id=0, capacity=2048)


def document_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a token file and list the documents found in it."""
    checkpoint_root(spark)
    path = work_dir(spark, "token-file")
    token_files.write_tokens(_table(spark, folder, "documents"), path,
                             tokenizer_json("byte_bpe_50k.json"), end_id=2)
    return token_files.read_documents(spark, path)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates by four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=4)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that recur."""
    return repeated_passages.removal_digests(_table(spark, folder, "documents"), length=400)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learnt from two thirds of them."""
    return language_id.identify_languages(_table(spark, folder, "documents"), folds=3, held_fold=1)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A learnt quality score for every document."""
    return quality_model.score_quality(_table(spark, folder, "documents"),
                                       _table(spark, folder, "labels"), folds=5, held_fold=0)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products for every fiftieth embedding."""
    vectors = whole_vectors(_table(spark, folder, "embeddings"), scale=256)
    return vector_search.top_inner_products(vectors, every=50, k=5)


def document_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of ten words that benchmark items hold too."""
    found = benchmark_overlap.benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's four leading components, uncorrelated and of variance one."""
    return whitening.whiten(whole_vectors(_table(spark, folder, "embeddings"), scale=256), components=4)


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, where every seventh label is moved on by one.

    The moved labels mix the classes, so that labels and directions differ.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, folder, "embeddings").withColumn("label", label)
    return hard_negatives.hard_negatives(whole_vectors(rows, scale=256, keep=["label"]))
