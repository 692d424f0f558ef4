"""From raw documents to packed training sequences in five stages.

Each stage is a function of (spark, docs, folder) that returns a DataFrame;
:func:`run` writes every stage's result and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voteleague.llm import mixing, near_duplicates, packing, quality_rules, repeated_passages
from voteleague.llm.frames import stored
from voteleague.llm.tokens import tokenizer_json

# Bytes of a passage that counts as repeated: some 50 short words.
PASSAGE = 200


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the voting rules keep."""
    return quality_rules.keep_good(docs)


def near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with 80 % of their five-word shingles in common."""
    return near_duplicates.one_per_group(docs)


def repeated_passage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur more than once."""
    return repeated_passages.without_repeats(docs, PASSAGE)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources uses them."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_json("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicate),
    ("repeated passages", repeated_passage),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``folder``'s documents; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
