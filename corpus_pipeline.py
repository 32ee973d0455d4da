"""The corpus pipeline: from raw documents to a deduplicated, mixed and encoded training set.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanedrift.llm.line_dedup import without_repeats
from lanedrift.llm.mixing import mix
from lanedrift.llm.near_duplicates import keep_one_of_each
from lanedrift.llm.pieces import encode_texts, load_pieces
from lanedrift.llm.quality_rules import keep_good
from lanedrift.llm.queries import tokenizer_file
from lanedrift.llm.shared import written


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return keep_good(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deletes passages that an earlier document holds; documents of which nothing is left go."""
    return without_repeats(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents of each source up to its target, in training order."""
    return mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the pieces of every text."""
    return encode_texts(docs, load_pieces(tokenizer_file())).select("row.*", "tokens")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder; each stage's result is written and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
