"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.llm import packing, quality_crf, quality_rules, secret_scan, similarity_join
from roadwatch.llm.common import Scratch, settled
from roadwatch.llm.queries import table, tokenizer_file


def drop_rejected(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    return quality_rules.keep_good(spark, docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the line classifier predicts bad."""
    return quality_crf.keep_predicted_good(docs, table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return similarity_join.keep_first_of_groups(spark, docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secret_scan.mask_secrets(spark, docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return packing.pack(spark, docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", drop_rejected),
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written as Parquet and read by the next."""
    scratch = Scratch(spark)
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, tables_dir))
    out = settled(spark, docs)
    scratch.close()
    return out
