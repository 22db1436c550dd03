"""The text operators applied to whole tables, as (spark, tables_dir) functions.

Each returns one row per input row with counts and digests, so that two runs,
or two ways to compute the same, are compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import byte_bpe, packing, quality_crf
from roadwatch.llm.collocations import collocations
from roadwatch.llm.common import Scratch
from roadwatch.llm.lexical_search import search
from roadwatch.llm.license_scan import scan_licenses
from roadwatch.llm.quality_rules import quality_rules
from roadwatch.llm.secret_scan import BASE_KINDS, secret_findings
from roadwatch.llm.similarity_join import near_duplicates
from roadwatch.llm.token_counts import count_tokens
from roadwatch.llm.url_filter import judge_urls

#: Tokens that a model reads at once.
TOKEN_LIMIT = 4096


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block or allow every page's url."""
    return judge_urls(table(spark, tables_dir, "pages"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all secrets in every document; a source is an owner, its texts in one language a repository."""
    found = secret_findings(spark, table(spark, tables_dir, "documents"), F.concat_ws("/", "source", "lang"), F.col("source"))
    base = F.filter("findings", lambda f: f["kind"].isin(list(BASE_KINDS)))

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"),
                        F.size(F.filter("findings", lambda f: f["live"])).cast("long").alias("n_live"))


def license_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    found = scan_licenses(spark, table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), F.array_join("licenses.name", ",").alias("names"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return quality_crf.quality_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def byte_bpe_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with the multilingual byte-level vocabulary and decoded again."""
    return byte_bpe.digests(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack(spark, table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark, table(spark, tables_dir, "documents"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules(spark, table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long to be read at once.

    Starts without stored counts, so that no earlier run has a part in the result.
    """
    scratch = Scratch(spark)
    counted = count_tokens(spark, table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), f"{scratch.root}/counts")
    scratch.close()
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(spark, table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def ranked_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations(spark, table(spark, tables_dir, "documents"))
