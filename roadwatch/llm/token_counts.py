"""Count tokens, encoding each distinct text once and remembering its count.

A text's count depends on its content and the tokenizer only, so counts are
kept in a lasting table under the digests of both. Documents are joined to the
stored counts by digest; only contents that are missing there are encoded, once
each, and then added. A later run over a grown corpus moves and encodes new
texts only.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roadwatch.llm.common import Scratch

#: What the vocabulary writes for a space.
SPACE_MARK = "▁"
#: Words whose counts a process keeps at once.
REMEMBERED = 1_000_000
_STORED = "digest binary, n_tokens long"
_SPACED = re.compile(" ( *[^ ]*)").findall


class TokenCounter:
    """Token counts of texts, worked out from the remembered counts of their words.

    Merges cannot join what no vocabulary entry spans, so a text may be counted
    word by word if spaces stand only at the start of entries. With any other
    vocabulary, or one that rewrites texts first, whole texts are encoded.
    """

    def __init__(self, model: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        probe = " ﬁ  ① "
        self.by_word = (not any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces)
                        and self.model.normalize(probe) == SPACE_MARK + probe.replace(" ", SPACE_MARK))
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each whole text."""
        if not self.by_word:
            return [len(self.model.encode(text)) for text in texts]
        words = [_words(text.replace(SPACE_MARK, " ")) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        fresh = list(set().union(*words).difference(self.known))
        self.known.update(zip(fresh, map(len, self.model.encode(fresh, num_threads=1)), strict=True))
        self.known[""] = 1  # a space at the end, which is a token of its own
        return [sum(map(self.known.__getitem__, own)) for own in words]


def _words(text: str) -> list[str]:
    """A text's words, each with the spaces before it but for one, which the tokenizer puts there itself."""
    if not text:
        return []
    return _SPACED(" " + text) if "  " in text or text[0] == " " or text[-1] == " " else text.split(" ")


@lru_cache(maxsize=2)
def token_counter(model: bytes) -> TokenCounter:
    """One counter per tokenizer and process."""
    return TokenCounter(model)


def stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts stored in a folder, which is made if need be, one row per content."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    # Two runs at the same time may both have added a content.
    return spark.read.schema(_STORED).parquet(folder).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def _content(text: Column) -> Column:
    """A text as the tokenizer reads it: null is empty, and the vocabulary's mark for a space is a space."""
    return F.translate(F.coalesce(text, F.lit("")), SPACE_MARK, " ")


def count_tokens(spark: SparkSession, docs: DataFrame, model_path: str, cache: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) per row of ``docs`` (doc_id, text), with the model's own rules for special strings.

    ``cache`` is a folder that all executors share; it keeps the counts for
    later runs, apart for each tokenizer. Null texts count as empty. Rows
    without an id keep it null, and repeated rows stay.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    folder = f"{cache.rstrip('/')}/tokenizer={hashlib.sha256(model).hexdigest()}"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                counts = counter.count(part.column("content").to_pylist())
                yield pa.record_batch({"digest": part.column("digest"), "n_tokens": pa.array(counts, pa.int64())})

    scratch = Scratch(spark)
    content = _content(F.col("text"))
    digest = F.unhex(F.sha2(content, 256)).alias("digest")
    keyed = scratch.keep(docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), digest))
    # One document speaks for all with its content, so that texts of many copies neither move nor meet.
    missing = (keyed.groupBy("digest").agg(F.min("doc_id").alias("speaker"))
               .join(stored_counts(spark, folder), "digest", "left_anti"))
    texts = docs.select("doc_id", content.alias("content"), digest).join(missing, "digest").where("doc_id <=> speaker")
    fresh = texts.select("digest", "content").mapInArrow(count, _STORED)
    fresh.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")).write.mode("append").parquet(folder)
    counted = keyed.join(stored_counts(spark, folder), "digest").select("doc_id", "n_bytes", "n_tokens")
    return scratch.finish(counted)
