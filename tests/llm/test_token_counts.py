"""Token counts against the tokenizer library, with and without stored counts."""

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roadwatch.llm.token_counts import TokenCounter, count_tokens

PARTS = [" ", "  ", "a", "the", "ing", "\n", "\t", "é", "日本", "</s>", "<s>", "▁", "\0", "x1", "🎉", "<unk>", "\xa0", "<0x0A>"]


@pytest.fixture(scope="module")
def model_path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


def expected(model_path, rows):
    model = SentencePieceProcessor(model_file=model_path)
    return sorted(((i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in rows), key=str)


def test_word_by_word_equals_whole_texts(model_path):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(20_000)]
    with open(model_path, "rb") as f:
        counter = TokenCounter(f.read())
    assert counter.by_word
    by_word = counter.count(texts)
    counter.by_word = False
    assert by_word == counter.count(texts)


def test_counts_and_stores_each_text_once(spark, corpus, model_path, scratch_dir, monkeypatch):
    rows = [(1, "toll road"), (2, "toll road"), (3, None), (4, ""), (5, " "), (6, "long " * 50_000), (6, "other"), (6, "other"), (None, "toll road"), (None, "x")]
    assert sorted(map(tuple, count_tokens(spark, corpus(rows), model_path, scratch_dir).collect()), key=str) == expected(model_path, rows)
    stored = spark.read.parquet(scratch_dir)
    assert stored.count() == stored.select("digest").distinct().count() == 6
    # Stored counts are raised by 1000 in a copy, which shows that a run takes them and encodes new texts only.
    own = f"{scratch_dir}-raised"
    (tokenizer,) = [name for name in os.listdir(scratch_dir) if name.startswith("tokenizer=")]
    stored.select("digest", (F.col("n_tokens") + 1000).alias("n_tokens")).write.parquet(f"{own}/{tokenizer}")
    got = count_tokens(spark, corpus([*rows, (7, "new toll road")]), model_path, own).collect()
    known = sorted(((r.doc_id, r.n_bytes, r.n_tokens - 1000) for r in got if r.doc_id != 7), key=str)
    assert known == expected(model_path, rows)
    assert [tuple(r) for r in got if r.doc_id == 7] == expected(model_path, [(7, "new toll road")])
    assert spark.read.parquet(own).count() == 7


def test_empty_table(spark, corpus, model_path, scratch_dir):
    assert count_tokens(spark, corpus([]), model_path, scratch_dir).count() == 0
