"""Byte-level BPE against the reference tokenizer, and packing as an exact cover."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from roadwatch.llm import byte_bpe, packing

ODD_TEXTS = ["", " ", "a  b\n\n c", "don't '", "naïve 日本語 🎉🎉", "x" * 3000, "ab" * 2000 + "\r\n\t 12345", "<|endoftext|>", "\x1c \x85z"]


def ranks_and_reference(tokenizer_dir):
    codec = byte_bpe.codec(byte_bpe.read_ranks(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")))
    return codec, tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


def test_bpe_equals_merging(tokenizer_dir):
    codec, reference = ranks_and_reference(tokenizer_dir)
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choices(["a", "the", "ing", "é", "er", "Ü", "zz", " ", "日本", "aaaa", "q1"], k=rng.randint(1, 60))) for _ in range(2000)]
    for text in texts:
        ids = codec.encode_text(text)
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_bpe_rows(spark, corpus, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    rows = byte_bpe.encode(corpus([(1, None), (2, "hello there"), (2, "hello there"), (None, "x")]), path).collect()
    assert [(r.doc_id, r.n_tokens) for r in rows][0] == (1, 0) and rows[1] == rows[2] and rows[3].n_tokens == 1
    assert byte_bpe.encode(corpus([]), path).count() == 0


def test_packing_covers_every_id_once(spark, corpus, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["road", "Über", "to,", "x9"], k=rng.choice([1, 7, 50, 50, 700])))) for i in range(150)]
    rows += [(900, None), (901, ""), (902, "a\tb \n c" * 2000)]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(spark, corpus(rows), path, window=256).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    tokenizer = Tokenizer.from_file(path)
    for doc, text in rows:
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert sum(r.length for r in own) <= 256


def test_word_ids_equal_the_tokenizer(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    tokenizer, words = Tokenizer.from_file(path), packing.WordIds(open(path, encoding="utf-8").read())
    rng = random.Random(7)
    texts = [*ODD_TEXTS, "It's we'LL 'S ab'sc", "½² 12a3 ªº µ ß", "a\0b \0", "x\xa0y z\xad", "ΟΔΟΣ İI ŉ", "e\u0301 é", "</w> x</w>", "<|startoftext|>a"]
    texts += ["".join(rng.choices(["a", "The", "ing", "é", "Ü", " ", "'s", "&&&", "9", "\n", "_"], k=40)) for _ in range(500)]
    for text in texts:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_plan_uses_the_histogram_up_with_little_padding():
    histogram = np.bincount((np.random.default_rng(1).lognormal(6, 1.2, 20_000) + 1).astype(int) % 4096, minlength=4097)
    histogram[0] = 0
    used, windows = np.zeros(4097, int), 0
    for times, filling in packing.plan_windows(histogram):
        windows += times
        assert sum(length * n for length, n in filling) <= 4096
        for length, n in filling:
            used[length] += times * n
    assert (used == histogram).all()
    assert windows * 4096 < 1.01 * (histogram * np.arange(4097)).sum()


def test_packing_an_empty_table(spark, corpus, tokenizer_dir):
    assert packing.pack(spark, corpus([]), os.path.join(tokenizer_dir, "word_bpe_49k.json")).count() == 0
