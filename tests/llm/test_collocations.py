"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadwatch.llm import collocations as module
from roadwatch.llm.collocations import collocations, equal_ranges

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain_collocations(rows, least, best):
    f = defaultdict(Counter)
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                f[lang or "und"].update(zip(*(words[k:] for k in range(size)), strict=False))
    out = []
    for lang, own in f.items():
        n = sum(count for phrase, count in own.items() if len(phrase) == 1)
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            if any(len(q) == 3 and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in candidates.items() if len(p) == 2):
                continue
            score, k = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, rank, phrase.decode(), -a, left, right, n, -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1)]
    return sorted(out)


def sample(rng, size):
    words = ["the", "The", "of", "toll", "road", "Éa", "日本", "x\x1cy", "a'b", "lane", "\xa0", "z"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", "\n", " \r\n"]
    rows = []
    for _ in range(size):
        text = "".join(w + rng.choice(gaps) for w in rng.choices(words, [9, 3, 5, 2, 2, 1, 1, 1, 1, 1, 1, 1], k=rng.choice([1, 2, 5, 30])))
        rows.append((rng.choice(["en", "en", "en", "fr", None]), text))
    return [*rows, ("en", None), ("en", ""), ("und", "toll road, toll road"), ("fr", "only " * 3000), ("de", "few words")]


@pytest.mark.parametrize("hot", [module.HOT, 100])
def test_equals_counting_every_phrase(spark, monkeypatch, hot):
    monkeypatch.setattr(module, "HOT", hot)
    rows = sample(random.Random(4), 400)
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, k1 string, n int").repartition(5)
    for best in (2000, 7):
        got = collocations(spark, docs, best=best)
        assert got.columns == COLUMNS
        assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 10, best)


def test_quicksort_counts_ranges():
    rng = np.random.default_rng(2)
    columns = [rng.zipf(1.5, 200_000).astype(np.uint64) % np.uint64(50) for _ in range(3)]
    weights = rng.integers(1, 4, 200_000)
    expected = Counter()
    for *row, weight in zip(*(c.tolist() for c in columns), weights.tolist(), strict=True):
        for depth in (1, 2, 3):
            expected[tuple(row[:depth])] += weight
    found = {tuple(int(c[i]) for c in columns[:depth]): int(n)
             for depth, at, counts in equal_ranges(columns, weights, 20, 1) for i, n in zip(at, counts, strict=True)}
    assert found == {phrase: n for phrase, n in expected.items() if n >= 20}


def test_long_texts_are_read_in_blocks(monkeypatch):
    text = "The toll road. " * 40 + "\tend"
    whole = np.concatenate(list(module.word_keys(text, module.WordKeys("en", 0))))
    monkeypatch.setattr(module, "_BLOCK", 20)
    parts = list(module.word_keys(text, module.WordKeys("en", 0)))
    assert len(parts) > 10 and (np.concatenate(parts) == whole).all() and len(whole) == 162


def test_two_words_with_one_key_get_new_ones(spark, monkeypatch):
    right, seeds = module.count_words, []

    def clashing(docs, seed):
        seeds.append(seed)
        counted = right(docs, seed)
        return counted.withColumn("key", F.lit(7).cast("long")) if seed == 0 else counted

    monkeypatch.setattr(module, "count_words", clashing)
    rows = [("en", "toll road ahead")] * 12
    got = collocations(spark, spark.createDataFrame(rows, "lang string, text string"))
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 10, 2000)
    assert seeds == [0, 1]


def test_no_best_row_is_left_out_early(spark):
    rows = spark.range(30_000).selectExpr("if(id % 3 = 0, 'fr', 'en') lang", "pmod(xxhash64(id), 5000) score")
    kept = module._promising(rows, 20)
    for lang in ("en", "fr"):
        own = sorted((r.score for r in rows.where(f"lang = '{lang}'").collect()), reverse=True)
        left = sorted((r.score for r in kept.where(f"lang = '{lang}'").collect()), reverse=True)
        assert left[:20] == own[:20] and len(left) < len(own) / 5


def test_empty_table(spark):
    assert collocations(spark, spark.createDataFrame([], "lang string, text string")).count() == 0
