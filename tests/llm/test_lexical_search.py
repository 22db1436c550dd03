"""Ranked search against a scorer that goes through all texts in plain Python."""

import math
import random
import re
from collections import Counter

import pytest

from roadwatch.llm import lexical_search
from roadwatch.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = ["road", "Road", "toll", "ÉTÉ", "été", "日本", "x1", "lane", "the", "the", "the", "a", "zz9"]


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, items, k):
    own = [(doc, Counter(terms(text))) for doc, text in docs if terms(text)]
    n_docs, n_terms = len(own), sum(c.total() for _, c in own)
    df = Counter(t for _, c in own for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c in own:
            m = 25 + 75 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if t in c)
            if score > 0:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.fixture
def documents():
    rng = random.Random(11)
    rows = [(i, rng.choice([" ", "-", ".\n", "_"]).join(rng.choices(WORDS, k=rng.choice([1, 3, 9, 40])))) for i in range(300)]
    return [*rows, (300, None), (301, ""), (302, "?! --"), (303, "toll " * 20_000), (304, "roads tolls"), (-5, rows[0][1])]


ITEMS = [(1, "The toll road, the ROAD"), (2, "été 日本"), (3, "nowhere"), (4, None), (5, ""), (6, "x1 lane zz9 a")]


@pytest.mark.parametrize("block_bytes, cells", [(8 << 20, 1 << 21), (1, 50)])
def test_equals_scoring_every_text(spark, corpus, documents, monkeypatch, block_bytes, cells):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "_CELLS", cells)
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    got = search(spark, corpus(documents).repartition(5), items, k=4)
    assert [c for c, _ in got.dtypes] == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain_search(documents, ITEMS, 4)


def test_repeated_rows_and_rows_without_id(spark, corpus):
    docs = corpus([(1, "toll"), (1, "toll"), (None, "toll"), (2, "lane")])
    items = spark.createDataFrame([("a", "toll"), ("a", "toll"), (None, "lane")], "item_id string, text string")
    rows = [(r.item_id, r.rank, r.doc_id) for r in search(spark, docs, items).collect()]
    assert sorted(rows, key=str) == sorted([("a", 1, None), ("a", 2, 1), ("a", 3, 1)] * 2 + [(None, 1, 2)], key=str)


def test_empty_tables(spark, corpus):
    items = spark.createDataFrame([(1, "toll")], "item_id int, text string")
    assert search(spark, corpus([]), items).count() == 0
    assert search(spark, corpus([(1, "toll")]), items.limit(0)).count() == 0
