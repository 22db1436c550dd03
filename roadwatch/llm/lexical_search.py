"""Rank documents for search items by their words, straight from the texts.

No index of the documents is built. All terms of the items go into one
Aho-Corasick automaton, each between guards that stand for word boundaries, and
one pass over the texts counts how often each term occurs in each document.
Only these counts are kept. They give every term's weight, and a second pass
over them adds up each document's score for the items that hold its terms,
keeping an item's best documents per task and then overall.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadwatch.llm.common import Scratch

#: Bytes of item text whose terms share an automaton; more items take further passes over the texts.
BLOCK_BYTES = 8 << 20
#: Scores and postings that a task holds at once.
_CELLS = 1 << 21
_NO_ID = -(1 << 63)
# Letters and digits of ASCII and all bytes of other characters belong to terms; anything else separates them.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_COUNTS = "doc_id long, n long, terms array<int>, tfs array<int>"


def folded(text: str | None) -> bytes:
    """A text's terms in lower case, between single-byte spaces, as UTF-8."""
    return b" " + (text or "").encode().translate(_FOLD) + b" "


class ItemBlock:
    """Items, their distinct terms, and for each term the items that hold it."""

    def __init__(self, texts: list[str | None]) -> None:
        own = [Counter(folded(text).split()) for text in texts]
        self.size = len(texts)
        self.terms = sorted(set().union(*own))
        place = {term: i for i, term in enumerate(self.terms)}
        postings = sorted((place[term], item, times) for item, counts in enumerate(own) for term, times in counts.items())
        term, self.items, self.times = np.array(postings or np.zeros((0, 3)), np.int64).T
        self.begins = np.searchsorted(term, np.arange(len(self.terms) + 1))


def item_blocks(items: DataFrame) -> Iterator[tuple[list, ItemBlock]]:
    """The items in blocks of about ``BLOCK_BYTES`` of text, each with its items' ids."""
    ids, texts, size = [], [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text or "")
        if size >= BLOCK_BYTES:
            yield ids, ItemBlock(texts)
            ids, texts, size = [], [], 0
    if ids:
        yield ids, ItemBlock(texts)


@lru_cache(maxsize=1)
def automaton(terms: tuple[bytes, ...]) -> ahocorasick.Automaton:
    """Finds every term that stands between spaces; bytes are read as Latin-1 characters."""
    built = ahocorasick.Automaton()
    for i, term in enumerate(terms):
        built.add_word(f" {term.decode('latin-1')} ", i)
    built.make_automaton()
    return built


def term_counts(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """(doc_id, n, terms, tfs) per row: its number of terms, the given ones it holds, and how often."""
    wanted = tuple(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = automaton(wanted)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                lengths, held = [], []
                for text in part.column("text"):
                    letters = folded(text.as_py())
                    spaces = np.frombuffer(letters, np.uint8) == 32
                    lengths.append(int(np.count_nonzero(spaces[:-1] & ~spaces[1:])))
                    held.append(Counter(i for _, i in found.iter(letters.decode("latin-1"))) if wanted else {})
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n": pa.array(lengths, pa.int64()),
                    "terms": pa.array([list(h) for h in held], pa.list_(pa.int32())),
                    "tfs": pa.array([list(h.values()) for h in held], pa.list_(pa.int32()))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, _COUNTS)


class BestDocuments:
    """The ``k`` best documents of every item among those seen so far."""

    def __init__(self, n_items: int, k: int) -> None:
        self.k = k
        self.least = np.ones(n_items, np.int64)
        self.rows = np.zeros((3, 0), np.int64)  # item, doc_id, score
        self.more: list[np.ndarray] = []
        self.waiting = 0

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in documents with their scores for all items, one row each."""
        row, item = np.nonzero(scores >= self.least)
        self.more.append(np.stack([item, doc_ids[row], scores[row, item]]))
        self.waiting += len(row)
        if self.waiting > _CELLS:
            self.settle()

    def settle(self) -> np.ndarray:
        """The best (item, doc_id, score), as three rows; the k-th score is what newcomers must reach."""
        rows = np.concatenate([self.rows, *self.more], axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows, self.more, self.waiting = rows[:, rank < self.k], [], 0
        last = rows[:, rank == self.k - 1]
        self.least[last[0]] = last[2]
        return self.rows


def best_documents(counts: DataFrame, block: ItemBlock, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """(item, doc_id, score): each task's best documents for every item of the block."""
    held = {r.term: r.df for r in counts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).collect()}
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(block.terms))], np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(block.size, k)
        holders = np.diff(block.begins)
        for batch in batches:
            doc_ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            norms = 25 + np.array([75 * n * n_docs // n_terms for n in batch.column("n").to_pylist()], np.int64)
            terms, tfs = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "tfs"))
            row = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy())
            worth = weights[terms] * (1_000_000_000 * tfs // (1000 * tfs + 8 * norms[row]))
            # Runs of rows whose scores and postings fit in memory together.
            load = np.cumsum(np.bincount(row, holders[terms], batch.num_rows) + block.size)
            cuts = np.flatnonzero(np.diff(load // _CELLS, prepend=0)).tolist()
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if a < b:
                    i, j = np.searchsorted(row, [a, b])
                    times = holders[terms[i:j]]
                    posting = np.arange(times.sum()) + np.repeat(block.begins[terms[i:j]] - np.cumsum(times) + times, times)
                    cell = np.repeat((row[i:j] - a) * block.size, times) + block.items[posting]
                    # Sums stay far below 2**53, so doubles hold them exactly.
                    total = np.bincount(cell, np.repeat(worth[i:j], times) * block.times[posting], (b - a) * block.size)
                    best.add(doc_ids[a:b], total.astype(np.int64).reshape(b - a, block.size))
        yield pa.record_batch(list(best.settle()), names=["item", "doc_id", "score"])

    return counts.where("n > 0").mapInArrow(score, "item long, doc_id long, score long")


def search(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best rows of ``docs`` (doc_id, text) for every row of ``items`` (item_id, text).

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII; only A-Z are folded. Rare terms weigh more, repeats count less
    and less, and long documents need more of them. Scores are whole numbers;
    only documents above 0 are ranked, equal ones by id, those without an id
    first. Null and empty texts have no terms. Repeated rows are documents, or
    items, of their own.
    """
    scratch = Scratch(spark)
    ids = items.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {ids}, rank int, doc_id long, score long")
    for item_ids, block in item_blocks(items):
        counts = scratch.keep(term_counts(docs, block.terms))
        n_docs, n_terms = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        place = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        top = best_documents(counts, block, n_docs, n_terms, k).withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(item_ids)), f"item long, item_id {ids}")
        result = result.unionByName(top.join(names, "item").select(
            "item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"))
    return scratch.finish(result)
