"""Phrases whose words stand together more often than their parts would suggest.

Every place where a phrase may begin is a suffix of its text, and the first
three words decide its order. A first pass counts single words. In a second one
each task sorts its suffixes and sends one row per distinct beginning, with its
count, to the partition that its leading words name. There all suffixes with
equal leading words meet, so a multikey quicksort of pointers to them counts
phrases: each range of equal words is as long as its phrase is frequent, ranges
below the least count are given up, and only the others are sorted by their next
word. Suffixes led by two very frequent words are spread by their third.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadwatch.llm.common import Scratch

#: Words in the longest phrase.
DEPTH = 3
#: Suffixes that a task sorts at once, and that a partition receives on average at most.
SUFFIXES = 1 << 21
#: Two leading words that both occur more often than this are spread over partitions by the third.
HOT = 1 << 20
#: Ranges of fewer pointers than this are sorted in one go.
_SMALL = 1 << 15
#: Slots of the filter of frequent words: 4 MB at any size of the vocabulary.
_SLOT_BITS = 25
_BLOCK = 1 << 20
_BREAK = b"."
_SUFFIXES = "k1 long, k2 long, k3 long, n long, spread boolean"
_SCHEMA = pa.schema([("k1", pa.int64()), ("k2", pa.int64()), ("k3", pa.int64()), ("n", pa.int64()), ("spread", pa.bool_())])
# Line ends and punctuation end a piece, tabs and spaces a word; A-Z are read as a-z.
_FOLD = bytes(46 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256)).lower()

Keys = np.ndarray


class WordKeys(dict):
    """A 64-bit key for each word of one language, never 0; remembers the words it has seen."""

    def __init__(self, lang: str, seed: int) -> None:
        super().__init__({_BREAK: 0})
        self.seed = xxhash.xxh64_intdigest(lang.encode(), seed)

    def __missing__(self, word: bytes) -> int:
        key = self[word] = xxhash.xxh64_intdigest(word, self.seed) or 1
        return key


def word_keys(text: str, keys: WordKeys) -> Iterator[Keys]:
    """The text's words as keys, in blocks, with 0 at the ends of pieces and of the text."""
    letters = text.encode().translate(_FOLD)
    start = 0
    while start < len(letters):
        end = letters.find(b" ", start + _BLOCK)
        end = len(letters) if end < 0 else end
        words = letters[start:end].replace(_BREAK, b" . ").split()
        yield np.fromiter(map(keys.__getitem__, words), np.uint64, len(words))
        start = end
    yield np.zeros(1, np.uint64)


def equal_ranges(columns: list[Keys], weights: np.ndarray, least: int, first: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Multikey quicksort of pointers to rows of ``columns``: (words, rows, counts) of ranges of equal leading words.

    A range counts the weights of its rows and is named by one of them. Ranges
    whose count is below ``least`` are given up, the others sorted by their next
    word. Only ranges of ``first`` leading words or more are reported.
    """
    waiting = [(np.arange(len(weights)), 0)]
    while waiting:
        at, depth = waiting.pop()
        if len(at) <= _SMALL:
            yield from _few_ranges(columns, weights, at, depth, least, first)
            continue
        values = columns[depth][at]
        pivot = np.partition(values[::len(values) // 63], 31)[31]
        less, equal = values < pivot, values == pivot
        for part in (at[less], at[~(less | equal)]):
            if weights[part].sum() >= least:
                waiting.append((part, depth))
        same = at[equal]
        if (count := weights[same].sum()) >= least:
            if depth + 1 >= first:
                yield depth + 1, same[:1], np.array([count])
            if depth + 1 < len(columns):
                waiting.append((same, depth + 1))


def _few_ranges(columns: list[Keys], weights: np.ndarray, at: np.ndarray, depth: int, least: int, first: int) -> Iterator:
    """``equal_ranges`` of few pointers that agree up to ``depth``, by plain sorting."""
    group = np.zeros(len(at), np.int64)
    for words in range(depth + 1, len(columns) + 1):
        if len(at) == 0:
            return
        order = np.lexsort((columns[words - 1][at], group))
        at, group = at[order], group[order]
        value = columns[words - 1][at]
        begins = np.flatnonzero(np.concatenate(([True], (value[1:] != value[:-1]) | (group[1:] != group[:-1]))))
        counts = np.add.reduceat(weights[at], begins)
        good = counts >= least
        if words >= first and good.any():
            yield words, at[begins[good]], counts[good]
        lengths = np.diff(begins, append=len(at))
        at, group = at[np.repeat(good, lengths)], np.repeat(np.arange(len(begins)), lengths * good)


def _chunks(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[tuple[str, WordKeys, Keys]]:
    """The words of whole texts of one language, about ``SUFFIXES`` at a time."""
    open_chunks: dict[str, tuple[WordKeys, list[Keys]]] = {}
    held = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text"), strict=True):
            lang = lang.as_py()
            keys, parts = open_chunks.setdefault(lang, (WordKeys(lang, seed), []))
            for part in word_keys(text.as_py(), keys):
                parts.append(part)
                held += len(part)
            if held >= SUFFIXES:
                yield from ((own, k, np.concatenate(p)) for own, (k, p) in open_chunks.items())
                open_chunks, held = {}, 0
    yield from ((own, k, np.concatenate(p)) for own, (k, p) in open_chunks.items())


def count_words(docs: DataFrame, seed: int) -> DataFrame:
    """(lang, key, word, n): how often each word occurs; two words with one key give two rows."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, keys, words in _chunks(batches, seed):
            found, times = np.unique(words[words != 0], return_counts=True)
            names = {key: word for word, key in keys.items()}
            for i in range(0, len(found), 100_000):
                part = found[i:i + 100_000]
                yield pa.record_batch({
                    "lang": pa.array([lang] * len(part), pa.string()), "key": pa.array(part.view(np.int64)),
                    "word": pa.array([names[key].decode() for key in part.tolist()], pa.string()), "n": pa.array(times[i:i + 100_000])})

    counted = docs.mapInArrow(counts, "lang string, key long, word string, n long")
    return counted.groupBy("lang", "key", "word").agg(F.sum("n").alias("n"))


def frequent_slots(words: DataFrame) -> np.ndarray:
    """Which slots hold the key of one of ``words``, as a table of fixed size."""
    slot = F.shiftrightunsigned("key", 64 - _SLOT_BITS)
    packed = (words.groupBy(F.shiftright(slot, 5).cast("int").alias("at"))
              .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - _SLOT_BITS}) & 31 as int))")).alias("bits")))
    table = np.zeros(1 << (_SLOT_BITS - 5), np.uint32)
    rows = packed.toPandas()
    table[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return table


def _rows(columns: list[Keys], at: np.ndarray, counts: np.ndarray, spread: bool) -> pa.RecordBatch:
    """Rows of ``_SUFFIXES``, with 0 for words that ``columns`` lacks."""
    keys = [column[at] for column in columns] + [np.zeros(len(at), np.uint64)] * (DEPTH - len(columns))
    return pa.record_batch([*(pa.array(k.view(np.int64)) for k in keys), pa.array(counts, pa.int64()), pa.array([spread] * len(at), pa.bool_())],
                           names=["k1", "k2", "k3", "n", "spread"])


def count_phrases(docs: DataFrame, words: DataFrame, n_words: int, least: int, seed: int) -> DataFrame:
    """(k1, k2, k3, n) of all phrases of two (``k3`` is 0) or three words that occur ``least`` times or more.

    ``words`` are those that occur as often, ``n_words`` is the length of all texts.
    """
    slots = frequent_slots(words)
    # At most one word in HOT.
    hot = np.array([r.key for r in words.where(F.col("n") > HOT).select("key").collect()], np.int64).view(np.uint64)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = np.unpackbits(slots.view(np.uint8), bitorder="little").view(bool)
        for _, _, keys in _chunks(batches, seed):
            keys = np.concatenate([np.where(frequent[keys >> np.uint64(64 - _SLOT_BITS)], keys, np.uint64(0)), np.zeros(2, np.uint64)])
            begins = np.flatnonzero((keys[:-2] != 0) & (keys[1:-1] != 0))
            spread = np.isin(keys[begins], hot) & np.isin(keys[begins + 1], hot)
            for own, apart in ((begins[~spread], False), (begins[spread], True)):
                columns = [keys[own + k] for k in range(DEPTH)]
                for depth, at, counts in equal_ranges(columns, np.ones(len(own), np.int64), 1, first=2 if apart else DEPTH):
                    # A pair that is spread is counted by a row of its own, which has no third word.
                    yield _rows(columns[:depth], at, counts, apart and depth == DEPTH)

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pa.Table.from_batches(batches, schema=_SCHEMA)
        for apart in (False, True):
            part = own.filter(pc.equal(own["spread"], apart))
            columns = [part[name].to_numpy() for name in ("k1", "k2", "k3")]
            for depth, at, counts in equal_ranges(columns, part["n"].to_numpy(), least, first=DEPTH if apart else 2):
                named = at if depth < DEPTH else at[columns[2][at] != 0]
                yield _rows([c.view(np.uint64) for c in columns[:depth]], named, counts[np.isin(at, named)], apart)

    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_words // SUFFIXES))
    routed = docs.mapInArrow(suffixes, _SUFFIXES).repartition(partitions, "k1", "k2", F.when(F.col("spread"), F.col("k3")))
    return routed.mapInArrow(phrases, _SUFFIXES).drop("spread")


def _promising(scored: DataFrame, best: int) -> DataFrame:
    """``scored`` (lang, score, ..) without most of the rows that are surely not among a language's ``best``.

    Approximate quantiles are merged from all tasks, so no task ranks all phrases of a language.
    """
    tails = [0.1, 0.01, 0.001, 0.0001]
    error = 1e-5
    limits = scored.groupBy("lang").agg(F.count("*").alias("rows"), F.percentile_approx("score", [1 - tail for tail in tails], int(1 / error)).alias("at"))
    sure = F.greatest(F.lit(-1), *[F.when(F.col("rows") * (tail - error) > best + 1, F.get("at", F.lit(i))) for i, tail in enumerate(tails)])
    # One row per language.
    return scored.join(F.broadcast(limits.select("lang", sure.alias("sure"))), "lang").where("score >= sure").drop("sure")


def best_collocations(scratch: Scratch, phrases: DataFrame, words: DataFrame, totals: DataFrame, best: int) -> DataFrame:
    """Score counted phrases against their parts, leave out those that mostly stand in longer ones, and rank the rest."""
    single = words.select("key", "n")

    def one(key: str, name: str) -> DataFrame:
        return single.select(F.col("key").alias(key), F.col("n").alias(name))

    def pair(first: str, second: str, name: str) -> DataFrame:
        return pairs.select(F.col("k1").alias(first), F.col("k2").alias(second), F.col("a").alias(name))

    def cut(left: str, right: str) -> Column:
        exact = F.expr(f"cast(a as decimal(19, 0)) * cast(a as decimal(19, 0)) * 1000000 div (cast({left} as decimal(19, 0)) * {right})")
        return F.struct(exact.alias("score"), F.col(left).alias("l"), F.col(right).alias("r"))

    phrases = phrases.withColumnRenamed("n", "a")
    pairs, triples = phrases.where("k3 = 0"), phrases.where("k3 <> 0")
    longer = (triples.select("k1", "k2", "a").unionByName(triples.select(F.col("k2").alias("k1"), F.col("k3").alias("k2"), "a"))
              .groupBy("k1", "k2").agg(F.max("a").alias("longer")))
    short = (pairs.join(longer, ["k1", "k2"], "left").where("longer IS NULL OR 100 * longer < 50 * a")
             .join(one("k1", "f1"), "k1").join(one("k2", "f2"), "k2").withColumn("cut", cut("f1", "f2")))
    long = (triples.join(pair("k1", "k2", "f12"), ["k1", "k2"]).join(pair("k2", "k3", "f23"), ["k2", "k3"])
            .join(one("k1", "f1"), "k1").join(one("k3", "f3"), "k3").withColumn("early", cut("f1", "f23")).withColumn("late", cut("f12", "f3"))
            .withColumn("cut", F.when(F.expr("late.score < early.score"), F.col("late")).otherwise(F.col("early"))))
    scored = short.select("k1", "k2", "k3", "a", "cut.*").unionByName(long.select("k1", "k2", "k3", "a", "cut.*"))

    # Words are looked up for the best phrases only, with all that tie with the last of them.
    rank = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    scored = scratch.keep(scored.join(words.select(F.col("key").alias("k1"), "lang", F.col("word").alias("w1")), "k1"))
    top = (_promising(scored, best).withColumn("rank", F.rank().over(rank)).where(F.col("rank") <= best)
           .join(words.select(F.col("key").alias("k2"), F.col("word").alias("w2")), "k2")
           .join(words.select(F.col("key").alias("k3"), F.col("word").alias("w3")), "k3", "left")
           .withColumn("phrase", F.concat_ws(" ", "w1", "w2", "w3")))
    place = F.row_number().over(rank.orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (top.withColumn("rank", place).where(F.col("rank") <= best).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def collocations(spark: SparkSession, docs: DataFrame, least: int = 10, best: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``best`` phrases of two or three words of every language in ``docs`` (text, lang).

    ``a`` counts the phrase, ``least`` times or more, ``l`` and ``r`` its parts
    at the weakest cut, and ``n`` all words of the language. The score is the
    whole part of ``1000000 * a * a / (l * r)``. Phrases do not span
    punctuation or line ends. One that stands in a longer frequent phrase half
    of the time or more is left out. Equal scores go by ``a``, then by the
    phrase. A null language is ``und``, null texts are empty, and repeated rows
    count each time.
    """
    scratch = Scratch(spark)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    for seed in count():
        words = scratch.keep(count_words(texts, seed))
        if words.groupBy("key").count().where("count > 1").isEmpty():
            break  # else two words share a key, and all get new ones
    totals = scratch.keep(words.groupBy("lang").agg(F.sum("n").alias("n")))
    n_words = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = scratch.keep(words.where(F.col("n") >= least))
    phrases = scratch.keep(count_phrases(texts, frequent, n_words, least, seed))
    return scratch.finish(best_collocations(scratch, phrases, frequent, totals, best))
