"""Pack tokenized documents into fixed-length training sequences with little padding.

Documents are cut at every full window, so only their last pieces need
company. The number of last pieces of each length is a histogram of at most
one row per length. Window fillings of two lengths (one repeated, one to fill
the rest) are enumerated, and non-negative least squares finds how often to use
each so that together they use up the histogram. Counts are rounded down, and
the few pieces left over are packed greedily, largest first. Every piece then
finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from roadwatch.llm.common import Scratch

WINDOW = 4096
END_OF_TEXT = 2
#: Words whose ids a process keeps at once.
REMEMBERED = 800_000
#: What the tokenizer takes as one word.
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {chr(b): b for b in _PRINTED} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*_PRINTED}))}
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
_SHIFT = 40

Filling = list[tuple[int, int]]


class WordIds(dict):
    """Token ids per word, as little-endian unsigned 32-bit, worked out when a word is first asked for.

    Made for a lower-casing byte-level tokenizer with word ends that never joins
    text across white space. Words in Latin-1 skip its slow normalizing: a null
    character stands for a word's end, so that the merges become plain ranks.
    """

    def __init__(self, tokenizer: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        special = self.tokenizer.get_added_tokens_decoder()
        ranks = {_token_bytes(token): rank for token, rank in self.tokenizer.get_vocab().items() if rank not in special}
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        # Beyond Latin-1, letters may combine or depend on their place; "<|" may begin a special token.
        if word.isprintable() and (word.isascii() or max(word) <= "\xff") and "<|" not in word:
            plain = word.lower()
            ids = self.merges.encode_ordinary(plain + "\0" if plain.isalpha() else _PIECE.sub(r"\g<0>\0", plain))
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = found = np.array(ids, "<u4").tobytes()
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _token_bytes(token: str) -> bytes:
    """The bytes that a vocabulary entry stands for, with a null byte for a word's end."""
    word = token.removesuffix("</w>")
    return bytes(map(_BYTES.__getitem__, word)) + b"\0" * (word != token)


@lru_cache(maxsize=2)
def word_ids(tokenizer: str) -> WordIds:
    """One memory of words per process."""
    return WordIds(tokenizer)


def pieces(docs: DataFrame, tokenizer_path: str, window: int = WINDOW) -> DataFrame:
    """Cut every document's ids, with an end mark, into full windows and a rest."""
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = f.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = word_ids(tokenizer)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rows = []
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = own.encode(text or "") + END_OF_TEXT.to_bytes(4, "little")
                    rows += [(doc, at // 4, len(cut) // 4, zlib.crc32(cut), len(ids) // 4)
                             for at in range(0, len(ids), 4 * window) for cut in [ids[at:at + 4 * window]]]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                      names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def enumerate_fillings(lengths: np.ndarray, window: int, slack: int) -> list[Filling]:
    """Fillings ``m`` times one length plus one other, at most ``slack`` short of the window."""
    present = np.sort(lengths).tolist()
    found = []
    for a in present:
        for m in range(1, window // a + 1):
            gap = window - m * a
            at = bisect_right(present, gap)
            b = present[at - 1] if at else 0
            if gap - b <= slack and b != a:
                found.append([(a, m), (b, 1)] if b else [(a, m)])
    return found


def solve_repeats(fillings: list[Filling], histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares by multiplicative steps: repeats whose pieces add up to the histogram."""
    if not fillings:
        return np.zeros(0)
    rows = np.array([length for f in fillings for length, _ in f])
    uses = np.array([n for f in fillings for _, n in f], float)
    column = np.repeat(np.arange(len(fillings)), [len(f) for f in fillings])
    target = np.bincount(column, uses * histogram[rows], len(fillings))
    x = np.full(len(fillings), histogram.sum() / len(fillings))
    for _ in range(steps):
        made = np.bincount(rows, uses * x[column], len(histogram))
        x *= target / np.maximum(np.bincount(column, uses * made[rows], len(fillings)), 1e-12)
    return x


def plan_windows(histogram: np.ndarray, window: int = WINDOW) -> list[tuple[int, Filling]]:
    """(repeats, filling) that together use every piece exactly once.

    ``histogram[n]`` is the number of pieces of length ``n``.
    """
    left = histogram.astype(np.int64).copy()
    plan: list[tuple[int, Filling]] = []
    fillings = enumerate_fillings(np.flatnonzero(left), window, slack=window // 512)
    repeats = solve_repeats(fillings, left.astype(float))
    for i in np.argsort(-repeats, kind="stable"):
        times = min([int(repeats[i]), *(int(left[length]) // n for length, n in fillings[i])])
        if times > 0:
            plan.append((times, fillings[i]))
            for length, n in fillings[i]:
                left[length] -= times * n
    while left.any():
        gap, filling = window, []
        present = np.flatnonzero(left)
        while len(present := present[present <= gap]):
            length = int(present[-1])
            n = min(int(left[length]), gap // length)
            filling.append((length, n))
            gap -= n * length
            present = present[:-1]
        times = min(int(left[length]) // n for length, n in filling)
        plan.append((times, filling))
        for length, n in filling:
            left[length] -= times * n
    return plan


def _places(plan: list[tuple[int, Filling]]) -> dict[str, np.ndarray]:
    """Runs of ranks per length, with the sequence and offset where each run starts."""
    used: dict[int, int] = {}
    runs, sequence = [], 0
    for times, filling in plan:
        offset = 0
        for length, n in filling:
            rank = used.get(length, 0)
            runs.append(((length << _SHIFT) + rank, sequence, n, offset))
            used[length] = rank + times * n
            offset += n * length
        sequence += times
    key, base, each, offset = np.array(sorted(runs) or np.zeros((0, 4)), np.int64).T
    return {"key": key, "base": base, "each": each, "offset": offset}


def pack(spark: SparkSession, docs: DataFrame, tokenizer_path: str, window: int = WINDOW) -> DataFrame:
    """One row per piece of ``docs`` (doc_id, text), each placed in a sequence.

    Returns doc_id, start, length, ids_crc32 (of the piece's ids), doc_tokens,
    sequence_id and offset. A null or empty text is just the end mark. Repeated
    rows are packed as often as they occur; rows without an id keep it null.
    """
    scratch = Scratch(spark)
    cut = scratch.keep(pieces(docs, tokenizer_path, window).withColumn("share", F.expr("pmod(xxhash64(doc_id, start), 256)")))
    counts = scratch.keep(cut.groupBy("length", "share").count())
    histogram = np.zeros(window + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("count")).collect():  # a row per length at most
        histogram[length] = n
    places = _places(plan_windows(histogram, window))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            run = np.searchsorted(places["key"], (length << _SHIFT) + rank, "right") - 1
            nth = (length << _SHIFT) + rank - places["key"][run]
            own = {name: batch.column(name) for name in batch.schema.names if name != "rank"}
            yield pa.record_batch(own | {
                "sequence_id": places["base"][run] + nth // places["each"][run],
                "offset": places["offset"][run] + nth % places["each"][run] * length})

    # A length may hold a large share of all pieces, so ranks are counted in 256 shares of each length.
    before = counts.select("length", "share", (F.sum("count").over(
        Window.partitionBy("length").orderBy("share")) - F.col("count")).alias("before"))
    ranked = cut.withColumn("n", F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "start", "ids_crc32")))
    ranked = ranked.join(before, ["length", "share"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("before") + F.col("n") - 1).alias("rank"))
    return scratch.finish(ranked.mapInArrow(placed, _PIECES + ", sequence_id long, offset long"))
