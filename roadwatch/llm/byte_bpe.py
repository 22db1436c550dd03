"""Byte-level BPE encoding and decoding in time linear in the text.

A text is cut into pieces by the tokenizer's split pattern and each piece is
encoded by itself. Instead of replaying merges, an Aho-Corasick automaton over
the vocabulary finds all tokens in a piece in one pass, with bytes mapped to
Latin-1 characters. From the left the longest token is taken as long as it is
compatible with the one before: two neighbours are compatible if merging their
joined bytes gives just these two tokens. Where no token fits, the search steps
back, and never visits the same dead end twice. The result equals the merges.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Contractions, letters, numbers, other signs (each with one leading space), and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces and token pairs that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000


class BytePairCodec(dict):
    """Encodes pieces; as a dict it remembers each piece's ids, little-endian unsigned 32-bit."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.fits: dict[tuple[int, int], bool] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.automaton = ahocorasick.Automaton()
        self.shorter: dict[int, int | None] = {}
        for token, rank in ranks.items():
            merged = self.merge(token)
            if len(merged) == 2:
                self.halves[rank] = (merged[0], merged[1])
            if len(merged) < 3:  # any other token can only stand for a whole piece
                self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
                self.shorter[rank] = None
        for rank in self.shorter:
            token = self.tokens[rank]
            self.shorter[rank] = next((r for n in range(len(token) - 1, 0, -1)
                                       if (r := ranks.get(token[:n])) in self.shorter), None)
        self.automaton.make_automaton()

    def merge(self, token: bytes) -> list[int]:
        """The parts of one token just before its last merge, found by plain merging, lowest rank first."""
        own = self.ranks[token]
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], own), i) for i in range(len(parts) - 1))
            if rank >= own:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def compatible(self, a: int, b: int) -> bool:
        """Whether merging the joined bytes of two tokens gives just these two."""
        known = self.fits.get((a, b))
        if known is None:
            if len(self.fits) >= REMEMBERED:
                self.fits.clear()
            known = self.fits[a, b] = self._apart(a, b)
        return known

    def _apart(self, a: int, b: int) -> bool:
        """Undo merges beside the seam, latest first; none that crosses it may come before one undone."""
        before = 1 << 40
        while True:
            if self.ranks.get(self.tokens[a] + self.tokens[b], before) < before:
                return False
            if a > b and a in self.halves:
                before, a = a, self.halves[a][1]
            elif b in self.halves:
                before, b = b + 1, self.halves[b][0]  # of equal merges the left one comes first
            else:
                return True

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        if piece in self.ranks or not piece:
            return [self.ranks[piece]] if piece else []
        n, fits, sizes = len(piece), self.fits, self.sizes
        longest = [0] * n
        for end, (rank, size) in self.automaton.iter(piece.decode("latin-1")):
            longest[end - size + 1] = rank  # ends ascend, so the last match is the longest
        dead = bytearray(n + 1)
        token = longest[0]
        out, at = [token], sizes[token]
        token = longest[at]  # a piece of one token was found above, so more follows
        while True:
            end = at + sizes[token]
            if not dead[end] and (not out or fits.get((out[-1], token)) or self.compatible(out[-1], token)):
                out.append(token)
                if end == n:
                    return out
                at, token = end, longest[end]
                continue
            token = self.shorter[token]
            while token is None:
                dead[at] = 1
                last = out.pop()
                at -= sizes[last]
                token = self.shorter[last]

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encode(piece.encode()), "<u4").tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = ids
        return ids

    def encode_text(self, text: str) -> bytes:
        """Ids of a whole text, little-endian unsigned 32-bit."""
        return b"".join(map(self.__getitem__, _pieces(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_pieces = regex.compile(SPLIT_PATTERN).findall


def read_ranks(path: str) -> bytes:
    """A rank file's content: per line a token in base64 and its rank."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> BytePairCodec:
    """The codec of a rank file's content, built once per process."""
    return BytePairCodec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())})


def encode(docs: DataFrame, rank_path: str) -> DataFrame:
    """(doc_id, ids, n_tokens) per row of ``docs`` (doc_id, text); ``ids`` is binary, 4 bytes an id.

    Null texts count as empty and have no ids. Special tokens are plain text.
    """
    return _run(docs, rank_path, "doc_id long, ids binary, n_tokens long", lambda own, ids: (ids, len(ids) // 4))


def digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): each text encoded, and its ids decoded again.

    Null texts count as empty.
    """
    return _run(docs, rank_path, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", lambda own, ids: (
        len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(ids)).hexdigest()))


def _run(docs: DataFrame, rank_path: str, schema: str, row) -> DataFrame:
    """Encode every text and make the columns after doc_id with ``row(codec, ids)``."""
    ranks = read_ranks(rank_path)
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows = [row(own, own.encode_text(str(text) if text.is_valid else "")) for text in part.column("text")]
                columns = list(zip(*rows, strict=True))
                yield pa.record_batch({"doc_id": part.column("doc_id"), **dict(zip(names[1:], map(pa.array, columns), strict=True))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
