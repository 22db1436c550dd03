"""Text fingerprints whose difference tells which passages changed.

A text's paragraphs are its lines. Long ones are cut into passages where their
content decides, so that an insertion changes only the passages around it. Each
distinct passage digest is added to three cells of a small table (an invertible Bloom lookup table). Two
tables subtract cell by cell, so common passages vanish. What is left is peeled:
a cell that holds a single digest reveals it, which empties other cells in
turn. If that gets stuck, the difference was too large for the table, and both
texts are sketched again in one four times as large. Fingerprints that were
stored can be subtracted and peeled in the same way, without their texts.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from roadwatch.llm.common import mix, span_hashes, text_buffers

#: A paragraph is cut after one in this many bytes on average.
PASSAGE_BYTES = 32
#: The bytes before a place that decide whether it is cut there.
_CONTEXT = 8
#: Cells in each third of the table that a fingerprint shows.
SHOWN_CELLS = 8
_SEEDS = np.array([0x243F6A8885A308D3, 0x13198A2E03707344, 0xA4093822299F31D0], np.uint64)


def passage_digests(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct passage digests of each text in a buffer."""
    if len(data) == 0:
        return [np.zeros(0, np.uint64)] * (len(offsets) - 1)
    lines = np.unique(np.concatenate((offsets, np.flatnonzero(data == 10) + 1)))
    context = np.ndarray(max(0, len(data) - _CONTEXT), "<u8", np.ascontiguousarray(data), strides=(1,))
    cuts = np.flatnonzero(context * np.uint64(0x9E3779B97F4A7C15) < np.uint64(2**64 // PASSAGE_BYTES)) + _CONTEXT
    cuts = cuts[cuts - _CONTEXT >= lines[np.searchsorted(lines, cuts, "right") - 1]]  # other lines have no say
    edges = np.unique(np.concatenate((lines, cuts)))
    starts, ends = edges[:-1], edges[1:]
    hashes, first = span_hashes(data, starts, ends), np.searchsorted(starts, offsets)
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def _cells(digests: np.ndarray, base: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The three cells of each digest, in tables that begin at ``base`` with thirds of ``size``."""
    return np.stack([base + k * size + (mix(digests ^ seed) & (size - 1).astype(np.uint64)).astype(np.int64)
                     for k, seed in enumerate(_SEEDS)])


def _checks(digests: np.ndarray, sign: np.ndarray) -> np.ndarray:
    """What each digest, added or subtracted, does to the check sums of its cells."""
    return (mix(digests + np.uint64(1)) * sign.view(np.uint64)).astype(np.uint32)


class Tables:
    """Cells of many tables side by side: how many digests each holds, their sum, and the sum of their checks."""

    def __init__(self, sizes: np.ndarray) -> None:
        self.sizes, self.base = sizes, np.cumsum(3 * sizes) - 3 * sizes
        total = int(3 * sizes.sum())
        self.count, self.sum, self.check = np.zeros(total, np.int64), np.zeros(total, np.uint64), np.zeros(total, np.uint32)

    def add(self, table: np.ndarray, digests: np.ndarray, sign: np.ndarray | int) -> np.ndarray:
        """Add (sign 1) or subtract (-1) digests; returns the cells touched."""
        cells = _cells(digests, self.base[table], self.sizes[table])
        factor = np.broadcast_to(np.asarray(sign, np.int64), digests.shape)
        for own in cells:
            np.add.at(self.count, own, factor)
            np.add.at(self.sum, own, digests * factor.view(np.uint64))
            np.add.at(self.check, own, _checks(digests, factor))
        return cells.ravel()

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Empty the tables as far as possible: (table, digest, sign) of all digests found."""
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        owner = np.repeat(np.arange(len(self.sizes)), 3 * self.sizes)
        look = np.arange(len(self.count))
        while len(look):
            look = look[np.abs(self.count[look]) == 1]
            sign = self.count[look]
            digests = self.sum[look] * sign.view(np.uint64)
            single = _checks(digests, sign) == self.check[look]
            table, digests, sign = owner[look[single]], digests[single], sign[single]
            _, once = np.unique(digests ^ mix(table.astype(np.uint64)), return_index=True)
            table, digests, sign = table[once], digests[once], sign[once]
            if not len(once):
                break
            found.append((table, digests, sign))
            look = np.unique(self.add(table, digests, -sign))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (
            np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))


def differences(a: list[np.ndarray], b: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pair of digest sets, what only the first and only the second has, read from their tables."""
    out: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.uint64),) * 2] * len(a)
    todo = np.arange(len(a))
    least = np.array([abs(len(x) - len(y)) for x, y in zip(a, b, strict=True)], np.int64)
    sizes = np.maximum(SHOWN_CELLS, 1 << np.ceil(np.log2(np.maximum(least, 1))).astype(np.int64))
    while len(todo):
        tables = Tables(sizes)
        for sets, sign in ((a, 1), (b, -1)):
            own = [sets[i] for i in todo]
            tables.add(np.repeat(np.arange(len(todo)), [len(x) for x in own]), np.concatenate(own), sign)
        table, digests, sign = tables.peel()
        full = np.add.reduceat((tables.count != 0) | (tables.sum != 0), tables.base) > 0
        order = np.argsort(table, kind="stable")
        digests, sign, first = digests[order], sign[order], np.searchsorted(table[order], np.arange(len(todo) + 1))
        for k in np.flatnonzero(~full):
            own, side = digests[first[k]:first[k + 1]], sign[first[k]:first[k + 1]]
            out[todo[k]] = own[side > 0], own[side < 0]
        todo, sizes = todo[full], sizes[full] * 4
    return out


#: A stored cell: low bits of the count, sum of digests, sum of checks.
_CELL = np.dtype([("count", "<i2"), ("sum", "<u8"), ("check", "<u4")])


def shown(sets: list[np.ndarray]) -> list[str]:
    """Fingerprints as text: the number of digests, then the cells of a small table."""
    tables = Tables(np.full(len(sets), SHOWN_CELLS))
    tables.add(np.repeat(np.arange(len(sets)), [len(x) for x in sets]), np.concatenate([*sets, np.zeros(0, np.uint64)]), 1)
    cells = np.zeros(len(tables.count), _CELL)
    cells["count"], cells["sum"], cells["check"] = tables.count.astype(np.int16), tables.sum, tables.check
    return [f"{len(x)}:{base64.b64encode(row.tobytes()).decode()}" for x, row in zip(sets, cells.reshape(len(sets), -1), strict=True)]


def stored_difference(a: str, b: str) -> tuple[list[int], list[int]] | None:
    """The passage digests that only the first and only the second of two stored fingerprints has.

    None if they differ in more than a stored table can tell, about 15 to 20 passages.
    """
    first, second = (np.frombuffer(base64.b64decode(text.split(":")[1]), _CELL) for text in (a, b))
    tables = Tables(np.array([SHOWN_CELLS]))
    tables.count = (first["count"] - second["count"]).astype(np.int64)
    tables.sum, tables.check = first["sum"] - second["sum"], first["check"] - second["check"]
    _, digests, sign = tables.peel()
    if tables.count.any() or tables.sum.any():
        return None
    return digests[sign > 0].tolist(), digests[sign < 0].tolist()


def compare_stored(rows: DataFrame, first: str, second: str) -> DataFrame:
    """``rows`` plus ``n_only_first`` and ``n_only_second``: passages by which two stored fingerprint columns differ.

    Both are null where a fingerprint is missing or the difference is too large
    for what is stored; then the texts have to be compared.
    """
    schema = StructType([*rows.schema.fields]).add("n_only_first", "long").add("n_only_second", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(first).to_pylist(), batch.column(second).to_pylist(), strict=True)
            found = [a and b and stored_difference(a, b) for a, b in pairs]
            counts = [pa.array([len(f[side]) if f else None for f in found], pa.int64()) for side in (0, 1)]
            yield pa.record_batch([*batch.columns, *counts], names=[*batch.schema.names, "n_only_first", "n_only_second"])

    return rows.mapInArrow(run, schema)


def compare_versions(rows: DataFrame, base: str, others: dict[str, bool]) -> DataFrame:
    """Fingerprints of the text column ``base`` and its likeness to other text columns.

    ``others`` maps a column to whether its own fingerprint is returned too.
    Adds ``<column>_fingerprint`` and ``<other>_likeness``: the share of distinct
    passages that both have, 0 to 1, and 1 for two texts without any. Null texts
    count as empty. All other columns stay as they are; none may have the name
    of an added one.
    """
    kept = [c for c in rows.columns if c != base and c not in others]
    shows = [base, *[c for c, show in others.items() if show]]
    schema = rows.select(*kept).schema
    for c in shows:
        schema = schema.add(f"{c}_fingerprint", "string")
    for c in others:
        schema = schema.add(f"{c}_likeness", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 250):
                batch = whole.slice(start, 250)
                sets = {c: passage_digests(*text_buffers(batch.column(c))) for c in [base, *others]}
                out = {c: batch.column(c) for c in kept} | {f"{c}_fingerprint": pa.array(shown(sets[c])) for c in shows}
                for c in others:
                    total = np.array([len(x) + len(y) for x, y in zip(sets[base], sets[c], strict=True)])
                    apart = np.array([len(x) + len(y) for x, y in differences(sets[base], sets[c])])
                    out[f"{c}_likeness"] = pa.array(np.where(total > 0, (total - apart) / np.maximum(total + apart, 1), 1.0))
                yield pa.record_batch(out)

    return rows.mapInArrow(run, schema)
