"""Near-duplicate groups: an exact Jaccard join on five-word shingles.

Size-aware join. Every text becomes a set of shingle hashes, ordered from rare
to common. Two sets with a Jaccard similarity of 0.8 or more must share
hashes among the first fifth of that order, so only those serve as keys:

* small sets enumerate the two-element subsets of their first hashes, which
  few unrelated texts share;
* large sets enter the inverted list of each of their first hashes;
* the boundary is where enumerating subsets starts to cost more than scanning
  the lists, given how long lists of repeated shingles are in this corpus.

All texts on one list meet at the list's smallest id, so the work is one row per
text and meeting, never one row per pair. First only a bitmap of each set
arrives there. It has a bit for the parity of each slice of the hash range, and
two bitmaps can't differ in more bits than the sets differ in shingles, so most
chance meetings end here without missing a link. The texts that remain are
compared exactly, by scanning the inverted lists of their whole sets.

A very large meeting is a family of near copies. There each text is first
compared with the one of the smallest id. Those that link with it are in one
group and need no comparison with each other, so only the others, cut into parts,
meet everyone. A family of copies therefore costs as much as it has texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadwatch.llm.common import Scratch, mix, shingle_sets
from roadwatch.llm.components import connected_components

#: Shingles whose rank in the order is looked up; all others count as rare.
COMMON_SHINGLES = 100_000
#: Texts compared at once in one task.
PART_TEXTS = 2_000
_COUNT_BLOCK = 4_000_000
_LEAST_REPEATS = 4


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several texts of a block share, with the number of texts."""
    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        often = counts >= _LEAST_REPEATS
        return pa.record_batch({"shingle": values[often].view(np.int64), "n": counts[often].astype(np.int64)})

    held, size = [], 0
    for batch in batches:
        for grams in shingle_sets(batch.column("text")):
            held.append(grams)
            size += len(grams)
            if size >= _COUNT_BLOCK:
                yield counted(held)
                held, size = [], 0
    if held:
        yield counted(held)


def common_shingles(docs: DataFrame, limit: int = COMMON_SHINGLES) -> tuple[np.ndarray, np.ndarray]:
    """The ``limit`` most repeated shingles, sorted, and how often they were seen.

    Only the order of comparison uses them: any choice gives the same links.
    """
    top = (docs.select("text").mapInArrow(_repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(limit).toArrow())
    shingles, counts = top["shingle"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], counts[order]


def required_overlap(n: int) -> int:
    """Fewest shingles that a set of ``n`` shares with any set at similarity 0.8."""
    return -(-4 * n // 5)


def subset_boundary(counts: np.ndarray) -> int:
    """Largest set size for which two-element subsets cost less than list scans.

    A key costs one unit to write; a list scan also costs a unit for each other
    text on the list, estimated by how often repeated shingles repeat.
    """
    others = float(np.median(counts)) if len(counts) else 1.0
    n = 4
    while n < 200:
        first = n + 1 - required_overlap(n + 1) + 1
        if first * (first + 1) / 2 > first * (1 + others):
            break
        n += 1
    return n


def join_keys(grams: np.ndarray, shingles: np.ndarray, counts: np.ndarray, boundary: int) -> np.ndarray:
    """Keys of one set; two sets at similarity 0.8 or more, if not equal, share one."""
    n = len(grams)
    if n < 4:  # such a set is similar to none but its equals
        return np.zeros(0, np.uint64)
    common = np.zeros(n, np.int64)
    if len(shingles):
        at = np.minimum(np.searchsorted(shingles, grams), len(shingles) - 1)
        common = np.where(shingles[at] == grams, counts[at], 0)
    ordered = grams if not common.any() else grams[np.argsort(common, kind="stable")]
    first = n - required_overlap(n) + 1
    keys = []
    if n <= boundary:
        head = ordered[:first + 1]
        i, j = np.triu_indices(len(head), 1)
        keys.append(mix(head[i] * np.uint64(3) + mix(head[j])))
    if 5 * n > 4 * boundary:
        keys.append(ordered[:first])
    return np.concatenate(keys)


def parity_bits(grams: np.ndarray) -> bytes:
    """A bit per slice of the hash range, set where the slice has an odd number of shingles; two to four bits a shingle."""
    n = max(6, len(grams).bit_length() + 1)
    odd = np.bincount((grams >> np.uint64(64 - n)).astype(np.int64), minlength=1 << n) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def may_link(sizes: np.ndarray, bits: list[bytes]) -> np.ndarray:
    """Which sets of one meeting have another that their sizes and bitmaps allow to be similar."""
    keep = np.zeros(len(sizes), bool)
    order = np.argsort(sizes, kind="stable")
    widths = np.array([len(bits[i]) for i in order])
    smaller, own_smaller = None, order[:0]
    for width in np.unique(widths):
        own = order[widths == width]
        rows = np.frombuffer(b"".join([bits[i] for i in own]), np.uint64).reshape(len(own), -1)
        _mark(keep, sizes, own, rows, own, rows)
        if smaller is not None and 2 * smaller.shape[1] == rows.shape[1]:
            # Neighbouring slices merge: the parity of two slices is the parity of their sum.
            odd = np.unpackbits(rows.view(np.uint8), axis=1).reshape(len(own), -1, 2)
            _mark(keep, sizes, own, np.packbits(odd[:, :, 0] ^ odd[:, :, 1], axis=1).view(np.uint64), own_smaller, smaller)
        smaller, own_smaller = rows, own
    return keep


def _mark(keep: np.ndarray, sizes: np.ndarray, a: np.ndarray, a_bits: np.ndarray, b: np.ndarray, b_bits: np.ndarray) -> None:
    """Mark all pairs from ``a`` and ``b`` (ascending sizes) that differ in at most a ninth of their sizes' sum."""
    lows = np.searchsorted(sizes[b], np.ceil(0.8 * sizes[a]))
    for k, low in enumerate(lows.tolist()):
        high = k if a is b else len(b)
        if low < high:
            apart = np.bitwise_count(b_bits[low:high] ^ a_bits[k]).sum(1, dtype=np.int64)
            near = 9 * apart <= sizes[b[low:high]] + sizes[a[k]]
            if near.any():
                keep[b[low:high][near]] = keep[a[k]] = True


def _sets(shingles: np.ndarray, counts: np.ndarray, boundary: int):
    """Per text: set size, two checksums that stand for the set, its bitmap and its keys."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, mixes, bits, keys, ends = [], [], [], [], [], [0]
            for grams in shingle_sets(batch.column("text")):
                sizes.append(len(grams))
                sums.append(int(grams.sum(dtype=np.uint64)))
                mixes.append(int(mix(grams ^ np.uint64(0xABCDEF)).sum(dtype=np.uint64)))
                bits.append(parity_bits(grams))
                own = join_keys(grams, shingles, counts, boundary)
                keys.append(own)
                ends.append(ends[-1] + len(own))
            flat = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                "sum1": np.array(sums, np.uint64).view(np.int64), "sum2": np.array(mixes, np.uint64).view(np.int64),
                "bits": pa.array(bits, pa.binary()),
                "keys": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))})
    return of


def linked_groups(ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """(id, smallest id of its group) for all ids that links join within one meeting.

    Counts each set's overlap with all others by scanning the inverted lists of
    its shingles, and merges groups as links appear.
    """
    order = np.argsort(ids, kind="stable")
    ids, sets = ids[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    by_token = np.argsort(token, kind="stable")
    lists, begins = owner[by_token], np.concatenate(([0], np.cumsum(np.bincount(token))))
    group, edges = np.arange(len(sets)), np.concatenate(([0], np.cumsum(sizes)))
    for i in range(1, len(sets)):
        own = token[edges[i]:edges[i + 1]]
        a, n = begins[own], begins[own + 1] - begins[own]
        reach = np.repeat(a - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
        shared = np.bincount(lists[reach], minlength=i)[:i]
        linked = 100 * shared >= 80 * (sizes[:i] + sizes[i] - shared)
        if linked.any():
            groups = np.unique(np.append(group[:i][linked], group[i]))
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
    return [(int(ids[i]), int(ids[g])) for i, g in enumerate(group) if g != i]


def _meetings(batches: Iterator[pa.RecordBatch], column: str, read) -> Iterator[tuple[pa.Table, list]]:
    """(rows without ``column``, its values as ``read``) for each meeting and cell, from rows sorted by these."""
    held: list[pa.RecordBatch] = []
    values: list = []
    for batch in batches:
        meeting, cell = batch.column("meeting").to_numpy(), batch.column("cell").to_numpy()
        new = np.flatnonzero((meeting[1:] != meeting[:-1]) | (cell[1:] != cell[:-1])) + 1
        own, plain = list(read(batch.column(column))), batch.drop_columns([column])
        for a, b in zip([0, *new.tolist()], [*new.tolist(), batch.num_rows], strict=True):
            if a == b:
                continue
            part = plain.slice(a, b - a)
            if held and (held[0].column("meeting")[0], held[0].column("cell")[0]) != (part.column("meeting")[0], part.column("cell")[0]):
                yield pa.Table.from_batches(held).combine_chunks(), values
                held, values = [], []
            held.append(part)
            values = values + own[a:b] if values else own[a:b]
    if held:
        yield pa.Table.from_batches(held).combine_chunks(), values


def _screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (meeting, cell, doc_id) of texts whose bitmaps allow a link in their meeting."""
    for rows, bits in _meetings(batches, "bits", lambda c: c.to_pylist()):
        keep = may_link(rows["n_shingles"].to_numpy(), bits)
        if keep.any():
            yield from rows.drop_columns(["n_shingles"]).filter(pa.array(keep)).combine_chunks().to_batches()


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) of every meeting."""
    for rows, sets in _meetings(batches, "text", shingle_sets):
        if found := linked_groups(rows["doc_id"].to_numpy(), sets):
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=["a", "b"])


def _to_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (meeting, doc_id) of texts that link with the one that their meeting is named after."""
    for rows, sets in _meetings(batches, "text", shingle_sets):
        ids, meeting = rows["doc_id"].to_numpy(), rows["meeting"][0].as_py()
        firsts = [sets[i] for i in np.flatnonzero(ids == meeting)]
        near = np.zeros(len(ids), bool)
        for first in firsts:
            shared = np.array([len(np.intersect1d(first, own, assume_unique=True)) for own in sets])
            near |= 100 * shared >= 80 * (np.array([len(own) for own in sets]) + len(first) - shared)
        found = np.unique(ids[near & (ids != meeting)])
        yield pa.record_batch({"meeting": np.full(len(found), meeting, np.int64), "doc_id": found})


def _near_first(docs: DataFrame, meetings: DataFrame, large: DataFrame) -> DataFrame:
    """(meeting, doc_id) of all texts in ``large`` meetings that link with the first text there."""
    part = F.expr("pmod(xxhash64(doc_id), parts)")
    cells = meetings.join(large, "meeting").select("meeting", "doc_id", F.explode(
        F.when(F.col("doc_id") == F.col("meeting"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(part))).alias("cell"))
    return _by_cell(docs.join(cells, "doc_id").select("meeting", "cell", "doc_id", "text")).mapInArrow(_to_first, "meeting long, doc_id long").distinct()


def _by_cell(rows: DataFrame) -> DataFrame:
    return rows.repartition("meeting", "cell").sortWithinPartitions("meeting", "cell")


def _cells(meetings: DataFrame, grouped: DataFrame, large: DataFrame) -> DataFrame:
    """(doc_id, meeting, cell): which texts are compared with each other.

    Small meetings have one cell. In ``large`` ones the texts in ``grouped`` are
    known to be one group; every pair of parts with other texts has a cell.
    """
    known = grouped.withColumn("known", F.lit(True))
    members = meetings.join(known, ["meeting", "doc_id"], "left")
    parts = members.join(large.select("meeting"), "meeting", "left_semi").groupBy("meeting").agg(
        F.ceil(F.count(F.when(F.col("known").isNull(), 1)) / PART_TEXTS).alias("open"), F.ceil(F.count("known") / PART_TEXTS).alias("closed"))
    placed = (members.join(parts, "meeting", "left").withColumn("open", F.coalesce("open", F.lit(1))).withColumn("closed", F.coalesce("closed", F.lit(0)))
              .withColumn("part", F.expr("if(known, open + pmod(xxhash64(doc_id), greatest(closed, 1)), pmod(xxhash64(doc_id), greatest(open, 1)))")))
    meets = F.expr("if(known, open, open + closed)")
    return placed.where(meets > 0).select("doc_id", "meeting", F.explode(F.transform(
        F.sequence(F.lit(0).cast("long"), meets - 1), lambda p: F.least(p, "part") * (F.col("open") + F.col("closed")) + F.greatest(p, "part"))).alias("cell"))


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Words are runs without ASCII white space, with A-Z lower-cased. Two texts
    link when their sets of distinct five-word shingles have a Jaccard
    similarity of 0.8 or more; ``component_id`` is the smallest doc_id reachable
    over links. Texts of one to four words have one shingle, the whole text. A
    null, empty or blank text has no shingle and links with nothing. Repeated
    ids stay as rows, and rows without an id are their own group with a null
    component. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    shingles, counts = common_shingles(docs)
    scratch = Scratch(spark)
    sets = scratch.keep(docs.mapInArrow(_sets(shingles, counts, subset_boundary(counts)),
                                        "doc_id long, n_shingles long, sum1 long, sum2 long, bits binary, keys array<long>"))
    same_set = ["n_shingles", "sum1", "sum2"]
    usable = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = sets.where(usable).groupBy(*same_set).agg(F.min(F.struct("doc_id", "bits", "keys")).alias("first"))
    lists = classes.select("first.doc_id", F.explode("first.keys").alias("key"))
    meetings = (lists.withColumn("meeting", F.min("doc_id").over(Window.partitionBy("key")))
                .where("meeting <> doc_id").select("meeting", "doc_id").distinct())
    meetings = scratch.keep(meetings.unionByName(meetings.select("meeting", F.col("meeting").alias("doc_id")).distinct()))
    large = scratch.keep(meetings.groupBy("meeting").count().where(F.col("count") > PART_TEXTS).select(
        "meeting", F.ceil(F.col("count") / PART_TEXTS).alias("parts")))
    near = spark.createDataFrame([], "meeting long, doc_id long")
    if not large.isEmpty():
        near = scratch.keep(_near_first(docs.where("doc_id IS NOT NULL"), meetings, large))
    cells = _cells(meetings, near.unionByName(large.select("meeting", F.col("meeting").alias("doc_id"))), large)
    sizes = classes.select("first.doc_id", "n_shingles", "first.bits")
    screened = scratch.keep(_by_cell(cells.join(sizes, "doc_id").select("meeting", "cell", "doc_id", "n_shingles", "bits"))
                            .mapInArrow(_screen, "meeting long, cell long, doc_id long"))
    texts = docs.where("doc_id IS NOT NULL").join(screened, "doc_id").select("meeting", "cell", "doc_id", "text")
    links = _by_cell(texts).mapInArrow(_compare, "a long, b long")
    groups = connected_components(spark, links.unionByName(near.select(F.col("doc_id").alias("a"), F.col("meeting").alias("b"))))
    named = classes.select(*same_set, F.col("first.doc_id").alias("id")).join(groups, "id", "left").select(
        *same_set, F.coalesce("component", "id").alias("component_id"))
    out = sets.drop("keys", "bits").join(named, same_set, "left").select(
        "doc_id", "n_shingles", F.when(usable, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    return scratch.finish(out)


def keep_first_of_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without the texts that are near duplicates of one with a smaller doc_id.

    Rows without an id or without words all stay.
    """
    groups = near_duplicates(spark, docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti")
