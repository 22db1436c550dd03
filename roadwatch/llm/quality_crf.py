"""Document quality from a linear-chain conditional random field over lines.

Every line of a text gets a label, good or bad. A line's evidence is a few
shares (symbols, capitals, repeated words and so on) of the line itself and of
the lines before and after it; neighbouring labels also pull on each other. The
forward-backward marginals, weighted by line length, average to the score of
the document, which a logistic curve turns into the chance of a good label.
Training labels are per document, so all lines of a training text carry its
label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.common import blocks, text_buffers, word_hashes

#: Labelled texts that the model is fitted on.
TRAINING_TEXTS = 4_000
TRAINING_STEPS = 250
#: Score from which a text counts as good.
GOOD = 0.3

_CLASSES = {"symbols": b"#*$%&<>", "bars": b"|", "bangs": b"!", "capitals": bytes(range(65, 91)), "digits": b"0123456789"}
_CLASS = np.zeros(256, np.uint8)
for _k, _bytes in enumerate(_CLASSES.values(), 1):
    _CLASS[list(_bytes)] = _k
N_SHARES = len(_CLASSES) + 3


@dataclass(frozen=True)
class LineModel:
    """Weights of the line evidence and of two neighbouring lines being both bad or both good.

    ``slope`` and ``offset`` turn a text's share of good lines into its score.
    """

    weights: np.ndarray
    both_bad: float
    both_good: float
    slope: float = 0.0
    offset: float = 0.0


def line_evidence(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(evidence per line, length per line, first line of each text) for whole texts in one buffer."""
    breaks = np.flatnonzero(data == 10) + 1
    # Empty texts begin where the next one does, so starts may repeat.
    starts = np.sort(np.concatenate((offsets, breaks[~np.isin(breaks, offsets)])))
    lengths = np.diff(starts)
    hashes, first_word = word_hashes(data, starts)
    words = np.diff(first_word)
    same = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    counts = [np.diff(np.searchsorted(same, first_word))]
    kinds = _CLASS[data]
    counts += [np.diff(np.searchsorted(np.flatnonzero(kinds == k), starts)) for k in range(1, len(_CLASSES) + 1)]
    shares = np.stack([c / (words + 1) for c in counts] + [lengths / (words + 1) / 8, np.log1p(words) / 4], 1)
    first_line = np.searchsorted(starts, offsets) + np.arange(len(offsets)) - np.searchsorted(offsets, offsets)
    return shares, lengths, first_line


def with_neighbours(shares: np.ndarray, first_line: np.ndarray) -> np.ndarray:
    """Each line's shares beside those of its neighbours in the same text, and a constant."""
    before, after = np.roll(shares, 1, 0), np.roll(shares, -1, 0)
    before[first_line[:-1]] = 0
    after[first_line[1:] - 1] = 0
    return np.concatenate((np.minimum(np.concatenate((shares, before, after), 1), 4), np.ones((len(shares), 1))), 1)


def _messages(u: np.ndarray, first_line: np.ndarray, model: LineModel) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of good over bad from the left (with the line's own evidence) and from the right."""
    sizes = np.diff(first_line)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = first_line[:-1][order], sizes[order]
    left, right = u.copy(), np.zeros_like(u)
    active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), "right") if len(sizes) else []
    for t in range(1, len(active)):
        at = begin[:active[t]] + t
        f = left[at - 1]
        left[at] += np.logaddexp(f + model.both_good, 0) - np.logaddexp(f, model.both_bad)
        at = begin[:active[t]] + sizes[:active[t]] - 1 - t
        g = right[at + 1] + u[at + 1]
        right[at] = np.logaddexp(g + model.both_good, 0) - np.logaddexp(g, model.both_bad)
    return left, right


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def good_shares(shares: np.ndarray, lengths: np.ndarray, first_line: np.ndarray, model: LineModel) -> np.ndarray:
    """Length-weighted mean probability that a line is good, per text."""
    left, right = _messages(with_neighbours(shares, first_line) @ model.weights, first_line, model)
    weight = lengths + 1.0
    return np.add.reduceat(_sigmoid(left + right) * weight, first_line[:-1]) / np.add.reduceat(weight, first_line[:-1])


def calibrate(model: LineModel, good: np.ndarray, labels: np.ndarray) -> LineModel:
    """Fit the curve from a text's share of good lines to its label by Newton steps with a small ridge."""
    x = np.stack((good, np.ones(len(good))), 1)
    curve = np.zeros(2)
    for _ in range(25):
        chance = _sigmoid(x @ curve)
        slope = x.T @ (labels - chance) - 0.1 * curve
        curve = curve + np.linalg.solve((x.T * (chance * (1 - chance))) @ x + 0.1 * np.eye(2), slope)
    return replace(model, slope=float(curve[0]), offset=float(curve[1]))


def fit(shares: np.ndarray, lengths: np.ndarray, first_line: np.ndarray, labels: np.ndarray, steps: int = TRAINING_STEPS) -> LineModel:
    """Maximise the likelihood of the labels by gradient steps with momentum.

    Every text weighs the same however long it is. Without labels of both
    kinds the model stays neutral and scores 0.5.
    """
    x = with_neighbours(shares, first_line) if len(shares) else np.zeros((0, 3 * N_SHARES + 1))
    theta = np.zeros(x.shape[1] + 2)
    if len(np.unique(labels)) < 2:
        return LineModel(theta[:-2], 0.0, 0.0)
    sizes = np.diff(first_line)
    y = np.repeat(labels, sizes).astype(float)
    weight = np.repeat(1 / sizes, sizes) / len(sizes)
    inner = np.ones(len(x), bool)
    inner[first_line[1:] - 1] = False
    pair = np.flatnonzero(inner)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        model = LineModel(theta[:-2], theta[-2], theta[-1])
        u = x @ model.weights
        left, right = _messages(u, first_line, model)
        g = u[pair + 1] + right[pair + 1]
        scores = np.stack((np.full(len(pair), model.both_bad), g, left[pair], left[pair] + g + model.both_good))
        chance = np.exp(scores - scores.max(0))
        chance /= chance.sum(0)
        grad = np.concatenate((x.T @ (weight * (y - _sigmoid(left + right))), [
            np.sum(weight[pair] * ((1 - y[pair]) - chance[0])), np.sum(weight[pair] * (y[pair] - chance[3]))])) - 1e-4 * theta
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad * grad
        theta = theta + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    model = LineModel(theta[:-2], theta[-2], theta[-1])
    return calibrate(model, good_shares(shares, lengths, first_line, model), labels)


def _evidence_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for _, data, offsets in blocks(*text_buffers(batch.column("text"))):
            shares, lengths, first = line_evidence(data, offsets)
            shares = np.column_stack((shares, lengths))
            rows += [shares[a:b].astype(np.float32).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
        yield pa.record_batch({"label": batch.column("label"), "shares": pa.array(rows, pa.binary())})


def train(labelled: DataFrame) -> LineModel:
    """Fit on all rows of ``labelled`` (text, label 0 or 1), a bounded sample; null labels are left out."""
    rows = (labelled.where("label IS NOT NULL").select("text", F.col("label").cast("int"))
            .mapInArrow(_evidence_rows, "label int, shares binary").toArrow().sort_by([("shares", "ascending")]))
    matrices = [np.frombuffer(x, np.float32).reshape(-1, N_SHARES + 1) for x in rows["shares"].to_pylist()]
    first_line = np.concatenate(([0], np.cumsum([len(m) for m in matrices]))).astype(np.int64)
    shares = np.concatenate(matrices).astype(float) if matrices else np.zeros((0, N_SHARES + 1))
    return fit(shares[:, :-1], shares[:, -1], first_line, rows["label"].to_numpy())


def score(docs: DataFrame, model: LineModel) -> DataFrame:
    """(doc_id, score) per row of ``docs`` (doc_id, text): 0 to 1, higher for better texts.

    Null and empty texts count as one empty line. Only the text is read.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_sigmoid(model.slope * good_shares(*line_evidence(data, offsets), model) + model.offset)
                     for _, data, offsets in blocks(*text_buffers(batch.column("text")))]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": np.concatenate(parts) if parts else np.zeros(0)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")


def labelled_texts(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> DataFrame:
    """(text, label) of ``limit`` labelled documents, the same ones in every run.

    Documents whose crc32 of the id leaves no remainder by 5 are held out.
    """
    chosen = (labels.where("quality IS NOT NULL AND crc32(cast(doc_id AS string)) % 5 <> 0")
              .select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "label").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) per row of ``docs``, learnt from ``labels`` (doc_id, quality).

    ``held_out`` rows take no part in training (null for a null id);
    ``predicted`` is 1 from a score of 0.3.
    """
    model = train(labelled_texts(docs, labels))
    return score(docs, model).select("doc_id", F.expr("crc32(cast(doc_id AS string)) % 5 = 0").alias("held_out"), "score",
                                     (F.col("score") >= GOOD).cast("int").alias("predicted"))


def keep_predicted_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is predicted bad; rows without an id stay."""
    bad = quality_scores(docs, labels).where("predicted = 0").select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti")
