"""A text-quality classifier: naive Bayes features in a linear support vector machine.

A text is the set of n-grams that occur in it, over its words and over their shapes
(case, digits and punctuation). Each n-gram is weighted by the log ratio of its
frequencies in good and bad texts, and a hinge-loss linear model over these weights
is fitted by dual coordinate descent (the "NBSVM" of Wang and Manning, 2012). The
model has a fixed size, is fitted on a bounded sample of labelled texts, and scores
every text where it lies, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from cellscope.llm import text as tx

BUCKETS = 1 << 18
SHAPE_NGRAMS = (1, 2, 3, 4)

# Shape class of a byte: lower case, upper case and digits are one class each, bytes of
# non-ASCII letters none, and every punctuation mark stands for itself.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[97:123], _SHAPE[65:91], _SHAPE[48:58], _SHAPE[128:] = 97, 65, 48, 0
_SAME_WORD = tx.U(0x5851F42D4C957F2D)


def _shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A code per word of its runs of character classes; a word equal to the one before is marked."""
    kinds = _SHAPE[data]
    kept = np.flatnonzero(kinds > 0)
    kinds = kinds[kept]
    first, last = np.searchsorted(kept, starts), np.searchsorted(kept, ends)
    new = np.ones(len(kinds), bool)
    new[1:] = kinds[1:] != kinds[:-1]
    new[first[first < len(new)]] = True
    at = np.concatenate([[0], np.cumsum(new)])
    shape = tx.Fingerprints(tx.BYTE_CODES[kinds[new]]).of(at[first], at[last])
    shape[1:] ^= np.where(codes[1:] == codes[:-1], _SAME_WORD, tx.U(0))
    return shape


def _slice_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram buckets of each text, as sorted values and the text of each."""
    starts, ends, firsts = tx.words(data, offsets)
    codes = tx.word_codes(data, starts, ends)
    shapes = tx.Fingerprints(_shapes(data, starts, ends, codes))
    owner = tx.owners(firsts)
    values, at = [codes], [owner]
    for n in SHAPE_NGRAMS:
        grams = shapes.runs(n)
        inside = firsts[owner[: len(grams)] + 1] >= np.arange(len(grams)) + n
        values.append(grams[inside] + tx.U(n))
        at.append(owner[: len(grams)][inside])
    joined = np.concatenate(values) % tx.U(BUCKETS) + np.concatenate(at).astype(tx.U) * tx.U(BUCKETS)
    joined = np.unique(joined)
    return (joined % tx.U(BUCKETS)).astype(np.int32), (joined // tx.U(BUCKETS)).astype(np.int64)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in tx.text_slices(batch.column("text")):
            values, at = _slice_features(data, offsets)
            bounds = np.searchsorted(at, np.arange(len(offsets)))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").slice(row, len(lists)), lists], names=["label", "features"]
            )


@dataclass
class QualityModel:
    """Weights by n-gram bucket, and the line that turns a margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margins(self, values: np.ndarray, at: np.ndarray, texts: int) -> np.ndarray:
        size = np.maximum(np.bincount(at, minlength=texts), 1)
        return np.bincount(at, self.weights[values], texts) / np.sqrt(size) + self.bias

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -500, 500)))


def _descend(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, c: float, epochs: int) -> np.ndarray:
    """Dual coordinate descent for the squared hinge loss; the last weight is the bias."""
    rng = np.random.default_rng(7)
    # A rare class counts for as much as a frequent one.
    cost = c * len(labels) / (2 * np.where(labels > 0, max((labels > 0).sum(), 1), max((labels < 0).sum(), 1)))
    weights, dual, bias = np.zeros(len(ratios)), np.zeros(len(rows)), 0.0
    scaled = [ratios[r] / math.sqrt(max(len(r), 1)) for r in rows]
    norms = np.array([s @ s + 1.0 for s in scaled]) + 0.5 / cost
    for _ in range(epochs):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            x, y = scaled[i], labels[i]
            gradient = y * (weights[rows[i]] @ x + bias) - 1 + dual[i] * 0.5 / cost[i]
            new = max(dual[i] - gradient / norms[i], 0.0)
            if step := (new - dual[i]) * y:
                weights[rows[i]] += step * x
                bias += step
                moved = max(moved, abs(step))
                dual[i] = new
        if moved < 1e-3:
            break
    return np.append(weights, bias)


def _platt(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the margins, by Newton's method."""
    good, bad = (labels > 0).sum(), (labels < 0).sum()
    target = np.where(labels > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    x, line = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * line)
        line = line - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return float(line[0]), float(line[1])


def fit(
    docs: DataFrame, labels: DataFrame, max_texts: int = 12000, c: float = 1.0, epochs: int = 30
) -> QualityModel:
    """Fit the classifier on ``labels`` (``doc_id``, ``label`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    At most ``max_texts`` labelled texts are used, half of them bad if there are enough,
    chosen by a hash of their ids. They are the only rows that reach the driver, as lists of n-gram buckets.
    Rows without a label are ignored. With labels of one class or none, every text scores that class's share.
    """
    marked = labels.filter("label in (0, 1) and doc_id is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    drawn = None
    for value in (0, 1):
        part = marked.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts // 2)
        drawn = part if drawn is None else drawn.union(part)
    # The sample is bounded by max_texts, so it is small enough to broadcast.
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(drawn), "doc_id")
        .select("label", "text")
        .mapInArrow(tx.frees_memory(_feature_rows), "label int, features array<int>")
        .toArrow()
    )
    y = np.where(rows.column("label").to_numpy() > 0, 1, -1)
    lists = rows.column("features").combine_chunks()
    bounds, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    features = [values[a:b] for a, b in zip(bounds, bounds[1:])]
    if len(set(y.tolist())) < 2:
        share = (1 + (y > 0).sum()) / (2 + len(y))
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0, 0.0, math.log(share / (1 - share)))

    # The sample's order depends on how rows arrived; sort it so that the fit does not.
    order = sorted(range(len(y)), key=lambda i: (len(features[i]), features[i].tobytes(), y[i]))
    y, features = y[order], [features[i] for i in order]
    counts = [
        np.bincount(np.concatenate([f for f, v in zip(features, y) if v == s]), minlength=BUCKETS) + 1.0 for s in (1, -1)
    ]
    ratios = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    tuned = np.arange(len(y)) % 5 == 0  # these texts place the probability curve and take no part in the descent
    model = _descend([f for f, t in zip(features, tuned) if not t], y[~tuned], ratios, c, epochs)
    fitted = QualityModel((model[:-1] * ratios).astype(np.float32), float(model[-1]), 1.0, 0.0)
    if len(set(y[tuned].tolist())) == 2:
        at = np.repeat(np.arange(tuned.sum()), [len(f) for f, t in zip(features, tuned) if t])
        margins = fitted.margins(np.concatenate([f for f, t in zip(features, tuned) if t]), at, int(tuned.sum()))
        fitted.slope, fitted.offset = _platt(margins, y[tuned])
    return fitted


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a text is good, to every row; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros(0)]
            for _, data, offsets in tx.text_slices(batch.column("text")):
                values, at = _slice_features(data, offsets)
                parts.append(shared.value.probability(shared.value.margins(values, at, len(offsets) - 1)))
            kept = [n for n in batch.schema.names if n != "score"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in kept] + [pa.array(np.concatenate(parts))], names=kept + ["score"]
            )

    schema = StructType([f for f in docs.schema if f.name != "score"]).add("score", DoubleType())
    return docs.mapInArrow(tx.frees_memory(scored), schema)
