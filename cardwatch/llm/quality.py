"""Text quality: a kernel classifier over statistics of whole documents, with calibrated scores."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.shingles import utf8_bytes, word_hashes
from cardwatch.session import saved

_BYTES = np.arange(256)
_CLASSES = [
    (_BYTES >= 97) & (_BYTES <= 122),
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 48) & (_BYTES <= 57),
    _BYTES == 10,
    (_BYTES == 32) | (_BYTES == 9),
    np.isin(_BYTES, [ord(c) for c in ".,;:'\"?-"]),
    np.isin(_BYTES, [ord(c) for c in "!()/"]),
    _BYTES >= 128,
]
# The class of each byte; what is left are signs that prose hardly uses.
_CLASS = np.select(_CLASSES, range(len(_CLASSES)), len(_CLASSES))
N_STATISTICS = len(_CLASSES) + 6
_SLICE = 500


def text_statistics(texts: pa.StringArray) -> np.ndarray:
    """One row per text: shares of kinds of characters, lengths, and how much repeats. Empty texts are all zero."""
    data, offsets = utf8_bytes(texts)
    sizes, n = np.diff(offsets), len(texts)
    owner = np.repeat(np.arange(n), sizes)
    kinds = np.bincount(owner * (len(_CLASSES) + 1) + _CLASS[data], minlength=n * (len(_CLASSES) + 1))
    shares = kinds.reshape(n, -1) / np.maximum(sizes, 1)[:, None]
    hashes, first = word_hashes(texts)
    words = np.diff(first)
    follow = np.append(hashes[1:], np.uint64(0)) * np.uint64(3) + hashes
    distinct = np.array([[len(np.unique(x[a:b])) for x in (hashes, follow)] for a, b in zip(first[:-1], first[1:])])
    distinct = distinct.reshape(n, 2) / np.maximum(words, 1)[:, None]
    # In a text of so many words some repeat by themselves.
    expected = distinct[:, 0] * np.log1p(words)
    more = [np.log1p(sizes), sizes / np.maximum(words, 1) / 10, distinct[:, 0], distinct[:, 1], expected]
    return np.column_stack([shares, *more])


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every document's whole text; null counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                rows = batch.slice(at, _SLICE)
                values = text_statistics(rows.column(1))
                lists = pa.ListArray.from_arrays(
                    np.arange(0, values.size + 1, N_STATISTICS, dtype=np.int32), pa.array(values.ravel())
                )
                yield pa.RecordBatch.from_arrays([rows.column(0), lists], names=["doc_id", "statistics"])

    wanted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return wanted.mapInArrow(measure, "doc_id long, statistics array<double>")


@dataclass
class QualityModel:
    """Ridge regression on random Fourier features, and the steps that turn its values into chances."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    values: np.ndarray
    chances: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        standard = ((statistics - self.mean) / self.scale).clip(-8, 8)
        waves = np.cos(standard @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(waves))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.values, self.chances)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, N_STATISTICS)


def fit_quality(labelled: DataFrame, n_features: int = 256, ridge: float = 1e-3, seed: int = 5) -> QualityModel:
    """Fit on all rows of ``labelled(doc_id, statistics, label)`` with a label of 0 or 1.

    Cosines of random projections approximate a Gaussian kernel.  Each
    partition sums its share of the normal equations, whose size depends
    only on ``n_features``; three quarters of the rows fit the regression and
    the rest the calibration, a rising step function of its values.  Without
    labels of both kinds every score is the share of ones (0.5 for none).
    """
    moments = labelled.select(F.posexplode("statistics")).groupBy("pos").agg(F.avg("col"), F.stddev_pop("col"))
    moments = moments.orderBy("pos").toPandas().to_numpy(float).reshape(-1, 3)
    random = np.random.default_rng(seed)
    mean, scale = (moments[:, 1], moments[:, 2]) if len(moments) else np.zeros((2, N_STATISTICS))
    model = QualityModel(
        mean,
        np.where(scale > 1e-9, scale, 1.0),
        random.normal(size=(N_STATISTICS, n_features)) / np.sqrt(N_STATISTICS),
        random.uniform(0, 2 * np.pi, n_features),
        np.zeros(n_features + 1),
        np.zeros(1),
        np.full(1, 0.5),
    )
    size = n_features + 1

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            x = model.features(_matrix(batch.column(0)))
            total += x.T @ np.column_stack([x, batch.column(1).to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            for sums in batch.column(0):
                total += np.frombuffer(sums.as_py()).reshape(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.rint(model.raw(_matrix(batch.column(0))).clip(-1, 2) * 1000).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(places), batch.column(1)], names=["place", "label"])

    part = F.pmod(F.xxhash64("doc_id"), F.lit(4))
    rows = labelled.select("statistics", F.col("label").cast("double").alias("label"), part.alias("part"))
    fitting = rows.where("part > 0").select("statistics", "label")
    # Every task sums its own rows; 64 tasks merge these sums, so few reach the driver from any number of tasks.
    sums = fitting.mapInArrow(equations, "sums binary").repartition(64).mapInArrow(merged, "sums binary").collect()
    total = sum((np.frombuffer(row[0]).reshape(size, size + 1) for row in sums), np.zeros((size, size + 1)))
    count = max(total[-1, -2], 1.0)
    model.weights = np.linalg.solve(total[:, :-1] + ridge * count * np.eye(size), total[:, -1])

    held = rows.where("part = 0").select("statistics", "label").mapInArrow(bins, "place long, label double")
    steps = held.groupBy("place").agg(F.sum("label"), F.count("*")).orderBy("place").toPandas().to_numpy(float)
    if len(steps):
        model.values, model.chances = steps[:, 0] / 1000, rising_means(steps[:, 1], steps[:, 2])
    return model


def rising_means(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Isotonic regression: means of neighbouring groups, joined wherever a later one is lower."""
    blocks: list[list[float]] = []
    for total, count in zip(sums, counts):
        blocks.append([total, count, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.repeat([total / count for total, count, _ in blocks], [int(n) for *_, n in blocks])


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1: the chance of label 1) for every document.

    ``labels(doc_id, label)`` is what the scores are learnt from; rows with a
    null or another label than 0 or 1 are left out.
    """
    statistics = saved(document_statistics(docs), "text-statistics")
    model = fit_quality(statistics.join(labels.where("label in (0, 1)"), "doc_id"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(_matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return statistics.mapInArrow(score, "doc_id long, score double")
