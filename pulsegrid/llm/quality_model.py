"""A quality score of texts: ridge regression on random Fourier features of their statistics, calibrated.

The features approximate a Gaussian kernel. Tasks sum the normal equations of their rows, so what is
gathered doesn't grow with the documents. An isotonic fit turns ridge scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.shingles import word_hashes
from pulsegrid.session import Staging

FEATURES = 256
RIDGE = 1e-2
BINS = 2000
SEED = 11
_CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\x0b\f", "\n", ".", ",", "!?", "*#$%&", "|", "<>{}[]()=;/\\", "'\"-:")
_OTHER = len(_CLASSES)
_CLASS_OF = np.full(256, _OTHER, dtype=np.int64)
for _i, _letters in enumerate(_CLASSES):
    _CLASS_OF[[ord(c) for c in _letters]] = _i
_CLASS_OF[128:] = _OTHER + 1
STATISTICS = _OTHER + 2 + 5


def statistics(text: str | None) -> np.ndarray:
    """Shares of kinds of bytes, length, mean length of words, and how much words and lines repeat."""
    data = (text or "").encode()
    out = np.zeros(STATISTICS)
    if not data:
        return out
    kinds = np.bincount(_CLASS_OF[np.frombuffer(data, np.uint8)], minlength=_OTHER + 2)
    out[: _OTHER + 2] = np.sqrt(kinds / len(data))
    words = word_hashes(data)
    lines = [x for x in data.split(b"\n") if x.strip()]
    pairs = words[:-1] * np.uint64(3) + words[1:]
    out[_OTHER + 2 :] = (np.log1p(len(words)), np.log1p(len(data) / max(1, len(words))), len(np.unique(words)) / max(1, len(words)),
                         len(np.unique(pairs)) / max(1, len(pairs)), len(set(lines)) / max(1, len(lines)))
    return out


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [statistics(t.as_py()) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(rows, pa.list_(pa.float64()))],
                                         names=["doc_id", "text_key", "statistics"])


def text_statistics(docs: DataFrame) -> DataFrame:
    """Each row of `docs` (doc_id, text) as doc_id, text_key (the text's xxhash64) and statistics; a null text is empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        _measure, "doc_id long, text_key long, statistics array<double>")


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    levels: np.ndarray

    def fourier(self, rows: np.ndarray) -> np.ndarray:
        return fourier((rows - self.mean) / self.scale)

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.fourier(rows) @ self.weights, self.edges, self.levels)


def fourier(rows: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised rows, and a constant."""
    draw = np.random.default_rng(SEED)
    directions = draw.normal(size=(rows.shape[1], FEATURES)) / np.sqrt(rows.shape[1])
    shifts = draw.uniform(0, 2 * np.pi, FEATURES)
    return np.column_stack([np.sqrt(2 / FEATURES) * np.cos(np.clip(rows, -8, 8) @ directions + shifts), np.ones(len(rows))])


def _summed(rows: DataFrame, per_task: Callable[[Iterator[np.ndarray]], np.ndarray]) -> np.ndarray:
    """The sum over tasks of a matrix that each makes of its rows (statistics, then label), row by row of the matrix."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def numbers() -> Iterator[np.ndarray]:
            for b in batches:
                x = b.column("statistics").flatten().to_numpy().reshape(b.num_rows, -1)
                yield np.column_stack([x, b.column("label").to_numpy(zero_copy_only=False)])

        total = per_task(numbers())
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))],
                                         names=["i", "v"])

    parts = rows.mapInArrow(task, "i int, v array<double>").where("size(v) > 0")
    summed = (parts.select("i", F.posexplode("v").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas())
    out = np.zeros((summed.i.max() + 1, summed.j.max() + 1))
    out[summed.i, summed.j] = summed.x
    return out


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to `values`, by pooling neighbours that are out of order."""
    pools: list[list[float]] = []
    for v, w in zip(values, weights, strict=True):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, m, i), (b, n, k) = pools[-2:]
            pools[-2:] = [[(a * m + b * n) / (m + n), m + n, i + k]]
    return np.concatenate([np.full(int(k), v) for v, _, k in pools])


def fit(labelled: DataFrame) -> QualityModel:
    """Fit on rows (statistics, label 0 or 1, calibrate boolean); those to calibrate give no weights.

    Needs a row of either kind. The driver receives sums only: moments, normal equations and a histogram.
    """
    size = FEATURES + 1
    train, rest = labelled.where("not calibrate"), labelled.where("calibrate")

    def moments(rows: Iterator[np.ndarray]) -> np.ndarray:
        total = np.zeros((3, STATISTICS))
        for r in rows:
            total += np.vstack([np.full(STATISTICS, len(r)), r[:, :-1].sum(0), (r[:, :-1] ** 2).sum(0)])
        return total

    n, first, second = _summed(train, moments)
    mean = first / n
    model = QualityModel(mean, np.sqrt(np.maximum(second / n - mean**2, 1e-6)), np.zeros(size), np.zeros(1), np.zeros(1))

    def equations(rows: Iterator[np.ndarray]) -> np.ndarray:
        total = np.zeros((size, size + 1))
        for r in rows:
            z = model.fourier(r[:, :-1])
            total += np.column_stack([z.T @ z, z.T @ r[:, -1]])
        return total

    summed = _summed(train, equations)
    model.weights = np.linalg.solve(summed[:, :-1] + RIDGE * np.eye(size), summed[:, -1])

    def histogram(rows: Iterator[np.ndarray]) -> np.ndarray:
        total = np.zeros((2, BINS))
        for r in rows:
            at = np.clip((model.fourier(r[:, :-1]) @ model.weights + 0.5) / 2 * BINS, 0, BINS - 1).astype(int)
            total += [np.bincount(at, minlength=BINS), np.bincount(at, weights=r[:, -1], minlength=BINS)]
        return total

    count, good = _summed(rest, histogram)
    filled = count > 0
    model.edges = ((np.arange(BINS) + 0.5) / BINS * 2 - 0.5)[filled]
    model.levels = isotonic(good[filled] / count[filled], count[filled])
    return model


def _scorer(model: QualityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = b.column("statistics").flatten().to_numpy().reshape(b.num_rows, -1)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("text_key"), pa.array(model.score(x) if len(x) else [], pa.float64())],
                                             names=["doc_id", "text_key", "score"])

    return run


def score_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every row of `docs` (doc_id, text) with a quality score: doc_id, text_key, held_out, score.

    Learns from `labels` (doc_id, quality), but never from documents with crc32(doc_id) mod 3 = 1, which
    are `held_out`; remainder 0 fits the weights and remainder 2 the calibration. Labels that are null or
    name no document don't count; without any to learn from, all scores are 0.5. Only the text is scored.
    """
    staging = Staging(spark, "quality")
    measured = staging.write(text_statistics(docs), "statistics")
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    known = labels.where("quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("quality").cast("double").alias("label"))
    labelled = staging.write(measured.join(known, "doc_id").select("statistics", "label", (fold == 2).alias("calibrate"))
                             .where((fold != 1)), "labelled")
    kinds = labelled.groupBy("calibrate").count().count()
    scored = (measured.mapInArrow(_scorer(fit(labelled)), "doc_id long, text_key long, score double") if kinds == 2
              else measured.select("doc_id", "text_key", F.lit(0.5).alias("score")))
    return scored.select("doc_id", "text_key", F.coalesce(fold == 1, F.lit(False)).alias("held_out"), "score")
