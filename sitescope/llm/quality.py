"""Text quality by co-training: one classifier sees the words, the other the page around them.

The content view holds the letter pairs and repeated words of the text in lower case; the metadata view holds
where the page is from, its language, length and layout. In each round either classifier
labels the unlabelled texts it is most sure of for the other one to learn from. At the end both
are calibrated on labelled texts that neither has learned from, and their evidence is added.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.llm.text import code_points, letters, sample, slices, word_hashes, words

PAIRS = 1 << 10
NAMED = 1 << 5


@dataclass
class View:
    """A linear classifier and the calibration of its output: probability = sigmoid(slope * z + shift)."""

    weights: np.ndarray
    intercept: float
    slope: float = 1.0
    shift: float = 0.0

    def raw(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.intercept

    def logit(self, x: np.ndarray) -> np.ndarray:
        return self.slope * self.raw(x) + self.shift


@dataclass
class QualityModel:
    content: View
    metadata: View
    prior_logit: float


def content_view(texts: list[str | None]) -> np.ndarray:
    """Per text, each (hashed) pair of neighbouring characters, lower case, per hundred, and the share of words that repeat the one before."""
    w = words(texts)
    codes, start = w.codes, w.text_start
    pair = (codes[:-1] * np.uint32(0x9E3779B1) ^ codes[1:] * np.uint32(0x85EBCA6B)) * np.uint32(0x27D4EB2F) >> np.uint32(22)
    length = np.diff(np.append(start, len(codes)))
    text_of = np.repeat(np.arange(len(texts)), length)[:-1]
    counts = np.bincount(text_of * PAIRS + pair, minlength=len(texts) * PAIRS).reshape(-1, PAIRS)
    hashes, _ = word_hashes(w)
    again = w.text_of[1:][(hashes[1:] == hashes[:-1]) & (w.text_of[1:] == w.text_of[:-1])]
    repeated = np.bincount(again, minlength=len(texts)) / np.maximum(np.bincount(w.text_of, minlength=len(texts)), 1)
    return np.column_stack([100 * counts / length[:, None], 5 * repeated]).astype(np.float32)


def metadata_view(part: pa.RecordBatch) -> np.ndarray:
    """Per page its source and language (hashed to 32 flags each), length and layout."""
    codes, start = code_points(part.column("text").to_pylist())
    length = np.diff(np.append(start, len(codes)))
    share = lambda mask: np.add.reduceat(mask, start, dtype=np.int64) / length
    lines, letter = share(codes == 10) * length, share(letters()[codes])
    stated = np.array([x or 0 for x in part.column("n_chars").to_pylist()], float)
    capital = share((codes >= 65) & (codes <= 90) | (codes >= 192) & (codes <= 222))
    measures = [np.log1p(length) / 5, np.log1p(np.maximum(stated, 0)) / 5, np.log(length / lines) / 5, 5 * letter, 5 * capital, 5 * share(codes == 32), 5 * share((codes >= 48) & (codes <= 57))]
    flags = np.zeros((part.num_rows, 2 * NAMED))
    for k, name in enumerate(("source", "lang")):
        for i, value in enumerate(part.column(name).to_pylist()):
            flags[i, k * NAMED + zlib.crc32(str(value).encode()) % NAMED] = 1
    return np.column_stack([*measures, flags]).astype(np.float32)


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 300, ridge: float = 1e-4) -> View:
    """Logistic regression by Adam over all rows, on columns scaled to unit deviation."""
    centre, scale = x.mean(0), x.std(0) + 1e-3
    x = (x - centre) / scale
    w, mean, square = (np.zeros(x.shape[1] + 1, np.float32) for _ in range(3))
    weight = weight / weight.sum()
    for step in range(1, steps + 1):
        slope = (weight * (1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30))) - y)).astype(np.float32)
        gradient = np.append(slope @ x + ridge * w[:-1], slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        w = w - 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = w[:-1] / scale
    return View(weights, float(w[-1] - centre @ weights))


def calibrate(view: View, x: np.ndarray, y: np.ndarray) -> View:
    """Fit slope and shift on texts that the view hasn't learned from, with softened targets."""
    if len(y) and 0 < y.sum() < len(y):
        z, n = view.raw(x), y.sum()
        target = np.where(y == 1, (n + 1) / (n + 2), 1 / (len(y) - n + 2))
        fitted = fit_logistic(z[:, None], target, np.ones(len(y)))
        view.slope, view.shift = max(float(fitted.weights[0]), 0.0), fitted.intercept
    return view


def co_train(content: np.ndarray, metadata: np.ndarray, quality: np.ndarray, rounds: int, confidence: float = 0.95) -> QualityModel:
    """Train both views; ``quality`` is 1, 0 or, for unlabelled rows, -1. Every fifth labelled row calibrates."""
    labelled = np.flatnonzero(quality >= 0)
    held, known, free = labelled[::5], np.delete(labelled, slice(None, None, 5)), np.flatnonzero(quality < 0)
    views = (content, metadata)
    given: list[tuple[np.ndarray, np.ndarray]] = [(free[:0], quality[:0])] * 2
    trained: list[View] = []
    for turn in range(rounds + 1):
        trained = [
            calibrate(fit_logistic(x[np.append(known, ids)], np.append(quality[known], marks), np.append(np.ones(len(known)), np.full(len(ids), 0.5))), x[held], quality[held])
            for x, (ids, marks) in zip(views, given)
        ]
        if turn < rounds and len(free):
            sure = []
            for view, x in zip(trained, views):
                p = 1 / (1 + np.exp(-np.clip(view.logit(x[free]), -30, 30)))
                picked = (p >= confidence) | (p <= 1 - confidence)
                sure.append((free[picked], (p[picked] >= 0.5).astype(quality.dtype)))
            given = sure[::-1]
    share = np.clip(quality[labelled].mean(), 1e-3, 1 - 1e-3)
    return QualityModel(trained[0], trained[1], float(np.log(share / (1 - share))))


COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def fit_quality_model(docs: DataFrame, labels: DataFrame, labelled: int = 4000, unlabelled: int = 4000, rounds: int = 3) -> QualityModel | None:
    """Fit on about ``labelled`` texts with a ``quality`` of 0 or 1 and ``unlabelled`` texts without.

    Returns None if the labels do not hold both classes.
    """
    marked = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    free = docs.select("doc_id").join(labels.select("doc_id"), "doc_id", "left_anti")
    chosen = sample(marked, "doc_id", labelled).unionByName(sample(free, "doc_id", unlabelled).withColumn("quality", F.lit(-1)))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            views = content_view(part.column("text").to_pylist()), metadata_view(part)
            rows = [pa.array([row.tobytes() for row in view], pa.binary()) for view in views]
            yield pa.RecordBatch.from_arrays([part.column("quality"), *rows], ["quality", "content", "metadata"])

    rows = docs.select(*COLUMNS).join(F.broadcast(chosen), "doc_id").mapInArrow(extract, "quality int, content binary, metadata binary").collect()
    quality = np.array([r["quality"] for r in rows])
    if not {0, 1} <= set(quality[quality >= 0][::5]) & set(np.delete(quality[quality >= 0], slice(None, None, 5))):
        return None
    content, metadata = (np.frombuffer(b"".join(r[k] for r in rows), np.float32).reshape(len(rows), -1) for k in ("content", "metadata"))
    return co_train(content, metadata, quality, rounds)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Score every text: ``doc_id``, ``score`` (0 to 1, higher is better), ``predicted`` and each view's own score.

    A null text counts as empty, null metadata as a value of its own. Without a model (no
    labels of both classes) every score is 0.5. One row comes out for each row in; columns other than
    the documents' five are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in slices(batches):
            content = metadata = both = np.zeros(part.num_rows)
            if model:
                content = model.content.logit(content_view(part.column("text").to_pylist()))
                metadata = model.metadata.logit(metadata_view(part))
                both = content + metadata - model.prior_logit
            scores = [1 / (1 + np.exp(-np.clip(z, -500, 500))).astype(float) for z in (both, content, metadata)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(scores[0]), pa.array(scores[0] >= 0.5).cast(pa.int32()), pa.array(scores[1]), pa.array(scores[2])],
                ["doc_id", "score", "predicted", "content_score", "metadata_score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(*COLUMNS).mapInArrow(apply, f"doc_id {kind}, score double, predicted int, content_score double, metadata_score double")
