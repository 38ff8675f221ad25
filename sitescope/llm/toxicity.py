"""Toxicity scores learned from confirmed toxic texts and unlabelled text only.

Nothing is taken as a clean example. The classifier minimises the non-negative
positive-unlabelled risk: the risk of unlabelled text as clean, less the part that the
toxic texts hidden in it cause (known from the class prior), and never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.llm.text import Words, sample, slices, word_hashes, words

STEMS = (4, 5, 6)


@dataclass
class ToxicityModel:
    """Sorted feature hashes with their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def word_features(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word and of its first 4, 5 and 6 letters, with the text each is in."""
    found = [word_hashes(w, stem) for stem in (None, *STEMS)]
    return np.concatenate([hashes for hashes, _ in found]), np.concatenate([w.text_of[which] for _, which in found])


def _feature_sets(examples: DataFrame) -> list:
    """Per example whether it is confirmed toxic, and its distinct features as bytes."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, texts = word_features(words(part.column("text").to_pylist()))
            order = np.argsort(texts, kind="stable")
            cuts = np.searchsorted(texts[order], np.arange(part.num_rows + 1))
            sets = [np.unique(hashes[order[a:b]]).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(sets, pa.binary())], ["toxic", "features"])

    return examples.mapInArrow(extract, "toxic boolean, features binary").collect()


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, positives: int = 2000, unlabelled: int = 6000, least_count: int = 5, steps: int = 400
) -> ToxicityModel:
    """Fit on about ``positives`` texts with ``toxic`` = 1 and ``unlabelled`` texts of any kind.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``. The class prior is
    the toxic share of ``labels``. Features are words and stems that are in ``least_count``
    toxic examples or more and that owe at least half their unlabelled texts to toxic ones, by the prior. Without a toxic example the model scores every text 0.
    """
    marked = labels.where("toxic is not null").select("doc_id", "toxic")
    prior = marked.agg(F.avg("toxic")).first()[0]
    if not prior:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
    chosen = sample(marked.where("toxic = 1").select("doc_id"), "doc_id", positives).withColumn("toxic", F.lit(True)).unionByName(
        sample(docs.select("doc_id"), "doc_id", unlabelled).withColumn("toxic", F.lit(False)))
    rows = _feature_sets(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))  # bounded by the two sample sizes
    toxic = np.array([r["toxic"] for r in rows], bool)
    sets = [np.frombuffer(r["features"], np.uint64) for r in rows]
    if not toxic.any() or toxic.all():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
    features, count = np.unique(np.concatenate([x for x, t in zip(sets, toxic) if t]), return_counts=True)
    features = features[count >= least_count]
    if not len(features):
        return ToxicityModel(features, np.zeros(0), -np.inf)
    columns = [np.flatnonzero(np.isin(features, x, assume_unique=True)) for x in sets]
    row, column = np.repeat(np.arange(len(sets)), [len(x) for x in columns]), np.concatenate(columns)
    there, here = (np.bincount(column[mask[row]], minlength=len(features)) for mask in (toxic, ~toxic))
    kept = prior * there / toxic.sum() >= 0.5 * here / (~toxic).sum()
    inside = kept[column]
    row, column = row[inside], (np.cumsum(kept) - 1)[column[inside]]
    weights, intercept = minimise_risk(row, column, int(kept.sum()), toxic, min(prior, 0.99), steps)
    return ToxicityModel(features[kept], weights, intercept)


def minimise_risk(row: np.ndarray, column: np.ndarray, width: int, positive: np.ndarray, prior: float, steps: int, ridge: float = 3e-4) -> tuple[np.ndarray, float]:
    """Weights and intercept with the least non-negative positive-unlabelled logistic risk.

    ``row`` and ``column`` name the ones of a binary feature matrix of ``width`` columns.
    When the corrected risk of the clean class falls below zero, the step goes the other way.
    """
    weights = np.zeros(width + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros(width + 1), np.zeros(width + 1)
    share_p, share_u = positive / positive.sum(), ~positive / (~positive).sum()
    for step in range(1, steps + 1):
        z = np.bincount(row, weights[column], len(positive)) + weights[-1]
        p = 1 / (1 + np.exp(-z))
        as_clean = np.logaddexp(0, z)
        clean_risk = share_u @ as_clean - prior * (share_p @ as_clean)
        to_clean = (share_u - prior * share_p) * p
        slope = to_clean - prior * share_p * (1 - p) if clean_risk >= 0 else -to_clean
        gradient = np.append(np.bincount(column, slope[row], width), slope.sum())
        gradient[:-1] += ridge * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every text: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on, else 0).

    A null or empty text scores as one without any known feature. One row comes out for each row in,
    repeated ids included; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known = np.zeros(1 << 22, bool)  # spares the search for most words
        known[(model.features >> np.uint64(42)).astype(np.int64)] = True
        for part in slices(batches):
            z = np.full(part.num_rows, model.intercept)
            hashes, texts = word_features(words(part.column("text").to_pylist()))
            maybe = np.flatnonzero(known[(hashes >> np.uint64(42)).astype(np.int64)])
            if len(maybe):
                hashes, texts = hashes[maybe], texts[maybe]
                at = np.minimum(np.searchsorted(model.features, hashes), len(model.features) - 1)
                hit = model.features[at] == hashes
                pairs = np.unique(texts[hit] * len(model.features) + at[hit])
                z += np.bincount(pairs // len(model.features), model.weights[pairs % len(model.features)], part.num_rows)
            with np.errstate(over="ignore"):
                score = 1 / (1 + np.exp(-z))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score), pa.array(score >= 0.5).cast(pa.int32())], ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {kind}, score double, predicted int")
