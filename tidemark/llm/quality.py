"""Grades text quality with an ordinal cumulative-link regression on hashed text features.

All grades share one weight vector over hashed features; ordered thresholds cut the score
into grades: P(grade > k) = sigmoid(score - threshold k). The model therefore gives an
expected grade and the probability of reaching any grade, for ratings of any number of
levels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import keeps_column_names
from tidemark.llm.words import mix, split_words, text_slices, word_hashes

FEATURES = 4096
REPEATS = 64  # features at the end that count how often words repeat
LOOKBACK = (1, 2, 3, 5, 8, 13, 21, 34)
RATED_ROWS = 4000
STEPS = 300


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text: square roots of the shares of its hashed byte trigrams, and of
    words equal to the word some places earlier. Empty and null texts give zeros."""
    words = split_words(texts)
    hashes = word_hashes(words)
    out = np.zeros((len(texts), FEATURES), np.float32)
    for i, text in enumerate(texts.to_pylist()):
        data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
        if len(data) >= 3:
            trigrams = (data[:-2] * np.uint32(0x9E3779B1) ^ data[1:-1] * np.uint32(0x85EBCA77) ^ data[2:] * np.uint32(0xC2B2AE3D)) >> 8
            counts = np.bincount(trigrams % (FEATURES - REPEATS), minlength=FEATURES)
            out[i] = np.sqrt(counts / (len(data) - 2))
        own = hashes[words.offsets[i] : words.offsets[i + 1]]
        for k, back in enumerate(LOOKBACK):
            if len(own) > back:
                out[i, FEATURES - REPEATS + k] = np.sqrt(np.mean(own[back:] == own[:-back]))
    return out


@dataclass(frozen=True)
class OrdinalModel:
    grades: list[float]  # ascending
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one fewer than grades

    def above(self, features: np.ndarray) -> np.ndarray:
        """P(grade > k) for each row and each grade but the last."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - (features @ self.weights.astype(np.float32))[:, None], -50, 50)))


def fit_ordinal(features: np.ndarray, ratings: np.ndarray, penalty: float = 1e-4) -> OrdinalModel:
    """Maximum likelihood by Adam over all rows; grades weigh alike however rare they are.

    Features stay in single precision: a product with doubles would copy them in every step.
    """
    grades, level = np.unique(ratings, return_inverse=True)
    cuts = max(len(grades) - 1, 0)
    weights, first, gaps = np.zeros(features.shape[1]), np.zeros(min(cuts, 1)), np.zeros(max(cuts - 1, 0))
    parameters = np.concatenate([weights, first, gaps])
    if not cuts:
        return OrdinalModel(grades.tolist(), weights, np.zeros(0))
    share = (1 / np.bincount(level))[level] / len(grades)
    mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    width = features.shape[1]
    for step in range(1, STEPS + 1):
        weights = parameters[:width]
        steps = np.exp(parameters[width + 1 :])
        thresholds = parameters[width] + np.concatenate([[0], np.cumsum(steps)])
        above = 1 / (1 + np.exp(np.clip(thresholds[None, :] - (features @ weights.astype(np.float32))[:, None], -50, 50)))
        padded = np.hstack([np.ones((len(level), 1)), above, np.zeros((len(level), 1))])
        rows = np.arange(len(level))
        chance = np.maximum(padded[rows, level] - padded[rows, level + 1], 1e-9)
        slope = padded * (1 - padded)
        # Derivatives of the log-likelihood by the score and by each threshold.
        by_score = share * (slope[rows, level] - slope[rows, level + 1]) / chance
        by_cut = np.array(
            [
                np.sum(share * ((level == k) * slope[:, k + 1] - (level == k + 1) * slope[:, k + 1]) / chance)
                for k in range(cuts)
            ]
        )
        gradient = np.concatenate(
            [by_score.astype(np.float32) @ features - penalty * weights, [by_cut.sum()], [by_cut[k + 1 :].sum() * steps[k] for k in range(cuts - 1)]]
        )
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        parameters = parameters + 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    thresholds = parameters[width] + np.concatenate([[0], np.cumsum(np.exp(parameters[width + 1 :]))])
    return OrdinalModel(grades.tolist(), parameters[:width], thresholds)


def _rated_features(batches):
    for batch in text_slices(batches, "text"):
        rows = [f.tobytes() for f in text_features(batch.column("text")).astype(np.float16)]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column("rating")], names=["features", "rating"])


def train_quality_model(documents: DataFrame, ratings: DataFrame, rated_rows: int = RATED_ROWS) -> OrdinalModel:
    """Fits the model on at most rated_rows rated documents, chosen by a hash of doc_id.

    ratings has doc_id and a numeric rating; rows with a null in either are ignored.
    """
    chosen = ratings.select("doc_id", F.col("rating").cast("double")).dropna().orderBy(F.xxhash64("doc_id"), "doc_id")
    rated = documents.select("doc_id", "text").join(F.broadcast(chosen.limit(rated_rows)), "doc_id")
    rows = rated.select("text", "rating").mapInArrow(_rated_features, "features binary, rating double").toArrow()
    features = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float16).reshape(-1, FEATURES)
    return fit_ordinal(features.astype(np.float32), rows.column("rating").to_numpy())


@keeps_column_names
def grade_documents(documents: DataFrame, model: OrdinalModel, wanted: float | None = None, least: float = 0.5) -> DataFrame:
    """documents with expected_grade, tail_probability (of reaching the grade `wanted`, the
    highest by default) and kept (tail_probability >= least).

    Every text is read whole. Empty and null texts have no features and are graded by the
    thresholds alone. A model without ratings keeps every document, with expected_grade
    null; one that has seen a single grade expects it everywhere. Input columns with the
    names of added ones are replaced.
    """
    added = ["expected_grade", "tail_probability", "kept"]
    columns = [c for c in documents.columns if c.lower() not in added]
    documents = documents.select(*columns)
    spans = np.diff(model.grades)
    cut = len(spans) if wanted is None else int(np.searchsorted(model.grades, wanted))

    def grade(batches):
        for batch in text_slices(batches, "text"):
            rows = batch.num_rows
            above = model.above(text_features(batch.column("text"))) if len(spans) else np.ones((rows, 0))
            expected = model.grades[0] + above @ spans if model.grades else np.full(rows, np.nan)
            tail = np.ones(rows) if cut == 0 else above[:, cut - 1] if cut <= len(spans) else np.zeros(rows)
            results = [pa.array(expected, from_pandas=True), pa.array(tail), pa.array(tail >= least)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *results], names=[*columns, *added])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(grade, f"{schema}, expected_grade double, tail_probability double, kept boolean")
