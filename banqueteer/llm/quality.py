"""A quality score for each document, from how well good and bad text help to compress it."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banqueteer.llm.compression import compressed_sizes, dictionary, training_sample

_LEVEL, _CHUNK = 6, 1024


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the line that turns their size difference into log odds."""

    good: bytes
    bad: bytes
    slope: float
    offset: float

    def difference(self, text: str | None) -> float:
        """By how much of the text's size good text compresses it better than bad text; 0 for an empty text."""
        data = (text or "").encode()
        good, bad = compressed_sizes(data, (self.good, self.bad), _LEVEL, _CHUNK)
        return (bad - good) / (len(data) + 20)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.difference(text) + self.offset, -30, 30))))


def fit_log_odds(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic regression, by Newton's method with a slight pull to zero."""
    scale = float(np.std(x)) or 1.0
    design, beta = np.stack([x / scale, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (y - p)) - 1e-2 * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        step = np.linalg.solve(curve, gradient)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def learn_quality(labelled: DataFrame, text_col: str = "text", quality_col: str = "quality", per_label: int = 1_600,
                  excerpt: int = 2_000, dictionary_bytes: int = 512 << 10) -> QualityModel:
    """Fit the model on rows whose quality is 1 (good) or 0 (bad).

    The fit uses a bounded sample: about ``per_label`` excerpts of ``excerpt``
    characters for each label. The first half of them becomes the dictionaries,
    up to ``dictionary_bytes`` each; the second half calibrates the score,
    weighted so that it follows the labels' true shares. With one label only,
    every text gets the same score, near that label.
    """
    sample = training_sample(labelled.where(F.col(quality_col).isin(0, 1)), quality_col, text_col, per_label, excerpt)
    parts = {k: sample.get(k, (0, [])) for k in (1, 0)}
    halves = {k: (texts[::2], texts[1::2]) for k, (_, texts) in parts.items()}
    contents = [dictionary([t.encode() for t in halves[k][0]], dictionary_bytes) for k in (1, 0)]
    raw = QualityModel(*contents, 1.0, 0.0)
    x, y, weight = [], [], []
    for label, (count, _) in parts.items():
        texts = halves[label][1] or halves[label][0]
        x += [raw.difference(t) if all(contents) else 0.0 for t in texts]
        y += [label] * len(texts)
        weight += [count / max(1, len(texts))] * len(texts)
    if not x:
        return raw
    weights = np.array(weight) * len(x) / sum(weight)
    return QualityModel(*contents, *fit_log_odds(np.array(x), np.array(y, float), weights))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = 0.3) -> DataFrame:
    """Score every whole text from 0 to 1; higher means that good quality is likelier.

    Returns ``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` up). A
    null or empty text gets the score of no difference. Null and repeated doc_ids
    keep their rows.
    """
    scores = F.pandas_udf(lambda texts: pd.Series([model.score(t) for t in texts], dtype="float64"), "double")
    return docs.select(F.col(id_col).alias("doc_id"), scores(text_col).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
