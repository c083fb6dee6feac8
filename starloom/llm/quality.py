"""A quality classifier from trusted positives and unlabelled text (non-negative PU learning)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.ngrams import Ngrams

NGRAMS = Ngrams(sizes=(1, 2, 3), bits=12, lower=False)
POSITIVES, UNLABELLED = 2_500, 4_500
STEPS, RATE, DECAY = 300, 0.05, 1e-3


@dataclass
class QualityModel:
    """A linear score of a text's n-gram shares."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, text: Column) -> Column:
        """The probability (0 to 1) that the whole text is of the trusted kind; null and empty texts get the prior."""
        weights, bias, prior = self.weights.reshape(-1, 1).astype(np.float32), self.bias, self.prior

        def scored(texts: pa.Array) -> pa.Array:
            total, number = NGRAMS.sums(texts, weights)
            chance = _sigmoid(total[:, 0] / np.maximum(number, 1) + bias)
            return pa.array(np.where(number > 0, chance, prior))

        return F.arrow_udf(scored, "double")(text)


def train_quality(trusted: DataFrame, unlabelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  positives: int = POSITIVES, others: int = UNLABELLED) -> QualityModel:
    """Fit on at most ``positives`` trusted and ``others`` unlabelled texts, chosen by a hash of their ids.

    The share of trusted-like text among the unlabelled (the class prior) is
    estimated first, then the non-negative unbiased risk is minimised. Texts
    count whole; null and empty ones are left out. Without trusted or without
    unlabelled texts nothing can be learned: every score is then 0.5.
    """
    def sample(rows: DataFrame, most: int) -> np.ndarray:
        rows = rows.where(F.length(text_col) > 0)
        found = NGRAMS.sample(rows.select(F.col(id_col).alias("id"), F.lit("").alias("label"),
                                          F.col(text_col).alias("text")), most)
        out = np.zeros((len(found), NGRAMS.buckets), np.float32)
        for k, (_, buckets, shares) in enumerate(found):
            out[k, buckets] = shares
        return out

    good, mixed = sample(trusted, positives), sample(unlabelled, others)
    if len(good) < 2 or len(mixed) < 2:
        return QualityModel(np.zeros(NGRAMS.buckets), 0.0, 0.5)
    scale = (1 / (30 * np.sqrt(mixed.var(axis=0) + 1e-8))).astype(np.float32)
    good *= scale
    mixed *= scale
    prior = estimate_prior(good, mixed)
    weights, bias = minimise_risk(good, mixed, prior)
    steep, bias = calibrate(good @ weights + bias, bias)
    return QualityModel(weights * scale * steep, bias, prior)


def calibrate(good: np.ndarray, bias: float) -> tuple[float, float]:
    """The factor and the new bias that spread the scores of trusted text over the upper half.

    Regularised weights leave all scores close together. The median of the trusted scores goes to
    0.95, and 0.5 lies as far below their lowest hundredth as that lies below the median.
    """
    low, middle = np.quantile(good, (0.01, 0.5))
    spread = max(middle - low, 1e-3)
    steep = np.log(0.95 / 0.05) / (2 * spread)
    return float(steep), float((bias - (low - spread)) * steep)


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """The share of positives in ``mixed``, by the best bin.

    A classifier that tells ``good`` from ``mixed`` ranks held-out halves of both.
    Above any cut, ``mixed`` has at least the prior times the share that ``good`` has
    there; the cut where that bound is tightest, with room for sampling error, gives the estimate.
    """
    weights, bias = minimise_risk(good[::2], mixed[::2], None)
    held_good, held_mixed = (np.sort(x[1::2] @ weights + bias) for x in (good, mixed))
    cuts = np.quantile(held_good, np.linspace(0, 0.95, 96))
    of_good = 1 - np.searchsorted(held_good, cuts) / len(held_good)
    of_mixed = 1 - np.searchsorted(held_mixed, cuts) / len(held_mixed)
    room = np.sqrt(np.log(40) / 2) * (len(held_good) ** -0.5 + len(held_mixed) ** -0.5)
    best = np.argmin((of_mixed + room) / of_good)
    return float(np.clip(of_mixed[best] / of_good[best], 0.01, 0.99))


def minimise_risk(good: np.ndarray, mixed: np.ndarray, prior: float | None) -> tuple[np.ndarray, float]:
    """Logistic weights and bias by Adam steps over all rows.

    With a ``prior``, the risk is prior * R(good as positive) + max(0, R(mixed as
    negative) - prior * R(good as negative)); while the last part is below zero,
    the step goes against it, which undoes overfitting. Without one, ``mixed``
    simply counts as negative.
    """
    weights, bias = np.zeros(good.shape[1], np.float32), 0.0
    mean, spread = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, STEPS + 1):
        g, u = good @ weights + bias, mixed @ weights + bias
        pull_good, pull_mixed = _sigmoid(g), _sigmoid(u)
        if prior is None:
            of_good, of_mixed = (pull_good - 1) / len(g), pull_mixed / len(u)
        elif np.logaddexp(0, u).mean() >= prior * np.logaddexp(0, g).mean():
            of_good, of_mixed = np.full(len(g), -prior / len(g)), pull_mixed / len(u)
        else:
            of_good, of_mixed = prior * pull_good / len(g), -pull_mixed / len(u)
        slope = np.append(of_good.astype(np.float32) @ good + of_mixed.astype(np.float32) @ mixed + DECAY * weights,
                          of_good.sum() + of_mixed.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope ** 2
        move = RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights - move[:-1].astype(np.float32), bias - float(move[-1])
    return weights, bias


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))
