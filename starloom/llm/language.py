"""Language identification: averaged hashed subword embeddings with a linear softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.ngrams import Ngrams

SUBWORDS = Ngrams(sizes=(2, 3, 4), bits=15, lower=True)
SAMPLE, DIMENSIONS, EPOCHS, BATCH, RATE = 4_000, 12, 6, 32, 20.0
LEAST_STEPS = 400  # few rows are gone through more often
UNKNOWN = "und"
# The low quantile of held-out texts that rejection goes by, and the least distance of its threshold from their median.
LOW, LEAST_SLACK = 0.05, 1.0


@dataclass
class LanguageModel:
    """Per subword and language: ``scores``, the product of the embeddings and the softmax weights, and ``usual``, the
    logarithm of the subword's share in the language's texts."""

    languages: list[str]
    scores: np.ndarray
    usual: np.ndarray
    bias: np.ndarray
    sharpness: float
    least_confidence: float
    least_familiarity: float

    def predict(self, text: Column) -> Column:
        """``struct<lang, score, accepted>`` for a whole text.

        ``score`` is the calibrated probability of ``lang``. A null text, or one without any letter, is
        ``und`` with score 0 and not accepted. Other texts are accepted if their score reaches
        ``least_confidence`` and the mean of ``usual`` over their subwords ``least_familiarity``: the
        probabilities always sum to 1, so they alone cannot tell a language that was never learned.
        """
        languages, bias = np.array(self.languages), self.bias
        table = np.hstack([self.scores, self.usual]).astype(np.float32)
        sharpness, least, least_familiar = self.sharpness, self.least_confidence, self.least_familiarity

        def predicted(texts: pa.Array) -> pa.Array:
            total, number = SUBWORDS.sums(texts, table)
            mean = total / np.maximum(number, 1)[:, None]
            chance = _softmax(sharpness * (mean[:, :len(languages)] + bias))
            best = chance.argmax(axis=1)
            score = chance[np.arange(len(best)), best]
            familiar = mean[np.arange(len(best)), len(languages) + best]
            return pa.StructArray.from_arrays([pa.array(languages[best], pa.string()), pa.array(score),
                                               pa.array((score >= least) & (familiar >= least_familiar))], ["lang", "score", "accepted"])

        kind = "struct<lang: string, score: double, accepted: boolean>"
        unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
        if not self.languages:
            return unknown.cast(kind)
        return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), F.arrow_udf(predicted, kind)(text)).otherwise(
            unknown.cast(kind))


def train_language(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                   most: int = SAMPLE) -> LanguageModel:
    """Fit on at most ``most`` rows with a text and a language, chosen by a hash of their ids.

    Texts count whole. Four fifths train the embeddings and the softmax by
    stochastic gradient descent; the rest calibrates the probabilities and the
    rejection thresholds by its right predictions. They lie at half the 5 %
    quantile of the confidence, and twice as far below the median familiarity as
    its 5 % quantile, so that text of a learned language is kept and a few odd
    texts do not switch rejection off. Without any
    labelled row the model knows no language and calls everything ``und``.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    found = SUBWORDS.sample(rows.select(F.col(id_col).alias("id"), F.col(lang_col).alias("label"),
                                        F.col(text_col).alias("text")), most)
    languages = sorted({label for label, _, _ in found})
    if not found:
        return LanguageModel([], np.zeros((SUBWORDS.buckets, 0)), np.zeros((SUBWORDS.buckets, 0)), np.zeros(0), 1.0, 0.0, 0.0)
    rng = np.random.default_rng(7)
    found = [found[k] for k in rng.permutation(len(found))]
    truth = np.array([languages.index(label) for label, _, _ in found])
    held = np.arange(len(found)) % 5 == 4
    embeddings = rng.normal(0, 0.1, (SUBWORDS.buckets, DIMENSIONS))
    weights, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    train = np.flatnonzero(~held)
    batches = -(-len(train) // BATCH)
    epochs = max(EPOCHS, -(-LEAST_STEPS // batches))
    steps, step = epochs * batches, 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(train), batches):
            rate = RATE * (1 - step / steps)
            step += 1
            buckets = np.concatenate([found[k][1] for k in batch])
            shares = np.concatenate([found[k][2] for k in batch])
            cuts = np.cumsum([0, *(len(found[k][1]) for k in batch[:-1])])
            hidden = np.add.reduceat(embeddings[buckets] * shares[:, None], cuts)
            error = _softmax(hidden @ weights + bias)
            error[np.arange(len(batch)), truth[batch]] -= 1
            error /= len(batch)
            back = np.repeat(error @ weights.T, np.diff(np.append(cuts, len(buckets))), axis=0) * shares[:, None]
            weights -= rate * hidden.T @ error
            bias -= 0.05 * error.sum(axis=0)
            np.subtract.at(embeddings, buckets, rate * back)
    scores = embeddings @ weights
    shares = np.zeros(scores.shape)
    for k in train:
        shares[found[k][1], truth[k]] += found[k][2]
    usual = np.log((shares + 1 / SUBWORDS.buckets) / (shares.sum(axis=0) + 1))
    usual[-1] = 0  # repeated words are no subwords
    check = np.flatnonzero(held) if held.any() else train
    logits = np.array([found[k][2] @ scores[found[k][1]] + bias for k in check])
    right = truth[check]
    sharpness = min((0.5, 1.0, 2.0, 4.0, 8.0), key=lambda s: -np.log(
        _softmax(s * logits)[np.arange(len(check)), right] + 1e-12).mean())
    chance = _softmax(sharpness * logits)
    correct = chance.argmax(axis=1) == right
    least, least_familiar = 0.0, -np.inf
    if correct.any():
        least = 0.5 * np.quantile(chance.max(axis=1)[correct], LOW)
    if correct.any() and held.any():  # texts that were trained on are more familiar than any other
        familiar = [found[k][2] @ usual[found[k][1], truth[k]] for k in check[correct]]
        low, middle = np.quantile(familiar, [LOW, 0.5])
        least_familiar = middle - max(2 * (middle - low), LEAST_SLACK)
    return LanguageModel(languages, scores, usual, bias, sharpness, float(least), float(least_familiar))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)
