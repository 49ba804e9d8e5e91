"""A quality classifier trained without negative examples, using positive-unlabelled (PU) learning.

Trusted documents are the positives, and the whole corpus is an unlabelled mixture of positives and
negatives. Given the positive class `prior`, the loss on negatives can be estimated without negative
labels: it is the loss of classifying the corpus as negative, minus `prior` times the loss of
classifying the trusted texts as negative. The model minimizes the non-negative PU risk, which clips
this estimate at zero (Kiryo et al., NeurIPS 2017). The prior is estimated with an initial model
that separates trusted texts from the corpus: above a high enough score threshold, the fraction of
the corpus is `prior` times the fraction of the trusted texts (Garg et al., NeurIPS 2021).

The model is linear in surface features of the text. Each Newton step is one pass over the
materialized features of all documents, and collects only a few small matrices to the driver.
"""

from __future__ import annotations

import string
import warnings
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, lit

from sitesunset.execution import materialize
from sitesunset.llm.batches import (
    Batches,
    Texts,
    to_list_array,
    to_matrix,
    map_texts,
    tokenize_alphanumeric,
    total,
)
from sitesunset.llm.corpus import join_labels
from sitesunset.llm.logistic import sigmoid
from sitesunset.llm.stop_words import STOP_WORDS

MAX_TRUSTED_ROWS = 1_000_000
MAX_STEPS = 25
TOLERANCE = 1e-4

# Character classes whose relative frequencies are used as features.
CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,",
    "!?",
    "#*$%&|<>{}[]\\^~",
)
_KIND_OF_BYTE = np.array(
    [[chr(code) in kind for code in range(256)] for kind in CHARACTER_KINDS]
)
N_FEATURES = 2 * (len(CHARACTER_KINDS) + 7) + 1


class ConvergenceWarning(UserWarning):
    """The optimizer reached `MAX_STEPS` before the risk converged."""


class QualityModel(NamedTuple):
    weights: np.ndarray
    prior: float

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return `doc_id` and a `score` between 0 and 1 for each row of `measure` output."""
        return features_df.select("doc_id", _predict_score(self.weights).alias("score"))


class Loss(NamedTuple):
    """A loss evaluated at given weights, with its gradient and Hessian (`curvature`)."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray

    def newton_step(self) -> np.ndarray:
        return -np.linalg.solve(self.curvature, self.gradient)

    def foreseen(self, step: np.ndarray) -> float:
        return self.value + self.gradient @ step + step @ self.curvature @ step / 2


class LossTerms(NamedTuple):
    """Mean logistic losses of assigning one label to a set of texts, plus the L2 penalty."""

    trusted_as_good: Loss
    trusted_as_bad: Loss
    corpus_as_bad: Loss
    penalty: Loss


def measure(
    docs: DataFrame,
    trusted: DataFrame | None = None,
    max_trusted_rows: int = MAX_TRUSTED_ROWS,
) -> DataFrame:
    """Materialize `doc_id`, `trusted` and the full-text `features` for each row.

    At most `max_trusted_rows` of the `doc_id`s in `trusted` are flagged. Null text is treated as
    empty, and duplicate rows are each counted. Other columns are ignored, and empty input produces
    empty output.
    """
    trusted_ids = docs.limit(0) if trusted is None else trusted
    labels = trusted_ids.select("doc_id", lit(1).alias("label"))
    flagged_docs = join_labels(docs, labels, max_trusted_rows, "left")
    flagged_docs = flagged_docs.selectExpr(
        "doc_id", "label IS NOT NULL AS trusted", "text"
    )
    return materialize(
        map_texts(flagged_docs, _extract_features, "features array<float>")
    )


def fit_quality_model(
    features_df: DataFrame, prior: float | None = None
) -> QualityModel:
    """Fit on all rows, estimating `prior` if omitted. With no trusted rows, all scores are 0.5."""
    n_trusted, n_rows = features_df.agg(count_if("trusted"), count("*")).first()
    if not n_trusted:
        return QualityModel(np.zeros(N_FEATURES), 0.5 if prior is None else prior)

    def loss_fn(weights: np.ndarray) -> LossTerms:
        return _compute_losses(features_df, weights, n_trusted, n_rows)

    if prior is None:
        prior = _estimate_prior(features_df, _minimize(loss_fn, _separation_risk))
    return QualityModel(
        _minimize(loss_fn, lambda losses: non_negative_risk(losses, prior)), prior
    )


def non_negative_risk(losses: LossTerms, prior: float) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk and the step that minimizes its quadratic approximation.

    The risk is `positive_risk + max(0, negative_risk)`. The step minimizes
    `positive_risk + multiplier * negative_risk`, with the multiplier in [0, 1] found by bisection
    so that `negative_risk` just stays non-negative. With logistic losses, each such combination is
    convex.
    """
    positive_risk = _weighted_loss_sum(
        (prior, losses.trusted_as_good), (1, losses.penalty)
    )
    negative_risk = _weighted_loss_sum(
        (1, losses.corpus_as_bad), (-prior, losses.trusted_as_bad)
    )
    low, high = 0.0, 1.0
    for _ in range(30):
        multiplier = (low + high) / 2
        step = _weighted_loss_sum(
            (1, positive_risk), (multiplier, negative_risk)
        ).newton_step()
        low, high = (
            (multiplier, high)
            if negative_risk.foreseen(step) > 0
            else (low, multiplier)
        )
    return positive_risk.value + max(0.0, negative_risk.value), step


def _separation_risk(losses: LossTerms) -> tuple[float, np.ndarray]:
    risk = _weighted_loss_sum(
        (1, losses.trusted_as_good), (1, losses.corpus_as_bad), (1, losses.penalty)
    )
    return risk.value, risk.newton_step()


def _weighted_loss_sum(*terms: tuple[float, Loss]) -> Loss:
    scaled = ([factor * component for component in loss] for factor, loss in terms)
    return Loss(*map(sum, zip(*scaled)))


def _minimize(
    loss_fn: Callable[[np.ndarray], LossTerms],
    risk_and_step_fn: Callable[[LossTerms], tuple[float, np.ndarray]],
) -> np.ndarray:
    weights = np.zeros(N_FEATURES)
    step = np.zeros(N_FEATURES)
    best_risk = np.inf
    for _ in range(MAX_STEPS):
        risk, next_step = risk_and_step_fn(loss_fn(weights + step))
        if abs(best_risk - risk) < TOLERANCE:
            return weights + step
        if risk < best_risk:
            weights = weights + step
            step = next_step
            best_risk = risk
        else:
            step = step / 3
    message = f"the risk has not settled after {MAX_STEPS} steps; the best weights so far are used"
    warnings.warn(message, ConvergenceWarning, stacklevel=3)
    return weights


def _compute_losses(
    features_df: DataFrame, weights: np.ndarray, n_trusted: int, n_rows: int
) -> LossTerms:
    def sum_logistic_loss(features: np.ndarray, sign: int) -> np.ndarray:
        margins = sign * features @ weights
        error_probs = sigmoid(-margins)
        value = np.full(N_FEATURES, np.logaddexp(0, -margins).sum())
        hessian = (features.T * (error_probs * (1 - error_probs))) @ features
        return np.vstack([value, -sign * error_probs @ features, hessian])

    def compute_batch_losses(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            corpus = to_matrix(batch["features"]).astype(float)
            trusted = corpus[batch["trusted"].to_numpy(zero_copy_only=False)]
            trusted_losses = [
                sum_logistic_loss(trusted, sign) / n_trusted for sign in (1, -1)
            ]
            yield np.stack([*trusted_losses, sum_logistic_loss(corpus, -1) / n_rows])

    sums = total(
        features_df.select("trusted", "features"),
        compute_batch_losses,
        (3, N_FEATURES + 2, N_FEATURES),
    )
    ridge = (2e-5 + 0.1 / n_trusted) * np.diag([0.01, *np.ones(N_FEATURES - 1)])
    penalty = Loss(weights @ ridge @ weights / 2, ridge @ weights, ridge)
    return LossTerms(*(Loss(term[0, 0], term[1], term[2:]) for term in sums), penalty)


def _estimate_prior(features_df: DataFrame, weights: np.ndarray) -> float:
    """Estimate the prior as the ratio of the corpus and trusted fractions above a score threshold.

    The threshold is chosen to minimize the ratio's upper confidence bound.
    """
    bins = features_df.groupBy(F.round(_predict_score(weights), 3)).agg(
        count_if("trusted"), count("*")
    )
    trusted, corpus = np.cumsum(
        [row[1:] for row in sorted(bins.collect(), reverse=True)], axis=0
    ).T
    error_bound = 1.5 * (trusted[-1] ** -0.5 + corpus[-1] ** -0.5)
    trusted, corpus = (
        trusted[trusted > 0] / trusted[-1],
        corpus[trusted > 0] / corpus[-1],
    )
    best_bin = np.argmin((corpus + error_bound) / trusted)
    return float(min(corpus[best_bin] / trusted[best_bin], 0.999))


def _predict_score(weights: np.ndarray) -> Column:
    logit = sum(col("features")[i] * float(weight) for i, weight in enumerate(weights))
    return 1 / (1 + exp(-logit))


def _extract_features(texts: Texts) -> tuple:
    """Return an intercept, metrics in [0, 1], and their square roots to spread out small values."""
    words = tokenize_alphanumeric(texts)
    stop_word_hashes = tokenize_alphanumeric([" ".join(STOP_WORDS).encode()]).hashes
    is_stop_word = pd.Index(words.hashes).isin(stop_word_hashes)
    metrics = np.array(
        [
            _compute_text_metrics(
                text, words.hashes[start:stop], is_stop_word[start:stop]
            )
            for text, (start, stop) in zip(texts, pairwise(words.bounds))
        ]
    )
    features = np.column_stack([np.ones(len(texts)), metrics, np.sqrt(metrics)])
    return (to_list_array(features.astype(np.float32)),)


def _compute_text_metrics(
    text: bytes, words: np.ndarray, is_stop_word: np.ndarray
) -> list[float]:
    n_words = max(len(words), 1)
    char_counts = _KIND_OF_BYTE @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    repeat_counts = np.unique(words, return_counts=True)[1] - 1
    trigram_hashes = np.sort(
        words[:-2] + words[1:-1] * np.uint64(3) + words[2:] * np.uint64(5)
    )
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [
        *(char_counts / (char_counts + n_words)),
        n_words**-0.5,
        min(len(text) / n_words / 20, 1),
        np.count_nonzero(is_stop_word) / n_words,
        repeat_counts.sum() / n_words,
        repeat_counts.max(initial=0) / n_words,
        np.count_nonzero(trigram_hashes[1:] == trigram_hashes[:-1]) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]
