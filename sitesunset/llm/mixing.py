"""Resample a corpus to target domain weights using soft domain assignments.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior over the
domains. Projected gradient descent then fits a sampling rate (expected number of copies) for each
document, so that each domain's expected token count is as close to its target as possible. Rates
stay in a DataFrame, and each step collects only one total per domain. No Python runs on executors.

Tokens are words. A null text or one without words has uniform posteriors and no tokens, so it keeps
its initial rate. Rows with the same id and text share a rate, and each counts toward the totals.
Other columns are ignored or passed through, and empty input gives empty output.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count_if,
    element_at,
    exp,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode_outer,
    sequence,
    sign,
    struct,
    transform,
    when,
    xxhash64,
)

from sitesunset.algorithms.joins import skew_join
from sitesunset.execution import materialize
from sitesunset.llm.corpus import to_keyed_rows, join_labels, row_key
from sitesunset.llm.expressions import (
    WORD_PATTERN,
    let,
    extract_matches,
    empty_if_null,
    safe_ratio,
    uniform,
)

NUM_WORD_BUCKETS = 2**16
_SMOOTHING = 0.05
_STEPS_PER_CHECKPOINT = 8


class ShortfallWarning(UserWarning):
    """The fitted rates leave a domain with fewer expected tokens than its target."""


@dataclass(frozen=True)
class MixtureConfig:
    """Target domain mixture and settings for fitting it.

    `weights` are the domains' relative shares of the output, and `budget` is the output size as a
    multiple of the corpus's token count. Underrepresented domains are upsampled as much as their
    targets require, unless capped by `max_rate`. A target is met if its error is at most
    `tolerance` times the token budget. The classifier is trained on at most `max_labelled_rows`
    documents. It scales a text's mean per-word log-likelihood by `evidence_words`, so that
    mixed-domain texts get soft posteriors.
    """

    weights: Mapping[str, float]
    budget: float = 1.0
    max_rate: float | None = None
    max_labelled_rows: int = 20_000
    evidence_words: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 64
    seed: int = 0

    def __post_init__(self):
        if sum(self.weights.values()) <= 0 or min(self.weights.values()) < 0:
            raise ValueError("weights must not be negative, and one must be positive")


def compute_mixing_rates(
    docs: DataFrame, labels: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, most likely `domain`, `posteriors`, `rate` and `copies` per row.

    `labels` must have `doc_id` and `label` (a domain name); labels without a weight are ignored.
    `posteriors` and tie-breaking follow the order of the weights. `copies` is the stochastically
    rounded rate. Every row also has the same `shortfalls` array, holding the unmet fraction of each
    domain's target. A domain with no labelled words gets a posterior of 0, unless that is true of
    all domains. Its entire target is then unmet, and the output shrinks by its share.
    """
    argmax = array_position("posteriors", array_max("posteriors")).cast("int")
    return skew_join(
        docs.select(row_key()), _compute_rates(docs, labels, config), "key"
    ).select(
        "key.doc_id",
        "n_tokens",
        element_at(lit(list(config.weights)), argmax).alias("domain"),
        "posteriors",
        "rate",
        "copies",
        "shortfalls",
    )


def resample_by_domain(
    docs: DataFrame, labels: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return each row of `docs` unchanged, repeated `copies` times (see `compute_mixing_rates`).

    Emits a `ShortfallWarning` if a target is missed.
    """
    sampled = (
        _compute_rates(docs, labels, config).where("copies > 0").select("key", "copies")
    )
    rows = skew_join(to_keyed_rows(docs), sampled, "key")
    return rows.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _compute_rates(
    docs: DataFrame, labels: DataFrame, config: MixtureConfig
) -> DataFrame:
    domains = list(config.weights)
    labels = labels.where(col("label").isin(domains))
    labelled = join_labels(docs, labels, config.max_labelled_rows)
    model, priors = _fit_word_likelihoods(labelled, domains)
    memberships = materialize(
        _compute_posteriors(docs, model, priors, config.evidence_words)
    )
    copies = floor(col("rate") + uniform(lit(config.seed), "key"))
    return fit_rates(memberships, config).withColumn("copies", copies)


def _hash_bucket(word: Column | str) -> Column:
    return pmod(xxhash64(word), lit(NUM_WORD_BUCKETS))


def _fit_word_likelihoods(
    labelled: DataFrame, domains: Sequence[str]
) -> tuple[DataFrame, list[float]]:
    """Return the per-domain log-likelihoods of each word `bucket`, and the domain log-priors."""
    words = labelled.select(
        "label", explode_outer(extract_matches("text", WORD_PATTERN)).alias("word")
    )
    domain_cols = [f"domain_{i}" for i in range(len(domains))]
    count_exprs = (
        count_if(col("label") == d).alias(name) for name, d in zip(domain_cols, domains)
    )
    counts = materialize(
        words.dropna().groupBy(_hash_bucket("word").alias("bucket")).agg(*count_exprs)
    )
    totals = counts.groupBy().sum(*domain_cols).first()
    likelihoods = (
        log(
            (1 - _SMOOTHING) * col(name) / (total or 1) + _SMOOTHING / NUM_WORD_BUCKETS
        ).alias(name)
        for name, total in zip(domain_cols, totals)
    )
    priors = [0.0 if total or not any(totals) else float("-inf") for total in totals]
    return counts.select("bucket", *likelihoods), priors


def _compute_posteriors(
    docs: DataFrame, model: DataFrame, priors: Sequence[float], evidence_words: float
) -> DataFrame:
    """Return `key`, `n_rows`, `n_tokens` and `posteriors` for each distinct document.

    Word scores are partially aggregated before the shuffle.
    """
    domain_cols = model.columns[1:]
    texts = docs.select(row_key(), "text").select("key.*", "text")
    words = texts.select(
        "doc_id",
        "text_hash",
        posexplode_outer(extract_matches(empty_if_null("text"), WORD_PATTERN)),
    ).withColumn("bucket", when(col("col").isNotNull(), _hash_bucket("col")))
    # The model has at most `NUM_WORD_BUCKETS` rows, so it is safe to broadcast.
    grouped = words.join(broadcast(model), "bucket", "left").groupBy(
        "doc_id", "text_hash"
    )
    doc_totals = grouped.agg(
        count_if(coalesce("pos", lit(0)) == 0).alias("n_rows"),
        F.count("pos").alias("n_words"),
        *(coalesce(F.sum(name), lit(0.0)).alias(name) for name in domain_cols),
    )
    scores = (
        safe_ratio(col(name), col("n_words")) * evidence_words for name in domain_cols
    )
    logits = array(*(score + prior for score, prior in zip(scores, priors)))
    return doc_totals.select(
        struct("doc_id", "text_hash").alias("key"),
        "n_rows",
        expr("n_words DIV n_rows").alias("n_tokens"),
        let(logits, _softmax).alias("posteriors"),
    )


def _softmax(logits: Column) -> Column:
    def normalize(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return let(total, lambda divisor: transform(values, lambda x: x / divisor))

    exps = let(
        array_max(logits),
        lambda max_logit: transform(logits, lambda x: exp(x - max_logit)),
    )
    return let(exps, normalize)


def fit_rates(memberships: DataFrame, config: MixtureConfig) -> DataFrame:
    """Fit sampling rates by projected gradient descent, adding `rate` and `shortfalls` columns.

    `memberships` must be materialized and have `n_rows`, `n_tokens` and `posteriors`.

    The loss is the sum of the domains' squared errors, each divided by that domain's available
    tokens. With documents weighted by token count, its curvature is at most 1, so a step size of 1
    always descends. After each step, rates are clipped to at least 0 and at most `max_rate`, if set.

    The fit can miss a target because of that cap, `max_steps`, or posteriors that do not separate
    the domains. A `ShortfallWarning` then reports each domain's deficit or surplus.
    """
    posteriors = [col("posteriors")[i] for i in range(len(config.weights))]

    def compute_expected_tokens(df: DataFrame) -> list[float]:
        tokens = col("rate") * col("n_rows") * col("n_tokens")
        return [
            total or 0.0
            for total in df.agg(*(F.sum(tokens * p) for p in posteriors)).first()
        ]

    available = compute_expected_tokens(memberships.withColumn("rate", lit(1.0)))
    scale = config.budget * sum(available) / sum(config.weights.values())
    targets = [weight * scale for weight in config.weights.values()]
    abs_tolerance = config.tolerance * sum(targets)
    max_rate = float("inf" if config.max_rate is None else config.max_rate)
    initial_rate = float(min(config.budget, max_rate))
    rates, expected = memberships.withColumn("rate", lit(initial_rate)), [
        initial_rate * n for n in available
    ]
    for step in range(1, config.max_steps + 1):
        errors = (
            (count - target) / max(n, 1)
            for count, target, n in zip(expected, targets, available)
        )
        gradient = sign("n_tokens") * sum(
            p * error for p, error in zip(posteriors, errors)
        )
        projected = least(greatest(col("rate") - gradient, lit(0.0)), lit(max_rate))
        rates = rates.withColumn("rate", projected)
        if step % _STEPS_PER_CHECKPOINT == 0:
            rates = materialize(rates)
        previous, expected = expected, compute_expected_tokens(rates)
        residual = _max_abs_difference(
            expected, [target if n else 0 for target, n in zip(targets, available)]
        )
        if (
            residual <= abs_tolerance
            or _max_abs_difference(previous, expected) <= config.tolerance * residual
        ):
            break
    shortfalls = [
        1 - count / target if target - count > abs_tolerance else 0.0
        for count, target in zip(expected, targets)
    ]
    messages = [
        f"{name} by {shortfall:.2%}"
        for name, shortfall in zip(config.weights, shortfalls)
        if shortfall
    ]
    surpluses = (
        (name, count - target)
        for name, count, target in zip(config.weights, expected, targets)
    )
    messages += [
        f"{name} has {surplus:.0f} tokens too many"
        for name, surplus in surpluses
        if surplus > abs_tolerance
    ]
    if messages:
        warnings.warn(
            f"targets are missed: {', '.join(messages)}", ShortfallWarning, stacklevel=2
        )
    return rates.withColumn("shortfalls", lit(shortfalls))


def _max_abs_difference(left: Sequence[float], right: Sequence[float]) -> float:
    return max(abs(a - b) for a, b in zip(left, right))
