"""Toxicity scoring with two interpolated Kneser-Ney bigram models, for toxic and ordinary text.

Spark counts every bigram in the labelled texts. Toxic text is scarce, so two separate models would
differ mostly by sampling noise. They therefore share counts, which each scales by its own `lift`:

    P(word | history) ~ (count - DISCOUNT) * lift(bigram) + backoff * continuation * lift(word)

Singleton bigrams add their count to the history's backoff weight. An expression (a bigram, word or
stem) gets its own lifts only if the evidence makes it a toxicity marker. Otherwise a bigram backs
off to its word's lifts, a word unseen in ordinary text to its stem's, and anything else to 1.
Evidence is counted like Kneser-Ney continuations: by the distinct words preceding an expression,
and by the distinct forms of a stem. Duplicate texts thus add no evidence, and a single word adds
none to its stem.

A text's score is its per-word log-likelihood ratio, calibrated by Platt scaling on the labelled
texts. All shared terms cancel in the ratio, leaving one term per history and a table of markers,
which grows with the amount of labelled text.
"""

from __future__ import annotations

from collections.abc import Callable
from contextvars import copy_context
from math import log, log1p
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from sitesunset.algorithms.joins import skew_join
from sitesunset.execution import materialize, short_lived_intermediates
from sitesunset.llm.batches import (
    Batches,
    Texts,
    map_texts,
    offsets,
    tokenize_alphanumeric,
    splitmix64,
    iter_text_chunks,
)
from sitesunset.llm.corpus import join_labels
from sitesunset.llm.logistic import fit_platt_scaling

MAX_LABELLED_ROWS = 2_000_000
STEM_LETTERS = 5
DISCOUNT = 0.75
MIN_COUNT = 2
# Prior: one expression in 500 is a toxicity marker, which multiplies its toxic odds by 50.
MARKER_PRIOR, MARKER_ODDS = 0.002, 50.0
# Pseudo-count added to every text's length, so that one word cannot dominate a short text.
NEUTRAL_WORDS = 50
# Larger marker tables are joined instead of being collected and sent to the tasks.
MAX_RESIDENT_MARKERS = 1_000_000
# A bigram key packs the hashes of its history, its word's stem and its full word into one integer.
HISTORIES, STEMS, FORMS = 2**20, 2**24, 2**19
WORDS = STEMS * FORMS
_CLASSES = ("ordinary", "toxic")
_BIGRAM, _WORD, _HISTORY = range(3)
_FILTER_BLOCKS = 2**20
# Gains are fixed-point multiples of this unit, so that scores do not depend on summation order.
_GAIN_UNIT = 2.0**-30


class Bigrams(NamedTuple):
    """The `history` and `word` hashes at each position in a batch, and each text's word count."""

    history: np.ndarray
    word: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Bigrams:
        words = tokenize_alphanumeric(texts, STEM_LETTERS)
        word = (words.stems % STEMS * FORMS + words.hashes % FORMS).astype(np.int64)
        history_hashes = (words.hashes % (HISTORIES - 1)).astype(np.int64) + 1
        return cls(_lag_within_text(history_hashes, words.counts), word, words.counts)

    @property
    def keys(self) -> np.ndarray:
        return self.history * WORDS + self.word


class LogRatio(NamedTuple):
    """The toxic-to-ordinary log ratio of P(word | history), expressed as a sum of gains.

    The history contributes one gain. The materialized `markers` table adds a `gain` for each
    matching `expression`: the bigram, the word or its stem.
    """

    history_gains: np.ndarray
    markers: DataFrame

    def per_word(self, rows: DataFrame) -> DataFrame:
        """Replace `text` with `log_ratio`. Text is never shuffled, whatever the marker count."""
        if self.markers.count() <= MAX_RESIDENT_MARKERS:
            summed = self._scan(
                rows, self.markers, lambda keys: np.zeros(keys.shape, bool)
            )
        else:
            scanned = self._scan(
                rows, self.markers.limit(0), _build_bloom_filter(self.markers)
            )
            scanned = materialize(
                scanned.withColumn("row", monotonically_increasing_id())
            )
            matches = skew_join(
                scanned.select("row", inline("doubtful")), self.markers, "expression"
            )
            marker_gains = matches.groupBy("row").agg(F.sum("gain").alias("added"))
            summed = scanned.join(marker_gains, "row", "left")
            summed = summed.withColumn("gain", expr("gain + nvl(added, 0)"))
        log_ratio = col("gain") * _GAIN_UNIT / (col("n_words") + NEUTRAL_WORDS)
        return summed.select(*rows.drop("text").columns, log_ratio.alias("log_ratio"))

    def _scan(
        self, rows: DataFrame, in_memory_markers: DataFrame, might_contain: Callable
    ) -> DataFrame:
        (expressions, gains), history_gains = (
            _collect_as_numpy(in_memory_markers),
            self.history_gains,
        )
        # Missing expressions get index -1, which selects the appended zero.
        index, gains = pd.Index(expressions), np.append(gains, 0)

        def compute_gains(texts: Texts) -> tuple:
            history, word, n_words = bigrams = Bigrams.of(texts)
            keys = np.column_stack(
                [bigrams.keys, _word_key(word), _stem_key(word // FORMS)]
            )
            marker_gains = (
                gains[index.get_indexer(keys.ravel())].reshape(keys.shape).sum(axis=1)
            )
            bounds = offsets(n_words)
            is_candidate = might_contain(keys)
            candidates = pa.StructArray.from_arrays(
                [keys[is_candidate]], ["expression"]
            )
            candidate_lists = pa.ListArray.from_arrays(
                offsets(is_candidate.sum(axis=1))[bounds], candidates
            )
            return (
                n_words,
                np.diff(offsets(marker_gains + history_gains[history])[bounds]),
                candidate_lists,
            )

        schema = "n_words long, gain long, doubtful array<struct<expression: long>>"
        return map_texts(rows, compute_gains, schema)


class ToxicityModel(NamedTuple):
    log_ratio: LogRatio
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, the per-word `log_ratio` and a `score` from 0 to 1 for each row.

        Null texts and texts without words have a log ratio of 0. Duplicate texts keep their rows
        and get the same score. Other columns are ignored, and empty input gives empty output.
        """
        log_ratios = self.log_ratio.per_word(docs.select("doc_id", "text"))
        logit = self.slope * col("log_ratio") + self.intercept
        return log_ratios.withColumn("score", 1 / (1 + exp(-logit)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled_rows: int = MAX_LABELLED_ROWS
) -> ToxicityModel:
    """Fit a toxicity model on the full text of at most `max_labelled_rows` documents.

    `labels` has `doc_id` and `label`, 1 for toxic and 0 for ordinary. Null labels are ignored, and
    conflicting labels resolve to toxic. If either class has no words, all texts get the same score.
    """
    labelled = join_labels(docs, labels, max_labelled_rows)
    labelled = labelled.selectExpr("label = 1 AS toxic", "text")
    outer_context = copy_context()
    with short_lived_intermediates():
        history_gains, markers = _estimate_gains(
            materialize(_aggregate_counts(count_labelled_bigrams(labelled)))
        )
        # The marker table is part of the model, so it must outlive this block.
        log_ratio = LogRatio(history_gains, outer_context.run(materialize, markers))
        histogram = (
            log_ratio.per_word(labelled)
            .groupBy(F.round("log_ratio", 3), "toxic")
            .count()
        )
        return ToxicityModel(log_ratio, *fit_platt_scaling(histogram.collect()))


def count_labelled_bigrams(labelled: DataFrame) -> DataFrame:
    """Count the `ordinary` and `toxic` occurrences and distinct toxic `contexts` per `bigram`."""

    def count_ordinary_bigrams(batches: Batches) -> Batches:
        for _, texts in iter_text_chunks(batches):
            keys_and_counts = np.unique(Bigrams.of(texts).keys, return_counts=True)
            yield pa.record_batch(list(keys_and_counts), ["bigram", "ordinary"])

    def extract_toxic_contexts(batches: Batches) -> Batches:
        for _, texts in iter_text_chunks(batches):
            bigrams = Bigrams.of(texts)
            contexts = _lag_within_text(bigrams.history, bigrams.n_words)
            yield pa.record_batch([bigrams.keys, contexts], ["bigram", "context"])

    ordinary_counts = labelled.where("NOT toxic").mapInArrow(
        count_ordinary_bigrams, "bigram long, ordinary long"
    )
    toxic_contexts = labelled.where("toxic").mapInArrow(
        extract_toxic_contexts, "bigram long, context long"
    )
    toxic_contexts = toxic_contexts.groupBy("bigram", "context").count()
    combined = ordinary_counts.selectExpr("*", "0L AS toxic", "0L AS contexts")
    combined = combined.union(toxic_contexts.selectExpr("bigram", "0L", "count", "1L"))
    return combined.groupBy("bigram").sum(*combined.columns[1:]).toDF(*combined.columns)


def _aggregate_counts(bigrams: DataFrame) -> DataFrame:
    """Aggregate repeated-bigram counts, word continuation counts and history totals.

    Most bigrams are singletons. They contribute to the last two but need no row of their own.
    """
    bigram_counts = bigrams.withColumn("count", col("ordinary") + col("toxic"))
    is_repeated = f"count >= {MIN_COUNT}"
    levels = (
        f"IF({is_repeated}, {_BIGRAM}, NULL), bigram, ordinary, contexts, count",
        f"{_WORD}, bigram % {WORDS}, least(ordinary, 1), least(toxic, 1), 1L",
        f"{_HISTORY}, bigram DIV {WORDS}, IF({is_repeated}, 0, count), bigint({is_repeated}), count",
    )
    rows = bigram_counts.selectExpr(
        f"stack(3, {', '.join(levels)}) AS (level, key, a, b, c)"
    ).dropna()
    return rows.groupBy("level", "key").sum("a", "b", "c").toDF(*rows.columns)


def _estimate_gains(counts: DataFrame) -> tuple[np.ndarray, DataFrame]:
    """Return the per-history gains and the table of marker gains."""

    def select_level(level: int, *column_names: str) -> DataFrame:
        return counts.where(col("level") == level).drop("level").toDF(*column_names)

    words = select_level(_WORD, "word", *_CLASSES, "types")
    words = words.withColumn("stem", expr(f"word DIV {FORMS}"))
    bigrams = select_level(_BIGRAM, "bigram", *_CLASSES, "count")
    bigrams = bigrams.selectExpr(
        "*", f"bigram % {WORDS} AS word", f"bigram DIV {WORDS} AS history"
    )
    histories = select_level(_HISTORY, "history", "singles", "repeated", "seen")
    histories = histories.withColumn(
        "backoff", col("singles") + DISCOUNT * col("repeated")
    )
    totals = words.agg(count("*"), *map(F.sum, (*_CLASSES, "types"))).first()
    n_words, n_ordinary, n_toxic, n_types = (total or 0 for total in totals)
    estimator = _LiftEstimator(n_toxic / (n_ordinary + n_toxic) if n_ordinary else 1.0)
    # Spread the discounted continuation mass uniformly over all possible word hashes.
    unseen_prob = DISCOUNT * n_words / max(n_types, 1) / WORDS
    continuation_prob = (col("types") - DISCOUNT) / n_types + unseen_prob

    stems, lifted_words = _compute_word_lifts(words, estimator)
    lifted_masses = [
        lifted_words.select(
            continuation_prob.alias("mass"), col("word_lift").alias("lift")
        ),
        stems.select((FORMS - col("forms")) * unseen_prob, "stem_lift"),
    ]
    added_mass = (
        lifted_masses[0]
        .union(lifted_masses[1])
        .agg(*_sum_added_mass(col("mass")))
        .fillna(0)
        .first()
    )

    with_word_lifts = skew_join(
        bigrams, lifted_words.select("word", "word_lift"), "word", "left"
    )
    lifted_bigrams = with_word_lifts.where(
        estimator.marks | col("word_lift").isNotNull()
    )
    lifted_bigrams = lifted_bigrams.withColumn(
        "word_lift", _coalesce_lifts("word_lift")
    )
    lifted_bigrams = materialize(
        lifted_bigrams.withColumn("lift", estimator.lift(col("word_lift")))
    )

    marker_bigrams = materialize(lifted_bigrams.where(estimator.marks))
    marker_bigrams = skew_join(marker_bigrams, words.select("word", "types"), "word")
    backoff_mass = col("backoff") * continuation_prob
    interpolated = _per_class_struct(
        lambda label: (col("count") - DISCOUNT)
        * col("lift")[label]
        / col("word_lift")[label]
        + backoff_mass
    )
    gain_dfs = [
        skew_join(marker_bigrams, histories, "history").select(
            "bigram", _quantize_log_ratio(interpolated)
        ),
        lifted_words.select(
            _word_key(col("word")),
            _quantize_log_ratio("word_lift") - _quantize_log_ratio("stem_lift"),
        ),
        stems.select(_stem_key(col("stem")), _quantize_log_ratio("stem_lift")),
    ]
    markers = (
        gain_dfs[0].union(gain_dfs[1]).union(gain_dfs[2]).toDF("expression", "gain")
    )
    return _compute_history_gains(histories, lifted_bigrams, added_mass), markers.where(
        "gain != 0"
    )


class _LiftEstimator(NamedTuple):
    """Estimates lifts from the `ordinary` and `toxic` columns, given the overall toxic `share`."""

    share: float

    @property
    def log_odds(self) -> Column:
        log_normalizer = (col("ordinary") + col("toxic")) * log1p(
            self.share * (MARKER_ODDS - 1)
        )
        return col("toxic") * log(MARKER_ODDS) - log_normalizer + log(MARKER_PRIOR)

    @property
    def marks(self) -> Column:
        return self.log_odds > 0

    def lift(self, fallback: Column) -> Column:
        """Blend a marker's observed lift with `fallback` by its posterior; else use `fallback`."""
        posterior = when(self.marks, 1 / (1 + exp(-self.log_odds))).otherwise(0)
        shares = {"ordinary": max(1 - self.share, 1e-9), "toxic": max(self.share, 1e-9)}
        smoothed_total = col("ordinary") + col("toxic") + 1
        return _per_class_struct(
            lambda label: posterior * (col(label) / shares[label] + 1) / smoothed_total
            + (1 - posterior) * fallback[label]
        )


def _compute_word_lifts(
    words: DataFrame, estimator: _LiftEstimator
) -> tuple[DataFrame, DataFrame]:
    """Return lifts for the marker stems, and for words that are markers or have a marker stem."""
    form_counts = (count_if(col(label) > 0).alias(label) for label in _CLASSES)
    stems = (
        words.groupBy("stem")
        .agg(*form_counts, count("*").alias("forms"))
        .where(estimator.marks)
    )
    stems = materialize(
        stems.select(
            "stem", "forms", estimator.lift(_coalesce_lifts()).alias("stem_lift")
        )
    )
    words = skew_join(words, stems, "stem", "left")
    fallback = _coalesce_lifts(when(col("ordinary") == 0, col("stem_lift")))
    lifts = {
        "word_lift": estimator.lift(fallback),
        "stem_lift": _coalesce_lifts("stem_lift"),
    }
    lifted_words = words.where(estimator.marks | col("forms").isNotNull()).withColumns(
        lifts
    )
    return stems, materialize(lifted_words)


def _compute_history_gains(
    histories: DataFrame, lifted_bigrams: DataFrame, added: tuple
) -> np.ndarray:
    """Compute history gains from the models' normalizers. `added` is the word lifts' extra mass."""
    history, *counts = _collect_as_numpy(histories.select("history", "seen", "backoff"))
    seen, backoff = totals = np.ones((2, HISTORIES))
    totals[:, history] = counts
    normalizers = seen + np.outer(added, backoff)
    history, *bigram_mass = _collect_as_numpy(
        lifted_bigrams.groupBy("history").agg(*_sum_added_mass(col("count") - DISCOUNT))
    )
    normalizers[:, history] += bigram_mass
    return np.rint(np.log(normalizers[0] / normalizers[1]) / _GAIN_UNIT).astype(
        np.int64
    )


def _sum_added_mass(mass: Column) -> list[Column]:
    return [F.sum(mass * (col("lift")[label] - 1)).alias(label) for label in _CLASSES]


def _per_class_struct(build_field: Callable[[str], Column]) -> Column:
    return struct(*(build_field(label).alias(label) for label in _CLASSES))


def _coalesce_lifts(*lifts: Column | str) -> Column:
    return coalesce(*lifts, _per_class_struct(lambda label: lit(1.0)))


def _quantize_log_ratio(lift: Column | str) -> Column:
    lift = col(lift) if isinstance(lift, str) else lift
    return F.round(F.log(lift["toxic"] / lift["ordinary"]) / _GAIN_UNIT).cast("long")


def _word_key(word: np.ndarray | Column) -> np.ndarray | Column:
    """Return a word's expression key. Words are just below 0, stems below them, bigrams from 0 up."""
    return -1 - word


def _stem_key(stem: np.ndarray | Column) -> np.ndarray | Column:
    return -1 - WORDS - stem


def _build_bloom_filter(markers: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a fixed-size Bloom filter. False positives add shuffle but do not affect scores."""

    def hash_to_block_bits(expressions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = splitmix64(expressions.view(np.uint64)).view(np.int64)
        bits = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63) | 1 << (hashes >> 12 & 63)
        return (hashes >> 18) % _FILTER_BLOCKS, bits

    def hash_markers(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                list(hash_to_block_bits(batch["expression"].to_numpy())),
                ["block", "bits"],
            )

    def might_contain(expressions: np.ndarray) -> np.ndarray:
        block, bits = hash_to_block_bits(expressions)
        return blocks[block] & bits == bits

    marker_bits = markers.mapInArrow(hash_markers, "block long, bits long")
    block_indices, set_bits = _collect_as_numpy(
        marker_bits.groupBy("block").agg(bit_or("bits"))
    )
    blocks = np.zeros(_FILTER_BLOCKS, np.int64)
    blocks[block_indices] = set_bits
    return might_contain


def _lag_within_text(values: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Lag `values` by one position within each text, using 0 for the first position."""
    shifted = np.roll(values, 1)
    shifted[offsets(n_words)[:-1][n_words > 0]] = 0
    return shifted


def _collect_as_numpy(rows: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in rows.toArrow().columns]
