import numpy as np
import pytest

from sitesunset.llm.mixing import (
    MixtureConfig,
    fit_rates,
    resample_by_domain,
    compute_mixing_rates,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import bag, make_df

SUFFIXES = {"web": "", "code": "x", "news": "o"}
DOMAINS = ["web"] * 420 + ["code"] * 120 + ["news"] * 60
ROWS = [
    (n, generate_text(n, 30 + n % 50, SUFFIXES[domain]))
    for n, domain in enumerate(DOMAINS)
]
MIXTURE = MixtureConfig({"web": 4, "code": 3, "news": 3})


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, label string", rows)


@pytest.fixture
def labels(spark):
    return make_labels_df(
        spark, [*list(enumerate(DOMAINS))[::2], (1, "other"), (3, None)]
    )


def tokens_per_domain(rates):
    return (rates.rate * rates.n_tokens).to_numpy() @ np.stack(rates.posteriors)


def test_expected_token_counts_match_targets(spark, labels):
    mixed_domain_row = (
        600,
        f"{generate_text('a', 200)} {generate_text('a', 200, 'x')}",
    )
    rates = compute_mixing_rates(
        documents(spark, [*ROWS, mixed_domain_row]), labels, MIXTURE
    ).toPandas()
    rates = rates.sort_values("doc_id")

    assert rates.domain.tolist()[:-1] == DOMAINS
    assert min(rates.posteriors.iloc[-1][:2]) > 0.2
    assert tokens_per_domain(rates) / rates.n_tokens.sum() == pytest.approx(
        [0.4, 0.3, 0.3], abs=1e-3
    )
    assert ((rates.copies - rates.rate).abs() < 1).all()
    assert (rates.copies * rates.n_tokens).sum() == pytest.approx(
        rates.n_tokens.sum(), rel=0.06
    )


def test_missing_domain_reports_full_shortfall_without_affecting_others(spark, labels):
    docs = documents(spark, [*ROWS, (600, "words that no label covers")])
    with pytest.warns(UserWarning, match="missed: books by 100.00%$"):
        rates = compute_mixing_rates(
            docs, labels, MixtureConfig({**MIXTURE.weights, "books": 2.5})
        ).toPandas()

    token_shares = tokens_per_domain(rates) / rates.n_tokens.sum()
    assert token_shares == pytest.approx([0.32, 0.24, 0.24, 0], abs=1e-3)
    assert list(rates.shortfalls[0]) == [0, 0, 0, 1] and rates.rate.max() < 3


def test_rates_match_bounded_least_squares_optimum(spark):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([1, 0.4, 0.2], 80)
    tokens = rng.integers(1, 99, 80)
    rows = [(1, int(n), posterior.tolist()) for n, posterior in zip(tokens, posteriors)]
    df = spark.createDataFrame(
        rows, "n_rows long, n_tokens long, posteriors array<double>"
    )
    mixture = MixtureConfig({"a": 0, "b": 1, "c": 3}, max_rate=2)

    with pytest.warns(UserWarning, match="c by .*%, a has .* tokens too many"):
        rates = fit_rates(df.cache(), mixture).toPandas()

    available = tokens @ posteriors
    targets = tokens.sum() * np.array([0, 0.25, 0.75])
    coeffs = tokens[:, None] * posteriors / np.sqrt(available)
    optimal_rates = np.ones(80)
    for i in list(range(80)) * 300:
        residual = optimal_rates @ coeffs - targets / np.sqrt(available)
        optimal_rates[i] = np.clip(
            optimal_rates[i] - residual @ coeffs[i] / (coeffs[i] @ coeffs[i]), 0, 2
        )
    assert (rates.rate.min(), rates.rate.max()) == (0, 2)
    assert tokens_per_domain(rates) == pytest.approx(
        (optimal_rates * tokens) @ posteriors, rel=0.02
    )


def make_skewed_corpus(spark, smoothing=0.0):
    """Build a corpus with a 96/2/2% token split across three domains, plus one empty document."""
    posteriors = np.eye(3) * (1 - 3 * smoothing) + smoothing
    rows = [
        (1, n, posterior.tolist())
        for n, posterior in zip((9_600, 200, 200), posteriors)
    ]
    schema = "n_rows long, n_tokens long, posteriors array<double>"
    return spark.createDataFrame([*rows, (1, 0, [1 / 3] * 3)], schema).cache()


@pytest.mark.filterwarnings("error:targets are missed")
def test_upsamples_rare_domains_to_meet_targets(spark):
    rates = fit_rates(make_skewed_corpus(spark), MIXTURE).toPandas()

    assert tokens_per_domain(rates) == pytest.approx([4_000, 3_000, 3_000])
    assert rates.rate[rates.n_tokens == 0].tolist() == [1]
    assert not np.stack(rates.shortfalls).any()


@pytest.mark.parametrize(
    ("bound", "blur"), [({"max_rate": 4}, 0), ({"max_steps": 1}, 0.02)]
)
def test_reports_per_domain_shortfalls_when_targets_are_missed(spark, bound, blur):
    with pytest.warns(UserWarning, match="missed: code by .*%, news by .*%"):
        rates = fit_rates(
            make_skewed_corpus(spark, blur), MixtureConfig(MIXTURE.weights, **bound)
        ).toPandas()

    expected_shortfalls = np.maximum(
        1 - tokens_per_domain(rates) / [4_000, 3_000, 3_000], 0
    )
    assert (
        list(rates.shortfalls[0]) == pytest.approx(expected_shortfalls)
        and expected_shortfalls[1] > 0.1
    )


def test_resamples_edge_case_rows_by_rate_without_modifying_them(spark, labels):
    docs = documents(spark, ROWS[::6] + EDGE_CASE_ROWS)
    rates = compute_mixing_rates(docs, labels, MIXTURE).collect()
    resampled_df = resample_by_domain(docs, labels, MIXTURE)

    assert bag(row.doc_id for row in rates) == bag(docs.select("doc_id"))
    assert [row.posteriors for row in rates if row.doc_id == 9001] == [
        pytest.approx([1 / 3] * 3)
    ]
    assert {row.n_tokens for row in rates if row.doc_id == 9007} == {80}
    assert resampled_df.columns == docs.columns and set(bag(resampled_df)) <= set(
        bag(docs)
    )
    assert bag(resampled_df.select("doc_id")) == bag(
        r.doc_id for r in rates for _ in range(r.copies)
    )


def test_handles_empty_inputs_and_rejects_negative_weights(spark, labels):
    assert resample_by_domain(documents(spark, []), labels, MIXTURE).count() == 0
    unlabelled_df = compute_mixing_rates(
        documents(spark, ROWS[:3]), make_labels_df(spark, []), MIXTURE
    )
    assert bag(unlabelled_df.select("domain", "rate")) == bag([("web", 1.0)] * 3)
    with pytest.raises(ValueError):
        MixtureConfig({"web": 2, "code": -1})
