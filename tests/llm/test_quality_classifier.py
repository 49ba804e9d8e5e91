import numpy as np
import pytest

from sitesunset.llm import quality_classifier
from sitesunset.llm.quality_classifier import (
    Loss,
    LossTerms,
    fit_quality_model,
    measure,
    non_negative_risk,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import bag


def text(doc_id):
    """Generate a document's text, corrupting three in every ten, each with a different defect."""
    clean = generate_text(doc_id, 40 + doc_id % 150)
    corrupted = [
        clean.replace(" ", "### "),
        clean.upper().replace(" ", "!! "),
        clean[:30] * 20,
    ]
    return corrupted[doc_id % 10] if doc_id % 10 < 3 else clean


def test_estimates_prior_and_detects_low_quality_without_negative_labels(spark):
    docs = documents(spark, [(n, text(n)) for n in range(1_500)] + EDGE_CASE_ROWS)
    model = fit_quality_model(
        measure(docs, docs.where("doc_id < 600 AND doc_id % 10 >= 3"))
    )

    holdout_df = documents(spark, [(n, text(n)) for n in range(2_000, 2_400)])
    scored = model.score(measure(holdout_df)).toPandas()
    edge_cases = model.score(measure(documents(spark, EDGE_CASE_ROWS))).toPandas()

    assert model.prior == pytest.approx(0.7, abs=0.03)
    assert ((scored.score >= 0.3) == (scored.doc_id % 10 >= 3)).mean() >= 0.99
    assert (
        len(edge_cases) == len(EDGE_CASE_ROWS) and edge_cases.score.between(0, 1).all()
    )
    assert edge_cases[edge_cases.doc_id.isin([9001, 9002])].score.nunique() == 1


def test_fit_reaches_local_minimum_and_warns_if_not_converged(spark, monkeypatch):
    docs = documents(spark, [(n, text(n)) for n in range(300)])
    features_df = measure(docs, docs.where("doc_id < 150 AND doc_id % 10 >= 3"))
    features_pdf = features_df.toPandas()
    features = np.stack(features_pdf.features).astype(float)
    is_trusted = features_pdf.trusted.to_numpy()

    def compute_risk(weights):
        positive_loss, negative_loss = (
            np.log1p(np.exp(sign * features @ weights)) for sign in (-1, 1)
        )
        l2_penalty = (
            (2e-5 + 0.1 / is_trusted.sum())
            * (weights @ weights - 0.99 * weights[0] ** 2)
            / 2
        )
        negative_risk = negative_loss.mean() - 0.7 * negative_loss[is_trusted].mean()
        return (
            0.7 * positive_loss[is_trusted].mean() + max(negative_risk, 0) + l2_penalty
        )

    fitted = fit_quality_model(features_df, prior=0.7).weights
    directions = np.random.default_rng(0).normal(size=(300, len(fitted)))
    assert (
        compute_risk(fitted)
        < min(
            compute_risk(fitted + step * d) for d in directions for step in (0.01, 0.2)
        )
        + 1e-3
    )
    monkeypatch.setattr(quality_classifier, "MAX_STEPS", 2)
    with pytest.warns(quality_classifier.ConvergenceWarning):
        assert compute_risk(
            fit_quality_model(features_df, prior=0.7).weights
        ) > compute_risk(fitted)


def test_negative_risk_estimate_is_clamped_and_excluded_from_step():
    def make_loss(value, gradient, hessian=1.0):
        return Loss(value, np.array([gradient]), np.array([[hessian]]))

    overfitted = LossTerms(
        make_loss(0.2, 0.1),
        make_loss(9.0, 0.0),
        make_loss(1.0, 0.3),
        make_loss(0.0, 0.0, 0.0),
    )
    risk, step = non_negative_risk(overfitted, prior=0.5)
    assert (risk, *step) == pytest.approx((0.1, -0.1))


def test_scores_are_constant_without_trusted_documents(spark):
    for rows in ([], EDGE_CASE_ROWS[:4]):
        features_df = measure(documents(spark, rows))
        assert bag(fit_quality_model(features_df).score(features_df)) == bag(
            (n, 0.5) for n, _ in rows
        )
