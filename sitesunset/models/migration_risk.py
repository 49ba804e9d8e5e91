"""Predict which sites are likely to fail their first migration."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, lit, struct

from sitesunset.algorithms.joins import join_totals
from sitesunset.execution import materialize
from sitesunset.functions.times import timestamp_literal
from sitesunset.operators.inventory import (
    TOOL_FAMILIES,
    compute_site_footprints,
    compute_tool_flags,
)
from sitesunset.operators.sites import sites_of_type
from sitesunset.sources.schemas import Tables

REGULARIZATION = 0.03
# Floating-point sums across partitions vary between runs, so round scores well above that noise.
SCORE_DECIMALS = 6

# Storage size is included at three scales, so the model can learn the threshold where it matters.
SIZE_FEATURES = (
    "log1p(member_rows)",
    "log1p(files)",
    "log1p(mails)",
    "log1p(resource_bytes / 1e4)",
    "log1p(resource_bytes / 1e6)",
    "log1p(resource_bytes / 1e8)",
)


def predict_failure(
    tables: Tables, site_types: tuple[str, ...], train_before: datetime
) -> DataFrame:
    """Train on the sites whose first result precedes `train_before`, and score all others.

    The logistic regression uses a site's type, tools and size as features, but no migration data.
    `actual_failed` is the observed outcome for a scored site that has since been attempted.
    """
    sites = _build_features(tables, site_types).join(
        _get_first_results(tables), "site_id", "left"
    )
    is_training = (col("result_time") < timestamp_literal(train_before)).eqNullSafe(
        True
    )
    sites = materialize(sites.withColumn("trains", is_training))
    sites = sites.withColumns(
        {
            "features": array_to_vector("features"),
            "label": col("actual_failed").cast("double"),
        }
    )
    training_df = sites.where("trains")
    scoring_df = sites.where("NOT trains")
    failure_rate = training_df.agg(avg("label")).first()[0]
    if failure_rate in (None, 0, 1):
        risk = lit(0.5 if failure_rate is None else failure_rate)
    else:
        # With so few features, Newton's method needs far fewer passes than gradient descent.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=REGULARIZATION
        )
        scoring_df = estimator.fit(training_df).transform(scoring_df)
        risk = F.round("prediction", SCORE_DECIMALS)
    return scoring_df.select("site_id", "actual_failed", risk.alias("failure_risk"))


def _get_first_results(tables: Tables) -> DataFrame:
    results = tables["migration"].where(
        "status IN ('ok', 'failed') AND record_time IS NOT NULL"
    )
    first_result = F.min(struct("record_time", "record_id", "status"))
    return results.groupBy("site_id").agg(
        first_result["record_time"].alias("result_time"),
        (first_result["status"] == "failed").alias("actual_failed"),
    )


def _build_features(tables: Tables, site_types: tuple[str, ...]) -> DataFrame:
    sites = sites_of_type(tables["site"], site_types)
    sites = join_totals(sites, compute_site_footprints(tables), "site_id")
    sites = sites.join(compute_tool_flags(tables["site_tool"]), "site_id", "left")
    features = [
        *((col("site_type") == site_type).cast("double") for site_type in site_types),
        *(expr(f"IF({family}, 1D, 0D)") for family in TOOL_FAMILIES),
        *map(expr, SIZE_FEATURES),
    ]
    return sites.select("site_id", array(*features).alias("features"))
