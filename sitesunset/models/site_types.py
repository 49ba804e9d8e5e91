"""Predict a site's type from its tools."""

from __future__ import annotations

from datetime import datetime
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    element_at,
    exp,
    explode,
    explode_outer,
    expr,
    lit,
)

from sitesunset.algorithms.joins import skew_join
from sitesunset.execution import materialize
from sitesunset.functions.times import timestamp_literal
from sitesunset.sources.schemas import Tables

LEARNED_TYPES = ("project", "specialized_projects", "course")
CONFIDENCE_DECIMALS = 6


def predict_type(
    tables: Tables, train_before: datetime, site_types: tuple[str, ...] = LEARNED_TYPES
) -> DataFrame:
    """Train on sites of `site_types` created before `train_before`; predict newer and untyped ones.

    Naive Bayes over tool registrations needs only counts, so training is a single aggregation and
    does not depend on row order. The model is a table with one row per registration.
    """
    site_type = col("site_type")
    tools_by_site = (
        tables["site_tool"]
        .groupBy("site_id")
        .agg(collect_set("registration").alias("tools"))
    )
    is_before_cutoff = col("created_on") < timestamp_literal(train_before)
    sites = tables["site"].where(site_type.isin(*site_types) | site_type.isNull())
    sites = materialize(
        sites.join(tools_by_site, "site_id", "left").select(
            "site_id",
            "site_type",
            expr("coalesce(tools, array()) AS tools"),
            (site_type.isNotNull() & is_before_cutoff).eqNullSafe(True).alias("trains"),
        )
    )
    training_df = sites.where("trains")
    scoring_df = sites.where("NOT trains")
    ranked_types = (
        training_df.groupBy("site_type").count().orderBy(desc("count"), "site_type")
    )
    class_counts = dict(ranked_types.collect()) or dict.fromkeys(site_types, 1)
    log_likelihoods = _compute_log_likelihoods(training_df, list(class_counts))

    tools = scoring_df.select(
        "site_id", "site_type", explode_outer("tools").alias("tool")
    )
    log_scores = [
        coalesce(F.sum(col("by_type")[i]), lit(0.0)) + log(count)
        for i, count in enumerate(class_counts.values())
    ]
    grouped = skew_join(tools, log_likelihoods, "tool", "left").groupBy(
        "site_id", "site_type"
    )
    max_score = array_max("scores")
    normalizer = aggregate(
        "scores", lit(0.0), lambda acc, score: acc + exp(score - max_score)
    )
    predicted_type = element_at(
        lit(list(class_counts)), array_position("scores", max_score).cast("int")
    )
    return grouped.agg(array(*log_scores).alias("scores")).select(
        "site_id",
        "site_type",
        predicted_type.alias("predicted_type"),
        F.round(1 / normalizer, CONFIDENCE_DECIMALS).alias("confidence"),
    )


def _compute_log_likelihoods(
    training_df: DataFrame, site_types: list[str]
) -> DataFrame:
    """Return each `tool` with its log-likelihoods `by_type`, using Laplace (add-one) smoothing."""
    tools = training_df.select("site_type", explode("tools").alias("tool"))
    site_counts = array(*(count_if(col("site_type") == name) for name in site_types))
    tool_counts = materialize(tools.groupBy("tool").agg(site_counts.alias("holders")))
    smoothed_counts = [col("holders")[i] + 1 for i in range(len(site_types))]
    totals = tool_counts.agg(*map(F.sum, smoothed_counts)).first()
    by_type = array(
        *(F.log(count / (total or 1)) for count, total in zip(smoothed_counts, totals))
    )
    return tool_counts.select("tool", by_type.alias("by_type"))
