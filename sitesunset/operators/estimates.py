"""Approximate statistics for planning, computed in one or two passes with fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from sitesunset.algorithms.heavy_hitters import find_heavy_hitters
from sitesunset.algorithms.joins import skew_join, union_by_name, union_with_label
from sitesunset.execution import prepare_for_join
from sitesunset.sources.schemas import Tables

# 2**14 registers give a standard error below 1%.
HLL_LOG_REGISTERS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def estimate_distinct_users(site_user: DataFrame, sites: DataFrame) -> DataFrame:
    """Count `sites` and estimate their distinct users, per site type and overall (`all`).

    The total merges the per-type HyperLogLog sketches, so counting never shuffles user ids.
    """
    sites = prepare_for_join(sites.select("site_type", "site_id"))
    users = skew_join(site_user, sites, "site_id").select("site_type", "user_id")
    per_type = (
        union_by_name([sites, users])
        .groupBy("site_type")
        .agg(
            count("site_id").alias("sites"),
            hll_sketch_agg("user_id", HLL_LOG_REGISTERS).alias("users"),
        )
    )
    overall = per_type.select(lit("all"), F.sum("sites"), hll_union_agg("users"))
    estimate = hll_sketch_estimate("users").alias("approx_users")
    return per_type.union(overall).select("site_type", "sites", estimate).fillna(0)


def estimate_file_size_percentiles(
    tables: Tables, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate file size percentiles per site type."""
    files = tables["site_resource"].select("site_id", "size_bytes").dropna()
    sites = tables["site"].select("site_id", "site_type").dropna()
    sizes = percentile_approx(
        "size_bytes", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "sizes"))
    return (
        skew_join(files, sites, "site_id")
        .groupBy("site_type")
        .agg(count("*").alias("file_count"), sizes.alias("sizes"))
        .select(
            "site_type", "file_count", by_percentile.alias("percentile", "approx_bytes")
        )
        .select("site_type", "percentile", "file_count", "approx_bytes")
    )


def find_membership_hotspots(
    realm_member: DataFrame, min_share: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Return the realms and users that account for at least `min_share` of all membership rows."""

    def find_hot_keys(column: str) -> DataFrame:
        return find_heavy_hitters(realm_member, column, min_share).selectExpr(
            f"CAST({column} AS STRING) AS key_value", "row_count AS approx_rows"
        )

    return union_with_label(
        "key_kind", realm=find_hot_keys("realm_key"), user=find_hot_keys("user_id")
    )
