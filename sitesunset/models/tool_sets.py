"""Frequent itemset mining over the tools that sites use."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_set, size, sort_array

from sitesunset.execution import materialize
from sitesunset.sources.schemas import empty_table


def frequent_tool_sets(
    site_tool: DataFrame, sites: DataFrame, min_share: Fraction = Fraction(2, 100)
) -> DataFrame:
    """Return all sets of two or more registrations with at least `min_share` support in `sites`."""
    tools_by_site = site_tool.groupBy("site_id").agg(
        collect_set("registration").alias("tools")
    )
    baskets = sites.select("site_id").join(tools_by_site, "site_id", "left")
    baskets = materialize(baskets.selectExpr("coalesce(tools, array()) AS items"))
    site_count = baskets.count()
    if site_count == 0:
        schema = "tool_set string, tool_count int, sites bigint, support double"
        return empty_table(sites.sparkSession, schema)
    # Subtract 0.5 so that floating-point error cannot drop an itemset exactly at the threshold.
    min_support = (ceil(min_share * site_count) - 0.5) / site_count
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    return itemsets.where("size(items) > 1").select(
        array_join(sort_array("items"), ",").alias("tool_set"),
        size("items").alias("tool_count"),
        col("freq").alias("sites"),
        (col("freq") / site_count).alias("support"),
    )
