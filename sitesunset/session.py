"""Spark session settings that the jobs rely on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One batch or chunk overflows the default codegen cache, and the next reuses the same classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
JOIN_SETTINGS = {
    # By default Spark optimizes a skewed join only if that adds no shuffle. One site or account can
    # make up a third of a table, so the extra shuffle is always worth the cost.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew is detected by compressed size, and rows sharing a key compress far better than others.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Avoid sorting a large table: use a shuffled hash join if the other side has small partitions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("sitesunset")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    tune_joins(spark)
    return spark


def tune_joins(spark: SparkSession) -> None:
    """Apply any `JOIN_SETTINGS` not already set on the session. They do not affect results."""
    for key, value in JOIN_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
