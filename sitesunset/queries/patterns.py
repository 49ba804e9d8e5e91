"""Pattern mining and prediction queries that inform the design of the replacement platform."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sitesunset.models import migration_risk, permission_profiles, site_types, tool_sets
from sitesunset.operators import memberships
from sitesunset.operators.sites import sites_of_type
from sitesunset.queries import trial


def frequent_tool_sets(spark: SparkSession, export: str) -> DataFrame:
    """Return the tool combinations installed on at least 2% of project sites."""
    tables = trial.environment(spark, export).tables()
    return tool_sets.frequent_tool_sets(
        tables["site_tool"], sites_of_type(tables["site"])
    )


def similar_rosters(spark: SparkSession, export: str) -> DataFrame:
    """Return all pairs of sites with near-duplicate rosters, which could share one group."""
    return memberships.similar_rosters(trial.environment(spark, export).tables())


def predict_migration_failure(
    spark: SparkSession, export: str, train_before: datetime = datetime(2023, 10, 1)
) -> DataFrame:
    """Predict each site's risk of failing its first migration, training on earlier migrations."""
    env = trial.environment(spark, export)
    return migration_risk.predict_failure(
        env.tables(), env.policy.names.site_types, train_before
    )


def predict_site_type(
    spark: SparkSession, export: str, train_before: datetime = datetime(2023, 4, 1)
) -> DataFrame:
    """Predict the type of each untyped or recent site from its installed tools."""
    return site_types.predict_type(
        trial.environment(spark, export).tables(), train_before
    )


def cluster_permission_profiles(
    spark: SparkSession, export: str, profiles: int = 8
) -> DataFrame:
    """Assign each role of each site to the nearest standard permission profile."""
    env = trial.environment(spark, export)
    tables = env.tables()
    sites = tables["site"].where(env.policy.covers_site)
    return permission_profiles.cluster_roles(tables, sites, profiles)
