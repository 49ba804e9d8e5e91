"""Queries for access reviews and for the impact of a batch read-only run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitesunset.operators import access, estimates
from sitesunset.plans import read_only
from sitesunset.queries import trial


def policy_keys(spark: SparkSession, export: str) -> DataFrame:
    """Return the policy's role and function names with their resolved keys and grant counts."""
    env = trial.environment(spark, export)
    return access.policy_keys(env.tables(), env.policy)


def policy_grant_matrix(spark: SparkSession, export: str) -> DataFrame:
    """Count the target sites with and without a grant for each policy role and function pair."""
    env = trial.environment(spark, export)
    return access.policy_grant_matrix(env.tables(), env.policy, trial.targets(env))


def policy_gaps(spark: SparkSession, export: str) -> DataFrame:
    """Return the roles outside the policy that would keep write access after a batch run, by realm."""
    env = trial.environment(spark, export)
    return access.policy_gaps(env.tables(), env.policy, trial.targets(env))


def exempt_site_collateral(spark: SparkSession, export: str) -> DataFrame:
    """Return exempt sites a batch run would affect because their realm ID contains a target ID."""
    env = trial.environment(spark, export)
    return access.exempt_site_collateral(
        env.tables(), env.policy, trial.entries(env, "exempt")
    )


def lock_collateral(spark: SparkSession, export: str) -> DataFrame:
    """Return realms the lock list matches only because a listed ID is a prefix of a longer ID."""
    env = trial.environment(spark, export)
    return access.lock_collateral(env.tables(), env.policy, trial.entries(env, "lock"))


def users_losing_write_access(spark: SparkSession, export: str) -> DataFrame:
    """Count the write permissions each user would lose in a batch run."""
    env = trial.environment(spark, export)
    changes = read_only.revoke_by_type(env, trial.entries(env, "exempt")).preview()
    return access.find_users_losing_access(
        env.tables(), env.policy, changes["realm_grant"].keys
    )


def approx_affected_users(spark: SparkSession, export: str) -> DataFrame:
    """Estimate the number of distinct users in the target sites, per site type and overall."""
    env = trial.environment(spark, export)
    return estimates.estimate_distinct_users(
        env.tables()["site_user"], trial.targets(env)
    )


def effective_permissions(spark: SparkSession, export: str) -> DataFrame:
    """Count the total and write functions granted to each active member in each site."""
    env = trial.environment(spark, export)
    return access.effective_permissions(env.tables(), env.policy)


def read_only_compliance(spark: SparkSession, export: str) -> DataFrame:
    """Compare each site's logged read-only status with its actual write grants."""
    env = trial.environment(spark, export)
    return access.read_only_compliance(env.tables(), env.policy, env.action_log())
