"""Queries for the membership check and repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitesunset.algorithms.joins import skew_join
from sitesunset.operators import health
from sitesunset.plans import rehearsals, repairs
from sitesunset.queries import trial


def classify_responses(spark: SparkSession, export: str) -> DataFrame:
    """Classify every captured response and write the check log."""
    return repairs.write_check_log(trial.environment(spark, export)).drop("received_at")


def reconcile_served_members(spark: SparkSession, export: str) -> DataFrame:
    """Reconcile the members reported by the membership service against the tables."""
    tables = trial.environment(spark, export).tables()
    return health.reconcile_reported_members(tables, tables["response"])


def repair_lists(spark: SparkSession, export: str) -> DataFrame:
    """Write and return the lists of unknown users and their affected sites."""
    return repairs.write_repair_lists(trial.environment(spark, export))


def remove_unknown_members(spark: SparkSession, export: str) -> DataFrame:
    """Delete all memberships of unknown users and return the deleted rows with their EIDs."""
    result = repairs.remove_unknown_members(trial.environment(spark, export)).run()
    deletion = result.changes["realm_member"]
    unknown_users = result.before["user_id_map"].join(
        deletion.keys, "user_id", "left_semi"
    )
    return skew_join(deletion.rows, unknown_users, "user_id").select(
        *deletion.before.columns, "eid"
    )


def repair_undo_round_trip(spark: SparkSession, export: str) -> DataFrame:
    """Rehearse deleting the memberships of unknown users and restoring them from the backup."""
    return rehearsals.repair_then_undo(trial.environment(spark, export))


def sites_with_unknown_members(spark: SparkSession, export: str) -> DataFrame:
    """Return all sites affected by an unknown user, even if no response for the site reports it."""
    tables = trial.environment(spark, export).tables()
    return health.sites_with_unknown_members(
        tables, health.parse_responses(tables["response"])
    )


def membership_check_coverage(spark: SparkSession, export: str) -> DataFrame:
    """Return whether each site on the check list was checked, and its latest outcome."""
    env = trial.environment(spark, export)
    classified = health.parse_responses(env.tables()["response"])
    return health.check_coverage(classified, trial.entries(env, "check"))


def sites_left_without_manager(spark: SparkSession, export: str) -> DataFrame:
    """Return the sites that would have no manager after unknown users are removed."""
    env = trial.environment(spark, export)
    tables = env.tables()
    unknown_users = health.unknown_users(
        tables["user_id_map"], health.parse_responses(tables["response"])
    )
    policy_sites = tables["site"].where(env.policy.covers_site)
    return health.sites_left_without_manager(tables, policy_sites, unknown_users)


def group_unknown_errors(spark: SparkSession, export: str) -> DataFrame:
    """The check's unknown errors by likely cause, with their reach and an example of each."""
    classified = health.parse_responses(
        trial.environment(spark, export).tables()["response"]
    )
    return health.summarize_causes(health.group_errors_by_cause(classified))
