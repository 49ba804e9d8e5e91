"""Queries for purging, restoring and validating memberships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitesunset.algorithms.joins import union_with_label
from sitesunset.operators import estimates, memberships
from sitesunset.plans import members, rehearsals, reports, retirement
from sitesunset.queries import trial
from sitesunset.sources.schemas import ARCHIVES


def purge_members(spark: SparkSession, export: str) -> DataFrame:
    """Purge the sites on the purge list and return all logged, archived or unpublished rows."""
    env = trial.environment_from_files(spark, export, "purge")
    result = members.purge(env, trial.list_file_path(env, "purge")).run()
    archived_dfs = {name: result.after.appended(name) for name in ARCHIVES}
    return union_with_label(
        "target",
        action_log=result.after.appended(env.log.table),
        site=result.changes["site"].rows.select("site_id"),
        **archived_dfs,
    ).select(
        "target",
        "site_id",
        "realm_key",
        "user_id",
        "role_key",
        "role_name",
        "permission",
        "active",
        "provided",
    )


def restore_members(spark: SparkSession, export: str) -> DataFrame:
    """Undo the purge of the sites on the undo list and return the inserted rows."""
    env = trial.environment_from_files(spark, export, "undo")
    updated_tables = (
        members.undo_purge(env, trial.list_file_path(env, "undo")).run().after
    )
    inserted_dfs = {
        name: updated_tables.appended(name) for name in ("site_user", "realm_member")
    }
    return union_with_label("target", **inserted_dfs).select(
        "target",
        "site_id",
        "realm_key",
        "user_id",
        "permission",
        "role_key",
        "active",
        "provided",
    )


def undo_readiness(spark: SparkSession, export: str) -> DataFrame:
    """Count the archived and restorable rows for each site on the undo list."""
    env = trial.environment(spark, export)
    return memberships.undo_readiness(env.tables(), trial.entries(env, "undo"))


def verify_purge(spark: SparkSession, export: str) -> DataFrame:
    """Report sites on the verify list that still have users or memberships, or are published."""
    env = trial.environment_from_files(spark, export, "verify")
    return members.verify_purge(env, trial.list_file_path(env, "verify"))


def purge_collateral(spark: SparkSession, export: str) -> DataFrame:
    """Find unlisted sites that would lose their members because a listed ID prefixes their ID."""
    env = trial.environment(spark, export)
    return memberships.purge_collateral(env.tables(), trial.entries(env, "purge"))


def purge_compliance(spark: SparkSession, export: str) -> DataFrame:
    """Report remaining users, memberships and publication state for sites logged as purged."""
    env = trial.environment(spark, export)
    return memberships.purge_compliance(env.tables(), env.action_log())


def export_site_rosters(spark: SparkSession, export: str) -> DataFrame:
    """Write and return the active members of all project sites, by login name and role."""
    return reports.write_rosters(trial.environment(spark, export))


def cap_memberships(
    spark: SparkSession, export: str, max_sites: int = memberships.DEFAULT_CAP
) -> DataFrame:
    """Limit users on the capped list to `max_sites` project sites and summarize what remains."""
    env = trial.environment(spark, export)
    users_df = trial.entries(env, "capped")
    result = members.cap(env, users_df, max_sites).run()
    dropped_df = (
        result.changes["realm_member"].rows.select("realm_key", "user_id").distinct()
    )
    return memberships.summarize_cap(users_df, result.after["realm_member"], dropped_df)


def membership_mismatches(spark: SparkSession, export: str) -> DataFrame:
    """Return the mismatches between the `site_user` and `realm_member` tables."""
    return memberships.mismatches(trial.environment(spark, export).tables())


def resync_site_users(spark: SparkSession, export: str) -> DataFrame:
    """Sync `site_user` with realm memberships and return the deleted and inserted rows."""
    result = members.resync_site_users(trial.environment(spark, export)).run()
    deleted_df = result.changes["site_user"].delete.rows
    return union_with_label(
        "change", deleted=deleted_df, inserted=result.after.appended("site_user")
    )


def approx_membership_hotspots(spark: SparkSession, export: str) -> DataFrame:
    """Find the realms and users that account for at least 0.5% of all memberships."""
    return estimates.find_membership_hotspots(
        trial.environment(spark, export).tables()["realm_member"]
    )


def retire_requested_sites(spark: SparkSession, export: str) -> DataFrame:
    """Lock, purge and verify the migrated sites that are flagged for deletion."""
    env = trial.environment(spark, export)
    result = retirement.retire_requested_sites(env, trial.entries(env, "exempt")).run()
    return retirement.retirement_summary(env, result)


def resume_member_purge(spark: SparkSession, export: str) -> DataFrame:
    """Simulate a batched purge that is interrupted during the second batch and then resumed."""
    env = trial.environment(spark, export)
    return rehearsals.stop_and_resume_purge(env, trial.entries(env, "purge"))


def withdraw_unrequested_sites(spark: SparkSession, export: str) -> DataFrame:
    """Simulate interrupting a purge and resuming it for only the sites with a deletion request."""
    env = trial.environment(spark, export)
    return rehearsals.purge_only_requested_sites(env, trial.entries(env, "purge"))


def purge_undo_round_trip(spark: SparkSession, export: str) -> DataFrame:
    """Simulate two purge/undo cycles on the same sites to show that all members are restored."""
    env = trial.environment(spark, export)
    return rehearsals.purge_and_undo_twice(env, trial.entries(env, "purge"))
