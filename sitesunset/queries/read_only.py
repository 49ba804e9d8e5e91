"""Queries for making sites read-only and restoring write access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sitesunset.execution import run_concurrently
from sitesunset.operators import grants
from sitesunset.operators.realms import MatchMode
from sitesunset.operators.sites import filter_existing_sites
from sitesunset.plans import batch_tasks, read_only, rehearsals
from sitesunset.queries import trial
from sitesunset.sources.warehouse import JobResult


def list_revocable_grants(spark: SparkSession, export: str) -> DataFrame:
    """Return the grants that would be deleted by making the sites on the lock list read-only."""
    env = trial.environment(spark, export)
    return (
        read_only.revoke_by_id(env, trial.entries(env, "lock"))
        .preview()["realm_grant"]
        .rows
    )


def revoke_grants_by_id(spark: SparkSession, export: str) -> DataFrame:
    """Make the sites on the lock list read-only and return the written grant table."""
    env = trial.environment_from_files(spark, export, "lock")
    return (
        read_only.revoke_by_id(env, trial.list_file_path(env, "lock"))
        .run()
        .after["realm_grant"]
    )


def list_restorable_grants(
    spark: SparkSession, export: str, snapshot: str | None = trial.SNAPSHOT
) -> DataFrame:
    """Return the policy grants in a snapshot for the sites on the unlock list."""
    env = trial.environment(spark, export)
    site_ids = trial.entries(env, "unlock")
    return grants.restorable(
        env.tables(), env.policy, site_ids, MatchMode.SLASH, snapshot
    )


def restore_grants_by_id(spark: SparkSession, export: str) -> DataFrame:
    """Restore and log the sites on the unlock list. Return all grants, flagging restored rows."""
    env = trial.environment_from_files(spark, export, "unlock")
    return _flag_restored(
        read_only.restore_by_id(env, trial.list_file_path(env, "unlock")).run()
    )


def target_sites(spark: SparkSession, export: str) -> DataFrame:
    """Return the sites a batch run makes read-only: non-exempt sites of the policy's types."""
    return read_only.get_batch_targets(
        trial.environment_from_files(spark, export, "exempt")
    )


def revoke_grants_by_type(spark: SparkSession, export: str) -> DataFrame:
    """Make all target sites read-only and return the written grant table."""
    env = trial.environment_from_files(spark, export)
    return (
        read_only.revoke_by_type(env, trial.entries(env, "exempt"))
        .run()
        .after["realm_grant"]
    )


def list_restorable_grants_batch(
    spark: SparkSession, export: str, snapshot: str | None = trial.SNAPSHOT
) -> DataFrame:
    """Return the policy grants in a snapshot for the existing sites on the restore list."""
    env = trial.environment(spark, export)
    tables = env.tables()
    site_ids = filter_existing_sites(tables["site"], trial.entries(env, "restore"))
    return grants.restorable(tables, env.policy, site_ids, MatchMode.CONTAINS, snapshot)


def restore_grants_batch(spark: SparkSession, export: str) -> DataFrame:
    """Restore the existing sites on the restore list. Return all grants, flagging restored rows."""
    env = trial.environment_from_files(spark, export)
    return _flag_restored(
        read_only.restore_batch(env, trial.entries(env, "restore")).run()
    )


def run_all_batch_tasks(spark: SparkSession, export: str) -> DataFrame:
    """Run the seven batch tasks from one config file and return the row count per task."""
    config_path = trial.write_run_files(spark, export, "exempt", "restore")
    return batch_tasks.run_from_file(spark, batch_tasks.ALL_TASKS, config_path)


def grant_counts(spark: SparkSession, export: str) -> DataFrame:
    """Return the grant table's row count before and after a dry run of each job that changes it."""
    env = trial.environment(spark, export)
    jobs = {
        "revoke_grants_by_id": read_only.revoke_by_id(env, trial.entries(env, "lock")),
        "revoke_grants_by_type": read_only.revoke_by_type(
            env, trial.entries(env, "exempt")
        ),
        "restore_grants_by_id": read_only.restore_by_id(
            env, trial.entries(env, "unlock")
        ),
        "restore_grants_batch": read_only.restore_batch(
            env, trial.entries(env, "restore")
        ),
    }
    previews = run_concurrently(spark, [job.preview for job in jobs.values()])
    changes = {name: preview["realm_grant"] for name, preview in zip(jobs, previews)}
    return grants.summarize_grant_counts(env.tables()["realm_grant"], changes)


def grant_snapshot_diff(
    spark: SparkSession, export: str, snapshot: str | None = trial.SNAPSHOT
) -> DataFrame:
    """Return the grants added or removed since a snapshot."""
    env = trial.environment(spark, export)
    return grants.diff_snapshot(env.tables(), env.policy, snapshot)


def choose_restore_snapshot(spark: SparkSession, export: str) -> DataFrame:
    """Count the grants that each snapshot would restore for each site on the restore list."""
    env = trial.environment(spark, export)
    tables = env.tables()
    site_ids = filter_existing_sites(tables["site"], trial.entries(env, "restore"))
    return grants.compare_snapshots(tables, env.policy, site_ids)


def resume_logged_revoke(spark: SparkSession, export: str) -> DataFrame:
    """Simulate interrupting the logged batch revoke between its two steps and resuming it."""
    env = trial.environment(spark, export)
    return rehearsals.stop_and_resume_revoke(env, trial.entries(env, "exempt"))


def revoke_restore_round_trip(spark: SparkSession, export: str) -> DataFrame:
    """Simulate the batch revoke, then restore the sites on the lock list from its snapshot."""
    env = trial.environment(spark, export)
    exempt_ids = trial.entries(env, "exempt")
    restore_ids = trial.entries(env, "lock")
    return rehearsals.revoke_then_restore(env, exempt_ids, restore_ids)


def _flag_restored(result: JobResult) -> DataFrame:
    existing = result.after.carried_over("realm_grant").withColumn(
        "restored", lit(False)
    )
    return existing.union(
        result.after.appended("realm_grant").withColumn("restored", lit(True))
    )
