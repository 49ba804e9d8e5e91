"""Queries over the action log and archive tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from sitesunset.operators import action_log, archives
from sitesunset.plans import history, read_only
from sitesunset.queries import trial


def preview_action_log(spark: SparkSession, export: str) -> DataFrame:
    """Return the audit rows for a batch read-only run without writing them."""
    env = trial.environment(spark, export)
    return env.log.rows(trial.targets(env), action_log.PREVIEW_ACTION)


def count_action_log(spark: SparkSession, export: str) -> DataFrame:
    """Count the audit rows that a batch read-only run would write."""
    return trial.targets(trial.environment(spark, export)).agg(
        count("*").alias("site_count")
    )


def log_target_sites(spark: SparkSession, export: str) -> DataFrame:
    """Log a batch read-only run and return the full updated action log."""
    env = trial.environment_from_files(spark, export)
    log_df = (
        read_only.log_targets(env, trial.entries(env, "exempt"))
        .run()
        .after[env.log.table]
    )
    return log_df.select("action_time", "site_id", "action_taken")


def export_action_log(spark: SparkSession, export: str) -> DataFrame:
    """Export the action log as TSV files partitioned by day and return the rows read back."""
    return history.export_action_log(trial.environment(spark, export))


def read_only_periods(spark: SparkSession, export: str) -> DataFrame:
    """Return the history of read-only periods for each site."""
    return action_log.read_only_periods(trial.environment(spark, export).action_log())


def content_added_while_read_only(spark: SparkSession, export: str) -> DataFrame:
    """Return the files and emails added to a site while it was logged as read-only."""
    env = trial.environment(spark, export)
    return action_log.content_added_while_read_only(env.tables(), env.action_log())


def create_history_tables(spark: SparkSession, export: str) -> DataFrame:
    """Create the archive and log tables from existing history and return their row counts."""
    return history.create_history_tables(trial.environment(spark, export))


def constraint_violations(spark: SparkSession, export: str) -> DataFrame:
    """Return live membership rows that violate archive constraints, with the failed rule."""
    return archives.find_live_violations(trial.environment(spark, export).tables())


def compact_member_archives(spark: SparkSession, export: str) -> DataFrame:
    """Write deduplicated membership archives and return them with conflicting keys flagged."""
    return history.compact_archives(trial.environment(spark, export)).select(
        "archive_name",
        "site_id",
        "realm_key",
        "user_id",
        "permission",
        "role_key",
        "active",
        "provided",
        "copies",
        "conflicting",
    )
