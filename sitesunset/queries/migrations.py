"""Queries for planning and tracking the migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitesunset.operators import lifecycle, migrations
from sitesunset.plans import migration_tracking, reports
from sitesunset.queries import trial


def migration_status(
    spark: SparkSession, export: str, name_filter: str = "Wave 1"
) -> DataFrame:
    """Write and return the attempts for bulk migrations whose name contains `name_filter`."""
    return reports.write_migration_status(trial.environment(spark, export), name_filter)


def migration_progress(spark: SparkSession, export: str) -> DataFrame:
    """Summarize each bulk migration by the latest status of its sites."""
    return migrations.migration_progress(
        trial.environment(spark, export).tables()["migration"]
    )


def merge_migration_status(spark: SparkSession, export: str) -> DataFrame:
    """Upsert migration attempts in quarterly batches and return each site's current status."""
    env = trial.environment(spark, export)
    migration_tracking.merge_by_quarter(env)
    return migration_tracking.get_current_status(env)


def deletion_requests(spark: SparkSession, export: str) -> DataFrame:
    """Return site deletion requests with the requester and timestamp."""
    return migrations.deletion_requests(
        trial.environment(spark, export).tables()["delete_choice"]
    )


def deletion_consent(spark: SparkSession, export: str) -> DataFrame:
    """Report whether all, some or none of each flagged site's managers requested its deletion."""
    return migrations.deletion_consent(trial.environment(spark, export).tables())


def unrecorded_sites(spark: SparkSession, export: str) -> DataFrame:
    """Find project sites missing a migration record, deletion request or action log entry."""
    env = trial.environment(spark, export)
    return migrations.unrecorded_sites(env.tables(), env.action_log())


def manager_notices(spark: SparkSession, export: str) -> DataFrame:
    """Return one reminder per manager of project sites that are neither migrated nor flagged."""
    return migrations.manager_notices(trial.environment(spark, export).tables())


def migration_groups(spark: SparkSession, export: str) -> DataFrame:
    """Group project sites connected by shared managers so each manager's sites migrate together."""
    return migrations.migration_groups(trial.environment(spark, export).tables())


def choose_site_contacts(spark: SparkSession, export: str) -> DataFrame:
    """Assign a contact to every project site, using a set cover with no redundant contacts."""
    return migrations.assign_site_contacts(trial.environment(spark, export).tables())


def plan_migration_waves(
    spark: SparkSession, export: str, num_waves: int = lifecycle.DEFAULT_WAVES
) -> DataFrame:
    """Assign pending sites to size-balanced migration waves, keeping each group together."""
    return lifecycle.plan_waves(trial.environment(spark, export).tables(), num_waves)


def retirement_stages(spark: SparkSession, export: str) -> DataFrame:
    """Return each project site's retirement stage and whether it was purged prematurely."""
    env = trial.environment(spark, export)
    return lifecycle.retirement_stages(env.tables(), env.action_log())


def content_added_since_migration(spark: SparkSession, export: str) -> DataFrame:
    """Summarize files and emails added after each site's migration, which retirement would lose."""
    return lifecycle.content_added_since_migration(
        trial.environment(spark, export).tables()
    )
