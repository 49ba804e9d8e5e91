"""Queries for finding dormant sites, reviewing changes, and deleting or reinstating sites."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sitesunset import cli
from sitesunset.algorithms.joins import union_with_label
from sitesunset.environment import Environment
from sitesunset.execution import run_concurrently
from sitesunset.operators import lifecycle
from sitesunset.plans import retirement
from sitesunset.queries import trial

# Maps each reviewed job to its CLI command and ID list name.
REVIEWS = {
    "revoke_grants_by_id": ("revoke", "lock"),
    "restore_grants_by_id": ("restore", "unlock"),
    "purge_members": ("purge", "purge"),
    "verify_purge": ("verify-purge", "verify"),
}


def dormant_sites(
    spark: SparkSession,
    export: str,
    today: date = trial.RUN_TIME.date(),
    days: int = lifecycle.DORMANT_DAYS,
) -> DataFrame:
    """Return project sites with no new file or mail in over `days`, with byte and member counts."""
    return lifecycle.dormant_sites(
        trial.environment(spark, export).tables(), today, days
    )


def write_change_review(spark: SparkSession, export: str) -> DataFrame:
    """Write the four change review reports through the CLI and read them back."""
    config_path = trial.write_run_files(
        spark, export, *(name for _, name in REVIEWS.values())
    )
    env = Environment.from_file(spark, config_path)
    commands = (
        [
            "--config",
            config_path,
            "review",
            command,
            trial.list_file_path(env, list_name),
        ]
        for command, list_name in REVIEWS.values()
    )
    reports = run_concurrently(
        spark, [partial(cli.execute, command, spark) for command in commands]
    )
    return union_with_label("job", **dict(zip(REVIEWS, reports)))


def delete_retired_sites(spark: SparkSession, export: str) -> DataFrame:
    """Delete the flagged and purged sites. Return deleted row counts by table and site or realm.

    The export nests a tool's properties in its row, so they are not counted separately.
    """
    env = trial.environment(spark, export)
    deleted_counts = retirement.deletion_summary(
        env, retirement.delete_retired_sites(env).run()
    )
    return deleted_counts.where("table_name != 'tool_property'")


def reinstate_sites(spark: SparkSession, export: str) -> DataFrame:
    """Restore members and grants for sites on the undo list and count users with write access."""
    env = trial.environment_from_files(spark, export, "undo")
    result = retirement.reinstate_sites(env, trial.list_file_path(env, "undo")).run()
    return retirement.reinstatement_summary(env, result)
