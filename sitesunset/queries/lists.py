"""Validation queries for manually maintained ID lists, to run before a job uses them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitesunset.algorithms.joins import union_with_label
from sitesunset.operators import list_checks
from sitesunset.queries import trial
from sitesunset.sources.id_lists import (
    SITE_LISTS,
    read_list,
    parse_site_list_entries,
    parse_site_list_lines,
)


def read_id_lists(spark: SparkSession, export: str) -> DataFrame:
    """Parse each site list file in its own format and count the occurrences of each ID."""
    env = trial.environment_from_files(spark, export, *SITE_LISTS)
    list_dfs = {
        name: read_list(spark, trial.list_file_path(env, name), name)
        for name in SITE_LISTS
    }
    return list_checks.times_listed(union_with_label("file_name", **list_dfs))


def unknown_list_entries(spark: SparkSession, export: str) -> DataFrame:
    """Return list entries that match no site, with a suggested site ID where available."""
    tables = trial.environment(spark, export).tables()
    return list_checks.find_unknown_entries(
        tables["site"], parse_site_list_entries(tables["list_line"])
    )


def skipped_list_lines(spark: SparkSession, export: str) -> DataFrame:
    """Return lines that look like entries but are skipped by their list's parsing rules."""
    tables = trial.environment(spark, export).tables()
    return list_checks.find_skipped_lines(
        tables["site"], parse_site_list_lines(tables["list_line"])
    )


def list_conflicts(spark: SparkSession, export: str) -> DataFrame:
    """Return site IDs that appear on two lists with conflicting actions."""
    tables = trial.environment(spark, export).tables()
    return list_checks.find_conflicts(parse_site_list_entries(tables["list_line"]))
