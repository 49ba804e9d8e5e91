"""Queries for site inventory, storage usage and referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sitesunset.operators import estimates, integrity, inventory, realms, sites
from sitesunset.plans import reports
from sitesunset.plans import sites as site_jobs
from sitesunset.queries import trial


def site_inventory(spark: SparkSession, export: str) -> DataFrame:
    """List project sites with mail alias, member and email counts, bytes and 26 tool flags."""
    return reports.write_site_inventory(trial.environment_from_files(spark, export))


def inventory_flag_coverage(spark: SparkSession, export: str) -> DataFrame:
    """Report the tools matched by each configured inventory flag and those matched by none."""
    env = trial.environment_from_files(
        spark, export, tool_families=trial.CUSTOM_TOOL_FAMILIES
    )
    return reports.write_flag_coverage(env)


def site_footprint_rollup(spark: SparkSession, export: str) -> DataFrame:
    """Aggregate migration volume by site type and publication state, with subtotals."""
    return inventory.rollup_footprints(trial.environment(spark, export).tables())


def largest_sites(spark: SparkSession, export: str, top_n: int = 20) -> DataFrame:
    """Return the `top_n` sites per type by stored bytes, which need their own migration plans."""
    return inventory.largest_sites(trial.environment(spark, export).tables(), top_n)


def tool_adoption(spark: SparkSession, export: str) -> DataFrame:
    """Return adoption metrics for each tool by site type."""
    return inventory.tool_adoption(trial.environment(spark, export).tables())


def approx_resource_size_quantiles(spark: SparkSession, export: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile file size for each site type."""
    return estimates.estimate_file_size_percentiles(
        trial.environment(spark, export).tables()
    )


def assign_mail_aliases(spark: SparkSession, export: str) -> DataFrame:
    """Assign each mail alias to one site for migration, resolving aliases shared across sites."""
    return inventory.assign_mail_aliases(trial.environment(spark, export).tables())


def retype_single_tool_sites(spark: SparkSession, export: str) -> DataFrame:
    """Reclassify projects that have only the evaluation tool and return the updated site table."""
    result = site_jobs.retype_single_tool_sites(trial.environment(spark, export)).run()
    retyped_df = result.changes["site"].keys.withColumn("retyped", lit(True))
    return result.after["site"].join(retyped_df, "site_id", "left").fillna(False)


def workspace_owners(spark: SparkSession, export: str) -> DataFrame:
    """Return each personal workspace with its owner, including workspaces with no owner."""
    return sites.workspace_owners(trial.environment(spark, export).tables())


def match_realms(spark: SparkSession, export: str) -> DataFrame:
    """Match sites to realms using each of the five matching rules."""
    tables = trial.environment(spark, export).tables()
    return realms.match_realms_by_every_rule(tables["realm"], tables["site"])


def dangling_references(spark: SparkSession, export: str) -> DataFrame:
    """Find foreign keys referencing missing sites, pages, users, realms, roles or functions."""
    return integrity.dangling_references(trial.environment(spark, export).tables())


def orphan_realms(spark: SparkSession, export: str) -> DataFrame:
    """Find realms that match no existing site and are therefore missed by every batch run."""
    env = trial.environment(spark, export)
    return integrity.orphan_realms(env.tables(), env.policy)
