"""Queries for rolling out the migration tool to personal workspaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sitesunset.algorithms.joins import union_with_label
from sitesunset.operators import rollout
from sitesunset.operators.rollout import Tool
from sitesunset.plans import rehearsals, sites
from sitesunset.queries import trial
from sitesunset.queries.trial import COHORT_TOOL, MIGRATION_TOOL
from sitesunset.sources.warehouse import JobResult


def find_tool_installs(
    spark: SparkSession, export: str, tool: Tool = MIGRATION_TOOL
) -> DataFrame:
    """Return the users whose workspace already has the tool installed."""
    installs = rollout.find_installs(trial.environment(spark, export).tables(), tool)
    return installs.select("site_id", "tool_id", "page_id", "user_id")


def find_cohort_tool_installs(
    spark: SparkSession, export: str, tool: Tool = COHORT_TOOL
) -> DataFrame:
    """Return the existing installs of the tool for the users on the cohort list."""
    env = trial.environment(spark, export)
    return rollout.find_installs(env.tables(), tool, trial.entries(env, "cohort"))


def roll_out_tool_all_users(
    spark: SparkSession, export: str, tool: Tool = MIGRATION_TOOL
) -> DataFrame:
    """Install the tool for every known user and return the added pages, tools and properties."""
    return _get_added_rows(
        sites.roll_out(trial.environment(spark, export), tool).run(), tool
    )


def roll_out_tool_cohort(
    spark: SparkSession, export: str, tool: Tool = COHORT_TOOL
) -> DataFrame:
    """Install the tool for the cohort and return the added pages, tools and properties."""
    env = trial.environment(spark, export)
    return _get_added_rows(
        sites.roll_out(env, tool, trial.entries(env, "cohort")).run(), tool
    )


def revert_tool(
    spark: SparkSession, export: str, tool: Tool = COHORT_TOOL
) -> DataFrame:
    """Uninstall the tool for the cohort and return the removed properties, tools and pages."""
    env = trial.environment(spark, export)
    changes = sites.revert(env, tool, trial.entries(env, "cohort")).run().changes
    properties = changes["tool_property"].rows
    return union_with_label(
        "removed",
        property=properties.selectExpr("site_id", "tool_id AS row_id", "prop_value"),
        tool=changes["site_tool"].rows.selectExpr("site_id", "tool_id AS row_id"),
        page=changes["site_page"].rows.selectExpr("site_id", "page_id AS row_id"),
    )


def remove_double_installs(
    spark: SparkSession, export: str, tool: Tool = MIGRATION_TOOL
) -> DataFrame:
    """Deduplicate installs from repeated rollouts and return the removed pages, tools and links."""
    job = sites.remove_double_installs(trial.environment(spark, export), tool)
    return job.summary(job.env, job.run())


def reposition_page(
    spark: SparkSession, export: str, title: str = MIGRATION_TOOL.title
) -> DataFrame:
    """Move the tool's page to the second position in each menu and return the reordered pages."""
    update = (
        sites.reposition(trial.environment(spark, export), title)
        .run()
        .changes["site_page"]
    )
    pages = update.before.selectExpr(
        "page_id", "site_id", "title", "site_order AS old_order"
    )
    return pages.join(
        update.values.withColumnRenamed("site_order", "new_order"), "page_id"
    )


def page_position_clashes(
    spark: SparkSession, export: str, title: str = MIGRATION_TOOL.title
) -> DataFrame:
    """Return the menu positions that multiple pages would share after `reposition_page`."""
    return rollout.position_clashes(
        trial.environment(spark, export).tables()["site_page"], title
    )


def rollout_coverage(
    spark: SparkSession, export: str, tool: Tool = MIGRATION_TOOL
) -> DataFrame:
    """Return the tool's install state in each workspace."""
    return rollout.compute_install_coverage(
        trial.environment(spark, export).tables(), tool
    )


def rollout_revert_leftovers(spark: SparkSession, export: str) -> DataFrame:
    """Simulate both rollouts and the revert, then count the rows left in cohort workspaces."""
    env = trial.environment(spark, export)
    cohort = trial.entries(env, "cohort")
    return rehearsals.roll_out_then_revert(env, MIGRATION_TOOL, COHORT_TOOL, cohort)


def _get_added_rows(result: JobResult, tool: Tool) -> DataFrame:
    """Return the inserted rows. `page_ref` and `tool_ref` are the pre-existing ID, or `new`."""
    output_tables = result.after
    new_marker = lit("new")
    new_pages = output_tables.appended("site_page").withColumn("page_ref", new_marker)
    new_tools = output_tables.appended("site_tool").select(
        "tool_id", new_marker.alias("tool_ref")
    )
    placements = (
        output_tables["site_tool"]
        .where(tool.is_placement)
        .join(new_pages.select("page_id", "page_ref"), "page_id", "left")
        .join(new_tools, "tool_id", "left")
    )
    linked_tool_ids = output_tables.appended("tool_property").select("tool_id")
    return union_with_label(
        "added",
        page=new_pages,
        tool=placements.where("tool_ref IS NOT NULL"),
        property=placements.join(linked_tool_ids, "tool_id"),
    ).selectExpr(
        "added",
        "site_id",
        "coalesce(page_ref, page_id) AS page_ref",
        "coalesce(tool_ref, tool_id) AS tool_ref",
        "page_id",
        "tool_id",
    )
