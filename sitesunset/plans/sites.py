"""Jobs that modify sites, site pages and site tools."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sitesunset.changes import Changes
from sitesunset.environment import Environment
from sitesunset.operators import rollout, sites
from sitesunset.operators.rollout import MENU_POSITION, Tool
from sitesunset.plans.job import Job
from sitesunset.sources.id_lists import ListSource, read_list
from sitesunset.sources.schemas import Tables
from sitesunset.sources.warehouse import JobResult


def retype_single_tool_sites(
    env: Environment,
    registration: str = sites.EVALUATION_TOOL,
    from_type: str = "project",
    to_type: str = "evaluation",
) -> Job:
    """Build a job that changes `from_type` to `to_type` on sites whose only tool is `registration`."""

    def plan(tables: Tables) -> Changes:
        return sites.retype_single_tool_sites(tables, registration, from_type, to_type)

    return Job(env, "retype_single_tool_sites", plan)


def roll_out(env: Environment, tool: Tool, cohort: ListSource | None = None) -> Job:
    """Build a job that installs `tool` in the workspaces of all known users or the listed EIDs."""
    eids = None if cohort is None else read_list(env.spark, cohort, "cohort")

    def plan(tables: Tables) -> Changes:
        run_id = f"{env.config.run_time.isoformat()}/{env.tables().number}"
        return rollout.roll_out(tables, tool, run_id, eids)

    return Job(env, "roll_out", plan)


def revert(env: Environment, tool: Tool, cohort: ListSource) -> Job:
    """Build a job that removes `tool` from the workspaces of the listed EIDs and user IDs."""
    users = read_list(env.spark, cohort, "cohort")
    return Job(env, "revert", lambda tables: rollout.revert(tables, tool, users))


def remove_double_installs(env: Environment, tool: Tool) -> Job:
    """Build a job that deduplicates `tool`, keeping each workspace's best page, tool and link."""
    duplicates_by_change = {}

    def plan(tables: Tables) -> Changes:
        duplicates = rollout.find_duplicate_installs(tables, tool)
        changes = rollout.remove_duplicate_installs(tables, tool, duplicates)
        duplicates_by_change[changes["site_tool"]] = duplicates
        return changes

    def summarize(env: Environment, result: JobResult) -> DataFrame:
        return duplicates_by_change[result.changes["site_tool"]].listed()

    return Job(
        env, "remove_double_installs", plan, counted="site_tool", summary=summarize
    )


def reposition(env: Environment, title: str, position: int = MENU_POSITION) -> Job:
    """Build a job that moves pages titled `title` to `position` in their site's menu."""

    def plan(tables: Tables) -> Changes:
        return rollout.reposition(tables["site_page"], title, position)

    return Job(env, "reposition", plan)
