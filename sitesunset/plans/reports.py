"""Sorted reports and reports for a given ID list or tool. They reflect all committed changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from sitesunset.config import ConfigError
from sitesunset.environment import Environment
from sitesunset.operators import (
    access,
    health,
    inventory,
    lifecycle,
    memberships,
    migrations,
    rollout,
)
from sitesunset.operators.rollout import MENU_POSITION, Tool
from sitesunset.operators.sites import IS_ACTIVE, sites_of_type
from sitesunset.plans import repairs
from sitesunset.sources.id_lists import ListSource, read_list
from sitesunset.sources.reports import write_sorted, write_table


def write_site_inventory(env: Environment, tsv: bool = False) -> DataFrame:
    """Write and return the project site inventory, sorted by title with nulls last."""
    report_df = inventory.site_inventory(env.tables(), families=_get_tool_families(env))
    path = env.report_path("site_inventory")
    return write_sorted(report_df, path, asc_nulls_last("title"), "site_id", tsv=tsv)


def write_flag_coverage(env: Environment) -> DataFrame:
    """Write the site inventory and a report of the tools its configured flags match and miss."""
    inventory_df = write_site_inventory(env)
    report_df = inventory.flag_coverage(
        env.tables()["site_tool"], inventory_df, _get_tool_families(env)
    )
    return write_table(report_df, env.report_path("flag_coverage"))


def write_dormant_sites(
    env: Environment, days: int = lifecycle.DORMANT_DAYS, tsv: bool = False
) -> DataFrame:
    """Write project sites with no new files or mail for over `days` days, longest inactive first."""
    report_df = lifecycle.dormant_sites(env.tables(), env.config.run_time.date(), days)
    return write_sorted(
        report_df, env.report_path("dormant_sites"), "last_activity", "site_id", tsv=tsv
    )


def write_migration_status(
    env: Environment, name_part: str, tsv: bool = False
) -> DataFrame:
    """Write and return attempts of bulk migrations whose name contains `name_part`, sorted by name."""
    report_df = migrations.migration_status(env.tables()["migration"], name_part)
    path = env.report_path("migration_status")
    return write_sorted(
        report_df, path, "bulk_migration_name", "site_id", "record_id", tsv=tsv
    )


def write_rosters(env: Environment, tsv: bool = False) -> DataFrame:
    """Write each project site's active members and roles, for recreating its group elsewhere."""
    tables = env.tables()
    active_members = tables["realm_member"].where(IS_ACTIVE)
    report_df = memberships.build_roster(
        tables, active_members, sites_of_type(tables["site"])
    )
    report_df = report_df.withColumnRenamed("user_id", "eid").distinct()
    return write_sorted(
        report_df, env.report_path("site_rosters"), *report_df.columns, tsv=tsv
    )


def write_wave_plan(
    env: Environment, waves: int = lifecycle.DEFAULT_WAVES, tsv: bool = False
) -> DataFrame:
    """Write a plan that assigns each pending site to one of `waves` migration waves."""
    report_df = lifecycle.plan_waves(env.tables(), waves)
    path = env.report_path("migration_waves")
    return write_sorted(report_df, path, "wave", "group_id", "site_id", tsv=tsv)


def write_purge_collateral(env: Environment, sites: ListSource) -> DataFrame:
    """Write the unlisted sites that would lose their members if the listed sites were purged."""
    report_df = memberships.purge_collateral(
        env.tables(), read_list(env.spark, sites, "purge")
    )
    return write_table(report_df, env.report_path("purge_collateral"))


def write_lock_collateral(env: Environment, sites: ListSource) -> DataFrame:
    """Write the realms that making the listed sites read-only would unintentionally affect."""
    report_df = access.lock_collateral(
        env.tables(), env.policy, read_list(env.spark, sites, "lock")
    )
    return write_table(report_df, env.report_path("lock_collateral"))


def write_undo_readiness(env: Environment, sites: ListSource) -> DataFrame:
    """Write a report of what undoing the purge would restore for each listed site."""
    report_df = memberships.undo_readiness(
        env.tables(), read_list(env.spark, sites, "undo")
    )
    return write_table(report_df, env.report_path("undo_readiness"))


def write_check_coverage(
    env: Environment, sites: ListSource, responses: str | None = None
) -> DataFrame:
    """Write the membership check outcome for each listed site."""
    classified = repairs.load_classified_responses(env, responses)
    report_df = health.check_coverage(classified, read_list(env.spark, sites, "check"))
    return write_table(report_df, env.report_path("check_coverage"))


def write_installs(
    env: Environment, tool: Tool, cohort: ListSource | None = None
) -> DataFrame:
    """Write the existing installs of `tool` for all users, or only for the EIDs in `cohort`."""
    eids = None if cohort is None else read_list(env.spark, cohort, "cohort")
    report_df = rollout.find_installs(env.tables(), tool, eids)
    return write_table(report_df, env.report_path("tool_installs"))


def write_rollout_coverage(env: Environment, tool: Tool) -> DataFrame:
    """Write the installation status of `tool` for each workspace."""
    return write_table(
        rollout.compute_install_coverage(env.tables(), tool),
        env.report_path("rollout_coverage"),
    )


def write_position_clashes(
    env: Environment, title: str, position: int = MENU_POSITION
) -> DataFrame:
    """Write the menu position conflicts that moving pages titled `title` would cause."""
    report_df = rollout.position_clashes(env.tables()["site_page"], title, position)
    return write_table(report_df, env.report_path("position_clashes"))


def export_table(env: Environment, table: str, version: int | None = None) -> DataFrame:
    """Export the latest or a given version of a table as plain Parquet for external tools."""
    tables = env.warehouse.read(version)
    if table not in tables:
        raise ConfigError(f"no table {table!r}; there are {sorted(tables)}")
    return write_table(
        tables[table], env.report_path(f"{table}-version-{tables.number}")
    )


def _get_tool_families(env: Environment) -> dict[str, str]:
    return {**inventory.TOOL_FAMILIES, **env.config.tool_families}
