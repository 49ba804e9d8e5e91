"""Select and reclassify sites, and look up their managers and owners."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from sitesunset.algorithms.joins import (
    count_by,
    distinct_keys,
    skew_join,
    union_by_name,
)
from sitesunset.changes import Changes, Update
from sitesunset.execution import materialize, prepare_for_join
from sitesunset.operators.realms import join_own_realms
from sitesunset.sources.schemas import Tables

PROJECT_TYPES = ("project", "specialized_projects")
WORKSPACE_TYPE = "myworkspace"
MANAGER_ROLES = ("Owner", "Instructor", "maintain")
EVALUATION_TOOL = "lms.rsf.evaluation"

IS_ACTIVE = "active = '1'"


def sites_of_type(
    site: DataFrame, site_types: Sequence[str] = PROJECT_TYPES
) -> DataFrame:
    return site.where(col("site_type").isin(list(site_types)))


def filter_existing_sites(site: DataFrame, site_ids: DataFrame) -> DataFrame:
    """Return the `site_id` of each site in `site_ids`, ignoring duplicate and unknown ids."""
    return site.select("site_id").join(
        distinct_keys(site_ids, "site_id"), "site_id", "left_semi"
    )


def get_site_managers(tables: Tables, sites: DataFrame) -> DataFrame:
    """Return distinct `site_id`, `user_id` pairs for active managers in each site's own realm."""
    roles = tables["realm_role"].where(col("role_name").isin(*MANAGER_ROLES))
    managers = skew_join(
        tables["realm_member"].where(IS_ACTIVE), roles, "role_key", "left_semi"
    )
    return (
        join_own_realms(managers, tables["realm"], sites)
        .select("site_id", "user_id")
        .distinct()
    )


def get_retirement_progress(tables: Tables) -> DataFrame:
    """Count successful `migrations` and deletion `requests` for each `site_id` that has either."""
    return count_by(
        ["site_id"],
        migrations=tables["migration"].where("status = 'ok'"),
        requests=tables["delete_choice"],
    )


def find_pending_sites(tables: Tables) -> DataFrame:
    """Return the `site_id`s of project sites that are neither migrated nor flagged for deletion."""
    projects = sites_of_type(tables["site"]).select("site_id")
    return projects.join(get_retirement_progress(tables), "site_id", "left_anti")


def find_sites_ready_to_retire(tables: Tables, exempt_sites: DataFrame) -> DataFrame:
    """Return the existing sites that are migrated, flagged for deletion and not exempt."""
    ready_sites = get_retirement_progress(tables).where(
        "migrations > 0 AND requests > 0"
    )
    eligible_sites = ready_sites.join(
        distinct_keys(exempt_sites, "site_id"), "site_id", "left_anti"
    )
    return filter_existing_sites(tables["site"], eligible_sites)


def with_workspace_ids(users: DataFrame) -> DataFrame:
    """Explode each user into candidate workspace `site_id`s: `~user_id` and, if different, `~eid`.

    Emitting both turns an OR join condition into an equi-join.
    """
    return users.selectExpr(
        "*", "explode(array_distinct(array('~' || user_id, '~' || eid))) AS site_id"
    )


def workspace_owners(tables: Tables) -> DataFrame:
    """Return one row per workspace and matching user, or one row with no owner if none match.

    Many users can share an eid, and Spark cannot split skewed partitions on the nullable side of
    an outer join.
    """
    workspaces = sites_of_type(tables["site"], [WORKSPACE_TYPE]).select("site_id")
    matched_by = (
        when(col("user_id") == col("eid"), "both")
        .when(expr("site_id = '~' || user_id"), "user_id")
        .otherwise("eid")
    )
    owners = skew_join(
        with_workspace_ids(tables["user_id_map"]),
        prepare_for_join(workspaces),
        "site_id",
        "left_semi",
    )
    unowned = workspaces.join(distinct_keys(owners, "site_id"), "site_id", "left_anti")
    return union_by_name(
        [
            owners.select("site_id", "user_id", "eid", matched_by.alias("matched_by")),
            unowned.withColumn("matched_by", lit("none")),
        ]
    )


def retype_single_tool_sites(
    tables: Tables,
    registration: str = EVALUATION_TOOL,
    from_type: str = "project",
    to_type: str = "evaluation",
) -> Changes:
    """Update `site_type` for sites whose only tool row has the given `registration`.

    Such a site exists only to run that tool and has nothing to migrate. Duplicates of the tool
    count as separate tools.
    """
    tools_by_site = tables["site_tool"].groupBy("site_id")
    counts = tools_by_site.agg(
        count("*").alias("tools"),
        count_if(col("registration") == registration).alias("wanted"),
    )
    single_tool_sites = counts.where("tools = 1 AND wanted = 1")
    target_sites = materialize(
        filter_existing_sites(
            sites_of_type(tables["site"], [from_type]), single_tool_sites
        )
    )
    updates = target_sites.withColumn("site_type", lit(to_type))
    return {
        "site": Update(
            tables["site"], updates, "site_id", col("site_type") == from_type
        )
    }


def unpublish_sites(site: DataFrame, site_ids: DataFrame) -> Changes:
    updates = distinct_keys(site_ids, "site_id").withColumn("published", lit(0))
    return {"site": Update(site, updates, "site_id")}
