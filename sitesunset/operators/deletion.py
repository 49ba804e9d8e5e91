"""The final step of site retirement: cascade-delete sites and the rows they exclusively own."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from sitesunset.algorithms.joins import count_by, distinct_keys, union_by_name
from sitesunset.algorithms.substring_join import substring_join
from sitesunset.changes import Delete
from sitesunset.execution import materialize
from sitesunset.operators.action_log import logged_purges
from sitesunset.operators.sites import filter_existing_sites
from sitesunset.sources.schemas import Tables

# Child tables come before their parents, so deleting in this order respects foreign keys.
SITE_TABLES = ("tool_property", "site_tool", "site_page", "site_user", "site")
REALM_TABLES = ("realm_grant", "realm_member", "realm")


def find_retired_sites(tables: Tables, log: DataFrame) -> DataFrame:
    """Return the existing sites that are flagged for deletion and whose last purge was not undone."""
    flagged = distinct_keys(tables["delete_choice"], "site_id")
    return filter_existing_sites(
        tables["site"], logged_purges(log).join(flagged, "site_id", "left_semi")
    )


def find_exclusive_realms(tables: Tables, sites: DataFrame) -> DataFrame:
    """Return the `realm_key` of each realm that references any of `sites` and no other existing site.

    Deletion needs stricter matching than a purge: the id must be a whole path segment, so
    `/site/a1/group/g` matches `a1` and `/site/a10` does not.
    """

    def filter_matching_realms(realms: DataFrame, site_ids: DataFrame) -> DataFrame:
        non_empty_ids = site_ids.where("site_id != ''")
        segment = expr("'/' || site_id || '/'")
        path = expr("realm_id || '/'")
        return substring_join(
            realms, path, non_empty_ids, segment, how="left_semi"
        ).distinct()

    candidates = materialize(
        filter_matching_realms(tables["realm"].select("realm_key", "realm_id"), sites)
    )
    other_sites = tables["site"].select("site_id").join(sites, "site_id", "left_anti")
    return candidates.join(
        filter_matching_realms(candidates, other_sites), "realm_key", "left_anti"
    ).select("realm_key")


def delete_sites(tables: Tables, sites: DataFrame) -> dict[str, Delete]:
    """Delete the stored `sites` from the site tables and their exclusive realms from realm tables."""
    realms = materialize(find_exclusive_realms(tables, sites))
    keys_by_table = dict.fromkeys(REALM_TABLES, realms) | dict.fromkeys(
        SITE_TABLES, sites
    )
    return {
        name: Delete(tables[name], keys).joined_once()
        for name, keys in keys_by_table.items()
    }


def count_deleted_rows(deleted: Mapping[str, DataFrame]) -> DataFrame:
    """Count `rows_deleted` per `table_name` and `scope_id`, which is a site id or a realm id."""

    def unpivot_counts(
        counts: DataFrame, scope_col: str, table_names: list[str]
    ) -> DataFrame:
        unpivoted = counts.unpivot(scope_col, table_names, "table_name", "rows_deleted")
        return unpivoted.select(
            "table_name", col(scope_col).alias("scope_id"), "rows_deleted"
        )

    site_dfs = {name: deleted[name] for name in SITE_TABLES if name in deleted}
    realm_dfs = {name: deleted[name] for name in REALM_TABLES}
    realm_counts = count_by(["realm_key"], **realm_dfs).join(
        deleted["realm"], "realm_key"
    )
    scope_counts = [
        unpivot_counts(count_by(["site_id"], **site_dfs), "site_id", list(site_dfs)),
        unpivot_counts(realm_counts, "realm_id", list(realm_dfs)),
    ]
    return union_by_name(scope_counts).where("rows_deleted > 0")
