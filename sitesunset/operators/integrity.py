"""Referential integrity checks: dangling foreign keys and orphan realms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from sitesunset.algorithms.joins import (
    count_for_keys,
    count_by,
    union_by_name,
    join_totals,
)
from sitesunset.execution import materialize
from sitesunset.operators.policy import ResolvedPolicy
from sitesunset.operators.realms import MatchMode, get_matching_realm_keys
from sitesunset.sources.schemas import Tables

# Maps (parent table, key column) to the child tables that reference it by the same column name.
FOREIGN_KEYS = {
    ("site", "site_id"): ("site_user", "site_page", "site_tool", "site_record"),
    ("site_page", "page_id"): ("site_tool",),
    ("user_id_map", "user_id"): ("site_user", "realm_member"),
    ("realm", "realm_key"): ("realm_member", "realm_grant"),
    ("realm_role", "role_key"): ("realm_member", "realm_grant"),
    ("realm_function", "function_key"): ("realm_grant",),
}
# The small per-site tables, which are checked together as `site_record`.
SITE_RECORD_TABLES = (
    "action_log",
    "migration",
    "delete_choice",
    "site_alias",
    "site_resource",
    "site_message",
)


def dangling_references(tables: Tables) -> DataFrame:
    """Return each foreign key value missing from its parent table, with its row count, per `link`.

    Rows are aggregated per value before the join, so hot keys cannot skew it.
    """

    def select_foreign_keys(table: str, column: str) -> DataFrame:
        names = (
            SITE_RECORD_TABLES
            if table == "site_record" and table not in tables
            else [table]
        )
        return union_by_name(tables[name].select(column) for name in names).dropna()

    def find_dangling_keys(
        parent: str, column: str, children: tuple[str, ...]
    ) -> DataFrame:
        return (
            count_by(
                [column],
                **{table: select_foreign_keys(table, column) for table in children},
            )
            .join(tables[parent].select(column), column, "left_anti")
            .unpivot(column, list(children), "source", "row_count")
            .where("row_count > 0")
            .select(
                concat("source", lit(f".{column}")).alias("link"),
                col(column).cast("string").alias("missing_value"),
                "row_count",
            )
        )

    return union_by_name(
        find_dangling_keys(parent, column, children)
        for (parent, column), children in FOREIGN_KEYS.items()
    )


def orphan_realms(tables: Tables, policy: ResolvedPolicy) -> DataFrame:
    """Return the realms whose id contains no site id, with their member and write grant counts.

    Jobs driven by the site table never match these realms, so they stay writable.
    """
    matched_realms = get_matching_realm_keys(
        tables["realm"], tables["site"], MatchMode.CONTAINS
    )
    orphans = materialize(
        tables["realm"].join(matched_realms, "realm_key", "left_anti")
    )
    write_grants = tables["realm_grant"].where(policy.covers_grant)
    counts = count_for_keys(
        orphans.select("realm_key"),
        member_rows=tables["realm_member"],
        write_grant_rows=write_grants,
    )
    return join_totals(orphans, counts, "realm_key")
