"""Roll out a tool to personal workspaces, reposition its page, and revert the rollout.

An install has three components: a page, a tool on that page, and the tool's `source` URL.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    when,
)

from sitesunset.algorithms.joins import (
    count_by,
    distinct_keys,
    skew_join,
    union_by_name,
    union_with_label,
    join_totals,
)
from sitesunset.changes import Changes, Delete, Insert, Merge, Update
from sitesunset.execution import materialize, prepare_for_join
from sitesunset.functions.text import derive_id
from sitesunset.operators.sites import (
    WORKSPACE_TYPE,
    filter_existing_sites,
    sites_of_type,
    with_workspace_ids,
)
from sitesunset.sources.schemas import Tables

SOURCE_PROPERTY = "source"
MENU_POSITION = 2


@dataclass(frozen=True)
class Tool:
    """The tool to roll out. `url` is not normalized, so a trailing slash matters."""

    title: str
    registration: str
    url: str

    @property
    def has_title(self) -> Column:
        return col("title") == self.title

    @property
    def is_placement(self) -> Column:
        return self.has_title & (col("registration") == self.registration)

    @property
    def is_source(self) -> Column:
        return (col("prop_name") == SOURCE_PROPERTY) & col("prop_value").startswith(
            self.url
        )


def find_installs(
    tables: Tables, tool: Tool, cohort: DataFrame | None = None
) -> DataFrame:
    """Return workspace tools matching the registration and title substring, with `eid` and `user_id`.

    If a `cohort` of eids is given, only those users are included, once per cohort entry.
    """
    tools = tables["site_tool"].where(
        (col("registration") == tool.registration) & col("title").contains(tool.title)
    )
    installs = with_workspace_ids(tables["user_id_map"]).join(
        prepare_for_join(tools), "site_id"
    )
    if cohort is not None:
        installs = installs.join(cohort.select("eid"), "eid")
    return installs.select(*tools.columns, "eid", "user_id")


def roll_out(
    tables: Tables, tool: Tool, run_id: str, cohort: DataFrame | None = None
) -> Changes:
    """Insert the missing pages, then the missing tools, then the missing sources.

    A `cohort` of eids restricts only page creation; the other steps complete partial installs in
    any site. New ids are derived from the parent id and `run_id`, which must be unique per run.
    """
    pages = build_missing_pages(tables, tool, run_id, cohort)
    placements = build_missing_placements(tables, tool, run_id, pages)
    sources = build_missing_sources(tables, tool, placements)
    return {
        "site_page": Insert(tables["site_page"], pages),
        "site_tool": Insert(tables["site_tool"], placements),
        "tool_property": Insert(tables["tool_property"], sources),
    }


def build_missing_pages(
    tables: Tables, tool: Tool, run_id: str, cohort: DataFrame | None = None
) -> DataFrame:
    """Build a page for each mapped user's workspace that has none with the tool's exact title."""
    users = tables["user_id_map"]
    if cohort is not None:
        users = skew_join(users, distinct_keys(cohort, "eid"), "eid", "left_semi")
    sites_with_page = distinct_keys(
        tables["site_page"].where(tool.has_title), "site_id"
    )
    sites_without_page = sites_of_type(tables["site"], [WORKSPACE_TYPE]).join(
        sites_with_page, "site_id", "left_anti"
    )
    page_id = derive_id(col("site_id"), "page", tool.title, run_id).alias("page_id")
    pages = materialize(
        filter_existing_sites(sites_without_page, with_workspace_ids(users)).select(
            page_id, "site_id"
        )
    )
    return _with_literals(
        pages, title=tool.title, layout="0", site_order=MENU_POSITION, popup="0"
    )


def build_missing_placements(
    tables: Tables, tool: Tool, run_id: str, new_pages: DataFrame
) -> DataFrame:
    """Build a placement for each existing or new page with the tool's title but no tool of that title."""
    pages_with_tool = distinct_keys(
        tables["site_tool"].where(tool.has_title), "page_id"
    )
    pages_without_tool = (
        tables["site_page"]
        .where(tool.has_title)
        .join(pages_with_tool, "page_id", "left_anti")
    )
    tool_id = derive_id(col("page_id"), "tool", tool.title, run_id).alias("tool_id")
    tools = union_by_name([pages_without_tool, new_pages]).select(
        tool_id, "page_id", "site_id"
    )
    return _with_literals(
        tools,
        registration=tool.registration,
        page_order=0,
        title=tool.title,
        layout_hints="0",
    )


def build_missing_sources(
    tables: Tables, tool: Tool, new_placements: DataFrame
) -> DataFrame:
    """Build a source property for each existing or new placement, unless its site already has one."""
    linked_sites = distinct_keys(
        tables["tool_property"].where(tool.is_source), "site_id"
    )
    placements = union_by_name(
        [tables["site_tool"].where(tool.is_placement), new_placements]
    )
    unlinked_tools = skew_join(placements, linked_sites, "site_id", "left_anti").select(
        "site_id", "tool_id"
    )
    return _with_literals(
        unlinked_tools, prop_name=SOURCE_PROPERTY, prop_value=tool.url
    )


def get_cohort_users(user_id_map: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return the mapped users listed in the cohort by eid or user id, twice if listed by both."""
    user_identifiers = user_id_map.selectExpr(
        "*", "explode(array_distinct(array(user_id, eid))) AS entry"
    )
    cohort_entries = distinct_keys(cohort, "eid").toDF("entry")
    return skew_join(user_identifiers, cohort_entries, "entry", "left_semi").drop(
        "entry"
    )


def revert(tables: Tables, tool: Tool, cohort: DataFrame) -> Changes:
    """Delete the source, the tool and the page from the cohort's `~user_id` workspaces.

    This is not the exact inverse of a rollout: `~eid` workspaces keep their install, and the three
    deletes are independent, so a deleted tool's other properties remain.
    """
    users = get_cohort_users(tables["user_id_map"], cohort)
    workspaces = materialize(users.selectExpr("'~' || user_id AS site_id"))
    return {
        "tool_property": Delete(tables["tool_property"], workspaces, tool.is_source),
        "site_tool": Delete(tables["site_tool"], workspaces, tool.is_placement),
        "site_page": Delete(tables["site_page"], workspaces, tool.has_title),
    }


def find_remaining_installs(tables: Tables, tool: Tool, cohort: DataFrame) -> DataFrame:
    """Count the pages, tools and sources of `tool` left in either workspace of each cohort user."""
    counts = count_by(
        ["site_id"],
        pages_left=tables["site_page"].where(tool.has_title),
        tools_left=tables["site_tool"].where(tool.has_title),
        sources_left=tables["tool_property"].where(tool.is_source),
    )
    workspaces = with_workspace_ids(get_cohort_users(tables["user_id_map"], cohort))
    return counts.join(distinct_keys(workspaces, "site_id"), "site_id", "left_semi")


def compute_install_coverage(tables: Tables, tool: Tool) -> DataFrame:
    """Classify each workspace's install as `absent`, `partial`, `complete` or `doubled`."""
    placements = tables["site_tool"].where(tool.is_placement)
    sources = tables["tool_property"].where(tool.is_source).select("tool_id")
    components = {
        "page_count": tables["site_page"].where(tool.has_title),
        "tool_count": placements,
        "linked_count": placements.join(sources, "tool_id", "left_semi"),
    }
    max_count = greatest(*components)
    min_count = least(*components)
    state = (
        when(max_count == 0, "absent")
        .when(max_count > 1, "doubled")
        .when(min_count == 1, "complete")
        .otherwise("partial")
    )
    workspaces = sites_of_type(tables["site"], [WORKSPACE_TYPE]).select("site_id")
    workspace_counts = join_totals(
        workspaces, count_by(["site_id"], **components), "site_id"
    )
    return workspace_counts.withColumn("install_state", state)


class DuplicateInstalls(NamedTuple):
    """Duplicates from repeated rollouts: `pages`, `tools`, and retained tools with extra `links`."""

    pages: DataFrame
    tools: DataFrame
    links: DataFrame

    def listed(self) -> DataFrame:
        """List each removal with its type (`removed`), `site_id`, `row_id` and `properties_removed`."""
        removals = {
            "page": self.pages.selectExpr("site_id", "page_id", "0L"),
            "tool": self.tools.selectExpr("site_id", "tool_id", "properties"),
            "links": self.links.selectExpr("site_id", "tool_id", "links - 1"),
        }
        columns = ("site_id", "row_id", "properties_removed")
        return union_with_label(
            "removed", **{k: df.toDF(*columns) for k, df in removals.items()}
        )


def find_duplicate_installs(tables: Tables, tool: Tool) -> DuplicateInstalls:
    """Find each workspace's duplicate installs, and the tool's pages that are empty without them.

    One install is retained per workspace, preferring one on a page with the tool's title in the
    same site, then one linked to the tool's URL, then the smallest id. A workspace with pages of
    that title retains at least one, falling back to the page with the smallest id.
    """
    workspaces = sites_of_type(tables["site"], [WORKSPACE_TYPE]).select("site_id")
    pages = skew_join(
        tables["site_page"].where(tool.has_title), workspaces, "site_id", "left_semi"
    )
    pages = pages.select("site_id", "page_id")
    properties = tables["tool_property"]
    counts = count_by(
        ["tool_id"], properties=properties, links=properties.where(tool.is_source)
    )
    installs = (
        tables["site_tool"]
        .where(tool.is_placement)
        .select("site_id", "page_id", "tool_id")
    )
    installs = skew_join(installs, workspaces, "site_id", "left_semi")
    installs = skew_join(
        installs, pages.withColumn("on_page", lit(True)), pages.columns, "left"
    )
    installs = materialize(join_totals(installs, counts, "tool_id"))
    retained_tools = _select_first_per_site(
        installs, "on_page IS NULL, links = 0", "tool_id"
    )
    duplicate_tools = materialize(installs.join(retained_tools, "tool_id", "left_anti"))

    remaining_tools = tables["site_tool"].join(duplicate_tools, "tool_id", "left_anti")
    occupied_pages = distinct_keys(remaining_tools, "page_id").withColumn(
        "occupied", lit(True)
    )
    pages = materialize(pages.join(occupied_pages, "page_id", "left"))
    retained_pages = _select_first_per_site(pages, "occupied IS NULL", "page_id")
    empty_pages = pages.where("occupied IS NULL").join(
        retained_pages, "page_id", "left_anti"
    )
    multi_link_tools = installs.where("links > 1").join(
        duplicate_tools, "tool_id", "left_anti"
    )
    return DuplicateInstalls(
        materialize(empty_pages), duplicate_tools, materialize(multi_link_tools)
    )


def remove_duplicate_installs(
    tables: Tables, tool: Tool, duplicates: DuplicateInstalls
) -> Changes:
    """Delete duplicate pages, duplicate tools with their properties, and all but a tool's first link.

    Property order is only available in an export. Otherwise the smallest URL is treated as first.
    """
    properties = tables["tool_property"]
    order = (asc_nulls_last("prop_position"), "prop_value")
    row_number = F.row_number().over(Window.partitionBy("tool_id").orderBy(*order))
    affected_props = skew_join(properties, duplicates.links, "tool_id", "left_semi")
    first_links = (
        affected_props.where(tool.is_source)
        .withColumn("_number", row_number)
        .where("_number = 1")
    )
    # Identical rows cannot be deleted individually, so delete all and reinsert the retained ones.
    retained_props = affected_props.where(~tool.is_source.eqNullSafe(True)).union(
        first_links.drop("_number")
    )
    tools_to_clear = union_by_name([duplicates.tools, duplicates.links]).select(
        "tool_id"
    )
    return {
        "tool_property": Merge(
            Delete(properties, tools_to_clear), Insert(properties, retained_props)
        ),
        "site_tool": Delete(tables["site_tool"], duplicates.tools.select("tool_id")),
        "site_page": Delete(tables["site_page"], duplicates.pages.select("page_id")),
    }


def compute_page_moves(
    site_page: DataFrame, title: str, position: int = MENU_POSITION
) -> DataFrame:
    """Return the old and new order of each page affected by moving `title` pages to `position`.

    Pages at that position with a different, non-null title shift down by one. Shifts do not
    cascade, so positions can collide.
    """
    old_order = col("site_order")
    target_pages = site_page.where(col("title") == title)
    pages_at_position = site_page.where(
        (old_order == position) & (col("title") != title)
    )
    displaced_pages = skew_join(
        pages_at_position,
        distinct_keys(target_pages, "site_id"),
        "site_id",
        "left_semi",
    )

    def build_moves(pages: DataFrame, new_order: int) -> DataFrame:
        order_cols = [old_order.alias("old_order"), lit(new_order).alias("new_order")]
        return pages.select("page_id", "site_id", "title", *order_cols)

    pages_to_move = target_pages.where(~old_order.eqNullSafe(position))
    return build_moves(pages_to_move, position).unionByName(
        build_moves(displaced_pages, position + 1)
    )


def reposition(
    site_page: DataFrame, title: str, position: int = MENU_POSITION
) -> Changes:
    """Update `site_order` with the moves from `compute_page_moves`."""
    updates = compute_page_moves(site_page, title, position).selectExpr(
        "page_id", "new_order AS site_order"
    )
    is_candidate = (col("title") == title) | (col("site_order") == position)
    return {
        "site_page": Update(
            site_page, materialize(updates), "page_id", among=is_candidate
        )
    }


def position_clashes(
    site_page: DataFrame, title: str, position: int = MENU_POSITION
) -> DataFrame:
    """Return the menu positions that multiple pages would share after `reposition`."""
    position_counts = site_page.groupBy("site_id", "site_order").agg(
        count("*").alias("pages"),
        count_if(col("title") == title).alias("promoted"),
        count_if((col("title") != title) & (col("site_order") == position)).alias(
            "in_way"
        ),
    )
    has_target_page = expr(
        "site_id IS NOT NULL AND sum(promoted) OVER (PARTITION BY site_id) > 0"
    )
    position_counts = position_counts.withColumn(
        "displaced", when(has_target_page, col("in_way")).otherwise(0)
    )
    partial_counts = position_counts.selectExpr(
        "site_id",
        f"stack(3, site_order, pages, pages - promoted - displaced, {position}, 0L, promoted, "
        f"{position + 1}, 0L, displaced) AS (site_order, before, after)",
    )
    counts = partial_counts.groupBy("site_id", "site_order").agg(
        F.sum("before").alias("pages_before"), F.sum("after").alias("pages_after")
    )
    return counts.where("site_order IS NOT NULL AND pages_after > 1")


def _select_first_per_site(df: DataFrame, sort_keys: str, id_column: str) -> DataFrame:
    first_id = expr(f"min(struct({sort_keys}, {id_column})).{id_column} AS {id_column}")
    return df.groupBy("site_id").agg(first_id).select(id_column)


def _with_literals(df: DataFrame, **values: str | int) -> DataFrame:
    return df.withColumns({name: lit(value) for name, value in values.items()})
