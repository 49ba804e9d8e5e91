"""Site retirement lifecycle: dormancy, migration waves, retirement stages and unmigrated content."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    greatest,
    lit,
    row_number,
    when,
)

from sitesunset.algorithms import timeline
from sitesunset.algorithms.joins import (
    skew_join,
    union_by_name,
    union_with_label,
    join_totals,
)
from sitesunset.config import ConfigError
from sitesunset.execution import materialize
from sitesunset.operators.action_log import logged_purges, logged_read_only
from sitesunset.operators.inventory import stored_bytes
from sitesunset.operators.migrations import migration_groups
from sitesunset.operators.realms import join_own_realms
from sitesunset.operators.sites import IS_ACTIVE, find_pending_sites, sites_of_type
from sitesunset.sources.schemas import Tables

DEFAULT_WAVES = 12
DORMANT_DAYS = 365
# Fixed migration cost added to each site's size, so empty sites are also balanced across waves.
SITE_OVERHEAD_BYTES = 10_000_000


def dormant_sites(tables: Tables, today: date, days: int = DORMANT_DAYS) -> DataFrame:
    """Return project sites with no new files or mail for more than `days` days.

    These sites may not be worth migrating. Content without a `record_time` falls back to
    `arrived_at`, and site creation counts as activity. Sites with no date at all are included with
    null `last_activity` and `idle_days`.
    """
    content = union_by_name([tables["site_resource"], tables["site_message"]]).groupBy(
        "site_id"
    )
    content = content.agg(
        F.max(coalesce("record_time", "arrived_at")).alias("last_content"),
        F.sum("size_bytes").alias("stored_bytes"),
    )
    last_activity = greatest("last_content", "created_on")
    sites = sites_of_type(tables["site"]).join(content, "site_id", "left")
    activity = sites.select(
        "site_id",
        "title",
        last_activity.alias("last_activity"),
        datediff(lit(today), last_activity.cast("date")).alias("idle_days"),
        coalesce("stored_bytes", lit(0)).alias("stored_bytes"),
    )
    dormant = materialize(
        activity.where((col("idle_days") > days) | col("idle_days").isNull())
    )
    members = join_own_realms(
        tables["realm_member"].where(IS_ACTIVE), tables["realm"], dormant
    )
    counts = members.groupBy("site_id").agg(
        count_distinct("user_id").alias("active_members")
    )
    return join_totals(dormant, counts, "site_id")


def plan_waves(tables: Tables, num_waves: int = DEFAULT_WAVES) -> DataFrame:
    """Assign each pending site to one of `num_waves` bulk runs of roughly equal size in bytes.

    Sites that share managers form a group and get the same `wave`. Groups are scheduled smallest
    first, so most finish early. An `oversized` group exceeds an even share of the bytes and gets a
    dedicated wave at the end.
    """
    if num_waves < 1:
        raise ConfigError("a plan needs at least one wave")
    sites = migration_groups(tables, find_pending_sites(tables)).select(
        "site_id", "group_id"
    )
    sites = materialize(
        join_totals(sites, stored_bytes(tables["site_resource"]), "site_id")
    )
    effort = F.sum(col("resource_bytes") + SITE_OVERHEAD_BYTES).alias("effort")
    groups = sites.groupBy("group_id").agg(effort, lit(0).alias("queue"))

    order = ["effort", "group_id"]
    queue = timeline.add_range_slices(groups, "queue", order)
    queue = timeline.running_sum(queue, "queue", order, col("effort"), "done")
    largest_first = Window.partitionBy("queue").orderBy(desc("done"))
    largest = queue.orderBy(desc("done")).limit(num_waves - 1)
    last_waves = largest.withColumn(
        "own_wave", num_waves + 1 - row_number().over(largest_first)
    )
    oversized = last_waves.where("effort * own_wave > done").select(
        "group_id", "own_wave"
    )
    queue = materialize(queue.join(broadcast(oversized), "group_id", "left"))

    shared_waves, shared_effort = queue.selectExpr(
        f"{num_waves} - count(own_wave)",
        "nvl(sum(effort) FILTER (WHERE own_wave IS NULL), 1)",
    ).first()
    midpoint_wave = f"(2 * done - effort) * {shared_waves} DIV {2 * shared_effort} + 1"
    schedule = queue.selectExpr(
        "group_id",
        f"int(nvl(own_wave, {midpoint_wave})) AS wave",
        "own_wave IS NOT NULL AS oversized",
    )
    return skew_join(sites, schedule, "group_id").select(
        *sites.columns, "wave", "oversized"
    )


def retirement_stages(tables: Tables, log: DataFrame) -> DataFrame:
    """Return the furthest `stage` each project site has reached, with timestamps for its steps.

    The stages are pending, flagged, migrated, ready (flagged and migrated), read_only and purged.
    `purged_too_early` is true if no successful migration or deletion request is dated at or before
    the purge.
    """

    def get_first_event(records: DataFrame, time_col: str, step: str) -> DataFrame:
        step_flag = lit(True).alias(step)
        return records.groupBy("site_id").agg(
            step_flag, F.min(time_col).alias(f"{step}_at")
        )

    migrated = col("migrated")
    flagged = col("flagged")
    purged = col("purged_at").isNotNull()
    stage = (
        when(purged, "purged")
        .when(col("logged_read_only"), "read_only")
        .when(migrated & flagged, "ready")
        .when(migrated, "migrated")
        .when(flagged, "flagged")
        .otherwise("pending")
    )
    purge_allowed = expr("(least(migrated_at, flagged_at) <= purged_at) IS TRUE")
    return (
        sites_of_type(tables["site"])
        .join(
            get_first_event(
                _get_successful_migrations(tables), "record_time", "migrated"
            ),
            "site_id",
            "left",
        )
        .join(
            get_first_event(tables["delete_choice"], "consent_time", "flagged"),
            "site_id",
            "left",
        )
        .join(logged_read_only(log), "site_id", "left")
        .join(logged_purges(log), "site_id", "left")
        .select(
            "site_id",
            stage.alias("stage"),
            "migrated_at",
            "flagged_at",
            "purged_at",
            (purged & ~purge_allowed).alias("purged_too_early"),
        )
    )


def content_added_since_migration(tables: Tables) -> DataFrame:
    """Return existing sites that received files or mail after their last successful migration.

    That content is missing from the replacement platform, so these sites must be migrated again
    before they are retired. Rows with a null `record_time` are ignored.
    """
    migrations = (
        _get_successful_migrations(tables)
        .groupBy("site_id")
        .agg(F.max("record_time").alias("migrated_at"))
    )
    content = union_with_label(
        "kind", file=tables["site_resource"], mail=tables["site_message"]
    )
    return (
        skew_join(content, migrations, "site_id")
        .where("record_time > migrated_at")
        .groupBy("site_id", "migrated_at")
        .agg(
            count_if(col("kind") == "file").alias("new_files"),
            expr("coalesce(sum(size_bytes), 0) AS new_bytes"),
            count_if(col("kind") == "mail").alias("new_mails"),
            F.max("record_time").alias("last_added_at"),
        )
        .join(tables["site"], "site_id", "left_semi")
    )


def _get_successful_migrations(tables: Tables) -> DataFrame:
    return tables["migration"].where("status = 'ok'")
