"""Migration tracking: attempts, deletion requests and the site managers who need to act."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    sort_array,
    struct,
    when,
)

from sitesunset.algorithms import timeline
from sitesunset.algorithms.components import component_labels
from sitesunset.algorithms.joins import count_by, skew_join, union_by_name, join_totals
from sitesunset.algorithms.set_cover import find_minimal_cover
from sitesunset.execution import materialize
from sitesunset.operators.inventory import stored_bytes
from sitesunset.operators.sites import (
    find_pending_sites,
    get_site_managers,
    sites_of_type,
)
from sitesunset.sources.schemas import Tables


def migration_status(migration: DataFrame, name_substring: str) -> DataFrame:
    """Return all attempts of the bulk runs whose name contains the literal `name_substring`."""
    attempts = migration.where(col("bulk_migration_name").contains(name_substring))
    return attempts.select("site_id", "bulk_migration_name", "status")


def migration_progress(migration: DataFrame) -> DataFrame:
    """Summarize each bulk run by the latest status of its sites. Null timestamps sort as oldest."""
    group_keys = ["bulk_migration_name", "site_id"]
    per_site = (
        migration.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("attempts"),
            F.max(struct("record_time", "record_id", "status")).alias("latest"),
        )
    )
    site_count = count("*")
    ok, failed = (
        count_if(col("latest.status") == status) for status in ("ok", "failed")
    )
    return per_site.groupBy("bulk_migration_name").agg(
        F.sum("attempts").alias("attempts"),
        site_count.alias("sites"),
        ok.alias("ok_sites"),
        failed.alias("failed_sites"),
        (site_count - ok - failed).alias("other_sites"),
        (ok / site_count).alias("ok_share"),
        F.max("latest.record_time").alias("last_attempt"),
    )


def deletion_requests(delete_choice: DataFrame) -> DataFrame:
    """Return all deletion requests as recorded; `user_id` is the requester's login name."""
    return delete_choice.selectExpr("site_id", "eid AS user_id", "consent_time")


def deletion_consent(tables: Tables) -> DataFrame:
    """Report whether all, some or none of each flagged existing site's managers requested deletion."""
    requests = (
        tables["delete_choice"]
        .groupBy("site_id", "eid")
        .agg(F.min("consent_time").alias("at"))
    )
    flagged = (
        tables["site"]
        .select("site_id")
        .join(
            requests.groupBy("site_id").agg(
                count("eid").alias("requesters"), F.min("at").alias("first_request")
            ),
            "site_id",
        )
    )
    managers = get_site_managers(tables, flagged).join(
        tables["user_id_map"], "user_id", "left"
    )
    consent = skew_join(
        managers, requests.withColumn("asked", lit(True)), ["site_id", "eid"], "left"
    )
    counts = consent.groupBy("site_id").agg(
        count("*").alias("managers"), count("asked").alias("consenting")
    )
    verdict = (
        when(col("consenting") == 0, "none")
        .when(col("consenting") == col("managers"), "all")
        .otherwise("some")
    )
    return join_totals(flagged, counts, "site_id").withColumn("verdict", verdict)


def match_requests_to_purges(
    requests: DataFrame,
    purges: DataFrame,
    deadline: timedelta,
    num_slices: int | None = None,
) -> DataFrame:
    """Match each request to its site's first `purged_at` within `deadline` after `requested_at`.

    This is a forward as-of join: requests and purges are unioned and ordered by descending time,
    and each request takes the running minimum of `purged_at`. A range join would pair all of a
    site's requests with all of its purges.
    """
    events = union_by_name([requests, purges.select("site_id", "purged_at").distinct()])
    events = events.withColumn("time", coalesce("requested_at", "purged_at"))
    order = [desc("time"), asc_nulls_first("requested_at"), "record_id"]
    events = timeline.add_range_slices(events, "site_id", order, num_slices)
    matched = timeline.running_min(
        events, "site_id", order, col("purged_at"), "next_purge"
    )
    within_deadline = col("next_purge") - col("requested_at") <= lit(deadline)
    return matched.where("requested_at IS NOT NULL").select(
        *requests.columns, when(within_deadline, col("next_purge")).alias("purged_at")
    )


def unrecorded_sites(tables: Tables, log: DataFrame) -> DataFrame:
    """Return project sites that lack a migration, deletion request or logged action, per `kind`.

    A record with a null `site_id` could belong to any site, so a single one makes `is_certain`
    false for every row of its kind.
    """
    records = {
        "migration": tables["migration"],
        "delete_choice": tables["delete_choice"],
        "action": log,
    }
    counts = materialize(count_by(["site_id"], **records))
    sites = join_totals(
        sites_of_type(tables["site"]).select("site_id"), counts, "site_id"
    )
    missing = sites.unpivot("site_id", list(records), "kind", "records").where(
        "records = 0"
    )
    # At most one row per kind, so this is safe to broadcast.
    null_id_counts = counts.where("site_id IS NULL").unpivot(
        [], list(records), "kind", "strays"
    )
    return missing.join(broadcast(null_id_counts), "kind", "left").selectExpr(
        "site_id", "kind", "coalesce(strays, 0) = 0 AS is_certain"
    )


def get_pending_sites_by_manager(tables: Tables) -> DataFrame:
    """Return `user_id`, `site_id` and `resource_bytes` for unmigrated, unflagged project sites."""
    managers = get_site_managers(tables, find_pending_sites(tables))
    return skew_join(
        managers, stored_bytes(tables["site_resource"]), "site_id", "left"
    ).fillna(0)


def manager_notices(tables: Tables, sites_per_notice: int | None = None) -> DataFrame:
    """Build one reminder per mapped manager, listing their pending sites.

    Each notice is a single row, so an account that manages millions of sites requires
    `sites_per_notice`, which splits its sorted sites into notices numbered by `part`.
    """
    pending = get_pending_sites_by_manager(tables)
    group_keys = ["user_id"]
    if sites_per_notice:
        pending = timeline.add_range_slices(pending, "user_id", ["site_id"])
        pending = timeline.running_sum(
            pending, "user_id", ["site_id"], lit(1), "position"
        )
        group_keys.append(ceil(col("position") / sites_per_notice).alias("part"))
    notices = pending.groupBy(*group_keys).agg(
        count("*").alias("site_count"),
        sort_array(collect_list("site_id")).alias("site_ids"),
        F.sum("resource_bytes").alias("total_bytes"),
    )
    return tables["user_id_map"].select("user_id", "eid").join(notices, "user_id")


def migration_groups(tables: Tables, sites: DataFrame | None = None) -> DataFrame:
    """Group `sites` (default: all project sites) into connected components by shared managers.

    `group_id` is the smallest site id in the group. Linking each site to its manager's smallest
    site id produces the same components as linking all pairs.
    """
    sites = (sites_of_type(tables["site"]) if sites is None else sites).select(
        "site_id"
    )
    managers = get_site_managers(tables, sites)
    hubs = managers.groupBy("user_id").agg(F.min("site_id").alias("hub"))
    labels = component_labels(
        skew_join(managers, hubs, "user_id").select("site_id", "hub")
    )
    groups = labels.groupBy("label").agg(
        F.min("node").alias("first"), count("*").alias("size")
    )
    site_groups = skew_join(labels, groups, "label").withColumnRenamed(
        "node", "site_id"
    )
    return sites.join(site_groups, "site_id", "left").selectExpr(
        "site_id",
        "coalesce(first, site_id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def assign_site_contacts(tables: Tables) -> DataFrame:
    """Assign each project site a contact from its mapped managers, using a minimal set cover."""
    sites = sites_of_type(tables["site"]).select("site_id")
    mapped_managers = get_site_managers(tables, sites).join(
        tables["user_id_map"], "user_id", "left_semi"
    )
    candidates = materialize(mapped_managers)
    cover = find_minimal_cover(candidates, "site_id", "user_id").withColumn(
        "chosen", col("user_id")
    )
    contacts = (
        skew_join(candidates, cover, "user_id", "left")
        .groupBy("site_id")
        .agg(count("*").alias("candidates"), F.min("chosen").alias("contact_user_id"))
    )
    return sites.join(contacts, "site_id", "left").fillna(0)
