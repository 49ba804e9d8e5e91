"""Membership health check: find and repair sites that cannot list their members.

The platform cannot list a site's members if one of them is missing from the user directory. The
error identifies that user, and deleting their memberships repairs the site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    format_string,
    inline,
    lit,
    md5,
    sort_array,
    struct,
    translate,
    when,
)

from sitesunset.algorithms.joins import distinct_keys, skew_join, join_totals
from sitesunset.changes import Changes, Delete, Insert
from sitesunset.execution import materialize
from sitesunset.functions import responses
from sitesunset.functions.text import null_if_empty
from sitesunset.operators.action_log import logged_purges
from sitesunset.operators.memberships import REALM_MEMBER_KEY, find_missing_rows
from sitesunset.operators.realms import (
    MatchMode,
    join_own_realms,
    get_matching_realm_keys,
)
from sitesunset.operators.sites import IS_ACTIVE, get_site_managers
from sitesunset.sources.schemas import Tables

CHECK_LOG_SCHEMA = "site_id string, status string, message string"


def parse_responses(response_df: DataFrame) -> DataFrame:
    """Parse each `payload` into `site_id`, `status`, `outcome`, `eid` and `detail`, then drop it.

    The outcome is the first of ok, unknown_site, repairable and unknown_error that applies. The
    raw payload is kept as `detail` only for unknown errors.
    """
    payload = col("payload")
    passthrough_cols = response_df.drop("payload").columns
    # The generator blocks predicate pushdown, which would inline the regexes into later filters.
    with_head = response_df.withColumn("_head", responses.truncate_at_last_url(payload))
    captures = explode(array(responses.extract_captures(payload, col("_head"))))
    parsed = with_head.withColumn("_found", captures).withColumns(
        responses.parse_fields(col("_found"))
    )
    outcome = (
        when(col("status") == "200", "ok")
        .when(col("status") == "501", "unknown_site")
        .when(col("eid").isNotNull(), "repairable")
        .otherwise("unknown_error")
    )
    return parsed.select(
        *passthrough_cols,
        "site_id",
        "status",
        outcome.alias("outcome"),
        "eid",
        when(outcome == "unknown_error", payload).alias("detail"),
    )


def check_log(classified: DataFrame) -> DataFrame:
    """Build the administrators' log: site, status and a readable message for each response."""
    message = concat_ws(
        ": ",
        translate("outcome", "_", " "),
        when(col("outcome") == "repairable", concat(lit("remove "), "eid")),
        "detail",
    )
    return classified.select("site_id", "status", message.alias("message"))


def reconcile_reported_members(tables: Tables, response_df: DataFrame) -> DataFrame:
    """Check each `login` and `role_name` that the service reported for a site against the tables.

    `responses` counts the successful responses that list it, and `last_seen` is the latest one's
    time. The `verdict` is the first of unknown_login, no_membership, inactive and other_role that
    applies, or else confirmed. A login shared by several users is confirmed if any of them matches.
    """
    ok_responses = parse_responses(
        response_df.withColumn("text", col("payload"))
    ).where("outcome = 'ok'")
    member_fields = inline(responses.parse_members(col("text")))
    response_members = ok_responses.select(
        "text_id", "received_at", "site_id", member_fields
    ).distinct()
    reported = materialize(
        response_members.groupBy("site_id", "login", "role_name").agg(
            count("*").alias("responses"), F.max("received_at").alias("last_seen")
        )
    )
    users = tables["user_id_map"].selectExpr("user_id", "eid AS login")
    sites = distinct_keys(reported, "site_id")
    members = join_own_realms(tables["realm_member"], tables["realm"], sites)
    members = skew_join(members, users, "user_id").join(
        tables["realm_role"], "role_key", "left"
    )
    stored = members.groupBy("site_id", "login").agg(
        expr(f"count_if({IS_ACTIVE}) AS active_rows"),
        expr(f"collect_set(role_name) FILTER (WHERE {IS_ACTIVE}) AS active_roles"),
    )
    known_logins = distinct_keys(users, "login").withColumn("is_known", lit(True))
    verdict = (
        when(col("is_known").isNull(), "unknown_login")
        .when(col("active_rows").isNull(), "no_membership")
        .when(col("active_rows") == 0, "inactive")
        .when(~array_contains("active_roles", col("role_name")), "other_role")
        .otherwise("confirmed")
    )
    joined = skew_join(
        reported.join(stored, ["site_id", "login"], "left"),
        known_logins,
        "login",
        "left",
    )
    return joined.select(*reported.columns, verdict.alias("verdict"))


def repairable(classified: DataFrame) -> DataFrame:
    return classified.where("outcome = 'repairable'")


def repair_lists(classified: DataFrame) -> dict[str, DataFrame]:
    """Return the distinct `sites` failing on an unknown user and those `users`' distinct eids."""
    reports = materialize(repairable(classified).select("site_id", "eid"))
    return {
        "sites": reports.selectExpr("site_id AS entry").dropna().distinct(),
        "users": reports.selectExpr("eid AS entry").distinct(),
    }


def unknown_users(user_id_map: DataFrame, classified: DataFrame) -> DataFrame:
    """Return `user_id` and `eid` for each mapped user whose eid is in a repairable response."""
    return _find_users_by_eid(user_id_map, repairable(classified))


def sites_with_unknown_members(tables: Tables, classified: DataFrame) -> DataFrame:
    """Count each affected site's `unknown_members`, and how many its own responses reported.

    A response reports only the first unknown member, and the check covers only some sites. An
    unknown user breaks every site they belong to, so these sites are broken even if unchecked.
    """
    reports = materialize(repairable(classified).select("site_id", "eid").distinct())
    memberships = skew_join(
        tables["realm_member"],
        _find_users_by_eid(tables["user_id_map"], reports),
        "user_id",
    )
    memberships = memberships.select(*REALM_MEMBER_KEY, "eid").distinct()
    members = join_own_realms(memberships, tables["realm"], tables["site"])
    flagged = skew_join(
        members, reports.withColumn("seen", lit(True)), ["site_id", "eid"], "left"
    )
    return flagged.groupBy("site_id").agg(
        count("*").alias("unknown_members"), count("seen").alias("reported_members")
    )


def remove_members(realm_member: DataFrame, users: DataFrame) -> Changes:
    """Delete the users' memberships in all realms, since a missing account breaks all its sites."""
    return {"realm_member": Delete(realm_member, users.select("user_id"))}


def reinstate_members(
    tables: Tables, backup: DataFrame, eids: DataFrame, log: DataFrame
) -> Changes:
    """Restore the missing memberships of the users with these `eids` from `backup`.

    The backup is an exact copy, so every row of a missing membership is restored. Sites marked as
    purged in the `log` stay empty, even though the backup may predate their purge.
    """
    users = _find_users_by_eid(tables["user_id_map"], eids).select("user_id")
    missing = find_missing_rows(tables["realm_member"], backup, users, REALM_MEMBER_KEY)
    purged_realms = get_matching_realm_keys(
        tables["realm"], logged_purges(log), MatchMode.PREFIX
    )
    to_insert = skew_join(missing, purged_realms, "realm_key", "left_anti")
    return {"realm_member": Insert(tables["realm_member"], to_insert)}


def check_coverage(classified: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the check counts and latest outcome for each site in `ids`."""
    latest = F.max(struct("received_at", "text_id", "outcome"))
    checks = classified.groupBy("site_id").agg(
        count("*").alias("responses"),
        count_if(col("outcome") != "ok").alias("failures"),
        latest["outcome"].alias("last_outcome"),
        latest["received_at"].alias("last_checked_at"),
    )
    coverage = ids.select("site_id").distinct().join(checks, "site_id", "left")
    return coverage.fillna({"responses": 0, "failures": 0, "last_outcome": "unchecked"})


def sites_left_without_manager(
    tables: Tables, sites: DataFrame, removed_users: DataFrame
) -> DataFrame:
    """Return the `sites` with no manager besides `removed_users`, with remaining member counts.

    Managers are a small fraction of all memberships, so sites are filtered on managers first and
    members are counted only for the few sites that match.
    """
    removals = removed_users.select("user_id", lit(True).alias("leaves"))
    managers = skew_join(get_site_managers(tables, sites), removals, "user_id", "left")
    manager_counts = managers.groupBy("site_id").agg(
        count("*").alias("managers"), count("leaves").alias("managers_removed")
    )
    site_counts = join_totals(sites.select("site_id"), manager_counts, "site_id")
    unmanaged_sites = materialize(
        site_counts.where("managers = managers_removed").drop("managers")
    )

    members = join_own_realms(
        tables["realm_member"].where(IS_ACTIVE), tables["realm"], unmanaged_sites
    )
    remaining_members = skew_join(members, removals, "user_id", "left_anti")
    member_counts = remaining_members.groupBy("site_id").agg(
        count_distinct("user_id").alias("members_left")
    )
    return join_totals(unmanaged_sites, member_counts, "site_id")


def group_errors_by_cause(classified: DataFrame) -> DataFrame:
    """The unknown errors, each with a `cause_id`, a kind of `failure` and a `message` template.

    Errors have the same cause if they read the same once names, ids and numbers are masked. Where
    a response was cut off is chance, so those differ only by the kind of body that they began.
    `status` becomes that of the closing line, since a body can quote another.
    """
    detail = col("detail")
    status = col("status")
    message = col("message")
    template = null_if_empty(responses.extract_message_template(detail, col("site_id")))
    normalized_message = (
        when(
            status.isNotNull(), coalesce(template, format_string("<status %s>", status))
        )
        .when(detail.rlike(r"\A\s*[\[{]"), "<json>")
        .when(detail.rlike(r"\A\s*<"), "<html>")
        .when(detail.rlike(r"\S"), "<text>")
        .otherwise("")
    )
    failure = (
        when(message == "", "no_response")
        .when(status.isNull(), "cut_off")
        .when(status == "000", "no_connection")
        .when(message.contains(responses.USER_PLACEHOLDER), "unreadable_user")
        .when(status.startswith("4"), "request_refused")
        .otherwise("server_fault")
    )
    return (
        classified.where("outcome = 'unknown_error'")
        .withColumn("status", responses.extract_final_status(detail))
        .withColumn("message", normalized_message)
        .withColumn("failure", failure)
        .withColumn("cause_id", md5(concat_ws("\n", "failure", "message")))
        .drop("outcome", "eid", "detail")
    )


def summarize_causes(causes: DataFrame) -> DataFrame:
    """Return one row per cause with response and site counts, time range and an example response."""
    return causes.groupBy("cause_id", "failure", "message").agg(
        array_join(sort_array(collect_set("status")), ",").alias("statuses"),
        count("*").alias("responses"),
        count_distinct("site_id").alias("sites"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        F.min("text_id").alias("example_text_id"),
    )


def _find_users_by_eid(user_id_map: DataFrame, eids: DataFrame) -> DataFrame:
    users = skew_join(user_id_map, distinct_keys(eids, "eid"), "eid", "left_semi")
    return materialize(users.select("user_id", "eid"))
