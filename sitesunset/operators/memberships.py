"""Purging, restoring, verifying, capping and reconciling memberships.

The platform stores memberships in two tables: `realm_member` is the source of truth for
authorization, and `site_user` is a denormalized per-site copy of the active memberships.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    row_number,
    sort_array,
    when,
)

from sitesunset.algorithms.joins import (
    count_for_keys,
    distinct_keys,
    skew_join,
    union_by_name,
    union_with_label,
    join_totals,
)
from sitesunset.algorithms.set_similarity import find_similar_sets
from sitesunset.algorithms.substring_join import substring_join
from sitesunset.changes import Append, Changes, Delete, Insert, Merge, DeleteExcept
from sitesunset.config import ConfigError
from sitesunset.execution import materialize, prepare_for_join
from sitesunset.operators.action_log import (
    DELETE_MEMBERS,
    UNDELETE_MEMBERS,
    ActionLog,
    logged_purges,
)
from sitesunset.operators.realms import (
    SITE_PREFIX,
    MatchMode,
    count_by_matching_realm,
    count_in_matching_realms,
    join_own_realms,
    get_matching_realm_keys,
    own_realms,
)
from sitesunset.operators.sites import (
    IS_ACTIVE,
    filter_existing_sites,
    get_site_managers,
    sites_of_type,
    unpublish_sites,
)
from sitesunset.sources.schemas import Tables

SITE_USER_KEY = ["site_id", "user_id"]
REALM_MEMBER_KEY = ["realm_key", "user_id"]
DEFAULT_CAP = 12
# Values of `permission` in site_user.
MAY_MANAGE, MAY_VISIT = -1, 1


def build_roster(tables: Tables, members: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the roles of `members` in the listed sites, using platform-independent names.

    `user_id` holds the login name. Inactive members are included; unmapped users and roles are not.
    """
    sites = filter_existing_sites(tables["site"], ids)
    return (
        join_own_realms(members, tables["realm"], sites)
        .join(tables["user_id_map"], "user_id")
        .join(tables["realm_role"], "role_key")
        .selectExpr("site_id", "eid AS user_id", "role_name")
    )


def purge(
    tables: Tables, ids: DataFrame, log: ActionLog, match: MatchMode = MatchMode.PREFIX
) -> Changes:
    """Log the listed sites, archive and delete their memberships, and unpublish them.

    All steps read the same snapshot, so the order of the list does not matter.
    """
    sites = prepare_for_join(distinct_keys(ids, "site_id"))
    realms = get_matching_realm_keys(tables["realm"], sites, match)
    user_delete = Delete(tables["site_user"], sites).joined_once()
    member_delete = Delete(tables["realm_member"], realms).joined_once()
    return {
        **log.record(ids, DELETE_MEMBERS),
        "archive_roster": Append(build_roster(tables, member_delete.rows, sites)),
        "archive_site_user": Append(user_delete.rows),
        "archive_realm_member": Append(member_delete.rows),
        "site_user": user_delete,
        "realm_member": member_delete,
        **unpublish_sites(tables["site"], sites),
    }


def restore(
    tables: Tables,
    ids: DataFrame,
    log: ActionLog,
    match: MatchMode = MatchMode.PREFIX,
    skip_existing: bool = True,
) -> Changes:
    """Log the listed sites and restore their archived memberships.

    Sites stay unpublished and the archive tables are unchanged. With `skip_existing`, each missing
    key is inserted once; otherwise every archived row is inserted.
    """
    sites = prepare_for_join(distinct_keys(ids, "site_id"))
    return {
        **log.record(ids, UNDELETE_MEMBERS),
        **_build_restore_inserts(tables, sites, match, skip_existing),
    }


def find_missing_rows(
    live: DataFrame, archived: DataFrame, scope: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the `archived` rows that match `scope` and whose key is missing from `live`."""
    live_keys = (
        skew_join(live, scope, scope.columns, "left_semi").select(*key_cols).distinct()
    )
    return _filter_saved_rows(archived, scope, key_cols).join(
        live_keys, key_cols, "left_anti"
    )


def undo_readiness(tables: Tables, ids: DataFrame) -> DataFrame:
    """Count the archived rows and the rows that `restore` would insert for each listed id.

    An undo logs every entry as restored, even if nothing was ever archived for it. The `verdict`
    is ready, nothing_missing or nothing_archived.
    """
    sites = prepare_for_join(distinct_keys(ids, "site_id"))
    inserts = _build_restore_inserts(
        tables, sites, MatchMode.PREFIX, skip_existing=True
    )
    user_counts = count_for_keys(
        sites,
        archived_users=tables["archive_site_user"],
        returning_users=inserts["site_user"].rows,
    )
    member_counts = count_in_matching_realms(
        tables["realm"],
        sites,
        MatchMode.PREFIX,
        archived_members=tables["archive_realm_member"],
        returning_members=inserts["realm_member"].rows,
    )
    verdict = (
        when(expr("returning_users + returning_members > 0"), "ready")
        .when(expr("archived_users + archived_members > 0"), "nothing_missing")
        .otherwise("nothing_archived")
    )
    counts = join_totals(
        join_totals(sites, user_counts, "site_id"), member_counts, "site_id"
    )
    return counts.withColumn("verdict", verdict)


def verify_purge(
    tables: Tables, ids: DataFrame, match: MatchMode = MatchMode.TAIL
) -> DataFrame:
    """Report listed sites that still have users or memberships, or are still published.

    Fully purged sites produce no rows. `MatchMode.TAIL` also checks realms such as `/user/<id>`,
    which a purge does not modify.
    """
    ids = prepare_for_join(distinct_keys(ids, "site_id"))
    users = count_for_keys(ids, row_count=tables["site_user"])
    members = count_by_matching_realm(
        tables["realm"], ids, match, row_count=tables["realm_member"]
    )
    published = filter_existing_sites(tables["site"].where("published = 1"), ids)
    return union_with_label(
        "finding",
        site_user=users.selectExpr("site_id", "site_id AS scope_id", "row_count"),
        realm_member=members.selectExpr("site_id", "realm_id AS scope_id", "row_count"),
        published=published.selectExpr(
            "site_id", "site_id AS scope_id", "1L AS row_count"
        ),
    )


def purge_compliance(tables: Tables, log: DataFrame) -> DataFrame:
    """Report the remaining data of every site logged as purged, without needing a verify list.

    Memberships are counted in the site's own realm and in all realms nested under it.
    """
    purged = materialize(logged_purges(log))
    within_site = f"startswith(scope_id || '/', '{SITE_PREFIX}' || site_id || '/')"
    findings = verify_purge(tables, purged, MatchMode.PREFIX)
    findings = findings.where(f"finding != 'realm_member' OR {within_site}").groupBy(
        "site_id"
    )
    finding_types = ["site_user", "realm_member", "published"]
    remaining_counts = findings.pivot("finding", finding_types).sum("row_count")
    return join_totals(purged, remaining_counts, "site_id").selectExpr(
        *purged.columns,
        "site_user AS site_user_rows",
        "realm_member AS member_rows",
        "published > 0 AS still_published",
        "site_user + realm_member + published = 0 AS is_clean",
    )


def purge_collateral(tables: Tables, ids: DataFrame) -> DataFrame:
    """Return unlisted sites whose id starts with a listed id, and how many users they would lose."""
    ids = distinct_keys(ids, "site_id")
    unlisted = tables["site"].select("site_id").join(ids, "site_id", "left_anti")
    listed = ids.toDF("listed_id")
    matches = substring_join(
        unlisted, col("site_id"), listed, col("listed_id"), at_start=True
    )
    matches = materialize(matches)
    members = join_own_realms(tables["realm_member"], tables["realm"], matches)
    user_counts = members.groupBy("site_id").agg(
        count_distinct("user_id").alias("users_lost")
    )
    return join_totals(matches, user_counts, "site_id")


def cap(
    tables: Tables,
    users: DataFrame,
    max_sites: int = DEFAULT_CAP,
    site_type: str = "project",
) -> Changes:
    """Limit each listed user to `max_sites` sites of `site_type` and delete their other memberships.

    This prepares accounts for a load test. The lowest realm keys are retained. Spark applies the
    rank limit before the shuffle, so an account that belongs to every site does not skew one task.
    """
    if max_sites < 0:
        raise ConfigError("the cap cannot be negative")
    members = tables["realm_member"]
    users = prepare_for_join(distinct_keys(users, "user_id"))
    current = (
        skew_join(members, users, "user_id", "left_semi")
        .select(*REALM_MEMBER_KEY)
        .distinct()
    )
    allowed = own_realms(tables["realm"], sites_of_type(tables["site"], [site_type]))
    position = row_number().over(Window.partitionBy("user_id").orderBy("realm_key"))
    ranked = skew_join(current, allowed, "realm_key", "left_semi").withColumn(
        "position", position
    )
    by_user = union_by_name(
        [users, ranked.where(col("position") <= max_sites)]
    ).groupBy("user_id")
    retained_keys = materialize(
        by_user.agg(collect_list("realm_key").alias("realm_key"))
    )
    return {"realm_member": DeleteExcept(members, retained_keys, "realm_key")}


def summarize_cap(
    users: DataFrame, remaining: DataFrame, dropped: DataFrame
) -> DataFrame:
    """Summarize the realms kept and dropped per listed user. The cap bounds `kept_realm_keys`."""
    listed_users = prepare_for_join(distinct_keys(users, "user_id"))
    retained = skew_join(remaining, listed_users, "user_id", "left_semi")
    combined = union_by_name(
        [
            listed_users,
            retained.selectExpr("user_id", "realm_key AS kept"),
            dropped.selectExpr("user_id", "realm_key AS dropped"),
        ]
    )
    per_user = combined.groupBy("user_id").agg(
        sort_array(collect_set("kept")).alias("kept_realm_keys"),
        count("dropped").alias("realms_dropped"),
    )
    return per_user.selectExpr(
        "user_id",
        "size(kept_realm_keys) + realms_dropped AS realms_before",
        "CAST(size(kept_realm_keys) AS BIGINT) AS realms_kept",
        "realms_dropped",
        "kept_realm_keys",
    )


def mismatches(tables: Tables) -> DataFrame:
    """Return users of existing sites for whom `site_user` and the site's own realm disagree."""
    sites = tables["site"].select("site_id")
    members = join_own_realms(tables["realm_member"], tables["realm"], sites)
    combined = union_by_name(
        [
            tables["site_user"].selectExpr(*SITE_USER_KEY, "true AS copied"),
            members.selectExpr(*SITE_USER_KEY, f"({IS_ACTIVE}) IS TRUE AS active"),
        ]
    )
    in_site_user = bool_or("copied")
    is_active = bool_or("active")
    problem = (
        when(is_active.isNull(), "no_membership")
        .when(is_active & in_site_user.isNull(), "missing_site_user")
        .when(~is_active & in_site_user, "inactive_member")
    )
    problems = combined.groupBy(*SITE_USER_KEY).agg(problem.alias("problem"))
    return skew_join(
        problems.where("problem IS NOT NULL"), sites, "site_id", "left_semi"
    )


def resync_site_user_table(tables: Tables) -> Changes:
    """Fix the `mismatches` by reconciling `site_user` with the active memberships.

    Missing users are inserted as managers or visitors according to their role, and stale rows are
    deleted. Rows on which both tables agree keep their permission.
    """
    mismatched = materialize(mismatches(tables))
    is_missing = col("problem") == "missing_site_user"
    missing = mismatched.where(is_missing).select(*SITE_USER_KEY)
    stale = mismatched.where(~is_missing).select(*SITE_USER_KEY)
    managers = get_site_managers(tables, distinct_keys(missing, "site_id"))
    managers = managers.withColumn("permission", lit(MAY_MANAGE))
    new_rows = missing.join(managers, SITE_USER_KEY, "left").fillna(
        {"permission": MAY_VISIT}
    )
    users = tables["site_user"]
    return {"site_user": Merge(Delete(users, stale), Insert(users, new_rows))}


def similar_rosters(
    tables: Tables, threshold: Fraction = Fraction(4, 5), min_users: int = 5
) -> DataFrame:
    """Return pairs of existing sites whose user sets have Jaccard similarity >= `threshold`."""
    users = tables["site_user"].select(*SITE_USER_KEY)
    sites = tables["site"].select("site_id")
    pairs = find_similar_sets(users, sites, threshold, min_users)
    return pairs.toDF("site_a", "site_b", "shared_users", "similarity")


def _build_restore_inserts(
    tables: Tables, sites: DataFrame, match: MatchMode, skip_existing: bool
) -> dict[str, Insert]:
    realms = get_matching_realm_keys(tables["realm"], sites, match)
    scopes = {
        "site_user": (sites, SITE_USER_KEY),
        "realm_member": (realms, REALM_MEMBER_KEY),
    }

    def build_insert(table: str, scope: DataFrame, key_cols: Sequence[str]) -> Insert:
        live = tables[table]
        archived = tables[f"archive_{table}"]
        if skip_existing:
            return Insert(
                live,
                _deduplicate_by_key(
                    find_missing_rows(live, archived, scope, key_cols), key_cols
                ),
            )
        return Insert(live, _filter_saved_rows(archived, scope, key_cols))

    return {
        table: build_insert(table, *scope_and_key)
        for table, scope_and_key in scopes.items()
    }


def _filter_saved_rows(
    archived: DataFrame, scope: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    return skew_join(
        archived.dropna(subset=key_cols), scope, scope.columns, "left_semi"
    )


def _deduplicate_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per key.

    Archives do not record which row is newer, so the row that sorts first (nulls last) is kept.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    order = ", ".join(f"{name} IS NULL, {name}" for name in value_cols)
    min_rows = df.groupBy(*key_cols).agg(expr(f"min(struct({order})) AS least"))
    return min_rows.select(*key_cols, *(f"least.{name}" for name in value_cols))
