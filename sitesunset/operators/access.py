"""Access reviews: current permissions and the impact of a read-only run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from sitesunset.algorithms.joins import skew_join, union_by_name, join_totals
from sitesunset.execution import materialize, prepare_for_join
from sitesunset.functions.bitsets import KeySets
from sitesunset.operators.action_log import logged_read_only
from sitesunset.operators.policy import (
    ResolvedPolicy,
    get_lookup_terms,
    select_target_sites,
)
from sitesunset.operators.realms import (
    MatchMode,
    count_by_matching_realm,
    join_own_realms,
    match_realms,
    get_matching_realm_keys,
    own_realms,
)
from sitesunset.operators.sites import IS_ACTIVE, filter_existing_sites
from sitesunset.sources.schemas import Tables


def policy_keys(tables: Tables, policy: ResolvedPolicy) -> DataFrame:
    """Return each policy role and function name with its resolved key, if any, and grant count.

    Use this to detect misspelled names, which would otherwise silently revoke nothing.
    """
    grants = tables["realm_grant"]
    policy_terms = union_by_name(
        _build_names_df(grants, "term_name", names).withColumn("kind", lit(kind))
        for kind, names in (
            ("role", policy.names.roles),
            ("function", policy.names.functions),
        )
    )
    pair_counts = grants.groupBy("role_key", "function_key").agg(
        count("*").alias("copies")
    )
    unpivoted = pair_counts.selectExpr(
        "stack(2, 'role', role_key, 'function', function_key) AS (kind, term_key)",
        "copies",
    )
    counts = unpivoted.groupBy("kind", "term_key").agg(
        F.sum("copies").alias("grant_rows")
    )
    resolved = policy_terms.join(
        get_lookup_terms(tables), ["kind", "term_name"], "left"
    )
    return join_totals(resolved, counts, "kind", "term_key").selectExpr(
        "'policy_' || kind AS kind",
        "term_name",
        "term_key AS resolved_key",
        "grant_rows",
    )


def policy_grant_matrix(
    tables: Tables, policy: ResolvedPolicy, sites: DataFrame
) -> DataFrame:
    """Count the `sites` with and without a grant for each role-function pair in the policy."""
    pair_cols = ["role_name", "function_name"]
    function_names = lit(sorted(set(policy.functions.values()))).cast("array<string>")
    all_pairs = _build_names_df(
        sites, "role_name", tuple(policy.roles.values())
    ).withColumn("function_name", explode(function_names))
    granted_counts = (
        join_own_realms(_collect_write_grants(tables, policy), tables["realm"], sites)
        .select(
            "role_key",
            explode(KeySets(policy.functions).members()).alias("function_key"),
        )
        .groupBy("role_key", "function_key")
        .agg(count("*").alias("sites_holding"))
        .join(tables["realm_role"], "role_key")
        .join(tables["realm_function"], "function_key")
        .select(*pair_cols, "sites_holding")
    )
    missing_count = sites.agg(count("*")).scalar() - col("sites_holding")
    return join_totals(all_pairs, granted_counts, *pair_cols).withColumn(
        "sites_lacking", missing_count
    )


def policy_gaps(
    tables: Tables, policy: ResolvedPolicy, targets: DataFrame
) -> DataFrame:
    """Return the roles that keep write access to the `targets`' realms after a batch read-only run.

    A run only revokes functions from the policy's roles, so a site stays writable for any other
    role that has them. Each row includes the role's `write_functions` and `active_members` count.
    """
    key_cols = ["realm_key", "role_key"]
    realms = get_matching_realm_keys(tables["realm"], targets, MatchMode.CONTAINS)
    uncovered_grants = tables["realm_grant"].where(
        policy.covers_function & ~policy.covers_role
    )
    named_grants = skew_join(uncovered_grants, realms, "realm_key", "left_semi").join(
        tables["realm_function"].select("function_key", "function_name"), "function_key"
    )
    functions = sort_array(collect_set("function_name")).alias("write_functions")
    gaps = materialize(named_grants.groupBy(*key_cols).agg(functions))
    members = skew_join(
        tables["realm_member"].where(IS_ACTIVE),
        gaps.select(*key_cols),
        key_cols,
        "left_semi",
    )
    member_counts = members.groupBy(*key_cols).agg(
        count_distinct("user_id").alias("active_members")
    )
    return (
        join_totals(gaps, member_counts, *key_cols)
        .join(tables["realm"], "realm_key")
        .join(tables["realm_role"], "role_key", "left")
    ).select(
        "realm_key",
        "realm_id",
        "role_key",
        "role_name",
        "write_functions",
        "active_members",
    )


def count_writers(
    tables: Tables, policy: ResolvedPolicy, sites: DataFrame, output_col: str
) -> DataFrame:
    """Count the active members whose role has a write function, per `site_id`, as `output_col`."""
    join_keys = ["realm_key", "role_key"]
    site_realms = prepare_for_join(
        own_realms(tables["realm"], sites).select("realm_key", "site_id")
    )
    write_grants = skew_join(
        tables["realm_grant"].where(policy.covers_function), site_realms, "realm_key"
    )
    roles = prepare_for_join(write_grants.select(*join_keys, "site_id").distinct())
    writers = skew_join(tables["realm_member"].where(IS_ACTIVE), roles, join_keys)
    return writers.groupBy("site_id").agg(count_distinct("user_id").alias(output_col))


def exempt_site_collateral(
    tables: Tables, policy: ResolvedPolicy, exempt_ids: DataFrame
) -> DataFrame:
    """Return exempt sites whose own realm id contains a target's id, with the grants they'd lose."""
    exempt_sites = filter_existing_sites(tables["site"], exempt_ids)
    realms = own_realms(tables["realm"], exempt_sites).selectExpr(
        "realm_id", "site_id AS spared_id"
    )
    targets = select_target_sites(tables["site"], policy, exempt_ids)
    matches = match_realms(realms, targets, MatchMode.CONTAINS).selectExpr(
        "spared_id AS site_id", "site_id AS target_site_id"
    )
    grant_counts = _count_own_write_grants(tables, policy, exempt_sites).toDF(
        "site_id", "grants_lost"
    )
    return join_totals(matches, grant_counts, "site_id")


def lock_collateral(
    tables: Tables, policy: ResolvedPolicy, ids: DataFrame
) -> DataFrame:
    """Return realms that would lose grants only because a listed id is a prefix of a path segment."""
    write_grants = tables["realm_grant"].where(policy.covers_grant)
    matches = count_by_matching_realm(
        tables["realm"], ids, MatchMode.SLASH, grant_rows_lost=write_grants
    )
    has_exact_match = bool_or(expr("contains(realm_id || '/', '/' || site_id || '/')"))
    flagged = matches.withColumn(
        "is_meant", has_exact_match.over(Window.partitionBy("realm_id"))
    )
    false_positives = flagged.where("NOT is_meant")
    return false_positives.selectExpr(
        "site_id AS listed_id", "realm_id", "grant_rows_lost"
    )


def read_only_compliance(
    tables: Tables, policy: ResolvedPolicy, log: DataFrame
) -> DataFrame:
    """Compare each policy site's grants with the log: `locked`, `leaking`, `unlogged` or `open`."""
    sites = tables["site"].where(policy.covers_site).select("site_id")
    counts = _count_own_write_grants(tables, policy, sites)
    is_logged_read_only = col("logged_read_only")
    is_writable = col("write_grants") > 0
    verdict = (
        when(is_logged_read_only & is_writable, "leaking")
        .when(is_logged_read_only, "locked")
        .when(is_writable, "open")
        .otherwise("unlogged")
    )
    states = sites.join(logged_read_only(log), "site_id", "left").fillna(False)
    return join_totals(states, counts, "site_id").withColumn("verdict", verdict)


def effective_permissions(tables: Tables, policy: ResolvedPolicy) -> DataFrame:
    """Count the total and policy-covered functions of each active member in each site.

    Grants are pre-aggregated to one row per realm, bounded in size by the platform's roles and
    functions. Each member joins to that single row instead of fanning out to every role's grants.
    """
    all_functions = collect_set("function_key").alias("granted")
    write_functions = collect_set(
        when(policy.covers_function, col("function_key"))
    ).alias("writes")
    realm_permissions = (
        tables["realm_grant"]
        .groupBy("realm_key", "role_key")
        .agg(struct(all_functions, write_functions).alias("functions"))
        .groupBy("realm_key")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(role_key, functions))) AS of_role"
            )
        )
    )
    sites = own_realms(tables["realm"], tables["site"]).join(
        realm_permissions, "realm_key", "left"
    )
    active = tables["realm_member"].where(IS_ACTIVE)
    members = active.groupBy("realm_key", "user_id").agg(
        collect_set("role_key").alias("roles")
    )

    def count_functions(field: str) -> Column:
        per_role = f"transform(roles, role -> coalesce(of_role[role].{field}, array()))"
        single_role = f"of_role[roles[0]].{field}"
        multi_role = f"array_distinct(flatten({per_role}))"
        return expr(
            f"coalesce(array_size(IF(size(roles) = 1, {single_role}, {multi_role})), 0L)"
        )

    return skew_join(members, sites, "realm_key").select(
        "site_id",
        "user_id",
        count_functions("granted").alias("function_count"),
        count_functions("writes").alias("write_function_count"),
    )


def find_users_losing_access(
    tables: Tables, policy: ResolvedPolicy, realms: DataFrame
) -> DataFrame:
    """Count each user's affected realms, functions and pairs of both if `realms` become read-only."""
    functions = KeySets(policy.functions)
    revoked_grants = prepare_for_join(
        _collect_write_grants(tables, policy).join(realms, "realm_key", "left_semi")
    )
    members = tables["realm_member"].where(IS_ACTIVE).where(policy.covers_role)
    affected_members = skew_join(members, revoked_grants, ["realm_key", "role_key"])
    per_realm = affected_members.groupBy("user_id", "realm_key").agg(*functions.union())
    per_user = per_realm.groupBy("user_id").agg(
        count("*").alias("realms_affected"),
        F.sum(functions.size()).alias("rights_lost"),
        *functions.union(),
    )
    return per_user.join(tables["user_id_map"], "user_id", "left").select(
        "user_id",
        "eid",
        "realms_affected",
        functions.size().alias("functions_lost"),
        "rights_lost",
    )


def _collect_write_grants(tables: Tables, policy: ResolvedPolicy) -> DataFrame:
    """Aggregate the policy grants into one function bitset per `realm_key` and `role_key`.

    Aggregating before any join means a role's grants, duplicates included, are shuffled as one row.
    """
    functions = KeySets(policy.functions)
    grants = tables["realm_grant"].where(policy.covers_grant)
    by_role = grants.withColumns(functions.of("function_key")).groupBy(
        "realm_key", "role_key"
    )
    return by_role.agg(*functions.union())


def _count_own_write_grants(
    tables: Tables, policy: ResolvedPolicy, sites: DataFrame
) -> DataFrame:
    """Count the distinct policy grants in each site's own realm, omitting sites with none."""
    site_grants = join_own_realms(
        _collect_write_grants(tables, policy), tables["realm"], sites
    )
    grant_count = F.sum(KeySets(policy.functions).size())
    return site_grants.groupBy("site_id").agg(grant_count.alias("write_grants"))


def _build_names_df(
    session_df: DataFrame, column: str, names: tuple[str, ...]
) -> DataFrame:
    names_array = lit(sorted(set(names))).cast("array<string>")
    return session_df.sparkSession.tvf.explode(names_array).toDF(column)
