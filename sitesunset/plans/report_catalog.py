"""Registry of named reports that require only an environment and its configuration."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from sitesunset.environment import Environment
from sitesunset.models import migration_risk, permission_profiles, site_types, tool_sets
from sitesunset.operators import (
    access,
    action_log,
    archives,
    estimates,
    grants,
    health,
    integrity,
    inventory,
    lifecycle,
    list_checks,
    memberships,
    migrations,
)
from sitesunset.operators.policy import select_target_sites
from sitesunset.operators.sites import (
    filter_existing_sites,
    sites_of_type,
    workspace_owners,
)
from sitesunset.plans.read_only import (
    read_exempt_list,
    read_restore_list,
    revoke_by_type,
)
from sitesunset.sources.id_lists import parse_site_list_entries, parse_site_list_lines
from sitesunset.sources.reports import write_table
from sitesunset.sources.schemas import Tables

SITES_PER_NOTICE = 1_000


class Report(NamedTuple):
    summary: str
    build: Callable[[Environment, Tables], DataFrame]


def write_report(env: Environment, name: str) -> DataFrame:
    """Build the named report from `REPORTS` and write it to a path with the run's timestamp."""
    return write_table(REPORTS[name].build(env, env.tables()), env.report_path(name))


def _get_target_sites(env: Environment, tables: Tables) -> DataFrame:
    return select_target_sites(tables["site"], env.policy, read_exempt_list(env))


def _get_policy_sites(env: Environment, tables: Tables) -> DataFrame:
    return tables["site"].where(env.policy.covers_site)


def _build_access_loss_report(env: Environment, tables: Tables) -> DataFrame:
    realm_keys = revoke_by_type(env).plan(tables)["realm_grant"].keys
    return access.find_users_losing_access(tables, env.policy, realm_keys)


def _build_snapshot_comparison(env: Environment, tables: Tables) -> DataFrame:
    sites_to_restore = filter_existing_sites(tables["site"], read_restore_list(env))
    return grants.compare_snapshots(tables, env.policy, sites_to_restore)


def _build_unmanaged_sites_report(env: Environment, tables: Tables) -> DataFrame:
    unknown_users = health.unknown_users(
        tables["user_id_map"], _get_classified_responses(tables)
    )
    return health.sites_left_without_manager(
        tables, _get_policy_sites(env, tables), unknown_users
    )


def _get_classified_responses(tables: Tables) -> DataFrame:
    return health.parse_responses(tables["response"])


REPORTS = {
    "site_footprint_rollup": Report(
        "sites, members, bytes and mail by site type, with subtotals",
        lambda env, tables: inventory.rollup_footprints(tables),
    ),
    "largest_sites": Report(
        "the twenty sites of each type that store the most bytes",
        lambda env, tables: inventory.largest_sites(tables),
    ),
    "approx_resource_size_quantiles": Report(
        "typical and extreme file sizes in each type of site",
        lambda env, tables: estimates.estimate_file_size_percentiles(tables),
    ),
    "tool_adoption": Report(
        "how widely each tool is used in each type of site",
        lambda env, tables: inventory.tool_adoption(tables),
    ),
    "assign_mail_aliases": Report(
        "which site each mail alias moves with",
        lambda env, tables: inventory.assign_mail_aliases(tables),
    ),
    "workspace_owners": Report(
        "the user behind each workspace, if there is one",
        lambda env, tables: workspace_owners(tables),
    ),
    "dangling_references": Report(
        "ids and keys that lead nowhere",
        lambda env, tables: integrity.dangling_references(tables),
    ),
    "orphan_realms": Report(
        "realms of no existing site, which no batch run reaches",
        lambda env, tables: integrity.orphan_realms(tables, env.policy),
    ),
    "migration_progress": Report(
        "each bulk migration by the latest status of its sites",
        lambda env, tables: migrations.migration_progress(tables["migration"]),
    ),
    "migration_groups": Report(
        "sites that share managers and should move together",
        lambda env, tables: migrations.migration_groups(tables),
    ),
    "manager_notices": Report(
        "reminders for the managers of pending sites",
        lambda env, tables: migrations.manager_notices(tables, SITES_PER_NOTICE),
    ),
    "choose_site_contacts": Report(
        "a contact per project site, with nobody asked needlessly",
        lambda env, tables: migrations.assign_site_contacts(tables),
    ),
    "deletion_requests": Report(
        "who asked to delete which site, and when",
        lambda env, tables: migrations.deletion_requests(tables["delete_choice"]),
    ),
    "deletion_consent": Report(
        "whether those who asked are the site's managers",
        lambda env, tables: migrations.deletion_consent(tables),
    ),
    "unrecorded_sites": Report(
        "project sites never migrated, never flagged or never logged",
        lambda env, tables: migrations.unrecorded_sites(tables, env.action_log(tables)),
    ),
    "retirement_stages": Report(
        "how far each project site is, and which were purged too early",
        lambda env, tables: lifecycle.retirement_stages(tables, env.action_log(tables)),
    ),
    "content_added_since_migration": Report(
        "files and mail that retiring a migrated site would lose",
        lambda env, tables: lifecycle.content_added_since_migration(tables),
    ),
    "policy_keys": Report(
        "the policy's names, with those that are unknown or never granted",
        lambda env, tables: access.policy_keys(tables, env.policy),
    ),
    "policy_gaps": Report(
        "roles outside the policy that a batch run would leave able to write",
        lambda env, tables: access.policy_gaps(
            tables, env.policy, _get_target_sites(env, tables)
        ),
    ),
    "policy_grant_matrix": Report(
        "how many target sites give each role each write function",
        lambda env, tables: access.policy_grant_matrix(
            tables, env.policy, _get_target_sites(env, tables)
        ),
    ),
    "exempt_site_collateral": Report(
        "exempt sites that a batch run would hit anyway",
        lambda env, tables: access.exempt_site_collateral(
            tables, env.policy, read_exempt_list(env)
        ),
    ),
    "approx_affected_users": Report(
        "about how many people belong to the target sites",
        lambda env, tables: estimates.estimate_distinct_users(
            tables["site_user"], _get_target_sites(env, tables)
        ),
    ),
    "users_losing_write_access": Report(
        "what a batch run takes from each user", _build_access_loss_report
    ),
    "effective_permissions": Report(
        "how much each active member may do in each site",
        lambda env, tables: access.effective_permissions(tables, env.policy),
    ),
    "read_only_compliance": Report(
        "whether each site's grants are as the log says",
        lambda env, tables: access.read_only_compliance(
            tables, env.policy, env.action_log(tables)
        ),
    ),
    "read_only_periods": Report(
        "when each site was read-only",
        lambda env, tables: action_log.read_only_periods(env.action_log(tables)),
    ),
    "content_added_while_read_only": Report(
        "files and mail that reached a site in such a period",
        lambda env, tables: action_log.content_added_while_read_only(
            tables, env.action_log(tables)
        ),
    ),
    "choose_restore_snapshot": Report(
        "what each snapshot would give back to the sites to restore",
        _build_snapshot_comparison,
    ),
    "grant_snapshot_diff": Report(
        "grants added or removed since the configured snapshot",
        lambda env, tables: grants.diff_snapshot(
            tables, env.policy, env.config.snapshot
        ),
    ),
    "membership_mismatches": Report(
        "where the two membership tables disagree",
        lambda env, tables: memberships.mismatches(tables),
    ),
    "approx_membership_hotspots": Report(
        "realms and accounts with an outsized share of all memberships",
        lambda env, tables: estimates.find_membership_hotspots(tables["realm_member"]),
    ),
    "constraint_violations": Report(
        "live membership rows that the archives would refuse",
        lambda env, tables: archives.find_live_violations(tables),
    ),
    "purge_compliance": Report(
        "what the sites that the log calls purged still have",
        lambda env, tables: memberships.purge_compliance(
            tables, env.action_log(tables)
        ),
    ),
    "reconcile_served_members": Report(
        "whether the tables bear out the members that the service reports",
        lambda env, tables: health.reconcile_reported_members(
            tables, tables["response"]
        ),
    ),
    "sites_with_unknown_members": Report(
        "all sites that an unknown user breaks, checked or not",
        lambda env, tables: health.sites_with_unknown_members(
            tables, _get_classified_responses(tables)
        ),
    ),
    "sites_left_without_manager": Report(
        "sites with nobody in charge once unknown users are removed",
        _build_unmanaged_sites_report,
    ),
    "group_unknown_errors": Report(
        "the membership check's unknown errors by likely cause",
        lambda env, tables: health.summarize_causes(
            health.group_errors_by_cause(_get_classified_responses(tables))
        ),
    ),
    "unknown_list_entries": Report(
        "list entries that name no site, and the site probably meant",
        lambda env, tables: list_checks.find_unknown_entries(
            tables["site"], parse_site_list_entries(tables["list_line"])
        ),
    ),
    "skipped_list_lines": Report(
        "list lines that look like entries but give none",
        lambda env, tables: list_checks.find_skipped_lines(
            tables["site"], parse_site_list_lines(tables["list_line"])
        ),
    ),
    "list_conflicts": Report(
        "ids on two lists that ask for opposite things",
        lambda env, tables: list_checks.find_conflicts(
            parse_site_list_entries(tables["list_line"])
        ),
    ),
    "similar_rosters": Report(
        "pairs of sites with nearly the same members",
        lambda env, tables: memberships.similar_rosters(tables),
    ),
    "frequent_tool_sets": Report(
        "combinations of tools that many project sites hold",
        lambda env, tables: tool_sets.frequent_tool_sets(
            tables["site_tool"], sites_of_type(tables["site"])
        ),
    ),
    "cluster_permission_profiles": Report(
        "a few standard profiles for the sites' many role set-ups",
        lambda env, tables: permission_profiles.cluster_roles(
            tables, _get_policy_sites(env, tables)
        ),
    ),
    "predict_migration_failure": Report(
        "the risk that a site fails its first migration",
        lambda env, tables: migration_risk.predict_failure(
            tables, env.policy.names.site_types, env.config.run_time
        ),
    ),
    "predict_site_type": Report(
        "the type that its tools suggest for each untyped site",
        lambda env, tables: site_types.predict_type(tables, env.config.run_time),
    ),
}
