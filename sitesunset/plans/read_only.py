"""Make sites read-only or restore write access, by id list or in a batch by site type."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from sitesunset.changes import Append, Changes
from sitesunset.environment import Environment
from sitesunset.functions.times import DAY_FORMAT, HOUR_FORMAT
from sitesunset.operators import grants
from sitesunset.operators.action_log import READ_ONLY_RESTORE, READ_ONLY_UPDATE
from sitesunset.operators.policy import select_target_sites
from sitesunset.operators.realms import MatchMode
from sitesunset.operators.sites import filter_existing_sites
from sitesunset.plans.job import Backup, Job, RowCounts
from sitesunset.sources.id_lists import ListSource, read_list
from sitesunset.sources.schemas import SNAPSHOT_PREFIX, Tables
from sitesunset.sources.warehouse import Version, table_name

STAGING_PREFIX = "staged_grants_"
PREPARED, FINISHED = 1, 2


def revoke_by_id(
    env: Environment, sites: ListSource, match: MatchMode = MatchMode.SLASH
) -> Job:
    """Snapshot all grants with a date suffix, log each list entry and revoke the policy's grants."""
    site_ids = read_list(env.spark, sites, "lock")

    def plan(tables: Tables) -> Changes:
        revoke_step = grants.revoke(tables, env.policy, site_ids, match)
        return {
            **env.log.record(site_ids, READ_ONLY_UPDATE),
            "realm_grant": revoke_step,
        }

    return Job(
        env,
        "revoke_by_id",
        plan,
        build_grant_backup(env, DAY_FORMAT),
        counted="realm_grant",
    )


def restore_by_id(
    env: Environment,
    sites: ListSource,
    snapshot: str | None = None,
    match: MatchMode = MatchMode.SLASH,
) -> Job:
    """Log each list entry and restore its missing grants from `snapshot` (default: from config)."""
    site_ids = read_list(env.spark, sites, "unlock")

    def plan(tables: Tables) -> Changes:
        restore_step = grants.restore(
            tables, env.policy, site_ids, match, snapshot or env.config.snapshot
        )
        return {
            **env.log.record(site_ids, READ_ONLY_RESTORE),
            "realm_grant": restore_step,
        }

    return Job(env, "restore_by_id", plan, counted="realm_grant")


def get_batch_targets(env: Environment, exempt: ListSource | None = None) -> DataFrame:
    """Return the `site_id`s that a batch run targets, excluding `exempt` (default: from config)."""
    targets = select_target_sites(
        env.tables()["site"], env.policy, read_exempt_list(env, exempt)
    )
    return targets.select("site_id")


def revoke_by_type(
    env: Environment,
    exempt: ListSource | None = None,
    match: MatchMode = MatchMode.CONTAINS,
) -> Job:
    """Snapshot all grants with a date-hour suffix, then stage and revoke the target sites' grants.

    Does not write to the action log; see `log_targets`, or `run_logged_revoke` to do both atomically.
    """
    exempt_ids = read_exempt_list(env, exempt)

    def plan(tables: Tables) -> Changes:
        targets = select_target_sites(tables["site"], env.policy, exempt_ids)
        return _stage_and_revoke(env, tables, targets, match)

    return Job(
        env,
        "revoke_by_type",
        plan,
        build_grant_backup(env, HOUR_FORMAT),
        counted="realm_grant",
    )


def restore_batch(
    env: Environment,
    sites: ListSource | None = None,
    snapshot: str | None = None,
    match: MatchMode = MatchMode.CONTAINS,
) -> Job:
    """Restore missing grants for existing sites on the restore list. Does not write to the action log."""
    restore_ids = read_restore_list(env, sites)

    def plan(tables: Tables) -> Changes:
        site_ids = filter_existing_sites(tables["site"], restore_ids)
        snapshot_name = snapshot or env.config.snapshot
        return {
            "realm_grant": grants.restore(
                tables, env.policy, site_ids, match, snapshot_name
            )
        }

    return Job(env, "restore_batch", plan, counted="realm_grant")


def log_targets(env: Environment, exempt: ListSource | None = None) -> Job:
    """Log every target site of a batch run as made read-only, including sites already logged."""
    exempt_ids = read_exempt_list(env, exempt)

    def plan(tables: Tables) -> Changes:
        return env.log.record(
            select_target_sites(tables["site"], env.policy, exempt_ids),
            READ_ONLY_UPDATE,
        )

    return Job(env, "log_targets", plan)


def run_logged_revoke(
    env: Environment,
    run_name: str,
    exempt: ListSource | None = None,
    before_commit: Callable[[int], None] = lambda step: None,
) -> Version:
    """Log the target sites and revoke their grants atomically. To resume, reuse the same `run_name`.

    Step 1 stores the snapshot and stages the log rows in a pending table, hidden from log readers.
    Step 2 revokes grants for exactly those sites, and commits the log rows and grants together.
    `before_commit` is called after each step is written but before it commits, and can raise to abort.
    """
    run_key = f"logged_revoke:{run_name}"
    pending_table = table_name("pending_log", run_name)
    with env.warehouse.transaction(run_key) as transaction:
        if run_key not in transaction.before.marks:
            targets = get_batch_targets(env, exempt)
            transaction.snapshot(
                "realm_grant", build_grant_backup(env, HOUR_FORMAT).name
            )
            transaction.create(pending_table, env.log.rows(targets, READ_ONLY_UPDATE))
            transaction.mark(run_key, PREPARED)
            transaction.wait()
            before_commit(PREPARED)
    with env.warehouse.transaction(run_key) as transaction:
        tables = transaction.before
        if tables.marks[run_key] == FINISHED:
            return tables
        transaction.append_table(env.log.table, pending_table)
        transaction.apply(
            _stage_and_revoke(env, tables, tables[pending_table], MatchMode.CONTAINS)
        )
        transaction.mark(run_key, FINISHED)
        counts = RowCounts.written_by(transaction, "realm_grant").checked(env)
        before_commit(FINISHED)
    counts.report(env, "logged_revoke", f"version-{transaction.after.number}")
    return transaction.after


def build_grant_backup(env: Environment, timestamp_format: str) -> Backup:
    return Backup("realm_grant", SNAPSHOT_PREFIX + env.stamp(timestamp_format))


def read_exempt_list(env: Environment, source: ListSource | None = None) -> DataFrame:
    return read_list(
        env.spark, env.config.exempt_file if source is None else source, "exempt"
    )


def read_restore_list(env: Environment, source: ListSource | None = None) -> DataFrame:
    return read_list(
        env.spark, env.config.restore_file if source is None else source, "restore"
    )


def _stage_and_revoke(
    env: Environment, tables: Tables, site_ids: DataFrame, match: MatchMode
) -> Changes:
    revoke_step = grants.revoke(tables, env.policy, site_ids, match).joined_once()
    return {
        STAGING_PREFIX + env.stamp(HOUR_FORMAT): Append(revoke_step.rows),
        "realm_grant": revoke_step,
    }
