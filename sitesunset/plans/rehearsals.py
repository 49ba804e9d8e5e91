"""Rehearsals that run real jobs in sequence and report the resulting table state.

They verify on real data that changes can be rolled back and that interrupted jobs can be resumed.
Run them in an environment with a dedicated output directory.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from sitesunset.algorithms.joins import (
    count_for_keys,
    count_by,
    distinct_keys,
    union_with_label,
    join_totals,
)
from sitesunset.environment import Environment
from sitesunset.execution import prepare_for_join
from sitesunset.functions.times import HOUR_FORMAT
from sitesunset.operators import rollout
from sitesunset.operators.grants import GRANT_KEY
from sitesunset.operators.realms import (
    MatchMode,
    count_by_matching_realm,
    count_in_matching_realms,
)
from sitesunset.operators.rollout import Tool
from sitesunset.plans import members, read_only, repairs, sites
from sitesunset.sources.id_lists import ListSource, read_list
from sitesunset.sources.schemas import ARCHIVES, HISTORY_TABLES
from sitesunset.sources.warehouse import Version


class SimulatedFailure(Exception):
    """Raised to simulate a failure partway through a job."""


def revoke_then_restore(
    env: Environment, exempt_list: ListSource, restore_list: ListSource
) -> DataFrame:
    """Run the batch revoke, then restore the listed sites from its snapshot.

    Returns distinct grant counts before the revoke, after it and after the restore, for each realm
    that lost grants.
    """
    job = read_only.revoke_by_type(env, exempt_list)
    after_revoke = job.run().after
    after_restore = (
        read_only.restore_by_id(env, restore_list, job.backup.name).run().after
    )
    stages = {
        "grants_before": after_restore[job.backup.name],
        "grants_after_revoke": after_revoke["realm_grant"],
        "grants_after_restore": after_restore["realm_grant"],
    }
    distinct_counts = [count_if(col(stage) > 0).alias(stage) for stage in stages]
    realm_counts = (
        count_by(GRANT_KEY, **stages).groupBy("realm_key").agg(*distinct_counts)
    )
    return realm_counts.where("grants_after_revoke < grants_before")


def purge_and_undo_twice(env: Environment, purge_list: ListSource) -> DataFrame:
    """Purge and restore the same sites twice, starting with empty archive tables.

    Returns the initial, final and archived row counts for each affected site and realm.
    """
    site_ids = prepare_for_join(read_list(env.spark, purge_list, "purge"))
    before = _clear_history_tables(env, *ARCHIVES)
    for build_job in (members.purge, members.undo_purge) * 2:
        after = build_job(env, site_ids).run().after

    def get_stages(table: str) -> dict[str, DataFrame]:
        archive = after[f"archive_{table}"]
        return {
            "rows_before": before[table],
            "rows_after": after[table],
            "rows_archived": archive,
        }

    by_site = count_for_keys(site_ids.distinct(), **get_stages("site_user"))
    by_realm = count_by_matching_realm(
        after["realm"], site_ids, MatchMode.PREFIX, **get_stages("realm_member")
    )
    by_realm = by_realm.drop("site_id", "realm_key").distinct()
    return union_with_label(
        "table_name",
        site_user=by_site.withColumnRenamed("site_id", "scope_id"),
        realm_member=by_realm.withColumnRenamed("realm_id", "scope_id"),
    )


def repair_then_undo(env: Environment) -> DataFrame:
    """Delete the memberships of unknown users, then restore them for all of those users.

    Returns each user's membership row count before the repair, after it and after the undo.
    """
    repair_result = repairs.remove_unknown_members(env).run()
    user_ids = repair_result.changes["realm_member"].keys
    eids = repair_result.before["user_id_map"].join(user_ids, "user_id", "left_semi")
    return count_for_keys(
        user_ids,
        rows_before=repair_result.before["realm_member"],
        rows_after_repair=repair_result.after["realm_member"],
        rows_after_undo=repairs.undo_repair(env, eids).run().after["realm_member"],
    )


def roll_out_then_revert(
    env: Environment, global_tool: Tool, cohort_tool: Tool, cohort: ListSource
) -> DataFrame:
    """Roll out to all users, then to a cohort; revert the cohort and return its remaining installs."""
    users = read_list(env.spark, cohort, "cohort")
    sites.roll_out(env, global_tool).run()
    sites.roll_out(env, cohort_tool, users).run()
    after_revert = sites.revert(env, cohort_tool, users).run().after
    return rollout.find_remaining_installs(after_revert, global_tool, users)


def stop_and_resume_revoke(env: Environment, exempt_list: ListSource) -> DataFrame:
    """Interrupt the logged revoke after its log and snapshot are committed, then resume it.

    Returns each target site's log row count and the snapshot and remaining grant counts of its
    site realm.
    """
    _clear_history_tables(env, "action_log")
    run_job = partial(read_only.run_logged_revoke, env, "drill", exempt_list)
    after = _interrupt_and_resume(run_job, at_step=read_only.FINISHED)

    targets = read_only.get_batch_targets(env, exempt_list)
    log_counts = count_by(["site_id"], log_rows=after[env.log.table])
    grant_counts = count_in_matching_realms(
        after["realm"],
        targets,
        MatchMode.EXACT,
        snapshot_grants=after[read_only.build_grant_backup(env, HOUR_FORMAT).name],
        grants_left=after["realm_grant"],
    )
    return join_totals(
        join_totals(targets, log_counts, "site_id"), grant_counts, "site_id"
    )


def stop_and_resume_purge(env: Environment, purge_list: ListSource) -> DataFrame:
    """Interrupt a purge during its second batch, then resume it.

    Returns row counts per listed site ID for the log, the three archives and the live tables.
    """
    site_ids = prepare_for_join(read_list(env.spark, purge_list, "purge"))
    _clear_history_tables(env, *HISTORY_TABLES)
    after = _interrupt_and_resume(
        partial(members.run_purge_in_portions, env, "drill", site_ids), at_step=2
    )
    return _count_purged_rows(env, after, site_ids)


def purge_only_requested_sites(env: Environment, purge_list: ListSource) -> DataFrame:
    """Start a purge, withdraw the sites that have no deletion request, then resume it.

    Returns the same counts as `stop_and_resume_purge`, plus a `withdrawn` flag per site ID.
    """
    site_ids = prepare_for_join(read_list(env.spark, purge_list, "purge"))
    requested_ids = distinct_keys(env.tables()["delete_choice"], "site_id")
    _clear_history_tables(env, *HISTORY_TABLES)
    run_job = partial(members.run_purge_in_portions, env, "drill", site_ids)
    _interrupt_at_step(run_job, at_step=1)
    outcomes = members.withdraw_from_purge(
        env, "drill", site_ids.join(requested_ids, "site_id", "anti")
    )
    withdrawn_flags = outcomes.select(
        "site_id", (col("outcome") == "withdrawn").alias("withdrawn")
    )
    return (
        _count_purged_rows(env, run_job(), site_ids)
        .join(withdrawn_flags, "site_id", "left")
        .fillna(False)
    )


def _count_purged_rows(
    env: Environment, tables: Version, site_ids: DataFrame
) -> DataFrame:
    site_counts = count_for_keys(
        site_ids.distinct(),
        listed=site_ids,
        log_rows=tables[env.log.table],
        roster_rows=tables["archive_roster"],
        site_user_rows=tables["archive_site_user"],
        users_left=tables["site_user"],
    )
    member_counts = count_in_matching_realms(
        tables["realm"],
        site_ids,
        MatchMode.PREFIX,
        member_rows=tables["archive_realm_member"],
        members_left=tables["realm_member"],
    )
    return join_totals(site_counts, member_counts, "site_id").selectExpr(
        "* EXCEPT (listed, users_left, members_left)",
        "users_left + members_left AS rows_left",
    )


def _clear_history_tables(env: Environment, *history_tables: str) -> Version:
    """Truncate the given tables so that they contain only rows written by the rehearsal."""
    with env.warehouse.transaction("empty_history") as transaction:
        if transaction.before.number:
            raise ValueError(
                "a drill needs an output folder that no job has written to"
            )
        for name in history_tables:
            transaction.truncate(name)
    return transaction.after


def _interrupt_and_resume(run_job: Callable[..., Version], at_step: int) -> Version:
    _interrupt_at_step(run_job, at_step)
    return run_job()


def _interrupt_at_step(run_job: Callable[..., Version], at_step: int) -> None:
    def inject_failure(step: int) -> None:
        if step == at_step:
            raise SimulatedFailure

    with suppress(SimulatedFailure):
        run_job(before_commit=inject_failure)
