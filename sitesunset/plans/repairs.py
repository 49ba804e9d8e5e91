"""Membership check outputs and the jobs that apply and undo the membership repair."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from sitesunset.algorithms.joins import union_with_label
from sitesunset.changes import Changes
from sitesunset.config import ConfigError
from sitesunset.environment import Environment
from sitesunset.execution import materialize, run_concurrently
from sitesunset.operators import health
from sitesunset.plans.job import Backup, Job
from sitesunset.sources.id_lists import ListSource, read_list
from sitesunset.sources.reports import write_sorted_list, write_tsv
from sitesunset.sources.responses import read_responses
from sitesunset.sources.schemas import Tables

MEMBER_BACKUP = Backup("realm_member", "realm_member_before_repair", once=True)


def load_classified_responses(
    env: Environment, responses: str | None = None
) -> DataFrame:
    """Load and classify responses from the `responses` directory, or the `response` table if unset."""
    raw_responses = (
        read_responses(env.spark, responses) if responses else env.tables()["response"]
    )
    return health.parse_responses(raw_responses)


def write_check_log(env: Environment, responses: str | None = None) -> DataFrame:
    """Write the timestamped TSV check log and return the classified responses."""
    classified = materialize(load_classified_responses(env, responses))
    write_tsv(health.check_log(classified), env.report_path("membership_check"))
    return classified


def write_repair_lists(env: Environment, responses: str | None = None) -> DataFrame:
    """Write sorted, timestamped lists of the sites and users to repair, and return their union."""
    lists_by_name = health.repair_lists(load_classified_responses(env, responses))
    write_tasks = [
        partial(write_sorted_list, entries, env.report_path(f"repair_{name}"))
        for name, entries in lists_by_name.items()
    ]
    run_concurrently(env.spark, write_tasks)
    return union_with_label("list_name", **lists_by_name)


def remove_unknown_members(env: Environment, responses: str | None = None) -> Job:
    """Build a job that deletes all memberships of users the check reported as unknown.

    The deleted rows are not archived, so the first repair backs up the whole table.
    """
    classified = load_classified_responses(env, responses)

    def plan(tables: Tables) -> Changes:
        unknown_users = health.unknown_users(tables["user_id_map"], classified)
        return health.remove_members(tables["realm_member"], unknown_users)

    return Job(env, "remove_unknown_members", plan, MEMBER_BACKUP)


def undo_repair(env: Environment, users: ListSource) -> Job:
    """Build a job that restores the memberships of the listed EIDs from the repair backup.

    Intended for accounts that were only temporarily missing from the user directory. The backup
    predates the first repair, so it does not include memberships added since then.
    """
    eids = read_list(env.spark, users, "returning")

    def plan(tables: Tables) -> Changes:
        if MEMBER_BACKUP.name not in tables:
            raise ConfigError(
                "no repair has run here, so there is no copy to restore from"
            )
        action_log = env.action_log(tables)
        return health.reinstate_members(
            tables, tables[MEMBER_BACKUP.name], eids, action_log
        )

    return Job(env, "undo_repair", plan)
