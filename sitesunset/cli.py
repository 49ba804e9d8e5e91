"""Command-line interface: `python -m sitesunset --config FILE COMMAND`.

Each command calls one function in `sitesunset.plans` with the environment and its own arguments.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sitesunset.changes import Append, Delete, Insert, Update, iter_steps
from sitesunset.config import ConfigError
from sitesunset.environment import Environment
from sitesunset.operators.realms import MatchMode
from sitesunset.operators.rollout import Tool
from sitesunset.plans import (
    batch_tasks,
    history,
    members,
    migration_tracking,
    read_only,
    repairs,
    reports,
    retirement,
    reviews,
    sites,
)
from sitesunset.plans.job import Job, LossLimitError
from sitesunset.plans.report_catalog import REPORTS, Report, write_report
from sitesunset.session import build_session
from sitesunset.sources.database import StaleReadError
from sitesunset.sources.reports import write_table
from sitesunset.sources.warehouse import ConcurrentCommitError, Version
from sitesunset.streaming.catalog import (
    STREAMS,
    backfill_by_name,
    follow_by_name,
    write_result,
)
from sitesunset.streaming.runner import StreamJob

# Limits console output only; results are always written in full.
MAX_DISPLAY_ROWS = 20
ACTION_NAMES = {Append: "append", Insert: "insert", Delete: "delete", Update: "update"}
TOOL_FIELDS = ("title", "registration", "url")
EXPECTED_ERRORS = (
    AnalysisException,
    ConfigError,
    FileNotFoundError,
    FileExistsError,
    ConcurrentCommitError,
    LossLimitError,
    StaleReadError,
)

Argument = tuple[str, dict[str, Any]]
CommandResult = DataFrame | Version | None


def _choice_argument(choices: Mapping[str, Report | StreamJob]) -> Argument:
    help_text = "\n".join(
        f"{name}: {choice.summary}" for name, choice in choices.items()
    )
    return "name", {"choices": list(choices), "metavar": "NAME", "help": help_text}


def _number(flag: str, help_text: str) -> Argument:
    return flag, {"type": int, "help": help_text}


SITES_ARG: Argument = ("sites", {"help": "text file of site ids, or table:NAME"})
RUN_NAME_ARG: Argument = (
    "run_name",
    {"help": "names the run; give it again to resume"},
)
SNAPSHOT_ARG: Argument = ("--snapshot", {"help": "instead of the configured one"})
COHORT_ARG: Argument = ("--cohort", {"help": "text file of eids"})
RESPONSES_ARG: Argument = (
    "--responses",
    {"help": "folder with one file per captured response"},
)
TSV_ARG: Argument = (
    "--tsv",
    {"action": "store_true", "help": "write tab-separated text, not Parquet"},
)
MATCH_ARG: Argument = (
    "--match",
    {
        "choices": [mode.value for mode in MatchMode],
        "help": "another rule to find a site's realms by",
    },
)
PAGE_ARGS: list[Argument] = [
    ("title", {"help": "of the pages to move"}),
    _number("--position", "their new place in the menu"),
]
TOOL_ARGS: list[Argument] = [(f"--{name}", {"required": True}) for name in TOOL_FIELDS]

# Commands whose function returns a `Job`. These also support --dry-run and --on-database.
JOBS: dict[str, tuple[Callable[..., Job], list[Argument]]] = {
    "revoke": (read_only.revoke_by_id, [SITES_ARG, MATCH_ARG]),
    "restore": (read_only.restore_by_id, [SITES_ARG, SNAPSHOT_ARG, MATCH_ARG]),
    "revoke-by-type": (read_only.revoke_by_type, [MATCH_ARG]),
    "restore-batch": (read_only.restore_batch, [SNAPSHOT_ARG, MATCH_ARG]),
    "log-targets": (read_only.log_targets, []),
    "purge": (members.purge, [SITES_ARG, MATCH_ARG]),
    "undo-purge": (members.undo_purge, [SITES_ARG, MATCH_ARG]),
    "cap": (
        members.cap,
        [
            ("users", {"help": "text file of user ids, or table:NAME"}),
            _number("--keep", "sites per user"),
        ],
    ),
    "resync-site-users": (members.resync_site_users, []),
    "remove-unknown-members": (repairs.remove_unknown_members, [RESPONSES_ARG]),
    "undo-repair": (repairs.undo_repair, [("users", {"help": "text file of eids"})]),
    "retire": (retirement.retire_requested_sites, []),
    "delete-retired": (retirement.delete_retired_sites, []),
    "reinstate": (retirement.reinstate_sites, [SITES_ARG, SNAPSHOT_ARG]),
    "retype": (
        sites.retype_single_tool_sites,
        [("--registration", {}), ("--from-type", {}), ("--to-type", {})],
    ),
    "roll-out": (sites.roll_out, [*TOOL_ARGS, COHORT_ARG]),
    "revert": (
        sites.revert,
        [*TOOL_ARGS, ("cohort", {"help": "text file of eids and user ids"})],
    ),
    "remove-doubles": (sites.remove_double_installs, TOOL_ARGS),
    "reposition": (sites.reposition, PAGE_ARGS),
}
OTHER_COMMANDS: dict[str, tuple[Callable[..., DataFrame | Version], list[Argument]]] = {
    "logged-revoke": (read_only.run_logged_revoke, [RUN_NAME_ARG]),
    "purge-in-portions": (
        members.run_purge_in_portions,
        [
            RUN_NAME_ARG,
            SITES_ARG,
            _number("--portions", "how many commits to cut the list into"),
        ],
    ),
    "purge-withdraw": (members.withdraw_from_purge, [RUN_NAME_ARG, SITES_ARG]),
    "purge-progress": (members.purge_progress, [RUN_NAME_ARG]),
    "review": (
        reviews.write_review,
        [("job", {"choices": reviews.REVIEWED_JOBS}), SITES_ARG, SNAPSHOT_ARG, TSV_ARG],
    ),
    "task": (
        batch_tasks.run_tasks,
        [("task", {"choices": [*batch_tasks.TASKS, batch_tasks.ALL_TASKS]})],
    ),
    "verify-purge": (members.write_purge_findings, [SITES_ARG]),
    "check-log": (repairs.write_check_log, [RESPONSES_ARG]),
    "repair-lists": (repairs.write_repair_lists, [RESPONSES_ARG]),
    "check-coverage": (reports.write_check_coverage, [SITES_ARG, RESPONSES_ARG]),
    "purge-collateral": (reports.write_purge_collateral, [SITES_ARG]),
    "lock-collateral": (reports.write_lock_collateral, [SITES_ARG]),
    "undo-readiness": (reports.write_undo_readiness, [SITES_ARG]),
    "find-installs": (reports.write_installs, [*TOOL_ARGS, COHORT_ARG]),
    "rollout-coverage": (reports.write_rollout_coverage, TOOL_ARGS),
    "position-clashes": (reports.write_position_clashes, PAGE_ARGS),
    "create-history": (
        history.create_history_tables,
        [("--replace", {"action": "store_true"})],
    ),
    "compact-archives": (history.compact_archives, []),
    "compact-table": (history.compact_table, [("table", {})]),
    "export-log": (history.export_action_log, []),
    "export-table": (
        reports.export_table,
        [("table", {}), _number("--version", "the number that an earlier job printed")],
    ),
    "merge-migrations": (
        migration_tracking.merge_file,
        [("path", {"help": "Parquet file or folder of site records"})],
    ),
    "inventory": (reports.write_site_inventory, [TSV_ARG]),
    "flag-coverage": (reports.write_flag_coverage, []),
    "dormant-sites": (
        reports.write_dormant_sites,
        [_number("--days", "without activity"), TSV_ARG],
    ),
    "rosters": (reports.write_rosters, [TSV_ARG]),
    "migration-status": (reports.write_migration_status, [("name_part", {}), TSV_ARG]),
    "plan-waves": (
        reports.write_wave_plan,
        [_number("--waves", "how many bulk runs"), TSV_ARG],
    ),
    "report": (write_report, [_choice_argument(REPORTS)]),
    "backfill": (backfill_by_name, [_choice_argument(STREAMS)]),
    "stream-result": (write_result, [_choice_argument(STREAMS)]),
    "follow": (
        follow_by_name,
        [
            _choice_argument(STREAMS),
            ("inbox", {"help": "folder in which Parquet files arrive"}),
            ("--interval", {"help": "keep looking this often, such as '5 minutes'"}),
        ],
    ),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "sitesunset", description="Migrate and retire platform sites."
    )
    parser.add_argument(
        "--config", required=True, help="YAML or JSON configuration file"
    )
    parser.add_argument("--environment", help="instead of the configuration's default")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in (JOBS | OTHER_COMMANDS).items():
        summary = handler.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            argument_default=argparse.SUPPRESS,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.set_defaults(function=handler)
        for flag, options in arguments:
            subparser.add_argument(flag, **options)
        if name in JOBS:
            mode_group = subparser.add_mutually_exclusive_group()
            mode_group.add_argument(
                "--dry-run", action="store_true", help="only report the changes"
            )
            mode_group.add_argument(
                "--on-database", action="store_true", help="change the live database"
            )
    return parser


def execute(
    argv: Sequence[str] | None, spark: SparkSession | None = None
) -> CommandResult:
    """Run the command in `argv`, using `spark` or a new session, and return any result to print."""
    args = vars(build_parser().parse_args(argv))
    config_path, env_name, handler = map(
        args.pop, ("config", "environment", "function")
    )
    dry_run = args.pop("dry_run", False)
    on_database = args.pop("on_database", False)
    if "url" in args:
        args["tool"] = Tool(*map(args.pop, TOOL_FIELDS))
    env = Environment.from_file(spark or build_session(), config_path, env_name)
    result = handler(env, **args)
    if not isinstance(result, Job):
        return result
    runner = _dry_run if dry_run else _run_on_database if on_database else _run_job
    return runner(result)


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(message)s")
    logging.getLogger("sitesunset").setLevel(logging.INFO)
    try:
        _print_result(execute(argv))
    except EXPECTED_ERRORS as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _dry_run(job: Job) -> None:
    tables = job.env.tables()
    output_dir = job.env.unused_report_path(f"dry_run_{job.name}")
    changes = job.plan(tables)
    for table, change in iter_steps(changes):
        action = next(
            name
            for change_type, name in ACTION_NAMES.items()
            if isinstance(change, change_type)
        )
        affected_df = write_table(change.rows, f"{output_dir}/{table}.{action}")
        print(f"{table}: would {action}", end=" ")
        _print_result(affected_df)
    if counts := job.checked_plan(tables, changes):
        print(counts)


def _run_on_database(job: Job) -> None:
    for table, row_count in job.run_on_database().items():
        print(f"{table}: {row_count} rows changed")


def _run_job(job: Job) -> CommandResult:
    job_result = job.run()
    if not job.summary:
        return job_result.after
    _print_result(job_result.after)
    path = job.env.unused_report_path(f"{job.name}_summary")
    return write_table(job.summary(job.env, job_result), path)


def _print_result(result: CommandResult) -> None:
    if isinstance(result, Version):
        print(f"the warehouse is at version {result.number}")
    elif result is not None:
        print(f"{result.count()} rows")
        result.show(MAX_DISPLAY_ROWS, truncate=60)
