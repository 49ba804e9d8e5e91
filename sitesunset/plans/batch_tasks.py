"""The seven tasks of a batch read-only run, driven by a single configuration file.

Every task reads the environment's current tables without modifying them. Its output is written to
`<output>/tasks/<TASK>.<run stamp>` for review before the real job is run: list tasks write a
Parquet table there, and tasks that change data write a separate warehouse.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from sitesunset.algorithms.joins import union_with_label
from sitesunset.config import Config, ConfigError
from sitesunset.environment import Environment
from sitesunset.execution import run_concurrently
from sitesunset.functions.times import HOUR_FORMAT
from sitesunset.operators import grants
from sitesunset.operators.action_log import PREVIEW_ACTION
from sitesunset.operators.realms import MatchMode
from sitesunset.operators.sites import filter_existing_sites
from sitesunset.plans import read_only
from sitesunset.sources.id_lists import read_lines, write_lines
from sitesunset.sources.reports import write_table


def _list_targets(env: Environment) -> DataFrame:
    return _count_rows(write_table(read_only.get_batch_targets(env), env.config.output))


def _revoke(env: Environment) -> DataFrame:
    version = read_only.revoke_by_type(env).run().after
    return _count_rows(version[read_only.STAGING_PREFIX + env.stamp(HOUR_FORMAT)])


def _list_restorable(env: Environment) -> DataFrame:
    tables = env.tables()
    site_ids = filter_existing_sites(tables["site"], read_only.read_restore_list(env))
    restorable_grants = grants.restorable(
        tables, env.policy, site_ids, MatchMode.CONTAINS, env.config.snapshot
    )
    return _count_rows(write_table(restorable_grants, env.config.output))


def _restore(env: Environment) -> DataFrame:
    return _count_rows(read_only.restore_batch(env).run().after.appended("realm_grant"))


def _list_log_rows(env: Environment) -> DataFrame:
    log_rows = env.log.rows(read_only.get_batch_targets(env), PREVIEW_ACTION)
    return _count_rows(write_table(log_rows, env.config.output))


def _count_log_rows(env: Environment) -> DataFrame:
    return write_table(_count_rows(read_only.get_batch_targets(env)), env.config.output)


def _write_log_rows(env: Environment) -> DataFrame:
    return _count_rows(read_only.log_targets(env).run().after.appended(env.log.table))


# Each task writes its output and returns the affected row count.
TASKS: dict[str, Callable[[Environment], DataFrame]] = {
    "READ_ONLY_LIST": _list_targets,
    "READ_ONLY_UPDATE": _revoke,
    "READ_ONLY_RESTORE_LIST": _list_restorable,
    "READ_ONLY_RESTORE": _restore,
    "ACTION_LOG_LIST": _list_log_rows,
    "ACTION_LOG_COUNT": _count_log_rows,
    "ACTION_LOG_UPDATE": _write_log_rows,
}
RESTORE_TASKS = {"READ_ONLY_RESTORE_LIST", "READ_ONLY_RESTORE"}
ALL_TASKS = "ALL"


def run_from_file(spark: SparkSession, task: str, config_path: str) -> DataFrame:
    """Call `run_tasks` with the default environment of a configuration file, which must exist."""
    return run_tasks(Environment.from_file(spark, config_path), task)


def run_tasks(env: Environment, task: str) -> DataFrame:
    """Run one batch task, or `ALL`, writing each task's output to its own directory.

    Returns `task`, `run_stamp` and `row_count`. The task name, the exempt and restore lists, and
    the snapshot are validated before anything is written.
    """
    if task != ALL_TASKS and task not in TASKS:
        raise ConfigError(f"unknown task {task!r}; choose from {[*TASKS, ALL_TASKS]}")
    tasks = list(TASKS) if task == ALL_TASKS else [task]
    _check_inputs(env, tasks)

    tasks_dir = f"{env.config.output}/tasks"
    config = _snapshot_config(env, f"{tasks_dir}/configuration.{env.stamp()}/{task}")
    tables = env.tables()

    def run_task(name: str) -> DataFrame:
        task_config = replace(config, output=f"{tasks_dir}/{name}.{env.stamp()}")
        return TASKS[name](Environment(env.spark, task_config, tables, env.policy))

    counts = run_concurrently(env.spark, [partial(run_task, name) for name in tasks])
    summary = union_with_label("task", **dict(zip(tasks, counts)))
    return summary.select("task", lit(env.stamp()).alias("run_stamp"), "row_count")


def _check_inputs(env: Environment, tasks: Sequence[str]) -> None:
    read_only.read_exempt_list(env)
    read_only.read_restore_list(env)
    if RESTORE_TASKS.intersection(tasks):
        grants.read_snapshot(env.tables(), env.config.snapshot)


def _snapshot_config(env: Environment, config_dir: str) -> Config:
    """Save the configuration, its policy, and the exempt and restore lists as an audit record.

    Tasks read these copies, so they see consistent inputs even if a list is edited during the run.
    """
    saved_config = replace(
        env.config,
        policy=env.policy.names,
        exempt_file=f"{config_dir}/exempt",
        restore_file=f"{config_dir}/restore",
    )
    copy_actions = [
        partial(
            write_lines,
            read_lines(env.spark, env.config.exempt_file),
            saved_config.exempt_file,
        ),
        partial(
            write_lines,
            read_lines(env.spark, env.config.restore_file),
            saved_config.restore_file,
        ),
    ]
    run_concurrently(env.spark, copy_actions)
    saved_config.save(env.spark, f"{config_dir}/config.json")
    return saved_config


def _count_rows(df: DataFrame) -> DataFrame:
    return df.agg(count("*").alias("row_count"))
