"""Registry of streaming jobs, keyed by name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sitesunset.config import ConfigError
from sitesunset.environment import Environment
from sitesunset.sources.export import Export
from sitesunset.sources.reports import write_table
from sitesunset.sources.warehouse import Version
from sitesunset.streaming import action_log, deletions, lock_states, read_only, repairs
from sitesunset.streaming.runner import backfill, follow

STREAMS = {
    job.name: job
    for job in (
        action_log.DAILY_ACTIONS,
        action_log.SITE_STATUS,
        action_log.ADMIN_RUNS,
        deletions.DELETION_QUEUE,
        deletions.REQUEST_TO_PURGE,
        repairs.REPAIR_QUEUE,
        read_only.REVOKE_GRANTS,
        lock_states.LOCK_STATES,
    )
}


def follow_by_name(
    env: Environment, name: str, inbox: str, interval: str | None = None
) -> Version:
    """Run a stream until all files in `inbox` are processed, or indefinitely if `interval` is set."""
    follow(env, STREAMS[name], inbox, interval).awaitTermination()
    return env.tables()


def backfill_by_name(env: Environment, name: str) -> DataFrame:
    """Backfill a stream's tables from the export's history. Run this before starting the stream."""
    if not isinstance(env.base, Export):
        raise ConfigError(f"environment {env.config.environment!r} names no export")
    return backfill(env, STREAMS[name], env.base)


def write_result(env: Environment, name: str) -> DataFrame:
    """Write a stream's current result under the run timestamp. The stream can keep running."""
    return write_table(
        STREAMS[name].result(env.tables()), env.report_path(f"stream_{name}")
    )
