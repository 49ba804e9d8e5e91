"""Streaming jobs replayed from an export, with a stop and restart halfway through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitesunset.queries import trial
from sitesunset.streaming import action_log, deletions, lock_states, read_only, repairs
from sitesunset.streaming.runner import StreamJob, replay


def stream_daily_actions(spark: SparkSession, export: str) -> DataFrame:
    """Count log rows and distinct sites per day and action."""
    return _replay_stream(spark, export, action_log.DAILY_ACTIONS)


def stream_site_status(spark: SparkSession, export: str) -> DataFrame:
    """Return each site's read-only and purged status, based on its latest actions."""
    return _replay_stream(spark, export, action_log.SITE_STATUS)


def stream_admin_runs(spark: SparkSession, export: str) -> DataFrame:
    """Reconstruct administrator runs by sessionizing the log per action."""
    return _replay_stream(spark, export, action_log.ADMIN_RUNS)


def stream_deletion_queue(spark: SparkSession, export: str) -> DataFrame:
    """Return deduplicated deletion requests, enriched with each site's title and type."""
    return _replay_stream(spark, export, deletions.DELETION_QUEUE)


def stream_request_to_purge(spark: SparkSession, export: str) -> DataFrame:
    """Join each deletion request to the purge that fulfilled it within 30 days, if any."""
    return _replay_stream(spark, export, deletions.REQUEST_TO_PURGE)


def stream_repair_queue(spark: SparkSession, export: str) -> DataFrame:
    """Return the unknown users reported so far and the memberships removing each would delete."""
    return _replay_stream(spark, export, repairs.REPAIR_QUEUE)


def stream_revoke_grants(spark: SparkSession, export: str) -> DataFrame:
    """Make sites read-only as their IDs arrive and return the realms with revoked grants."""
    return _replay_stream(spark, export, read_only.REVOKE_GRANTS)


def stream_lock_states(spark: SparkSession, export: str) -> DataFrame:
    """Lock and unlock sites as their IDs arrive and return each realm's state and grant counts."""
    return _replay_stream(spark, export, lock_states.LOCK_STATES)


def _replay_stream(spark: SparkSession, export: str, job: StreamJob) -> DataFrame:
    env = trial.environment(spark, export)
    return replay(env, job, env.base)
