"""The action log: audit rows written by jobs, and the site histories derived from them.

The log is ordered by `action_time`, then `record_id`. Rows with a null site or time are excluded
from site histories.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from sitesunset.algorithms import timeline
from sitesunset.algorithms.joins import union_by_name, union_with_label
from sitesunset.changes import Append, Changes
from sitesunset.functions import times
from sitesunset.sources.schemas import Tables

# The values of `action_taken`.
READ_ONLY_UPDATE = "READ_ONLY_UPDATE"
READ_ONLY_RESTORE = "READ_ONLY_RESTORE"
DELETE_MEMBERS = "DELETE_MEMBERS"
UNDELETE_MEMBERS = "UNDELETE_MEMBERS"
DELETE_SITE = "DELETE_SITE"
PREVIEW_ACTION = "ACTION_LOG_LIST"

LOCK_ACTIONS = (READ_ONLY_UPDATE, READ_ONLY_RESTORE)
PURGE_ACTIONS = (DELETE_MEMBERS, UNDELETE_MEMBERS)


@dataclass(frozen=True)
class ActionLog:
    """The target log table for a run and the timestamp shared by all of its actions."""

    run_time: datetime
    table: str = "action_log"

    def rows(self, ids: DataFrame, action: str) -> DataFrame:
        """Build one log row per row of `ids`, including duplicates and unknown sites."""
        action_time = times.timestamp_literal(self.run_time).alias("action_time")
        return ids.select(action_time, "site_id", lit(action).alias("action_taken"))

    def record(self, ids: DataFrame, action: str) -> Changes:
        """Return a change that appends the log rows. `record_id` is null until the next export."""
        null_record_id = lit(None).cast("long").alias("record_id")
        return {self.table: Append(self.rows(ids, action).select(null_record_id, "*"))}


def filter_site_actions(log: DataFrame, *actions: str) -> DataFrame:
    """Return the log rows for `actions` that have a non-null site and time."""
    return log.where(col("action_taken").isin(*actions)).dropna(
        subset=["site_id", "action_time"]
    )


def with_run_stamps(log: DataFrame) -> DataFrame:
    """Add the formatted timestamps that a run at each row's time used for snapshots and reports."""
    action_time = col("action_time")
    return log.select(
        "record_id",
        times.truncate_to_seconds(action_time).alias("action_time"),
        "site_id",
        "action_taken",
        times.stamp(action_time, times.DAY_FORMAT).alias("day_stamp"),
        times.stamp(action_time, times.HOUR_FORMAT).alias("hour_stamp"),
        times.stamp(action_time, times.MINUTE_FORMAT).alias("minute_stamp"),
    )


def logged_read_only(log: DataFrame) -> DataFrame:
    """Return, per `site_id` with lock or unlock actions, whether the latest one was a lock."""
    latest_record = F.max(struct("action_time", "record_id", "locks"))
    return (
        _get_lock_records(log)
        .groupBy("site_id")
        .agg(latest_record["locks"].alias("logged_read_only"))
    )


def logged_purges(log: DataFrame) -> DataFrame:
    """Return `site_id` and `purged_at` for the sites whose latest purge has not been undone."""
    latest_record = F.max(struct("action_time", "record_id", "action_taken")).alias(
        "last"
    )
    latest_per_site = (
        filter_site_actions(log, *PURGE_ACTIONS).groupBy("site_id").agg(latest_record)
    )
    purged = latest_per_site.where(col("last.action_taken") == DELETE_MEMBERS)
    return purged.selectExpr("site_id", "last.action_time AS purged_at")


def read_only_periods(log: DataFrame, num_slices: int | None = None) -> DataFrame:
    """Return each site's read-only periods, numbered from 1; `unlocked_at` is null if ongoing.

    The history is sessionized by splitting after every restore, so each session has at most one
    restore. A session with an update is a period; a restore on its own is a no-op.
    """
    order_by = ["action_time", "record_id", "locks"]
    records = timeline.add_range_slices(
        _get_lock_records(log), "site_id", order_by, num_slices
    )
    is_restore = (~col("locks")).cast("int")
    with_restore_count = timeline.running_sum(
        records, "site_id", order_by, is_restore, "restores"
    )
    sessions = with_restore_count.groupBy(
        "site_id", (col("restores") - is_restore).alias("stretch")
    ).agg(
        F.min(timeline.SLICE_COLUMN).alias(timeline.SLICE_COLUMN),
        expr("min(action_time) FILTER (WHERE locks) AS locked_at"),
        expr("min(action_time) FILTER (WHERE NOT locks) AS unlocked_at"),
        count_if("locks").alias("update_rows"),
    )
    periods = sessions.where("update_rows > 0")
    return timeline.running_sum(
        periods, "site_id", ["stretch"], lit(1), "period_no"
    ).selectExpr(
        "site_id", "CAST(period_no AS INT)", "locked_at", "unlocked_at", "update_rows"
    )


def content_added_while_read_only(
    tables: Tables, log: DataFrame, num_slices: int | None = None
) -> DataFrame:
    """Return the files and messages stored while their site was logged as read-only.

    This is an as-of join: content and lock records are unioned and the latest lock record is
    forward-filled. A plain join on site would pair all of a site's files with all of its locks.
    """
    columns = ["record_id", "site_id", "record_time"]
    content = union_with_label(
        "kind",
        resource=tables["site_resource"].select(*columns),
        message=tables["site_message"].select(*columns),
    ).dropna(subset=["site_id", "record_time"])
    locks = _get_lock_records(log).withColumnRenamed("action_time", "record_time")
    # Lock records have a null `kind`, so they sort before content with the same timestamp.
    order_by = ["record_time", asc_nulls_first("kind"), "record_id"]
    events = timeline.add_range_slices(
        union_by_name([content, locks]), "site_id", order_by, num_slices
    )
    lock_record = when(
        col("kind").isNull(), struct("record_time", "record_id", "locks")
    )
    return (
        timeline.running_max(events, "site_id", order_by, lock_record, "last_lock")
        .where("kind IS NOT NULL AND last_lock.locks")
        .selectExpr(
            "record_id",
            "site_id",
            "kind",
            "record_time",
            "last_lock.record_time AS locked_at",
        )
    )


def _get_lock_records(log: DataFrame) -> DataFrame:
    is_lock = (col("action_taken") == READ_ONLY_UPDATE).alias("locks")
    return filter_site_actions(log, *LOCK_ACTIONS).select(
        "record_id", "site_id", "action_time", is_lock
    )
