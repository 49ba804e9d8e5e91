"""Streaming aggregations over the action log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from sitesunset.algorithms.joins import count_by, skew_join, union_by_name
from sitesunset.environment import Environment
from sitesunset.execution import materialize
from sitesunset.functions.times import time_bucket
from sitesunset.operators.action_log import (
    DELETE_MEMBERS,
    LOCK_ACTIONS,
    PURGE_ACTIONS,
    READ_ONLY_UPDATE,
    filter_site_actions,
)
from sitesunset.sources.keyed_table import KeyedTable
from sitesunset.sources.schemas import Tables, empty_table
from sitesunset.sources.warehouse import Transaction, Version
from sitesunset.streaming.history import append_unseen_rows, filter_since_earliest
from sitesunset.streaming.runner import StreamJob

# Session gap: a longer interval between consecutive rows of the same action starts a new run.
RUN_GAP = timedelta(minutes=30)
RUNS, RUN_SITES = "admin_runs", "admin_run_sites"
RUN_SCHEMA = (
    "action_taken string, started_at timestamp_ntz, ended_at timestamp_ntz, log_rows bigint, "
    "sites bigint"
)

DAILY_TOTALS = KeyedTable(
    "daily_actions",
    "action_day date, action_taken string, log_rows bigint, sites bigint",
    merge={"log_rows": F.sum, "sites": F.sum},
)

_LOG_ENTRY_TYPE = (
    "struct<action_time: timestamp_ntz, record_id: bigint, action_taken: string>"
)
SITE_STATES = KeyedTable(
    "site_status",
    f"site_id string, last_lock {_LOG_ENTRY_TYPE}, last_purge {_LOG_ENTRY_TYPE}",
    merge={"last_lock": F.max, "last_purge": F.max},
)


def _update_daily_totals(
    env: Environment, transaction: Transaction, batch: Tables
) -> None:
    actions = _get_valid_actions(batch).selectExpr(
        "CAST(action_time AS DATE) AS action_day", "action_taken", "site_id"
    )
    new_sites = append_unseen_rows(
        transaction, "daily_action_sites", actions.dropna(), "action_day"
    )
    totals = count_by(["action_day", "action_taken"], log_rows=actions, sites=new_sites)
    DAILY_TOTALS.upsert(transaction, totals)


def _update_site_states(
    env: Environment, transaction: Transaction, batch: Tables
) -> None:
    entry = struct("action_time", "record_id", "action_taken")
    is_lock = col("action_taken").isin(*LOCK_ACTIONS)
    updates = filter_site_actions(
        batch["action_log"], *LOCK_ACTIONS, *PURGE_ACTIONS
    ).select(
        "site_id",
        when(is_lock, entry).alias("last_lock"),
        when(~is_lock, entry).alias("last_purge"),
    )
    SITE_STATES.upsert(transaction, updates)


def _read_site_status(tables: Version) -> DataFrame:
    return SITE_STATES.read(tables).selectExpr(
        "site_id",
        f"last_lock.action_taken <=> '{READ_ONLY_UPDATE}' AS is_read_only",
        f"last_purge.action_taken <=> '{DELETE_MEMBERS}' AS is_purged",
        "greatest(last_lock, last_purge).action_taken AS last_action",
        "greatest(last_lock, last_purge).action_time AS last_action_time",
    )


def _update_admin_runs(
    env: Environment, transaction: Transaction, batch: Tables
) -> None:
    """Merge the batch into the stored runs and recount distinct sites for the affected runs.

    An action's rows in the same `RUN_GAP`-wide time slot always belong to the same run, so the
    batch is pre-aggregated to one interval per action and slot. The data left to sessionize then
    scales with the time range, not with the number of sites.
    """
    stored = transaction.before
    slot_keys = ["action_taken", "slot"]
    actions = _get_valid_actions(batch).withColumn("slot", _slot("action_time"))
    intervals = actions.groupBy(*slot_keys).agg(
        F.min("action_time").alias("started_at"),
        F.max("action_time").alias("ended_at"),
        count("*").alias("log_rows"),
        lit(None).cast("long").alias("sites"),
    )
    slot_sites = actions.select(*slot_keys, "site_id").dropna()
    transaction.append(RUN_SITES, slot_sites.distinct())
    has_history = stored.is_stored(RUNS)

    run_keys = ["action_taken", "started_at"]
    runs = materialize(
        _sessionize_runs(
            union_by_name([stored[RUNS], intervals]) if has_history else intervals
        )
    )
    run_slots = explode(sequence(_slot("started_at"), _slot("ended_at"))).alias("slot")
    affected_slots = runs.where("sites IS NULL").select(*run_keys, run_slots)
    if has_history:
        slot_sites = union_by_name(
            [
                filter_since_earliest(
                    stored[RUN_SITES], "slot", affected_slots, "slot"
                ),
                slot_sites,
            ]
        )
    site_counts = (
        skew_join(slot_sites, affected_slots, slot_keys)
        .groupBy(*run_keys)
        .agg(count_distinct("site_id"))
    )
    runs_with_counts = runs.join(
        site_counts.toDF(*run_keys, "recounted"), run_keys, "left"
    )
    sites_expr = "coalesce(sites, recounted, 0) AS sites"
    transaction.replace(
        RUNS, runs_with_counts.selectExpr(*run_keys, "ended_at", "log_rows", sites_expr)
    )


def _sessionize_runs(intervals: DataFrame) -> DataFrame:
    """Merge intervals at most `RUN_GAP` apart into runs. `sites` is null for new or changed runs."""
    window = Window.partitionBy("action_taken").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_pause", col("started_at") - prev_max_end > lit(RUN_GAP)
        )
        .withColumn("run_no", count_if("after_pause").over(window))
        .groupBy("action_taken", "run_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("log_rows").alias("log_rows"),
            when(count("*") == 1, F.max("sites")).alias("sites"),
        )
    )


def _read_admin_runs(tables: Version) -> DataFrame:
    if tables.is_stored(RUNS):
        return tables[RUNS]
    return empty_table(tables.warehouse.spark, RUN_SCHEMA)


def _slot(time_col: str) -> Column:
    return time_bucket(col(time_col), int(RUN_GAP.total_seconds()))


def _get_valid_actions(batch: Tables) -> DataFrame:
    return batch["action_log"].dropna(subset=["action_time", "action_taken"])


DAILY_ACTIONS = StreamJob(
    name="daily_actions",
    summary="log rows and distinct sites per day and action",
    inputs=("action_log",),
    absorb=_update_daily_totals,
    result=DAILY_TOTALS.read,
)
SITE_STATUS = StreamJob(
    name="site_status",
    summary="whether each site is read-only and whether it is purged",
    inputs=("action_log",),
    absorb=_update_site_states,
    result=_read_site_status,
)
ADMIN_RUNS = StreamJob(
    name="admin_runs",
    summary="the administrators' runs, as bursts of one action",
    inputs=("action_log",),
    absorb=_update_admin_runs,
    result=_read_admin_runs,
)
