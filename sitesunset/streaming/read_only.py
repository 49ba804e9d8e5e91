"""Streaming job that makes sites read-only as their IDs arrive on the lock list.

A batch rewrites only the in-policy grants in its realms' buckets; see `grant_buckets`.

`max_loss` is cumulative, so it does not matter how the IDs are split across batches. A batch that
would exceed the limit commits nothing and fails the stream, which retries it on restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from sitesunset.algorithms.joins import skew_join
from sitesunset.config import utc_seconds
from sitesunset.environment import Environment
from sitesunset.execution import materialize
from sitesunset.functions.times import DAY_FORMAT
from sitesunset.operators.action_log import READ_ONLY_UPDATE, ActionLog
from sitesunset.operators.realms import MatchMode, match_realms
from sitesunset.plans.read_only import build_grant_backup
from sitesunset.sources.id_lists import parse_list_entries
from sitesunset.sources.keyed_table import KeyedTable
from sitesunset.sources.schemas import Tables
from sitesunset.sources.warehouse import Transaction, Version
from sitesunset.streaming.grant_buckets import (
    LIVE,
    record_grant_delta,
    bucket_live_grants,
)
from sitesunset.streaming.runner import StreamJob

# A duplicate request for a realm removes no more grants, but may have an earlier timestamp.
LOCKED_REALMS = KeyedTable(
    "locked_realms",
    "realm_key bigint, grants_removed bigint, grants_left bigint, first_requested_at timestamp_ntz",
    merge={"grants_removed": F.sum, "grants_left": F.min, "first_requested_at": F.min},
)


def _revoke_batch(env: Environment, transaction: Transaction, batch: Tables) -> None:
    tables = transaction.before
    in_policy = env.policy.covers_grant
    entries = parse_list_entries(batch["list_line"], "lock", "received_at")
    if entries.isEmpty():
        return
    if not tables.is_stored(LOCKED_REALMS.name):
        transaction.snapshot("realm_grant", build_grant_backup(env, DAY_FORMAT).name)
    # A stream can run for weeks, so log the batch's processing time, not the stream's start time.
    transaction.apply(
        ActionLog(utc_seconds(), env.log.table).record(entries, READ_ONLY_UPDATE)
    )

    requests = entries.groupBy("site_id").agg(F.min("received_at").alias("received_at"))
    realms = materialize(
        match_realms(tables["realm"], requests, MatchMode.SLASH)
        .join(requests, "site_id")
        .groupBy("realm_key")
        .agg(F.min("received_at").alias("first_requested_at"))
    )
    bucket_live_grants(env, transaction)
    counts = skew_join(LIVE.near(transaction.written(), realms), realms, "realm_key")
    counts = materialize(
        counts.groupBy(*realms.columns).agg(
            count_if(in_policy).alias("grants_removed"),
            count_if(~in_policy).alias("grants_left"),
        )
    )
    n_removed = counts.agg(F.sum("grants_removed")).first()[0] or 0
    record_grant_delta(env, transaction, -n_removed)
    LIVE.change(
        transaction, counts.where("grants_removed > 0").select("realm_key"), in_policy
    )
    LOCKED_REALMS.upsert(transaction, counts)


def _read_locked_realms(tables: Version) -> DataFrame:
    return LOCKED_REALMS.read(tables).where("grants_removed > 0")


REVOKE_GRANTS = StreamJob(
    name="revoke_grants",
    summary="makes sites read-only as their ids arrive on the lock list",
    inputs=("list_line",),
    absorb=_revoke_batch,
    result=_read_locked_realms,
)
