"""Streaming job that locks and unlocks sites as their IDs arrive on the lock and unlock lists.

The latest request for each realm wins. Ties go to the lock, and null timestamps sort first, so the
result does not depend on file arrival order. Only requests that take effect are logged.

A lock moves in-policy grants to the `withheld_grants` table, and an unlock moves them back,
preserving duplicates. No snapshot is needed, and no grants are lost if the policy changes in
between. Both tables are stored as `GrantBuckets`, and `max_loss` is cumulative across batches.
Grants deleted by another job or stream are not withheld, so an unlock does not restore them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from sitesunset.algorithms.joins import (
    count_for_keys,
    distinct_keys,
    skew_join,
    union_by_name,
    join_totals,
)
from sitesunset.changes import combine_changes
from sitesunset.config import utc_seconds
from sitesunset.environment import Environment
from sitesunset.execution import materialize, prepare_for_join
from sitesunset.operators.action_log import (
    READ_ONLY_RESTORE,
    READ_ONLY_UPDATE,
    ActionLog,
)
from sitesunset.operators.grants import GRANT_KEY
from sitesunset.operators.realms import MatchMode, match_realms
from sitesunset.sources.id_lists import parse_list_entries
from sitesunset.sources.keyed_table import KeyedTable
from sitesunset.sources.schemas import Tables
from sitesunset.sources.warehouse import Transaction, Version
from sitesunset.streaming.grant_buckets import (
    LIVE,
    GrantBuckets,
    record_grant_delta,
    grant_counts,
    bucket_live_grants,
)
from sitesunset.streaming.runner import StreamJob

WITHHELD_GRANTS = GrantBuckets("withheld_grants", "partitioned_withheld_grants")
LATEST_REQUESTS = KeyedTable(
    "latest_lock_requests",
    "realm_key bigint, request struct<requested_at: timestamp_ntz, is_locked: boolean>",
    merge={"request": F.max},
)


def _apply_lock_requests(
    env: Environment, transaction: Transaction, batch: Tables
) -> None:
    requests = _get_latest_requests(batch["list_line"])
    if requests.isEmpty():
        return
    effective = _upsert_latest_requests(transaction, requests)
    locks = effective.where("request.is_locked")
    unlocks = effective.where("NOT request.is_locked")
    log = ActionLog(utc_seconds(), env.log.table)
    transaction.apply(
        combine_changes(
            log.record(distinct_keys(locks, "site_id"), READ_ONLY_UPDATE),
            log.record(distinct_keys(unlocks, "site_id"), READ_ONLY_RESTORE),
        )
    )
    bucket_live_grants(env, transaction)
    if not transaction.before.is_stored(WITHHELD_GRANTS.name):
        tables = transaction.written()
        empty_grants = tables[LIVE.name].limit(0)
        WITHHELD_GRANTS.lay_out(
            transaction, empty_grants, lit(True), grant_counts(tables).before
        )
    _move_grants(
        env, transaction, locks.select("realm_key"), unlocks.select("realm_key")
    )


def _get_latest_requests(lines: DataFrame) -> DataFrame:
    """Return the latest `request` for each `site_id` across the lock and unlock lists."""
    entries = union_by_name(
        parse_list_entries(lines, name, "received_at").withColumn(
            "is_locked", lit(name == "lock")
        )
        for name in ("lock", "unlock")
    )
    request = struct(col("received_at").alias("requested_at"), "is_locked")
    return materialize(entries.groupBy("site_id").agg(F.max(request).alias("request")))


def _upsert_latest_requests(transaction: Transaction, requests: DataFrame) -> DataFrame:
    """Upsert `requests` by realm and return those not superseded by a later request."""
    matched = match_realms(transaction.before["realm"], requests, MatchMode.SLASH).drop(
        "realm_id"
    )
    realm_requests = materialize(skew_join(matched, requests, "site_id"))
    LATEST_REQUESTS.upsert(transaction, realm_requests.drop("site_id"))
    latest = LATEST_REQUESTS.read(transaction.written())
    return materialize(latest.join(realm_requests, ["realm_key", "request"]))


def _move_grants(
    env: Environment,
    transaction: Transaction,
    lock_realms: DataFrame,
    unlock_realms: DataFrame,
) -> None:
    tables = transaction.written()
    in_policy = env.policy.covers_grant

    def exclude_existing(
        grants: DataFrame, target: GrantBuckets, realms: DataFrame
    ) -> DataFrame:
        """Drop grants already in `target`. A withheld grant restored by another job is in both tables."""
        existing = distinct_keys(target.of(tables, realms), *GRANT_KEY)
        return materialize(skew_join(grants, existing, GRANT_KEY, "left_anti"))

    revoked = LIVE.of(tables, lock_realms).where(in_policy)
    released = WITHHELD_GRANTS.of(tables, unlock_realms)
    revoked_realms, released_realms = (
        prepare_for_join(distinct_keys(df, "realm_key")) for df in (revoked, released)
    )
    withheld = exclude_existing(revoked, WITHHELD_GRANTS, revoked_realms)
    restored = exclude_existing(released, LIVE, released_realms)
    record_grant_delta(env, transaction, restored.count() - revoked.count())
    WITHHELD_GRANTS.change(transaction, released_realms, added=withheld)
    LIVE.change(transaction, revoked_realms, in_policy, added=restored)


def _read_lock_states(tables: Version) -> DataFrame:
    states = LATEST_REQUESTS.read(tables)
    states = states.select("realm_key", "request.is_locked", "request.requested_at")
    live = tables[LIVE.name]
    withheld = (
        tables[WITHHELD_GRANTS.name]
        if tables.is_stored(WITHHELD_GRANTS.name)
        else live.limit(0)
    )
    counts = count_for_keys(
        states.select("realm_key"), grants_withheld=withheld, grants_live=live
    )
    return join_totals(states, counts, "realm_key")


LOCK_STATES = StreamJob(
    name="lock_states",
    summary="locks and unlocks sites by the latest request on the lock and the unlock list",
    inputs=("list_line",),
    absorb=_apply_lock_requests,
    result=_read_lock_states,
)
