"""Streaming job that builds the repair queue from membership responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesunset.algorithms.joins import count_by, union_by_name
from sitesunset.environment import Environment
from sitesunset.operators import health
from sitesunset.sources.keyed_table import KeyedTable
from sitesunset.sources.schemas import Tables
from sitesunset.sources.warehouse import Transaction
from sitesunset.streaming.history import append_unseen_rows
from sitesunset.streaming.runner import StreamJob

CHECK_LOG_TABLE = "check_log"
MEMBERSHIP_COUNTS_TABLE = "memberships_by_eid"

QUEUE = KeyedTable(
    "repair_queue",
    "eid string, responses bigint, sites bigint, first_seen timestamp_ntz, memberships bigint",
    merge={
        "responses": F.sum,
        "sites": F.sum,
        "first_seen": F.min,
        "memberships": F.max,
    },
)


def _update_repair_queue(
    env: Environment, transaction: Transaction, batch: Tables
) -> None:
    transaction.append(CHECK_LOG_TABLE, health.parse_responses(batch["response"]))
    membership_counts = _get_membership_counts(transaction)
    repairable = health.repairable(transaction.appended(CHECK_LOG_TABLE))
    user_sites = repairable.select("eid", "site_id").dropna()
    new_sites = append_unseen_rows(transaction, "repair_queue_sites", user_sites)
    updates = [
        repairable.selectExpr("eid", "1L AS responses", "received_at AS first_seen"),
        new_sites.selectExpr("eid", "1L AS sites"),
        membership_counts.join(repairable.select("eid").distinct(), "eid", "left_semi"),
    ]
    QUEUE.upsert(transaction, union_by_name(updates).fillna(0))


def _get_membership_counts(transaction: Transaction) -> DataFrame:
    """Return membership counts per eid, stored on the first batch so later ones avoid a rescan."""
    tables = transaction.before
    if tables.is_stored(MEMBERSHIP_COUNTS_TABLE):
        return tables[MEMBERSHIP_COUNTS_TABLE]
    user_counts = count_by(["user_id"], rows=tables["realm_member"])
    user_counts_with_eid = tables["user_id_map"].join(user_counts, "user_id")
    counts = user_counts_with_eid.groupBy("eid").agg(F.sum("rows").alias("memberships"))
    transaction.append(MEMBERSHIP_COUNTS_TABLE, counts)
    return transaction.appended(MEMBERSHIP_COUNTS_TABLE)


REPAIR_QUEUE = StreamJob(
    name="repair_queue",
    summary="unknown users, with what removing each would delete",
    inputs=("response",),
    absorb=_update_repair_queue,
    result=QUEUE.read,
)
