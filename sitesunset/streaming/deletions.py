"""Streaming jobs that process deletion requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub

from sitesunset.algorithms.joins import skew_join, union_by_name
from sitesunset.environment import Environment
from sitesunset.functions.times import seconds_between
from sitesunset.operators.action_log import DELETE_MEMBERS, filter_site_actions
from sitesunset.operators.migrations import match_requests_to_purges
from sitesunset.sources.keyed_table import KeyedTable
from sitesunset.sources.schemas import Tables
from sitesunset.sources.warehouse import Transaction, Version
from sitesunset.streaming.history import filter_since_earliest
from sitesunset.streaming.runner import StreamJob

# A purge fulfills the requests made at most this long before it.
SERVICE_DEADLINE = timedelta(days=30)
PURGE_TIMES_TABLE = "purge_times"

QUEUE = KeyedTable(
    "deletion_queue",
    "site_id string, eid string, first_request timestamp_ntz, "
    "site struct<title: string, site_type: string>",
    merge={"first_request": F.min, "site": F.max},
)
# New purges can only move a request's purge time earlier, so merging with min is correct.
REQUESTS = KeyedTable(
    "served_requests",
    "record_id bigint, site_id string, requested_at timestamp_ntz, day date, "
    "purged_at timestamp_ntz",
    merge={"purged_at": F.min},
)


def _update_deletion_queue(
    env: Environment, transaction: Transaction, batch: Tables
) -> None:
    requests = batch["delete_choice"].dropna(subset=["site_id", "eid"])
    requests = requests.groupBy("site_id", "eid").agg(
        F.min("consent_time").alias("first_request")
    )
    requested_site_ids = requests.select("site_id").distinct()
    sites = transaction.before["site"].join(requested_site_ids, "site_id", "left_semi")
    sites = sites.selectExpr("site_id", "struct(title, site_type) AS site")
    QUEUE.upsert(transaction, skew_join(requests, sites, "site_id", "left"))


def _read_deletion_queue(tables: Version) -> DataFrame:
    return QUEUE.read(tables).selectExpr(
        "site_id", "eid", "first_request", "site IS NOT NULL AS site_known", "site.*"
    )


def _match(env: Environment, transaction: Transaction, batch: Tables) -> None:
    """Match requests to purges across the batch and the stored rows within its deadline window."""
    requests = batch["delete_choice"].dropna(subset=["site_id", "consent_time"])
    requests = requests.selectExpr(
        "record_id",
        "site_id",
        "consent_time AS requested_at",
        "date(consent_time) AS day",
    )
    purges = filter_site_actions(batch["action_log"], DELETE_MEMBERS)
    purges = purges.selectExpr(
        "site_id", "action_time AS purged_at", "date(action_time) AS day"
    )
    transaction.append(PURGE_TIMES_TABLE, purges)

    stored = transaction.before
    if stored.is_stored(PURGE_TIMES_TABLE):
        stored_requests = stored[REQUESTS.name].select(*requests.columns)
        requests, purges = (
            union_by_name([requests, _filter_within_deadline(stored_requests, purges)]),
            union_by_name(
                [purges, _filter_within_deadline(stored[PURGE_TIMES_TABLE], requests)]
            ),
        )
    REQUESTS.upsert(
        transaction, match_requests_to_purges(requests, purges, SERVICE_DEADLINE)
    )


def _filter_within_deadline(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Filter `history` to each site's date range in `new_rows`, padded by `SERVICE_DEADLINE`."""
    row_bounds = new_rows.select(
        "site_id",
        date_sub("day", SERVICE_DEADLINE.days).alias("earliest"),
        date_add("day", SERVICE_DEADLINE.days).alias("latest"),
    )
    site_bounds = row_bounds.groupBy("site_id").agg(
        F.min("earliest").alias("earliest"), F.max("latest").alias("latest")
    )
    candidates = skew_join(
        filter_since_earliest(history, "day", row_bounds, "earliest"),
        site_bounds,
        "site_id",
    )
    return candidates.where("day BETWEEN earliest AND latest").select(*history.columns)


def _read_served_requests(tables: Version) -> DataFrame:
    wait_seconds = seconds_between(col("requested_at"), col("purged_at"))
    return REQUESTS.read(tables).drop("day").withColumn("wait_seconds", wait_seconds)


DELETION_QUEUE = StreamJob(
    name="deletion_queue",
    summary="deletion requests without repeats, with each site's title and type",
    inputs=("delete_choice",),
    absorb=_update_deletion_queue,
    result=_read_deletion_queue,
)
REQUEST_TO_PURGE = StreamJob(
    name="request_to_purge",
    summary="each deletion request with the purge that served it in time",
    inputs=("delete_choice", "action_log"),
    absorb=_match,
    result=_read_served_requests,
)
