"""Bucketed grant storage for revoking or restoring a few realms' grants without a full rewrite.

A table is written once, partitioned by policy coverage and by a hash bucket of the realm key.
Grants outside the policy are never rewritten. For grants in the policy, a batch uses partition
pruning to read and rewrite only the buckets it deletes from.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, when, xxhash64

from sitesunset.algorithms.joins import skew_join, union_by_name
from sitesunset.changes import Delete
from sitesunset.environment import Environment
from sitesunset.execution import collect_catalog, fits_broadcast
from sitesunset.plans.job import RowCounts
from sitesunset.sources.warehouse import Transaction, Version

IN_POLICY, BUCKET = "in_policy", "realm_bucket"
# The bucket count scales with table size, keeping the cost of updating one site roughly constant.
GRANTS_PER_BUCKET, MAX_BUCKETS = 2**23, 4_096
# Each change adds a folder. At this limit, the next change compacts all in-policy grants into one.
MAX_FOLDERS = 16


@dataclass(frozen=True)
class GrantBuckets:
    """A bucketed grant table `name`, whose base folder is stored as the table `layout`."""

    name: str
    layout: str

    def lay_out(
        self,
        transaction: Transaction,
        grants: DataFrame,
        in_policy: Column,
        n_grants: int,
    ) -> None:
        """Rewrite the whole table, with a bucket count sized for `n_grants`."""
        n_buckets = min(ceil(n_grants / GRANTS_PER_BUCKET), MAX_BUCKETS) or 1
        partition_cols = {
            IN_POLICY: when(in_policy, 1).otherwise(0),
            BUCKET: _bucket_id(n_buckets),
        }
        partitioned = grants.withColumns(partition_cols).hint(
            "rebalance", *partition_cols
        )
        transaction.replace(self.layout, partitioned, *partition_cols)
        transaction.define(self.name, transaction.written().stored(self.layout))
        transaction.mark(f"{self.layout}:buckets", n_buckets)

    def near(self, tables: Version, realms: DataFrame) -> DataFrame:
        """Return all grants in the buckets that `realms` hash to, pruning other partitions."""
        bucket_filter = _bucket_predicate(self._buckets_of(tables, realms))
        return tables.warehouse.scan(tables.stored(self.name).where(bucket_filter))

    def of(self, tables: Version, realms: DataFrame) -> DataFrame:
        return skew_join(self.near(tables, realms), realms, "realm_key", "left_semi")

    def change(
        self,
        transaction: Transaction,
        realms: DataFrame,
        where: Column | None = None,
        added: DataFrame | None = None,
    ) -> None:
        """Delete the grants of `realms` that match `where`, and insert the `added` grants.

        Inserts always go to the in-policy partitions, and deletes apply only to those partitions.
        """
        tables = transaction.written()
        stored = tables.stored(self.name)
        buckets = self._buckets_of(tables, realms)
        if not buckets and (added is None or added.isEmpty()):
            return
        n_buckets = self._n_buckets(tables)
        rewrite_filter = f"{IN_POLICY} = 1 AND {_bucket_predicate(buckets)}"
        base = stored
        if len(stored.parts) >= MAX_FOLDERS or 2 * len(buckets) > n_buckets:
            rewrite_filter = f"{IN_POLICY} = 1"
            base = tables.stored(self.layout)
        partition_cols = {IN_POLICY: lit(1), BUCKET: _bucket_id(n_buckets)}
        grants = Delete(
            tables.warehouse.scan(stored.where(rewrite_filter)), realms, where
        ).after
        grants = grants.withColumns(partition_cols)
        if not fits_broadcast(realms):
            # Without a broadcast, the join shuffles each bucket across all tasks.
            grants = grants.hint("rebalance", BUCKET)
        if added is not None:
            grants = union_by_name(
                [grants, added.withColumns(partition_cols).hint("rebalance", BUCKET)]
            )
        transaction.define(self.name, base.where(f"NOT ({rewrite_filter})"))
        transaction.append(self.name, grants, *partition_cols)

    def _n_buckets(self, tables: Version) -> int:
        return tables.marks[f"{self.layout}:buckets"]

    def _buckets_of(self, tables: Version, realms: DataFrame) -> list[int]:
        buckets = realms.select(_bucket_id(self._n_buckets(tables))).distinct()
        return sorted(bucket for (bucket,) in collect_catalog(buckets, "buckets"))


LIVE = GrantBuckets("realm_grant", "partitioned_grants")
_POLICY = f"{LIVE.layout}:policy"
_VERSION = f"{LIVE.layout}:version"
_GRANTS_BEFORE = f"{LIVE.layout}:grants_before"
_GRANTS_NOW = f"{LIVE.layout}:grants_now"


def bucket_live_grants(env: Environment, transaction: Transaction) -> None:
    """Ensure all live grants are bucketed before a batch modifies them.

    If other jobs have only appended grants since the last batch (e.g. a restore), only those are
    written. The first batch, any other kind of change, or a new policy triggers a full rewrite.
    """
    tables, appended = transaction.before, None
    if (
        tables.marks.get(_POLICY) == _policy_checksum(env)
        and _GRANTS_NOW in tables.marks
    ):
        bucketed = env.warehouse.read(tables.marks[_VERSION]).stored(LIVE.name)
        appended = tables.stored(LIVE.name).added_to(bucketed)
    if appended is None:
        n_grants = tables[LIVE.name].count()
        LIVE.lay_out(transaction, tables[LIVE.name], env.policy.covers_grant, n_grants)
        transaction.mark(_GRANTS_BEFORE, n_grants)
        transaction.mark(_GRANTS_NOW, n_grants)
        transaction.mark(_POLICY, _policy_checksum(env))
    elif appended.parts:
        new_grants = env.warehouse.scan(appended)
        transaction.define(LIVE.name, bucketed)
        LIVE.change(
            transaction, new_grants.select("realm_key").limit(0), added=new_grants
        )
        transaction.mark(_GRANTS_NOW, tables.marks[_GRANTS_NOW] + new_grants.count())
    transaction.mark(_VERSION, tables.number + 1)


def record_grant_delta(env: Environment, transaction: Transaction, delta: int) -> None:
    """Record a batch's net change in grant count and check the total loss against `max_loss`.

    A batch with no net loss is never rejected, even if the limit has been lowered.
    """
    transaction.mark(_GRANTS_NOW, transaction.commit.marks[_GRANTS_NOW] + delta)
    if delta < 0:
        grant_counts(transaction.written()).checked(env)


def grant_counts(tables: Version) -> RowCounts:
    """Return the grant counts at the last full rewrite and after the latest batch.

    Both are stored in each batch's commit metadata, so no table scan is needed.
    """
    return RowCounts(LIVE.name, tables.marks[_GRANTS_BEFORE], tables.marks[_GRANTS_NOW])


def _policy_checksum(env: Environment) -> int:
    return crc32(
        repr((sorted(env.policy.roles), sorted(env.policy.functions))).encode()
    )


def _bucket_id(n_buckets: int) -> Column:
    return pmod(xxhash64("realm_key"), lit(n_buckets))


def _bucket_predicate(buckets: list[int]) -> str:
    return f"{BUCKET} IN ({', '.join(map(str, buckets))})" if buckets else "false"
