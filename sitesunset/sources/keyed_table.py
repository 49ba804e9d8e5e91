"""Warehouse tables with one row per key, maintained incrementally by batch upserts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from sitesunset.execution import fits_broadcast, materialize
from sitesunset.sources.schemas import empty_table
from sitesunset.sources.warehouse import Transaction, Version


@dataclass(frozen=True)
class KeyedTable:
    """A table that merges rows with the same key using per-column aggregates (e.g. sum, min, max).

    Columns not listed in `merge` form the key. The aggregates are commutative and associative, so
    the result is independent of batch boundaries and arrival order.
    """

    name: str
    schema: str
    merge: Mapping[str, Callable[[str], Column]]

    def upsert(self, transaction: Transaction, batch: DataFrame) -> None:
        """Merge `batch` into the table, rewriting it so readers always see one row per key.

        For a large table, only rows matching the batch's keys are shuffled, provided those keys
        are small enough to broadcast. All other rows are copied to the new files without a shuffle.
        """
        existing = self.read(transaction.before)
        unchanged = existing.limit(0)
        if not fits_broadcast(existing):
            batch = materialize(self._merged(unchanged.unionByName(batch)))
            key_columns = [name for name in existing.columns if name not in self.merge]
            batch_keys = batch.select(struct(*key_columns).alias("_key"))
            if fits_broadcast(batch_keys):
                # Struct equality is null-safe per field, matching how groupBy treats null keys.
                join_condition = struct(*key_columns) == col("_key")
                unchanged = existing.join(batch_keys, join_condition, "left_anti")
                existing = existing.join(batch_keys, join_condition, "left_semi")
        transaction.replace(
            self.name, unchanged.union(self._merged(existing.unionByName(batch)))
        )

    def read(self, version: Version) -> DataFrame:
        """Read the table at `version`, or return an empty DataFrame before the first batch."""
        if version.is_stored(self.name):
            return version[self.name]
        return empty_table(version.warehouse.spark, self.schema)

    def _merged(self, df: DataFrame) -> DataFrame:
        key_columns = [name for name in df.columns if name not in self.merge]
        agg_exprs = [
            aggregate(name).alias(name) for name, aggregate in self.merge.items()
        ]
        return df.groupBy(*key_columns).agg(*agg_exprs).select(*df.columns)
