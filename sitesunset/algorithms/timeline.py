"""Skew-tolerant running aggregates per key.

A window partitioned by key would sort all rows of a hot key in one task. Instead, rows are
range-partitioned by key and sort order into slices of similar size. Windows run within each slice,
and the aggregate of earlier slices is carried forward to each slice's first key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    spark_partition_id,
)

from sitesunset.execution import materialize

SLICE_COLUMN = "_slice"

SortOrder = Sequence[Column | str]


def add_range_slices(
    rows: DataFrame, key: str, order: SortOrder, num_slices: int | None = None
) -> DataFrame:
    """Add `SLICE_COLUMN`, a range partition id that is non-decreasing in `key` and `order`.

    Spark sizes the slices unless `num_slices` is given. It resamples the range boundaries each time
    the plan runs, so the result is materialized.
    """
    partition_args = [num_slices] if num_slices else []
    partitioned = rows.repartitionByRange(*partition_args, key, *order)
    return materialize(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))


def running_sum(
    rows: DataFrame, key: str, order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add column `name` to sliced rows: the inclusive running sum of `value` per key."""

    def null_safe_add(slice_sum: Column, carried_sum: Column) -> Column:
        return coalesce(slice_sum + carried_sum, slice_sum, carried_sum)

    return _add_running_aggregate(rows, key, order, value, name, F.sum, null_safe_add)


def running_max(
    rows: DataFrame, key: str, order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add column `name` to sliced rows: the inclusive running max of non-null `value` per key."""
    return _add_running_aggregate(rows, key, order, value, name, F.max, greatest)


def running_min(
    rows: DataFrame, key: str, order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add column `name` to sliced rows: the inclusive running min of non-null `value` per key."""
    return _add_running_aggregate(rows, key, order, value, name, F.min, least)


def _add_running_aggregate(
    rows: DataFrame,
    key: str,
    order: SortOrder,
    value: Column,
    name: str,
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    start = Window.unboundedPreceding
    prior_slices_window = (
        Window.partitionBy(key).orderBy(SLICE_COLUMN).rowsBetween(start, -1)
    )
    running_window = (
        Window.partitionBy(SLICE_COLUMN, key).orderBy(*order).rowsBetween(start, 0)
    )
    # Only a slice's first key can appear in earlier slices, so this has at most one row per slice.
    carryover = (
        rows.groupBy(SLICE_COLUMN, key)
        .agg(agg_fn(value).alias("_total"))
        .select(
            SLICE_COLUMN,
            key,
            agg_fn("_total").over(prior_slices_window).alias("_carried"),
        )
        .where("_carried IS NOT NULL")
    )
    return (
        rows.withColumn("_own", agg_fn(value).over(running_window))
        .join(broadcast(carryover), [SLICE_COLUMN, key], "left")
        .select(*rows.columns, combine_fn(col("_own"), col("_carried")).alias(name))
    )
