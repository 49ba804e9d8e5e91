"""Skew-tolerant joins and counts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from sitesunset.execution import materialize

_MAX_RANGE_PARTITIONS = 2**24
BLOCK_PAIRS_PER_TASK = 64


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str] | list[Column],
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df` with a plan that lets Spark split hot keys.

    Spark broadcasts `lookup_df` if it is small enough. Otherwise adaptive query execution (AQE)
    splits a hot key across tasks, but only when both sides come directly from a shuffle, which an
    aggregate on the join key does not. A no-op `coalesce` forces Spark to plan that shuffle.
    """
    return df.join(lookup_df.coalesce(_MAX_RANGE_PARTITIONS), on, how)


def block_join(
    left: DataFrame, right: DataFrame, key: str, block_rows: int
) -> DataFrame:
    """Inner join on a `key` that may be skewed on both sides, with bounded work per task.

    A small input can produce a huge number of pairs here, so AQE does not detect the skew. A hot
    key's rows are salted into blocks of about `block_rows` rows, and each pair of blocks becomes a
    separate join key. The `left_block` and `right_block` columns identify each row's block pair.
    """
    sides = ("left", "right")
    counts = count_by([key], left=left, right=right).where(
        f"`left` * `right` > {block_rows**2}"
    )
    num_blocks = (
        ceil(col(side) / block_rows).alias(f"{side}_blocks") for side in sides
    )
    hot_keys = materialize(counts.select(key, *num_blocks))
    num_block_pairs = hot_keys.selectExpr(
        "nvl(sum(left_blocks * right_blocks), 0)"
    ).first()[0]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [key, "left_block", "right_block"]

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        block_cols = {
            f"{side}_block": pmod(xxhash64(*df.columns), col(f"{side}_blocks")),
            f"{other_side}_block": explode(
                sequence(lit(0), col(f"{other_side}_blocks") - 1)
            ),
        }
        with_counts = skew_join(df, hot_keys, key, "left").fillna(
            1, hot_keys.columns[1:]
        )
        salted = with_counts.withColumns(block_cols).drop(*hot_keys.columns[1:])
        return salted.repartition(
            num_partitions + num_block_pairs // BLOCK_PAIRS_PER_TASK, *join_keys
        )

    return add_salt(left, *sides).join(
        add_salt(right, *reversed(sides)).hint("merge"), join_keys
    )


def distinct_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate keys for filtering another table. Spark cannot split skew on that join side."""
    return df.select(*columns).distinct()


def union_by_name(parts: Iterable[DataFrame]) -> DataFrame:
    """Union all `parts` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def union_with_label(label: str, /, **parts: DataFrame) -> DataFrame:
    """Union `parts` by column name, with each part's name in a leading column named by `label`."""
    return union_by_name(
        df.select(lit(name).alias(label), "*") for name, df in parts.items()
    )


def count_by(keys: Sequence[str], /, **parts: DataFrame) -> DataFrame:
    """Count rows per key in each part, returning one count column named after each part.

    All parts are aggregated map-side and share one shuffle. Empty `keys` gives one row of totals.
    """
    indexed_parts = enumerate(parts.values())
    combined = union_by_name(
        df.select(*keys, lit(i).alias("_part")) for i, df in indexed_parts
    )
    counts = [count_if(col("_part") == i).alias(name) for i, name in enumerate(parts)]
    return combined.groupBy(*keys).agg(*counts)


def count_for_keys(keys: DataFrame, /, **parts: DataFrame) -> DataFrame:
    """Apply `count_by` on the columns of `keys`, restricted to its rows. Duplicates are allowed.

    Spark pushes the join below the aggregation if it can broadcast `keys`. Otherwise `parts` are
    reduced to counts before the shuffle.
    """
    return count_by(keys.columns, **parts).join(keys, keys.columns, "left_semi")


def join_totals(df: DataFrame, totals: DataFrame, *keys: str) -> DataFrame:
    """Left join `totals`, which has one row per key, to `df`, filling missing totals with 0."""
    total_cols = [name for name in totals.columns if name not in keys]
    return df.join(totals, list(keys), "left").fillna(0, total_cols)
