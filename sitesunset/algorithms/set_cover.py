"""Minimal set cover: a cover with no redundant members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, xxhash64

from sitesunset.algorithms.joins import skew_join, union_by_name
from sitesunset.execution import materialize


def find_minimal_cover(pairs: DataFrame, item_col: str, member_col: str) -> DataFrame:
    """Return members that cover all items, where each is the only one to cover some item.

    `pairs` has one distinct row for each member and item it can cover. In each iteration, every
    uncovered item picks its highest-ranked member, and members that no item picked are dropped. Any
    member that is then an item's only candidate joins the cover, and all its items are marked as
    covered. The lowest-ranked remaining member always joins, so every iteration makes progress.

    The first iteration prefers members with many items, which keeps the cover small. Later ones
    rank by a reseeded hash, so long chains do not take one iteration per link. The result does not
    depend on row order.
    """
    item_counts = pairs.groupBy(member_col).agg(count("*").alias("_reach"))
    uncovered = skew_join(pairs, item_counts, member_col)
    priority = col("_reach")
    cover_parts = [pairs.select(member_col).limit(0)]
    while True:
        rank = struct(priority, xxhash64(lit(len(cover_parts)), member_col), member_col)
        candidates = materialize(
            _filter_to_selected_members(uncovered, item_col, member_col, rank)
        )
        if candidates.isEmpty():
            return union_by_name(cover_parts).distinct()
        member_counts = candidates.groupBy(item_col).agg(
            count("*").alias("_left"), F.min(member_col).alias(member_col)
        )
        required_members = materialize(
            member_counts.where("_left = 1").select(member_col)
        )
        cover_parts.append(required_members)
        covered = (
            candidates.join(required_members, member_col, "left_semi")
            .select(item_col)
            .distinct()
        )
        uncovered = skew_join(candidates, covered, item_col, "left_anti")
        priority = lit(0)


def _filter_to_selected_members(
    pairs: DataFrame, item_col: str, member_col: str, rank: Column
) -> DataFrame:
    selected = (
        pairs.groupBy(item_col)
        .agg(F.max(rank)[member_col].alias(member_col))
        .select(member_col)
        .distinct()
    )
    return skew_join(
        pairs.select(item_col, member_col), selected, member_col, "left_semi"
    )
