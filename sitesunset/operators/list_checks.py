"""Validation of manually maintained site lists. `entries` has `file_name` and `site_id` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count, inline, lit, struct

from sitesunset.algorithms.joins import skew_join
from sitesunset.functions.text import ascii_lower, ascii_strip, captured

# Pairs of lists that request contradictory actions.
CONFLICTING_LISTS = (
    ("purge", "undo"),
    ("purge", "exempt"),
    ("lock", "unlock"),
    ("lock", "restore"),
    ("lock", "exempt"),
)


def times_listed(entries: DataFrame) -> DataFrame:
    return entries.groupBy("file_name", "site_id").agg(count("*").alias("times_listed"))


def find_unknown_entries(site: DataFrame, entries: DataFrame) -> DataFrame:
    """Return entries that match no site id, suggesting one that differs only in case or padding."""
    site_id = col("site_id")
    unknown = times_listed(entries).join(site, "site_id", "left_anti")
    unknown = unknown.withColumn("folded", ascii_lower(ascii_strip(site_id)))
    by_normalized_id = site.groupBy(ascii_lower(site_id).alias("folded"))
    suggestions = by_normalized_id.agg(F.min(site_id).alias("suggestion"))
    return skew_join(unknown, suggestions, "folded", "left").selectExpr(
        "file_name", "site_id AS entry", "times_listed", "suggestion"
    )


def find_conflicts(entries: DataFrame) -> DataFrame:
    """Return ids that appear on two conflicting lists, where the outcome depends on run order."""
    lists = entries.groupBy("site_id").agg(collect_set("file_name").alias("lists"))
    pairs = array(*(struct(lit(left), lit(right)) for left, right in CONFLICTING_LISTS))
    return (
        lists.select("*", inline(pairs).alias("file_name", "opposing_file_name"))
        .where(
            "array_contains(lists, file_name) AND array_contains(lists, opposing_file_name)"
        )
        .drop("lists")
    )


def find_skipped_lines(site: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the non-blank, non-comment `lines` from which no `site_id` was parsed.

    Jobs skip these lines silently, so an indented id on the exempt list has no effect.
    `meant_site_id` is the line's first token if it is an existing site id.
    """
    first_token = captured(col("line"), r"\A\s*+([^#]\S*+)").alias("word")
    skipped = (
        lines.where("site_id IS NULL").select("file_name", "line", first_token).dropna()
    )
    line_counts = skipped.groupBy(*skipped.columns).agg(
        count("*").alias("times_listed")
    )
    sites = site.selectExpr("site_id AS word", "site_id AS meant_site_id")
    return skew_join(line_counts, sites, "word", "left").drop("word")
