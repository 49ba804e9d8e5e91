"""Helpers for querying earlier batches' state without a full scan on every batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sitesunset.sources.warehouse import Transaction


def filter_since_earliest(
    history: DataFrame, time_col: str, bounds: DataFrame, bound_col: str
) -> DataFrame:
    """Return the rows of `history` whose `time_col` is at least the minimum `bound_col` in `bounds`.

    The predicate is pushed down to the Parquet scan. Batches are stored roughly in time order, so
    old files are skipped, while arbitrarily late data still lowers the bound as far as needed.
    `time_col` should be a date or a number: Spark does not push down `timestamp_ntz` predicates.
    """
    return history.where(col(time_col) >= bounds.agg(F.min(bound_col)).scalar())


def append_unseen_rows(
    transaction: Transaction, table: str, df: DataFrame, time_col: str | None = None
) -> DataFrame:
    """Deduplicate `df` against itself and `table`, then append and return the new rows.

    Summing the new row counts across batches gives an exact distinct count. If the rows have a
    time column, pass it as `time_col` to skip older history.
    """
    new_rows = df.distinct()
    if transaction.before.is_stored(table):
        seen = transaction.before[table]
        if time_col:
            seen = filter_since_earliest(seen, time_col, df, time_col)
        duplicates = seen.join(new_rows, df.columns, "left_semi")
        new_rows = new_rows.join(duplicates, df.columns, "left_anti")
    transaction.append(table, new_rows)
    return transaction.appended(table)
