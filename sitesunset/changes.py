"""Declarative table changes, built before anything is written.

A job returns one change per table. Its `rows` serve as a dry run, showing what would be inserted,
deleted or updated. The warehouse and the database apply these same objects, so the preview always
matches the applied change.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, lit, struct, when

from sitesunset.algorithms.joins import skew_join
from sitesunset.algorithms.sieve import join_with_prefilter, split_by_key_filter
from sitesunset.execution import fits_broadcast, materialize


@dataclass(frozen=True, eq=False)
class Append:
    """Appends `rows` to an append-only history table."""

    rows: DataFrame


@dataclass(frozen=True, eq=False)
class Insert:
    """Inserts `rows` into the live table `before`, filling missing columns with null."""

    before: DataFrame
    rows: DataFrame

    @property
    def after(self) -> DataFrame:
        return self.before.unionByName(self.rows, allowMissingColumns=True)


@dataclass(frozen=True, eq=False)
class Delete:
    """Deletes the rows of `before` that match a row of `keys` and satisfy `where`.

    `keys` may contain duplicates. As in SQL, a row is kept if `where` evaluates to null. If `keys`
    is too large to broadcast, a prefilter limits the shuffle to roughly the rows being deleted.
    """

    before: DataFrame
    keys: DataFrame
    where: Column | None = None
    marked: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        if self.marked is not None:
            return self.marked.where("_hit").drop("_hit")
        candidates, _ = split_by_key_filter(self.before, self.keys, self.where)
        return self._match(candidates, "left_semi")

    @property
    def after(self) -> DataFrame:
        if self.marked is not None:
            return self.marked.where("_hit IS NULL").drop("_hit")
        anti_join = partial(self._match, how="left_anti")
        return join_with_prefilter(self.before, self.keys, anti_join, self.where)

    def joined_once(self) -> Delete:
        """Materialize the join if it needs a shuffle, so that `rows` and `after` both reuse it."""
        if fits_broadcast(self.keys):
            return self
        flagged_keys = self.keys.distinct().withColumn("_hit", lit(True))

        def flag_matches(candidates: DataFrame) -> DataFrame:
            joined = skew_join(candidates, flagged_keys, self.keys.columns, "left")
            return materialize(joined.select(*candidates.columns, "_hit"))

        return replace(
            self,
            marked=join_with_prefilter(
                self.before, self.keys, flag_matches, self.where
            ),
        )

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        return self._join(df, self.keys, how)

    def _join(
        self, df: DataFrame, lookup_df: DataFrame, how: str, *extra_conditions: Column
    ) -> DataFrame:
        conditions = [col(name) == col(f"_{name}") for name in self.keys.columns]
        if self.where is not None:
            conditions.append(self.where)
        renamed = lookup_df.toDF(*(f"_{name}" for name in lookup_df.columns))
        return skew_join(df, renamed, [*conditions, *extra_conditions], how)


class DeleteExcept(Delete):
    """Deletes the rows for each key in `allowlist`, unless their `column` is null or allowlisted.

    `allowlist` has one row per key, with the values to keep in an array named after `column`.
    """

    def __init__(self, before: DataFrame, allowlist: DataFrame, column: str):
        super().__init__(before, allowlist.drop(column), col(column).isNotNull())
        self._spared, self._column = allowlist, column

    def joined_once(self) -> Delete:
        return self

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        is_allowlisted = array_contains(f"_{self._column}", col(self._column))
        return self._join(df, self._spared, how, ~is_allowlisted)


@dataclass(frozen=True, eq=False)
class Update:
    """Updates columns of `before` from `values`, which has one row per `key` to update.

    `among` is an optional prefilter that must hold for every row to update. It is only an
    optimization.
    """

    before: DataFrame
    values: DataFrame
    key: str
    among: Column | None = None

    @property
    def keys(self) -> DataFrame:
        return self.values.select(self.key)

    @property
    def rows(self) -> DataFrame:
        """The updated rows, with their new values."""
        candidates, _ = split_by_key_filter(self.before, self.keys, self.among)
        return self._assign(candidates, "inner")

    @property
    def after(self) -> DataFrame:
        apply_updates = partial(self._assign, how="left")
        return join_with_prefilter(self.before, self.keys, apply_updates, self.among)

    def _assign(self, df: DataFrame, how: str) -> DataFrame:
        update_cols = [name for name in self.values.columns if name != self.key]
        values = self.values.select(self.key, struct(*update_cols).alias("_new"))
        new_row = col("_new")
        updates = {
            c: when(new_row.isNull(), col(c)).otherwise(new_row[c]) for c in update_cols
        }
        return (
            skew_join(df, values, self.key, how)
            .withColumns(updates)
            .select(*df.columns)
        )


@dataclass(frozen=True, eq=False)
class Merge:
    """A `delete` from a live table, followed by an `insert` into it."""

    delete: Delete
    insert: Insert

    @property
    def after(self) -> DataFrame:
        return Insert(self.delete.after, self.insert.rows).after


Step = Append | Insert | Delete | Update
Changes = dict[str, Step | Merge]


def iter_steps(changes: Changes) -> Iterator[tuple[str, Step]]:
    """Yield `(table, step)` pairs, expanding each merge into its delete and then its insert."""
    for table, change in changes.items():
        if isinstance(change, Merge):
            yield table, change.delete
            yield table, change.insert
        else:
            yield table, change


def combine_changes(first: Changes, second: Changes) -> Changes:
    """Combine the changes of two jobs that read the same state and share only history tables."""
    combined = first | second
    for table in first.keys() & second.keys():
        if not (isinstance(first[table], Append) and isinstance(second[table], Append)):
            raise ValueError(f"both jobs change {table}; run one after the other")
        combined[table] = Append(first[table].rows.unionByName(second[table].rows))
    return combined
