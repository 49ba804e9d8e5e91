"""Jobs that modify tables and can be previewed, or run against the warehouse or live database."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame

from sitesunset.changes import Changes, Delete, iter_steps
from sitesunset.config import ConfigError
from sitesunset.environment import Environment
from sitesunset.execution import run_concurrently
from sitesunset.sources import files
from sitesunset.sources.database import DatabaseTables, apply_changes
from sitesunset.sources.schemas import Tables
from sitesunset.sources.warehouse import (
    ConcurrentCommitError,
    JobResult,
    Transaction,
    Warehouse,
)

logger = logging.getLogger(__name__)


class LossLimitError(RuntimeError):
    """Raised when a job would delete more of a table than `max_loss` allows. Nothing was changed."""


class RowCounts(NamedTuple):
    """Row counts of `table` before and after a job, validated while the job can still abort."""

    table: str
    before: int
    after: int

    @classmethod
    def of(cls, table: str, before: DataFrame, after: DataFrame) -> RowCounts:
        """Count both DataFrames concurrently. Spark reads no columns to count a stored table."""
        return cls(
            table, *run_concurrently(before.sparkSession, [before.count, after.count])
        )

    @classmethod
    def written_by(cls, transaction: Transaction, table: str) -> RowCounts:
        """Count the table's rows at the start of the transaction and as actually written to disk."""
        return cls.of(table, transaction.before[table], transaction.written()[table])

    def checked(self, env: Environment) -> RowCounts:
        limit = env.config.max_loss
        if limit is not None and self.before - self.after > limit * self.before:
            raise LossLimitError(f"{self}, but max_loss is {limit}")
        return self

    def report(self, env: Environment, job_name: str, label: str) -> None:
        """Log the counts and write them to `<label>.json` in the job's report directory."""
        logger.info("%s: %s", job_name, self)
        counts = {self.table: {"before": self.before, "after": self.after}}
        files.create_text_atomically(
            env.spark, f"{env.report_path(job_name)}/{label}.json", json.dumps(counts)
        )

    def __str__(self) -> str:
        return f"{self.table} goes from {self.before} to {self.after} rows"


def check_loss_limit(
    env: Environment,
    before: Tables,
    table_names: Iterable[str],
    get_after: Callable[[str], DataFrame],
    get_prior_loss: Callable[[str], int] = lambda table: 0,
) -> None:
    """Validate each table's row loss against `max_loss`. Skips counting if no limit is set.

    For multi-commit jobs, `get_prior_loss` returns the rows a table lost in earlier commits.
    """
    if env.config.max_loss is not None:
        for table in table_names:
            counts = RowCounts.of(table, before[table], get_after(table))
            counts._replace(before=counts.before + get_prior_loss(table)).checked(env)


class Backup(NamedTuple):
    """A full copy of `table` as `name`. An existing name is an error, or is reused if `once` is set."""

    table: str
    name: str
    once: bool = False


@dataclass(frozen=True)
class Job:
    """A named change to an environment. Creating a job validates its inputs and writes nothing.

    Attributes:
        plan: Computes the changes from the current tables.
        backup: The backup to take before any changes are applied.
        counted: The table whose `RowCounts` are reported. `max_loss` also applies to all others.
        reads: Tables to copy together from a live database. Others are copied lazily.
        summary: Builds a run summary from the written tables.
    """

    env: Environment
    name: str
    plan: Callable[[Tables], Changes]
    backup: Backup | None = None
    counted: str | None = None
    reads: Sequence[str] = ()
    summary: Callable[[Environment, JobResult], DataFrame] | None = None

    def preview(self) -> Changes:
        """Return the planned changes for the current tables without applying them."""
        return self.plan(self.env.tables())

    def planned_counts(self, tables: Tables, changes: Changes) -> RowCounts | None:
        """Return the row counts of the `counted` table before and after the planned `changes`."""
        table = self.counted
        return (
            RowCounts.of(table, tables[table], changes[table].after) if table else None
        )

    def checked_plan(self, tables: Tables, changes: Changes) -> RowCounts | None:
        """Validate that every table stays within `max_loss`, and return the `planned_counts`."""
        check_loss_limit(
            self.env, tables, self._also_shrunk(changes), lambda t: changes[t].after
        )
        counts = self.planned_counts(tables, changes)
        return counts and counts.checked(self.env)

    def run(self) -> JobResult:
        """Commit the backup and all changes to the environment's warehouse atomically."""
        with self.env.warehouse.transaction(self.name) as transaction:
            self._back_up(transaction)
            changes = self.plan(transaction.before)
            transaction.apply(changes)
            written_tables = transaction.written()
            check_loss_limit(
                self.env,
                transaction.before,
                self._also_shrunk(changes),
                written_tables.get,
            )
            if self.counted:
                counts = RowCounts.written_by(transaction, self.counted).checked(
                    self.env
                )
        if self.counted:
            counts.report(self.env, self.name, f"version-{transaction.after.number}")
        return transaction.receipt

    def run_on_database(self) -> dict[str, int]:
        """Run against the live database in one transaction; return the affected row count per table.

        Backups and staged rows are committed to the warehouse before the database is modified.
        If the run fails after that, the next run renames them to `unapplied_<version>_<name>` and
        creates new ones.
        """
        env = self.env
        live_tables = DatabaseTables(env.spark, env.database, env.log.table)
        warehouse = Warehouse(env.spark, env.warehouse.root, live_tables)
        marker = f"unapplied:{self.name}"
        with warehouse.transaction(self.name) as transaction:
            if shadowed_tables := sorted(
                filter(transaction.before.is_stored, live_tables)
            ):
                raise ConfigError(
                    f"the warehouse has its own {shadowed_tables}; use another output folder"
                )
            if unapplied_version := transaction.before.marks.get(marker):
                self._set_aside(transaction, unapplied_version)
            live_tables.copy(self.reads)
            self._back_up(transaction)
            changes = self.plan(transaction.before)
            counts = self.checked_plan(live_tables, changes)
            transaction.apply(
                {
                    name: changes.pop(name)
                    for name in changes.keys() - live_tables.keys()
                }
            )
            if transaction.commit.tables != transaction.before.commit.tables:
                transaction.mark(marker, transaction.before.number + 1)
        affected_counts = apply_changes(env.spark, env.database, changes)
        while warehouse.read().marks.get(marker):
            with suppress(ConcurrentCommitError), warehouse.transaction(
                self.name
            ) as transaction:
                transaction.mark(marker, 0)
        if counts:
            counts.report(env, self.name, f"database-{uuid4().hex}")
        return affected_counts

    def _also_shrunk(self, changes: Changes) -> list[str]:
        """Return the tables that have a `Delete` step, excluding the `counted` table."""
        return [
            t
            for t, step in iter_steps(changes)
            if isinstance(step, Delete) and t != self.counted
        ]

    def _set_aside(self, transaction: Transaction, unapplied_version: int) -> None:
        read_version = transaction.before.warehouse.read
        previous_entries = read_version(unapplied_version - 1).commit.tables.values()
        retained_backup = self.backup.name if self.backup and self.backup.once else None
        for name, entry in read_version(unapplied_version).commit.tables.items():
            if entry not in previous_entries and name != retained_backup:
                transaction.rename(name, f"unapplied_{unapplied_version}_{name}")

    def _back_up(self, transaction: Transaction) -> None:
        if self.backup and not (
            self.backup.once and self.backup.name in transaction.before
        ):
            transaction.snapshot(self.backup.table, self.backup.name)
