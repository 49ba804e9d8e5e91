"""Versioned table storage with atomic multi-table commits.

Each write goes to a new Parquet directory under `data/`. A job publishes all of its writes by
creating the next numbered file under `commits/`, which lists the directories of each table.
Files are never overwritten or deleted, so a failed job does not affect readers and earlier
versions remain readable.

The layout within each directory is left to Spark, which handles partition discovery and prunes
partitions using ordinary filters.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sitesunset.algorithms.joins import union_by_name
from sitesunset.changes import Append, Changes, Insert, Merge
from sitesunset.execution import ActionPool
from sitesunset.sources import files
from sitesunset.sources.schemas import SCHEMAS, Tables, empty_table


class TableExistsError(FileExistsError):
    """A job tried to create a table that already exists."""


class ConcurrentCommitError(RuntimeError):
    """Another job committed after this one read its input. It is safe to retry the job."""


class TablePart(NamedTuple):
    """A data directory, optionally `partitioned_by` integer columns that `where` filters on."""

    folder: str
    partitioned_by: tuple[str, ...] = ()
    where: str = "true"

    @classmethod
    def from_json(cls, part: str | list) -> TablePart:
        return (
            cls(part)
            if isinstance(part, str)
            else cls(part[0], tuple(part[1]), part[2])
        )


class TableMetadata(NamedTuple):
    """A table's schema and data directories, which may extend the rows of the base table."""

    schema: str
    parts: tuple[TablePart, ...] = ()
    extends_base: bool = False

    def where(self, condition: str) -> TableMetadata:
        """Return the metadata with `condition` added as a partition filter."""
        if self.extends_base or not all(part.partitioned_by for part in self.parts):
            raise ValueError("only a table that is wholly partitioned can be narrowed")
        filtered = (
            part._replace(where=f"{part.where} AND ({condition})")
            for part in self.parts
        )
        return self._replace(parts=tuple(filtered))

    def added_to(self, previous: TableMetadata) -> TableMetadata | None:
        """Return the parts appended since `previous`, or None if the change was not append-only."""
        num_previous_parts = len(previous.parts)
        if self._replace(parts=self.parts[:num_previous_parts]) != previous:
            return None
        return TableMetadata(self.schema, self.parts[num_previous_parts:])


@dataclass
class Commit:
    """The contents of a commit file.

    `marks` holds the checkpoints of resumable jobs, which must be committed atomically with their
    data. `appended` lists the directories that this commit appended to each table.
    """

    job: str = ""
    tables: dict[str, TableMetadata] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)
    appended: dict[str, list[str]] = field(default_factory=dict)

    def to_json(self) -> str:
        tables = {name: metadata._asdict() for name, metadata in self.tables.items()}
        return json.dumps({**vars(self), "tables": tables})

    @classmethod
    def from_json(cls, text: str) -> Commit:
        commit = cls(**json.loads(text))
        for name, metadata in commit.tables.items():
            parts = tuple(map(TablePart.from_json, metadata["parts"]))
            commit.tables[name] = TableMetadata(
                metadata["schema"], parts, metadata["extends_base"]
            )
        return commit


class Warehouse:
    """Modified tables stored under `root`, overlaid on the unmodified tables in `base`."""

    def __init__(self, spark: SparkSession, root: str, base: Tables):
        self.spark = spark
        self.root = root
        self.base = base

    def read(self, version: int | None = None) -> Version:
        """Return the tables as of `version`, defaulting to the latest. Version 0 is the base."""
        if version is None:
            version = self._latest_number()
        if version == 0:
            return Version(self, 0, Commit())
        text = files.read_text(self.spark, self._commit_path(version))
        return Version(self, version, Commit.from_json(text))

    @contextmanager
    def transaction(self, job: str) -> Iterator[Transaction]:
        """Open a transaction and commit its writes if the block exits without an exception."""
        with ActionPool(self.spark) as pool:
            transaction = Transaction(self, job, pool)
            yield transaction
            transaction.wait()
        before = transaction.before
        commit = transaction.commit
        if (commit.tables, commit.marks) == (before.commit.tables, before.commit.marks):
            return
        try:
            files.create_text_atomically(
                self.spark, self._commit_path(before.number + 1), commit.to_json()
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{job} read version {before.number}"
            ) from error
        transaction.after = Version(self, before.number + 1, commit)

    def path(self, part: TablePart) -> str:
        return f"{self.root}/data/{part.folder}"

    def scan(self, metadata: TableMetadata, *keep_columns: str) -> DataFrame:
        """Read the parts listed in `metadata`, dropping partition columns not in `keep_columns`."""

        def scan_partitioned(part: TablePart) -> DataFrame:
            schema = ", ".join(
                [metadata.schema, *(f"{name} int" for name in part.partitioned_by)]
            )
            rows = self.spark.read.schema(schema).parquet(self.path(part))
            return rows.where(part.where).drop(
                *set(part.partitioned_by) - set(keep_columns)
            )

        scans = [
            scan_partitioned(part) for part in metadata.parts if part.partitioned_by
        ]
        if unpartitioned := [
            self.path(part) for part in metadata.parts if not part.partitioned_by
        ]:
            scans.append(
                self.spark.read.schema(metadata.schema).parquet(*unpartitioned)
            )
        return (
            union_by_name(scans) if scans else empty_table(self.spark, metadata.schema)
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:010d}.json"

    def _latest_number(self) -> int:
        """Find the latest version by exponential search, since version numbers are contiguous."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


class Version(Mapping[str, DataFrame]):
    """A snapshot of all tables as of one commit, isolated from later commits."""

    def __init__(self, warehouse: Warehouse, number: int, commit: Commit):
        self.warehouse = warehouse
        self.number = number
        self.commit = commit

    @property
    def marks(self) -> Mapping[str, int]:
        return self.commit.marks

    def is_stored(self, name: str) -> bool:
        """Return whether a job has written the table, as opposed to it coming from the base."""
        return name in self.commit.tables

    def stored(self, name: str) -> TableMetadata:
        """Return the table's metadata, which has no parts if no job has written the table."""
        return self.commit.tables.get(name, TableMetadata("", extends_base=True))

    def paths(self, name: str) -> list[str]:
        """Return the Parquet paths that jobs wrote for the table."""
        return list(map(self.warehouse.path, self.stored(name).parts))

    def appended(self, name: str) -> DataFrame:
        """Return the rows that this version's commit appended to the table."""
        return self.warehouse.scan(self._folders(name, new=True))

    def carried_over(self, name: str) -> DataFrame:
        """Return the rows of the stored table, excluding those appended by this commit."""
        return self._read(name, self._folders(name, new=False))

    def __getitem__(self, name: str) -> DataFrame:
        if self.is_stored(name):
            return self._read(name, self.commit.tables[name])
        return self.warehouse.base[name]

    def __contains__(self, name: str) -> bool:
        return self.is_stored(name) or name in self.warehouse.base

    def __iter__(self) -> Iterator[str]:
        return iter(dict.fromkeys([*self.warehouse.base, *self.commit.tables]))

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def _folders(self, name: str, new: bool) -> TableMetadata:
        metadata = self.commit.tables[name]
        added = self.commit.appended.get(name, [])
        return metadata._replace(
            parts=tuple(p for p in metadata.parts if (p.folder in added) == new)
        )

    def _read(self, name: str, metadata: TableMetadata) -> DataFrame:
        rows = self.warehouse.scan(metadata)
        if metadata.extends_base:
            return self.warehouse.base[name].unionByName(rows, allowMissingColumns=True)
        return rows


class JobResult(NamedTuple):
    """A job's input version, the changes it applied and the resulting version."""

    before: Version
    changes: Changes
    after: Version


class Transaction:
    """A job's writes, which start immediately and run concurrently until `wait` or the commit."""

    def __init__(self, warehouse: Warehouse, job: str, pool: ActionPool):
        self.before = self.after = warehouse.read()
        self.commit = Commit(
            job, dict(self.before.commit.tables), dict(self.before.marks)
        )
        self._warehouse = warehouse
        self._pool = pool
        self._writes: list[Future] = []
        self._changes: Changes = {}

    @property
    def receipt(self) -> JobResult:
        return JobResult(self.before, self._changes, self.after)

    def wait(self) -> None:
        """Block until all pending writes have completed."""
        while self._writes:
            self._writes.pop().result()

    def written(self) -> Version:
        """Wait for pending writes and return the version that committing now would publish."""
        self.wait()
        return Version(self._warehouse, self.before.number + 1, self.commit)

    def mark(self, key: str, progress: int) -> None:
        self.commit.marks[key] = progress

    def define(self, name: str, metadata: TableMetadata) -> None:
        """Register a table over existing data directories without writing any data."""
        self.commit.tables[name] = metadata

    def create(self, name: str, rows: DataFrame, *partition_by: str) -> None:
        self._require_unused(name)
        self.replace(name, rows, *partition_by)

    def replace(self, name: str, rows: DataFrame, *partition_by: str) -> None:
        """Replace the table's contents. The `partition_by` columns are excluded from its schema."""
        self.define(name, self._write(name, rows, partition_by))

    def rename(self, name: str, new_name: str) -> None:
        self._require_unused(new_name)
        self.define(new_name, self.commit.tables.pop(name))

    def truncate(self, name: str) -> None:
        """Reset a platform table to an empty table with its declared schema."""
        self.define(name, TableMetadata(SCHEMAS[name]))

    def append(self, name: str, rows: DataFrame, *partition_by: str) -> None:
        """Append `rows`, creating the table if needed. Existing rows are not read or rewritten."""
        self._attach(name, self._write(name, rows, partition_by))

    def appended(self, name: str) -> DataFrame:
        """Wait for pending writes and return the rows this transaction appended to the table."""
        return self.written().appended(name)

    def append_table(self, name: str, source_table: str) -> None:
        """Move the rows of the stored `source_table` into `name` as a metadata-only operation."""
        self._attach(name, self.commit.tables.pop(source_table))

    def snapshot(self, name: str, snapshot_name: str) -> None:
        """Save the table's pre-transaction state as the new table `snapshot_name`.

        Warehouse files are immutable, so the snapshot shares them. A table with base rows is
        physically copied, because the base can be replaced by a newer export.
        """
        self._require_unused(snapshot_name)
        if self.before.stored(name).extends_base:
            self.replace(snapshot_name, self.before[name])
        else:
            self.define(snapshot_name, self.before.stored(name))

    def apply(self, changes: Changes) -> None:
        """Apply changes planned against `before`, writing history tables before live tables."""
        self._changes.update(changes)
        live = {
            name: change
            for name, change in changes.items()
            if not isinstance(change, Append)
        }
        for name in changes.keys() - live.keys():
            self.append(name, changes[name].rows)
        if live:
            self.wait()
        for name, change in live.items():
            if self.commit.tables.get(name) != self.before.commit.tables.get(name):
                raise ValueError(f"{name} was already changed in this transaction")
            if isinstance(change, Insert):
                self._insert(name, change)
            elif isinstance(change, Merge):
                self.replace(name, change.delete.after)
                self.append(name, change.insert.rows)
            else:
                self.replace(name, change.after)

    def _insert(self, name: str, change: Insert) -> None:
        """Append to a live table, first copying it from the base if it is not yet stored."""
        if not self.before.is_stored(name):
            self.replace(name, self.before[name])
        self.append(name, change.rows)

    def _attach(self, name: str, new: TableMetadata) -> None:
        old = self.commit.tables.get(name) or TableMetadata(
            new.schema, (), name in self._warehouse.base
        )
        self.define(name, old._replace(parts=(*old.parts, *new.parts)))
        self.commit.appended.setdefault(name, []).extend(
            part.folder for part in new.parts
        )

    def _write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> TableMetadata:
        part = TablePart(_new_folder_name(name), tuple(partition_by))
        writer = rows.write.partitionBy(*partition_by)
        self._writes.append(
            self._pool.submit(writer.parquet, self._warehouse.path(part))
        )
        columns = (
            f"`{name}` {dtype}"
            for name, dtype in rows.dtypes
            if name not in partition_by
        )
        return TableMetadata(", ".join(columns), (part,))

    def _require_unused(self, name: str) -> None:
        if name in self.commit.tables or name in self._warehouse.base:
            raise TableExistsError(f"table {name} exists")


def table_name(prefix: str, label: str) -> str:
    """Build a table name from `prefix` and a free-text `label`, replacing invalid characters."""
    return re.sub(r"\W", "_", f"{prefix}_{label}", flags=re.ASCII)


def _new_folder_name(table: str) -> str:
    if not re.fullmatch(r"[A-Za-z]\w*", table, re.ASCII):
        raise ValueError(
            f"a table name is a letter followed by letters, digits or _: {table!r}"
        )
    return f"{table}-{uuid4().hex}"
