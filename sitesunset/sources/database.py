"""JDBC access to the platform's live database: parallel reads and transactional writes.

Spark's JDBC writer commits per task, so it cannot modify live tables atomically. Executors
therefore load staging tables, and a single connection then runs one set-based statement per table
in one transaction. Staged rows have a row ID or are used as a set, so task retries are idempotent.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from threading import Lock
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, octet_length

from sitesunset.changes import Changes, Delete, Step, Update, iter_steps
from sitesunset.config import ConfigError
from sitesunset.execution import materialize, run_concurrently
from sitesunset.sources.schemas import EXPORT_COLUMNS, SCHEMAS, column_types

# Reads are partitioned on the first of these columns present in the table.
PARTITION_COLUMNS = ("realm_key", "user_id", "tool_id", "page_id", "site_id", "text_id")


class StaleReadError(RuntimeError):
    """The database changed after the job read it. No changes were applied; rerun the job."""


@dataclass(frozen=True)
class Database:
    """Database connection settings. The JDBC driver must be on Spark's classpath.

    Attributes:
        url: The JDBC URL.
        schema: Database schema that qualifies table names in this environment.
        table_names: Mapping of logical to physical table names, where they differ.
        column_names: The same mapping for columns, keyed by `table.column`.
        user: The database username.
        password_variable: Environment variable holding the password, to keep it out of files.
        connections: Maximum number of connections per read or write.
        snapshots: Backups of the grant table stored in the database, each named `grants_...`.
    """

    url: str
    schema: str | None = None
    table_names: Mapping[str, str] = field(default_factory=dict)
    column_names: Mapping[str, str] = field(default_factory=dict)
    user: str | None = None
    password_variable: str | None = None
    connections: int = 8
    snapshots: Sequence[str] = ()

    def qualified(self, table: str) -> str:
        name = self.table_names.get(table, table)
        return f"{self.schema}.{name}" if self.schema else name

    def column(self, table: str, column: str) -> str:
        return self.column_names.get(f"{table}.{column}", column)

    def spark_options(self) -> dict[str, str]:
        return {
            **self._login(),
            "numPartitions": str(self.connections),
            "fetchsize": "10000",
            "batchsize": "10000",
            "preferTimestampNTZ": "true",
        }

    def connect(self, spark: SparkSession) -> JavaObject:
        properties = spark._jvm.java.util.Properties()
        properties.putAll(self._login())
        return spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)

    def _login(self) -> dict[str, str]:
        credentials = {"user": self.user} if self.user else {}
        if self.password_variable:
            if self.password_variable not in os.environ:
                raise ConfigError(
                    f"put the database password into {self.password_variable}"
                )
            credentials["password"] = os.environ[self.password_variable]
        return credentials


class DatabaseTables(Mapping[str, DataFrame]):
    """Mapping of table names to DataFrames read from the database.

    Each table is materialized to shared storage on first access, so it is read from the database
    only once and every step of a job, including retried tasks, sees the same rows.
    """

    def __init__(
        self, spark: SparkSession, database: Database, log_table: str = "action_log"
    ):
        self._spark = spark
        self._database = database
        snapshot_schemas = dict.fromkeys(database.snapshots, SCHEMAS["realm_grant"])
        self._schemas = SCHEMAS | snapshot_schemas | {log_table: SCHEMAS["action_log"]}
        self._copies: dict[str, DataFrame] = {}
        self._locks = {name: Lock() for name in self._schemas}

    def copy(self, names: Sequence[str]) -> None:
        """Materialize the tables concurrently so they reflect nearly the same point in time."""
        run_concurrently(self._spark, [partial(self.get, name) for name in names])

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._copies:
                df = read_table(self._spark, self._database, name, self._schemas[name])
                self._copies[name] = materialize(df)
            return self._copies[name]

    def __contains__(self, name: str) -> bool:
        return name in self._schemas

    def __iter__(self) -> Iterator[str]:
        return iter(self._schemas)

    def __len__(self) -> int:
        return len(self._schemas)


def read_table(
    spark: SparkSession, database: Database, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table partitioned by key range. `schema` defaults to the table's declared schema."""
    dtypes = column_types(schema or SCHEMAS[name])
    table = database.qualified(name)
    key = next((column for column in PARTITION_COLUMNS if column in dtypes), None)
    splits = []
    if key:
        find_splits = (
            _text_split_points if dtypes[key] == "string" else _numeric_split_points
        )
        key = database.column(name, key)
        with closing(database.connect(spark)) as connection:
            splits = find_splits(connection, table, key, database.connections)
    df = spark.read.jdbc(
        database.url,
        table,
        predicates=_range_predicates(key, splits),
        properties=database.spark_options(),
    )
    missing_columns = set(EXPORT_COLUMNS) - {column.lower() for column in df.columns}
    df = df.select("*", *(lit(None).alias(column) for column in missing_columns))
    return df.select(
        [
            col(database.column(name, c)).cast(dtype).alias(c)
            for c, dtype in dtypes.items()
        ]
    )


def apply_changes(
    spark: SparkSession, database: Database, changes: Changes
) -> dict[str, int]:
    """Apply `changes` atomically and return the number of affected rows per table.

    The transaction is rolled back if a statement affects an unexpected number of rows. Otherwise,
    a member who joined after the job's read would be deleted without being archived.
    """
    staged_changes = run_concurrently(
        spark, [partial(_StagedChange, database, *s) for s in iter_steps(changes)]
    )
    row_counts = dict.fromkeys(changes, 0)
    with closing(database.connect(spark)) as connection, ExitStack() as cleanup:
        execute = connection.createStatement().executeLargeUpdate
        quote = connection.getMetaData().getIdentifierQuoteString()
        for staged in staged_changes:
            staged.create()
            cleanup.callback(execute, f"DROP TABLE {staged.staging_table}")
        expected_counts = run_concurrently(
            spark, [staged.fill for staged in staged_changes]
        )
        for staged in staged_changes:
            if staged.keys:
                execute(staged.index_statement(quote))

        connection.setAutoCommit(False)
        cleanup.callback(connection.setAutoCommit, True)
        cleanup.callback(connection.rollback)
        for staged, expected in zip(staged_changes, expected_counts):
            affected = execute(staged.statement(quote))
            if affected != expected:
                raise StaleReadError(
                    f"{staged.target}: planned {expected} rows, found {affected}"
                )
            row_counts[staged.table] += affected
        connection.commit()
    return row_counts


class _StagedChange:
    """A single change, its staging table and the SQL that applies it to the target table."""

    def __init__(self, database: Database, table: str, change: Step):
        self._database = database
        self._change = change
        self._name = f"staged_{uuid4().hex[:16]}"
        # Some databases reject the JDBC type Spark uses for null strings, so stage a sentinel.
        self._null_text = uuid4().hex
        self._live_name = partial(database.column, table)
        self.table = table
        self.target = database.qualified(table)
        self.staging_table = database.qualified(self._name)
        self.keys = change.keys.columns if isinstance(change, (Delete, Update)) else []
        if isinstance(change, Update):
            self._rows = change.values.dropna(subset=self.keys)
        elif isinstance(change, Delete):
            match_columns = self.keys if change.where is None else change.before.columns
            self._rows = (
                change.rows.select(*match_columns).drop(*EXPORT_COLUMNS).distinct()
            )
        else:
            self._rows = change.rows.drop(*EXPORT_COLUMNS)
        self._texts = [name for name, dtype in self._rows.dtypes if dtype == "string"]
        filled = self._rows.fillna(self._null_text)
        self._numbered = materialize(
            filled.withColumn("row_no", monotonically_increasing_id())
        )

    def create(self) -> None:
        """Create the staging table, sizing each VARCHAR column to its longest value."""
        options = self._database.spark_options()
        if self._texts:
            widths = self._numbered.agg(
                *(F.max(octet_length(c)) for c in self._texts)
            ).first()
            column_defs = (
                f"{c} VARCHAR({width or 1})" for c, width in zip(self._texts, widths)
            )
            options["createTableColumnTypes"] = ", ".join(column_defs)
        writer = self._numbered.limit(0).write
        writer.jdbc(self._database.url, self.staging_table, "errorifexists", options)

    def fill(self) -> int:
        """Load the staging table and return the expected number of affected rows."""
        options = self._database.spark_options()
        self._numbered.write.jdbc(
            self._database.url, self.staging_table, "append", options
        )
        return (self._change.rows if self.keys else self._numbered).count()

    def index_statement(self, quote: str) -> str:
        columns = ", ".join(f"{quote}{key}{quote}" for key in self.keys)
        return f"CREATE INDEX {self._name}_key ON {self.staging_table} ({columns})"

    def statement(self, quote: str) -> str:
        value_sql = partial(self._staged_value, quote)
        columns = self._rows.columns
        if not self.keys:
            names = ", ".join(map(self._live_name, columns))
            return (
                f"INSERT INTO {self.target} ({names}) SELECT {', '.join(map(value_sql, columns))} "
                f"FROM (SELECT DISTINCT * FROM {self.staging_table}) s"
            )
        match_columns = columns if isinstance(self._change, Delete) else self.keys
        condition = " AND ".join(
            self._same(column, value_sql(column)) for column in match_columns
        )
        match_clause = f"FROM {self.staging_table} s WHERE {condition}"
        if isinstance(self._change, Delete):
            return f"DELETE FROM {self.target} WHERE EXISTS (SELECT 1 {match_clause})"
        assignments = ", ".join(
            f"{self._live_name(column)} = (SELECT MAX({value_sql(column)}) {match_clause})"
            for column in columns
            if column not in self.keys
        )
        return f"UPDATE {self.target} SET {assignments} WHERE EXISTS (SELECT 1 {match_clause})"

    def _staged_value(self, quote: str, column: str) -> str:
        staged_column = f"s.{quote}{column}{quote}"
        if column in self._texts and column not in self.keys:
            return f"NULLIF({staged_column}, '{self._null_text}')"
        return staged_column

    def _same(self, column: str, source: str) -> str:
        """Build an equality predicate that is exact even if the database ignores trailing spaces."""
        target = f"{self.target}.{self._live_name(column)}"
        equal = f"{target} = {source}"
        if column in self._texts:
            equal += f" AND LENGTH({target}) = LENGTH({source})"
        return (
            equal
            if column in self.keys
            else f"({equal} OR {target} IS NULL AND {source} IS NULL)"
        )


def _range_predicates(key: str | None, splits: Sequence[str]) -> list[str]:
    """Build partition predicates such that every row matches exactly one."""
    if not splits:
        return ["1 = 1"]
    inner_ranges = [
        f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(splits)
    ]
    return [
        f"{key} < {splits[0]} OR {key} IS NULL",
        *inner_ranges,
        f"{key} >= {splits[-1]}",
    ]


def _numeric_split_points(
    connection: JavaObject, table: str, key: str, ranges: int
) -> list[str]:
    ((low, high),) = _fetch_pairs(
        connection, f"SELECT MIN({key}), MAX({key}) FROM {table}"
    )
    if low is None:
        return []
    span = int(high) - int(low)
    return list(
        dict.fromkeys(str(int(low) + span * n // ranges) for n in range(1, ranges))
    )


def _text_split_points(
    connection: JavaObject, table: str, key: str, ranges: int
) -> list[str]:
    """Choose split points from row counts per two-character prefix, in database collation order."""
    prefix_counts = _fetch_pairs(
        connection,
        f"SELECT head, COUNT(*) FROM (SELECT SUBSTR({key}, 1, 2) AS head FROM {table} "
        f"WHERE LENGTH({key}) >= 2) heads GROUP BY head ORDER BY head",
    )
    total = sum(int(count) for _, count in prefix_counts)
    splits, cumulative_count = [], 0
    for prefix, count in prefix_counts:
        should_split = cumulative_count * ranges >= total * (len(splits) + 1)
        if should_split and prefix.isascii() and prefix.lstrip("~").isalnum():
            splits.append(f"'{prefix}'")
        cumulative_count += int(count)
    return splits


def _fetch_pairs(connection: JavaObject, query: str) -> list[tuple[str, str]]:
    with closing(connection.createStatement()) as statement:
        result = statement.executeQuery(query)
        return [
            (result.getString(1), result.getString(2)) for _ in iter(result.next, False)
        ]
