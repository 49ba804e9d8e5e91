"""Read platform tables from a Spark catalog database, such as a nightly replica in a data lake."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sitesunset.config import ConfigError
from sitesunset.sources.schemas import (
    EXPORT_COLUMNS,
    HISTORY_TABLES,
    SCHEMAS,
    SNAPSHOT_PREFIX,
    column_types,
    empty_table,
)


class CatalogTables(Mapping[str, DataFrame]):
    """Read-only mapping of the tables and grant snapshots in the catalog database `namespace`.

    Schema columns are cast to their declared types. Extra columns are preserved so that a job that
    rewrites a table does not drop them. A history table that does not exist yet is read as empty.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, log_table: str = "action_log"
    ):
        self._spark = spark
        self._namespace = namespace
        self._log_table = log_table

    def __getitem__(self, name: str) -> DataFrame:
        if name in HISTORY_TABLES and name not in self._listed:
            return empty_table(self._spark, SCHEMAS[name])
        declared_types = column_types(self._schemas[name])
        df = self._spark.table(f"{self._namespace}.{name}")
        missing_columns = declared_types.keys() - {
            column.lower() for column in df.columns
        }
        if missing_required := sorted(missing_columns.difference(EXPORT_COLUMNS)):
            raise ConfigError(
                f"{self._namespace}.{name} lacks the columns {missing_required}"
            )
        typed_columns = [
            (lit(None) if column in missing_columns else col(column))
            .cast(dtype)
            .alias(column)
            for column, dtype in declared_types.items()
        ]
        return df.select(*typed_columns, *df.drop(*declared_types).columns)

    def __contains__(self, name: str) -> bool:
        return name in self._schemas

    def __iter__(self) -> Iterator[str]:
        return iter(self._schemas)

    def __len__(self) -> int:
        return len(self._schemas)

    @cached_property
    def _listed(self) -> list[str]:
        tables = self._spark.catalog.listTables(self._namespace)
        return [table.name for table in tables if not table.isTemporary]

    @cached_property
    def _schemas(self) -> dict[str, str]:
        snapshots = [name for name in self._listed if name.startswith(SNAPSHOT_PREFIX)]
        schemas = SCHEMAS | dict.fromkeys(snapshots, SCHEMAS["realm_grant"])
        if self._log_table in self._listed:
            schemas[self._log_table] = SCHEMAS["action_log"]
        return schemas
