"""Reader for the platform's Parquet export, in which several small tables share one file."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from sitesunset.execution import collect_catalog
from sitesunset.sources.schemas import (
    SCHEMAS,
    SNAPSHOT_PREFIX,
    column_types,
    empty_table,
)

# Schemas of files that contain multiple tables or differ from the table of the same name.
FILE_SCHEMAS = {
    "site_tool": (
        f"{SCHEMAS['site_tool']}, "
        "tool_properties array<struct<prop_name: string, prop_value: string>>"
    ),
    "auth_term": "term_key bigint, kind string, term_name string",
    "archive_row": (
        "archive_name string, realm_key bigint, role_key bigint, function_key bigint, "
        "site_id string, user_id string, permission int, active string, provided string"
    ),
    "site_record": (
        "record_id bigint, kind string, site_id string, record_time timestamp_ntz, "
        "arrived_at timestamp_ntz, action_taken string, bulk_migration_name string, "
        "status string, eid string, mail_alias string, size_bytes bigint"
    ),
    "raw_text": "text_id bigint, file_name string, received_at timestamp_ntz, payload string",
}


@dataclass(frozen=True)
class SharedFileMapping:
    """A table's shared source file, row filter and table-to-file column name mapping."""

    file: str
    condition: str
    renamed: Mapping[str, str] = field(default_factory=dict)


SHARED_FILE_TABLES = {
    "realm_role": SharedFileMapping(
        "auth_term", "kind = 'role'", {"role_key": "term_key", "role_name": "term_name"}
    ),
    "realm_function": SharedFileMapping(
        "auth_term",
        "kind = 'function'",
        {"function_key": "term_key", "function_name": "term_name"},
    ),
    "policy_term": SharedFileMapping("auth_term", "startswith(kind, 'policy_')"),
    "archive_site_user": SharedFileMapping("archive_row", "archive_name = 'site_user'"),
    "archive_realm_member": SharedFileMapping(
        "archive_row", "archive_name = 'realm_member'"
    ),
    "action_log": SharedFileMapping(
        "site_record", "kind = 'action'", {"action_time": "record_time"}
    ),
    "migration": SharedFileMapping("site_record", "kind = 'migration'"),
    "delete_choice": SharedFileMapping(
        "site_record", "kind = 'delete_choice'", {"consent_time": "record_time"}
    ),
    "site_alias": SharedFileMapping("site_record", "kind = 'alias'"),
    "site_resource": SharedFileMapping("site_record", "kind = 'resource'"),
    "site_message": SharedFileMapping("site_record", "kind = 'message'"),
    "list_line": SharedFileMapping(
        "raw_text", "file_name != 'response'", {"line": "payload"}
    ),
    "response": SharedFileMapping("raw_text", "file_name = 'response'"),
}

# `site_record` is also exposed unfiltered, since it may contain kinds that map to no table.
TABLES = (*SCHEMAS, "site_record")


def extract_table(file_df: DataFrame, table: str) -> DataFrame:
    """Extract `table` from the rows of its shared file, either in full or as a micro-batch."""
    mapping = SHARED_FILE_TABLES[table]
    dtypes = column_types(SCHEMAS[table])
    columns = [f"{mapping.renamed.get(name, name)} AS {name}" for name in dtypes]
    return file_df.where(mapping.condition).selectExpr(*columns)


class Export(Mapping[str, DataFrame]):
    """The tables and grant snapshots in an export directory, keyed by name."""

    def __init__(self, spark: SparkSession, export_dir: str):
        self._spark = spark
        self._folder = export_dir
        self._files: dict[str, DataFrame] = {}
        # An existence check stops at the first match; listing snapshots scans the whole archive.
        self._has_snapshot = cache(lambda name: not self._snapshot(name).isEmpty())

    def file(self, name: str) -> DataFrame:
        """Read an export file without transforming it."""
        if name not in self._files:
            reader = self._spark.read.schema(FILE_SCHEMAS.get(name) or SCHEMAS[name])
            self._files[name] = reader.parquet(f"{self._folder}/{name}.parquet")
        return self._files[name]

    def file_pattern(self, name: str) -> str:
        """Return a glob matching only this file, as streaming sources reject single-file paths."""
        return f"{self._folder}/{name}[.]parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(name)
        if name in SHARED_FILE_TABLES:
            return extract_table(self.file(SHARED_FILE_TABLES[name].file), name)
        if name.startswith(SNAPSHOT_PREFIX):
            return self._snapshot(name)
        if name == "site_tool":
            return self.file(name).drop("tool_properties")
        if name == "tool_property":
            exploded = posexplode("tool_properties").alias("prop_position", "property")
            properties = self.file("site_tool").select("site_id", "tool_id", exploded)
            return properties.select(
                "site_id", "tool_id", "property.*", "prop_position"
            )
        if name == "archive_roster":
            return empty_table(self._spark, SCHEMAS[name])
        return self.file(name)

    def __contains__(self, name: str) -> bool:
        return name in TABLES or (
            name.startswith(SNAPSHOT_PREFIX) and self._has_snapshot(name)
        )

    def __iter__(self) -> Iterator[str]:
        return iter([*TABLES, *self._snapshots])

    def __len__(self) -> int:
        return len(TABLES) + len(self._snapshots)

    def _snapshot(self, name: str) -> DataFrame:
        df = self.file("archive_row").where(col("archive_name") == name)
        return df.select(*column_types(SCHEMAS["realm_grant"]))

    @cached_property
    def _snapshots(self) -> list[str]:
        names = self.file("archive_row").select("archive_name")
        names = names.where(col("archive_name").startswith(SNAPSHOT_PREFIX)).distinct()
        return sorted(name for (name,) in collect_catalog(names, "grant snapshots"))
