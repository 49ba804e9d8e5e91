"""Logical schemas of the platform's tables. Schemas are never inferred from the data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Tables = Mapping[str, DataFrame]

# Full snapshots of realm_grant are tables named with this prefix and a timestamp suffix.
SNAPSHOT_PREFIX = "grants_"
ARCHIVES = ("archive_roster", "archive_site_user", "archive_realm_member")
HISTORY_TABLES = ("action_log", *ARCHIVES)
# Columns added by the export that may be missing from the platform's own tables.
EXPORT_COLUMNS = ("record_id", "arrived_at", "prop_position")

_SITE_USER = "site_id string, user_id string, permission int"
_REALM_MEMBER = (
    "realm_key bigint, user_id string, role_key bigint, active string, provided string"
)

SCHEMAS = {
    "site": (
        "site_id string, title string, site_type string, published int, created_on timestamp_ntz"
    ),
    "site_user": _SITE_USER,
    "site_page": (
        "page_id string, site_id string, title string, layout string, site_order int, popup string"
    ),
    "site_tool": (
        "tool_id string, page_id string, site_id string, registration string, page_order int, "
        "title string, layout_hints string"
    ),
    "tool_property": (
        "site_id string, tool_id string, prop_name string, prop_value string, prop_position int"
    ),
    "site_alias": "site_id string, mail_alias string",
    "site_resource": (
        "record_id bigint, site_id string, record_time timestamp_ntz, size_bytes bigint, "
        "arrived_at timestamp_ntz"
    ),
    "site_message": (
        "record_id bigint, site_id string, record_time timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "user_id_map": "user_id string, eid string",
    "realm": "realm_key bigint, realm_id string",
    "realm_role": "role_key bigint, role_name string",
    "realm_function": "function_key bigint, function_name string",
    "realm_grant": "realm_key bigint, role_key bigint, function_key bigint",
    "realm_member": _REALM_MEMBER,
    "policy_term": "kind string, term_name string",
    "migration": (
        "record_id bigint, site_id string, record_time timestamp_ntz, arrived_at timestamp_ntz, "
        "bulk_migration_name string, status string"
    ),
    "delete_choice": "record_id bigint, site_id string, eid string, consent_time timestamp_ntz",
    "action_log": (
        "record_id bigint, action_time timestamp_ntz, site_id string, action_taken string"
    ),
    "archive_site_user": _SITE_USER,
    "archive_realm_member": _REALM_MEMBER,
    "archive_roster": "site_id string, user_id string, role_name string",
    "list_line": "file_name string, received_at timestamp_ntz, line string",
    "response": "text_id bigint, received_at timestamp_ntz, payload string",
}


def column_types(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema string into a mapping of column name to data type."""
    return dict(column.split() for column in schema.split(","))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) blank) LIMIT 0"
    )
