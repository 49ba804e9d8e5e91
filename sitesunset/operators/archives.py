"""Constraint validation for the history tables and compaction of the membership archives."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import count, expr, inline

from sitesunset.algorithms.joins import union_with_label
from sitesunset.operators.memberships import REALM_MEMBER_KEY, SITE_USER_KEY
from sitesunset.sources.schemas import SCHEMAS, Tables, column_types

MAX_TEXT_LENGTH = 99
MEMBERSHIP_KEYS = {"site_user": SITE_USER_KEY, "realm_member": REALM_MEMBER_KEY}


@dataclass(frozen=True)
class Constraints:
    """A table's non-nullable columns, and its flag columns, which allow only `0`, `1` or null."""

    required: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()


HISTORY_CONSTRAINTS = {
    "archive_site_user": Constraints(("site_id", "user_id", "permission")),
    "archive_realm_member": Constraints(
        ("realm_key", "user_id", "role_key"), flags=("active", "provided")
    ),
    "archive_roster": Constraints(("site_id", "user_id", "role_name")),
    "action_log": Constraints(),
}


def build_violation_exprs(history_table: str) -> dict[str, str]:
    """Map each constrained column to a SQL expression returning the violated rule, or null.

    The rules are `missing`, `bad_flag` and `too_long`. Empty strings are treated as null.
    """
    constraints = HISTORY_CONSTRAINTS[history_table]
    violation_exprs = {}
    for column, data_type in column_types(SCHEMAS[history_table]).items():
        value = f"nullif({column}, '')" if data_type == "string" else column
        cases = []
        if column in constraints.required:
            cases.append(f"WHEN {value} IS NULL THEN 'missing'")
        if column in constraints.flags:
            cases.append(f"WHEN {value} NOT IN ('0', '1') THEN 'bad_flag'")
        if data_type == "string":
            cases.append(f"WHEN length({column}) > {MAX_TEXT_LENGTH} THEN 'too_long'")
        if cases:
            violation_exprs[column] = f"CASE {' '.join(cases)} END"
    return violation_exprs


def filter_valid_rows(df: DataFrame, history_table: str) -> DataFrame:
    """Return the rows that satisfy the history table's constraints, cast to its schema."""
    columns = [
        (
            f"nullif({name}, '') AS {name}"
            if data_type == "string"
            else f"CAST({name} AS {data_type})"
        )
        for name, data_type in column_types(SCHEMAS[history_table]).items()
    ]
    return df.where(~_violates_any_constraint(history_table)).selectExpr(*columns)


def rejected_rows(df: DataFrame, history_table: str) -> DataFrame:
    """Return the invalid rows unchanged, plus a `violations` array of `column_name` and `rule`."""
    violation_structs = ", ".join(
        f"named_struct('column_name', '{column}', 'rule', {rule_expr})"
        for column, rule_expr in build_violation_exprs(history_table).items()
    )
    violations = expr(
        f"filter(array({violation_structs}), finding -> finding.rule IS NOT NULL)"
    )
    return df.where(_violates_any_constraint(history_table)).withColumn(
        "violations", violations
    )


def find_live_violations(tables: Tables) -> DataFrame:
    """Return one row per live membership row and column that violates an archive constraint."""
    violations_by_table = {
        name: rejected_rows(tables[name], f"archive_{name}").select(
            *key_cols, inline("violations")
        )
        for name, key_cols in MEMBERSHIP_KEYS.items()
    }
    return union_with_label("table_name", **violations_by_table).select(
        "table_name", "site_id", "realm_key", "user_id", "column_name", "rule"
    )


def compact_archive(tables: Tables, table_name: str) -> DataFrame:
    """Deduplicate the archive of `table_name`, counting each row's occurrences as `copies`.

    A row is `conflicting` if its key was also archived with other values. Deduplication runs before
    the window, so each partition holds only the few role and flag combinations a key can have.
    """
    archive = tables[f"archive_{table_name}"]
    versions = archive.groupBy(*archive.columns).agg(count("*").alias("copies"))
    key_window = Window.partitionBy(*MEMBERSHIP_KEYS[table_name])
    return versions.withColumn("conflicting", count("*").over(key_window) > 1)


def _violates_any_constraint(history_table: str) -> Column:
    return expr(
        f"coalesce({', '.join(build_violation_exprs(history_table).values())}) IS NOT NULL"
    )
