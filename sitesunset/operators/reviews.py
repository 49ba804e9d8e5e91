"""Summarize a job's planned changes for review, using readable names instead of surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sitesunset.algorithms.joins import skew_join, union_by_name
from sitesunset.changes import Changes, Delete, Insert, Update, iter_steps
from sitesunset.sources.schemas import Tables

NAME_COLUMNS = ("site_id", "realm_id", "user_id", "role_name", "function_name")
_REVIEW_COLUMNS = ("table_name", "change", *NAME_COLUMNS, "row_count")
# Maps each surrogate key to its lookup table and name column.
KEY_LOOKUPS = {
    "realm_key": ("realm", "realm_id"),
    "role_key": ("realm_role", "role_name"),
    "function_key": ("realm_function", "function_name"),
}


def review_changes(
    tables: Tables, changes: Changes, update_means: str = "update"
) -> DataFrame:
    """Summarize changes to live tables as `table_name`, `change`, `NAME_COLUMNS` and `row_count`.

    A name is null if the table has no such column or the key has no match. Rows with identical
    names are counted together, and none are dropped. Logs and archives are excluded.
    """
    change_labels = {Insert: "insert", Delete: "delete", Update: update_means}
    return union_by_name(
        _count_by_names(tables, step.rows)
        .select(lit(table), lit(label), "*")
        .toDF(*_REVIEW_COLUMNS)
        for table, step in iter_steps(changes)
        for step_type, label in change_labels.items()
        if isinstance(step, step_type)
    )


def review_findings(findings: DataFrame) -> DataFrame:
    """Convert the findings of a purge check to the output schema of `review_changes`."""
    return findings.selectExpr(
        "IF(finding = 'published', 'site', finding)",
        "'finding'",
        "site_id",
        "IF(finding = 'realm_member', scope_id, NULL)",
        *["string(NULL)"] * 3,
        "row_count",
    ).toDF(*_REVIEW_COLUMNS)


def _count_by_names(tables: Tables, df: DataFrame) -> DataFrame:
    df = df.select(
        [name for name in df.columns if name in ("site_id", "user_id", *KEY_LOOKUPS)]
    )
    for key, (table, name) in KEY_LOOKUPS.items():
        if key in df.columns:
            df = skew_join(df, tables[table].select(key, name), key, "left").drop(key)
    name_exprs = (
        name if name in df.columns else f"string(NULL) AS {name}"
        for name in NAME_COLUMNS
    )
    return df.groupBy(*df.columns).count().selectExpr(*name_exprs, "count")
