"""Revoke the policy's grants from sites and restore them from a snapshot.

Jobs driven by an id list match realms with `MatchMode.SLASH`; batch jobs use `MatchMode.CONTAINS`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, expr, lit

from sitesunset.algorithms.joins import count_by, union_with_label, join_totals
from sitesunset.changes import Delete, Insert
from sitesunset.config import ConfigError
from sitesunset.execution import materialize
from sitesunset.operators.policy import ResolvedPolicy
from sitesunset.operators.realms import MatchMode, match_realms, get_matching_realm_keys
from sitesunset.sources.schemas import SNAPSHOT_PREFIX, Tables, empty_table

GRANT_KEY = ["realm_key", "role_key", "function_key"]


def list_snapshot_names(tables: Tables) -> list[str]:
    """Return the sorted snapshot names. Timestamp formats vary, so this is not chronological."""
    return sorted(name for name in tables if name.startswith(SNAPSHOT_PREFIX))


def read_snapshot(tables: Tables, name: str | None) -> DataFrame:
    """Return the named snapshot. There is no default: the latest may lack the grants to restore."""
    if not name:
        raise ConfigError("name the snapshot to restore from")
    if not (name.startswith(SNAPSHOT_PREFIX) and name in tables):
        raise ConfigError(
            f"no snapshot {name!r}; there are {list_snapshot_names(tables)}"
        )
    return tables[name]


def revoke(
    tables: Tables, policy: ResolvedPolicy, ids: DataFrame, match: MatchMode
) -> Delete:
    """Delete the policy's grants, including duplicates, in the realms that match `ids`."""
    realms = get_matching_realm_keys(tables["realm"], ids, match)
    return Delete(tables["realm_grant"], realms, policy.covers_grant)


def restorable(
    tables: Tables,
    policy: ResolvedPolicy,
    ids: DataFrame,
    match: MatchMode,
    snapshot: str | None,
) -> DataFrame:
    """Return the snapshot's policy grants in live realms matching `ids`, even if still granted."""
    snapshot_grants = read_snapshot(tables, snapshot)
    return _filter_policy_grants(
        snapshot_grants, policy, get_matching_realm_keys(tables["realm"], ids, match)
    )


def restore(
    tables: Tables,
    policy: ResolvedPolicy,
    ids: DataFrame,
    match: MatchMode,
    snapshot: str | None,
    skip_existing: bool = True,
) -> Insert:
    """Insert the `restorable` grants; `skip_existing` drops duplicates and existing grants first."""
    live_grants = tables["realm_grant"]
    snapshot_grants = read_snapshot(tables, snapshot)
    realms = get_matching_realm_keys(tables["realm"], ids, match)
    to_insert = _filter_policy_grants(snapshot_grants, policy, realms)
    if skip_existing:
        existing = (
            _filter_policy_grants(live_grants, policy, realms)
            .select(*GRANT_KEY)
            .distinct()
        )
        to_insert = to_insert.dropDuplicates(GRANT_KEY).join(
            existing, GRANT_KEY, "left_anti"
        )
    return Insert(live_grants, to_insert)


def summarize_grant_counts(
    grants: DataFrame, changes_by_job: Mapping[str, Delete | Insert]
) -> DataFrame:
    """Return the row count of `grants` before and after each change, applied independently."""
    counts = {}
    for job, change in changes_by_job.items():
        count_col = "rows_deleted" if isinstance(change, Delete) else "rows_inserted"
        change_counts = change.rows.agg(F.count("*"), count_distinct("realm_key"))
        counts[job] = change_counts.toDF("changed", "realms_changed").withColumns(
            {"rows_deleted": lit(0), "rows_inserted": lit(0), count_col: col("changed")}
        )
    return (
        union_with_label("job", **counts)
        .withColumn("rows_before", grants.agg(F.count("*")).scalar())
        .selectExpr(
            "job",
            "rows_before",
            "CAST(rows_deleted AS BIGINT)",
            "CAST(rows_inserted AS BIGINT)",
            "rows_before - rows_deleted + rows_inserted AS rows_after",
            "realms_changed",
        )
    )


def diff_snapshot(
    tables: Tables, policy: ResolvedPolicy, snapshot: str | None
) -> DataFrame:
    """Return the distinct grants that were `added` or `removed` since the snapshot."""
    snapshot_grants = read_snapshot(tables, snapshot).dropna(subset=GRANT_KEY)
    counts = count_by(GRANT_KEY, saved=snapshot_grants, live=tables["realm_grant"])
    return counts.where("saved = 0 OR live = 0").select(
        *GRANT_KEY,
        expr("IF(live = 0, 'removed', 'added') AS difference"),
        policy.covers_grant.alias("in_policy"),
    )


def compare_snapshots(
    tables: Tables, policy: ResolvedPolicy, sites: DataFrame
) -> DataFrame:
    """Count the grants each snapshot would restore per site, and flag the one restoring the most."""
    names = list_snapshot_names(tables)
    if not names:
        schema = (
            "site_id string, archive_name string, restorable bigint, is_best boolean"
        )
        return empty_table(sites.sparkSession, schema)
    site_realms = materialize(
        match_realms(tables["realm"], sites, MatchMode.CONTAINS).drop("realm_id")
    )
    realms = site_realms.select("realm_key")
    snapshot_grants = union_with_label(
        "archive_name", **{n: tables[n].select(*GRANT_KEY) for n in names}
    )
    existing = (
        _filter_policy_grants(tables["realm_grant"], policy, realms)
        .select(*GRANT_KEY)
        .distinct()
    )
    missing = _filter_policy_grants(snapshot_grants, policy, realms).distinct()
    missing = missing.join(existing, GRANT_KEY, "left_anti")
    key_cols = ["site_id", "archive_name"]
    counts = (
        missing.join(site_realms, "realm_key")
        .groupBy(*key_cols)
        .agg(F.count("*").alias("restorable"))
    )
    candidates = sites.select("site_id", explode(lit(names)).alias("archive_name"))
    count = col("restorable")
    max_count = F.max("restorable").over(Window.partitionBy("site_id"))
    return join_totals(candidates, counts, *key_cols).withColumn(
        "is_best", (count > 0) & (count == max_count)
    )


def _filter_policy_grants(
    grants: DataFrame, policy: ResolvedPolicy, realms: DataFrame
) -> DataFrame:
    return grants.where(policy.covers_grant).join(realms, "realm_key", "left_semi")
