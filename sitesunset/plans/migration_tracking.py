"""Maintain each site's current migration status by upserting deliveries of migration attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from sitesunset.environment import Environment
from sitesunset.execution import collect_catalog, materialize
from sitesunset.sources import files
from sitesunset.sources.export import FILE_SCHEMAS, extract_table
from sitesunset.sources.keyed_table import KeyedTable

# Structs compare field by field with nulls first, so the max of `latest` is the most recent attempt.
SITE_MIGRATIONS = KeyedTable(
    "site_migration_status",
    "site_id string, attempts bigint, latest struct<record_time: timestamp_ntz, "
    "record_id: bigint, bulk_migration_name: string, status: string>",
    merge={"attempts": F.sum, "latest": F.max},
)


def merge_delivery(env: Environment, delivery_id: str, attempts: DataFrame) -> None:
    """Upsert a delivery's `attempts` idempotently, skipping a `delivery_id` that is already merged.

    A late-arriving older attempt is counted but never overwrites a newer status.
    """
    marker = f"{SITE_MIGRATIONS.name}:{delivery_id}"
    with env.warehouse.transaction(marker) as transaction:
        if marker not in transaction.before.marks:
            updates = attempts.where("site_id IS NOT NULL").selectExpr(
                "site_id",
                "1L AS attempts",
                "struct(record_time, record_id, bulk_migration_name, status) AS latest",
            )
            SITE_MIGRATIONS.upsert(transaction, updates)
            transaction.mark(marker, 1)


def merge_file(env: Environment, path: str) -> DataFrame:
    """Merge a delivered file's migration attempts idempotently, and return every site's status."""
    files.require_exists(env.spark, path)
    records = env.spark.read.schema(FILE_SCHEMAS["site_record"]).parquet(path)
    merge_delivery(
        env, files.qualified(env.spark, path), extract_table(records, "migration")
    )
    return get_current_status(env)


def merge_by_quarter(env: Environment) -> None:
    """Merge the migration table as one delivery per calendar quarter of arrival, oldest first."""
    quarter = expr("format_string('%04d-Q%d', year(arrived_at), quarter(arrived_at))")
    attempts = env.tables()["migration"].withColumn("delivery", quarter)
    # Range-partition by delivery so that each merge can skip the files of other deliveries.
    attempts = materialize(attempts.repartitionByRange("delivery", "record_id"))
    for (delivery_id,) in sorted(
        collect_catalog(attempts.select("delivery").distinct(), "quarters")
    ):
        merge_delivery(env, delivery_id, attempts.where(col("delivery") == delivery_id))


def get_current_status(env: Environment) -> DataFrame:
    """Return the attempt count and the fields of the latest attempt for each site."""
    latest_cols = [
        f"latest.{n}"
        for n in ("record_id", "record_time", "bulk_migration_name", "status")
    ]
    return SITE_MIGRATIONS.read(env.tables()).select(
        "site_id", "attempts", *latest_cols
    )
