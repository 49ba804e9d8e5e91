"""Create, compact and export the archives and the action log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesunset.algorithms.joins import count_by, union_with_label
from sitesunset.config import ConfigError
from sitesunset.environment import Environment
from sitesunset.operators import archives
from sitesunset.operators.action_log import with_run_stamps
from sitesunset.sources.reports import read_tsv, write_tsv
from sitesunset.sources.warehouse import TableExistsError, Version


def create_history_tables(env: Environment, replace: bool = False) -> DataFrame:
    """Load the platform's history into the warehouse, and count loaded and rejected rows.

    Invalid rows are quarantined in `rejected_<table>` with the constraints they violate. Existing
    tables are overwritten only if `replace` is set, since that discards rows that jobs have added.
    """
    table_names = list(archives.HISTORY_CONSTRAINTS)
    with env.warehouse.transaction("create_history_tables") as transaction:
        existing = list(filter(transaction.before.is_stored, table_names))
        if existing and not replace:
            raise TableExistsError(f"{existing} exist; ask for them to be replaced")
        for name in table_names:
            transaction.replace(name, archives.filter_valid_rows(env.base[name], name))
            transaction.replace(
                f"rejected_{name}", archives.rejected_rows(env.base[name], name)
            )
    version = transaction.after
    counts = {
        name: count_by(
            [], loaded_rows=version[name], rejected_rows=version[f"rejected_{name}"]
        )
        for name in table_names
    }
    return union_with_label("table_name", **counts)


def compact_archives(env: Environment) -> DataFrame:
    """Deduplicate both membership archives into `compact_<table>` and return the resulting rows."""
    table_names = list(archives.MEMBERSHIP_KEYS)
    with env.warehouse.transaction("compact_archives") as transaction:
        for name in table_names:
            compacted = archives.compact_archive(transaction.before, name)
            transaction.replace(f"compact_{name}", compacted)
    return union_with_label(
        "archive_name", **{n: transaction.after[f"compact_{n}"] for n in table_names}
    )


def export_action_log(env: Environment) -> DataFrame:
    """Write the action log as TSV files partitioned by day, and read them back.

    Range partitioning by day and record minimizes the number of files per day while still
    splitting a very large day across multiple tasks.
    """
    log_df = with_run_stamps(env.action_log())
    path = env.report_path("action_log")
    num_partitions = env.spark.sparkContext.defaultParallelism
    partitioned_df = log_df.repartitionByRange(
        num_partitions, "day_stamp", "record_id", F.hash("site_id")
    )
    write_tsv(partitioned_df, path, "day_stamp")
    return read_tsv(env.spark, path, log_df.schema).select(*log_df.columns)


def compact_table(env: Environment, table: str) -> Version:
    """Compact a table that many jobs or batches have appended to into a single directory."""
    with env.warehouse.transaction("compact_table") as transaction:
        if not transaction.before.is_stored(table):
            raise ConfigError(f"no job has written a table {table!r}")
        transaction.replace(table, transaction.before[table])
    return transaction.after
