from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, inline

from sitesunset.operators import action_log, inventory, migrations
from sitesunset.plans import history, migration_tracking, reports
from sitesunset.queries import history_sql, migrations_sql
from sitesunset.sources.export import Export
from sitesunset.sources.schemas import SCHEMAS, column_types
from tests.support import RUN_TIME, bag, connect_duckdb, ids


def read_column_in_file_order(directory, column):
    part_files = sorted(Path(directory).glob("part-*"))
    return [
        value
        for part_file in part_files
        for value in pq.read_table(part_file)[column].to_pylist()
    ]


def test_history_tables_quarantine_rejected_rows_with_violations(environment):
    valid_rows = [(1, "é" * 99, 1, "1", ""), (1, "ann", 1, None, "0")]
    env = environment(
        archive_realm_member=[*valid_rows, (2, "", 1, " ", "0"), (3, "x" * 100, 1)]
    )

    counts = history.create_history_tables(env)

    output_tables = env.tables()
    rejected_df = output_tables["rejected_archive_realm_member"].select(
        "realm_key", inline("violations")
    )
    assert ("archive_realm_member", 2, 2) in bag(counts)
    assert bag(output_tables["archive_realm_member"].select("provided")) == bag(
        [None, "0"]
    )
    assert bag(rejected_df) == bag(
        [
            (2, "user_id", "missing"),
            (2, "active", "bad_flag"),
            (3, "user_id", "too_long"),
        ]
    )
    (roster_dir,) = output_tables.paths("archive_roster")
    assert pq.read_table(roster_dir).column_names == [
        *column_types(SCHEMAS["archive_roster"])
    ]


def test_compaction_leaves_archives_unchanged(environment):
    archive_rows = [
        ("a1", "ann", 1),
        ("a1", "ann", 1),
        ("a1", None, 1),
        ("a1", None, None),
    ]
    env = environment(archive_site_user=archive_rows)

    history.compact_archives(env)

    assert bag(env.tables()["archive_site_user"]) == bag(archive_rows)
    assert bag(env.tables()["compact_site_user"]) == bag(
        [
            ("a1", "ann", 1, 2, False),
            ("a1", None, 1, 1, True),
            ("a1", None, None, 1, True),
        ]
    )


def test_log_export_is_partitioned_by_day(environment):
    times = [
        datetime(2023, 3, 1, 8, 5, 59, 999_999),
        datetime(2023, 3, 1, 23),
        RUN_TIME,
        None,
    ]
    env = environment(
        action_log=[
            (record_id, time, "a1", "X") for record_id, time in enumerate(times)
        ]
    )

    exported_df = history.export_action_log(env)

    assert {
        partition_dir.name
        for partition_dir in Path(env.report_path("action_log")).glob("day*")
    } == {
        "day_stamp=20230301",
        "day_stamp=20240201",
        "day_stamp=__HIVE_DEFAULT_PARTITION__",
    }
    formatted_times = ("20230301", "23030108", "2023-03-01-08-05")
    assert (0, datetime(2023, 3, 1, 8, 5, 59), "a1", "X", *formatted_times) in bag(
        exported_df
    )


@pytest.mark.parametrize("slices", [3, 50])
def test_site_histories_are_independent_of_slice_count(spark, odd_export, slices):
    tables = Export(spark, odd_export)
    connection = connect_duckdb(odd_export)
    periods_df = action_log.read_only_periods(tables["action_log"], slices)
    added_df = action_log.content_added_while_read_only(
        tables, tables["action_log"], slices
    )
    assert bag(periods_df) == bag(
        connection.sql(history_sql.READ_ONLY_PERIODS).fetchall()
    )
    assert bag(added_df) == bag(
        connection.sql(history_sql.CONTENT_ADDED_WHILE_READ_ONLY).fetchall()
    )


def test_inventory_is_sorted_by_title_with_nulls_last(environment):
    titles = ["b", None, "É", "B", "", "a"]
    env = environment(
        site=[(f"s{n}", title, "project") for n, title in enumerate(titles)]
    )
    reports.write_site_inventory(env)
    written_titles = read_column_in_file_order(
        env.report_path("site_inventory"), "title"
    )
    assert written_titles == ["", "B", "a", "b", "É", None]


def test_tool_flags_match_by_family_unless_exact(tables):
    registrations = [
        "osp.matrix",
        "lms.mailbox",
        "lms.iframe",
        "lms.itunesu",
        "vendor.lms.chat",
        None,
    ]
    platform = tables(
        site=[("a1", "", "project")],
        site_tool=[
            {"site_id": "a1", "registration": registration}
            for registration in registrations
        ],
    )

    def get_flagged_families(exact):
        (row,) = inventory.site_inventory(platform, exact=exact).collect()
        return {name for name in inventory.TOOL_FAMILIES if row[name] is not False}

    assert get_flagged_families(exact=False) == {"portfolio", "mail", "webcontent"}
    assert get_flagged_families(exact=True) == {"webcontent"}


def test_migration_status_filters_by_literal_substring_and_is_sorted(environment):
    names = ["b 1%", "a 1%", "a 10", None, "b 1%"]
    env = environment(migration=[{"bulk_migration_name": name} for name in names])
    reports.write_migration_status(env, "1%")
    written_names = read_column_in_file_order(
        env.report_path("migration_status"), "bulk_migration_name"
    )
    assert written_names == ["a 1%", "b 1%", "b 1%"]


def test_status_merge_handles_replayed_failed_and_out_of_order_batches(
    spark, environment, odd_export
):
    env = environment()
    attempts_df = Export(spark, odd_export)["migration"]
    for batch_id in (2, 0, 2, 1, 0):
        batch_df = attempts_df.where(col("record_id") % 3 == batch_id)
        migration_tracking.merge_delivery(env, f"delivery {batch_id}", batch_df)
    with pytest.raises(PySparkException):
        failing_df = attempts_df.withColumn("record_id", expr("record_id DIV 0"))
        migration_tracking.merge_delivery(env, "broken", failing_df)

    expected = (
        connect_duckdb(odd_export).sql(migrations_sql.MERGE_MIGRATION_STATUS).fetchall()
    )
    assert bag(migration_tracking.get_current_status(env)) == bag(expected)


def test_splitting_long_notices_preserves_all_sites(spark, odd_export):
    tables = Export(spark, odd_export)
    unsplit_notices = migrations.manager_notices(tables).collect()
    split_df = migrations.manager_notices(tables, sites_per_notice=1)
    assert max(notice.site_count for notice in unsplit_notices) > 1
    assert bag(split_df.select("user_id", "part", "site_ids")) == bag(
        (notice.user_id, part, [site])
        for notice in unsplit_notices
        for part, site in enumerate(notice.site_ids, start=1)
    )
