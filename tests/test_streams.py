"""Streams produce the same result regardless of arrival order, batch boundaries and crashes."""

import os
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sitesunset.config import ReadOnlyPolicy
from sitesunset.plans.job import LossLimitError
from sitesunset.plans.read_only import restore_by_id
from sitesunset.queries import streams_sql, trial
from sitesunset.queries.read_only_sql import REVOKE_GRANTS_BY_ID
from sitesunset.sources.export import FILE_SCHEMAS
from sitesunset.streaming import grant_buckets, repairs, runner
from sitesunset.streaming.catalog import STREAMS, backfill_by_name, follow_by_name
from tests.odd_export import make_export_table
from tests.support import (
    OWNER,
    READ,
    WRITE,
    SimulatedCrash,
    bag,
    connect_duckdb,
    ids,
    get_partition_filters,
    count_operator_rows,
)

NOON = datetime(2023, 6, 1, 12)


def run_reference_sql(export, name):
    return bag(
        connect_duckdb(export)
        .sql(getattr(streams_sql, f"STREAM_{name.upper()}"))
        .fetchall()
    )


def deliver_shuffled_with_crash(spark, export, name, input_dir, monkeypatch):
    """Stream the rows in random order over three batches, crashing once in the second.

    The crash occurs after the warehouse commit but before Spark checkpoints the batch. Each file's
    modification time is 120 days before the previous one's, as can happen when files are moved in.
    """
    env = trial.environment(spark, export)
    rows = pq.read_table(f"{export}/{STREAMS[name].file}.parquet")
    shuffled_indices = random.Random(name).sample(range(len(rows)), len(rows))
    original_absorb_batch = runner.absorb_batch

    def commit_then_crash(*args):
        original_absorb_batch(*args)
        raise SimulatedCrash

    for batch_id in range(3):
        batch_path = input_dir / f"delivery-{batch_id}.parquet"
        pq.write_table(rows.take(shuffled_indices[batch_id::3]), batch_path)
        mtime = (datetime.now() - timedelta(days=120 * batch_id)).timestamp()
        os.utime(batch_path, (mtime, mtime))
        if batch_id == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(runner, "absorb_batch", commit_then_crash)
                follow_by_name(env, name, str(input_dir))
        assert follow_by_name(env, name, str(input_dir)).number == batch_id + 1
    return env


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_unaffected_by_order_and_crash(
    spark, odd_export, tmp_path, monkeypatch, name
):
    env = deliver_shuffled_with_crash(spark, odd_export, name, tmp_path, monkeypatch)

    tables = env.tables()
    connection = connect_duckdb(odd_export)
    assert bag(STREAMS[name].result(tables)) == run_reference_sql(odd_export, name)
    if name == "repair_queue":
        logged = tables[repairs.CHECK_LOG_TABLE].select("text_id")
        assert bag(logged) == bag(tables["response"].select("text_id"))
    if name == "revoke_grants":
        assert bag(tables["grants_20240201"]) == bag(env.base["realm_grant"])
        assert bag(tables["realm_grant"]) == bag(
            connection.sql(REVOKE_GRANTS_BY_ID).fetchall()
        )
        logged = tables["action_log"].where("record_id IS NULL").select("site_id")
        assert bag(logged) == bag(trial.entries(env, "lock"))


def test_concurrent_streams_can_share_a_warehouse(spark, odd_export):
    env = trial.environment(spark, odd_export)
    names = ["daily_actions", "site_status"]
    queries = [
        runner.follow(env, STREAMS[name], f"{odd_export}/site_record.*")
        for name in names
    ]
    for query in queries:
        query.awaitTermination()
    for name in names:
        assert bag(STREAMS[name].result(env.tables())) == run_reference_sql(
            odd_export, name
        )


def test_stream_backfills_once_then_processes_new_files(spark, odd_export, tmp_path):
    env = trial.environment(spark, odd_export)
    name = "daily_actions"
    history = bag(backfill_by_name(env, name))
    assert (
        bag(backfill_by_name(env, name))
        == history
        == run_reference_sql(odd_export, name)
    )

    new_records = make_export_table(
        "site_record", [(-1, "action", "a1", NOON, NOON, "X")]
    )
    pq.write_table(new_records, tmp_path / "new.parquet")
    totals = STREAMS[name].result(follow_by_name(env, name, str(tmp_path)))

    assert bag(totals) == history + bag([(NOON.date(), "X", 1, 1)])


def test_backfill_reads_export_tables_stored_as_directories(
    spark, odd_export, tmp_path
):
    records = spark.read.parquet(f"{odd_export}/site_record.parquet")
    records.repartition(3).write.parquet(str(tmp_path / "site_record.parquet"))
    result = backfill_by_name(trial.environment(spark, str(tmp_path)), "site_status")
    assert bag(result) == run_reference_sql(odd_export, "site_status")


def test_lost_checkpoint_is_detected(spark, odd_export):
    env = trial.environment(spark, odd_export)
    job = STREAMS["site_status"]
    runner.absorb_batch(env, job, env.base["site_record"], batch_id=3)
    with pytest.raises(RuntimeError, match="older than its tables"):
        runner.absorb_batch(env, job, env.base["site_record"], batch_id=0)


@pytest.fixture
def deliver(environment, tmp_path):
    """Feed (kind, site, time, action) records to a stream and return its cumulative result."""
    env, input_dir = environment(), tmp_path / "inbox"
    input_dir.mkdir()
    counter = iter(range(1000))

    def run(name, *records):
        rows = [
            (next(counter), kind, site, ts, NOON, action)
            for kind, site, ts, action in records
        ]
        pq.write_table(
            make_export_table("site_record", rows),
            input_dir / f"{next(counter)}.parquet",
        )
        return STREAMS[name].result(follow_by_name(env, name, str(input_dir)))

    return run


def test_late_record_merges_two_admin_runs(deliver):
    one_pm = NOON + timedelta(hours=1)
    half_past = NOON + timedelta(minutes=30)

    separate = deliver(
        "admin_runs", ("action", "a1", NOON, "X"), ("action", "a1", one_pm, "X")
    )
    merged = deliver("admin_runs", ("action", None, half_past, "X"))

    assert bag(separate) == bag([("X", NOON, NOON, 1, 1), ("X", one_pm, one_pm, 1, 1)])
    assert bag(merged) == bag([("X", NOON, one_pm, 3, 1)])


def test_late_purges_match_stored_request_within_thirty_days(deliver):
    def get_wait_seconds(*record):
        return deliver("request_to_purge", record).first().wait_seconds

    deadline = NOON + timedelta(days=30)
    assert get_wait_seconds("delete_choice", "a1", NOON, None) is None
    assert (
        get_wait_seconds("action", "a1", deadline + timedelta(0, 1), "DELETE_MEMBERS")
        is None
    )
    assert (
        get_wait_seconds("action", "a1", deadline, "DELETE_MEMBERS") == 30 * 24 * 3600
    )
    assert get_wait_seconds("action", "a1", NOON, "DELETE_MEMBERS") == 0


GRANTS = [(key, OWNER, function) for key in range(40) for function in (READ, WRITE)]
FORTY_SITE_ROWS = {
    "realm": [(key, f"/site/s{key}x") for key in range(40)],
    "realm_grant": GRANTS,
}


@pytest.fixture
def lock(spark, monkeypatch):
    """Lock sites in one batch and return the resulting tables. The grants span 16 buckets."""
    monkeypatch.setattr(grant_buckets, "GRANTS_PER_BUCKET", 5)
    batch_ids = iter(range(1000))

    def run(env, *keys, list_name="lock"):
        lines = make_export_table(
            "raw_text", [(key, list_name, NOON, f"s{key}x") for key in keys]
        )
        batch_df = spark.createDataFrame(lines, FILE_SCHEMAS["raw_text"])
        runner.absorb_batch(env, STREAMS["revoke_grants"], batch_df, next(batch_ids))
        return env.tables()

    return run


def without(*revoked):
    return bag(GRANTS) - bag(revoked)


def test_locking_a_site_reads_and_rewrites_only_its_realm_bucket(
    spark, environment, lock
):
    env = environment(**FORTY_SITE_ROWS)

    first, second = lock(env, 1), lock(env, 2)

    bucket_df = grant_buckets.LIVE.near(first, spark.range(2, 3).toDF("realm_key"))
    assert [
        grant_buckets.BUCKET in scan for scan in get_partition_filters(bucket_df)
    ] == [True, True]
    assert (
        count_operator_rows(bucket_df, "Scan") == bucket_df.count() <= len(GRANTS) / 8
    )
    other_write_grants = bucket_df.where(f"realm_key != 2 AND function_key = {WRITE}")
    assert bag(second.appended("realm_grant")) == bag(other_write_grants)
    assert second.paths("realm_grant")[:-1] == first.paths("realm_grant")
    assert bag(second["realm_grant"]) == without((1, OWNER, WRITE), (2, OWNER, WRITE))
    for after_noop in (lock(env, 3, list_name="purge"), lock(env, 2), lock(env, 99)):
        assert after_noop.stored("realm_grant") == second.stored("realm_grant")


def test_compaction_bounds_folder_count_and_never_rewrites_non_policy_grants(
    environment, lock, monkeypatch
):
    monkeypatch.setattr(grant_buckets, "MAX_FOLDERS", 3)
    env, revoked = environment(**FORTY_SITE_ROWS), []

    for keys, expected_folders in [([1], 2), ([2], 3), ([3], 2), (range(4, 36), 2)]:
        tables = lock(env, *keys)
        revoked += [(key, OWNER, WRITE) for key in keys]
        assert bag(tables["realm_grant"]) == without(*revoked)
        assert len(tables.paths("realm_grant")) == expected_folders
        assert READ not in bag(tables.appended("realm_grant").select("function_key"))


def test_stream_picks_up_external_writes_and_policy_changes(spark, environment, lock):
    env = environment(**FORTY_SITE_ROWS)
    lock(env, 1, 2)
    restore_by_id(env, ids(spark, "s1x", "s2x"), "grants_20240201").run()
    assert bag(lock(env, 1)["realm_grant"]) == without((1, OWNER, WRITE))

    revoke_read_config = {
        "policy": ReadOnlyPolicy(("project",), ("Owner",), ("content.read",))
    }
    tables = lock(environment(revoke_read_config, **FORTY_SITE_ROWS), 5)

    assert bag(tables["realm_grant"]) == without((1, OWNER, WRITE), (5, OWNER, READ))
    assert bag(tables["grants_20240201"]) == bag(GRANTS)


def test_loss_limit_is_cumulative_across_batches(environment, lock):
    strict_env = environment({"max_loss": 0.05}, **FORTY_SITE_ROWS)
    before = lock(strict_env, 1, 2, 3)

    with pytest.raises(LossLimitError, match="from 80 to 75 rows"):
        lock(strict_env, 3, 4, 5)

    assert strict_env.tables().number == before.number
    assert grant_buckets.grant_counts(before) == (
        "realm_grant",
        80,
        before["realm_grant"].count(),
    )
    after = lock(environment({"max_loss": 0.1}, **FORTY_SITE_ROWS), 3, 4, 5)
    assert grant_buckets.grant_counts(after) == ("realm_grant", 80, 75)
    assert after["realm_grant"].count() == 75


def test_only_restored_grants_are_bucketed_after_restore(spark, environment, lock):
    env = environment(**FORTY_SITE_ROWS)
    paths_before = lock(env, 1, 2).paths("realm_grant")
    restore_by_id(env, ids(spark, "s1x"), "grants_20240201").run()

    tables = lock(env, 99)

    assert tables.paths("realm_grant")[:-1] == paths_before
    assert bag(tables.appended("realm_grant")) == bag([(1, OWNER, WRITE)])
    assert bag(tables["realm_grant"]) == without((2, OWNER, WRITE))
    assert grant_buckets.grant_counts(tables) == ("realm_grant", 80, 79)


def test_restore_does_not_reset_loss_limit(spark, environment, lock):
    strict_env = environment({"max_loss": 0.05}, **FORTY_SITE_ROWS)
    lock(strict_env, 1, 2, 3, 4)
    restore_by_id(strict_env, ids(spark, "s1x"), "grants_20240201").run()

    with pytest.raises(LossLimitError, match="from 80 to 75 rows"):
        lock(strict_env, 5, 6)


def test_lock_preserves_appended_non_policy_grant(spark, environment, lock):
    env = environment(**FORTY_SITE_ROWS)
    lock(env, 1)
    with env.warehouse.transaction("other job") as transaction:
        transaction.append(
            "realm_grant", env.base["realm_grant"].where("realm_key = 2")
        )

    remaining = bag(lock(env, 2)["realm_grant"])

    assert remaining == without((1, OWNER, WRITE), (2, OWNER, WRITE)) + bag(
        [(2, OWNER, READ)]
    )


def test_grants_overwritten_by_another_job_are_rebucketed(environment, lock):
    env = environment(**FORTY_SITE_ROWS)
    rewritten = lock(env, 1)["realm_grant"].where("realm_key < 3")
    with env.warehouse.transaction("other job") as transaction:
        transaction.replace("realm_grant", rewritten)

    tables = lock(env, 2)

    assert bag(tables["realm_grant"]) == bag(rewritten) - bag([(2, OWNER, WRITE)])
    assert grant_buckets.grant_counts(tables) == ("realm_grant", 5, 4)
