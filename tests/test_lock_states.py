"""Tests that a stream of lock and unlock requests neither loses nor duplicates grants."""

from datetime import datetime

import pytest

from sitesunset.config import ReadOnlyPolicy
from sitesunset.plans.job import LossLimitError
from sitesunset.sources.export import FILE_SCHEMAS
from sitesunset.streaming import grant_buckets, runner
from sitesunset.streaming.lock_states import LOCK_STATES, WITHHELD_GRANTS
from tests.odd_export import make_export_table
from tests.support import (
    OWNER,
    READ,
    WRITE,
    bag,
    get_partition_filters,
    count_operator_rows,
    settings,
)

DUPLICATE_GRANT = (1, OWNER, WRITE)
GRANTS = [(key, OWNER, function) for key in range(40) for function in (READ, WRITE)] + [
    DUPLICATE_GRANT
]
FORTY_SITE_ROWS = {
    "realm": [(key, f"/site/s{key}x") for key in range(40)],
    "realm_grant": GRANTS,
}


@pytest.fixture
def ask(spark, monkeypatch):
    """Return a function that processes requests as one micro-batch and returns the updated tables.

    Each request is a (list name, site key, hour) tuple.
    """
    monkeypatch.setattr(grant_buckets, "GRANTS_PER_BUCKET", 5)
    batch_ids = iter(range(1000))

    def process_batch(env, *requests):
        rows = [
            (key, list_name, hour and datetime(2024, 1, 1, hour), f"s{key}x")
            for list_name, key, hour in requests
        ]
        batch_df = spark.createDataFrame(
            make_export_table("raw_text", rows), FILE_SCHEMAS["raw_text"]
        )
        runner.absorb_batch(env, LOCK_STATES, batch_df, next(batch_ids))
        return env.tables()

    return process_batch


def expected_write_grants(*realm_keys):
    return bag(
        grant for grant in GRANTS if grant[0] in realm_keys and grant[2] == WRITE
    )


def assert_locked(tables, *realm_keys):
    assert bag(tables[WITHHELD_GRANTS.name]) == expected_write_grants(*realm_keys)
    assert bag(tables["realm_grant"]) == bag(GRANTS) - expected_write_grants(
        *realm_keys
    )
    assert (
        grant_buckets.grant_counts(tables).after
        == len(GRANTS) - expected_write_grants(*realm_keys).total()
    )


def test_only_latest_request_is_applied_and_logged(environment, ask):
    env = environment(**FORTY_SITE_ROWS)

    after_first = ask(
        env, ("lock", 1, 5), ("lock", 2, 5), ("unlock", 2, 5), ("unlock", 3, 5)
    )
    after_second = ask(
        env, ("unlock", 1, 6), ("unlock", 2, 4), ("lock", 3, None), ("lock", 4, None)
    )

    assert_locked(after_first, 1, 2)
    assert_locked(after_second, 2, 4)
    logged_df = after_second.appended("action_log").select("site_id", "action_taken")
    assert bag(logged_df) == bag(
        [("s1x", "READ_ONLY_RESTORE"), ("s4x", "READ_ONLY_UPDATE")]
    )
    states_df = LOCK_STATES.result(after_second).drop("requested_at")
    expected = [(1, False, 0, 3), (2, True, 1, 1), (3, False, 0, 2), (4, True, 1, 1)]
    assert bag(states_df) == bag(expected)


def test_unlock_reads_one_bucket_and_does_not_rewrite_live_grants(
    spark, environment, ask
):
    env = environment(**FORTY_SITE_ROWS)
    after_lock = ask(env, *(("lock", key, 5) for key in range(40)))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        after_unlock = ask(env, ("unlock", 1, 6))

    bucket_df = WITHHELD_GRANTS.near(after_lock, spark.range(1, 2).toDF("realm_key"))
    assert grant_buckets.BUCKET in get_partition_filters(bucket_df)[-1]
    assert count_operator_rows(bucket_df, "Scan") <= len(GRANTS) / 8
    assert bag(after_unlock.appended(WITHHELD_GRANTS.name)) == bag(
        bucket_df
    ) - expected_write_grants(1)
    assert bag(after_unlock.appended("realm_grant")) == bag(
        [DUPLICATE_GRANT, DUPLICATE_GRANT]
    )
    assert_locked(after_unlock, 0, *range(2, 40))


def test_grants_restored_by_another_job_are_not_duplicated(environment, ask):
    env = environment(**FORTY_SITE_ROWS)
    withheld_df = ask(env, ("lock", 1, 5), ("lock", 2, 5))[WITHHELD_GRANTS.name]
    with env.warehouse.transaction("other job") as transaction:
        transaction.append("realm_grant", withheld_df)

    assert_locked(ask(env, ("lock", 1, 6), ("unlock", 2, 6)), 1)


def test_unlock_restores_grants_revoked_under_previous_policy(environment, ask):
    ask(environment(**FORTY_SITE_ROWS), ("lock", 2, 5))
    policy = ReadOnlyPolicy(("project",), ("Owner",), ("content.read",))
    env = environment({"policy": policy}, **FORTY_SITE_ROWS)

    assert_locked(ask(env, ("unlock", 2, 6)))
    after_relock = ask(env, ("lock", 2, 7))

    assert bag(after_relock[WITHHELD_GRANTS.name]) == bag([(2, OWNER, READ)])
    assert bag(after_relock["realm_grant"]) == bag(GRANTS) - bag([(2, OWNER, READ)])


def test_unlocks_offset_locks_in_loss_limit_check(environment, ask, monkeypatch):
    monkeypatch.setattr(grant_buckets, "MAX_FOLDERS", 2)
    strict_env = environment({"max_loss": 0.03}, **FORTY_SITE_ROWS)
    last_committed = ask(strict_env, ("lock", 2, 5), ("lock", 3, 5))

    with pytest.raises(LossLimitError, match="from 81 to 78 rows"):
        ask(strict_env, ("lock", 4, 6))

    assert strict_env.tables().number == last_committed.number
    assert_locked(ask(strict_env, ("lock", 4, 6), ("unlock", 2, 6)), 3, 4)
