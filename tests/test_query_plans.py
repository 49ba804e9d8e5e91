"""Tests for the physical plan properties that determine whether a job scales to large tables."""

import re

import pytest
from pyspark.sql.functions import col, expr

from sitesunset.algorithms.joins import count_for_keys, skew_join
from sitesunset.changes import Delete, Update
from sitesunset.execution import prepare_for_join
from sitesunset.operators import (
    access,
    health,
    integrity,
    inventory,
    memberships,
    migrations,
    rollout,
    sites,
)
from sitesunset.operators.realms import MatchMode, match_realms
from sitesunset.queries import read_only, trial
from sitesunset.streaming.history import filter_since_earliest
from tests.support import bag, get_physical_plan, settings

SLOW_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|EvalPython"
CLUSTER_SIMULATION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture(scope="module")
def env(spark, sample_export):
    return trial.environment(spark, sample_export)


@pytest.mark.parametrize("match", list(MatchMode))
def test_realm_matching_uses_equi_joins(env, match):
    plan = get_physical_plan(match_realms(env.base["realm"], env.base["site"], match))
    assert not re.search(SLOW_OPERATORS, plan)


@pytest.mark.parametrize(
    "report",
    [
        inventory.site_inventory,
        inventory.tool_adoption,
        sites.workspace_owners,
        integrity.dangling_references,
        memberships.mismatches,
        migrations.deletion_consent,
        migrations.manager_notices,
    ],
)
def test_reports_avoid_forced_broadcasts_and_cross_joins(spark, env, report):
    with settings(spark, CLUSTER_SIMULATION_SETTINGS):
        assert not re.search(
            f"{SLOW_OPERATORS}|Broadcast", get_physical_plan(report(env.base))
        )


def test_policy_filters_are_pushed_down_and_grants_are_not_shuffled(
    spark, sample_export
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(read_only.list_revocable_grants(spark, sample_export))
    assert re.search(r"PushedFilters: \[.*In\(role_key.*In\(function_key", plan)
    assert "Exchange hashpartitioning" not in plan


def test_inventory_prunes_unused_columns(env):
    plan = get_physical_plan(inventory.site_inventory(env.base))
    assert "user_id" not in plan and "tool_properties" not in plan


def test_responses_are_parsed_once(env):
    plan = get_physical_plan(
        health.repairable(health.parse_responses(env.base["response"]))
    )
    assert plan.count("regexp_extract") == 5


def test_position_clashes_use_single_scan(env):
    assert (
        get_physical_plan(
            rollout.position_clashes(env.base["site_page"], "Move")
        ).count("FileScan")
        == 1
    )


def test_membership_cap_deduplicates_join_keys(env):
    users_df = trial.entries(env, "capped")
    assert bag(memberships.cap(env.base, users_df)["realm_member"].keys) == bag(
        users_df.distinct()
    )


def test_rank_limits_apply_before_shuffle(env):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(inventory.largest_sites(env.base)),
    )


def test_effective_permissions_avoid_member_grant_join_fanout(env):
    plan = get_physical_plan(access.effective_permissions(env.base, env.policy))
    assert not re.search(r"Join \[realm_key#\d+L, role_key", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_between_aggregations_splits_hot_key(spark, how):
    skewed_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "rand(1) AS v"
    )
    counts_df = spark.range(20_000).groupBy(expr("id DIV 2 AS key")).count()
    with settings(spark, CLUSTER_SIMULATION_SETTINGS):
        checksum_df = (
            skew_join(skewed_df, counts_df, "key", how)
            .distinct()
            .selectExpr("sum(hash(*))")
        )
        checksum_df.collect()
    assert "skew=true" in get_physical_plan(checksum_df)


@pytest.mark.parametrize("kind", [Delete, Update])
def test_rows_outside_change_predicate_are_not_shuffled(spark, kind):
    df = spark.range(90).selectExpr(
        "id % 30 AS key", "array(1, 0, NULL)[id % 3] AS flag", "id"
    )
    is_flagged = col("flag") == 1
    keys_df = spark.range(0, 20, 3).toDF("key")
    change = {
        Delete: Delete(df, keys_df, is_flagged),
        Update: Update(
            df, keys_df.withColumn("id", -col("key")), "key", among=is_flagged
        ),
    }[kind]
    broadcast_result_df = change.after
    assert "Union" not in get_physical_plan(broadcast_result_df)

    with settings(spark, CLUSTER_SIMULATION_SETTINGS):
        assert re.search(
            r"Union.*Join.*Filter", get_physical_plan(change.after), re.DOTALL
        )
        assert bag(change.after) == bag(broadcast_result_df) != bag(df)


def test_count_for_keys_filters_before_aggregating_only_when_keys_are_broadcastable(
    spark,
):
    df = spark.range(10**7).selectExpr("id % 99 AS key")

    def get_plan():
        return get_physical_plan(
            count_for_keys(spark.range(5).toDF("key"), first=df, second=df)
        )

    assert get_plan().index("Aggregate") < get_plan().index("Join")
    with settings(spark, CLUSTER_SIMULATION_SETTINGS):
        assert get_plan().index("Join") < get_plan().index("Aggregate")


def test_prepare_for_join_enables_broadcast_of_small_filtered_subset(spark):
    large_df = spark.range(10_000_000)
    filtered_df = large_df.where("id < 5")
    small_df = spark.range(5)
    assert prepare_for_join(small_df) is small_df
    assert "Broadcast" not in get_physical_plan(skew_join(large_df, filtered_df, "id"))
    assert "Exchange hashpartitioning" not in get_physical_plan(
        skew_join(large_df, prepare_for_join(filtered_df), "id")
    )


@pytest.mark.parametrize("time", ["id", "DATE '2020-01-01' + int(id)"])
def test_filter_since_earliest_skips_older_files(spark, tmp_path, time):
    days_df = spark.range(0, 1_000, 1, 10).selectExpr("id", f"{time} AS time")
    days_df.write.parquet(str(tmp_path / "history"))
    history_df = spark.read.parquet(str(tmp_path / "history"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        recent_df = filter_since_earliest(
            history_df, "time", days_df.where("id >= 950"), "time"
        )
        assert len(recent_df.collect()) == 50
    scan = recent_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 100
