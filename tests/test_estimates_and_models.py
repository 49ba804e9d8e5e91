"""Tests for results with no SQL equivalent, using exact values, invariants or holdout data."""

from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow.parquet as pq
import pytest

from sitesunset.models import migration_risk, permission_profiles, site_types, tool_sets
from sitesunset.models.site_types import LEARNED_TYPES
from sitesunset.queries import access, health, inventory, members, migrations, patterns
from sitesunset.queries.common_sql import (
    MANAGERS_CTE,
    OWN_REALMS_CTE,
    POLICY_CTE,
    PROJECTS_CTE,
    TARGETS_CTE,
)
from tests.support import EXPORT_FILES, RUN_TIME, bag, connect_duckdb, ids

MODELS = [
    patterns.predict_migration_failure,
    patterns.predict_site_type,
    patterns.cluster_permission_profiles,
    migrations.choose_site_contacts,
]


@pytest.fixture(params=["sample_export", "odd_export", "empty_export"])
def export(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def large_export(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def shuffled_export(sample_export, tmp_path_factory):
    """Copy the sample export with rows shuffled and each table split into three files."""
    export_dir = tmp_path_factory.mktemp("shuffled")
    for name in EXPORT_FILES:
        table = pq.read_table(f"{sample_export}/{name}.parquet")
        order = np.random.default_rng(1).permutation(len(table))
        (export_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                table.take(order[part::3]),
                export_dir / f"{name}.parquet/{part}.parquet",
            )
    return str(export_dir)


def test_affected_user_estimates_are_within_five_percent(spark, export):
    exact = connect_duckdb(export).sql(f"""
        WITH {TARGETS_CTE}
        SELECT coalesce(site_type, 'all'), count(DISTINCT site_id), count(DISTINCT user_id)
        FROM targets LEFT JOIN site_user USING (site_id) GROUP BY ROLLUP (site_type)""")
    estimated = sorted(access.approx_affected_users(spark, export).collect())
    for row, (site_type, sites, users) in zip(
        estimated, sorted(exact.fetchall()), strict=True
    ):
        assert (row.site_type, row.sites) == (site_type, sites)
        assert abs(row.approx_users - users) <= max(0.05 * users, 2 if users else 0)


def test_file_size_percentiles_are_within_rank_tolerance(spark, export):
    exact = connect_duckdb(export).sql("""
        SELECT site_type, list(size_bytes ORDER BY size_bytes) FROM site JOIN site_record
        USING (site_id) WHERE kind = 'resource' AND size_bytes NOTNULL AND site_type NOTNULL
        GROUP BY site_type""")
    sizes_by_type = dict(exact.fetchall())
    rows = inventory.approx_resource_size_quantiles(spark, export).collect()
    assert bag(row[:2] for row in rows) == bag(
        (t, p) for t in sizes_by_type for p in (50, 90, 99)
    )
    for site_type, percentile, file_count, size in rows:
        sizes = sizes_by_type[site_type]
        rank = len(sizes) * percentile / 100
        tolerance = 0.002 * len(sizes) + 1
        min_rank = bisect_left(sizes, size) + 1
        max_rank = bisect_right(sizes, size)
        assert file_count == len(sizes)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= rank <= max_rank + tolerance
        )


def test_hotspots_are_keys_with_at_least_half_a_percent_of_rows(spark, export):
    exact = connect_duckdb(export).sql("""
        SELECT key_kind, key_value, count(*)
        FROM (SELECT 'realm' AS key_kind, realm_key::VARCHAR AS key_value FROM realm_member
            UNION ALL SELECT 'user', user_id FROM realm_member)
        GROUP BY ALL HAVING count(*) * 200 >= (SELECT count(*) FROM realm_member)""")
    assert bag(members.approx_membership_hotspots(spark, export)) == bag(
        exact.fetchall()
    )


def test_site_contacts_are_candidates_and_form_a_minimal_cover(spark, export):
    exact = connect_duckdb(export).sql(f"""
        WITH {PROJECTS_CTE}, {MANAGERS_CTE}
        SELECT site_id, list(user_id)
        FROM projects LEFT JOIN (FROM managers SEMI JOIN user_id_map USING (user_id))
        USING (site_id) GROUP BY site_id""")
    candidates = {site: set(users) - {None} for site, users in exact.fetchall()}

    rows = migrations.choose_site_contacts(spark, export).collect()

    contacts = {row.contact_user_id for row in rows} - {None}
    assert bag(row[:2] for row in rows) == bag(
        (s, len(users)) for s, users in candidates.items()
    )
    assert all(
        row.contact_user_id in (candidates[row.site_id] or {None}) for row in rows
    )
    assert all(
        any(users & contacts == {user} for users in candidates.values())
        for user in contacts
    )


def test_profile_distances_are_exact(spark, export, sample_export):
    exact = connect_duckdb(export).sql(f"""
        WITH {POLICY_CTE}, {OWN_REALMS_CTE}
        SELECT site_id, role_key, list(DISTINCT function_key)
        FROM policy_sites JOIN own_realms USING (site_id) JOIN realm_grant USING (realm_key)
        GROUP BY ALL""")
    grants = {(site, role): frozenset(keys) for site, role, keys in exact.fetchall()}

    rows = patterns.cluster_permission_profiles(spark, export).collect()

    assert bag(row[:3] for row in rows) == bag(
        (*role, len(keys)) for role, keys in grants.items()
    )
    assert len({(grants[row[:2]], row.profile) for row in rows}) == len(
        set(grants.values())
    )
    function_keys = sorted(set().union(*grants.values()))
    vectors = np.array(
        [[key in grants[row[:2]] for key in function_keys] for row in rows], float
    )
    profiles = np.array([row.profile for row in rows])
    distances = np.array([row.distance for row in rows])
    for profile in set(profiles):
        cluster = vectors[profiles == profile]
        assert 0 <= profile < 8
        assert np.allclose(
            distances[profiles == profile], ((cluster - cluster.mean(0)) ** 2).sum(1)
        )
    if export == sample_export:
        assert distances.sum() <= 0.6 * ((vectors - vectors.mean(0)) ** 2).sum()


def test_failure_risk_scores_exactly_the_sites_outside_the_training_set(spark, export):
    expected = connect_duckdb(export).sql(f"""
        WITH {POLICY_CTE},
        firsts AS (
            FROM site_record
            WHERE kind = 'migration' AND status IN ('ok', 'failed') AND record_time NOTNULL
            QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY record_time, record_id) = 1
        )
        SELECT site_id, status = 'failed' FROM policy_sites LEFT JOIN firsts USING (site_id)
        WHERE (record_time < '2023-10-01') IS NOT TRUE""")
    rows = patterns.predict_migration_failure(spark, export).collect()
    assert bag(row[:2] for row in rows) == bag(expected.fetchall())
    assert all(0 <= row.failure_risk <= 1 for row in rows)


def test_failure_risk_meets_minimum_auc_on_holdout_set(spark, large_export):
    rows = patterns.predict_migration_failure(spark, large_export).collect()
    failed = np.array([[row.failure_risk] for row in rows if row.actual_failed])
    passed = np.array([row.failure_risk for row in rows if row.actual_failed is False])
    assert min(len(failed), len(passed)) >= 50
    assert (failed > passed).mean() + (failed == passed).mean() / 2 >= 0.75


def test_site_type_is_predicted_for_untyped_and_recent_sites(spark, export):
    expected = connect_duckdb(export).sql(f"""
        SELECT site_id, site_type FROM site WHERE site_type IS NULL OR site_type IN {LEARNED_TYPES}
            AND (created_on < '2023-04-01') IS NOT TRUE""")
    rows = patterns.predict_site_type(spark, export).collect()
    assert bag(row[:2] for row in rows) == bag(expected.fetchall())
    assert all(
        r.predicted_type in LEARNED_TYPES and 0 <= r.confidence <= 1 for r in rows
    )


def test_site_type_meets_minimum_accuracy_on_holdout_set(spark, large_export):
    rows = patterns.predict_site_type(spark, large_export).dropna().collect()
    assert np.mean([row.predicted_type == row.site_type for row in rows]) >= 0.8


@pytest.mark.parametrize("query", [*MODELS, health.group_unknown_errors])
def test_results_are_independent_of_row_order_and_file_layout(
    spark, sample_export, shuffled_export, query
):
    assert bag(query(spark, sample_export)) == bag(query(spark, shuffled_export))


@pytest.mark.parametrize("registration", ["lms.chat", None])
def test_models_handle_a_single_class(tables, registration):
    training_time = RUN_TIME.replace(year=2001)
    platform = tables(
        site=[("old", "", "course", 1, training_time), ("new", "", "project")],
        site_tool=[{"site_id": "old", "registration": registration}],
        migration=[{"site_id": "old", "record_time": training_time, "status": "ok"}],
        realm=[(1, "/site/old")],
        realm_grant=[(1, 1, 7), (1, 2, 7)],
    )
    risks_df = migration_risk.predict_failure(platform, ("project", "course"), RUN_TIME)
    profiles_df = permission_profiles.cluster_roles(platform, platform["site"])
    assert bag(risks_df) == bag([("new", None, 0.0)])
    assert (
        site_types.predict_type(platform, RUN_TIME).first().predicted_type == "course"
    )
    assert bag(profiles_df) == bag([("old", 1, 1, 0, 0.0), ("old", 2, 1, 0, 0.0)])


def test_tool_set_at_exactly_min_support_is_frequent(spark, tables):
    """In floating point, 2% of 350 sites is slightly more than 7."""
    installs = [(site, tool) for site in range(7) for tool in ("b", "a", "a", None)]
    installs += [(site, "c") for site in range(6)]
    site_tool = [
        {"site_id": f"s{site}", "registration": tool} for site, tool in installs
    ]
    sites_df = ids(spark, *(f"s{number}" for number in range(350)))
    result_df = tool_sets.frequent_tool_sets(
        tables(site_tool=site_tool)["site_tool"], sites_df
    )
    assert bag(result_df) == bag([("a,b", 2, 7, 0.02)])


def test_rare_registration_determines_site_type_in_large_vocabulary(tables):
    training_time = RUN_TIME.replace(year=2020)
    common = [f"common.{number}" for number in range(10_000)]
    tools_by_site = {
        "p": [*common, "x.p"],
        "c": [*common, "x.c"],
        "new_p": ["x.p"],
        "new_c": ["x.c"],
    }
    platform = tables(
        site=[
            ("p", "", "project", 1, training_time),
            ("c", "", "course", 1, training_time),
            "new_p",
            "new_c",
        ],
        site_tool=[
            {"site_id": s, "registration": r}
            for s, names in tools_by_site.items()
            for r in names
        ],
    )
    predictions_df = site_types.predict_type(platform, RUN_TIME).select(
        "site_id", "predicted_type"
    )
    assert bag(predictions_df) == bag([("new_p", "project"), ("new_c", "course")])


def test_rare_function_separates_profiles_in_large_vocabulary(tables):
    platform = tables(
        site=["a", "b"],
        realm=[(1, "/site/a"), (2, "/site/b")],
        realm_grant=[
            (key, 1, function) for key in (1, 2) for function in [*range(10_000), -key]
        ],
    )
    profiles_df = permission_profiles.cluster_roles(platform, platform["site"], 2)
    assert bag(profiles_df.select("profile", "distance")) == bag([(0, 0.0), (1, 0.0)])
