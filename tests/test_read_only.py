import json
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from sitesunset.config import Config, ConfigError, ReadOnlyPolicy
from sitesunset.environment import Environment
from sitesunset.operators import access, grants
from sitesunset.operators.realms import MatchMode, match_realms
from sitesunset.plans import batch_tasks, read_only
from sitesunset.plans.job import LossLimitError
from sitesunset.sources.warehouse import TableExistsError
from tests.support import (
    GUEST,
    MANAGE,
    MEMBER,
    OWNER,
    READ,
    RUN_TIME,
    WRITE,
    SimulatedCrash,
    bag,
    ids,
)

MATCHING_RULES_BY_REALM = {
    "/site/a1": {"exact", "tail", "prefix", "slash", "contains"},
    "/site/a10": {"prefix", "slash", "contains"},
    "/site/b1": set(),
    "/site/old-a1": {"contains"},
    "/site/a1/group/g": {"prefix", "slash", "contains"},
    "/user/a1": {"tail", "slash", "contains"},
    "/share/a1/with/a1": {"slash", "contains"},
    "/site/A1": set(),
    "/site/": set(),
}
A1, A10, B1, OLD_A1 = range(4)


def writes(*realm_keys):
    return [
        (key, *grant)
        for key in realm_keys
        for grant in [(OWNER, MANAGE), (MEMBER, WRITE)]
    ]


UNAFFECTED_GRANTS = [
    (A1, OWNER, READ),
    (A1, GUEST, WRITE),
    (A1, 99, WRITE),
    (99, OWNER, WRITE),
]
GRANTS = [*UNAFFECTED_GRANTS, *writes(A1, A1, A10, B1, OLD_A1)]
PLATFORM_ROWS = {
    "site": [
        ("a1", "", "project"),
        ("a10", "", "course"),
        ("b1", "", "project"),
        ("old-a1",),
    ],
    "realm": list(enumerate(MATCHING_RULES_BY_REALM)),
    "realm_grant": GRANTS,
}


def get_logged_actions(tables, table_name="action_log"):
    return bag(tables[table_name].select("action_time", "site_id", "action_taken"))


@pytest.mark.parametrize("match", list(MatchMode))
def test_realm_matching_rules(spark, tables, match):
    site_ids_df = ids(spark, "a1", "a1", "a_", "a%", "", None)
    matched_df = match_realms(
        tables(**PLATFORM_ROWS)["realm"], site_ids_df, match
    ).select("realm_id", "site_id")
    assert bag(matched_df) == bag(
        (realm_id, "a1")
        for realm_id, modes in MATCHING_RULES_BY_REALM.items()
        if match in modes
    )


def test_revoke_by_id_backs_up_logs_deletes_and_counts(environment, text_file):
    env = environment(**PLATFORM_ROWS)
    job = read_only.revoke_by_id(env, text_file("a1\n# note\na1\nb1 keep\nunknown\n"))
    preview_rows = bag(job.preview()["realm_grant"].rows)
    assert env.tables().number == 0

    after = job.run().after

    assert preview_rows == bag(writes(A1, A1, A10))
    assert bag(after["realm_grant"]) == bag(GRANTS) - preview_rows
    assert bag(after["grants_20240201"]) == bag(GRANTS)
    assert get_logged_actions(after) == bag(
        (RUN_TIME, s, "READ_ONLY_UPDATE") for s in ["a1", "a1", "unknown"]
    )
    report_path = Path(env.report_path("revoke_by_id"), "version-1.json")
    assert json.loads(report_path.read_text()) == {
        "realm_grant": {"before": 14, "after": 8}
    }


def test_row_counts_are_planned_then_reported_from_written_table(spark, environment):
    env = environment(**PLATFORM_ROWS)
    revoke_job = read_only.revoke_by_id(env, ids(spark, "a1"))
    assert revoke_job.planned_counts(env.tables(), revoke_job.preview()) == (
        "realm_grant",
        14,
        8,
    )
    revoke_job.run()

    after = (
        read_only.restore_by_id(env, ids(spark, "a1"), revoke_job.backup.name)
        .run()
        .after
    )

    report = json.loads(
        Path(env.report_path("restore_by_id"), "version-2.json").read_text()
    )
    assert report == {
        "realm_grant": {"before": 8, "after": after["realm_grant"].count()}
    }


def test_job_exceeding_loss_limit_changes_nothing(spark, environment):
    env = environment({"max_loss": 0.4}, **PLATFORM_ROWS)
    with pytest.raises(LossLimitError, match="from 14 to 8 rows"):
        read_only.revoke_by_id(env, ids(spark, "a1")).run()
    assert env.tables().number == 0
    with pytest.raises(LossLimitError):
        read_only.run_logged_revoke(env, "spring", ids(spark))
    assert bag(env.tables()["realm_grant"]) == bag(GRANTS) and not get_logged_actions(
        env.tables()
    )

    lenient_env = environment({"max_loss": 0.5}, **PLATFORM_ROWS)
    assert (
        read_only.revoke_by_id(lenient_env, ids(spark, "a1"))
        .run()
        .after["realm_grant"]
        .count()
        == 8
    )


def test_revoke_fails_atomically_if_snapshot_already_exists(spark, environment):
    env = environment(**PLATFORM_ROWS, grants_20240201=writes(B1))
    with pytest.raises(TableExistsError):
        read_only.revoke_by_id(env, ids(spark, "a1")).run()
    assert not Path(env.config.output).exists()


def test_revoke_by_type_stages_deleted_grants_and_overmatches_exempt_site(
    environment, text_file
):
    env = environment(
        {"exempt_file": text_file("a10 still in use\nb1\n")}, **PLATFORM_ROWS
    )

    after = read_only.revoke_by_type(env).run().after

    assert bag(read_only.get_batch_targets(env)) == bag(["a1"])
    assert bag(after["grants_24020108"]) == bag(GRANTS)
    assert bag(after["staged_grants_24020108"]) == bag(writes(A1, A1, A10, OLD_A1))
    assert bag(after["realm_grant"]) == bag([*UNAFFECTED_GRANTS, *writes(B1)])
    assert not get_logged_actions(after)
    assert read_only.revoke_by_type(env).preview()["realm_grant"].rows.isEmpty()


def test_narrower_match_mode_and_policy_revoke_fewer_grants(spark, environment):
    env = environment(
        {"policy": ReadOnlyPolicy((), ("Owner", "Typo"), ("site.upd",))},
        **PLATFORM_ROWS,
    )
    changes = read_only.revoke_by_id(env, ids(spark, "a1"), MatchMode.EXACT).preview()
    assert bag(changes["realm_grant"].rows) == bag([(A1, OWNER, MANAGE)] * 2)


def test_restore_by_id_inserts_each_missing_grant_once(spark, environment):
    live_grants = [(A1, OWNER, MANAGE)] * 2
    env = environment(
        **PLATFORM_ROWS | {"realm_grant": live_grants},
        grants_1=[*GRANTS, (A1, None, WRITE)],
    )

    for _ in range(2):
        after = (
            read_only.restore_by_id(env, ids(spark, "a1", "a1"), "grants_1").run().after
        )
        assert bag(after["realm_grant"]) == bag(
            [*live_grants, (A1, MEMBER, WRITE), *writes(A10)]
        )

    assert get_logged_actions(after) == bag([(RUN_TIME, "a1", "READ_ONLY_RESTORE")] * 4)
    restore_with_duplicates = grants.restore(
        after, env.policy, ids(spark, "a1"), MatchMode.EXACT, "grants_1", False
    )
    assert bag(restore_with_duplicates.rows) == bag(writes(A1, A1))


def test_batch_restore_skips_unknown_sites_and_writes_no_log(environment, text_file):
    settings = {"restore_file": text_file("b1\n1\n"), "snapshot": "grants_1"}
    env = environment(settings, **PLATFORM_ROWS | {"realm_grant": []}, grants_1=GRANTS)
    after = read_only.restore_batch(env).run().after
    assert bag(after["realm_grant"]) == bag(writes(B1))
    assert not get_logged_actions(after)


@pytest.mark.parametrize("snapshot", [None, "grants_2", "realm_grant"])
@pytest.mark.parametrize("restore", [read_only.restore_by_id, read_only.restore_batch])
def test_restore_rejects_missing_or_invalid_snapshot(
    spark, environment, restore, snapshot
):
    env = environment(**PLATFORM_ROWS, grants_1=GRANTS)
    with pytest.raises(ConfigError, match="snapshot"):
        restore(env, ids(spark, "a1"), snapshot).run()
    assert not Path(env.config.output).exists()


def test_log_targets_appends_to_configured_table_on_each_run(spark, environment):
    env = environment({"action_log_table": "test_log"}, **PLATFORM_ROWS)
    assert env.action_log().isEmpty()
    for _ in range(2):
        after = read_only.log_targets(env, ids(spark, "a1", "a10")).run().after
    assert get_logged_actions(after, "test_log") == bag(
        [(RUN_TIME, "b1", "READ_ONLY_UPDATE")] * 2
    )
    assert env.action_log().columns == after["action_log"].columns
    assert not get_logged_actions(after)


@pytest.mark.parametrize("failing_step", [read_only.PREPARED, read_only.FINISHED])
def test_logged_revoke_recovers_from_crash(spark, environment, failing_step):
    env = environment(**PLATFORM_ROWS)

    def crash_hook(step):
        if step == failing_step:
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        read_only.run_logged_revoke(env, "spring", ids(spark, "b1"), crash_hook)
    assert (get_logged_actions(env.tables()), bag(env.tables()["realm_grant"])) == (
        bag([]),
        bag(GRANTS),
    )

    retry_env = Environment(
        spark, replace(env.config, run_time=RUN_TIME + timedelta(1)), env.base
    )
    for _ in range(2):
        after = read_only.run_logged_revoke(retry_env, "spring", ids(spark, "b1"))
        (snapshot,) = grants.list_snapshot_names(after)
        assert bag(after[snapshot]) == bag(GRANTS)
        assert bag(after["action_log"].select("site_id")) == bag(["a1", "a10"])
        assert bag(after["realm_grant"]) == bag([*UNAFFECTED_GRANTS, *writes(B1)])


@pytest.fixture
def batch_settings(text_file):
    return {
        "exempt_file": text_file("# spared\nb1\n", "exempt.txt"),
        "restore_file": text_file("", "restore.txt"),
        "snapshot": "grants_1",
    }


def test_batch_tasks_write_separate_directories_and_archive_inputs(
    spark, environment, batch_settings
):
    env = environment(batch_settings, **PLATFORM_ROWS, grants_1=GRANTS)

    counts = {
        row.task: row.row_count for row in batch_tasks.run_tasks(env, "ALL").collect()
    }

    tasks_dir = Path(env.config.output, "tasks")
    names = [*batch_tasks.TASKS, "configuration"]
    assert {path.name for path in tasks_dir.iterdir()} == {
        f"{n}.2024-02-01-08-05" for n in names
    }
    assert [counts[task] for task in batch_tasks.TASKS] == [2, 8, 0, 0, 2, 2, 2]
    assert env.tables().number == 0
    saved_config = Config.load(
        spark, str(tasks_dir / "configuration.2024-02-01-08-05/ALL/config.json")
    )
    assert bag(spark.read.text(saved_config.exempt_file)) == bag(["# spared", "b1"])


@pytest.mark.parametrize(
    ("task", "mistake", "error"),
    [
        ("READ_ONLY_DROP", {}, ConfigError),
        ("READ_ONLY_RESTORE_LIST", {"snapshot": None}, ConfigError),
        ("ALL", {"snapshot": "grants_2"}, ConfigError),
        ("READ_ONLY_LIST", {"exempt_file": "/no/such/list"}, FileNotFoundError),
        ("READ_ONLY_LIST", {"restore_file": "/no/such/list"}, FileNotFoundError),
    ],
)
def test_batch_tasks_validate_inputs_before_writing(
    environment, batch_settings, task, mistake, error
):
    env = environment(batch_settings | mistake, **PLATFORM_ROWS, grants_1=GRANTS)
    with pytest.raises(error):
        batch_tasks.run_tasks(env, task)
    assert not Path(env.config.output).exists()


def test_batch_tasks_fail_on_missing_config_file(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        batch_tasks.run_from_file(spark, "ALL", str(tmp_path / "missing.yaml"))


def test_lock_collateral_excludes_requested_realms(spark, environment):
    env = environment(
        realm=[(1, "/site/a1"), (2, "/site/a10"), (3, "/site/a11")],
        realm_grant=[(key, OWNER, WRITE) for key in (1, 2, 3)],
    )
    collateral_df = access.lock_collateral(
        env.tables(), env.policy, ids(spark, "a1", "a10")
    )
    assert bag(collateral_df) == bag([("a1", "/site/a11", 1)])
