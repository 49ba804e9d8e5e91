import json
from pathlib import Path

import pytest

from sitesunset import cli
from sitesunset.plans.report_catalog import REPORTS
from tests.support import bag, ids

TOOL_ARGS = "--title Move --registration lms.iframe --url https://move.example.org/"
COMMANDS = [
    "revoke {list} --match exact --dry-run",
    "restore {list} --snapshot grants_20210601 --dry-run",
    "revoke-by-type --dry-run",
    "restore-batch --dry-run",
    "log-targets",
    "purge {list} --dry-run",
    "undo-purge {list} --dry-run",
    "cap {list} --keep 3 --dry-run",
    "resync-site-users --dry-run",
    "remove-unknown-members --dry-run",
    "remove-unknown-members; undo-repair {list}",
    "retire; delete-retired",
    "reinstate {list} --snapshot grants_20210601",
    "review purge {list} --tsv",
    f"remove-doubles {TOOL_ARGS} --dry-run",
    "retype --to-type questionnaire --dry-run",
    f"roll-out {TOOL_ARGS} --cohort {{list}} --dry-run",
    f"revert {TOOL_ARGS} {{list}} --dry-run",
    "reposition Migration --position 1 --dry-run",
    "logged-revoke spring-2024",
    "purge-in-portions spring-2024 {list} --portions 1; purge-progress spring-2024",
    "purge-in-portions spring-2024 {list} --portions 1; purge-withdraw spring-2024 {list}",
    "task ACTION_LOG_COUNT",
    "verify-purge {list}",
    "check-log",
    "repair-lists",
    "check-coverage {list}",
    "purge-collateral {list}",
    "lock-collateral {list}",
    "undo-readiness {list}",
    f"find-installs {TOOL_ARGS}",
    f"rollout-coverage {TOOL_ARGS}",
    "position-clashes Migration",
    "create-history --replace",
    "compact-archives",
    "log-targets; compact-table action_log",
    "export-log",
    "log-targets; export-table action_log; export-table action_log --version 0",
    "merge-migrations {export}/site_record.parquet",
    "inventory --tsv",
    "flag-coverage",
    "dormant-sites --days 30 --tsv",
    "rosters",
    "migration-status Wave",
    "plan-waves --waves 3 --tsv",
    "report site_footprint_rollup",
    "backfill site_status; stream-result site_status; stream-result admin_runs",
    "follow site_status {export}/site_record.*",
]


@pytest.fixture
def run(spark, odd_export, tmp_path, text_file, capsys):
    """Return a function that runs a command on `odd_export` and returns (exit code, output)."""
    list_path = text_file("a1\n")
    settings = {
        "environments": {
            "qa": {"export": odd_export, "output": str(tmp_path / "output")}
        },
        "exempt_file": list_path,
        "restore_file": list_path,
        "snapshot": "grants_23030108",
        "tool_families": {"wiki": "", "own_tool": "none.such"},
    }
    config_path = text_file(json.dumps(settings), "config.json")

    def run_command(command):
        args = command.format(list=list_path, export=odd_export).split()
        exit_code = cli.main(["--config", config_path, "--environment", "qa", *args])
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_every_command_has_a_test_case():
    tested_commands = {
        step.split()[0] for command in COMMANDS for step in command.split(";")
    }
    assert tested_commands == {*cli.JOBS, *cli.OTHER_COMMANDS}


@pytest.mark.parametrize("command", COMMANDS)
def test_command_succeeds_and_dry_run_commits_nothing(run, tmp_path, command):
    for step in command.split(";"):
        exit_code, output = run(step)
        assert exit_code == 0 and output
    assert not ("--dry-run" in command and (tmp_path / "output" / "warehouse").exists())


@pytest.mark.parametrize("name", REPORTS)
def test_report_is_written_to_timestamped_directory(run, tmp_path, name):
    assert run(f"report {name}")[0] == 0
    assert list(
        Path(tmp_path, "output", "reports").glob(f"{name}.????-??-??-??-??/part-*")
    )


def test_help_lists_every_report_summary(capsys):
    with pytest.raises(SystemExit):
        cli.main(["report", "--help"])
    output = capsys.readouterr().out
    assert all(
        f"{name}: {report.summary}" in output for name, report in REPORTS.items()
    )


def test_warehouse_state_persists_across_commands(run):
    assert "site_user" in run("verify-purge {list}")[1]
    assert run("purge {list}") == (0, "the warehouse is at version 1\n")
    assert "site_user" not in run("verify-purge {list}")[1]
    assert run("undo-purge {list}") == (0, "the warehouse is at version 2\n")
    assert "site_user" in run("verify-purge {list}")[1]


def test_dry_run_with_control_table_writes_untruncated_output(spark, run, tmp_path):
    site_ids = [f"{'long-' * 15}{number}" for number in range(25)]
    ids(spark, *site_ids).createOrReplaceTempView("sites_to_purge")

    assert run("purge table:sites_to_purge --dry-run")[0] == 0

    (report_dir,) = tmp_path.glob("output/reports/dry_run_purge.*/action_log.append")
    assert bag(spark.read.parquet(str(report_dir)).select("site_id")) == bag(site_ids)


def test_verify_purge_writes_all_findings(spark, environment, tmp_path):
    site_ids = [f"s{number}" for number in range(25)]
    env = environment(site_user=[(site_id, "ann", 1) for site_id in site_ids])
    verify, _ = cli.OTHER_COMMANDS["verify-purge"]

    verify(env, ids(spark, *site_ids))

    (report_dir,) = tmp_path.glob("output/reports/verify_purge.*")
    assert bag(spark.read.parquet(str(report_dir))) == bag(
        ("site_user", s, s, 1) for s in site_ids
    )


def test_inventory_uses_configured_tool_families(spark, run, tmp_path):
    assert run("inventory")[0] == 0
    (report_dir,) = tmp_path.glob("output/reports/site_inventory.*")
    flags = set(bag(spark.read.parquet(str(report_dir)).select("wiki", "own_tool")))
    assert (True, False) in flags and flags <= {(True, False), (False, False)}


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("purge /no/such/list", "FileNotFoundError: /no/such/list"),
        ("cap {list} --keep -1", "cannot be negative"),
        ("export-table sites", "no table 'sites'"),
        ("plan-waves --waves 0", "at least one wave"),
        ("undo-repair {list}", "no repair has run"),
        ("purge {list} --on-database", "names no database"),
        ("follow site_status /no/such/inbox", "does not exist"),
        (
            "restore {list} --snapshot grants_1",
            "there are ['grants_20210601', 'grants_23030108']",
        ),
    ],
)
def test_invalid_input_exits_with_error_message(run, command, message):
    exit_code, output = run(command)
    assert exit_code == 1 and message in output
