"""Tests for the membership health check. All responses and login names are synthetic."""

import os
from datetime import UTC
from pathlib import Path

from sitesunset.operators import health
from sitesunset.plans import repairs
from sitesunset.queries.health import classify_responses, group_unknown_errors
from sitesunset.sources.reports import read_tsv
from tests.support import RUN_TIME, bag, ids


def response(body, status, site="a1"):
    return f"{body}\n{status} https://app.example.org/direct/site/{site}/memberships.json\n"


def make_numbered_rows(*payloads):
    return [(row_id, RUN_TIME, payload) for row_id, payload in enumerate(payloads)]


def read_lines_in_order(directory):
    part_files = sorted(Path(directory).glob("part-*"))
    return [line for part_file in part_files for line in part_file.read_text().split()]


def test_check_log_round_trips_tabs_quotes_and_line_breaks(spark, environment):
    special_chars_payload = response('field\t"limit"\r\nis \\ wrong ', "500")
    payloads = [
        response("eid=id=ann", "200"),
        response("eid=id=ann", "501"),
        response("no id (o'neil) found", "400"),
        special_chars_payload,
        None,
    ]
    env = environment(response=make_numbered_rows(*payloads))

    repairs.write_check_log(env)

    path = f"{env.config.output}/reports/membership_check.2024-02-01-08-05"
    assert bag(read_tsv(spark, path, health.CHECK_LOG_SCHEMA)) == bag(
        [
            ("a1", "200", "ok"),
            ("a1", "501", "unknown site"),
            ("a1", "400", "repairable: remove o'neil"),
            ("a1", "500", f"unknown error: {special_chars_payload}"),
            (None, None, "unknown error"),
        ]
    )


def test_loads_responses_from_directory(environment, tmp_path):
    capture_dir = tmp_path / "captured" / "night 1"
    capture_dir.mkdir(parents=True)
    for site, status in [("a1", "200"), ("b1", "400")]:
        (capture_dir / site).write_text(
            response("first line\neid=id=ann", status, site)
        )
        os.utime(capture_dir / site, (0, RUN_TIME.replace(tzinfo=UTC).timestamp()))

    classified_df = repairs.load_classified_responses(
        environment(), str(capture_dir.parent)
    )

    assert bag(classified_df.select("site_id", "outcome", "received_at")) == bag(
        [("a1", "ok", RUN_TIME), ("b1", "repairable", RUN_TIME)]
    )


def test_repair_lists_are_sorted_and_deduplicated(environment):
    eid_site_pairs = [("zed", "b1"), ("Ann", "b1"), ("ann", "a1"), ("zed", "B1")]
    payloads = [response(f"eid=id={eid}", "400", site) for eid, site in eid_site_pairs]
    env = environment(
        response=make_numbered_rows(
            *payloads, "eid=id=cut", response("eid=id=fine", "200")
        )
    )

    repairs.write_repair_lists(env)

    assert read_lines_in_order(env.report_path("repair_sites")) == ["B1", "a1", "b1"]
    assert read_lines_in_order(env.report_path("repair_users")) == [
        "Ann",
        "ann",
        "cut",
        "zed",
    ]


def test_repair_removes_users_from_all_realms_and_keeps_first_backup(environment):
    memberships = [(1, "u1"), (2, "u1"), (3, "twin"), (1, "u2"), (1, "u3")]
    platform_rows = {
        "user_id_map": [("u1", "ann"), ("twin", "ann"), ("u2", "bob"), ("u3", "Ann")],
        "realm_member": memberships,
    }

    for eid, remaining_users in [
        ("ann", ["u2", "u3"]),
        ("bob", ["u3"]),
        ("unmapped", ["u3"]),
    ]:
        env = environment(
            **platform_rows,
            response=make_numbered_rows(response(f"eid=id={eid}", "400")),
        )
        after = repairs.remove_unknown_members(env).run().after
        assert bag(after["realm_member"].select("user_id")) == bag(remaining_users)

    backup_df = after[repairs.MEMBER_BACKUP.name]
    assert bag(backup_df.select("realm_key", "user_id")) == bag(memberships)


def test_errors_are_grouped_by_cause(tables):
    def make_stack_trace(depth):
        return "Unhandled fault" + "".join(
            f"\n\tat Step{n}.run(line {n})" for n in range(depth)
        )

    groups = [
        [
            response(make_stack_trace(2), "500"),
            response(make_stack_trace(900), "500", "b2"),
        ],
        [response(make_stack_trace(900) + "\ncaused by a full disk", "500")],
        [
            response("Worker 7 ran out of memory in commons", "500", "commons"),
            response("Worker 91  ran out of memory in 1a-2b", "500", "1a-2b"),
        ],
        [
            response("no user id (zoé)", "400"),
            response("no user id (two words)", "500"),
        ],
        [
            response(f"relay said {code} http://relay/{code}", "502")
            for code in (404, 410)
        ],
        [response("", "000"), response("", "000", "b2")],
        [response("", "503")],
        ['{"members":[{"log', '{"members":[{"login":"ann"},'],
        [None, ""],
    ]
    payloads = [payload for group in groups for payload in group]
    classified_df = health.parse_responses(
        tables(response=make_numbered_rows(*payloads))["response"]
    )

    causes_df = health.group_errors_by_cause(classified_df)

    cause_by_payload = {
        payloads[row.text_id]: row.cause_id for row in causes_df.collect()
    }
    assert [
        len({cause_by_payload[payload] for payload in group}) for group in groups
    ] == [1] * len(groups)
    assert len(set(cause_by_payload.values())) == len(groups)
    summary_df = health.summarize_causes(causes_df).select(
        "failure", "statuses", "responses", "sites"
    )
    assert bag(
        [("unreadable_user", "400,500", 2, 1), ("server_fault", "502", 2, 1)]
    ) < bag(summary_df)


def test_error_groups_are_few_and_cover_all_errors(spark, sample_export):
    error_count = (
        classify_responses(spark, sample_export)
        .where("outcome = 'unknown_error'")
        .count()
    )
    groups = group_unknown_errors(spark, sample_export).collect()
    assert sum(group.responses for group in groups) == error_count
    assert len(groups) < error_count / 4
