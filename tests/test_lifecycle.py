from datetime import datetime

import pytest

from sitesunset.operators import inventory, lifecycle
from tests.support import OWNER, bag

MARCH, APRIL, MAY = (datetime(2023, month, 1) for month in (3, 4, 5))
OVERHEAD_BYTES = lifecycle.SITE_OVERHEAD_BYTES


def projects(*site_ids):
    return [(site_id, "Title", "project") for site_id in site_ids]


def make_attempt(site_id, record_time, status="ok"):
    return {"site_id": site_id, "record_time": record_time, "status": status}


@pytest.mark.parametrize(
    ("waves", "expected"),
    [
        (1, dict.fromkeys("abcde", (1, False))),
        (
            3,
            {
                "a": (1, False),
                "b": (1, False),
                "c": (2, False),
                "d": (2, False),
                "e": (3, True),
            },
        ),
        (
            4,
            {
                "a": (1, False),
                "b": (2, False),
                "c": (3, True),
                "d": (3, True),
                "e": (4, True),
            },
        ),
    ],
)
def test_waves_keep_groups_together_and_isolate_oversized_groups(
    tables, waves, expected
):
    platform = tables(
        site=projects(*"abcde", "moved"),
        realm=[(1, "/site/c"), (2, "/site/d"), (3, "/site/moved"), (4, "/site/a")],
        realm_member=[
            (key, user, OWNER, "1") for key, user in zip([1, 2, 3, 3, 4], "xxxyy")
        ],
        site_resource=[(1, "e", None, 5 * OVERHEAD_BYTES), (2, "a", None, None)],
        migration=[make_attempt("moved", MARCH), make_attempt("b", MARCH, "failed")],
    )
    plan = lifecycle.plan_waves(platform, waves).collect()
    assert {row.site_id: (row.wave, row.oversized) for row in plan} == expected


def test_manager_with_many_sites_is_assigned_a_single_wave(tables):
    platform = tables(
        site=projects(*(f"s{key}" for key in range(300))),
        realm=[(key, f"/site/s{key}") for key in range(300)],
        realm_member=[(key, f"u{max(key, 99)}", OWNER, "1") for key in range(300)],
    )
    wave_sizes = bag(lifecycle.plan_waves(platform, 11).select("wave", "oversized"))
    assert wave_sizes == {(wave, False): 20 for wave in range(1, 11)} | {
        (11, True): 100
    }


def test_flags_purge_without_prior_migration_or_delete_request(tables):
    purged_sites = ["moved", "asked", "moved_late", "unasked", "undone"]
    log_rows = [(1, APRIL, site, "DELETE_MEMBERS") for site in purged_sites]
    platform = tables(
        site=projects(*purged_sites),
        migration=[
            make_attempt("moved", APRIL),
            make_attempt("moved_late", MAY),
            make_attempt("undone", None),
        ],
        delete_choice=[(1, "asked", "ann", MARCH)],
        action_log=[*log_rows, (2, APRIL, "undone", "UNDELETE_MEMBERS")],
    )

    stages_df = lifecycle.retirement_stages(platform, platform["action_log"])

    assert bag(stages_df.where("purged_too_early").select("site_id")) == bag(
        ["moved_late", "unasked"]
    )
    assert bag(stages_df.select("stage")) == bag(["purged"] * 4 + ["migrated"])


def test_reports_only_content_added_after_last_successful_migration(tables):
    platform = tables(
        site=projects("a1"),
        migration=[
            make_attempt("a1", MARCH),
            make_attempt("a1", APRIL),
            make_attempt("a1", MAY, "failed"),
        ],
        site_resource=[
            (1, "a1", APRIL, 1),
            (2, "a1", MAY, 20),
            (3, "a1", MAY),
            (4, "a1", None, 4),
        ],
        site_message=[(5, "a1", MAY), (6, "other", MAY)],
    )
    added_df = lifecycle.content_added_since_migration(platform)
    assert bag(added_df) == bag([("a1", APRIL, 2, 20, 1, MAY)])


def test_shared_alias_is_assigned_to_existing_site_with_most_messages(tables):
    platform = tables(
        site=projects("a1", "b1", "c1"),
        site_alias=[
            ("a1", "lab"),
            ("b1", "Lab"),
            ("b1", "LAB"),
            ("c1", "lab"),
            ("gone", "lab"),
        ],
        site_message=[(1, site) for site in ("b1", "c1", "gone", "gone")],
    )
    assert bag(inventory.assign_mail_aliases(platform)) == bag(
        [
            ("lab", "a1", 0, 3, False),
            ("lab", "b1", 1, 3, True),
            ("lab", "c1", 1, 3, False),
        ]
    )
