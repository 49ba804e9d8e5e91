"""Tests for dormant site detection, change reviews, and deleting or reinstating retired sites."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from sitesunset.operators import lifecycle
from sitesunset.plans import reviews
from tests.support import GUEST, MEMBER, OWNER, READ, RUN_TIME, WRITE, bag, ids

MAY = datetime(2023, 5, 1)
JUNE = datetime(2023, 6, 1)
OWN, GROUP, WITH_GONE, LONGER, SHARED, EMBEDDED = range(6)
REALMS = [
    (OWN, "/site/a1"),
    (GROUP, "/site/a1/group/g"),
    (WITH_GONE, "/share/a1/with/gone/"),
    (LONGER, "/site/a10"),
    (SHARED, "/share/a1/with/a10"),
    (EMBEDDED, "/archive/copy-of-a1"),
]
PLATFORM_ROWS = {
    "site": [("a1", "Old", "project", 1, MAY), ("a10", "In use", "project", 1, MAY)],
    "realm": REALMS,
    "realm_grant": [
        (key, OWNER, function) for key, _ in REALMS for function in (READ, WRITE)
    ],
    "realm_member": [(key, "ann", OWNER, "1", "0") for key, _ in REALMS] * 2,
    "site_user": [("a1", "ann", -1), ("a10", "ann", -1)],
    "site_page": [(f"p-{site}", site, "Home", "0", 1, "0") for site in ("a1", "a10")],
    "site_tool": [
        (f"t-{site}", f"p-{site}", site, "lms.x", 0, "X", "") for site in ("a1", "a10")
    ],
    "tool_property": [(site, f"t-{site}", "height", "9", 0) for site in ("a1", "a10")],
    "delete_choice": [(1, "a1"), (2, "a1"), (3, "a10"), (4, "gone")],
}
PURGE_LOG_ROWS = [
    *((1, MAY, site, "DELETE_MEMBERS") for site in ("a1", "a1", "a10", "gone")),
    (2, JUNE, "a10", "UNDELETE_MEMBERS"),
]


def new_log_rows(tables):
    return bag(tables.appended("action_log").drop("record_id"))


def test_review_resolves_keys_counts_duplicates_and_leaves_tables_unchanged(
    spark, environment
):
    user_id = 'tab\t"quote"\n' + "x" * 300
    members = [
        (OWN, user_id, MEMBER),
        (OWN, "bob", 98),
        (OWN, "bob", None),
        (EMBEDDED, "bob", GUEST),
    ]
    env = environment(**{**PLATFORM_ROWS, "realm_member": members})

    report_df = reviews.write_review(env, "purge", ids(spark, "a1"), tsv=True)

    assert bag(report_df) == bag(
        [
            ("site", "unpublish", "a1", None, None, None, None, 1),
            ("site_user", "delete", "a1", None, "ann", None, None, 1),
            ("realm_member", "delete", None, "/site/a1", user_id, "Member", None, 1),
            ("realm_member", "delete", None, "/site/a1", "bob", None, None, 2),
        ]
    )
    assert reviews.write_review(env, "revoke", ids(spark)).isEmpty()
    assert Path(env.report_path("review_revoke")).exists() and env.tables().number == 0


def test_dormancy_is_measured_in_calendar_days_since_last_activity(tables):
    today = date(2024, 2, 1)
    cutoff = datetime(2023, 2, 1)
    before_cutoff = cutoff - timedelta(microseconds=1)
    platform = tables(
        site=[(site, None, "project") for site in ("over", "just", "arrived", "blank")]
        + [("new", None, "project", 1, cutoff), ("course", None, "course")],
        site_resource=[
            (1, "over", before_cutoff, 7, JUNE),
            (2, "over", before_cutoff, 7),
            (3, "new", before_cutoff),
        ],
        site_message=[(4, "just", cutoff), (5, "arrived", None, cutoff)],
        realm=[(1, "/site/over")],
        realm_member=[
            (1, "ann", OWNER, "1"),
            (1, "ann", GUEST, "1"),
            (1, "bob", OWNER, "0"),
        ],
    )

    assert bag(lifecycle.dormant_sites(platform, today).drop("title")) == bag(
        [("over", before_cutoff, 366, 14, 1), ("blank", None, None, 0, 0)]
    )
    assert lifecycle.dormant_sites(platform, today, days=364).count() == 5
