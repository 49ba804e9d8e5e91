import pytest

from sitesunset.operators import memberships
from sitesunset.sources.schemas import ARCHIVES
from tests.support import (
    MEMBER,
    OWNER,
    RUN_TIME,
    SimulatedCrash,
    bag,
    foreseen,
    ids,
)

A1, A1_GROUP, A10, A1_USER, B1 = range(5)
PURGED_USERS = [("a1", "ann", -1), ("a1", "ann", -1), ("a1", "lost", None)]
PURGED_MEMBERS = [
    (A1, "ann", OWNER, "1", "0"),
    (A1, "bob", MEMBER, "0", None),
    (A1, "lost", MEMBER, "Y", "1"),
    (A1_GROUP, "ann", None, "1", "0"),
    (A10, "bob", OWNER, "1", "0"),
]
OTHER_USERS = [("a10", "bob", -1), ("b1", "ann", 1)]
OTHER_MEMBERS = [(A1_USER, "ann", OWNER, "1", "0"), (B1, "ann", MEMBER, "1", "0")]
PLATFORM_ROWS = {
    "site": [(site, "Title", "project", 1) for site in ("a1", "a10", "b1")],
    "realm": list(
        enumerate(["/site/a1", "/site/a1/group/g", "/site/a10", "/user/a1", "/site/b1"])
    ),
    "user_id_map": [("ann", "ann.eid"), ("bob", "bob.eid")],
    "site_user": PURGED_USERS + OTHER_USERS,
    "realm_member": PURGED_MEMBERS + OTHER_MEMBERS,
}
PURGE_TABLES = ("action_log", "site", "site_user", "realm_member", *ARCHIVES)


def published(tables):
    return bag(tables["site"].where("published = 1").select("site_id"))


def test_restore_deduplicates_to_minimum_value_and_skips_existing_rows(
    spark, environment
):
    archive_rows = [
        ("b1", "ann", -1),
        ("b1", "cy", None),
        ("b1", "cy", 1),
        ("b1", "cy", 0),
        ("b1",),
    ]
    env = environment(**PLATFORM_ROWS, archive_site_user=archive_rows)

    def get_inserted_rows(**options):
        changes = memberships.restore(
            env.tables(), ids(spark, "b1"), env.log, **options
        )
        return bag(changes["site_user"].rows)

    assert get_inserted_rows() == bag([("b1", "cy", 0)])
    assert get_inserted_rows(skip_existing=False) == bag(archive_rows[:-1])


def make_crash_hook(failing_chunk):
    def crash_hook(chunk):
        if chunk == failing_chunk:
            raise SimulatedCrash

    return crash_hook


def test_purge_compliance_flags_remaining_group_member(tables):
    platform = tables(
        realm=PLATFORM_ROWS["realm"],
        realm_member=[(A1_GROUP, "ann"), (A10, "bob"), (A1_USER, "ann")],
        action_log=[
            {"action_time": RUN_TIME, "site_id": "a1", "action_taken": "DELETE_MEMBERS"}
        ],
    )
    compliance_df = memberships.purge_compliance(platform, platform["action_log"])
    assert bag(compliance_df.select("site_id", "member_rows", "is_clean")) == bag(
        [("a1", 1, False)]
    )
