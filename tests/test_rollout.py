import re
from dataclasses import replace

from sitesunset.changes import Update
from sitesunset.operators.rollout import Tool
from sitesunset.plans import sites
from sitesunset.queries import rollout
from sitesunset.queries import trial
from tests.odd_export import write_export
from tests.support import bag, ids

TOOL = Tool("Move", "lms.iframe", "https://move.example.org/")
PLATFORM_ROWS = {
    "user_id_map": [("u1", "ann"), ("u2", "bob"), ("u3", "cy")],
    "site": [
        (site, "", "myworkspace") for site in ("~u1", "~ann", "~u2", "~u3", "~nobody")
    ],
    "site_page": [
        ("pilot", "~u2", "Move", "1", 5, "1"),
        ("untitled", "~u1", None, "0", 2, "0"),
    ],
}


def test_rollout_adds_cohort_pages_and_completes_all_partial_installs(
    spark, environment
):
    env = environment(**PLATFORM_ROWS)
    job = sites.roll_out(env, TOOL, ids(spark, "ann", "ann", "u3", column="eid"))

    after = job.run().after

    pages = after["site_page"]
    tools = after["site_tool"]
    assert bag(after.appended("site_page").drop("page_id")) == bag(
        (site, "Move", "0", 2, "0") for site in ("~u1", "~ann")
    )
    assert bag(tools.drop("tool_id", "page_id")) == bag(
        (site, "lms.iframe", 0, "Move", "0") for site in ("~u1", "~ann", "~u2")
    )
    key_cols = ["page_id", "site_id"]
    assert bag(tools.select(key_cols)) == bag(
        pages.where("title = 'Move'").select(key_cols)
    )
    assert bag(after["tool_property"].drop("prop_position")) == bag(
        (tool.site_id, tool.tool_id, "source", TOOL.url) for tool in tools.collect()
    )
    assert all(change.rows.isEmpty() for change in job.preview().values())


def test_rollout_does_not_reuse_id_of_renamed_page(environment):
    env = environment(**PLATFORM_ROWS)
    sites.roll_out(env, TOOL).run()
    with env.warehouse.transaction("rename") as transaction:
        pages = transaction.before["site_page"]
        renamed = pages.selectExpr("page_id", "'Mine' AS title")
        transaction.apply({"site_page": Update(pages, renamed, "page_id")})

    after = sites.roll_out(env, TOOL).run().after

    assert list(bag(after["site_page"].select("page_id")).values()) == [1] * 9
    assert list(bag(after["site_tool"].select("tool_id")).values()) == [1] * 8


def test_reported_additions_have_unique_ids_and_valid_foreign_keys(spark, odd_export):
    rows = rollout.roll_out_tool_all_users(spark, odd_export).collect()
    pages = {row.page_id: row.site_id for row in rows if row.added == "page"}
    tools = {row.tool_id: row.page_id for row in rows if row.added == "tool"}
    assert len(pages | tools) == sum(row.added != "property" for row in rows)
    assert all(re.fullmatch("[0-9A-F]{32}", new_id) for new_id in pages | tools)
    assert all(
        pages[row.page_id] == row.site_id for row in rows if row.page_ref == "new"
    )
    assert all(
        tools[row.tool_id] == row.page_id for row in rows if row.tool_ref == "new"
    )


def test_revert_skips_eid_workspaces_and_source_urls_without_trailing_slash(
    spark, environment
):
    env = environment(**PLATFORM_ROWS)
    sites.roll_out(env, replace(TOOL, url=TOOL.url.rstrip("/"))).run()

    after = sites.revert(env, TOOL, ids(spark, "ann", "u3", column="eid")).run().after

    assert bag(after["site_page"].select("site_id", "title")) == bag(
        [("~ann", "Move"), ("~u2", "Move"), ("~u1", None)]
    )
    assert bag(after["site_tool"].select("site_id")) == bag(["~ann", "~u2"])
    assert bag(after["tool_property"].select("site_id")) == bag(
        ["~u1", "~ann", "~u2", "~u3"]
    )


def test_reposition_does_not_cascade(environment):
    moves = [
        ("a", "Move", None, 2),
        ("a", "Home", 2, 3),
        ("a", "Files", 3, 3),
        ("a", None, 2, 2),
        ("b", "Home", 2, 2),
    ]
    pages = [
        (f"p{n}", site, title, "L", old, "P")
        for n, (site, title, old, _) in enumerate(moves)
    ]
    job = sites.reposition(environment(site_page=pages), "Move")

    after = job.run().after

    assert bag(after["site_page"]) == bag(
        (*p[:4], m[3], "P") for p, m in zip(pages, moves)
    )
    assert job.preview()["site_page"].rows.isEmpty()


def test_retypes_only_projects_whose_sole_tool_is_evaluation(environment):
    evaluation = "lms.rsf.evaluation"
    tools = {
        "one": [evaluation],
        "two": [evaluation] * 2,
        "mixed": [evaluation, None],
        "none": [],
    }
    env = environment(
        site=[(site, "Title", "project", 1) for site in tools]
        + [("course", None, "course")],
        site_tool=[
            {"site_id": site, "registration": registration}
            for site, registrations in (tools | {"course": [evaluation]}).items()
            for registration in registrations
        ],
    )
    job = sites.retype_single_tool_sites(env)

    result = job.run()

    changed = bag(result.after["site"]) - bag(result.before["site"])
    assert changed == bag([("one", "Title", "evaluation", 1, None)])
    assert job.preview()["site"].rows.isEmpty()


def test_deduplication_keeps_working_install_and_its_first_link(spark, tmp_path):
    tool = trial.MIGRATION_TOOL
    first = ("source", f"{tool.url}/z")
    later = ("source", f"{tool.url}/a")
    other = ("height", "9")

    def make_tool_row(tool_id, page_id, *properties, site="~a"):
        return (
            tool_id,
            page_id,
            site,
            tool.registration,
            0,
            tool.title,
            None,
            list(properties),
        )

    pages = {
        "p1": "~a",
        "p2": "~a",
        "p3": "~a",
        "q1": "~b",
        "q2": "~b",
        "r1": "c",
        "r2": "c",
    }
    export = write_export(
        tmp_path,
        site=[
            ("~a", "", "myworkspace"),
            ("~b", "", "myworkspace"),
            ("c", "", "project"),
        ],
        site_page=[(page, site, tool.title) for page, site in pages.items()],
        site_tool=[
            make_tool_row("t1", "lost", first, other),
            make_tool_row("t2", "p1"),
            make_tool_row("t3", "p2", other, first, later, first),
            make_tool_row("t4", "r1", first, first, site="c"),
            ("t5", "p3", "~a", "lms.chat"),
        ],
    )
    env = trial.environment(spark, export)
    job = sites.remove_double_installs(env, tool)

    result = job.run()

    pages = [("page", "~a", "p1", 0), ("page", "~b", "q2", 0)]
    tools = [("tool", "~a", "t1", 2), ("tool", "~a", "t2", 0), ("links", "~a", "t3", 2)]
    assert bag(job.summary(env, result)) == bag(pages + tools)
    assert bag(result.after["site_page"].select("page_id")) == bag(
        ["p2", "p3", "q1", "r1", "r2"]
    )
    assert bag(result.after["site_tool"].select("tool_id")) == bag(["t3", "t4", "t5"])
    properties = result.after["tool_property"].select(
        "tool_id", "prop_name", "prop_value"
    )
    assert bag(properties) == bag(
        [("t3", *other), ("t3", *first), *[("t4", *first)] * 2]
    )
    assert job.summary(env, job.run()).isEmpty()
