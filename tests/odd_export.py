"""Generate a small export with a high density of edge cases.

All names, responses and malformed texts are synthetic. Values are drawn from small pools to
produce IDs that are substrings of each other, tied timestamps, duplicate rows and orphaned keys.
"""

import random
from datetime import datetime, timedelta
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

from sitesunset.sources.export import FILE_SCHEMAS
from sitesunset.sources.schemas import SCHEMAS
from tests.support import EXPORT_FILES, arrow_schema, arrow_table

PROPERTIES_TYPE = pa.list_(
    pa.struct({"prop_name": pa.string(), "prop_value": pa.string()})
)

TERMS = {
    "role": ["Owner", "Member", "maintain", "Instructor", "owner", "Guest"],
    "function": ["content.new", "site.upd", "annc.new", "content.read", "Content.New"],
    "policy_type": ["project", "specialized_projects", "course"],
    "policy_role": ["Owner", "Member", "maintain", "Librarian"],
    "policy_function": ["content.new", "site.upd", "annc.new", "mail.new"],
}
ROLES = [1, 1, 2, 2, 3, 4, 5, 6, 7, -3]
FUNCTIONS = [7, 8, 9, 10, 11, 1, -64, 2**40]
USERS = {f"u{n}": f"e{n}" for n in range(12)} | {
    "old": "old",
    "twin1": "shared",
    "twin2": "shared",
    "e1": "u2",
    "quoted": "o'hara@example.org",
    "é" * 100: "E1",
    "": "",
}
SITES = [
    *map("".join, product("abA", ["1", "10", "2", "_", "%"], ["", "x"])),
    *[
        "",
        "0",
        "a",
        "old-a1",
        " a1",
        "a1 ",
        "a1/group",
        "#a1",
        "a1,x",
        "é1",
        "😀1",
        "\uffff1",
    ],
    *["s" * 100, "site/b1"],
]
WORKSPACES = sorted(
    {f"~{name}" for pair in USERS.items() for name in pair} | {"~nobody"}
)
SITE_TYPES = ["project"] * 4 + [
    "specialized_projects",
    "course",
    "Project",
    "course ",
    "",
    None,
]
REALM_NAMES = [
    "/site/{}/group/g",
    "/user/{}",
    "/content/{}/",
    "/archive/copy-of-{}",
    "éééééé{}",
]
REGISTRATIONS = ["lms.iframe"] * 4 + [
    "lms.iframe.site",
    "lms.rsf.evaluation",
    "osp.x",
    "",
    None,
]
TITLES = ["Migration"] * 4 + ["migration", "Old Migration", "Home", "", None]
URLS = [f"https://tool.example.org{suffix}" for suffix in ("", "/", "/x", ".evil")] + [
    "x",
    None,
]
FLAG_VALUES = ["1"] * 8 + ["0", "2", " ", "", None]
ACTIONS = [
    "READ_ONLY_UPDATE",
    "READ_ONLY_RESTORE",
    "DELETE_MEMBERS",
    "UNDELETE_MEMBERS",
] * 3
EDGE_CASE_TEXTS = ["", 'tab\t"quote"\r\nbreak', "\\N", "x" * 100, None]
LIST_NAMES = ["purge", "undo", "verify", "lock", "unlock", "exempt", "restore", "check"]
LINE_TEMPLATES = ["{}"] * 8 + [
    "{}\r",
    "{}\r\r",
    "\v{}\f",
    " {}",
    "{} note",
    "{}\tx",
    "#{}",
    " # {}",
    " ",
]
BODY_TEMPLATES = [
    '{{"members": []}}',
    "no account for eid=id={eid} here",
    "eid=id={eid}::site:{site} and id (other)",
    "no user has the id ({eid})",
    "eid=id=::site:x, id ({eid})",
    "relay said 404\vhttp://relay.example.net/site/x/memberships.json\n",
]
MEMBER_TEMPLATES = [
    *['{{"login": "{eid}", "role": "{role}"}}'] * 8,
    '{{"role": "{role}", "since": {{"login": "x"}}, "login": "\\u00651"}}',
    '{{"login": " {eid}", "role": ""}}',
    *[
        '{{"login": 5, "role": "{role}"}}',
        '{{"login": "{eid}", "role": null}}',
        '"{eid}"',
        "[]",
    ],
]
MEMBER_LIST_TEMPLATES = [
    *['{{"members": [{}]}}'] * 6,
    '\n {{"total": 1.5,\r\n"members": [{}]}}\n',
    *[
        '{{"members": [{}]}} or so',
        '{{"members": [{}]}}, {{}}',
        '[{{"members": [{}]}}]',
    ],
    *[
        '{{"Members": [{}]}}',
        "{{'members': [{}]}}",
        '{{"members": [{}',
        '{{"members": "none"}}',
    ],
]
LINE_ENDINGS = ["\n"] * 4 + ["", "\r\n", "x"]

# START falls in New York's DST gap. The offsets exercise the 30-minute and 30-day boundaries.
START = datetime(2023, 3, 12, 2, 15)
TIMES = [
    START + timedelta(days=days, minutes=minutes, microseconds=micros)
    for days, minutes, micros in [
        *product([0, 30, 210], [0, 30, 90, 120], [0]),
        *[
            (0, 60, 1),
            (30, 0, 1),
            (30, 150, 999_999),
            (-30, 0, 0),
            (-20_000, 0, 500_000),
        ],
    ]
]


def make_export_table(name, rows):
    """Build an Arrow table from the rows, using the schema of the named export file."""
    if name == "site_tool":
        schema = arrow_schema(SCHEMAS[name]).append(
            pa.field("tool_properties", PROPERTIES_TYPE)
        )
    else:
        schema = arrow_schema(FILE_SCHEMAS.get(name) or SCHEMAS[name])
    return arrow_table(schema, rows)


def write_export(export_dir, **rows):
    """Write all export files as Parquet. Files with no rows provided are written empty."""
    for name in EXPORT_FILES:
        pq.write_table(
            make_export_table(name, rows.get(name, [])), export_dir / f"{name}.parquet"
        )
    return str(export_dir)


def write_edge_case_export(export_dir, seed=1):
    rng = random.Random(seed)
    pick = rng.choice
    sites = [*SITES, "gone"]
    users = [*USERS, "unmapped"]
    times = [*TIMES, None]

    realm_names = {f"/site/{site}" for site in sites if rng.random() < 0.9}
    realm_names |= {pick(REALM_NAMES).format(pick(sites)) for _ in range(60)} | {
        "",
        "/site",
    }
    realms = list(enumerate(sorted(realm_names), start=-2))
    realm_keys = [key for key, _ in realms] + [999]

    def make_grant():
        return pick(realm_keys), pick(ROLES), pick(FUNCTIONS)

    def make_member():
        return (
            pick(realm_keys),
            pick(users),
            pick([*ROLES, None]),
            pick(FLAG_VALUES),
            pick(FLAG_VALUES),
        )

    def make_site_user():
        return (
            pick(sites),
            pick(users[: pick([6, 7, len(users)])]),
            pick([-1, 0, 1, None]),
        )

    def make_archive_row(name, table_name, make_row):
        row = dict(zip(arrow_schema(SCHEMAS[table_name]).names, make_row()))
        return {"archive_name": name} | {
            c: v for c, v in row.items() if rng.random() < 0.95
        }

    def make_properties():
        count = pick([0, 1, 1, 3])
        return pick(
            [None, *[[(pick(["source"] * 3 + [None]), pick(URLS))] * count] * 4]
        )

    def make_site_record(record_id):
        kind = pick(
            ["action"] * 3
            + ["migration", "resource"] * 2
            + ["alias", "message", "other"]
        )
        kind = "delete_choice" if record_id % 20 == 0 else kind
        site = pick(
            ["a1", pick(sites), pick(sites + [None] * (kind != "delete_choice"))]
        )
        detail_values = (
            pick(ACTIONS + EDGE_CASE_TEXTS),
            pick(["Wave 1", "Retry of Wave 12", "wave 1", "Wave_1", None]),
            pick(["ok", "failed", "failed", "OK", "running", None]),
            pick([*USERS.values(), "stranger", None]),
            pick(["a", "Z", "😀", "\uffff", None]),
            pick([0, 1, 500, 2**33, None]),
        )
        return record_id, kind, site, pick(times), pick(TIMES[:12]), *detail_values

    def make_response():
        site = pick(sites)
        eid = pick(["e1", "e2", "shared", "o'hara@example.org", "é", "stranger"])
        status = pick(["200", "400", "400", "500", "501", "000"])
        url = f"https://app.example.org/direct/site/{site}/memberships.json"
        text = f"{pick(BODY_TEMPLATES).format(eid=eid, site=site)}\n{status} {url}{pick(LINE_ENDINGS)}"
        return pick([text] * 8 + [text[: rng.randrange(len(text))], None])

    def make_member_list():
        eids = [*USERS.values(), "stranger"]
        roles = TERMS["role"]
        members = [
            pick(MEMBER_TEMPLATES).format(eid=pick(eids), role=pick(roles))
            for _ in range(9)
        ]
        url = f"https://app.example.org/direct/site/{pick(sites[::3])}/memberships.json"
        body = pick(MEMBER_LIST_TEMPLATES).format(", ".join(members + members[:2]))
        return (
            "response",
            pick(TIMES),
            f"{body}\n200 {url}{pick(LINE_ENDINGS)}{pick(LINE_ENDINGS)}",
        )

    page_sites = WORKSPACES * 2 + sites
    pages = [
        (
            f"p{n}",
            pick(page_sites),
            pick(TITLES),
            "0",
            pick([1, 2, 2, 3, None]),
            pick(FLAG_VALUES),
        )
        for n in range(120)
    ]
    page_keys = [page[:2] for page in pages] + [("lost", site) for site in sites]
    tools = [
        (
            f"t{n}",
            *pick(page_keys),
            pick(REGISTRATIONS),
            0,
            pick(TITLES),
            None,
            make_properties(),
        )
        for n in range(150)
    ]
    lines = [
        (name, pick(LINE_TEMPLATES).format(pick(sites)))
        for name in LIST_NAMES
        for _ in range(12)
    ]
    lines += [(name, None) for name in LIST_NAMES]
    lines += [("cohort", pick([*users, *USERS.values(), None])) for _ in range(25)]
    lines += [("capped", pick([*users, "nobody", None])) for _ in range(12)]
    lines += [("response", make_response()) for _ in range(150)]
    terms = [(kind, name) for kind, names in TERMS.items() for name in names]
    site_types = {site: pick(SITE_TYPES) for site in SITES}
    site_types |= {
        site: pick(["myworkspace"] * 5 + ["project", None]) for site in WORKSPACES
    }

    return write_export(
        export_dir,
        site=[
            (
                site,
                pick(TITLES + EDGE_CASE_TEXTS),
                site_type,
                pick([1, 1, 0, None]),
                pick(times),
            )
            for site, site_type in site_types.items()
        ],
        site_user=[make_site_user() for _ in range(500)],
        site_page=pages,
        site_tool=tools,
        user_id_map=list(USERS.items()),
        realm=realms,
        auth_term=[(key, *term) for key, term in enumerate(terms, start=1)],
        realm_grant=[make_grant() for _ in range(1500)],
        realm_member=[make_member() for _ in range(1000)],
        archive_row=[
            *(
                make_archive_row("grants_23030108", "realm_grant", make_grant)
                for _ in range(1500)
            ),
            *(
                make_archive_row("grants_20210601", "realm_grant", make_grant)
                for _ in range(1000)
            ),
            *(
                make_archive_row("grantsX1", "realm_grant", make_grant)
                for _ in range(50)
            ),
            *(
                make_archive_row("site_user", "site_user", make_site_user)
                for _ in range(600)
            ),
            *(
                make_archive_row("realm_member", "realm_member", make_member)
                for _ in range(1500)
            ),
        ],
        site_record=[
            make_site_record(record_id) for record_id in rng.sample(range(900), 900)
        ],
        raw_text=[
            *((n, name, pick(TIMES), line) for n, (name, line) in enumerate(lines)),
            *((-n, *make_member_list()) for n in range(1, 120)),
        ],
    )
