"""Column expressions for parsing captured responses from the membership service.

A response is a body followed by the line `<status> <url>/site/<site_id>/memberships.json`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    schema_of_variant,
    split,
    struct,
    substring_index,
    transform,
    trim,
    try_parse_json,
    try_variant_get,
    when,
)

from sitesunset.functions.text import captured, null_if_empty

# Use the first status code that precedes a URL, and the site ID from the last membership URL.
# Locating the end first keeps matching linear, even for a long, truncated response.
UP_TO_LAST_URL_PATTERN = r"(?sdm)\A(.*)/memberships.json$"
STATUS_AND_SITE_PATTERN = r"(?s)\A(?>.*?(\d\d\d)\s+http).+/site/(.+)"

# The two error message formats that identify an unknown member, and the eid's optional site suffix.
EID_AFTER_LABEL_PATTERN = r"eid=id=([;:(),-@\w.']+)"
EID_IN_PARENS_PATTERN = r"id \(([\]&';:(),-@\w.]+)\)"
SITE_SUFFIX_PATTERN = r"::site.+$"

STATUS_LINE_PATTERN = r"(?:\A|\n)(\d\d\d) http[^\n]*/memberships\.json\s*\z"
END_OF_BODY_MARKER = "end of the body"

# (pattern, placeholder) pairs that mask the parts that vary between occurrences of the same error.
USER_PLACEHOLDER = "<user>"
MASKING_RULES = (
    (r"(?<=eid=id=)\S*+|(?<=\bid \()[^)\n]*+", USER_PLACEHOLDER),
    (r"https?://[^\s<>\"]++", "<url>"),
    (r"(?U)(?<![\w.'+-])[\w.'+-]++@[\w.-]++", "<address>"),
    (r"(?U)(?<![\w~-])\d++(?![\w-])", "<number>"),
    (r"(?U)(?<![\w~-])[\p{L}_~-]*+\d[\w-]*+", "<id>"),
    (r"[ \t]++", " "),
)


def truncate_at_last_url(payload: Column) -> Column:
    """Return the response through the site ID in its last membership URL; empty if incomplete."""
    return regexp_extract(payload, UP_TO_LAST_URL_PATTERN, 1)


def extract_captures(payload: Column, prefix: Column) -> Column:
    """Return a struct of the regex captures. `prefix` is `truncate_at_last_url(payload)`."""
    return struct(
        regexp_extract(prefix, STATUS_AND_SITE_PATTERN, 1).alias("status"),
        regexp_extract(prefix, STATUS_AND_SITE_PATTERN, 2).alias("site_id"),
        regexp_extract(payload, EID_AFTER_LABEL_PATTERN, 1).alias("after_label"),
        regexp_extract(payload, EID_IN_PARENS_PATTERN, 1).alias("in_brackets"),
    )


def parse_fields(captures: Column) -> dict[str, Column]:
    """Parse `status`, `site_id` and the first unknown member's `eid` from `extract_captures`.

    Missing fields are null. The status stays a string because `000` is a valid value.
    """
    raw_eid = coalesce(null_if_empty(captures["after_label"]), captures["in_brackets"])
    return {
        "status": null_if_empty(captures["status"]),
        "site_id": null_if_empty(captures["site_id"]),
        "eid": null_if_empty(regexp_replace(raw_eid, SITE_SUFFIX_PATTERN, "")),
    }


def extract_final_status(payload: Column) -> Column:
    """Extract the status code from the last line, ignoring any status codes in the body."""
    return captured(payload, STATUS_LINE_PATTERN)


def parse_members(payload: Column) -> Column:
    """Parse the member list into an array of (`login`, `role_name`) structs; null if there is none.

    The body is everything before the last non-empty line. It must be a single JSON object with a
    `members` array. Elements whose `login` or `role` is not a string are skipped.
    """
    trimmed = rtrim(payload, lit("\n"))
    body = left(trimmed, length(trimmed) - length(substring_index(trimmed, "\n", -1)))
    # Spark's parser ignores content after the first JSON value, so append a sentinel to detect it.
    parsed = try_parse_json(concat(lit("["), body, lit(f', "{END_OF_BODY_MARKER}"]')))

    def extract_members(values: Column) -> Column:
        is_single_value = (
            try_variant_get(values, "$[1]", "string") == END_OF_BODY_MARKER
        )
        return when(
            is_single_value, try_variant_get(values, "$[0].members", "array<variant>")
        )

    def get_string_field(member: Column, field: str) -> Column:
        value = try_variant_get(member, f"$.{field}", "variant")
        return when(schema_of_variant(value) == "STRING", value.cast("string"))

    def to_member_struct(member: Column) -> Column:
        login = get_string_field(member, "login")
        role = get_string_field(member, "role")
        return struct(login.alias("login"), role.alias("role_name"))

    members = transform(transform(array(parsed), extract_members)[0], to_member_struct)
    return F.filter(
        members, lambda m: m["login"].isNotNull() & m["role_name"].isNotNull()
    )


def extract_message_template(payload: Column, site_id: Column) -> Column:
    """Return the response body with its variable parts masked and its lines deduplicated.

    Deduplicating lines maps stack traces of different depths to the same template.
    """
    body = regexp_replace(payload, STATUS_LINE_PATTERN, "")
    escaped_site_id = regexp_replace(site_id, r"\W", r"\\$0")
    site_id_pattern = concat(lit(r"(?<!\w)"), escaped_site_id, lit(r"(?!\w)"))
    body = coalesce(regexp_replace(body, site_id_pattern, lit("<id>")), body)
    for pattern, placeholder in MASKING_RULES:
        body = regexp_replace(body, pattern, placeholder)
    lines = split(trim(body), r" ?[\r\n] ?")
    return array_join(array_remove(array_distinct(lines), ""), " | ")
