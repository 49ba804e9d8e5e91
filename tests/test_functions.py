"""Tests for column expressions. The list file lines and responses are synthetic test data."""

import re
import time
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array_compact, col

from sitesunset.functions import list_formats, responses, text, times
from sitesunset.functions.bitsets import KeySets, encode_bitset
from tests.support import make_df

FORMATS = (
    list_formats.whole_line,
    list_formats.single_token,
    list_formats.first_field,
    list_formats.uncommented_line,
    list_formats.verbatim,
)
ENTRIES_BY_LINE = {
    "a1": ("a1", "a1", "a1", "a1", "a1"),
    "a1\r": ("a1", "a1", "a1", "a1", "a1\r"),
    "a1\r\r": ("a1\r", "a1", "a1\r", "a1\r", "a1\r\r"),
    "": (None, None, None, None, None),
    None: (None, None, None, None, None),
    "\r": (None, None, None, None, "\r"),
    "  ": ("  ", None, None, None, "  "),
    "0": (None, "0", "0", "0", "0"),
    "# note": ("# note", None, None, None, "# note"),
    "\t#note": ("\t#note", None, "\t#note", None, "\t#note"),
    "a2 old": ("a2 old", None, "a2", "a2 old", "a2 old"),
    " a3": (" a3", "a3", None, " a3", " a3"),
    "a4,x\ty": ("a4,x\ty", None, "a4,x\ty", "a4,x\ty", "a4,x\ty"),
    "a\u00a0b": ("a\u00a0b",) * 5,
}
RESPONSE_FRAGMENTS = [
    *[
        "200",
        "4041",
        " http",
        "\n",
        "\r",
        "\u0085",
        "\v",
        "/site/",
        "/memberships.json",
    ],
    *[
        "\n501 https://x/site/a1/memberships.json",
        "eid=id=",
        "id (",
        ")",
        "::site",
        "o'n",
        "é+",
    ],
]


def values(spark, data_type, inputs, *expressions):
    df = make_df(spark, f"value {data_type}", inputs)
    return [tuple(row) for row in df.select(*expressions).collect()]


def test_list_formats_extract_expected_entries(spark):
    entries = [parse_entry(col("value")) for parse_entry in FORMATS]
    assert values(spark, "string", ENTRIES_BY_LINE, *entries) == list(
        ENTRIES_BY_LINE.values()
    )


def parse(spark, payloads):
    payload = col("value")
    parsed = responses.parse_fields(
        responses.extract_captures(payload, responses.truncate_at_last_url(payload))
    )
    return values(spark, "string", payloads, *parsed.values())


def parse_plainly(payload):
    flags = re.ASCII | re.DOTALL | re.MULTILINE
    status_match = re.search(
        r"(\d\d\d)\s+http.+/site/(.+)/memberships.json$", payload, flags
    )
    patterns = (responses.EID_AFTER_LABEL_PATTERN, responses.EID_IN_PARENS_PATTERN)
    eids = [
        match[1]
        for pattern in patterns
        if (match := re.search(pattern, payload, flags))
    ]
    eid = re.sub(responses.SITE_SUFFIX_PATTERN, "", eids[0]) if eids else ""
    return *(status_match.groups() if status_match else (None, None)), eid or None


@given(st.randoms(use_true_random=True))
def test_response_parsing_matches_reference_regexes(spark, rng):
    payloads = ["".join(rng.choices(RESPONSE_FRAGMENTS, k=n % 15)) for n in range(600)]
    assert parse(spark, payloads) == list(map(parse_plainly, payloads))


@pytest.mark.parametrize(
    ("body", "eid"),
    [
        ("x eid=id=ann::site:s1 y", "ann"),
        ("no id (o'neil@example.org) found", "o'neil@example.org"),
        ("id (x) eid=id=y", "y"),
        ("eid=id=bob</p>", "bob</p>"),
        ("eid=id=a+b@example.org", "a"),
        ("eid=id=::site:s1 id (x)", None),
    ],
)
def test_extracts_unknown_eid(spark, body, eid):
    assert parse(spark, [body]) == [(None, None, eid)]


def test_long_responses_are_fully_parsed_within_time_limit(spark):
    noise = "404 http://relay/site/x " * 40_000
    payloads = [
        noise,
        f"{noise}eid=id=last\n400 https://app/site/a1/memberships.json\n{noise}",
    ]
    start_time = time.monotonic()
    assert parse(spark, payloads) == [(None, None, None), ("404", "a1", "last")]
    assert time.monotonic() - start_time < 20


def test_time_functions_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2023, 3, 12, 2, 30, 59, 900_000)
    value = col("value")
    patterns = (times.DAY_FORMAT, times.HOUR_FORMAT, times.MINUTE_FORMAT)
    since_midnight = times.seconds_between(
        times.timestamp_literal(datetime(2023, 3, 12)), value
    )
    formatted_times = [times.stamp(value, pattern) for pattern in patterns]
    columns = [*formatted_times, times.truncate_to_seconds(value), since_midnight]
    assert values(spark, "timestamp_ntz", [dst_gap_time, None], *columns) == [
        (
            "20230312",
            "23031202",
            "2023-03-12-02-30",
            datetime(2023, 3, 12, 2, 30, 59),
            9059,
        ),
        (None,) * 5,
    ]


def test_only_ascii_is_lowercased_and_stripped(spark):
    normalized = text.ascii_lower(text.ascii_strip(col("value")))
    assert values(spark, "string", ["\t ÄB\v", "\u00a0A"], normalized) == [
        ("Äb",),
        ("\u00a0a",),
    ]


def test_derived_ids_depend_on_parent_and_labels(spark):
    columns = [text.derive_id(col("value"), *labels) for labels in (["a", "b"], ["ab"])]
    derived_ids = [
        id_ for row in values(spark, "string", ["p1", "p2"], *columns) for id_ in row
    ]
    assert len(set(derived_ids)) == 4
    assert all(re.fullmatch("[0-9A-F]{32}", id_) for id_ in derived_ids)


def test_encode_bitset_assigns_each_key_a_unique_bit(spark):
    keys = list(range(-5, 125))
    bitsets = values(spark, "bigint", [*keys, 999], *encode_bitset(col("value"), keys))
    masks = [
        sum(word % 2**64 << 64 * n for n, word in enumerate(row)) for row in bitsets
    ]
    assert masks == [*(2**n for n in range(len(keys))), 0]


@pytest.mark.parametrize("known", [[], [7], [*range(-70, 70), 2**40]])
def test_key_set_union_has_expected_size_and_members(spark, known):
    key_sets = KeySets(known)
    input_keys = [7, 7, -70, -7, -6, 69, 2**40, 999]
    df = spark.createDataFrame([(key,) for key in input_keys], "key long")
    union_df = df.withColumns(key_sets.of("key")).agg(*key_sets.union())
    expected = sorted(set(input_keys) & set(known))
    assert union_df.select(
        key_sets.size(), array_compact(key_sets.members())
    ).first() == (
        len(expected),
        expected,
    )
