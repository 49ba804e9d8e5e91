import random
import re

import pytest

from sitesunset.llm.personal_data import PiiDetector, fit_detector
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import bag, get_physical_plan

# All addresses and numbers in this file are synthetic.
CARD_NUMBER = "4111111111111111"
EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def example(number):
    """Return a labelled text with an ambiguous phone number, an obfuscated email or a non-PII lookalike."""
    digits = str(random.Random(number).randrange(10**9, 10**10))
    context_word, value, kind = [
        ("call", digits, "phone"),
        ("invoice", digits, None),
        ("or", f"({digits[:3]}) {digits[3:6]}-{digits[6:]}", "phone"),
        ("or", f"kim{number} [at] example [dot] org", "email"),
        ("or", f"apples @ {digits[0]}.{digits[1:3]}", None),
    ][number % 5]
    prefix = f"{generate_text(number, 4)} {context_word} "
    spans = [(kind, len(prefix), len(prefix) + len(value))] if kind else []
    return f"{prefix}{value} {generate_text(-number, 3)}", spans


def spans_by_id(detector, docs):
    rows = detector.find(docs).collect()
    return {
        row.doc_id: [(span.kind, span.start, span.end) for span in row.spans]
        for row in rows
    }


@pytest.fixture(scope="module")
def detector(spark):
    rows = [*map(example, range(400)), (None, None), ("", [])]
    return fit_detector(spark.createDataFrame(rows, EXAMPLE_SCHEMA))


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(4)
    fragments = [
        *"a_@.. -+(0125😀\n",
        "a@b.c",
        "1.2.3.4",
        "0255",
        "256",
        CARD_NUMBER,
        "+1 (555) 010-0199",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 25)) for n in range(1_500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.256.4",
        f"{CARD_NUMBER}@x.y",
        f"+{CARD_NUMBER[:15]}",
        "0" * 14,
    ]

    actual = spans_by_id(PiiDetector(), documents(spark, list(enumerate(texts))))

    assert actual == dict(enumerate(map(base_spans, texts)))


def test_handles_long_runs_and_many_spans_without_truncation(spark, detector):
    long_runs = [
        "a" * 200_000 + " @",
        "1" * 200_000,
        "1 " * 100_000,
        "a@" + "b." * 50_000 + "c",
    ]
    docs = documents(
        spark, list(enumerate([*long_runs, "1.2.3.4, " * 10_000])) + EDGE_CASE_ROWS
    )
    span_counts = {
        doc_id: len(spans)
        for doc_id, spans in spans_by_id(detector, docs).items()
        if spans
    }
    assert span_counts == {3: 1, 4: 10_000}


def test_classifies_unseen_candidates_by_format_and_context(spark, detector):
    holdout = {number: example(number) for number in range(1_000, 1_100)}
    docs = documents(spark, [(number, text) for number, (text, _) in holdout.items()])
    assert spans_by_id(detector, docs) == {
        number: spans for number, (_, spans) in holdout.items()
    }


def test_redaction_changes_only_detected_spans(spark, detector):
    text = f"😀 kim@example.org, +1 (555) 010-0199 or call 5550100199, invoice 5550100199, {CARD_NUMBER}"
    expected_text = "😀 [EMAIL], [PHONE] or call [PHONE], invoice 5550100199, [CARD]"
    redacted_df = detector.redact(documents(spark, [(1, text), *EDGE_CASE_ROWS]))
    assert bag(redacted_df) == bag(
        documents(spark, [(1, expected_text), *EDGE_CASE_ROWS])
    )


def test_plan_is_projection_only_and_handles_empty_inputs(spark, detector):
    docs = spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    assert not re.search(
        "Exchange|Python|Arrow|UDF|Generate", get_physical_plan(detector.find(docs))
    )
    assert detector.find(documents(spark, [])).count() == 0
    untrained_detector = fit_detector(spark.createDataFrame([], EXAMPLE_SCHEMA))
    assert spans_by_id(untrained_detector, documents(spark, [(1, CARD_NUMBER)])) == {
        1: [("card", 0, 16)]
    }
