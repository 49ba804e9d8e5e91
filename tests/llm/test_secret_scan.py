import random
import string

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, xxhash64

from sitesunset.llm.secret_scan import (
    build_dictionary,
    compute_dictionary_coverage,
    fit_scanner,
)
from tests.llm.support import EDGE_CASE_ROWS, VOCABULARY, documents, generate_text
from tests.support import bag, make_df, ids

FINDING_SCHEMA = "path string, text string, position int, is_secret boolean"


def finding(number):
    """Generate a synthetic finding whose label follows from its context, path or characters."""
    rng = random.Random(number)
    token = rng.randbytes(16).hex()
    letters = "".join(rng.choices(string.ascii_lowercase, k=24))
    path, assignment, value, is_secret = [
        ("prod.env", 'token = "', token, True),
        ("prod.env", 'checksum = "', token, False),
        ("tests/login.py", 'token = "', token, False),
        (None, "", letters, True),
        (None, "", "".join(rng.choices(VOCABULARY[6:], k=4)), False),
        ("prod.env", "password=", "changeme", False),
    ][number % 6]
    prefix = f"{generate_text(number, 3)} é {assignment}"
    return path, f'{prefix}{value}" {generate_text(-number, 3)}', len(prefix), is_secret


@pytest.fixture(scope="module")
def scanner(spark):
    """Fit a scanner on synthetic findings.

    Using an Observation makes the session unserializable, so the model must not reference it.
    """
    spark.range(1).observe(Observation(), count("*")).collect()
    rows = [
        *map(finding, range(600)),
        (None, None, None, True),
        (*finding(0)[:3], None),
    ]
    dictionary = ids(spark, *VOCABULARY, column="word")
    return fit_scanner(spark.createDataFrame(rows, FINDING_SCHEMA), dictionary)


def test_separates_secrets_from_false_positives_on_unseen_data(spark, scanner):
    unseen = {number: finding(number) for number in range(1_000, 1_120)}
    rows = [(number, path, text) for number, (path, text, _, _) in unseen.items()]

    findings_df = scanner.findings(
        make_df(spark, "doc_id bigint, path string, text string", rows)
    )

    expected = [
        (number, start, is_secret)
        for number, (_, _, start, is_secret) in unseen.items()
    ]
    assert bag(findings_df.select("doc_id", "start", "is_secret")) == bag(expected)


def test_redaction_changes_only_secrets(spark, scanner):
    _, line, start, _ = finding(3)
    prefix = generate_text("lead", 20_000)
    redacted = f"{line[:start]}[SECRET]{line[start + 24 :]}"
    edge_rows = [row for row in EDGE_CASE_ROWS if row[0] != 9006]
    docs = documents(spark, [(1, f"{prefix} {line}")] * 2 + edge_rows)

    assert bag(scanner.redact(docs)) == bag(
        documents(spark, [(1, f"{prefix} {redacted}")] * 2 + edge_rows)
    )
    summary = scanner.summarize(docs).selectExpr(
        "doc_id", "n_candidates", "size(secrets)"
    )
    assert bag(summary) == bag(
        [(1, 1, 1)] * 2 + [(doc_id, 0, 0) for doc_id, _ in edge_rows]
    )


def test_untrained_scanner_reports_every_candidate(spark):
    """The credentials in the URL are fake."""
    untrained = fit_scanner(
        spark.createDataFrame([], FINDING_SCHEMA), ids(spark, column="word")
    )
    docs = documents(spark, [(1, "see db://app:made-up@example.org"), *EDGE_CASE_ROWS])

    expected = [(1, 13, 20, 1.0, True), (9006, 0, 100_000, 1.0, True)]
    assert bag(untrained.findings(docs)) == bag(expected)
    assert untrained.summarize(documents(spark, [])).count() == 0


def test_very_long_token_produces_single_finding(spark, scanner):
    spans_df = scanner.findings(documents(spark, EDGE_CASE_ROWS)).select(
        "doc_id", "start", "end"
    )
    assert bag(spans_df) == bag([(9006, 0, 100_000)])


def test_detects_candidates_regardless_of_punctuation_and_whitespace(spark, scanner):
    """All passwords in this test are fake."""
    cases = {
        'key = "{}"': "x9;Kq,7Lm2Zp",
        "key =  \t     {}; next": "x9Kq7Lm2Zp",
        "key: '{}'": 'a"b1',
        '"Password": "{}", "x": 1': "two words, or more",
        "redis://:{}@example.org": "made-up",
    }
    texts = [template.format(value) for template, value in cases.items()]
    rows = (
        scanner.findings(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [texts[row.doc_id][row.start : row.end] for row in rows] == list(
        cases.values()
    )


def test_dictionary_retains_words_as_corpus_grows(spark):
    rows = [(1, "rare " + "word " * 2_000_000), (2, "an ending 7abcd " * 3), (3, None)]
    assert bag(build_dictionary(documents(spark, rows))) == bag(["word", "ending"])
    assert build_dictionary(documents(spark, [])).isEmpty()


def test_dictionary_coverage_matches_brute_force_search(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices("ab", k=rng.choice([4, 5, 9, 16]))) for _ in range(12)]
    values = ["".join(rng.choices("aaabbbc ", k=size)) for size in range(4, 90)] + words

    def count_covered_chars(value):
        spans = (
            (i, len(w))
            for w in words
            for i in range(len(value))
            if value.startswith(w, i)
        )
        return len({start + offset for start, size in spans for offset in range(size)})

    values_df = ids(spark, *values, column="letters")
    counts_df = compute_dictionary_coverage(
        values_df, ids(spark, *words, column="word")
    )
    joined_df = values_df.join(
        counts_df, xxhash64("letters") == col("digest"), "left"
    ).fillna(0)
    assert bag(joined_df.drop("digest")) == bag(
        (value, count_covered_chars(value)) for value in values
    )
