import random
import re
from collections import Counter

import pytest

from sitesunset.llm.quality_rules import (
    QualityRule,
    evaluate_rules,
    filter_by_rules,
    read_rules,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import bag, get_physical_plan

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A ",
        "\n",
        "\r\n",
        "#|",
        "😀",
        "\x0b",
        "\xa0",
        "\x85",
        "\x1f",
    ]
    rows = [
        (n, "".join(rng.choices(fragments[: 2 + n % 11], k=n))) for n in range(200)
    ] + EDGE_CASE_ROWS
    rows.append((1, "again " * 50_000))

    counts_df = evaluate_rules(documents(spark, rows)).select("doc_id", *COUNT_COLUMNS)

    assert bag(counts_df) == bag(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )


def test_each_rule_rejects_only_its_target_defect(spark):
    lines = [generate_text(n, 12) for n in range(8)]
    cases = {
        (): "\n".join(lines),
        ("too_short",): generate_text(1, 9),
        ("repetitive",): " ".join(lines[:2] * 2),
        ("odd_word_length",): generate_text(2, 20, "x" * 20),
        ("many_symbols",): generate_text(3, 20, "##"),
        ("few_stop_words",): generate_text(4, 60, "q"),
        ("duplicate_lines",): "\n".join(
            ["of old", "of old", lines[0], "of old", "of old"]
        ),
        ("bullet_list",): "\n".join(f"- {line}" for line in lines),
        ("cut_off_lines",): "\n".join(f"{line}..." for line in lines),
        ("no_lower_case",): generate_text(5, 30).upper(),
    }
    results = (
        evaluate_rules(documents(spark, list(enumerate(cases.values()))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(tuple(row.failed_rules), row.kept) for row in results] == [
        (failed, not failed) for failed in cases
    ]


def test_reads_rules_from_table_and_applies_inclusive_bounds(spark):
    schema = (
        "name string, measure string, lowest double, highest double, from_words int"
    )
    rules = read_rules(
        spark.createDataFrame([("size", "words", 2.0, 3.0, None)], schema)
    )
    docs = documents(spark, [(n, "w " * n) for n in range(5)] + [(5, None)])

    assert bag(filter_by_rules(docs, rules)) == bag(docs.where("doc_id IN (2, 3)"))
    assert bag(filter_by_rules(docs, [])) == bag(docs)
    with pytest.raises(ValueError, match="measure must be"):
        evaluate_rules(docs, [QualityRule("odd", "no_such_measure")])


def test_plan_is_projection_only_and_handles_empty_input(spark):
    docs = spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_physical_plan(evaluate_rules(docs))
    assert not re.search("Exchange|Python|Arrow|Generate", plan)
    assert evaluate_rules(documents(spark, [])).count() == 0
