"""Quality rules: a table of thresholds, compiled into a single projection of built-in functions.

Words are delimited by ASCII whitespace and lines by line feeds; blank lines are not counted. Null
text is treated as empty: all its counts are 0 and it fails as too short. Each row is evaluated
independently on its full text, so there is no shuffle and duplicate rows get duplicate results.
Other columns are ignored or passed through, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sitesunset.execution import collect_catalog
from sitesunset.llm.expressions import (
    WORD_PATTERN,
    let,
    extract_matches,
    empty_if_null,
    safe_ratio,
)
from sitesunset.llm.stop_words import STOP_WORDS

WINDOW_WORDS = 5

# Metrics available to rules, as (numerator, denominator) counts. None means a raw count.
METRICS = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
    "caseless_line_share": ("n_caseless_lines", "n_lines"),
}


class QualityRule(NamedTuple):
    """Inclusive bounds on a metric, applied to texts with at least `from_words` words."""

    name: str
    measure: str
    lowest: float | None = None
    highest: float | None = None
    from_words: int | None = None


BASE_RULES = (
    QualityRule("too_short", "words", lowest=10),
    QualityRule("repetitive", "repeated_word_share", highest=0.2),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "word_length", lowest=2, highest=15),
    QualityRule("many_symbols", "symbols_per_word", highest=0.25),
    QualityRule("few_stop_words", "stop_word_share", lowest=0.02, from_words=50),
    QualityRule("duplicate_lines", "duplicate_line_share", highest=0.5),
    QualityRule("bullet_list", "bullet_line_share", highest=0.9),
    QualityRule("cut_off_lines", "ellipsis_line_share", highest=0.5, from_words=50),
    QualityRule("no_lower_case", "caseless_line_share", highest=0.8),
)


def read_rules(rules_df: DataFrame) -> list[QualityRule]:
    """Load rules, ordered by name, from a table with one column per `QualityRule` field."""
    rows = collect_catalog(
        rules_df.select(*QualityRule._fields).orderBy("name"), "quality rules"
    )
    return [QualityRule(*row) for row in rows]


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return `doc_id`, the counts used by `METRICS`, `failed_rules` and `kept` for each row."""
    evaluated = docs.select(
        "doc_id", verdict(col("text"), rules, stop_words).alias("verdict")
    )
    return evaluated.select(
        "doc_id", "verdict.counts.*", "verdict.failed_rules", "verdict.kept"
    )


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows of `docs` that pass all rules, unchanged."""
    return docs.where(verdict(col("text"), rules, stop_words)["kept"])


def verdict(
    text: Column, rules: Sequence[QualityRule], stop_words: Sequence[str]
) -> Column:
    """Compile `rules` into a struct of `counts`, `failed_rules` and `kept`."""

    def apply_rules(counts: Column) -> Column:
        violations = [
            when(_violates_rule(rule, counts), lit(rule.name)) for rule in rules
        ]
        failed = array_compact(array(*violations).cast("array<string>"))
        passed = size(failed) == 0
        return struct(
            counts.alias("counts"), failed.alias("failed_rules"), passed.alias("kept")
        )

    return let(_counts(empty_if_null(text), stop_words), apply_rules)


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    if rule.measure not in METRICS:
        raise ValueError(
            f"rule {rule.name}: the measure must be one of {', '.join(METRICS)}"
        )
    numerator, denominator = METRICS[rule.measure]
    value = (
        safe_ratio(counts[numerator], counts[denominator])
        if denominator
        else counts[numerator]
    )
    out_of_bounds = (value < lit(rule.lowest)) | (value > lit(rule.highest))
    return (counts["n_words"] >= (rule.from_words or 0)) & out_of_bounds


def _counts(text: Column, stop_words: Sequence[str]) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        def ends_with_ellipsis(line: Column) -> Column:
            return rtrim(line).endswith("...") | rtrim(line).endswith("…")

        stop_word_variants = [
            to_case(word)
            for word in stop_words
            for to_case in (str.lower, str.capitalize)
        ]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": length(text) - length(regexp_replace(text, "[#*$%&|<>]+", "")),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count_matching_lines(r"^\s*+[-*•]\s"),
            "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
            "n_caseless_lines": size(lines) - count_matching_lines(r"[\p{Ll}\p{Lo}]"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        extract_matches(text, WORD_PATTERN),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram of `WINDOW_WORDS` words that occurs more than once.

    Most texts have no duplicate n-gram hashes and skip the exact count. For the rest, the n-grams
    themselves are sorted so that duplicates are adjacent.
    """
    n_ngrams = greatest(size(words) - (WINDOW_WORDS - 1), lit(0))
    first_words = F.slice(words, 1, n_ngrams)

    def get_ngram(first_word: Column, i: Column) -> list[Column]:
        return [
            first_word,
            *(get(words, i + offset) for offset in range(1, WINDOW_WORDS)),
        ]

    def to_ngram_struct(first_word: Column, i: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(first_word, i)).alias("words"), i.alias("start")
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def start_if_repeated(ngram: Column, i: Column) -> Column:
            neighbours = (
                get(sorted_ngrams, i - 1)["words"],
                get(sorted_ngrams, i + 1)["words"],
            )
            return when(ngram["words"].isin(*neighbours), ngram["start"])

        return sort_array(array_compact(transform(sorted_ngrams, start_if_repeated)))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    hashes = transform(
        first_words, lambda first_word, i: xxhash64(*get_ngram(first_word, i))
    )
    exact_count = let(
        let(sort_array(transform(first_words, to_ngram_struct)), find_repeated_starts),
        count_covered_words,
    )
    return when(size(array_distinct(hashes)) < n_ngrams, exact_count).otherwise(0)
