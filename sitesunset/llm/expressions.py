"""Column expressions for strings and arrays. All run in near-linear time in the input length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    floor,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CONTEXT_CHARS = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would recompute it in each lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def empty_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return size(extract_matches(text, pattern)).cast("long")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, clamping the denominator to at least 1 so that 0 / 0 gives 0."""
    return numerator / greatest(denominator, lit(1))


def uniform(*keys: Column | str) -> Column:
    """Hash `keys` to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / 2.0**53


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the prefix sums or maxima of an array of non-negative numbers in log n passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")

        def combine_with_preceding(value: Column, index: Column) -> Column:
            return combine(value, coalesce(get(acc, index - offset), lit(0)))

        return transform(acc, combine_with_preceding)

    def prefix_scan(initial: Column) -> Column:
        max_exponent = floor(log2(greatest(size(initial), lit(1))))
        return aggregate(sequence(lit(0), max_exponent), initial, scan_step)

    return let(values, prefix_scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of `pattern`, which must not match an empty string.

    Each match is a struct of `start` and `end` (zero-based code point offsets, end exclusive), the
    matched `value`, and the context `before` and `after` it, truncated at any adjacent match.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            return struct(
                (end - length(matches[index])).alias("start"),
                end.alias("end"),
                matches[index].alias("value"),
                right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = transform(
            matches, lambda match, index: length(gaps[index]) + length(match)
        )
        return transform(running(segment_lengths, lambda a, b: a + b), build_span)

    def locate_matches(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, pattern))
        return let(gaps, lambda bound_gaps: build_spans(matches, bound_gaps))

    return let(extract_matches(text, pattern), locate_matches)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span of `text`, a struct of `kind`, `start` and `end`, with `[KIND]`.

    Spans must be sorted by start. Overlapping spans are merged and use the first one's placeholder.
    """

    def apply_masks(chars: Column, max_ends: Column) -> Column:
        def get_previous_end(index: Column) -> Column:
            return coalesce(get(max_ends, index - 1), lit(0))

        def slice_text(start: Column, end: Column) -> Column:
            sliced_chars = transform(
                sequence(start, end - 1), lambda index: chars[index]
            )
            return when(start < end, array_join(sliced_chars, "")).otherwise("")

        def render_segment(span: Column, index: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            segment = concat(
                slice_text(get_previous_end(index), span["start"]), placeholder
            )
            return when(span["start"] >= get_previous_end(index), segment)

        suffix = slice_text(get_previous_end(size(spans)), size(chars))
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    running_ends = running(transform(spans, lambda span: span["end"]), greatest)
    masked = let(
        extract_matches(text, "(?s)."),
        lambda chars: let(running_ends, lambda max_ends: apply_masks(chars, max_ends)),
    )
    return when(size(spans) > 0, masked).otherwise(text)
