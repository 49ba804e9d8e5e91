"""Join texts to the literal patterns they contain, without a cross join.

Candidate substrings are extracted from each text and equi-joined to the patterns. A bounded-size
summary determines which substrings to extract. For each prefix hash it stores the lengths of the
patterns with that prefix, along with a 64-bit Bloom filter of those patterns.

A billion ids saturate such filters, but generated ids follow only a few formats at any scale. When
the substrings must be shuffled, the summary therefore also has filters for two masked variants,
which leaves about one candidate per id in a text. The summary is only an optimization: saturated
filters produce more candidates but never change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from sitesunset.execution import fits_broadcast

# Patterns are hashed into `NUM_SLOTS` slots by their first `PREFIX_BYTES` bytes.
PREFIX_BYTES = 4
NUM_SLOTS = 4_096
# Longer patterns are joined on this many bytes and then compared in full. The summary has one row
# per slot and length, so it never exceeds NUM_SLOTS * SEGMENT_BYTES rows of five numbers.
SEGMENT_BYTES = 256
# Replacements for uppercase letters, lowercase letters and digits in the two masked variants.
MASKS = ("NULL, NULL, '0'", "'0', '0', '0'")


def substring_join(
    df: DataFrame,
    text: Column,
    patterns: DataFrame,
    pattern: Column,
    *,
    at_start: bool = False,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `patterns` where `text` contains `pattern`, or starts with it if `at_start`.

    Matching is literal and case-sensitive; null and empty patterns match nothing. `how` is inner or
    left_semi. In both cases a row appears once per occurrence.
    """
    # In UTF-8, substring matching on bytes is equivalent, and bytes are sliced in constant time.
    patterns = patterns.withColumn("_needle", pattern.cast("binary")).where(
        "length(_needle) > 0"
    )
    texts = df.withColumn("_text", text.cast("binary")).where("length(_text) > 0")
    masks = () if fits_broadcast(patterns) else MASKS
    candidates = _find_candidate_substrings(
        texts, patterns, masks, at_start
    ).selectExpr(
        *df.columns,
        "substring(_spellings[0], _start, _length) AS _piece",
        f"IF(_length = {SEGMENT_BYTES}, substring(_spellings[0], _start), NULL) AS _rest",
    )
    condition = f"_piece = left(_needle, {SEGMENT_BYTES}) AND startswith(_rest, _needle) IS NOT FALSE"
    return candidates.join(patterns, expr(condition), how).drop(
        "_piece", "_rest", "_needle"
    )


def _find_candidate_substrings(
    texts: DataFrame, patterns: DataFrame, masks: Sequence[str], at_start: bool
) -> DataFrame:
    """Return each text with every `_start` and `_length` that passes the summary's filters."""
    variants = _spellings("_text", masks)
    length = "length(_spellings[0])"
    last_start = f"least(1, {length})" if at_start else length
    conditions = [
        f"_slot = {_slot('_spellings[0]', '_start')}",
        f"_start + _length - 1 <= {length}",
    ]
    for i in range(len(variants)):
        segment = f"substring(_spellings[{i}], _start, _length)"
        conditions.append(f"(_filter_{i} & {_hash_bit_sql(segment)}) != 0")
    return (
        texts.withColumn("_spellings", expr(f"array({', '.join(variants)})"))
        .withColumn("_start", expr(f"explode(sequence(1, {last_start}))"))
        .join(broadcast(_summary(patterns, masks)), expr(" AND ".join(conditions)))
    )


def _summary(patterns: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Build Bloom filters per `_slot` and `_length`.

    Patterns shorter than `PREFIX_BYTES` are replicated to every slot.
    """
    segment = f"left(_needle, {SEGMENT_BYTES})"
    slot_sql = (
        f"IF(length(_needle) < {PREFIX_BYTES}, NULL, {_slot('_needle', '1')}) AS _slot"
    )
    filters = [
        expr(f"bit_or({_hash_bit_sql(variant)}) AS _filter_{i}")
        for i, variant in enumerate(_spellings(segment, masks))
    ]
    slots = expr(
        f"explode(sequence(coalesce(_slot, 0), coalesce(_slot, {NUM_SLOTS - 1})))"
    )
    groups = patterns.groupBy(expr(slot_sql), expr(f"length({segment}) AS _length"))
    return groups.agg(*filters).withColumn("_slot", slots)


def _spellings(bytes_sql: str, masks: Sequence[str]) -> list[str]:
    """Return SQL expressions for the raw bytes and each masked variant.

    Masking uses a single-byte encoding, so byte offsets are the same in all variants.
    """
    decoded_sql = f"decode({bytes_sql}, 'ISO-8859-1')"
    return [
        bytes_sql,
        *(f"encode(mask({decoded_sql}, {mask}), 'ISO-8859-1')" for mask in masks),
    ]


def _slot(bytes_sql: str, start: str) -> str:
    return f"pmod(hash(substring({bytes_sql}, {start}, {PREFIX_BYTES})), {NUM_SLOTS})"


def _hash_bit_sql(bytes_sql: str) -> str:
    return f"shiftleft(1L, hash({bytes_sql}) & 63)"
