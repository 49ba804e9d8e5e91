"""String expressions for IDs. IDs match exactly, so case folding and trimming are ASCII-only."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    md5,
    nullif,
    regexp_extract,
    translate,
    unhex,
)


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def captured(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match of `pattern`; null if unmatched or empty."""
    return null_if_empty(regexp_extract(text, pattern, group))


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_strip(text: Column) -> Column:
    return btrim(text, lit(" \t\n\v\f\r"))


def derive_id(parent_id: Column, *labels: str) -> Column:
    """Derive a deterministic ID of 32 uppercase hex digits from `parent_id` and `labels`.

    A random ID would change when a task is retried, leaving dangling references in other rows.
    """
    return F.hex(unhex(md5(concat(lit(repr(labels)), parent_id))))
