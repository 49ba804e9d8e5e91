"""Line parsers for the list files that administrators maintain by hand.

Each function parses a line into an entry, or null if it has none. Only ASCII whitespace is
recognized, and the four site-list formats first strip one trailing carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_replace, when

from sitesunset.functions.text import captured, null_if_empty

ListFormat = Callable[[Column], Column]


def whole_line(line: Column) -> Column:
    """Return the untrimmed line, or null if it is empty or `0`. `#` does not start a comment."""
    return null_if_empty(nullif(_strip_carriage_return(line), lit("0")))


def single_token(line: Column) -> Column:
    """Return the line's only token, or null if it starts with `#` or there are multiple tokens."""
    return captured(line, r"\A\s*+([^\s#]\S*+)\s*+\z")


def first_field(line: Column) -> Column:
    """Return the text before the first space, or null if it starts with `#`.

    Tabs and commas are not delimiters.
    """
    return captured(_strip_carriage_return(line), r"\A([^ #][^ ]*+)")


def uncommented_line(line: Column) -> Column:
    """Return the untrimmed line, or null if blank or its first non-whitespace character is `#`."""
    return when(line.rlike(r"\A\s*+[^#]"), _strip_carriage_return(line))


def verbatim(line: Column) -> Column:
    """Return the line unchanged, or null if it is empty."""
    return null_if_empty(line)


def _strip_carriage_return(line: Column) -> Column:
    return regexp_replace(line, r"\r\z", "")
