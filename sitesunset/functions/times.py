"""Column expressions for UTC timestamps stored without a time zone (`timestamp_ntz`).

Spark's `date_format`, `date_trunc` and `timestampdiff` convert these through the session time zone,
which shifts values that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, regexp_replace, substring_index

# Timestamp formats used in snapshot and report names.
DAY_FORMAT = "%Y%m%d"
HOUR_FORMAT = "%y%m%d%H"
MINUTE_FORMAT = "%Y-%m-%d-%H-%M"

_TIMESTAMP_PATTERN = r"^(\d*(\d\d))-(\d\d)-(\d\d) (\d\d):(\d\d).*"
_DIRECTIVE_TO_GROUP = {
    "%Y": "$1",
    "%y": "$2",
    "%m": "$3",
    "%d": "$4",
    "%H": "$5",
    "%M": "$6",
}


def timestamp_literal(timestamp: datetime) -> Column:
    """Return `timestamp` as a `timestamp_ntz` literal, truncated to seconds."""
    return lit(timestamp.isoformat(" ", "seconds")).cast("timestamp_ntz")


def truncate_to_seconds(timestamp: Column) -> Column:
    return substring_index(timestamp.cast("string"), ".", 1).cast("timestamp_ntz")


def stamp(timestamp: Column, time_format: str) -> Column:
    """Format `timestamp` like `strftime`. Supports only %Y, %y, %m, %d, %H and %M."""
    replacement = re.sub(
        "%.", lambda match: _DIRECTIVE_TO_GROUP[match.group()], time_format
    )
    return regexp_replace(timestamp.cast("string"), _TIMESTAMP_PATTERN, replacement)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("long")


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the index of the tumbling window of length `seconds` that contains `timestamp`."""
    return floor(seconds_between(timestamp_literal(datetime.min), timestamp) / seconds)
