"""Manually maintained site and user ID lists that control which records the jobs process.

A list can be as large as the site table, so it stays a DataFrame and is never collected.
Duplicate entries are preserved because each occurrence is logged.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from sitesunset.config import ConfigError
from sitesunset.functions import list_formats
from sitesunset.sources import files


class ListSpec(NamedTuple):
    column: str
    entry_of: list_formats.ListFormat


LIST_SPECS = {
    "purge": ListSpec("site_id", list_formats.whole_line),
    "undo": ListSpec("site_id", list_formats.whole_line),
    "verify": ListSpec("site_id", list_formats.whole_line),
    "lock": ListSpec("site_id", list_formats.single_token),
    "unlock": ListSpec("site_id", list_formats.single_token),
    "exempt": ListSpec("site_id", list_formats.first_field),
    "restore": ListSpec("site_id", list_formats.first_field),
    "check": ListSpec("site_id", list_formats.uncommented_line),
    "cohort": ListSpec("eid", list_formats.verbatim),
    "returning": ListSpec("eid", list_formats.verbatim),
    "capped": ListSpec("user_id", list_formats.verbatim),
}
SITE_LISTS = tuple(
    name for name, spec in LIST_SPECS.items() if spec.column == "site_id"
)

# Spark silently skips files starting with `_` or `.`, which must not happen to an exempt list.
_HIDDEN_OR_GLOB_PATTERN = r"(^|/)[_.][^/]*/?$|[*?\[\]{}]"

# A path to a text file or a directory of text files, or a control table containing the entries.
ListSource = str | DataFrame
TABLE_PREFIX = "table:"


def parse_list_entries(
    list_line: DataFrame, name: str, *extra_columns: str
) -> DataFrame:
    """Parse the entries of list `name` from the `list_line` table."""
    return _entries(list_line.where(col("file_name") == name), name, *extra_columns)


def parse_site_list_entries(list_line: DataFrame) -> DataFrame:
    """Return `file_name` and `site_id` for the entries of all site lists in a single scan."""
    return parse_site_list_lines(list_line).select("file_name", "site_id").dropna()


def parse_site_list_lines(list_line: DataFrame) -> DataFrame:
    """Return the lines of all site lists with the parsed `site_id`, or null if a line has none."""
    site_id_exprs = [
        when(col("file_name") == name, LIST_SPECS[name].entry_of(col("line")))
        for name in SITE_LISTS
    ]
    lines = list_line.where(col("file_name").isin(*SITE_LISTS))
    return lines.withColumn("site_id", coalesce(*site_id_exprs))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file into a `line` column. A missing file raises; an empty one yields no rows."""
    files.require_exists(spark, path)
    if re.search(_HIDDEN_OR_GLOB_PATTERN, path):
        raise ConfigError(
            f"Spark would skip {path} or take it for a pattern; rename it"
        )
    return spark.read.text(path, lineSep="\n").toDF("line")


def read_list(spark: SparkSession, source: ListSource | None, name: str) -> DataFrame:
    """Read entries from a text file in the format of list `name`, or from a control table.

    A control table is either a DataFrame or a `table:NAME` reference to a Spark catalog table.
    """
    if source is None:
        raise ConfigError(f"no {name} list was given")
    if isinstance(source, str) and source.startswith(TABLE_PREFIX):
        source = spark.table(source.removeprefix(TABLE_PREFIX))
    if isinstance(source, DataFrame):
        return source.select(LIST_SPECS[name].column).dropna()
    return _entries(read_lines(spark, source), name)


def write_lines(lines: DataFrame, path: str) -> None:
    lines.select("line").dropna().write.text(path, lineSep="\n")


def write_list_file(list_line: DataFrame, name: str, path: str) -> None:
    """Write list `name` as text, including its comments, for editing or as job input."""
    write_lines(list_line.where(col("file_name") == name), path)


def _entries(lines: DataFrame, name: str, *extra_columns: str) -> DataFrame:
    column, parse_entry = LIST_SPECS[name]
    entries = lines.select(parse_entry(col("line")).alias(column), *extra_columns)
    return entries.dropna(subset=[column])
