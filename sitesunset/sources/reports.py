"""Report file I/O. Every writer fails if the path exists and writes one file per task."""

from __future__ import annotations

import logging
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

logger = logging.getLogger(__name__)

TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_tsv(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write TSV files, quoting values that contain tabs, quotes or line breaks.

    Nulls are written as empty fields and empty strings as `""`. The `partition_by` columns become
    `column=value` directories.
    """
    df.write.options(**TSV_OPTIONS).partitionBy(*partition_by).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_tsv` losslessly."""
    reader = spark.read.schema(schema).options(**TSV_OPTIONS)
    # With the default `nullValue`, Spark would also read a quoted empty string as null.
    return reader.csv(path, multiLine=True, mode="FAILFAST", nullValue=uuid4().hex)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet files and return a DataFrame that reads them back."""
    df.write.parquet(path)
    logger.info("all rows are in %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_sorted(
    df: DataFrame, path: str, *order_by: Column | str, tsv: bool = False
) -> DataFrame:
    """Write Parquet or TSV files, globally sorted in file name order, and return the written rows.

    End `order_by` with a key column so that a skewed value can be split across several tasks.
    """
    if not tsv:
        return write_table(df.orderBy(*order_by), path)
    write_tsv(df.orderBy(*order_by), path)
    return read_tsv(df.sparkSession, path, df.schema)


def write_sorted_list(values: DataFrame, path: str) -> None:
    """Write a single-column DataFrame as lines of text, sorted by code point."""
    values.orderBy(*values.columns).write.text(path, lineSep="\n")
