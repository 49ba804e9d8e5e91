"""Reader for membership service responses captured as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitesunset.sources import files


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the `response` table, one row per file, with its modification time as `received_at`."""
    files.require_exists(spark, path)
    raw_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    since_epoch = "unix_seconds(_metadata.file_modification_time) * INTERVAL 1 SECOND"
    return raw_df.selectExpr(
        "xxhash64(_metadata.file_path) AS text_id",
        f"TIMESTAMP_NTZ '1970-01-01' + {since_epoch} AS received_at",
        "value AS payload",
    )
