"""Find a column's most frequent values without shuffling all of its distinct values."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

NUM_BUCKETS = 4_096


def find_heavy_hitters(df: DataFrame, column: str, min_share: Fraction) -> DataFrame:
    """Return the values of `column` found in at least `min_share` of all rows, with `row_count`.

    A first pass counts rows per hash bucket, collecting at most `NUM_BUCKETS` counts. A heavy
    hitter's bucket must also reach the threshold, so only the rows in those buckets are then
    counted by value (Fang et al., VLDB 1998).
    """
    bucket = expr(f"pmod(xxhash64({column}), {NUM_BUCKETS})")
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    min_count = ceil(min_share * sum(bucket_counts.values()))
    candidates = df.where(
        bucket.isin([idx for idx, count in bucket_counts.items() if count >= min_count])
    )
    counts = candidates.groupBy(column).agg(F.count("*").alias("row_count"))
    return counts.where(col("row_count") >= min_count)
