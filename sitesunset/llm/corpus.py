"""Helpers for reading a corpus, sampling its labels and joining results back to its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from sitesunset.execution import materialize
from sitesunset.llm.expressions import uniform
from sitesunset.session import tune_joins

MAX_BLOOM_FILTER_KEYS = 2**23
_KEYS_PER_BLOCK = 8
_BITS_PER_KEY = 4


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    tune_joins(spark)
    return spark.read.parquet(f"{directory}/{name}.parquet")


def row_key(**extra_fields: Column) -> Column:
    """Build a join key from `doc_id` and a text hash, so null and duplicate IDs join correctly.

    The key is cast to the type it has when read back from a table. Otherwise, a join to such a
    table would shuffle the rows even if they are already partitioned by key.
    """
    fields = {"doc_id": col("doc_id"), "text_hash": xxhash64("text"), **extra_fields}
    stored_type = ", ".join(f"{name}: bigint" for name in fields)
    return struct(*fields.values()).cast(f"struct<{stored_type}>").alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return `key` and `row`, a struct that nests all input columns to avoid name collisions."""
    return docs.select(row_key(), struct("*").alias("row"))


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one arbitrary row per `key`. Spark drops most duplicates before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return df.withColumn("copy", row_number).where("copy = 1").drop("copy")


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, max_keys: int = MAX_BLOOM_FILTER_KEYS
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `keys` and rows whose key definitely is not.

    Only the possible matches need to be shuffled for a join. They are found with a broadcast Bloom
    filter of 64-bit blocks. `keys` should be materialized. `max_keys` bounds the filter size: above
    it, all rows are returned as possible matches.
    """
    n_keys = keys.count()
    if n_keys > max_keys:
        return df, df.limit(0)
    block = pmod(xxhash64("key"), lit(n_keys // _KEYS_PER_BLOCK + 1)).alias("block")
    key_mask = expr(
        " | ".join(f"shiftleft(1L, hash({n}, key))" for n in range(_BITS_PER_KEY))
    )
    bloom_filter = keys.groupBy(block).agg(bit_or(key_mask).alias("bits"))
    joined = df.select("*", block).join(broadcast(bloom_filter), "block", "left")
    may_match = col("bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    return tuple(
        joined.where(condition).select(df.columns)
        for condition in (may_match, ~may_match)
    )


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return a materialized sample of at most `limit` rows, selected by content hash."""
    total = df.count()
    if total > limit:
        sample_key = uniform(*df.columns)
        df = (
            df.where(sample_key < (1.1 * limit + 100) / total)
            .orderBy(sample_key)
            .limit(limit)
        )
    return materialize(df)


def join_labels(
    docs: DataFrame, labels: DataFrame, limit: int, how: str = "inner"
) -> DataFrame:
    """Join the labels of at most `limit` documents, returning `doc_id`, `text` and `label`.

    `labels` has `doc_id` and `label`. Rows with a null in either are ignored, and the maximum is
    used if a document has several labels. The limit keeps the labels small enough to broadcast, so
    no text is shuffled.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    sample = bounded_sample(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")), limit
    )
    return docs.select("doc_id", "text").join(broadcast(sample), "doc_id", how)
