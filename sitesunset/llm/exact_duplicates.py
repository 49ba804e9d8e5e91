"""Skew-resistant exact deduplication, balanced even when one text is a third of the corpus.

Duplicates are aggregated in three stages. Each stage groups by the full text, so a hash collision
never merges different texts:

1. Each task pre-aggregates the duplicates in its own partition before the shuffle.
2. The partial results are shuffled by digest and salt. A hot digest gets enough salts to spread it
   across the cluster; any other digest gets one salt, so its group is complete after this stage.
3. The per-salt results of each hot digest are merged. Only these texts are shuffled a second time.

Results are joined back to the input rows using the same salts. No Python runs on the executors.

Null text is treated as empty. Among duplicates, the row with the largest `doc_id` is kept, with
null IDs ranked lowest. Other columns do not affect the result, whatever their names, and empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    lower,
    max_by,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
)

from sitesunset.algorithms.joins import skew_join
from sitesunset.execution import materialize
from sitesunset.llm.expressions import empty_if_null

DIGEST_BYTES = 16
MAX_SALTED_DIGESTS = 100_000
_SALTS_PER_TASK = 4


def find_exact_duplicates(
    docs: DataFrame, digest_bytes: int = DIGEST_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    `keep_id` and `group_size` describe the group of rows with the same text. Identical rows each
    count toward the group size and all get the same result. `digest_bytes` is the length of the
    SHA-256 prefix used as the shuffle key; it never affects the result.
    """
    rows = _add_digest(docs, digest_bytes, col("doc_id"))
    digests = materialize(rows.drop("content"))
    salt_counts = _compute_salt_counts(digests)
    best = F.max("winner")

    def join_group_results(
        members: DataFrame, groups: DataFrame, *join_keys: str
    ) -> DataFrame:
        salt = explode(sequence(lit(0), col("n_salts") - 1)).alias("salt")
        salted_groups = groups.select(
            *join_keys, salt, col("winner").alias("keep_id"), "group_size"
        )
        return skew_join(
            _add_salt(members, salt_counts), salted_groups, [*join_keys, "salt"]
        ).select(
            col("winner").alias("doc_id"),
            "keep_id",
            "group_size",
            col("winner").eqNullSafe(col("keep_id")).alias("kept"),
            lower(F.hex("sha256")).alias("text_sha256"),
        )

    groups = _aggregate_duplicates(rows, salt_counts, best, with_content=False)
    collisions = materialize(groups.groupBy("digest").count().where("count > 1"))
    if collisions.isEmpty():
        return join_group_results(digests, groups, "digest")
    # Rows affected by a digest collision must be joined to their group on the full text.
    colliding_rows = skew_join(rows, collisions, "digest", "left_semi")
    collision_results = join_group_results(
        colliding_rows,
        _aggregate_duplicates(colliding_rows, salt_counts, best),
        "digest",
        "content",
    )
    return join_group_results(
        digests, groups.join(collisions, "digest", "left_anti"), "digest"
    ).union(collision_results)


def drop_exact_duplicates(
    docs: DataFrame, digest_bytes: int = DIGEST_BYTES
) -> DataFrame:
    """Keep the row with the largest `doc_id` per text, unchanged. Ties are broken arbitrarily."""
    # Avoid shuffling two copies of the text: the row struct only records whether it was null.
    row = struct("*").withField("text", when(col("text").isNotNull(), ""))
    rows = _add_digest(docs, digest_bytes, row)
    best = max_by("winner", struct("winner.doc_id"))
    groups = _aggregate_duplicates(
        rows, _compute_salt_counts(materialize(rows.select("digest"))), best
    )
    restored = col("winner").withField("text", concat("winner.text", "content"))
    return groups.select(inline(array(restored)))


def _add_digest(docs: DataFrame, digest_bytes: int, payload: Column) -> DataFrame:
    """Return `payload` as `winner`, with `content`, its hashes and the partition ID (`origin`)."""
    content = empty_if_null("text")
    return docs.select(
        payload.alias("winner"),
        content.alias("content"),
        unhex(sha2(content, 256)).alias("sha256"),
        spark_partition_id().alias("origin"),
    ).withColumn("digest", substring("sha256", 1, digest_bytes))


def _compute_salt_counts(digests: DataFrame) -> DataFrame:
    """Compute `n_salts` for each duplicated `digest` in over 1 / `MAX_SALTED_DIGESTS` of the rows.

    Fewer than `MAX_SALTED_DIGESTS` digests can qualify, which bounds the broadcast size.
    """
    n_partitions = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_fraction = col("count") / max(digests.count(), 1)
    counts = digests.groupBy("digest").count()
    hot_digests = counts.where(
        (col("count") > 1) & (row_fraction * MAX_SALTED_DIGESTS > 1)
    )
    n_salts = ceil(row_fraction * n_partitions * _SALTS_PER_TASK).cast("int") + 1
    return materialize(hot_digests.select("digest", n_salts.alias("n_salts")))


def _add_salt(rows: DataFrame, salt_counts: DataFrame) -> DataFrame:
    """Add a `salt` based on the input partition, so duplicates pre-aggregate before the shuffle."""
    with_salt_counts = rows.join(broadcast(salt_counts), "digest", "left").fillna(
        1, ["n_salts"]
    )
    return with_salt_counts.withColumn("salt", col("origin") % col("n_salts"))


def _aggregate_duplicates(
    rows: DataFrame, salt_counts: DataFrame, best: Column, with_content: bool = True
) -> DataFrame:
    """Return `digest`, `n_salts`, `content`, `winner` and `group_size` for each distinct text.

    `best` is the aggregate expression that selects the `winner` of each group.
    """
    group_keys = ["digest", "n_salts", "content"]
    best = best.alias("winner")
    # Spark runs this aggregation twice: within each partition, and again after the shuffle.
    by_salt = _add_salt(rows, salt_counts).groupBy(*group_keys, "salt")
    partial_groups = by_salt.agg(best, count("*").alias("group_size"))
    is_salted = col("n_salts") > 1
    content = when(is_salted | with_content, col("content"))
    partial_groups = materialize(
        partial_groups.withColumn("content", content).drop("salt")
    )
    merged_groups = (
        partial_groups.where(is_salted)
        .groupBy(*group_keys)
        .agg(best, F.sum("group_size"))
    )
    return partial_groups.where(~is_salted).union(merged_groups)
