from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import spark_partition_id

from sitesunset.llm import exact_duplicates
from sitesunset.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import bag, get_physical_plan, settings

LONG_TEXT = generate_text("long", 30_000)
NEAR_MISSES = ["same", "Same", "same ", "same\n", "café", "café", LONG_TEXT + "!"]
TEXTS = [
    *(generate_text(n % 300, 6) for n in range(700)),
    *NEAR_MISSES * 2,
    LONG_TEXT,
    *["hot"] * 350,
]
ROWS = [*enumerate(TEXTS, -5), *EDGE_CASE_ROWS]


def group_by_text(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append((doc_id, text))
    return groups


def winner(members):
    return max(members, key=lambda row: (row[0] is not None, row[0] or 0))


def reference_dedup_results(rows):
    for text, members in group_by_text(rows).items():
        keep_id, digest = winner(members)[0], sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, keep_id, len(members), doc_id == keep_id, digest)
            for doc_id, _ in members
        )


@pytest.mark.parametrize("max_salted", [100_000, 10, 1])
@pytest.mark.parametrize("digest_bytes", [16, 1])
def test_groups_by_exact_text_regardless_of_digest_size_and_salting(
    spark, monkeypatch, digest_bytes, max_salted
):
    """A one-byte digest forces hash collisions for most texts."""
    monkeypatch.setattr(exact_duplicates, "MAX_SALTED_DIGESTS", max_salted)
    docs = documents(spark, ROWS).repartition(5, "doc_id")

    assert bag(find_exact_duplicates(docs, digest_bytes)) == bag(
        reference_dedup_results(ROWS)
    )
    expected_rows = [winner(members) for members in group_by_text(ROWS).values()]
    assert bag(drop_exact_duplicates(docs, digest_bytes)) == bag(
        documents(spark, expected_rows)
    )


def test_deduplication_preserves_columns_and_null_text(spark):
    rows = [(1, "a"), (2, "a"), (3, ""), (4, None)]
    conflicting_columns = (
        "doc_id AS winner",
        "map(1, doc_id) AS digest",
        "'own' AS content",
        "0 AS salt",
    )
    docs = documents(spark, rows).selectExpr(*conflicting_columns, "*")

    deduplicated_df = drop_exact_duplicates(docs)

    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(deduplicated_df.collect()) == docs.where("doc_id IN (2, 4)").collect()
    assert bag(find_exact_duplicates(docs)) == bag(reference_dedup_results(rows))


def test_hot_key_is_spread_across_partitions(spark):
    text_expr = "IF(id % 4 > 0, 'hot', string(id)) AS text"
    docs = spark.range(0, 24_000, 1, 48).selectExpr("id AS doc_id", text_expr)
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, shuffle_conf):
        result_df = find_exact_duplicates(docs)
        partition_sizes = bag(result_df.select(spark_partition_id()))

    assert (
        partition_sizes.total() == 24_000 and max(partition_sizes.values()) < 24_000 / 5
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
