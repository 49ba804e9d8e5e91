"""Changes with a key list too large to broadcast shuffle little more than the matching rows."""

import pytest
from pyspark.sql.functions import col, when

from sitesunset.algorithms import sieve
from sitesunset.changes import Delete, Update
from sitesunset.execution import materialize
from tests.support import bag, make_df, count_operator_rows, settings

ROWS, LISTED = 20_000, 100


@pytest.fixture(autouse=True)
def no_list_is_short(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def table(spark):
    """Return a skewed table in which key 1 has a third of the rows."""
    return materialize(
        spark.range(ROWS).selectExpr("id", "IF(id % 3 = 1, 1, id DIV 3) AS key")
    )


@pytest.fixture
def keys(spark):
    return materialize(spark.range(10, 10 + LISTED).toDF("key"))


@pytest.mark.parametrize("blocks", [sieve.MAX_BLOCKS, 16, 1])
def test_saturated_filter_loses_no_rows_and_has_no_false_negatives(
    table, keys, blocks, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", blocks)

    candidates, unmatched = map(bag, sieve.split_by_key_filter(table, keys))

    assert candidates + unmatched == bag(table)
    assert candidates >= bag(table.where(col("key").between(10, 9 + LISTED)))


def test_multi_page_filter_matches_all_keys_with_few_false_positives(spark):
    may_be_even = sieve.build_key_filter(spark.range(0, ROWS, 2))
    even, odd = (
        spark.range(start, ROWS, 2).where(may_be_even).count() for start in (0, 1)
    )
    assert even == ROWS / 2 and odd < even / 100


def test_only_changed_rows_are_shuffled(table, keys):
    is_listed = col("key").between(10, 9 + LISTED)
    negated = table.withColumn("id", when(is_listed, -col("key")).otherwise(col("id")))
    delete = Delete(table, keys)
    update = Update(table, keys.withColumn("id", -col("key")), "key")
    expected = [
        table.where(is_listed),
        table.where(~is_listed),
        negated.where(is_listed),
        negated,
    ]

    for df, expected_df in zip(
        [delete.rows, delete.after, update.rows, update.after], expected
    ):
        assert bag(df) == bag(expected_df)
        assert count_operator_rows(df, "Exchange") <= 3 * LISTED


def test_joined_once_materializes_only_deleted_rows_for_both_outputs(table, keys):
    delete = Delete(table, keys).joined_once()

    assert count_operator_rows(delete.rows, "Scan") == delete.rows.count() == 2 * LISTED
    assert count_operator_rows(delete.after, "Exchange") == 0
    assert bag(delete.rows) + bag(delete.after) == bag(table)


@pytest.mark.parametrize("key_type", ["bigint", "int"])
@pytest.mark.parametrize("listed", [[], [("a", 1), ("a", 1), ("b", None), (None, 2)]])
def test_delete_follows_sql_semantics_for_null_and_duplicate_keys(
    spark, key_type, listed
):
    rows = [
        ("a", 1, 1),
        ("a", 1, 1),
        ("a", 1, None),
        ("a", 2, 1),
        ("b", None, 1),
        (None, 2, 1),
    ]
    table = make_df(spark, "site string, realm bigint, flag int", rows)
    keys = make_df(spark, f"site string, realm {key_type}", listed)
    delete = Delete(table, keys, col("flag") == 1)
    deleted = bag(rows[:2] if listed else [])

    for variant in (delete, delete.joined_once()):
        assert (bag(variant.rows), bag(variant.after)) == (deleted, bag(rows) - deleted)
