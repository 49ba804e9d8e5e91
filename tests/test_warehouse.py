import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sitesunset.changes import Append, Delete
from sitesunset.sources.keyed_table import KeyedTable
from sitesunset.sources.warehouse import (
    Commit,
    ConcurrentCommitError,
    TablePart,
    TableExistsError,
    Transaction,
    Warehouse,
)
from tests.support import (
    SimulatedCrash,
    bag,
    make_df,
    ids,
    get_partition_filters,
    count_operator_rows,
    settings,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    base = {"live": ids(spark, "a", "b", "c"), "log": ids(spark, "old")}
    return Warehouse(spark, str(tmp_path / "a folder, 100% odd"), base)


def delete(spark, tables, *keys):
    return {"live": Delete(tables["live"], ids(spark, *keys))}


def test_changes_become_visible_atomically_on_commit(spark, warehouse):
    with warehouse.transaction("job") as transaction:
        transaction.apply(
            {"log": Append(ids(spark, "a"))} | delete(spark, transaction.before, "a")
        )
        transaction.wait()
        pre_commit = warehouse.read()

    reopened = Warehouse(spark, warehouse.root, warehouse.base).read()
    assert (bag(pre_commit["live"]), bag(pre_commit["log"])) == (
        bag("abc"),
        bag(["old"]),
    )
    assert (bag(reopened["live"]), bag(reopened["log"])) == (
        bag("bc"),
        bag(["old", "a"]),
    )
    assert bag(reopened.appended("log")) == bag("a")
    assert bag(reopened.carried_over("log")) == bag(["old"])


def test_failed_job_or_write_commits_nothing(spark, warehouse):
    with pytest.raises(SimulatedCrash), warehouse.transaction("job") as transaction:
        transaction.append("log", ids(spark, "a"))
        raise SimulatedCrash
    with pytest.raises(PySparkException), warehouse.transaction("job") as transaction:
        transaction.append("log", ids(spark, "a"))
        transaction.replace("live", spark.range(1).selectExpr("1 DIV id AS site_id"))
    assert warehouse.read().number == 0


def test_later_of_two_conflicting_commits_is_rejected(spark, warehouse):
    with pytest.raises(ConcurrentCommitError), warehouse.transaction("slow") as slow:
        slow.apply(delete(spark, slow.before, "a"))
        with warehouse.transaction("fast") as fast:
            fast.apply(delete(spark, fast.before, "b"))
    assert bag(warehouse.read()["live"]) == bag("ac")


def test_every_version_stays_readable(warehouse):
    for version in range(1, 19):
        with warehouse.transaction("job") as transaction:
            transaction.mark("progress", version)
        assert warehouse.read().number == version
    assert warehouse.read(5).marks == {"progress": 5}
    with warehouse.transaction("idle"):
        pass
    assert warehouse.read().number == 18


def test_snapshots_are_never_overwritten_and_share_data_files(spark, warehouse):
    for name, key in [("first", "a"), ("second", "b")]:
        with warehouse.transaction("job") as transaction:
            transaction.snapshot("live", name)
            transaction.apply(delete(spark, transaction.before, key))
    for existing_name in ("first", "log"):
        with pytest.raises(TableExistsError), warehouse.transaction(
            "job"
        ) as transaction:
            transaction.snapshot("live", existing_name)

    tables = warehouse.read()
    assert [bag(tables[name]) for name in ("first", "second", "live")] == [
        bag("abc"),
        bag("bc"),
        bag("c"),
    ]
    assert tables.paths("second") == warehouse.read(1).paths("live")


def test_commits_reference_folders_not_files(spark, warehouse):
    with warehouse.transaction("load") as transaction:
        transaction.replace("live", ids(spark, *"abcdef").repartition(6))
    with warehouse.transaction("delete") as transaction:
        transaction.apply(delete(spark, transaction.before, "a"))

    assert bag(warehouse.read()["live"]) == bag("bcdef")
    assert [Path(path).is_dir() for path in warehouse.read().paths("live")] == [True]


def test_append_never_rewrites_existing_folders(spark, warehouse):
    with warehouse.transaction("batch") as transaction:
        transaction.append("many", ids(spark, "a"))
    with warehouse.transaction("as after 300 batches") as transaction:
        stored = transaction.commit.tables["many"]
        transaction.define(
            "many", stored._replace(parts=tuple(TablePart(f"p{n}") for n in range(300)))
        )
    with warehouse.transaction("batch") as transaction:
        transaction.append("many", ids(spark, "b"))

    assert transaction.after.paths("many")[:-1] == transaction.before.paths("many")
    assert bag(transaction.after.appended("many")) == bag("b")


def test_stored_table_filter_prunes_partitions(spark, warehouse):
    def make_sites_df(*rows):
        return make_df(spark, "site_id string, n int", rows)

    with warehouse.transaction("lay out") as transaction:
        transaction.replace("live", make_sites_df(("a", 1), ("b", 2), ("c", 11)), "n")
    with warehouse.transaction("change") as transaction:
        transaction.define("live", transaction.before.stored("live").where("n > 2"))
        transaction.append("live", make_sites_df(("d", 2)), "n")
        transaction.append("live", make_sites_df(), "n")

    before = transaction.before
    after = warehouse.read()
    pruned_df = warehouse.scan(before.stored("live").where("n <= 1"))
    assert bag(pruned_df) == bag("a") and count_operator_rows(pruned_df, "Scan") == 1
    assert "<= 1" in get_partition_filters(pruned_df)[0]
    assert (bag(before["live"]), bag(after["live"])) == (bag("abc"), bag("cd"))
    assert after.stored("live") == transaction.after.stored("live")
    assert "=" not in "".join(after.paths("live"))
    with pytest.raises(ValueError, match="wholly partitioned"):
        after.stored("log").where("n = 1")


def test_commit_json_accepts_bare_folder_name_as_part():
    tables = {
        "live": {"schema": "site_id string", "parts": ["live-1"], "extends_base": False}
    }
    commit = Commit.from_json(json.dumps({"job": "load", "tables": tables}))
    assert commit.tables["live"].parts == (TablePart("live-1"),)


def test_transaction_rejects_second_change_to_same_table(spark, warehouse):
    with pytest.raises(ValueError, match="already changed"):
        with warehouse.transaction("job") as transaction:
            transaction.apply(delete(spark, transaction.before, "a"))
            transaction.apply(delete(spark, transaction.before, "b"))


@pytest.mark.parametrize("name", ["../escape", "_hidden", "two words", ""])
def test_unsafe_table_names_are_rejected(spark, warehouse, name):
    with pytest.raises(ValueError, match="table name"), warehouse.transaction(
        "job"
    ) as transaction:
        transaction.append(name, ids(spark, "a"))


def test_keyed_table_is_stored_with_one_row_per_key(spark, warehouse):
    schema = "key string, total bigint, least int"
    table = KeyedTable("totals", schema, {"total": F.sum, "least": F.min})
    assert table.read(warehouse.read()).count() == 0

    for batch in range(1, 4):
        with warehouse.transaction("batch") as transaction:
            table.upsert(
                transaction,
                make_df(spark, schema, [("a", 1, -batch), ("b", 2, None)] * 2),
            )
        expected = [("a", 2 * batch, -batch), ("b", 4 * batch, None)]
        assert bag(spark.read.parquet(*warehouse.read().paths("totals"))) == bag(
            expected
        )


def test_small_upsert_into_large_table_shuffles_only_batch_keys(
    spark, warehouse, monkeypatch
):
    schema = "key bigint, kind string, total bigint"
    table = KeyedTable("totals", schema, {"total": F.sum})
    batch_df = make_df(spark, schema, [(None, None, 4), (7, None, 2), (7, "x", 3)])
    original_replace = Transaction.replace
    written_dfs = []
    with warehouse.transaction("load") as transaction:
        columns = ("nullif(id, 0) AS key", "string(NULL) AS kind", "1L AS total")
        table.upsert(transaction, spark.range(50_000).selectExpr(*columns))

    def spy_replace(transaction, name, df):
        written_dfs.append(df)
        original_replace(transaction, name, df)

    monkeypatch.setattr(Transaction, "replace", spy_replace)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        with warehouse.transaction("batch") as transaction:
            table.upsert(transaction, batch_df)
        assert count_operator_rows(written_dfs[0], "Exchange") <= 5

    totals = warehouse.read()["totals"]
    assert bag(totals.where("total > 1")) == bag(
        [(None, None, 5), (7, None, 3), (7, "x", 3)]
    )
    assert totals.count() == 50_001
