import pytest
from pyspark.sql.functions import col

from sitesunset.changes import Append, Delete, Insert, Update, combine_changes
from tests.support import bag, make_df, ids

PAGES = [
    ("Old", "a", 1),
    ("Old", "a", 1),
    (None, "a", 2),
    ("New", "a", 3),
    ("Old", "b", 4),
]


@pytest.fixture
def pages(spark):
    return make_df(
        spark, "title string, site_id string, extra int", [*PAGES, ("Old", None, 5)]
    )


def test_delete_keeps_rows_whose_condition_or_key_is_null(spark, pages):
    delete = Delete(pages, ids(spark, "a", "a", None), col("title") == "Old")
    assert bag(delete.rows) == bag(PAGES[:2])
    assert bag(delete.rows) + bag(delete.after) == bag(pages)


def test_update_can_set_null_and_keeps_other_columns(spark, pages):
    update = Update(
        pages, make_df(spark, "site_id string, title string", [("b", None)]), "site_id"
    )
    assert bag(update.rows) == bag([(None, "b", 4)])
    assert bag(update.after) == bag([*PAGES[:4], (None, "b", 4), ("Old", None, 5)])


def test_insert_matches_columns_by_name(spark, pages):
    insert = Insert(
        pages, make_df(spark, "site_id string, title string", [("c", "Added")])
    )
    assert bag(insert.after) == bag(pages) + bag([("Added", "c", None)])


def test_combine_changes_allows_only_appends_to_the_same_table(spark, pages):
    changes = {"log": Append(ids(spark, "a")), "pages": Delete(pages, ids(spark, "a"))}
    assert bag(
        combine_changes(changes, {"log": Append(ids(spark, "b"))})["log"].rows
    ) == bag("ab")
    with pytest.raises(ValueError, match="both jobs change pages"):
        combine_changes(changes, {"pages": Delete(pages, ids(spark, "b"))})
