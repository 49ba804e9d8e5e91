"""Compare every query that has an exact result with its reference SQL on three exports."""

import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from sitesunset import queries
from sitesunset.config import ConfigError
from sitesunset.queries import rollout, rollout_sql
from tests.support import bag, connect_duckdb

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
}
QUERIES_REQUIRING_SNAPSHOT = {
    "grant_counts",
    "grant_snapshot_diff",
    "list_restorable_grants",
    "list_restorable_grants_batch",
    "reinstate_sites",
    "restore_grants_batch",
    "restore_grants_by_id",
    "run_all_batch_tasks",
    "write_change_review",
}


def drop_generated_ids(query):
    return lambda spark, export: query(spark, export).drop("page_id", "tool_id")


def get_query_sql_pairs():
    for module_info in pkgutil.iter_modules(queries.__path__, "sitesunset.queries."):
        if module_info.name.endswith("_sql") and not module_info.name.endswith(
            "common_sql"
        ):
            statements = vars(import_module(module_info.name))
            query_module = import_module(module_info.name.removesuffix("_sql"))
            for name, query in inspect.getmembers(query_module, inspect.isfunction):
                if name.upper() in statements and not name.startswith("_"):
                    yield pytest.param(query, statements[name.upper()], id=name)
    for query, sql in [
        (rollout.roll_out_tool_all_users, rollout_sql.ADDITIONS_FOR_ALL_USERS),
        (rollout.roll_out_tool_cohort, rollout_sql.ADDITIONS_FOR_COHORT),
    ]:
        yield pytest.param(drop_generated_ids(query), sql, id=query.__name__)


@pytest.fixture(scope="module")
def results(spark, request):
    """Submit the queries of all selected tests and yield their futures by (query, export name).

    Each query spends most of its time waiting, so several run concurrently in a thread pool.
    """

    def run_query(query, export):
        result_df = query(spark, export)
        return result_df.dtypes, bag(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["export_name"]): pool.submit(
            run_query, case["query"], request.getfixturevalue(case["export_name"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), list(get_query_sql_pairs()))
@pytest.mark.parametrize("export_name", ["sample_export", "odd_export", "empty_export"])
def test_query_matches_reference_sql(results, request, export_name, query, sql):
    future = results[query, export_name]
    if export_name == "empty_export" and query.__name__ in QUERIES_REQUIRING_SNAPSHOT:
        with pytest.raises(ConfigError, match="no snapshot"):
            future.result()
        return
    expected = connect_duckdb(request.getfixturevalue(export_name)).sql(sql)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]

    dtypes, rows = future.result()

    assert dtypes == list(zip(expected.columns, expected_types))
    assert rows == bag(expected.fetchall())
    assert rows or export_name == "empty_export"
