import pytest

from tests.support import settings


@pytest.fixture(autouse=True, scope="package")
def few_tasks(spark):
    """Limit parallelism to three tasks, which gives the same coverage on these tiny tables."""
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "3",
    }
    with settings(spark, overrides):
        yield
