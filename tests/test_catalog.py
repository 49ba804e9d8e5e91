from uuid import uuid4

import pytest

from sitesunset.config import Config, ConfigError
from sitesunset.environment import Environment
from sitesunset.operators import grants
from sitesunset.plans import sites
from sitesunset.sources.schemas import SCHEMAS, column_types
from tests.support import RUN_TIME, bag, make_df


@pytest.fixture
def replica(spark, tmp_path):
    """Return an Environment factory that saves (schema, rows) tables to a new catalog database."""
    namespace = f"replica_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {namespace} LOCATION '{tmp_path / 'replica'}'")

    def make_environment(**tables):
        for name, (schema, rows) in tables.items():
            make_df(spark, schema, rows).write.saveAsTable(f"{namespace}.{name}")
        config = Config(
            "qa", str(tmp_path / "output"), catalog=namespace, action_log_table="audit"
        )
        return Environment(spark, config)

    return make_environment


def test_job_preserves_undeclared_columns_and_does_not_modify_catalog(replica):
    schema = f"theme string, {SCHEMAS['site_page'].replace('site_order int', 'SITE_ORDER bigint')}"
    env = replica(site_page=(schema, [("dark", "p1", "a1", "Move", "0", 7, "0")]))

    pages_df = sites.reposition(env, "Move").run().after["site_page"]

    assert pages_df.dtypes == [
        *column_types(SCHEMAS["site_page"]).items(),
        ("theme", "string"),
    ]
    assert bag(pages_df.select("site_order", "theme")) == bag([(2, "dark")])
    assert bag(env.base["site_page"].select("site_order")) == bag([7])


def test_discovers_snapshots_and_configured_action_log(replica):
    log_row = (RUN_TIME, "a1", "X")
    env = replica(
        grants_1=(SCHEMAS["realm_grant"], [(1, 2, 3)]),
        audit=(
            "action_time timestamp_ntz, site_id string, action_taken string",
            [log_row],
        ),
    )
    assert grants.list_snapshot_names(env.tables()) == ["grants_1"]
    assert bag(env.action_log()) == bag([(None, *log_row)])
    assert env.tables()["archive_roster"].isEmpty()


def test_missing_column_error_includes_column_name(replica):
    env = replica(realm=("realm_key bigint", [1]))
    with pytest.raises(ConfigError, match="realm_id"):
        env.base["realm"]
