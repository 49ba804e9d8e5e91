"""Tests for JDBC reads and writes, using the Derby database embedded in Spark's JVM."""

import json
from contextlib import closing
from dataclasses import replace
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id

from sitesunset.changes import Append, Delete, Update
from sitesunset.config import Config
from sitesunset.environment import Environment
from sitesunset.operators.rollout import Tool
from sitesunset.plans import read_only, sites
from sitesunset.plans.job import LossLimitError
from sitesunset.sources.database import StaleReadError, apply_changes, read_table
from sitesunset.sources.schemas import SCHEMAS, column_types
from tests.support import (
    LOOKUPS,
    OWNER,
    POLICY,
    READ,
    RUN_TIME,
    WRITE,
    bag,
    foreseen,
    make_df,
    ids,
)

SQL_TYPES = {"string": "VARCHAR(99)", "timestamp_ntz": "TIMESTAMP"}
RENAMED_COLUMNS = {
    "site.title": "name",
    "site.site_id": "id",
    "action_log.site_id": "id",
}
PLATFORM_ROWS = {
    **LOOKUPS,
    "site": [("a1", None, "project", 1, RUN_TIME), ("a1 ", "Padded", None, 1, None)],
    "realm": [(1, "/site/a1"), (2, "/site/b1")],
    "user_id_map": [("ann", "o'neil")],
    "site_user": [
        ("a1", "ann", -1),
        ("a1", "ann", -1),
        ("a1", "bob", None),
        ("a1 ", "ann", 1),
    ],
    "realm_member": [
        (1, "ann", OWNER, "1", None),
        (1, "bob", None, " ", ""),
        (2, "ann", OWNER, "1", "1"),
    ],
    "realm_grant": [
        (1, OWNER, WRITE),
        (1, OWNER, WRITE),
        (1, OWNER, READ),
        (2, OWNER, WRITE),
    ],
    "site_page": [
        ("p1", "a1", "Old", None, None, None),
        ("p2", "a1", None, None, 2, "0"),
    ],
}


class PlatformDatabase:
    """Test database with all platform tables in one schema and some table and column overrides."""

    def __init__(self, spark, output):
        url = f"jdbc:derby:memory:test_{uuid4().hex};create=true"
        settings = {
            "url": url,
            "schema": "qa",
            "table_names": {"action_log": "audit"},
            "column_names": RENAMED_COLUMNS,
        }
        config = Config(
            "qa", output, database=settings, policy=POLICY, run_time=RUN_TIME
        )
        self.spark = spark
        self.env = Environment(spark, config)
        self.database = self.env.database
        for name, schema in SCHEMAS.items():
            columns = ", ".join(
                f"{self.database.column(name, column)} {SQL_TYPES.get(data_type, data_type)}"
                for column, data_type in column_types(schema).items()
                if column not in ("record_id", "prop_position")
            )
            self.execute(f"CREATE TABLE {self.database.qualified(name)} ({columns})")
            self.insert(name, PLATFORM_ROWS.get(name, []))

    def execute(self, statement):
        with closing(self.database.connect(self.spark)) as connection:
            connection.createStatement().execute(statement)

    def insert(self, name, rows):
        def to_sql_literal(value):
            if value is None or isinstance(value, int):
                return str(value).replace("None", "NULL")
            return "'" + str(value).replace("'", "''") + "'"

        for row in rows:
            values = ", ".join(map(to_sql_literal, row))
            self.execute(
                f"INSERT INTO {self.database.qualified(name)} VALUES ({values})"
            )

    def read(self, name):
        return read_table(self.spark, self.database, name)

    def staging_tables(self):
        catalog_df = self.spark.read.jdbc(self.database.url, "sys.systables")
        return [
            name
            for name in bag(catalog_df.select("tablename"))
            if name.startswith("STAGED")
        ]


@pytest.fixture
def platform(spark, tmp_path):
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return PlatformDatabase(spark, str(tmp_path / "output"))


def test_reads_are_partitioned_and_return_every_row_once(platform):
    users = [(f"{number:02x}-user", "eid") for number in range(64)]
    users += [
        (user_id, "eid") for user_id in ("", "x", "'q", "é1", "Zz", "20", "20 ", None)
    ]
    realms = [(key, "/site/x") for key in (*range(-40, 40), None)]
    platform.insert("user_id_map", users)
    platform.insert("realm", realms)

    for name, rows in [("user_id_map", users), ("realm", realms)]:
        df = platform.read(name)
        assert bag(df) == bag(PLATFORM_ROWS[name] + rows)
        assert max(bag(df.select(spark_partition_id())).values()) < len(rows) / 4


def test_database_run_writes_restorable_backups_to_warehouse(spark, platform):
    read_only.revoke_by_type(platform.env, ids(spark)).run_on_database()
    assert bag(platform.read("realm_grant")) == bag(PLATFORM_ROWS["realm_grant"][2:])
    assert bag(platform.env.tables()["staged_grants_24020108"]) == bag(
        PLATFORM_ROWS["realm_grant"][:2]
    )

    read_only.restore_by_id(
        platform.env, ids(spark, "a1"), "grants_24020108"
    ).run_on_database()
    assert bag(platform.read("realm_grant")) == bag(PLATFORM_ROWS["realm_grant"][1:])


def test_row_counts_are_validated_before_write_and_reported_after(spark, platform):
    strict_env = Environment(spark, replace(platform.env.config, max_loss=0.25))
    with pytest.raises(LossLimitError):
        read_only.revoke_by_id(strict_env, ids(spark, "a1")).run_on_database()
    assert platform.read("realm_grant").count() == 4

    read_only.revoke_by_id(platform.env, ids(spark, "a1")).run_on_database()

    (report_path,) = Path(platform.env.report_path("revoke_by_id")).glob("*.json")
    assert json.loads(report_path.read_text()) == {
        "realm_grant": {"before": 4, "after": 2}
    }
    assert platform.read("realm_grant").count() == 2


def test_links_are_deduplicated_and_reverted_without_position_column(spark, platform):
    tool = Tool("Move", "lms.iframe", "https://move.example.org/")
    links = [("~ann", "t1", "source", f"{tool.url}{page}") for page in "baa"]
    platform.insert("site", [("~ann", None, "myworkspace", 1, None)])
    platform.insert(
        "site_tool", [("t1", "p9", "~ann", tool.registration, 0, tool.title, None)]
    )
    platform.insert("tool_property", links)

    sites.remove_double_installs(platform.env, tool).run_on_database()
    assert bag(platform.read("tool_property")) == bag([(*links[1], None)])

    sites.revert(platform.env, tool, ids(spark, "ann", column="eid")).run_on_database()
    assert platform.read("tool_property").isEmpty()


def test_nulls_are_matched_and_assigned(spark, platform):
    tables = platform.env.base
    titles_df = make_df(
        spark, "site_id string, title string", [("a1", "New"), ("a1 ", None)]
    )
    changes = {
        "site_page": Delete(
            tables["site_page"], ids(spark, "a1"), col("title") == "Old"
        ),
        "site": Update(tables["site"], titles_df, "site_id"),
    }
    apply_changes(spark, platform.database, changes)
    assert bag(platform.read("site_page")) == bag(PLATFORM_ROWS["site_page"][1:])
    assert bag(platform.read("site").select("site_id", "title")) == bag(titles_df)


def test_retried_staging_write_does_not_insert_duplicates(spark, platform, monkeypatch):
    original_write = DataFrameWriter.jdbc

    def write_twice(writer, url, table, mode, options):
        original_write(writer, url, table, mode, options)
        original_write(writer, url, table, "append", options)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    changes = {"archive_site_user": Append(platform.env.base["site_user"])}
    apply_changes(spark, platform.database, changes)
    assert bag(platform.read("archive_site_user")) == bag(PLATFORM_ROWS["site_user"])


def test_run_can_be_retried_on_the_same_day_after_stale_read(
    spark, platform, monkeypatch
):
    def raise_stale_read(*args):
        raise StaleReadError

    job = read_only.revoke_by_id(platform.env, ids(spark, "a1"))
    with monkeypatch.context() as patch, pytest.raises(StaleReadError):
        patch.setattr("sitesunset.plans.job.apply_changes", raise_stale_read)
        job.run_on_database()
    platform.insert("realm_grant", [(1, OWNER, WRITE)])

    assert job.run_on_database()["realm_grant"] == 3

    tables = platform.env.tables()
    original_grants = PLATFORM_ROWS["realm_grant"]
    assert bag(tables["grants_20240201"]) == bag([*original_grants, (1, OWNER, WRITE)])
    assert bag(tables["unapplied_1_grants_20240201"]) == bag(original_grants)
    with pytest.raises(FileExistsError):
        job.run_on_database()


def test_staging_columns_are_sized_to_fit_long_values(spark, platform):
    platform.execute("CREATE TABLE qa.notes (note VARCHAR(9000))")
    notes_df = ids(spark, "n" * 8_192, None, column="note")

    apply_changes(spark, platform.database, {"notes": Append(notes_df)})

    assert bag(read_table(spark, platform.database, "notes", "note string")) == bag(
        notes_df
    )


def test_restores_grants_from_snapshot_table_in_database(spark, platform):
    platform.execute(
        "CREATE TABLE qa.grants_old AS SELECT * FROM qa.realm_grant WITH NO DATA"
    )
    platform.insert("grants_old", [(1, OWNER, WRITE), (2, OWNER, WRITE)])
    platform.execute("DELETE FROM qa.realm_grant")
    settings = {**platform.env.config.database, "snapshots": ["grants_old"]}
    env = Environment(spark, replace(platform.env.config, database=settings))

    read_only.restore_by_id(env, ids(spark, "a1"), "grants_old").run_on_database()

    assert bag(platform.read("realm_grant")) == bag([(1, OWNER, WRITE)])
