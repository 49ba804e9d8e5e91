"""Tests for exports, ID lists, reports and config files. The malformed inputs are synthetic."""

from datetime import datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from sitesunset import execution
from sitesunset.config import Config, ConfigError
from sitesunset.operators.policy import resolve_policy
from sitesunset.sources import files
from sitesunset.sources.export import Export
from sitesunset.sources.id_lists import read_list
from sitesunset.sources.reports import read_tsv, write_table, write_tsv
from sitesunset.sources.schemas import SCHEMAS, column_types
from tests.support import POLICY, RUN_TIME, SimulatedCrash, bag, make_df, ids

EXAMPLE_CONFIG = str(Path(__file__).parents[1] / "examples" / "config.yaml")
SPECIAL_CHAR_TEXT = st.none() | st.text('a "\\\t\r\n#N,\ufeff😀', max_size=6)


def test_export_exposes_every_table_with_its_declared_schema(spark, sample_export):
    export = Export(spark, sample_export)
    for name, schema in SCHEMAS.items():
        assert export[name].dtypes == list(column_types(schema).items())
    assert {"grants_20210601", "grants_23030108"} < set(export)
    assert export.get("grants_19990101") is None


def test_read_list_accepts_text_file_or_control_table(spark, text_file):
    path = text_file("# sites\r\na1\r\n\r\na1\nb1 note\n0\nc\rd\nlast")
    assert bag(read_list(spark, path, "lock")) == bag(["a1", "a1", "0", "last"])
    assert bag(read_list(spark, path, "exempt")) == bag(
        ["a1", "a1", "b1", "0", "c\rd", "last"]
    )
    assert bag(read_list(spark, ids(spark, "a b", "a b", None), "lock")) == bag(
        ["a b", "a b"]
    )


def test_read_list_allows_empty_list_but_raises_on_missing_list(
    spark, text_file, tmp_path
):
    assert read_list(spark, text_file(""), "purge").count() == 0
    with pytest.raises(FileNotFoundError):
        read_list(spark, str(tmp_path / "missing.txt"), "purge")
    with pytest.raises(ConfigError):
        read_list(spark, None, "exempt")


@pytest.mark.parametrize("name", ["_exempt.txt", ".exempt.txt", "exempt[1].txt"])
def test_read_list_rejects_hidden_and_glob_file_names(spark, text_file, name):
    with pytest.raises(ConfigError, match="rename"):
        read_list(spark, text_file("a1\n", name), "exempt")


@given(
    rows=st.lists(
        st.tuples(SPECIAL_CHAR_TEXT, SPECIAL_CHAR_TEXT), min_size=30, max_size=80
    )
)
@example(
    rows=[
        (None, None),
        ("", ""),
        ("first", "second"),
        ("\\N", " "),
        ("x" * 100_000, "\r\n"),
    ]
)
def test_tsv_round_trip_is_lossless(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("tsv") / "log")
    schema = "first string, second string"
    write_tsv(make_df(spark, schema, rows), path)
    assert bag(read_tsv(spark, path, schema)) == bag(rows)


def test_reports_never_overwrite_existing_path(spark, tmp_path):
    first = write_table(ids(spark, "a"), str(tmp_path / "report"))
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(ids(spark, "b"), str(tmp_path / "report"))
    assert bag(first) == bag("a")


def test_example_config_matches_export_policy(spark, sample_export):
    qa, production = (
        Config.load(spark, EXAMPLE_CONFIG, name) for name in (None, "production")
    )
    stored = resolve_policy(Export(spark, sample_export)).names
    assert (qa.environment, qa.action_log_table) == ("qa", "action_log_qa")
    assert (production.export, production.action_log_table) == (None, "action_log")
    assert {
        field: tuple(sorted(names)) for field, names in vars(qa.policy).items()
    } == vars(stored)


def test_config_round_trips_and_is_never_overwritten(spark, tmp_path):
    config = Config(
        "qa", "out", "export", policy=POLICY, snapshot="grants_1", run_time=RUN_TIME
    )
    path = str(tmp_path / "config.json")
    config.save(spark, path)
    assert Config.load(spark, path) == config
    with pytest.raises(FileExistsError):
        config.save(spark, path)


def test_concurrent_file_creation_succeeds_in_only_one_thread(spark, tmp_path):
    path = str(tmp_path / "commit.json")

    def try_create(text):
        try:
            files.create_text_atomically(spark, path, text)
        except FileExistsError:
            return None
        return text

    results = execution.run_concurrently(
        spark, [partial(try_create, text) for text in "abcdefgh"]
    )

    assert list(filter(None, results)) == [files.read_text(spark, path)]


def test_run_time_is_converted_to_utc_and_truncated_to_seconds():
    settings = {
        "environments": {"qa": {"output": "o"}},
        "run_time": "2024-02-01T01:30:05.9+02:00",
    }
    assert Config.parse(settings, "qa").run_time == datetime(2024, 1, 31, 23, 30, 5)


@pytest.mark.parametrize(
    "mistake",
    [
        {"environment": "staging"},
        {"snapshott": "grants_1"},
        {"policy": {"roles": ["Owner"]}},
        {"policy": {"site_types": "project", "roles": [], "functions": []}},
    ],
)
def test_invalid_config_is_rejected(mistake):
    with pytest.raises(ConfigError):
        Config.parse(
            {"environment": "qa", "environments": {"qa": {"output": "o"}}} | mistake
        )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert execution.get_shared_root(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_catalog_rejects_oversized_input(spark):
    with pytest.raises(ValueError, match="at most"):
        execution.collect_catalog(spark.range(10**9), "roles")


def test_only_short_lived_intermediates_are_deleted_on_context_exit(spark):
    def materialize_file():
        (location,) = execution.materialize(ids(spark, "a").coalesce(1)).inputFiles()
        return Path(urlparse(location).path)

    outer_path = materialize_file()
    with pytest.raises(SimulatedCrash), execution.short_lived_intermediates():
        scoped_paths = [
            materialize_file(),
            *execution.run_concurrently(spark, [materialize_file]),
        ]
        assert all(path.exists() for path in scoped_paths)
        raise SimulatedCrash

    assert not any(path.exists() for path in scoped_paths)
    assert outer_path.exists() and materialize_file().exists()
