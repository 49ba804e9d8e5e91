"""Settings and helpers for a trial run against an export."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sitesunset.config import Config
from sitesunset.environment import Environment
from sitesunset.execution import create_scratch_dir, run_concurrently
from sitesunset.operators.policy import select_target_sites
from sitesunset.operators.rollout import Tool
from sitesunset.sources.id_lists import parse_list_entries, write_list_file

RUN_TIME = datetime(2024, 2, 1)
SNAPSHOT = "grants_23030108"

MIGRATION_TOOL = Tool(
    title="Migration", registration="lms.iframe", url="https://tool.example.org"
)
COHORT_TOOL = replace(MIGRATION_TOOL, url="https://tool.example.org/")
# Administrator-configured prefixes to validate against the platform.
CUSTOM_TOOL_FAMILIES = {
    "chat": "vendor.lms.chat",
    "itunesu": "lms.itunesu",
    "podcast": "vendor.audio",
}


def configuration(spark: SparkSession, export: str) -> Config:
    """Build a config for `export` with an output directory that lasts until the application ends."""
    output_dir = create_scratch_dir(spark, "trial")
    return Config(
        environment="trial",
        export=export,
        output=output_dir,
        snapshot=SNAPSHOT,
        exempt_file=f"{output_dir}/lists/exempt",
        restore_file=f"{output_dir}/lists/restore",
        run_time=RUN_TIME,
    )


def environment(spark: SparkSession, export: str) -> Environment:
    return Environment(spark, configuration(spark, export))


def write_run_files(
    spark: SparkSession, export: str, *list_names: str, **overrides
) -> str:
    """Write the job inputs an administrator would supply: one text file per list, and a config.

    Return the path of the config file, which has `overrides` applied.
    """
    env = environment(spark, export)
    lines = env.base["list_line"]
    run_concurrently(
        spark,
        [
            partial(write_list_file, lines, n, list_file_path(env, n))
            for n in list_names
        ],
    )
    config_path = f"{env.config.output}/config.json"
    replace(env.config, **overrides).save(spark, config_path)
    return config_path


def environment_from_files(
    spark: SparkSession, export: str, *list_names: str, **overrides
) -> Environment:
    """Write a config file and the named lists as text, then load an environment from the config."""
    return Environment.from_file(
        spark, write_run_files(spark, export, *list_names, **overrides)
    )


def list_file_path(env: Environment, list_name: str) -> str:
    return f"{env.config.output}/lists/{list_name}"


def entries(env: Environment, list_name: str) -> DataFrame:
    """Return the entries of one of the export's lists as a control table."""
    return parse_list_entries(env.base["list_line"], list_name)


def targets(env: Environment) -> DataFrame:
    """Return the sites that a batch run makes read-only, given the export's exempt list."""
    return select_target_sites(env.base["site"], env.policy, entries(env, "exempt"))
