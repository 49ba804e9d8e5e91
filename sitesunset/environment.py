"""Binds a configuration to a Spark session and exposes its tables, policy, log and output paths."""

from __future__ import annotations

from functools import cached_property
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from sitesunset.config import Config, ConfigError
from sitesunset.functions.times import MINUTE_FORMAT
from sitesunset.operators.action_log import ActionLog
from sitesunset.operators.policy import ResolvedPolicy, resolve_policy
from sitesunset.session import tune_joins
from sitesunset.sources import files
from sitesunset.sources.catalog import CatalogTables
from sitesunset.sources.database import Database, DatabaseTables
from sitesunset.sources.export import Export
from sitesunset.sources.schemas import SCHEMAS, Tables, empty_table
from sitesunset.sources.warehouse import Version, Warehouse


class Environment:
    """Runtime context for jobs on one platform instance.

    `base` holds the platform's unmodified source tables. Jobs commit their changes to
    `warehouse`, which overlays them on the base tables. `base` and `policy` are derived from the
    configuration unless passed explicitly.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: Config,
        base: Tables | None = None,
        policy: ResolvedPolicy | None = None,
    ):
        tune_joins(spark)
        self.spark = spark
        self.config = config
        self.base = self._open_base() if base is None else base
        self.warehouse = Warehouse(spark, f"{config.output}/warehouse", self.base)
        self.log = ActionLog(config.run_time, config.action_log_table)
        self._given_policy = policy

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, name: str | None = None
    ) -> Environment:
        """Load the environment `name`, or the default environment, from a configuration file."""
        return cls(spark, Config.load(spark, path, name))

    def tables(self) -> Version:
        """Return the latest committed version of the tables."""
        return self.warehouse.read()

    def action_log(self, tables: Tables | None = None) -> DataFrame:
        """Return the action log from `tables` or the latest version; empty if not yet written."""
        log_df = (self.tables() if tables is None else tables).get(self.log.table)
        return (
            empty_table(self.spark, SCHEMAS["action_log"]) if log_df is None else log_df
        )

    @cached_property
    def policy(self) -> ResolvedPolicy:
        return self._given_policy or resolve_policy(self.base, self.config.policy)

    @cached_property
    def database(self) -> Database:
        if not self.config.database:
            raise ConfigError(
                f"environment {self.config.environment!r} names no database"
            )
        return Database(**self.config.database)

    def stamp(self, time_format: str = MINUTE_FORMAT) -> str:
        """Format the run timestamp for use in snapshot and report names."""
        return self.config.run_time.strftime(time_format)

    def report_path(self, name: str) -> str:
        return f"{self.config.output}/reports/{name}.{self.stamp()}"

    def unused_report_path(self, name: str) -> str:
        """Return `report_path`, adding a numeric suffix if needed so that reruns do not collide."""
        path = self.report_path(name)
        candidates = chain([path], (f"{path}.{suffix}" for suffix in count(2)))
        return next(
            candidate
            for candidate in candidates
            if not files.exists(self.spark, candidate)
        )

    def _open_base(self) -> Tables:
        if self.config.export:
            return Export(self.spark, self.config.export)
        if self.config.catalog:
            return CatalogTables(
                self.spark, self.config.catalog, self.config.action_log_table
            )
        return DatabaseTables(self.spark, self.database, self.config.action_log_table)
