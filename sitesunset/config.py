"""Run configuration: environment, read-only policy, site lists and run timestamp."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import SparkSession

from sitesunset.sources import files

try:
    import yaml
except ImportError:
    yaml = None


class ConfigError(ValueError):
    """Raised when a run's settings are incomplete or invalid."""


@dataclass(frozen=True)
class ReadOnlyPolicy:
    """The `functions` to revoke from `roles` to make sites of the given `site_types` read-only."""

    site_types: tuple[str, ...]
    roles: tuple[str, ...]
    functions: tuple[str, ...]

    @classmethod
    def parse(cls, settings: Mapping[str, Any]) -> ReadOnlyPolicy:
        for key, names in settings.items():
            if not isinstance(names, (list, tuple)) or not all(
                isinstance(n, str) for n in names
            ):
                raise ConfigError(f"policy.{key} must be a list of names")
        return cls(**{key: tuple(names) for key, names in settings.items()})


def utc_seconds(time: datetime | str | None = None) -> datetime:
    """Return `time` (default: now) as a naive UTC datetime truncated to seconds."""
    timestamp = (
        datetime.fromisoformat(str(time)) if time else datetime.now(timezone.utc)
    )
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc)
    return timestamp.replace(tzinfo=None, microsecond=0)


@dataclass(frozen=True)
class Config:
    """Settings shared by all jobs, as opposed to job-specific arguments.

    Attributes:
        environment: Name of the platform instance, such as qa or production.
        output: Directory for the instance's modified tables, reports and streaming progress.
        export: Directory containing the instance's Parquet export. Never written to.
        catalog: Spark catalog database to read the tables from if there is no export.
        database: Connection settings for the live database. See `sources.database.Database`.
        policy: The read-only policy. Defaults to the policy stored with the tables.
        action_log_table: Table that audit rows are written to.
        snapshot: Grant snapshot to restore from. Intentionally has no default.
        exempt_file: File listing the sites to exclude from a batch run.
        restore_file: File listing the sites to restore in a batch run.
        tool_families: Mapping of inventory column to tool registration prefix, for platforms that
            use different names or additional tools.
        max_loss: Maximum fraction of any table that a single job or stream may delete.
            A job that would exceed it makes no changes. Unlimited if not set.
        run_time: Timestamp shared by all log rows and timestamped names in the run.
    """

    environment: str
    output: str
    export: str | None = None
    catalog: str | None = None
    database: Mapping[str, Any] | None = None
    policy: ReadOnlyPolicy | None = None
    action_log_table: str = "action_log"
    snapshot: str | None = None
    exempt_file: str | None = None
    restore_file: str | None = None
    run_time: datetime = field(default_factory=utc_seconds)
    tool_families: Mapping[str, str] = field(default_factory=dict)
    max_loss: float | None = None

    def __post_init__(self):
        if self.max_loss is not None and not 0 <= self.max_loss <= 1:
            raise ConfigError("max_loss is a share, from 0 to 1")

    @classmethod
    def parse(
        cls, settings: Mapping[str, Any], environment: str | None = None
    ) -> Config:
        """Build a configuration by merging an environment's overrides into the common settings."""
        merged = dict(settings)
        environments = merged.pop("environments", {})
        name = environment or merged.get("environment")
        if name not in environments:
            raise ConfigError(
                f"unknown environment {name!r}; choose from {sorted(environments)}"
            )
        merged.update(environments[name], environment=name)
        merged["run_time"] = utc_seconds(merged.get("run_time"))
        try:
            if merged.get("policy") is not None:
                merged["policy"] = ReadOnlyPolicy.parse(merged["policy"])
            return cls(**merged)
        except TypeError as error:
            raise ConfigError(f"missing or unknown setting: {error}") from error

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, environment: str | None = None
    ) -> Config:
        """Load a JSON or YAML configuration from any file system that Spark can access."""
        text = files.read_text(spark, path)
        if path.endswith(".json"):
            return cls.parse(json.loads(text), environment)
        if yaml is None:
            raise ConfigError(f"install PyYAML to read {path}, or use a .json file")
        return cls.parse(yaml.safe_load(text) or {}, environment)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write this configuration to a new JSON file that `load` can read back."""
        settings = asdict(self)
        name = settings.pop("environment")
        document = {"environment": name, "environments": {name: settings}}
        files.create_text_atomically(
            spark, path, json.dumps(document, indent=2, default=str)
        )
