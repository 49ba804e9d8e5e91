"""Execution helpers: shared scratch storage, bounded collects and concurrent Spark actions."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from sitesunset.sources import files

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8
MAX_CATALOG_ROWS = 100_000

_early_cleanup: ContextVar[ExitStack | None] = ContextVar("early_cleanup", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sitesunset-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/sitesunset/{prefix}-{uuid4().hex}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory at a `new_shared_path` that is deleted when the application exits."""
    scratch_dir = new_shared_path(spark, prefix)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared directory as Parquet and read them back.

    The result is computed once, survives executor loss and has accurate size statistics, so Spark
    broadcasts it only if it really is small. The files are deleted when the application exits, or
    earlier inside `short_lived_intermediates`.
    """
    spark = rows.sparkSession
    scratch_dir = new_shared_path(spark, "intermediate")
    rows.write.parquet(scratch_dir)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    if cleanup := _early_cleanup.get():
        cleanup.callback(file_system.delete, hadoop_path, True)
    else:
        file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def short_lived_intermediates() -> Iterator[None]:
    """Delete the files that `materialize` writes within this context as soon as it exits.

    A long-running stream would otherwise fill the shared directory with each micro-batch.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_early_cleanup.reset, _early_cleanup.set(cleanup))
        yield


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for `rows` is within the auto-broadcast threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def prepare_for_join(rows: DataFrame) -> DataFrame:
    """Prepare `rows`, typically a small DataFrame, for a join with a large table.

    Spark estimates a filtered table's size from its input, so it would shuffle the large table
    before learning the actual size. Materialize `rows` unless the estimate allows a broadcast.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def collect_catalog(rows: DataFrame, description: str) -> list[Row]:
    """Collect a small lookup table, such as role or snapshot names; raise if it is too large."""
    collected = rows.limit(MAX_CATALOG_ROWS + 1).collect()
    if len(collected) > MAX_CATALOG_ROWS:
        raise ValueError(f"expected at most {MAX_CATALOG_ROWS} {description}")
    return collected


class ActionPool(ThreadPoolExecutor):
    """Thread pool that runs independent Spark actions in the submitting thread's job group."""

    def __init__(self, spark: SparkSession):
        super().__init__(MAX_CONCURRENT_ACTIONS)
        self._spark = spark

    def submit(self, action, /, *args, **kwargs) -> Future:
        wrapped_action = inheritable_thread_target(self._spark)(action)
        return super().submit(copy_context().run, wrapped_action, *args, **kwargs)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run `actions` concurrently and return their results in input order."""
    with ActionPool(spark) as pool:
        futures = [pool.submit(action) for action in actions]
    return [future.result() for future in futures]
