"""Helpers for building small test tables and comparing results."""

import re
from collections import Counter
from collections.abc import Mapping
from contextlib import contextmanager
from datetime import datetime
from threading import Event, Thread

import duckdb
import pyarrow as pa

from sitesunset.changes import Append
from sitesunset.config import ReadOnlyPolicy
from sitesunset.sources.export import FILE_SCHEMAS
from sitesunset.sources.schemas import SCHEMAS, column_types

RUN_TIME = datetime(2024, 2, 1, 8, 5, 59)

OWNER, MEMBER, GUEST = 1, 2, 3
READ, WRITE, MANAGE = 11, 12, 13
LOOKUPS = {
    "realm_role": [(OWNER, "Owner"), (MEMBER, "Member"), (GUEST, "Guest")],
    "realm_function": [
        (READ, "content.read"),
        (WRITE, "content.new"),
        (MANAGE, "site.upd"),
    ],
}
POLICY = ReadOnlyPolicy(
    ("project", "course"), ("Owner", "Member"), ("content.new", "site.upd")
)

PLAIN_FILES = ("site", "site_user", "site_page", "user_id_map", "realm", "realm_grant")
EXPORT_FILES = (*PLAIN_FILES, "realm_member", *FILE_SCHEMAS)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


class SimulatedCrash(Exception):
    """A failure injected by a test."""


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config values, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def losing_workers(spark, every=3):
    """Simulate losing the worker that holds all shuffle files, once per `every` jobs.

    This forces Spark to recompute any shuffle output it still needs. Yields the affected job IDs.
    """
    sc = spark.sparkContext
    stop_event = Event()
    affected_jobs = []
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()

    def inject_worker_loss():
        while not stop_event.wait(0.01):
            job_id = min(sc.statusTracker().getActiveJobsIds(), default=None)
            if job_id is not None and (
                not affected_jobs or job_id >= affected_jobs[-1] + every
            ):
                scheduler.workerRemoved("worker", host, "lost for a test")
                affected_jobs.append(job_id)

    thread = Thread(target=inject_worker_loss)
    thread.start()
    try:
        yield affected_jobs
    finally:
        stop_event.set()
        thread.join()


def arrow_schema(schema):
    return pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in column_types(schema).items()}
    )


def arrow_table(schema, rows):
    """Build an Arrow table from dicts, tuples or scalars. Missing columns are null."""

    def to_dict(row):
        if isinstance(row, dict):
            return row
        return dict(zip(schema.names, row if isinstance(row, tuple) else (row,)))

    return pa.Table.from_pylist([to_dict(row) for row in rows], schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(arrow_table(arrow_schema(schema), rows), schema)


def ids(spark, *values, column="site_id"):
    return make_df(spark, f"{column} string", values)


class InMemoryTables(Mapping):
    """Mapping of table names to DataFrames built from the given rows.

    Lookup tables default to `LOOKUPS`, and all other tables default to empty.
    """

    def __init__(self, spark, rows):
        self._spark = spark
        self._rows = dict.fromkeys(SCHEMAS, ()) | LOOKUPS | rows

    def __getitem__(self, name):
        return make_df(
            self._spark, SCHEMAS.get(name, SCHEMAS["realm_grant"]), self._rows[name]
        )

    def __iter__(self):
        return iter(self._rows)

    def __len__(self):
        return len(self._rows)


def bag(rows):
    """Convert rows or a DataFrame to a multiset. Single-column rows are unwrapped to scalars."""

    def normalize_value(value):
        if isinstance(value, float):
            return round(value, 9)
        return tuple(value) if isinstance(value, list) else value

    def normalize_row(row):
        values = tuple(map(normalize_value, row if isinstance(row, tuple) else (row,)))
        return values[0] if len(values) == 1 else values

    return Counter(
        map(normalize_row, rows.collect() if hasattr(rows, "collect") else rows)
    )


def get_physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def get_partition_filters(rows):
    """Return the partition pruning filters of each file scan in the physical plan."""
    with settings(rows.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}):
        return re.findall(
            r"PartitionFilters: \[(.*?)\], Pushed", get_physical_plan(rows.select("*"))
        )


def count_operator_rows(rows, operator):
    """Execute `rows` and return the total rows output by the plan's Scan or Exchange operators."""

    def sum_metric(node):
        children = node.children()
        child_total = sum(sum_metric(children.apply(i)) for i in range(children.size()))
        is_match = node.nodeName().startswith(operator)
        return child_total + (node.metrics().apply(metric).value() if is_match else 0)

    metric = {"Scan": "numOutputRows", "Exchange": "shuffleRecordsWritten"}[operator]
    with settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        rows = rows.select("*")
        rows.collect()
    return sum_metric(rows._jdf.queryExecution().executedPlan())


def foreseen(job):
    """Return each table's expected contents from the job's preview, assuming an empty history."""
    return {
        name: bag(change.rows if isinstance(change, Append) else change.after)
        for name, change in job.preview().items()
    }


def connect_duckdb(export_dir):
    """Open a DuckDB connection with a view for each export file."""
    connection = duckdb.connect()
    for name in EXPORT_FILES:
        connection.read_parquet(f"{export_dir}/{name}.parquet").create_view(name)
    return connection
