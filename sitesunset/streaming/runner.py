"""Run streaming jobs with exactly-once semantics for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from sitesunset.environment import Environment
from sitesunset.execution import short_lived_intermediates
from sitesunset.functions.times import time_bucket
from sitesunset.sources.export import (
    FILE_SCHEMAS,
    SHARED_FILE_TABLES,
    Export,
    extract_table,
)
from sitesunset.sources.schemas import Tables
from sitesunset.sources.warehouse import ConcurrentCommitError, Transaction, Version

MAX_BATCH_BYTES = 64 * 1024**3
# By default, Spark ignores files over a week older than the newest, which can skip moved files.
ANY_FILE_AGE = "36500d"
ARRIVAL_COLUMNS = {"site_record": "arrived_at", "raw_text": "received_at"}
# A stream has two feeds, each with its own checkpoint and batch IDs.
LIVE, BACKFILL = "live", "backfill"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that incrementally updates a result from arriving files.

    Attributes:
        summary: One-line description of the result.
        inputs: Input table names. Arriving files use the export's schema for these tables.
        absorb: Processes one micro-batch of the input tables within a transaction.
        result: Reads the current result from the stored tables.
    """

    name: str
    summary: str
    inputs: tuple[str, ...]
    absorb: Callable[[Environment, Transaction, Tables], None]
    result: Callable[[Version], DataFrame]

    @property
    def file(self) -> str:
        (file,) = {SHARED_FILE_TABLES[table].file for table in self.inputs}
        return file

    def relevant(self, df: DataFrame) -> DataFrame:
        return df.where(
            " OR ".join(SHARED_FILE_TABLES[t].condition for t in self.inputs)
        )


def absorb_batch(
    env: Environment, job: StreamJob, rows: DataFrame, batch_id: int, feed: str = LIVE
) -> None:
    """Atomically commit a batch's writes with its ID, skipping a batch that is already committed.

    Spark replays a batch if it stopped between this commit and its own checkpoint. If another job
    or stream commits first, the batch is retried against the new table version.
    """
    batch_id_key = f"stream:{job.name}:{feed}"
    batch = {table: extract_table(rows, table) for table in job.inputs}
    while True:
        with suppress(ConcurrentCommitError), short_lived_intermediates():
            with env.warehouse.transaction(batch_id_key) as transaction:
                last_batch_id = transaction.before.marks.get(batch_id_key, -1)
                if last_batch_id > batch_id:
                    raise RuntimeError(
                        f"the checkpoint of {job.name} is older than its tables"
                    )
                if last_batch_id < batch_id:
                    job.absorb(env, transaction, batch)
                    transaction.mark(batch_id_key, batch_id)
            return


def follow(
    env: Environment,
    job: StreamJob,
    inbox: str,
    interval: str | None = None,
    feed: str = LIVE,
) -> StreamingQuery:
    """Start a query on new Parquet files in `inbox`, triggered once or every `interval` if set."""
    reader = env.spark.readStream.schema(FILE_SCHEMAS[job.file]).option(
        "maxFileAge", ANY_FILE_AGE
    )
    stream = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(inbox)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        job.relevant(stream)
        .writeStream.foreachBatch(
            lambda df, batch_id: absorb_batch(env, job, df, batch_id, feed)
        )
        .option(
            "checkpointLocation",
            f"{env.config.output}/streams/{job.name}/{feed}/checkpoint",
        )
        .trigger(**trigger)
        .start()
    )


def backfill(env: Environment, job: StreamJob, export: Export) -> DataFrame:
    """Process historical data directly from an export's files and return the result.

    Idempotent: calling it again only resumes an interrupted backfill.
    """
    follow(env, job, export.file_pattern(job.file), feed=BACKFILL).awaitTermination()
    return job.result(env.tables())


def replay(
    env: Environment, job: StreamJob, export: Export, n_deliveries: int = 2
) -> DataFrame:
    """Replay an export through a stream and return the result.

    The export's rows are written to the inbox in arrival order, split into `n_deliveries` chunks.
    The stream stops after each chunk and resumes from its checkpoint, as in a scheduled run.
    """
    if env.tables().number:
        raise ValueError("a drill needs an output folder that no job has written to")
    inbox = f"{env.config.output}/streams/{job.name}/inbox"
    df = job.relevant(export.file(job.file))
    arrival = time_bucket(col(ARRIVAL_COLUMNS[job.file]), seconds=1)
    probabilities = [i / n_deliveries for i in range(1, n_deliveries)]
    boundaries = df.select(arrival.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    for start, end in pairwise([float("-inf"), *boundaries, float("inf")]):
        df.where((arrival > start) & (arrival <= end)).write.mode("append").parquet(
            inbox
        )
        follow(env, job, inbox).awaitTermination()
    return job.result(env.tables())
