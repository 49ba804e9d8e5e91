"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the previous stage's output and the directory containing the `labels` and
`benchmark` tables. Its result is written to shared storage as Parquet and read back, so losing an
executor never recomputes an earlier stage. All document columns are preserved, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitesunset.execution import create_scratch_dir, short_lived_intermediates
from sitesunset.llm.corpus import read_table
from sitesunset.llm.decontamination import drop_leaks
from sitesunset.llm.mixing import resample_by_domain
from sitesunset.llm.near_duplicates import drop_near_duplicates
from sitesunset.llm.quality_rules import filter_by_rules
from sitesunset.llm.queries import LANGUAGE_MIXTURE, NUM_SHARDS, get_language_labels
from sitesunset.llm.sharding import assign_shards


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_rules(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, by smallest id. Texts without words never match."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Texts without words never match."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Randomly downsample or upsample documents so each language gets its target token share.

    A document with null text has no tokens and is kept exactly once.
    """
    return resample_by_domain(
        docs,
        get_language_labels(docs, read_table(spark, sf_dir, "labels")),
        LANGUAGE_MIXTURE,
    )


def pack_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot`. Each copy of a document gets a slot; null text counts as empty."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_domains),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    A stage's intermediate tables are removed as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = create_scratch_dir(spark, "pipeline")
    for name, stage in STAGES:
        with short_lived_intermediates():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
