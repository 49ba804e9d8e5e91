"""Entry points that run each operator with production settings on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic)
for a subset of the documents, and `benchmark` (item_id, text).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    sha2,
    when,
)

from sitesunset.llm.corpus import read_table
from sitesunset.llm.decontamination import flag_leaks
from sitesunset.llm.exact_duplicates import find_exact_duplicates
from sitesunset.llm.mixing import MixtureConfig, compute_mixing_rates
from sitesunset.llm.near_duplicates import find_near_duplicates
from sitesunset.llm.quality_classifier import fit_quality_model, measure
from sitesunset.llm.quality_rules import BASE_RULES, evaluate_rules
from sitesunset.llm.sharding import plan_shards
from sitesunset.llm.token_alignment import Tokenizers, count_links
from sitesunset.llm.toxicity import fit_toxicity
from sitesunset.llm.vocabularies import load_byte_level_bpe, load_sentence_piece_bpe

LANGUAGE_MIXTURE = MixtureConfig({"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15})
DECISION_THRESHOLD = 0.3
NUM_SHARDS = 16


def get_language_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the language of each hand-labelled document as its domain label."""
    languages = docs.select("doc_id", col("lang").alias("label"))
    return languages.join(labels.select("doc_id").distinct(), "doc_id", "left_semi")


def domain_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give each language its target share of tokens."""
    docs = read_table(spark, sf_dir, "documents")
    labels = get_language_labels(docs, read_table(spark, sf_dir, "labels"))
    domains = list(enumerate(LANGUAGE_MIXTURE.weights))
    posteriors = {f"p_{domain}": col("posteriors")[i] for i, domain in domains}
    shortfalls = {f"shortfall_{domain}": col("shortfalls")[i] for i, domain in domains}
    rates = compute_mixing_rates(docs, labels, LANGUAGE_MIXTURE)
    return rates.withColumns(posteriors | shortfalls).drop("posteriors", "shortfalls")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity. A quarter of the documents are held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, of=4)
    labels = read_table(spark, sf_dir, "labels").where(~held_out)
    model = fit_toxicity(docs, labels.select("doc_id", col("toxic").alias("label")))
    return _add_prediction(model.score(docs), held_out)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for quality. A fifth of the labels are held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, of=5)
    trusted = read_table(spark, sf_dir, "labels").where(
        ~held_out & (col("quality") == 1)
    )
    features_df = measure(docs, trusted)
    model = fit_quality_model(features_df)
    scores = model.score(features_df).withColumn("class_prior", lit(model.prior))
    return _add_prediction(scores, held_out)


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts, its base-rule and overall results, and the rules it failed."""
    base_rule_names = lit([rule.name for rule in BASE_RULES])
    return evaluate_rules(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, with the supporting evidence."""
    docs = read_table(spark, sf_dir, "documents")
    return flag_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to shards of equal byte size. Changing the shard count needs a new plan."""
    return plan_shards(read_table(spark, sf_dir, "documents"), NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
        "group_split",
    )


def duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is kept."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the document to keep."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def token_links(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align the output of two tokenizers for each document and report how common the links are."""
    docs = read_table(spark, sf_dir, "documents")

    def hash_groups(groups: Column) -> Column:
        return when(groups == "", "").otherwise(sha2(groups, 256))

    aligned = count_links(docs, load_standard_tokenizers(tokenizer_dir)).align(
        docs, hash_groups
    )
    return aligned.withColumnRenamed("groups", "groups_sha256")


def load_standard_tokenizers(tokenizer_dir: str | None = None) -> Tokenizers:
    """Load a byte-level and a SentencePiece BPE from `tokenizer_dir` (default `$TOKENIZER_DIR`)."""
    base_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    byte_bpe = load_byte_level_bpe(base_dir / "byte_bpe_50k.json")
    return Tokenizers(
        byte_bpe, load_sentence_piece_bpe(base_dir / "piece_bpe_32k.model")
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _add_prediction(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted"),
        *scores.drop("doc_id", "score").columns,
    )
