"""Tests for the LLM queries with production settings on the sample tables."""

import re
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from sitesunset.execution import get_shared_root
from sitesunset.llm import queries, queries_sql
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, perturb_text
from tests.support import bag, make_df


def sample(data_dir, table):
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


@pytest.mark.parametrize(
    "query", [queries.rule_verdicts, queries.duplicate_components, queries.exact_copies]
)
def test_query_matches_reference_sql(spark, sample_export, query):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_export}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(getattr(queries_sql, query.__name__.upper()))
    result = query(spark, sample_export)
    assert (result.columns, bag(result)) == (expected.columns, bag(expected.fetchall()))


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_export, tmp_path, query, label
):
    scored = query(spark, sample_export).toPandas().set_index("doc_id").sort_index()
    labels = sample(sample_export, "labels").set_index("doc_id")
    held_out = labels.index[scored.held_out[labels.index]]
    assert (scored.predicted[held_out] == labels[label][held_out]).mean() >= 0.92

    labels.loc[held_out, label] = 1 - labels[label][held_out]
    labels.reset_index().to_parquet(tmp_path / "labels.parquet")
    text_only_docs = sample(sample_export, "documents")[["doc_id", "text"]]
    text_only_docs.to_parquet(tmp_path / "documents.parquet")
    rescored = query(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    assert rescored.score.tolist() == pytest.approx(scored.score.tolist(), abs=1e-6)


def test_flags_documents_containing_a_benchmark_item(spark, sample_export):
    def load_normalized_texts(table):
        rows = sample(sample_export, table).itertuples(index=False)
        return {
            row[0]: " ".join(re.findall(r"\w+", row.text.casefold())) for row in rows
        }

    texts = load_normalized_texts("documents")
    items = load_normalized_texts("benchmark").values()
    expected = [
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    ]
    leaks_df = (
        queries.benchmark_leaks(spark, sample_export)
        .where("contaminated")
        .select("doc_id")
    )
    assert bag(leaks_df) == bag(expected) != bag([])


def run_pipeline(spark, data_dir, rows):
    lang_expr = "element_at(array('en', 'en', 'de', 'fr', 'es', NULL), int(doc_id % 6) + 1) AS lang"
    tables = {
        "documents": documents(spark, rows).selectExpr("*", lang_expr),
        "labels": make_df(spark, "doc_id bigint", [*range(60), 0, None]),
        "benchmark": make_df(
            spark, "item_id bigint, text string", [(1, generate_text("item", 30))]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return corpus_pipeline.run(spark, str(data_dir))


def test_each_pipeline_stage_is_applied(spark, tmp_path, monkeypatch):
    def spy_on_stage(name, stage):
        def run(spark, docs, sf_dir):
            inputs[name] = bag(docs.select("doc_id"))
            return stage(spark, docs, sf_dir)

        return name, run

    inputs, stages = {}, corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*stage) for stage in stages]
    )
    clean = [
        (n, generate_text(n, 45, ["", "", "d", "f", "e", ""][n % 6]))
        for n in range(120)
    ]
    duplicates = [(200, clean[0][1]), (201, perturb_text(clean[6][1], 1, 0))]
    leak = (202, f"{generate_text('before')} {generate_text('item', 30)}")

    result = run_pipeline(
        spark, tmp_path, [*clean, *duplicates, leak, *EDGE_CASE_ROWS]
    ).toPandas()

    rejected = inputs["quality_rules"] - inputs["near_duplicates"]
    assert rejected == bag([9001, 9002, 9003, 9004, 9006, None])
    assert inputs["near_duplicates"] - inputs["decontamination"] == bag(
        [200, 201, 9007]
    )
    assert inputs["decontamination"] - inputs["mixing"] == bag([202])
    assert inputs["sharding"] != inputs["mixing"]
    assert set(inputs["sharding"]) <= set(inputs["mixing"])
    assert len(result) == inputs["sharding"].total() and result.shard.nunique() == 16
    assert not result.duplicated(["shard", "slot"]).any()


def test_empty_corpus_produces_no_shards_and_cleans_up_intermediate_tables(
    spark, tmp_path
):
    shared_root = Path(urlparse(get_shared_root(spark)).path)
    paths_before = set(shared_root.glob("*/intermediate-*"))

    assert run_pipeline(spark, tmp_path, []).count() == 0

    assert list(shared_root.glob("*/pipeline-*/sharding"))
    assert set(shared_root.glob("*/intermediate-*")) == paths_before
