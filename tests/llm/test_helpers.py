import re
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from sitesunset.llm.batches import tokenize_alphanumeric, tokenize_whitespace, total
from sitesunset.llm.corpus import (
    bounded_sample,
    to_keyed_rows,
    join_labels,
    split_by_bloom_filter,
)
from sitesunset.llm.expressions import find_match_spans, mask_spans, running
from sitesunset.llm.logistic import fit_platt_scaling, sigmoid
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import bag, make_df, ids


@settings(max_examples=200)
@given(st.lists(st.text("aAbé\x00 \t\n\x0b😀.", max_size=40), min_size=1, max_size=6))
def test_token_hashes_match_iff_tokens_are_equal(texts):
    encoded = [text.encode() for text in texts]
    tokens = tokenize_whitespace(encoded)
    expected = [text.lower().split() for text in encoded]

    assert tokens.counts.tolist() == list(map(len, expected))
    flattened = sum(expected, [])
    assert (
        len(set(zip(flattened, tokens.hashes)))
        == len(set(flattened))
        == len(set(tokens.hashes))
    )


def test_alphanumeric_tokenizer_ignores_case_and_punctuation_and_tolerates_invalid_utf8():
    tokens = tokenize_alphanumeric(
        ["«Straße», É-1!".encode(), "STRASSE é 1".encode(), b"\xff"]
    )
    assert tokens.counts.tolist() == [3, 3, 1]
    assert tokens.hashes[:3].tolist() == tokens.hashes[3:6].tolist()


def test_running_sums(spark):
    arrays = [list(range(1, size + 1)) for size in (0, 1, 2, 3, 8, 9, 64, 100)]
    df = spark.createDataFrame([(values,) for values in arrays], "values array<int>")
    sums_df = df.select(running(col("values"), lambda a, b: a + b))
    assert [row[0] for row in sums_df.collect()] == [
        list(accumulate(values)) for values in arrays
    ]


def test_match_spans_use_code_point_offsets(spark):
    texts = ["", "none", "12", "😀1é22 333", "1 " * 300]
    spans_df = ids(spark, *texts, column="text").select(
        find_match_spans(col("text"), "[0-9]+")
    )
    assert [
        [(m.start, m.end, m.value) for m in row[0]] for row in spans_df.collect()
    ] == [[(*m.span(), m[0]) for m in re.finditer("[0-9]+", text)] for text in texts]


def test_mask_spans_merges_overlapping_spans(spark):
    spans = [("a", 0, 2), ("b", 1, 4), ("c", 2, 3), ("d", 6, 7)]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    df = spark.createDataFrame(
        [("0123😀\n6", spans), ("same", []), (None, None)], schema
    )
    masked_df = df.select(mask_spans(col("text"), col("spans")))
    assert bag(masked_df) == bag(["[A]😀\n[D]", "same", None])


def test_total_sums_all_partitions_and_handles_empty_input(spark):
    def compute_partial_sums(batches):
        return (
            np.outer([1, 0, 2], np.ones(9)) * sum(b["id"].to_pylist()) for b in batches
        )

    assert total(spark.range(0, 10, 1, 4), compute_partial_sums, (3, 9))[
        :, 8
    ].tolist() == [45, 0, 90]
    assert not total(spark.range(0), compute_partial_sums, (3, 9)).any()


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        bag(bounded_sample(spark.range(0, 5_000, 1, n), 70)) for n in (1, 5)
    )
    assert first == second and len(first) == 70


@pytest.mark.parametrize(
    ("max_keys", "doubted"), [(1_000, range(202, 350)), (100, [2_012])]
)
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, max_keys, doubted
):
    keyed_df = to_keyed_rows(
        documents(spark, [(n, str(n)) for n in range(2_000)] + EDGE_CASE_ROWS)
    )
    keys_df = keyed_df.where("key.doc_id < 200 OR key.doc_id IS NULL").select("key")

    candidates, unmatched = (
        bag(df.select("key.*"))
        for df in split_by_bloom_filter(keyed_df, keys_df, max_keys)
    )

    assert candidates + unmatched == bag(keyed_df.select("key.*"))
    assert candidates >= bag(keys_df.select("key.*")) and candidates.total() in doubted


def test_join_labels_ignores_nulls_and_keeps_max_label(spark):
    labels = make_df(
        spark, "doc_id bigint, label int", [(1, 0), (1, 1), (2, None), (None, 1)]
    )
    docs = documents(spark, [(1, "a"), (2, "b"), (None, "c")])
    assert bag(join_labels(docs, labels, 10)) == bag([(1, "a", 1)])


def test_platt_scaling_recovers_true_parameters():
    probabilities = {x: sigmoid(np.float64(2 * x - 1)) for x in np.linspace(-3, 3, 13)}
    histogram = [
        (x, y, 1e6 * (p if y else 1 - p))
        for x, p in probabilities.items()
        for y in (0, 1)
    ]
    assert fit_platt_scaling(histogram) == pytest.approx((2, -1), abs=1e-3)
    assert fit_platt_scaling([]) == (0, 0)
