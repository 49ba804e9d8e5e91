import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sitesunset.llm.hard_negatives import MiningConfig, mine_hard_negatives
from sitesunset.llm.threshold_join import PrefixIndex, ThresholdJoin
from tests.support import bag

ANCHOR_FILTER = "vec_id % 10 = 0"


def make_embeddings_df(spark, rows):
    """Build an embeddings DataFrame with extra null columns that collide with the operator's own."""
    conflicting_columns = (
        f"NULL AS {n}" for n in "vector norm row rank score windows is_anchor".split()
    )
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return df.selectExpr("*", *conflicting_columns)


def run_mining(spark, rows, config=MiningConfig()):
    return bag(
        mine_hard_negatives(
            make_embeddings_df(spark, rows), expr(ANCHOR_FILTER), config
        )
    )


def brute_force_negatives(rows, config=MiningConfig()):
    valid_rows = sorted(
        (vec_id, label, [math.floor(config.scale * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label) and all(x is not None for x in vector)
        if all(map(math.isfinite, vector))
    )
    vectors = {vec_id: (label, vector) for vec_id, label, vector in valid_rows}
    for anchor, (label, anchor_vector) in (
        (n, row) for n, row in vectors.items() if n % 10 == 0
    ):
        scores = {
            n: sum(a * b for a, b in zip(anchor_vector, other))
            for n, (_, other) in vectors.items()
        }
        ranked = sorted(scores.keys() - {anchor}, key=lambda n: (-scores[n], n))
        candidates = [n for n in ranked if vectors[n][0] != label]
        margin = config.lowest_percent, config.highest_percent
        for positive in [n for n in ranked if vectors[n][0] == label][
            : config.positives
        ]:
            low, high = (percent * scores[positive] for percent in margin)
            negatives = [n for n in candidates if low <= 100 * scores[n] <= high]
            for rank, negative in enumerate(negatives[: config.negatives], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def make_clustered_rows(seed, n_rows, dimensions):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(6, dimensions))
    labels = rng.integers(6, size=n_rows)
    vectors = (
        centroids[labels] + 1.5 * rng.normal(size=(n_rows, dimensions))
    ) / dimensions**0.5
    vectors *= rng.uniform(0.5, 1.5, (n_rows, 1))
    return [(n, vectors[n].tolist(), int(labels[n])) for n in range(n_rows)]


@pytest.mark.parametrize("block_cells", [2**23, 600])
def test_matches_brute_force_for_any_block_size(spark, block_cells):
    rows = make_clustered_rows(0, 500, 24)
    config = MiningConfig(block_cells=block_cells)
    assert (
        run_mining(spark, rows, config) == bag(brute_force_negatives(rows)) != bag([])
    )


def test_breaks_ties_by_smallest_id_with_many_identical_vectors(spark):
    rng = np.random.default_rng(1)
    quantized_rows = [
        (n, rng.integers(-1, 3, 4).astype(float).tolist(), n % 3) for n in range(4_000)
    ]
    rows = [
        (n, [1.0, 2.0, 0.0, 1.0] if n % 9 < 3 else vector, label)
        for n, vector, label in quantized_rows
    ]
    config = MiningConfig(
        positives=2, negatives=3, lowest_percent=50, highest_percent=100, scale=1
    )
    assert (
        run_mining(spark, rows, config)
        == bag(brute_force_negatives(rows, config))
        != bag([])
    )


def test_skips_invalid_rows_and_handles_edge_cases(spark):
    rows = make_clustered_rows(2, 80, 5)
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan")],
        [float("inf")],
        [float("-inf"), 1.0],
    ]
    rows += [(100 + 10 * n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (None, [1.0] * 5, 1),
        (200, [1.0] * 5, None),
        rows[10],
        (20, [-1.0] * 5, 9),
    ]
    # Zero, empty and short vectors, a singleton label, and a pair with a negative score.
    rows += [(210, [0.0] * 5, 1), (220, [], 2), (230, [0.9], 3), (240, [0.5] * 5, 7)]
    rows += [(250, [0.5] * 5, 8), (251, [-0.5] * 5, 8), (-10, [0.001, -0.001] * 9, 1)]

    result = run_mining(spark, rows)

    assert result == bag(brute_force_negatives(rows))
    assert {row[0] for row in result} & set(range(100, 260)) == {210, 220, 230}


def test_lowers_thresholds_only_for_unfilled_windows(spark, monkeypatch):
    def spy_hits(join, queries, n_queries, size, same_label):
        calls.append((same_label, n_queries))
        return original_hits(join, queries, n_queries, size, same_label)

    calls, original_hits = [], ThresholdJoin.hits
    monkeypatch.setattr(ThresholdJoin, "hits", spy_hits)
    rows = [
        (0, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (10, [0.875, 0.0], 1),
        (11, [-1.0, 0.0], 1),
    ]

    assert run_mining(spark, rows, MiningConfig(1, 1)) == bag(
        [(0, 1, 1, 10, 65_536, 57_344)]
    )
    assert calls == [(True, 2), (True, 1), (True, 1), (True, 1), (False, 1)]


def test_prefix_index_prunes_dimensions_without_missing_pairs():
    rng = np.random.default_rng(3)
    queries, rows = (
        np.rint(rng.normal(size=(n, 32)) * np.arange(32, 0, -1)) for n in (40, 900)
    )
    scores = queries @ rows.T
    max_norm = np.linalg.norm(rows, axis=1).max()
    low = np.sort(scores)[:, -30]
    high = np.sort(scores)[:, -3]
    index = PrefixIndex(queries, low, max_norm)

    query_idx, row_idx, hit_scores = index.probe(
        rows, np.ones(scores.shape, bool), low, high
    )

    expected = np.nonzero((low[:, None] <= scores) & (scores <= high[:, None]))
    assert np.array_equal(
        [query_idx, row_idx, hit_scores], [*expected, scores[expected]]
    )
    assert index.cuts.max() < 14


def test_handles_empty_input_and_rejects_excessive_norms(spark):
    assert not run_mining(spark, []) and not run_mining(
        spark, [(1, [1.0], 0), (2, [0.5], 1)]
    )
    with pytest.raises(ValueError, match="lower the scale"):
        run_mining(spark, [(0, [1e30], 0)])


def test_same_label_search_replicates_only_hot_label_rows(spark):
    vectors_df = spark.range(3_000).selectExpr(
        "id AS vec_id", "IF(id < 1000, -1, id DIV 10) AS label", "array(1, 2) AS vector"
    )
    join = ThresholdJoin(vectors_df, 3_000, 2, block_rows=20)
    queries = vectors_df.where(ANCHOR_FILTER)

    within_label, cross_label = (
        join.deal(queries, 300, same_label, tasks=3) for same_label in (True, False)
    )

    assert cross_label[1].count() == 15 * 3_000
    assert within_label[1].where("label >= 0").count() < 1.5 * 2_000
    assert 5 * 1_000 <= within_label[1].where("label < 0").count() <= 7 * 1_000
    for side_df in within_label:
        block_sizes = side_df.groupBy("lane", "query_block", "row_block").count()
        assert block_sizes.agg(F.max("count")).first()[0] <= 2 * join.block_rows


def test_matches_brute_force_with_skewed_labels_and_small_blocks(spark):
    rows = [
        (n, vector, n % 3 and n // 12)
        for n, vector, _ in make_clustered_rows(5, 240, 8)
    ]
    config = MiningConfig(block_cells=8 * 8)
    assert run_mining(spark, rows, config) == bag(brute_force_negatives(rows, config))
