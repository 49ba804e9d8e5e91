from itertools import combinations

import numpy as np
import pytest

from sitesunset.llm import near_duplicates
from sitesunset.llm.minhash import MinHashConfig, PostingLists
from sitesunset.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, perturb_text
from tests.support import bag


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def reference_duplicate_groups(rows):
    shingle_sets, group_ids = [shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            group_ids[i] != group_ids[j]
            and (overlap := len(a & b))
            and 4 * overlap >= 3 * len(a | b)
        ):
            group_ids = [
                group_ids[i] if group_id == group_ids[j] else group_id
                for group_id in group_ids
            ]
    for (doc_id, _), group_id, shingle_set in zip(rows, group_ids, shingle_sets):
        member_ids = [
            row[0]
            for row, other in zip(rows, group_ids)
            if other == group_id and row[0] is not None
        ]
        yield doc_id, len(shingle_set), min(member_ids, default=None), doc_id == min(
            member_ids, default=None
        )


def make_near_duplicate_corpus():
    """Build a corpus with a large cluster of variants, an edit chain, templated texts and short texts."""
    base = generate_text("base", 150)
    template = generate_text("template", 90)
    chain = [generate_text("chain", 100)]
    for step in range(25):
        chain.append(perturb_text(chain[-1], 2, step))
    cluster = [perturb_text(base, n % 9, n) for n in range(150)]
    templated = [f"{template} {generate_text(n, 5 + n)}" for n in range(60)]
    pairs = [
        perturb_text(generate_text(n // 2, 60), n % 2 * (n % 3), n) for n in range(80)
    ]
    short_texts = [
        "a b",
        "A  B",
        "a b c",
        "b a",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    return list(
        enumerate(cluster + chain[::-1] + templated + pairs + short_texts + ["", None])
    )


@pytest.mark.parametrize("block_shingles", [500_000, 4_000])
def test_connected_components_match_brute_force(spark, block_shingles):
    rows = make_near_duplicate_corpus() + EDGE_CASE_ROWS
    result_df = find_near_duplicates(
        documents(spark, rows), block_shingles=block_shingles
    )
    assert bag(result_df) == bag(reference_duplicate_groups(rows))


def test_large_cluster_avoids_all_pairs_block_comparison(spark, monkeypatch):
    """Comparing every pair of blocks would replicate each document to 40 tasks."""

    def spy_compare(assigned_df, config):
        row_counts.append(assigned_df.count())
        return original_compare(assigned_df, config)

    row_counts = []
    original_compare = near_duplicates._compare
    monkeypatch.setattr(near_duplicates, "_compare", spy_compare)
    rows = [(n, perturb_text(generate_text("base", 104), n % 6, n)) for n in range(800)]

    result_df = find_near_duplicates(documents(spark, rows), block_shingles=6_000)

    assert bag(result_df) == bag(reference_duplicate_groups(rows))
    assert sum(row_counts[1:]) < len(rows)


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    words = [f"w{n}" for n in range(104)]
    other_words = [f"v{n}" for n in range(104)]
    texts = [words, words[:79], other_words, other_words[:78]]
    rows = [(n, " ".join(text)) for n, text in enumerate(texts)] + [
        (4, None),
        (5, None),
    ]
    docs = documents(spark, rows * 2)

    assert bag(drop_near_duplicates(docs)) == bag(docs.distinct().where("doc_id != 1"))


def test_empty_input_has_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_prefix_and_skip_merging_counts_every_collision():
    rng = np.random.default_rng(0)
    signatures = rng.integers(0, 2, (200, 16)) + 10 * np.arange(16)
    is_indexed = rng.random(200) < 0.7
    index = PostingLists(signatures, is_indexed, min_collisions=10)
    for probe in range(200):
        expected = np.flatnonzero(
            is_indexed & ((signatures == signatures[probe]).sum(axis=1) >= 10)
        )
        assert index.matches(probe, is_indexed).tolist() == expected.tolist()


def test_collision_counts_at_threshold_follow_binomial_distribution():
    config = MinHashConfig()
    spans = [(pair, start) for pair in range(2_000) for start in (0, 4)]
    texts = [" ".join(f"{p}.{n}" for n in range(s, s + 32)).encode() for p, s in spans]
    signatures = config.signatures(config.shingle_sets(texts))
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)

    assert collisions.min() >= config.min_collisions
    assert (collisions.mean(), collisions.var()) == pytest.approx((48, 12), abs=1.2)
