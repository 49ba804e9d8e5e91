"""Tests for the distributed algorithms, compared against brute-force reference results."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from sitesunset.algorithms import set_similarity, timeline
from sitesunset.algorithms.components import component_labels
from sitesunset.algorithms.heavy_hitters import find_heavy_hitters
from sitesunset.algorithms.joins import count_by, block_join, join_totals
from sitesunset.algorithms.set_cover import find_minimal_cover
from sitesunset.algorithms.set_similarity import find_similar_sets
from sitesunset.algorithms.substring_join import (
    MASKS,
    _find_candidate_substrings,
    substring_join,
)
from tests.support import bag, make_df, ids, settings


def words(max_length):
    return st.lists(
        st.none() | st.text("ab/%_é😀", max_size=max_length), min_size=10, max_size=40
    )


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def either_join(spark, request):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("at_start", [False, True])
@given(texts=words(12), needles=words(5))
@example(
    texts=["ab" * 5000 + "end", "end"],
    needles=["ab" * 200, "bend", "end", "endless", ""],
)
@example(texts=["é" * 130], needles=["é" * 128, "é" * 129, "é" * 129 + "x", "é" * 131])
def test_substring_join_finds_every_occurrence(spark, at_start, texts, needles):
    joined_df = substring_join(
        ids(spark, *texts, column="text"),
        col("text"),
        ids(spark, *needles, column="needle"),
        col("needle"),
        at_start=at_start,
    )
    assert bag(joined_df) == bag(
        (text, needle)
        for text in filter(None, texts)
        for needle in filter(None, needles)
        for start in range(1 if at_start else len(text))
        if text.startswith(needle, start)
    )


@pytest.mark.usefixtures("either_join")
def test_substring_join_matches_after_invalid_utf8(spark):
    # The invalid UTF-8 is synthetic test data.
    texts_df = spark.sql(
        "SELECT 1 AS number, CAST(X'FFC3E9B5' AS STRING) || '/Ab-12/' AS text"
    )
    needles_df = ids(spark, "Ab-12", "Ab-13", "b", column="needle")
    joined_df = substring_join(texts_df, col("text"), needles_df, col("needle"))
    assert bag(joined_df.select("needle")) == bag(["Ab-12", "b"])


def test_candidate_substrings_per_text_stay_bounded_with_many_generated_ids(spark):
    guid_expr = "concat_ws('-', left(md5(string(id)), 8), right(md5(string(id)), 12))"
    number_expr = "left(string(abs(xxhash64(id))), int(9 + id % 7))"
    needles_df = spark.range(300_000).selectExpr(
        f"binary(IF(id % 2 = 0, {guid_expr}, {number_expr})) _needle"
    )
    texts_df = spark.range(-2_000, 0).selectExpr(
        f"binary('/site/' || {guid_expr} || '/group/7') _text"
    )
    assert (
        _find_candidate_substrings(texts_df, needles_df, MASKS, at_start=False).count()
        < 1.5 * texts_df.count()
    )


@pytest.mark.parametrize("slices", [1, 7, 40])
@pytest.mark.parametrize(
    ("running", "aggregate"),
    [
        (timeline.running_sum, F.sum),
        (timeline.running_max, F.max),
        (timeline.running_min, F.min),
    ],
)
def test_running_aggregates_match_window_partitioned_by_key(
    spark, slices, running, aggregate
):
    rng = random.Random(slices)
    df = make_df(
        spark,
        "key string, position int, value bigint",
        [
            (rng.choice("hhhhabcz"), n, rng.choice([None, None, rng.randint(-99, 99)]))
            for n in [None, *range(300)]
        ],
    )
    order = [desc("position")]
    sliced_df = timeline.add_range_slices(df, "key", order, slices)
    window_agg = aggregate("value").over(Window.partitionBy("key").orderBy(*order))

    result_df = running(sliced_df, "key", order, col("value"), "so_far")

    assert bag(result_df.drop(timeline.SLICE_COLUMN)) == bag(
        df.withColumn("so_far", window_agg)
    )
    assert (
        max(bag(sliced_df.select(timeline.SLICE_COLUMN)).values()) <= 2 * 301 / slices
    )


@pytest.mark.parametrize("chunk_edges", [7, 1_000_000])
def test_connected_components_handle_long_chains(spark, chunk_edges):
    rng = random.Random(3)
    nodes = [f"n{number}" for number in rng.sample(range(400), 400)]
    chain = nodes[:250]
    star = nodes[250:350]
    pairs = nodes[350:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *zip(pairs[::2], pairs[1::2]),
    ]
    edges += [*edges[:20], ("loop", "loop"), ("half", None)]
    rng.shuffle(edges)

    labels_df = component_labels(
        make_df(spark, "a string, b string", edges), chunk_edges
    )

    components = defaultdict(list)
    for node, label in labels_df.collect():
        components[label].append(node)
    expected = [chain, star, *zip(pairs[::2], pairs[1::2])]
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, expected))


@pytest.mark.parametrize("shape", ["random", "ring", "empty"])
def test_set_cover_is_complete_minimal_and_deterministic(spark, shape):
    rng = random.Random(5)
    members_by_item = {
        "random": {n: set(rng.sample(range(60), rng.randint(1, 6))) for n in range(80)},
        "ring": {n: {n, (n + 1) % 200} for n in range(200)},
        "empty": {},
    }[shape]
    pairs = [
        (item, member)
        for item, members in members_by_item.items()
        for member in members
    ]

    def compute_cover(rows):
        return bag(
            find_minimal_cover(
                make_df(spark, "item int, member int", rows), "item", "member"
            )
        )

    cover = compute_cover(pairs)

    covering_members = [members & cover.keys() for members in members_by_item.values()]
    assert all(covering_members)
    assert all(
        {member} in covering_members and count == 1 for member, count in cover.items()
    )
    assert compute_cover(pairs[::-1]) == cover


def brute_force_similar_pairs(sets, threshold, min_size):
    eligible_sets = sorted(
        (name, items) for name, items in sets.items() if len(items) >= min_size
    )
    return bag(
        (name_a, name_b, len(a & b), len(a & b) / len(a | b))
        for (name_a, a), (name_b, b) in combinations(eligible_sets, 2)
        if Fraction(len(a & b), len(a | b)) >= threshold
    )


def make_sets_df(spark, sets):
    rows = [(name, item) for name, items in sets.items() for item in items]
    return make_df(
        spark, "name string, item int", [*rows, *rows[::7], (None, 1), ("s0", None)]
    )


@pytest.mark.parametrize(
    ("threshold", "elements_per_chunk"),
    [
        (Fraction(4, 5), 50_000),
        (Fraction(4, 5), 4),
        (Fraction(1, 2), 16),
        (Fraction(1), 4),
    ],
)
def test_similar_sets_match_brute_force(
    spark, monkeypatch, threshold, elements_per_chunk
):
    monkeypatch.setattr(set_similarity, "COPIES_PER_BLOCK", 3)
    rng = random.Random(11)
    base_sets = [
        set(rng.sample(range(150), size)) for size in (3, 4, 5, 8, 9, 20, 21, 60)
    ]
    sets = {}
    for number in range(300):
        base_set = rng.choice([base_sets[3], rng.choice(base_sets)])
        removed = set(rng.sample(sorted(base_set), rng.randint(0, len(base_set) // 5)))
        sets[f"s{number}"] = base_set - removed | set(
            rng.sample(range(400), rng.randint(0, 2))
        )
    df = make_sets_df(spark, sets | {"unlisted": base_sets[3]})

    result_df = find_similar_sets(
        df, ids(spark, *sets), threshold, 4, elements_per_chunk
    )

    assert bag(result_df) == brute_force_similar_pairs(sets, threshold, 4) != bag([])


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similar_sets_match_brute_force_for_low_cardinality_items(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(set_similarity, "SETS_PER_BLOCK", 10)
    rng = random.Random(5)
    sizes = [1, 2, 5, 5, 6, 6, 6, 7, 17, 20]
    sets = {f"s{n}": set(rng.sample(range(24), rng.choice(sizes))) for n in range(700)}

    result_df = find_similar_sets(
        make_sets_df(spark, sets), ids(spark, *sets), threshold
    )

    assert bag(result_df) == brute_force_similar_pairs(sets, threshold, 1) != bag([])


def test_block_join_bounds_block_size_for_key_skewed_on_both_sides(spark):
    df = spark.range(1_500).selectExpr("IF(id < 1000, 0, id) AS key", "id")
    pairs_df = block_join(df, df.toDF("key", "other"), "key", block_rows=100)

    block_sizes = bag(
        pairs_df.groupBy("key", "left_block", "right_block").count().select("count")
    )

    assert sum(block_sizes.elements()) == 1_000 * 1_000 + 500
    assert max(block_sizes) < 2 * 100 * 100


def test_sets_sharing_only_frequent_items_are_not_paired(spark):
    """Comparing all pairs of these 200,000 sets would produce 20 billion rows."""
    set_ids_df = spark.range(200_000)
    items_df = set_ids_df.selectExpr("id", "explode(array(-1, -2, -3, -4, id)) AS item")
    assert find_similar_sets(items_df, set_ids_df, Fraction(4, 5)).count() == 0


def test_heavy_hitters_threshold_is_inclusive(spark):
    counts = Counter(
        {"hot": 3000, "on": 50, "under": 49} | {f"v{n}": 1 for n in range(6901)}
    )
    df = ids(spark, *counts.elements(), column="value")
    assert bag(find_heavy_hitters(df, "value", Fraction(1, 200))) == bag(
        [("hot", 3000), ("on", 50)]
    )


def test_counts_default_to_zero(spark):
    counts_df = count_by(
        ["site_id"], left=ids(spark, "a", "a", None), right=ids(spark, "a", "b")
    )
    totals_df = join_totals(ids(spark, "a", "b", "c"), counts_df, "site_id")
    assert bag(totals_df) == bag([("a", 2, 1), ("b", 0, 1), ("c", 0, 0)])
    assert bag(count_by([], rows=ids(spark))) == bag([0])
