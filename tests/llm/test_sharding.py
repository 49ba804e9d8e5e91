import random
import zlib

import numpy as np
import pytest

from sitesunset.llm.sharding import assign_shards, pack_bins, plan_shards, write_shards
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import bag


def slots_are_contiguous(plan):
    return all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in plan.groupby("shard").slot
    )


def test_assigns_group_to_bin_with_best_aligned_residual_capacity():
    capacity = np.array([[5.0, 9, 1], [5, 1, 9], [0.5, 99, 99]])
    assert pack_bins(np.array([[1.0, 0, 3], [1, 3, 0]]), capacity).tolist() == [1, 0]


@pytest.mark.parametrize("lane_groups", [20_000, 400])
def test_shards_are_balanced_despite_duplicate_text_skew(spark, lane_groups):
    rng = random.Random(3)
    texts = [generate_text(n, int(rng.lognormvariate(3.5, 0.8))) for n in range(1_600)]
    texts += texts[:100] * 4 + [generate_text("hot", 45)] * 1_000

    plan = plan_shards(
        documents(spark, list(enumerate(texts))), 8, lane_groups
    ).toPandas()

    loads = plan.assign(rows=1).groupby("shard")[["size", "n_tokens", "rows"]].sum()
    assert len(loads) == 8 and (loads.max() / loads.min() < [1.01, 1.03, 1.15]).all()
    assert sorted(plan.doc_id) == list(range(len(texts))) and slots_are_contiguous(plan)
    assert plan[plan.doc_id < 2_000].groupby("text_crc32").shard.nunique().max() == 1
    assert (plan.group_split == (plan.doc_id >= 2_000)).all()


def test_small_duplicates_are_colocated_in_one_shard(spark):
    texts = [*(generate_text(n, 40) for n in range(400)), *["ok thanks"] * 83]
    plan = plan_shards(documents(spark, list(enumerate(texts))), 16).toPandas()
    sizes = plan.groupby("shard")["size"].sum()
    assert plan[plan.doc_id >= 400].shard.nunique() == 1 and not plan.group_split.any()
    assert sizes.max() / sizes.min() < 1.06


def test_bin_packing_matches_sequential_greedy_reference():
    demands = np.random.default_rng(0).exponential(size=(300, 3))
    capacity = np.tile(demands.sum(axis=0) / 7, (7, 1))
    residuals, expected = capacity.tolist(), {}
    for i, demand in sorted(
        enumerate(demands.tolist()), key=lambda item: -sum(item[1])
    ):
        candidates = [free for free in residuals if free[0] >= demand[0]] or [
            max(residuals)
        ]
        best = max(
            candidates, key=lambda free: sum(a * b for a, b in zip(free, demand))
        )
        expected[i] = residuals.index(best)
        best[:] = [remaining - used for remaining, used in zip(best, demand)]
    assert dict(enumerate(pack_bins(demands, capacity))) == expected


def test_heavily_duplicated_row_is_spread_across_shards(spark):
    docs = documents(
        spark,
        [(n, generate_text(n, 20)) for n in range(400)]
        + [(None, generate_text(0, 20))] * 200,
    )
    assigned = assign_shards(docs, 8)
    assert bag(assigned.drop("shard", "slot")) == bag(docs.drop("shard", "slot"))
    assert set(bag(assigned.select("shard")).values()) <= set(range(72, 79))


def test_edge_case_rows_get_size_checksum_and_slot(spark):
    plan = plan_shards(documents(spark, EDGE_CASE_ROWS), 3)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded]

    assert bag(plan.select("doc_id", "size", "text_crc32")) == bag(expected)
    assert slots_are_contiguous(plan.toPandas())
    assert plan_shards(documents(spark, []), 3).count() == 0


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS)
    write_shards(assign_shards(docs, 3), str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))

    assert bag(written.drop("shard", "slot")) == bag(docs.drop("shard", "slot"))
    in_file_order = written.orderBy(
        "_metadata.file_path", "_metadata.row_index"
    ).toPandas()
    assert (
        in_file_order.slot.tolist()
        == in_file_order.groupby("shard").cumcount().tolist()
    )
