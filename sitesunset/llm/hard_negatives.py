"""Hard negative mining: find rows with a different label that score almost as high as a positive.

The positive and negative searches are both top-k queries within a score window. A threshold join
first searches only the top of each window, where it can prune most pairs. For windows that still
have fewer than k results, the threshold is lowered in rounds until it reaches the window's floor.
The result equals a brute-force comparison of every anchor with every row, and neither anchors nor
rows are broadcast or collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    size,
    sqrt,
    struct,
    transform,
)

from sitesunset.algorithms.joins import union_by_name
from sitesunset.execution import materialize
from sitesunset.llm.threshold_join import ThresholdJoin

# Search depth of each round, as a percentage of the range from a window's ceiling to its floor.
DEPTHS = (20, 35, 50, 100)
_WINDOW_KEYS = ["query_id", "window_id"]
_MAX_EXACT_SCORE = 2**53
_MAX_SMALLINT = 2**15 - 1


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining `positives` rows per anchor and `negatives` rows per positive.

    A negative must score between `lowest_percent` and `highest_percent` of its positive's score.
    Lower-scoring rows are too easy, and higher-scoring rows are likely mislabeled positives. Scores
    are exact inner products of quantized vectors, whose components are multiplied by `scale` and
    rounded down. Each task holds two blocks of vectors with about `block_cells` components each.
    """

    positives: int = 5
    negatives: int = 10
    lowest_percent: int = 30
    highest_percent: int = 90
    scale: int = 256
    block_cells: int = 2**23


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return the ranked hard negatives for each pair of anchor and positive.

    The output columns are `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and
    `negative_score`.

    `embeddings` must have integer columns `vec_id` and `label`, and an array column `embedding`.
    Other columns are used only by `is_anchor`. An anchor's positives are the highest-scoring other
    rows with the same label. Rows are ranked by descending score, with ties going to the lower id.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest label and
    vector. Positives without negatives are omitted, and empty input gives empty output. Raises
    `ValueError` if a vector's norm is so large that a score could exceed 2^53.
    """
    rows = materialize(_quantize_embeddings(embeddings, is_anchor, config.scale))
    stats = rows.agg(count("*"), F.max(size("vector")), F.max("norm")).first()
    n_rows, dimensions, max_norm = (value or 0 for value in stats)
    if max_norm**2 >= _MAX_EXACT_SCORE:
        raise ValueError(
            f"a norm of {max_norm:.3g} is too large for exact scores; lower the scale"
        )
    vector = col("vector").cast(
        "array<smallint>" if max_norm < _MAX_SMALLINT else "array<int>"
    )
    columns = ["vec_id", "label", vector]
    block_rows = max(config.block_cells // max(dimensions, 1), 1)
    join = ThresholdJoin(rows.select(*columns), n_rows, dimensions, block_rows)
    anchors = materialize(rows.where("is_anchor").select(*columns, "norm"))

    score_bound = ceil(col("norm") * max_norm) + 1
    pos_windows = _windows(anchors, "vec_id", "vec_id", -score_bound, score_bound)
    positives = _top_k_per_window(
        join, anchors, pos_windows, config.positives, same_label=True
    )
    floor = -_floor_percent(-col("score"), config.lowest_percent)
    ceiling = _floor_percent(col("score"), config.highest_percent)
    neg_windows = _windows(positives, "query_id", "vec_id", floor, ceiling)
    negatives = _top_k_per_window(
        join, anchors, neg_windows, config.negatives, same_label=False
    )

    pairs = positives.selectExpr(
        "query_id", "vec_id AS window_id", "score AS positive_score"
    )
    return negatives.join(pairs, _WINDOW_KEYS).selectExpr(
        "query_id AS anchor_id",
        "window_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda value: F.abs(value) < float("inf"))
    valid = embeddings.where(
        col("vec_id").isNotNull() & col("label").isNotNull() & is_finite
    )
    row = struct(
        col("label").cast("long").alias("label"),
        transform(components, lambda value: F.floor(value * scale)).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    rows = valid.select(col("vec_id").cast("long"), row.alias("row"))
    deduplicated = (
        rows.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, value: acc + F.pow(value, 2)
    )
    return deduplicated.withColumn("norm", sqrt(squared_norm))


def _floor_percent(score: Column, percent: int) -> Column:
    """Return `percent` percent of `score`, rounded down using exact integer arithmetic."""
    hundredths = score * percent
    return call_function("div", hundredths - pmod(hundredths, lit(100)), lit(100))


def _windows(
    df: DataFrame, query_col: str, window_col: str, floor: Column, ceiling: Column
) -> DataFrame:
    windows = df.select(query_col, window_col, floor, ceiling).toDF(
        *_WINDOW_KEYS, "floor", "ceiling"
    )
    return windows.where("floor <= ceiling")


def _top_k_per_window(
    join: ThresholdJoin,
    anchors: DataFrame,
    windows: DataFrame,
    k: int,
    same_label: bool,
) -> DataFrame:
    """Return up to `k` highest-scoring rows per score window, each with its `rank`."""
    window_spec = Window.partitionBy(*_WINDOW_KEYS)
    results = []
    for depth in DEPTHS:
        n_queries = windows.select("query_id").distinct().count()
        if results and not n_queries:
            break
        threshold = expr(f"ceiling - (ceiling - floor) * {depth} DIV 100 AS low")
        queries = windows.groupBy(col("query_id").alias("vec_id")).agg(
            collect_list(struct("window_id", threshold, "ceiling")).alias("windows")
        )
        hits = join.hits(
            anchors.drop("norm").join(queries, "vec_id"), n_queries, k, same_label
        )
        rank = row_number().over(window_spec.orderBy(desc("score"), "vec_id"))
        top_k = hits.withColumn("rank", rank).where(col("rank") <= k)
        is_final = (count("*").over(window_spec) == k) | lit(depth == DEPTHS[-1])
        results.append(
            materialize(
                top_k.withColumn("final", is_final).where("final").drop("final")
            )
        )
        windows = windows.join(results[-1].where("rank = 1"), _WINDOW_KEYS, "left_anti")
    return union_by_name(results)
