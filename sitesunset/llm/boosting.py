"""Gradient-boosted trees, trained on a bounded sample and scored as a native column expression."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from sitesunset.execution import create_scratch_dir


class Split(NamedTuple):
    feature: int
    threshold: float
    low: Split | float
    high: Split | float


Tree = Split | float


def fit_boosted_trees(
    train_df: DataFrame, num_trees: int = 12, max_depth: int = 5
) -> list[Tree]:
    """Fit trees to a `features` array and a 0/1 `label`. Leaf values are scaled by tree weight."""
    if train_df.isEmpty():
        return []
    sorted_df = (
        train_df.select("features", "label")
        .coalesce(1)
        .sortWithinPartitions("features")
    )
    classifier = GBTClassifier(
        maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, minInstancesPerNode=3
    )
    model = classifier.setSeed(0).fit(
        sorted_df.withColumn("features", array_to_vector("features"))
    )
    model_path = f"{create_scratch_dir(train_df.sparkSession, 'boosting')}/model"
    model.save(model_path)
    nodes_df = train_df.sparkSession.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.*"
    )
    nodes = {(node.treeID, node.id): node for node in nodes_df.collect()}

    def build_tree(tree_id: int, weight: float, node_id: int = 0) -> Tree:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return weight * node.prediction
        subtrees = (
            build_tree(tree_id, weight, child_id)
            for child_id in (node.leftChild, node.rightChild)
        )
        return Split(
            node.split.featureIndex, node.split.leftCategoriesOrThreshold[0], *subtrees
        )

    return [
        build_tree(tree_id, weight) for tree_id, weight in enumerate(model.treeWeights)
    ]


def predict_margin(trees: Sequence[Tree], features: Column) -> Column:
    """Return the sum of the trees' predictions. A positive margin means label 1 is more likely."""

    def predict_tree(tree: Tree) -> Column:
        if not isinstance(tree, Split):
            return lit(tree)
        goes_left = features[tree.feature] <= tree.threshold
        return when(goes_left, predict_tree(tree.low)).otherwise(
            predict_tree(tree.high)
        )

    return sum(map(predict_tree, trees), lit(0.0))
