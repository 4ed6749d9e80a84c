"""Export the trees of a boosted model as decision rules on the original columns."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from nightrate.ml.encoding import Features
from nightrate.ml.pipelines import get_vocabulary, find_stage, get_model_constants
from nightrate.ml.trees import transform_until_stage


@dataclass
class Node:
    """A split or leaf node. Numeric values <= ``threshold`` and categorical values in ``left_values`` go left."""

    tree_no: int
    node_id: int
    feature: str | None = None
    threshold: float | None = None
    left_values: list[str] | None = None
    left_id: int | None = None
    right_id: int | None = None
    contribution: float | None = None
    train_rows: int = 0


def tree_rules(
    model: PipelineModel, features: Features, train: DataFrame
) -> list[Node]:
    """Return all nodes of a fitted ``boosted_pipeline`` with their ``train`` row counts, computed in one scan.

    Trees are numbered from 1, and nodes from 0 at the root. A row's leaf contributions sum to its prediction.
    """
    gbt_model = find_stage(model, GBTRegressionModel)
    if gbt_model is None:
        return []
    means = iter(get_model_constants(model))
    category_means = {
        name: dict(zip(values, means)) for name, values in get_vocabulary(model).items()
    }
    leaf_counts = _count_rows_per_leaf(
        gbt_model, transform_until_stage(gbt_model, model, train)
    )

    def parse_tree(tree_idx: int, debug_string: str, weight: float) -> list[Node]:
        # The debug string lists nodes in preorder, with leaves in Spark's leaf index order.
        matches = re.finditer(
            r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", debug_string
        )
        nodes: list[Node] = []

        def parse_node(matches: Iterator[re.Match]) -> Node:
            feature_idx, threshold, prediction = next(matches).groups()
            node = Node(tree_idx + 1, len(nodes))
            nodes.append(node)
            if prediction:
                node.train_rows = leaf_counts.get(
                    (tree_idx, sum(other.contribution is not None for other in nodes)),
                    0,
                )
                node.contribution = weight * float(prediction)
                return node
            node.feature = features.columns[int(feature_idx)]
            if node.feature in category_means:
                node.left_values = [
                    value
                    for value, mean in category_means[node.feature].items()
                    if mean <= float(threshold)
                ]
            else:
                node.threshold = float(threshold)
            left = parse_node(matches)
            right = parse_node(matches)
            node.left_id, node.right_id = left.node_id, right.node_id
            node.train_rows = left.train_rows + right.train_rows
            return node

        parse_node(matches)
        return nodes

    trees = enumerate(zip(gbt_model.trees, gbt_model.treeWeights))
    return [
        node
        for i, (tree, weight) in trees
        for node in parse_tree(i, tree.toDebugString, weight)
    ]


def _count_rows_per_leaf(
    gbt_model: GBTRegressionModel, encoded_df: DataFrame
) -> dict[tuple[int, int], int]:
    scored_df = gbt_model.transform(encoded_df, {gbt_model.leafCol: "leaves"})
    leaves_df = scored_df.select(
        posexplode(vector_to_array("leaves")).alias("tree", "leaf")
    )
    return {
        (tree, int(leaf)): count
        for tree, leaf, count in leaves_df.groupBy("tree", "leaf").count().collect()
    }
