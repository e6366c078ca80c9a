"""Decision trees of Spark ML as nested values and as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: (feature number, threshold, tree up to it, tree above it), or the value of a leaf.
Tree = tuple | float


def nested_tree(node) -> Tree:
    """The tree below a node of a fitted Spark ML tree (its JVM object), for continuous features."""
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    split = node.split()
    return (split.featureIndex(), split.threshold(),
            nested_tree(node.leftChild()), nested_tree(node.rightChild()))


def tree_column(tree: Tree, features: Sequence[Column]) -> Column:
    """The tree's value for the given feature columns."""
    if not isinstance(tree, tuple):
        return F.lit(tree)
    at, threshold, low, high = tree
    return F.when(features[at] <= threshold, tree_column(low, features)).otherwise(
        tree_column(high, features))


def tree_value(tree: Tree, features: Sequence[float]) -> float:
    """The tree's value for one row of features."""
    while isinstance(tree, tuple):
        tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
    return tree
