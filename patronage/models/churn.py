"""Logistic regression and gradient-boosted tree models for churn."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from patronage.models.scaling import Scaling

# Churn model inputs. Recency is excluded to avoid target leakage: the label is derived from it.
FEATURES = ("frequency", "monetary", "predicted_ltv")
LABEL = "churned"

LEAF = "leaf"


@dataclass(frozen=True)
class LogisticModel:
    """Linear model of churn log-odds, with an intercept and one weight per scaled feature."""

    scaling: Scaling
    intercept: float
    weights: tuple[float, ...]


class TreeNode(NamedTuple):
    """A split or leaf node. Values below the threshold go to ``yes_id``; leaves self-reference."""

    node_id: int
    tree_id: int
    node_depth: int
    feature: str
    threshold: float
    yes_id: int
    no_id: int
    leaf_value: float
    cover: float


class TreeEnsemble:
    """Boosted trees whose leaf values sum to the log-odds of churn."""

    def __init__(self, nodes: Iterable[TreeNode]):
        self.nodes = {node.node_id: node for node in nodes}
        roots = (node for node in self.nodes.values() if node.node_depth == 0)
        self.roots = sorted(roots, key=lambda node: node.tree_id)

    def is_whole(self) -> bool:
        """Check that there is at least one tree, all children exist and all features are known."""
        return bool(self.roots) and all(
            node.feature in (*FEATURES, LEAF)
            and {node.yes_id, node.no_id} <= self.nodes.keys()
            for node in self.nodes.values()
        )

    def children(self, split: TreeNode) -> tuple[TreeNode, TreeNode]:
        """Return the child for values below the threshold, then the child for all other values."""
        return self.nodes[split.yes_id], self.nodes[split.no_id]

    def splits(self, node: TreeNode) -> Iterator[TreeNode]:
        """Yield every split node in the subtree rooted at ``node``."""
        if node.feature != LEAF:
            yield node
            for child in self.children(node):
                yield from self.splits(child)


class ChurnModels(NamedTuple):
    """The logistic baseline and the primary tree model, trained on the same rows."""

    logistic: LogisticModel
    trees: TreeEnsemble
