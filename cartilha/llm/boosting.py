"""Gradient-boosted trees for binary classification, trained on DataFrame histograms and scored as a SQL expression."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, expr, lit, posexplode, when

from cartilha.operators.frames import persisted
from cartilha.sources.storage import materialize_with_metrics

_CELLS_PER_TASK = 50_000
_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1.0
# Sum gradients as fixed-point integers so that the trees do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000

# Maps each feature to its bins: (feature value, gradient sum, Hessian sum).
Histograms = dict[str, list[tuple[int, float, float]]]


@dataclass
class Node:
    """A tree node: either a leaf with a ``value`` or a split on ``feature <= threshold``."""

    value: float = 0.0
    feature: str | None = None
    threshold: int = 0
    children: tuple[Node, ...] = ()

    @classmethod
    def from_dict(cls, fields: Mapping[str, Any]) -> Node:
        """Deserialize a node from the output of ``dataclasses.asdict``."""
        return cls(
            **{**fields, "children": tuple(map(cls.from_dict, fields["children"]))}
        )

    def sql(self, leaves: Sequence[Node] | None = None) -> str:
        """Build SQL for a row's leaf value or, given ``leaves``, its leaf's index in that list (null if absent)."""
        if self.children:
            left, right = (child.sql(leaves) for child in self.children)
            return f"IF(`{self.feature}` <= {self.threshold}, {left}, {right})"
        if leaves is None:
            return f"{self.value!r}D"
        return next(
            (str(index) for index, leaf in enumerate(leaves) if leaf is self), "NULL"
        )

    def split(self, histograms: Histograms, learning_rate: float) -> None:
        """Apply the split with the highest second-order gain, if it exceeds ``_MIN_SPLIT_GAIN``."""
        best_gain = _MIN_SPLIT_GAIN
        for feature, bins in sorted(histograms.items()):
            gradient = sum(entry[1] for entry in bins)
            hessian = sum(entry[2] for entry in bins)
            left_gradient = left_hessian = 0.0
            for value, bin_gradient, bin_hessian in bins[:-1]:
                left_gradient = left_gradient + bin_gradient
                left_hessian = left_hessian + bin_hessian
                child_stats = (left_gradient, left_hessian), (
                    gradient - left_gradient,
                    hessian - left_hessian,
                )
                gain = sum(
                    g * g / (h + _L2_PENALTY) for g, h in child_stats
                ) - gradient * gradient / (hessian + _L2_PENALTY)
                if gain > best_gain:
                    best_gain, self.feature, self.threshold = gain, feature, value
                    self.children = tuple(
                        Node(-learning_rate * g / (h + _L2_PENALTY))
                        for g, h in child_stats
                    )


@dataclass
class BoostedTrees:
    """A tree ensemble whose outputs sum to the log-odds of the positive class."""

    trees: list[Node] = field(default_factory=list)

    def probability(self) -> Column:
        return 1 / (
            1 + exp(-expr(" + ".join(tree.sql() for tree in self.trees) or "0D"))
        )


def _compute_histograms(
    cells: DataFrame, features: Sequence[str], model: BoostedTrees, node: Column
) -> dict[int, Histograms]:
    prob = col("chance")
    gradient = prob * col("rows") - col("positives")
    hessian = prob * (1 - prob) * col("rows")
    scored_df = cells.withColumns({"chance": model.probability(), "node": node}).filter(
        col("node").isNotNull()
    )
    gradients_df = scored_df.select(
        "node", *features, gradient.alias("slope"), hessian.alias("curvature")
    )
    binned_df = gradients_df.select(
        "node",
        "slope",
        "curvature",
        posexplode(array(*features)).alias("feature", "value"),
    )
    sums = (
        F.sum((col(name) * _FIXED_POINT_SCALE).cast("long")) / _FIXED_POINT_SCALE
        for name in ("slope", "curvature")
    )
    histograms: dict[int, Histograms] = defaultdict(lambda: defaultdict(list))
    for leaf_index, feature_index, *entry in sorted(
        binned_df.groupBy("node", "feature", "value").agg(*sums).collect()
    ):
        histograms[leaf_index][features[feature_index]].append(tuple(entry))
    return histograms


def fit_boosted_trees(
    examples: DataFrame,
    features: Sequence[str],
    label_col: str,
    weight: Column | float = 1.0,
    n_trees: int = 12,
    depth: int = 3,
    learning_rate: float = 0.5,
) -> BoostedTrees:
    """Fit trees that minimize logistic loss on a boolean ``label_col``. Return a constant model if no split helps.

    Features must be non-null integers with up to a few hundred values each. Identical feature vectors are
    pre-aggregated into cells; each tree level then takes one aggregation, and only histograms reach the driver.
    """
    positives = F.sum(when(col(label_col), weight).otherwise(0)).alias("positives")
    aggregated_df = examples.groupBy(*features).agg(
        positives, F.sum(lit(weight)).alias("rows")
    )
    materialized_df, (n_cells, positive_weight, negative_weight) = (
        materialize_with_metrics(
            aggregated_df,
            count("*"),
            F.sum("positives"),
            F.sum(col("rows") - col("positives")),
        )
    )
    constant_model = BoostedTrees(
        [Node(math.log(((positive_weight or 0) + 1) / ((negative_weight or 0) + 1)))]
    )
    if not positive_weight or not negative_weight:
        return constant_model
    model = BoostedTrees()
    with persisted(
        materialized_df.coalesce(math.ceil(n_cells / _CELLS_PER_TASK))
    ) as cells_df:
        for _ in range(n_trees):
            leaves = [root := Node()]
            for _ in range(depth):
                for leaf_index, histograms in _compute_histograms(
                    cells_df, features, model, expr(root.sql(leaves))
                ).items():
                    leaves[leaf_index].split(histograms, learning_rate)
                if not (
                    leaves := [child for leaf in leaves for child in leaf.children]
                ):
                    break
            if not root.children:
                break
            model.trees.append(root)
    return model if model.trees else constant_model
