"""Gradient-boosted trees for two classes, trained and applied with built-in functions only.

Each level of a tree is one aggregate: the gradients of the logistic loss, summed by node, feature
and bin. Only these histograms are collected, and their size doesn't depend on the data. The model
is a SQL expression.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    exp,
    expr,
    percentile,
    posexplode,
    rint,
)

from touchline.sources.scratch import staged

NUM_TREES = 12
MAX_DEPTH = 3
LEARNING_RATE = 0.5
NUM_BINS = 32
L2_PENALTY = 1.0

# Gradients are summed as whole multiples of this, so that row order can't change a split.
_FIXED_POINT_UNIT = 2.0**-24


@dataclass
class Node:
    """A leaf, or a split that sends rows whose feature is at most the threshold to ``low``."""

    value: float = 0.0
    feature: str | None = None
    threshold: float = 0.0
    low: "Node | None" = None
    high: "Node | None" = None

    def leaves(self) -> list["Node"]:
        return (
            [self] if self.feature is None else self.low.leaves() + self.high.leaves()
        )

    def sql(self, outcomes: Sequence[str] | None = None) -> str:
        """A row's leaf value, or the one of ``outcomes`` that stands for its leaf."""
        outcomes = outcomes or [f"{leaf.value!r}D" for leaf in self.leaves()]
        if self.feature is None:
            return outcomes[0]
        middle = len(self.low.leaves())
        low = self.low.sql(outcomes[:middle])
        high = self.high.sql(outcomes[middle:])
        return f"if(`{self.feature}` <= {self.threshold!r}D, {low}, {high})"


@dataclass
class BoostedTrees:
    prior: float
    trees: list[Node]

    def probability(self) -> Column:
        """The chance of label 1, for rows that have the feature columns."""
        margin = " + ".join([f"{self.prior!r}D", *(tree.sql() for tree in self.trees)])
        return 1 / (1 + exp(-expr(margin)))


def fit_trees(
    examples: DataFrame,
    features: Sequence[str],
    trees: int = NUM_TREES,
    depth: int = MAX_DEPTH,
    learning_rate: float = LEARNING_RATE,
) -> BoostedTrees:
    """Fit rows with a ``label`` of 0 or 1 and finite features.

    Without examples of both labels there are no trees, only the smoothed share of label 1.
    """
    quantiles = [step / NUM_BINS for step in range(1, NUM_BINS)]
    count, positives, *edges = examples.agg(
        F.count("*"),
        count_if(col("label") == 1),
        *(array_distinct(percentile(name, quantiles)) for name in features),
    ).first()
    model = BoostedTrees(math.log((positives + 1) / (count - positives + 1)), [])
    if positives in (0, count):
        return model

    cuts = dict(zip(features, edges))
    bins = (
        " + ".join(f"int(`{name}` > {cut!r}D)" for cut in cuts[name])
        for name in features
    )
    binned = examples.select("label", *features, array(*map(expr, bins)).alias("_bins"))
    with staged(binned) as rows:
        for _ in range(trees):
            tree = Node()
            scored = rows.withColumn("_chance", model.probability())
            for _ in range(depth):
                _split_leaves(tree, scored, cuts, learning_rate)
            model.trees.append(tree)
    return model


def _split_leaves(
    tree: Node, scored: DataFrame, cuts: dict[str, list[float]], learning_rate: float
) -> None:
    leaves = tree.leaves()
    features = list(cuts)
    chance = col("_chance")
    sums = (
        scored.select(
            expr(tree.sql([str(number) for number in range(len(leaves))])).alias(
                "leaf"
            ),
            rint((col("label") - chance) / _FIXED_POINT_UNIT)
            .cast("long")
            .alias("slope"),
            rint(chance * (1 - chance) / _FIXED_POINT_UNIT)
            .cast("long")
            .alias("curvature"),
            "_bins",
        )
        .select(
            "leaf", "slope", "curvature", posexplode("_bins").alias("feature", "bin")
        )
        .groupBy("leaf", "feature", "bin")
        .sum("slope", "curvature")
    )
    histograms = defaultdict(list)
    for leaf, feature, place, slope, curvature in sorted(sums.collect()):
        histograms[leaf, features[feature]].append(
            (place, slope * _FIXED_POINT_UNIT, curvature * _FIXED_POINT_UNIT)
        )

    best_gain: dict[int, float] = defaultdict(float)
    for (number, feature), histogram in histograms.items():
        slope, curvature = (sum(entry[part] for entry in histogram) for part in (1, 2))
        unsplit = slope**2 / (curvature + L2_PENALTY)
        low_slope = low_curvature = 0.0
        for place, bin_slope, bin_curvature in histogram[:-1]:
            low_slope = low_slope + bin_slope
            low_curvature = low_curvature + bin_curvature
            low = low_slope / (low_curvature + L2_PENALTY)
            high = (slope - low_slope) / (curvature - low_curvature + L2_PENALTY)
            gain = low * low_slope + high * (slope - low_slope) - unsplit
            if gain > best_gain[number]:
                best_gain[number], leaf = gain, leaves[number]
                leaf.feature, leaf.threshold = feature, cuts[feature][place]
                leaf.low, leaf.high = Node(learning_rate * low), Node(
                    learning_rate * high
                )
