"""How much each feature adds to a boosted-tree prediction, as exact Shapley values.

The value of a set of features is what the trees predict when only these are known: a split on a known
feature follows the row, and any other split averages its branches by the training rows that reached them.
A leaf then counts with the product of one factor for each feature on its path. That factor is 1 or 0 for a known
feature, so a leaf of depth ``d`` has only ``2^d`` cases. Their shares are worked out once, and a row looks
up its case in every leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Rows whose shares are looked up together.
ROWS_AT_ONCE = 32
#: The table of cases has ``2^depth`` entries a leaf, so deeper trees would not fit in a task.
MAX_DEPTH = 8


def case_shares(values: np.ndarray, averages: np.ndarray) -> np.ndarray:
    """``[leaf, case, feature]``: each path feature's Shapley value, if bit ``f`` of the case says that the row fits ``f``.

    ``averages[leaf, f]`` is the factor of feature ``f`` while it is unknown.
    """
    depth = averages.shape[1]
    fits = (np.arange(2 ** depth)[:, None] >> np.arange(depth) & 1).astype(float)
    shares = np.empty((len(values), len(fits), depth))
    for f in range(depth):
        # sizes[s]: sum over all sets of s other features of the product of their factors.
        sizes = [np.ones((len(values), len(fits)))]
        for other in range(depth):
            if other != f:
                unknown, known = averages[:, None, other], fits[None, :, other]
                sizes = [(sizes[s] * unknown if s < len(sizes) else 0.0) + (sizes[s - 1] * known if s else 0.0)
                         for s in range(len(sizes) + 1)]
        orders = sum(factorial(s) * factorial(depth - 1 - s) / factorial(depth) * total for s, total in enumerate(sizes))
        shares[:, :, f] = values[:, None] * (fits[None, :, f] - averages[:, None, f]) * orders
    return shares


@dataclass
class TreeShares:
    """The leaves of all trees. Each has the interval ``(low, high]`` of every feature on its path.

    Shorter paths are filled up with feature 0 and an endless interval, which has no effect.
    """

    values: np.ndarray
    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    averages: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeShares":
        """From a saved ``GBTRegressionModel``, whose nodes are few enough for the Spark driver."""
        weights = GBTRegressionModel.load(path).treeWeights
        trees: dict[int, dict] = {}
        for tree, node in spark.read.parquet(f"{path}/data").select("treeID", "nodeData").collect():
            trees.setdefault(tree, {})[node["id"]] = node
        leaves = []
        for tree, nodes in trees.items():
            ways = [(0, {})]
            while ways:
                at, sides = ways.pop()
                node = nodes[at]
                if node["leftChild"] < 0:
                    leaves.append((weights[tree] * node["prediction"], sides))
                    continue
                feature, cut = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
                low, high, average = sides.get(feature, (-np.inf, np.inf, 1.0))
                left, right = (nodes[node[child]]["rawCount"] / node["rawCount"] for child in ("leftChild", "rightChild"))
                ways.append((node["leftChild"], sides | {feature: (low, min(high, cut), average * left)}))
                ways.append((node["rightChild"], sides | {feature: (max(low, cut), high, average * right)}))
        depth = max(1, *(len(sides) for _, sides in leaves))
        if depth > MAX_DEPTH:
            raise ValueError(f"a tree uses {depth} features on one path; at most {MAX_DEPTH} can be explained")
        paths = [[(f, *side) for f, side in sides.items()] + [(0, -np.inf, np.inf, 1.0)] * (depth - len(sides)) for _, sides in leaves]
        columns = np.array(paths, dtype=float)
        return cls(np.array([v for v, _ in leaves]), columns[..., 0].astype(int), columns[..., 1], columns[..., 2], columns[..., 3])

    @property
    def base(self) -> float:
        """The prediction while no feature is known."""
        return float((self.values * self.averages.prod(axis=1)).sum())

    def of_rows(self, rows: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """``[row, feature]``, with ``shares`` from ``case_shares``. A value that is not a number goes right at every split."""
        x = rows[:, self.features]
        fits = (~(x <= self.low) | np.isneginf(self.low)) & ((x <= self.high) | np.isposinf(self.high))
        cases = fits @ (1 << np.arange(self.features.shape[1]))
        found = shares[np.arange(len(self.values)), cases].reshape(len(rows), -1)
        order = np.argsort(self.features, axis=None, kind="stable")
        used, starts = np.unique(self.features.ravel()[order], return_index=True)
        out = np.zeros(rows.shape)
        out[:, used] = np.add.reduceat(found[:, order], starts, axis=1)
        return out

    def column(self, features: str) -> Column:
        """Shares of an ``array<double>`` column's features, in the same order."""

        @F.pandas_udf("array<double>")
        def explain(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            shares = case_shares(self.values, self.averages)
            for batch in batches:
                parts = (np.stack(batch.iloc[i:i + ROWS_AT_ONCE].to_list()) for i in range(0, len(batch), ROWS_AT_ONCE))
                yield pd.Series([row for part in parts for row in self.of_rows(part, shares)], dtype=object)

        return explain(F.col(features))
