"""Fully grown regression forests for fits on many series together.

A forest without a depth limit has about one leaf per training row and tree.
MLlib passes over all rows once for every few hundred nodes, so such a forest
takes thousands of passes. Here Spark deals the training rows to one group per
tree, and each group grows its whole tree, one level at a time for all nodes:

* a tree weighs each row by a Poisson draw of mean 1 (a bootstrap sample), seeded
  by (seed, tree) and independent of how rows are partitioned;
* every feature and every value is tried at each split, which is chosen for the
  smallest squared error;
* nodes are split until their labels are equal or ``depth`` is reached.

The trees stay in a stored table, one row each. To predict, blocks of rows meet
every tree and the mean of its votes is taken. Neither trees nor rows are
gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.session import cut_lineage

TREE_SCHEMA = "tree int, feature array<int>, threshold array<double>, below array<int>, value array<double>"

# Rows that meet a tree in one task.
ROWS_PER_BLOCK = 100_000


def grow_tree(x: np.ndarray, y: np.ndarray, w: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """Feature (-1 in leaves), threshold, child for values up to it (the other follows) and mean of each node."""
    x, y, w = x[w > 0], y[w > 0], w[w > 0].astype(float)
    mean = np.average(y, weights=w)
    wy = w * (y - mean)
    least = 1e-12 * float(wy @ (y - mean))
    node = np.zeros(len(y), dtype=np.int32)
    orders = [np.argsort(column, kind="stable") for column in x.T]
    levels, count, made = [], 1, 1
    for level in range(depth + 1):
        rows = orders[0]
        weight = np.bincount(node[rows], w[rows], count)
        total = np.bincount(node[rows], wy[rows], count)
        gain, feature, threshold = np.full(count, least), np.full(count, -1, dtype=np.int32), np.zeros(count)
        first = np.concatenate([[0], np.cumsum(np.bincount(node[rows], minlength=count))[:-1]])
        for f, order in enumerate(orders if level < depth else ()):
            s = order[np.argsort(node[order], kind="stable")]
            at, v = node[s], x[s, f]
            left, part = (np.cumsum(c[s]) - (np.cumsum(t) - t)[at] for c, t in ((w, weight), (wy, total)))
            right = np.maximum(weight[at] - left, 0.5)
            found = part**2 / left + (total[at] - part) ** 2 / right - (total**2 / weight)[at]
            found[:-1][(at[:-1] != at[1:]) | (v[:-1] == v[1:])] = -np.inf
            found[-1] = -np.inf
            best = np.maximum.reduceat(found, first)
            hits = np.flatnonzero((found == best[at]) & (best > gain)[at])[::-1]
            place = np.zeros(count, dtype=np.int64)
            place[at[hits]] = hits
            better = best > gain
            low, high = v[place[better]], v[place[better] + 1]
            middle = low + (high - low) / 2
            gain[better], feature[better], threshold[better] = best[better], f, np.where(middle < high, middle, low)
        split = feature >= 0
        rank = np.cumsum(split) - 1
        levels.append((feature, threshold, np.where(split, made + 2 * rank, -1).astype(np.int32), mean + total / weight))
        count = 2 * int(split.sum())
        made += count
        if not count:
            break
        orders = [order[split[node[order]]] for order in orders]
        rows = orders[0]
        at = node[rows]
        node[rows] = 2 * rank[at] + (x[rows, feature[at]] > threshold[at])
    return tuple(np.concatenate(part) for part in zip(*levels))


def _grower(seed: int, depth: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        tree = int(rows["tree"].iloc[0])
        data = np.column_stack([np.stack(rows["x"].to_numpy()), rows["label"].to_numpy()])
        data = data[np.lexsort(data.T)]
        weights = np.random.default_rng([seed, tree]).poisson(1.0, len(data))
        weights = weights if weights.any() else np.ones(len(data))
        return pd.DataFrame([(tree, *grow_tree(data[:, :-1], data[:, -1], weights, depth))], columns=["tree", "feature", "threshold", "below", "value"])

    return grow


def _vote(rows: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
    if rows.empty or trees.empty:
        return pd.DataFrame({"row": [], "vote": []})
    x = np.stack(rows["x"].to_numpy())
    feature, threshold, below, value = (trees[c].iloc[0] for c in ("feature", "threshold", "below", "value"))
    node, moving = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
    while len(moving := moving[feature[node[moving]] >= 0]):
        at = node[moving]
        node[moving] = below[at] + (x[moving, feature[at]] > threshold[at])
    return pd.DataFrame({"row": rows["row"], "vote": value[node]})


class GrownForestModel:
    """A stored table of trees that predicts the mean of their votes."""

    def __init__(self, trees: DataFrame) -> None:
        self.trees = trees

    def save(self, path: str) -> None:
        self.trees.write.parquet(path)

    @classmethod
    def load(cls, path: str) -> GrownForestModel:
        return cls(SparkSession.builder.getOrCreate().read.parquet(path))

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``prediction``; they are stored first, so that each keeps its number."""
        numbered = cut_lineage(rows.withColumn("_row", F.monotonically_increasing_id()))
        blocks = max(1, -(-numbered.count() // ROWS_PER_BLOCK))
        asked = numbered.select(
            F.explode(F.sequence(F.lit(0), F.lit(self.trees.count() - 1))).alias("tree"),
            F.expr(f"pmod(xxhash64(_row), {blocks})").alias("block"),
            F.col("_row").alias("row"),
            vector_to_array("features").alias("x"),
        )
        trees = self.trees.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        votes = asked.groupBy("tree", "block").cogroup(trees.groupBy("tree", "block")).applyInPandas(_vote, "row long, vote double")
        means = votes.groupBy(F.col("row").alias("_row")).agg(F.avg("vote").alias("prediction"))
        return numbered.join(means, "_row").drop("_row")


def fit_forest(rows: DataFrame, trees: int, depth: int, seed: int) -> GrownForestModel:
    """A forest on the columns features and label of ``rows``, each tree grown by a task of its own."""
    dealt = rows.select(
        F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), vector_to_array("features").alias("x"), "label"
    ).repartition(trees, "tree")
    return GrownForestModel(cut_lineage(dealt.groupBy("tree").applyInPandas(_grower(seed, depth), TREE_SCHEMA)))
