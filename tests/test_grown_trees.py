"""Forests that grow whole trees in parallel, on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from martlens.operators import grown_trees
from martlens.operators import models as model_ops


def _error(y: np.ndarray) -> float:
    return float(((y - y.mean()) ** 2).sum()) if len(y) else 0.0


def test_each_split_has_the_smallest_error():
    rng = np.random.default_rng(3)
    x, y = rng.integers(0, 20, (60, 3)).astype(float), rng.integers(0, 9, 60).astype(float)
    feature, threshold, below, value = grown_trees.grow_tree(x, y, np.ones(60), 30)
    stack = [(0, np.arange(60))]
    while stack:
        node, rows = stack.pop()
        assert value[node] == pytest.approx(y[rows].mean())
        if feature[node] < 0:
            continue
        left = x[rows, feature[node]] <= threshold[node]
        least = min(_error(y[rows][x[rows, f] <= v]) + _error(y[rows][x[rows, f] > v]) for f in range(3) for v in x[rows, f])
        assert _error(y[rows][left]) + _error(y[rows][~left]) == pytest.approx(least)
        stack += [(below[node], rows[left]), (below[node] + 1, rows[~left])]


def test_large_fits_on_many_series_grow_whole_trees(spark, scratch, monkeypatch):
    monkeypatch.setattr(grown_trees, "ROWS_PER_BLOCK", 1_000)
    rows = spark.range(3_000).selectExpr(
        "cast(id % 150 as string) k", "id div 150 t", "1.0 _s", "1.0 _c", "10 + id % 7 order_count",
        *(f"cast(hash(id, {i}) % 1000 + 2000 as double) {c}" for i, c in enumerate(model_ops.MONEY_COLUMNS)),
    ).withColumn("revenue", F.col("lag1") * 2)
    spec = model_ops.random_forest_model(trees=8)
    model = model_ops.fit_model(spec, rows, ["k"])
    assert isinstance(model, grown_trees.GrownForestModel) and model.trees.count() == 8
    stored = model_ops.load_model(model_ops.save_model(model, scratch))
    got = model_ops.predict_revenue(stored, spec, rows)
    assert got.count() == 3_000
    assert got.agg(F.avg(F.abs(F.col("prediction") - F.col("revenue")))).first()[0] < 10
    again = model_ops.fit_model(spec, rows.repartition(5), ["k"])
    asked = spark.createDataFrame([([3.0, 2100.0, 2200.0, 2300.0, 2400.0, 12.0],)], "x array<double>").select(array_to_vector("x").alias("features"))
    assert model.transform(asked).first()["prediction"] == again.transform(asked).first()["prediction"]
