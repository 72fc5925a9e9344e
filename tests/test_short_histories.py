"""Short series, tied values and few training rows: defined results instead of errors."""

from __future__ import annotations

import numpy as np
import pytest
from martlens.operators import models as model_ops
from martlens.operators.quantiles import order_statistics
from martlens.sources.csv import export_csv, read_csv

FEATURE_ROWS = (
    "year_month string, revenue double, order_count long, t long, lag1 double, lag2 double, lag3 double, rolling3 double"
)


def _months(rng, n):
    return [
        (f"2017-{i + 1:02d}", float(rng.normal(1000, 90)), int(rng.integers(5, 50)), i, *map(float, rng.normal(1000, 90, 3)), 0.0)
        for i in range(n)
    ]


def test_no_rows_without_history(spark):
    empty = spark.createDataFrame([], FEATURE_ROWS)
    assert model_ops.step_features(model_ops.forecast_state(empty)).collect() == []
    metrics = spark.createDataFrame([], "model string, mae double")
    assert model_ops.best_models(metrics).collect() == []
    forecast, _ = model_ops.forecast_series(empty)
    assert forecast.collect() == []


@pytest.mark.parametrize("rows", [4, 5, 6, 12])
def test_linear_fit_is_the_minimum_norm_solution(spark, rows):
    rng = np.random.default_rng(rows)
    made = [(*r[:7], sum(r[4:7]) / 3) for r in _months(rng, rows)]
    df = model_ops.with_series_scale(spark.createDataFrame(made, FEATURE_ROWS), ())
    spec = model_ops.linear_model()
    model = model_ops.fit_model(spec, df, ())
    got = [r["prediction"] for r in model_ops.predict_revenue(model, spec, df.withColumn("lag1", df["lag1"] + 50)).collect()]
    at = {c: i for i, c in enumerate(["year_month", "revenue", "order_count", "t", "lag1", "lag2", "lag3", "rolling3"])}
    x = np.array([[float(r[at[c]]) for c in spec.features] for r in made])
    y = np.array([r[1] for r in made])
    w = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=None)[0]
    x_moved = x + 50 * (np.array(spec.features) == "lag1")
    assert np.allclose(got, y.mean() + (x_moved - x.mean(0)) @ w, rtol=1e-4)


def test_order_statistics_with_one_dominant_value(spark):
    values = [7.0] * 9000 + [float(i) / 100 for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    ranks = [0, 500, 699, 700, 5000, 9700, 9701, 9999]
    got = order_statistics(df, "x", ranks, accuracy=100, exact_limit=10)
    assert got == {r: sorted(values)[r] for r in ranks}


def test_csv_binds_by_name_and_keeps_microseconds(spark, scratch):
    made = spark.sql("SELECT 'x' b, 1 a, '' extra, TIMESTAMP_NTZ'2018-01-02 10:00:00.123456' at")
    path = export_csv(made, f"{scratch}/made")
    back = read_csv(spark, path, "a int, b string, at timestamp_ntz, missing string")
    assert back.columns == ["a", "b", "at", "extra"]
    row = back.first()
    assert (row["a"], row["b"], row["extra"]) == (1, "x", "") and row["at"].microsecond == 123456
