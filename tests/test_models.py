"""Backtests and forecasts with the MLlib regressors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlens.operators import models as model_ops
from martlens.operators import series as series_ops

MONTHLY_DDL = "year_month string, revenue double, order_count bigint"


def _months(n, seed=1, scale=1000.0):
    rng = np.random.default_rng(seed)
    out = []
    for i in range(n):
        year, month = 2016 + (8 + i) // 12, (8 + i) % 12 + 1
        out.append((f"{year}-{month:02d}", float(round(scale * (10 + i + rng.normal(0, 2)), 2)), int(50 + 5 * i + rng.integers(0, 5))))
    return out


def _features(spark, months, keys=()):
    m = spark.createDataFrame(months, MONTHLY_DDL)
    return series_ops.drop_warmup(series_ops.with_lags(series_ops.drop_incomplete_tail(m)))


def test_linear_backtest_matches_numpy_least_squares(spark):
    features = _features(spark, _months(24))
    preds = model_ops.backtest(features, (), [model_ops.linear_model()]).orderBy("year_month").toPandas()
    frame = model_ops.backtest_frame(features).toPandas().sort_values("year_month")
    train, test = frame[frame.split == "train"], frame[frame.split == "test"]
    cols = ["t", "lag1", "lag2", "lag3", "rolling3", "order_count"]
    x = np.column_stack([np.ones(len(train)), train[cols].to_numpy(float)])
    beta = np.linalg.lstsq(x, train["revenue"].to_numpy(float), rcond=None)[0]
    expected = np.column_stack([np.ones(len(test)), test[cols].to_numpy(float)]) @ beta
    assert preds["predicted"].to_numpy() == pytest.approx(expected, rel=1e-6)


def test_forest_predictions_stay_in_training_range(spark):
    features = _features(spark, _months(20))
    preds = model_ops.backtest(features, (), [model_ops.random_forest_model(trees=20)]).collect()
    train = model_ops.backtest_frame(features).where(F.col("split") == "train").agg(
        F.min("revenue"), F.max("revenue")).first()
    assert len(preds) == 3
    assert all(train[0] <= p["predicted"] <= train[1] for p in preds)


def test_short_series_get_no_metrics(spark):
    features = _features(spark, _months(9))  # six feature rows
    assert model_ops.compare_models(features, (), [model_ops.linear_model()]).count() == 0


def test_best_model_ties_follow_model_order(spark):
    metrics = spark.createDataFrame(
        [("GradientBoostedTrees", 1.0), ("RandomForest", 1.0), ("LinearRegression", 2.0)], "model string, mae double"
    )
    assert model_ops.best_models(metrics).first()["model"] == "RandomForest"
    board = model_ops.leaderboard(metrics.withColumn("pct_improvement", F.lit(0.0))).orderBy("rank").collect()
    assert [r["model"] for r in board] == ["RandomForest", "GradientBoostedTrees", "LinearRegression"]


def test_forecast_is_non_negative_and_consecutive(spark):
    features = _features(spark, _months(22)).cache()
    forecast, metrics = model_ops.forecast_series(
        features, (), [model_ops.linear_model(), model_ops.random_forest_model(trees=10)]
    )
    rows = forecast.collect()
    ahead = sorted(r["year_month"] for r in rows if r["type"] == "forecast")
    actual = sorted(r["year_month"] for r in rows if r["type"] == "actual")
    assert len(ahead) == 3 and ahead[0] > actual[-1]
    assert all(r["revenue"] >= 0 for r in rows if r["type"] == "forecast")
    assert metrics.count() == 2


def test_keyed_forecast_covers_each_long_series(spark):
    rows = [("a",) + m for m in _months(20, 1)] + [("b",) + m for m in _months(20, 2, 50.0)] + [
        ("c",) + m for m in _months(8, 3)
    ]
    m = spark.createDataFrame(rows, "k string, " + MONTHLY_DDL)
    features = series_ops.drop_warmup(
        series_ops.with_lags(series_ops.drop_incomplete_tail(m, keys=["k"]), ["k"])
    ).cache()
    forecast, metrics = model_ops.forecast_series(features, ["k"], [model_ops.linear_model()])
    ahead = forecast.where(F.col("type") == "forecast").groupBy("k").count().collect()
    assert {r["k"]: r["count"] for r in ahead} == {"a": 3, "b": 3}
    assert {r["k"] for r in metrics.collect()} == {"a", "b"}


@pytest.mark.parametrize("rows", [6, 20])
def test_stored_models_predict_like_fitted_ones(spark, scratch, rows):
    features = model_ops.with_series_scale(_features(spark, _months(rows + 4)), ()).cache()
    specs = [model_ops.linear_model(), model_ops.random_forest_model(trees=5), model_ops.boosted_trees_model()]
    for spec in specs:
        model = model_ops.fit_model(spec, features, ())
        stored = model_ops.load_model(model_ops.save_model(model, scratch))
        assert model_ops.predict_revenue(stored, spec, features).collect() == model_ops.predict_revenue(model, spec, features).collect()


def test_boosted_trees_follow_a_step(spark):
    """Revenue that doubles with the order count is learned exactly, and nothing beyond it is predicted."""
    months = [(m, 1000.0 if i % 2 else 2000.0, 10 if i % 2 else 20) for i, (m, _, _) in enumerate(_months(24))]
    features = _features(spark, months)
    preds = model_ops.backtest(features, (), [model_ops.boosted_trees_model()]).collect()
    assert len(preds) == 3
    assert all(p["predicted"] == pytest.approx(p["actual"], rel=0.01) for p in preds)


def test_track_record_knows_nothing_of_later_months(spark, scratch):
    from martlens.plans.model_jobs import track_record

    months = _months(16)
    features = _features(spark, months).orderBy("year_month").cache()
    changed = _features(spark, months[:-1] + [(months[-1][0], months[-1][1] * 3, 500)])
    models = [model_ops.linear_model(), model_ops.random_forest_model(trees=5)]
    record = track_record(features, f"{scratch}/a", models).orderBy("origin_month", "year_month").collect()
    again = track_record(changed, f"{scratch}/b", models).orderBy("origin_month", "year_month").collect()
    rows = features.orderBy("year_month").collect()
    expected = [
        (rows[o]["year_month"], rows[o + k]["year_month"], k)
        for o in range(6, len(rows)) for k in (1, 2, 3) if o + k < len(rows)
    ]
    assert [tuple(r)[:3] for r in record] == expected
    assert [(r["origin_month"], r["model"], r["forecast"], r["baseline"]) for r in again] == [
        (r["origin_month"], r["model"], r["forecast"], r["baseline"]) for r in record
    ]
    first = record[0]
    assert first["baseline"] == pytest.approx(np.mean([r["revenue"] for r in rows[:7]]))
    fresh, _ = model_ops.forecast_series(features.where(F.col("year_month") <= first["origin_month"]), models=models)
    ahead = fresh.where("type = 'forecast'").orderBy("year_month").collect()
    assert ahead[0]["revenue"] == pytest.approx(first["forecast"], rel=1e-9)
