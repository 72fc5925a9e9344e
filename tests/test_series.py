"""Monthly series: the incomplete-tail rule, lags, holdout, baseline and the recursive stub."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martlens.operators import models as model_ops
from martlens.operators import series as series_ops

NINE_MONTHS = [
    ("2017-01", 100.0, 1), ("2017-02", 200.0, 2), ("2017-03", 300.0, 3), ("2017-04", 400.0, 4),
    ("2017-05", 500.0, 5), ("2017-06", 600.0, 6), ("2017-07", 700.0, 7), ("2017-08", 800.0, 9),
    ("2017-09", 50.0, 1),
]
MONTHLY_DDL = "year_month string, revenue double, order_count bigint"


def _features(spark, months, keys=()):
    m = spark.createDataFrame(months, MONTHLY_DDL)
    return series_ops.drop_warmup(series_ops.with_lags(series_ops.drop_incomplete_tail(m)))


def test_incomplete_tail_rule(spark):
    m = spark.createDataFrame(NINE_MONTHS, MONTHLY_DDL)
    assert series_ops.drop_incomplete_tail(m).count() == 8  # 50 < 0.2 x median 400
    at_limit = NINE_MONTHS[:-1] + [("2017-09", 80.0, 1)]
    assert series_ops.drop_incomplete_tail(spark.createDataFrame(at_limit, MONTHLY_DDL)).count() == 9


def test_lags_and_rolling_mean(spark):
    rows = {r["year_month"]: r for r in _features(spark, NINE_MONTHS).collect()}
    assert len(rows) == 5
    april = rows["2017-04"]
    assert (april["t"], april["lag1"], april["lag2"], april["lag3"], april["rolling3"]) == (3, 300.0, 200.0, 100.0, 200.0)


def test_lags_count_rows_not_months(spark):
    gap = [m for m in NINE_MONTHS if m[0] != "2017-03"]
    rows = {r["year_month"]: r for r in _features(spark, gap).collect()}
    assert rows["2017-05"]["lag1"] == 400.0 and rows["2017-05"]["lag2"] == 200.0


def test_holdout_and_baseline(spark):
    frame = model_ops.backtest_frame(_features(spark, NINE_MONTHS), (), min_rows=1)
    splits = {r["year_month"]: r["split"] for r in frame.collect()}
    assert [splits[m] for m in ("2017-04", "2017-05")] == ["train", "train"]
    assert [splits[m] for m in ("2017-06", "2017-07", "2017-08")] == ["test"] * 3
    base = model_ops.baseline_errors(frame).first()
    assert (base["train_rows"], base["test_rows"], base["train_mean"], base["baseline_mae"]) == (2, 3, 450.0, 250.0)


def test_scores_of_given_predictions(spark):
    preds = spark.createDataFrame(
        [("m", "2017-06", 600.0, 610.0, 450.0), ("m", "2017-07", 700.0, 680.0, 450.0),
         ("m", "2017-08", 800.0, 830.0, 450.0)],
        "model string, year_month string, actual double, predicted double, train_mean double",
    )
    row = model_ops.score_predictions(preds).first()
    assert row["mae"] == pytest.approx(20.0)
    assert row["rmse"] == pytest.approx(21.602, abs=1e-3)
    assert row["pct_improvement"] == pytest.approx(92.0)


def test_recursive_forecast_feeds_predictions_back(spark):
    features = _features(spark, NINE_MONTHS)
    state = model_ops.forecast_state(features)

    def lag1_minus_500(df):
        return df.withColumn("prediction", F.col("lag1") - 500.0)

    steps = model_ops.recursive_forecast(state, lag1_minus_500).orderBy("step").collect()
    assert [s["year_month"] for s in steps] == ["2017-09", "2017-10", "2017-11"]
    assert [s["revenue"] for s in steps] == [300.0, 0.0, 0.0]
    assert [s["order_count"] for s in steps] == [7, 7, 7]  # truncated means, not rounded
    assert [s["rolling3"] for s in steps] == pytest.approx([700.0, 600.0, 366.6667], abs=1e-4)
    assert [s["t"] for s in steps] == [8, 9, 10]


def test_forecast_months_roll_over_the_year(spark):
    months = [(f"2017-{m:02d}", 100.0 * m, m) for m in range(1, 13)]
    state = model_ops.forecast_state(_features(spark, months))
    steps = model_ops.recursive_forecast(state, lambda df: df.withColumn("prediction", F.col("rolling3")))
    assert sorted(r["year_month"] for r in steps.collect()) == ["2018-01", "2018-02", "2018-03"]


def test_keyed_series_equal_separate_runs(spark):
    rows = [("a",) + m for m in NINE_MONTHS] + [("b", ym, rev * 3, oc) for ym, rev, oc in NINE_MONTHS[:6]]
    m = spark.createDataFrame(rows, "k string, " + MONTHLY_DDL)
    keyed = series_ops.drop_warmup(series_ops.with_lags(series_ops.drop_incomplete_tail(m, keys=["k"]), ["k"]))
    for key, months in (("a", NINE_MONTHS), ("b", [(ym, rev * 3, oc) for ym, rev, oc in NINE_MONTHS[:6]])):
        alone = sorted(tuple(r) for r in _features(spark, months).collect())
        together = sorted(tuple(r)[1:] for r in keyed.where(F.col("k") == key).collect())
        assert alone == together
