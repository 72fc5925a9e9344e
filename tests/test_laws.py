"""Jobs without reference SQL, checked by the laws their results must obey."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlens.plans import anomaly_jobs, fact_jobs, model_jobs, pipeline, report_jobs, series_jobs
from martlens.session import work_path


@pytest.fixture(scope="module")
def prices(spark, mid_dir):
    return np.sort(np.array([r[0] for r in fact_jobs.clean_fact(spark, mid_dir).select("price").collect()]))


def _rank_ok(prices, value, q, tolerance):
    n = len(prices)
    lo, hi = np.searchsorted(prices, value, "left"), np.searchsorted(prices, value, "right")
    target = q * n
    return value in prices and (lo - tolerance * n <= target <= hi + tolerance * n)


def test_approx_iqr_fences_within_rank_error(spark, mid_dir, prices):
    row = anomaly_jobs.approx_iqr_fences(spark, mid_dir).first()
    assert _rank_ok(prices, row["q1"], 0.25, 0.01) and _rank_ok(prices, row["q3"], 0.75, 0.01)
    assert row["lower"] == row["q1"] - 4.5 * (row["q3"] - row["q1"])
    assert row["upper"] == row["q3"] + 4.5 * (row["q3"] - row["q1"])
    assert row["flagged_rows"] == int(((prices < row["lower"]) | (prices > row["upper"])).sum())


def test_approx_price_quantile_within_rank_error(spark, mid_dir, prices):
    row = fact_jobs.approx_price_quantile_flag(spark, mid_dir).first()
    assert _rank_ok(prices, row["threshold"], 0.999, 0.0005)
    assert row["flagged_rows"] == int((prices > row["threshold"]).sum())
    assert row["total_rows"] == len(prices)


def test_approx_monthly_orders_within_five_percent(spark, mid_dir):
    exact = {r["year_month"]: r for r in series_jobs.monthly_revenue(spark, mid_dir).collect()}
    approx = {r["year_month"]: r for r in series_jobs.approx_monthly_orders(spark, mid_dir).collect()}
    assert exact.keys() == approx.keys()
    for month, row in approx.items():
        assert row["revenue"] == exact[month]["revenue"]
        assert row["order_count"] >= 1
        assert abs(row["order_count"] - exact[month]["order_count"]) <= 0.05 * exact[month]["order_count"]


def test_isolation_flags_on_real_rows(spark, mid_dir):
    flags = anomaly_jobs.isolation_flag(spark, mid_dir).collect()
    total = len(flags)
    flagged = sum(r["iso_anomaly"] for r in flags)
    assert total == fact_jobs.clean_fact(spark, mid_dir).count()
    assert 0 < flagged <= 0.01 * total
    assert all(0 < r["anomaly_score"] <= 1 for r in flags)
    lowest_flagged = min(r["anomaly_score"] for r in flags if r["iso_anomaly"])
    assert all(r["anomaly_score"] < lowest_flagged for r in flags if not r["iso_anomaly"])


def test_detected_anomalies_cover_the_fence(spark, mid_dir):
    found = anomaly_jobs.detect_anomalies(spark, mid_dir)
    fence_only = anomaly_jobs.anomaly_rows_fence_only(spark, mid_dir)
    fenced = found.where("iqr_price_flag").drop("iso_anomaly")
    assert fenced.exceptAll(fence_only.drop("iso_anomaly")).count() == 0
    assert fence_only.drop("iso_anomaly").exceptAll(fenced).count() == 0
    total = fact_jobs.clean_fact(spark, mid_dir).count()
    rate = anomaly_jobs.anomaly_rate(spark, mid_dir).first()
    assert rate["total_rows"] == total
    assert fence_only.count() <= rate["flagged_rows"] <= fence_only.count() + 0.01 * total
    assert rate["pct"] == pytest.approx(rate["flagged_rows"] / total * 100)


def test_top_categories_count_at_least_the_fence_only_counts(spark, mid_dir):
    both = {(r["state"], r["product_category_name_english"]): r["count"]
            for r in anomaly_jobs.top_anomaly_categories(spark, mid_dir).collect()}
    fence = anomaly_jobs.anomalies_by_category(spark, mid_dir).collect()
    fence_all = {r["product_category_name_english"]: r["count"] for r in fence}
    for (state, cat), count in both.items():
        if state == "ALL":
            assert count >= fence_all.get(cat, 0)


@pytest.fixture(scope="module")
def metrics(spark, small_dir):
    return model_jobs.compare_models(spark, small_dir).collect()


def test_compare_models_linear_matches_numpy(spark, small_dir, metrics):
    frame = series_jobs.holdout_split(spark, small_dir).toPandas().sort_values("year_month")
    train, test = frame[frame.split == "train"], frame[frame.split == "test"]
    cols = ["t", "lag1", "lag2", "lag3", "order_count"]
    x = np.column_stack([np.ones(len(train)), train[cols].to_numpy(float)])
    beta = np.linalg.lstsq(x, train["revenue"].to_numpy(float), rcond=None)[0]
    pred = np.column_stack([np.ones(len(test)), test[cols].to_numpy(float)]) @ beta
    err = test["revenue"].to_numpy(float) - pred
    linear = [m for m in metrics if m["model"] == "LinearRegression"][0]
    assert linear["mae"] == pytest.approx(np.abs(err).mean(), rel=1e-6)
    assert linear["rmse"] == pytest.approx(np.sqrt((err ** 2).mean()), rel=1e-6)
    base = series_jobs.baseline_mae(spark, small_dir).first()["baseline_mae"]
    assert all(m["baseline_mae"] == pytest.approx(base) for m in metrics)
    assert {m["model"] for m in metrics} == {"LinearRegression", "RandomForest", "GradientBoostedTrees"}


def test_forecast_revenue_laws(spark, small_dir):
    forecast = model_jobs.forecast_revenue(spark, small_dir).collect()
    actual = sorted((r["year_month"], r["revenue"]) for r in forecast if r["type"] == "actual")
    features = sorted((r["year_month"], r["revenue"]) for r in series_jobs.monthly_features(spark, small_dir).collect())
    assert actual == features
    ahead = sorted(r for r in forecast if r["type"] == "forecast")
    assert len(ahead) == 3 and all(np.isfinite(r["revenue"]) and r["revenue"] >= 0 for r in ahead)
    last = actual[-1][0]
    year, month = int(last[:4]), int(last[5:])
    expected = []
    for _ in range(3):
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
        expected.append(f"{year}-{month:02d}")
    assert [r["year_month"] for r in ahead] == expected


def test_forecast_by_state_laws(spark, small_dir):
    forecast = model_jobs.forecast_revenue_by_state(spark, small_dir)
    features = series_jobs.monthly_features_by_state(spark, small_dir)
    actual = forecast.where(F.col("type") == "actual").drop("type")
    usable = features.groupBy("customer_state").count().where("count >= 7").select("customer_state")
    expected = features.join(usable, "customer_state", "left_semi").select("customer_state", "year_month", "revenue")
    assert actual.exceptAll(expected).count() == 0 and expected.exceptAll(actual).count() == 0
    ahead = forecast.where(F.col("type") == "forecast").groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n"), F.min("revenue").alias("lowest"))
    assert all(r["n"] == 3 and r["lowest"] >= 0 for r in ahead.collect())


def test_pipeline_results_and_views(spark, small_dir):
    run = pipeline.run_pipeline(spark, small_dir, work_path(spark, "pipeline-test"))
    results = pipeline.read_results(spark, run.results_dir)
    assert results["fact_orders"].count() == fact_jobs.clean_fact(spark, small_dir).count()
    assert results["forecast"].where("type = 'forecast'").count() == 3
    assert results["model_metrics"].count() == 3
    views = pipeline.dashboard_views(spark, run.results_dir)
    cards = {r["card"]: r["value"] for r in views["kpi_cards"].collect()}
    k = report_jobs.kpis(spark, small_dir).first()
    assert cards["Total revenue"] == k["total_revenue"] and cards["Total orders"] == k["orders"]
    assert views["model_chart"].count() == 3


def test_refit_uses_the_winner_on_all_feature_months(spark, small_dir, metrics):
    refit = model_jobs.refit_best_model(spark, small_dir).collect()
    winner = min(metrics, key=lambda m: (m["mae"], ["LinearRegression", "RandomForest", "GradientBoostedTrees"].index(m["model"])))
    assert {r["model"] for r in refit} == {winner["model"]}
    features = sorted((r["year_month"], r["revenue"]) for r in series_jobs.monthly_features(spark, small_dir).collect())
    assert sorted((r["year_month"], r["revenue"]) for r in refit) == features
    assert all(np.isfinite(r["fitted"]) for r in refit)


def test_ingest_report_counts_every_raw_row(spark, small_dir):
    from martlens.plans import io_jobs
    from martlens.sources.tables import read_table

    report = {r["table"]: (r["status"], r["rows"]) for r in io_jobs.ingest_raw_tables(spark, small_dir).collect()}
    assert len(report) == 9
    for table, (status, rows) in report.items():
        assert status == "loaded" and rows == read_table(spark, small_dir, table).count()
