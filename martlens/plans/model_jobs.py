"""Jobs that backtest, choose and refit revenue models and forecast with them."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.operators import models as model_ops
from martlens.operators import series as series_ops
from martlens.plans.fact_jobs import clean_fact
from martlens.plans.series_jobs import feature_rows
from martlens.session import cut_lineage, work_path
from martlens.sources.csv import export_csv


def _single_backtest(spark: SparkSession, source_dir: str, spec: model_ops.ModelSpec) -> DataFrame:
    features = cut_lineage(feature_rows(spark, source_dir))
    preds = model_ops.backtest(features, (), [spec], min_rows=1)
    return preds.select("year_month", "actual", "predicted")


def linear_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares predictions for the three test months."""
    return _single_backtest(spark, source_dir, model_ops.linear_model())


def random_forest_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """100-tree regression forest predictions for the three test months."""
    return _single_backtest(spark, source_dir, model_ops.random_forest_model())


def boosted_trees_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gradient-boosted tree predictions for the three test months."""
    return _single_backtest(spark, source_dir, model_ops.boosted_trees_model())


def _metrics(spark: SparkSession, source_dir: str, keys: Sequence[str] = ()) -> DataFrame:
    features = cut_lineage(feature_rows(spark, source_dir, keys))
    return cut_lineage(model_ops.compare_models(features, keys))


def compare_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest metrics of the three regressors on the global series (exported as CSV)."""
    metrics = _metrics(spark, source_dir)
    export_csv(metrics, work_path(spark, "model_metrics"), single_file=True)
    return metrics


def best_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """The backtested model with the lowest MAE."""
    return model_ops.best_models(_metrics(spark, source_dir))


def model_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Models ranked by backtest MAE with their improvement over the baseline."""
    return model_ops.leaderboard(_metrics(spark, source_dir))


def refit_best_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """The winning model refitted on all feature months: its in-sample fit per month."""
    features = cut_lineage(feature_rows(spark, source_dir))
    metrics = cut_lineage(model_ops.compare_models(features))
    winner = model_ops.best_models(metrics).first()
    if winner is None:
        return spark.createDataFrame([], "model string, year_month string, revenue double, fitted double")
    spec = {m.name: m for m in model_ops.default_models()}[winner["model"]]
    scaled = model_ops.with_series_scale(features, ())
    model = model_ops.fit_model(spec, scaled, ())
    fitted = model_ops.predict_revenue(model, spec, scaled)
    return fitted.select(
        F.lit(spec.name).alias("model"), "year_month", "revenue", F.col("prediction").alias("fitted")
    )


def forecast_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual feature months and a three-month recursive forecast with the best model.

    The forecast and the model metrics are exported as headed CSV.
    """
    features = cut_lineage(feature_rows(spark, source_dir))
    forecast, metrics = model_ops.forecast_series(features)
    out = work_path(spark, "forecast")
    export_csv(forecast, f"{out}/forecast", single_file=True)
    export_csv(metrics, f"{out}/model_metrics", single_file=True)
    return forecast


def compare_models_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest metrics per buyer state (pooled, scale-normalised models)."""
    return _metrics(spark, source_dir, ["customer_state"])


def _keyed_forecast(spark: SparkSession, source_dir: str, key: str) -> DataFrame:
    fact = clean_fact(spark, source_dir).where(F.col(key).isNotNull())
    features = cut_lineage(series_ops.monthly_features(fact, [key]))
    forecast, _metrics = model_ops.forecast_series(features, [key])
    return forecast


def forecast_revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per buyer state: actual feature months and a three-month forecast."""
    return _keyed_forecast(spark, source_dir, "customer_state")


def forecast_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per English category: actual feature months and a three-month forecast."""
    return _keyed_forecast(spark, source_dir, "product_category_name_english")


def forecast_revenue_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: actual feature months and a three-month forecast."""
    return _keyed_forecast(spark, source_dir, "seller_id")


TRACK_RECORD_SCHEMA = (
    "origin_month string, year_month string, months_ahead int, model string, forecast double, actual double, baseline double"
)
ORIGINS_AT_ONCE = 4


def track_record(
    features: DataFrame,
    model_dir: str,
    models: Sequence[model_ops.ModelSpec] | None = None,
    horizon: int = 3,
    min_rows: int = 7,
) -> DataFrame:
    """What the forecast would have said at each past month end, beside what came.

    An origin is a month with at least ``min_rows`` feature rows up to it and one
    after it. Only rows up to the origin are learned from. Its model is stored in
    ``model_dir``/<origin month>, and the forecast is made with the stored model.
    """
    spark = features.sparkSession
    # One row per calendar month of a single series.
    known = sorted((r["year_month"], r["revenue"]) for r in features.select("year_month", "revenue").collect())
    actual = dict(known)

    def replay(count: int) -> list[tuple]:
        origin = known[count - 1][0]
        baseline = sum(revenue for _, revenue in known[:count]) / count
        upto = features.where(F.col("year_month") <= origin)
        forecast, metrics = model_ops.forecast_series(
            upto, models=models, horizon=horizon, min_rows=min_rows, model_dir=f"{model_dir}/{origin}"
        )
        winner = model_ops.best_models(metrics).first()["model"]
        ahead = forecast.where("type = 'forecast'").orderBy("year_month").select("year_month", "revenue").collect()
        return [
            (origin, month, step, winner, revenue, actual[month], baseline)
            for step, (month, revenue) in enumerate(ahead, 1)
            if month in actual
        ]

    # Every fit is a chain of small jobs; several origins at a time keep the executors busy.
    with ThreadPoolExecutor(ORIGINS_AT_ONCE) as pool:
        rows = [row for found in pool.map(replay, range(min_rows, len(known))) for row in found]
    return spark.createDataFrame(rows, TRACK_RECORD_SCHEMA)


def forecast_track_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """The revenue forecast replayed at every past month end, with the winning models stored."""
    return track_record(cut_lineage(feature_rows(spark, source_dir)), work_path(spark, "revenue-models"))
