"""Revenue models: backtest, selection, refit and recursive forecast.

Three MLlib regressors are compared on the last ``horizon`` months of each
series against a naive baseline that always predicts the training mean:

* ``LinearRegression``: least squares with an intercept and no penalty. The
  design omits ``rolling3``: it is the mean of the three lags, so keeping it
  makes the normal equations singular without changing the fitted values.
* ``RandomForest``: 100 bootstrap trees, full depth, all features tried at
  every split, seed 42. Large fits on many series together grow whole trees in
  parallel (``grown_trees``).
* ``GradientBoostedTrees``: 100 rounds of depth-6 trees, step 0.3, squared loss.

Features are ``t, lag1, lag2, lag3, rolling3, order_count``; the label is
``revenue``. Note that the backtest predicts one step ahead from true lags and
uses the real order count of the month it predicts, so it is optimistic; the
forecast itself is recursive and estimates the order count.

With ``keys`` (one series per state, category or seller) each model is fitted
once on the training rows of all series together, so the number of series
never multiplies the number of Spark jobs. Series are put on one scale first:
money columns are divided by the series' mean revenue and ``order_count`` by
its mean order count over the fitted rows, and predictions are scaled back.
Series with fewer than ``min_rows`` feature rows get no metrics and no
forecast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlens.functions import month_after
from martlens.operators.grown_trees import GrownForestModel, fit_forest
from martlens.operators.series import FEATURE_COLUMNS, holdout_split, series_with_enough_rows
from martlens.session import cut_lineage

MODEL_ORDER: tuple[str, ...] = ("LinearRegression", "RandomForest", "GradientBoostedTrees")
MONEY_COLUMNS: tuple[str, ...] = ("lag1", "lag2", "lag3", "rolling3")

# Training rows per partition. Tree learners run a few Spark jobs per level or
# round, so tiny training sets go in one partition and large ones spread out.
TRAIN_ROWS_PER_PARTITION = 500_000

# Split points that tree learners try per feature. A single series has fewer
# rows, so there every value is tried; fits on many series together use
# quantiles of the feature.
MAX_BINS = 1024

# Most rows that a tree fit on many series together learns from. The task that grows
# a whole tree holds them all. Beyond this size the rows with the smallest content
# hashes are taken.
POOLED_TRAINING_ROWS = 100_000

# Fits on many series together with more rows than this grow each tree of a forest
# in one task: MLlib would need a pass over the rows for every few hundred nodes.
WHOLE_TREE_ROWS = 2_000


@dataclass(frozen=True)
class ModelSpec:
    """A named MLlib estimator factory and the feature columns it sees."""

    name: str
    make: Callable[[], object]
    features: tuple[str, ...] = FEATURE_COLUMNS
    order: int = field(default=0)


def linear_model() -> ModelSpec:
    return ModelSpec(
        "LinearRegression",
        lambda: LinearRegression(
            featuresCol="features", labelCol="label", solver="normal", regParam=0.0,
            elasticNetParam=0.0, fitIntercept=True,
        ),
        ("t", "lag1", "lag2", "lag3", "order_count"),
        0,
    )


def random_forest_model(trees: int = 100, seed: int = 42, depth: int = 30) -> ModelSpec:
    return ModelSpec(
        "RandomForest",
        lambda: RandomForestRegressor(
            featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth,
            featureSubsetStrategy="all", bootstrap=True, subsamplingRate=1.0,
            minInstancesPerNode=1, maxBins=MAX_BINS, seed=seed,
        ),
        FEATURE_COLUMNS,
        1,
    )


def boosted_trees_model(rounds: int = 100, depth: int = 6, step: float = 0.3, seed: int = 42) -> ModelSpec:
    return ModelSpec(
        "GradientBoostedTrees",
        lambda: GBTRegressor(
            featuresCol="features", labelCol="label", maxIter=rounds, maxDepth=depth,
            stepSize=step, lossType="squared", subsamplingRate=1.0, maxBins=MAX_BINS, seed=seed,
        ),
        FEATURE_COLUMNS,
        2,
    )


def default_models() -> list[ModelSpec]:
    """The three regressors, for one series or many fitted together."""
    return [linear_model(), random_forest_model(), boosted_trees_model()]


# ---------------------------------------------------------------- scaling


def with_series_scale(rows: DataFrame, keys: Sequence[str], fitted: Column | None = None) -> DataFrame:
    """Add ``_s`` (mean revenue) and ``_c`` (mean order count) per series.

    Means are taken over the rows where ``fitted`` holds (all rows when None).
    The global series (``keys=()``) is left on its own scale (1.0).
    """
    if not keys:
        return rows.withColumns({"_s": F.lit(1.0), "_c": F.lit(1.0)})
    w = Window.partitionBy(*keys)
    cond = fitted if fitted is not None else F.lit(True)
    s = F.avg(F.when(cond, F.col("revenue"))).over(w)
    c = F.avg(F.when(cond, F.col("order_count").cast("double"))).over(w)
    return rows.withColumns(
        {
            "_s": F.when(s > 0, s).otherwise(F.lit(1.0)),
            "_c": F.when(c > 0, c).otherwise(F.lit(1.0)),
        }
    )


def scaled_features(rows: DataFrame, spec: ModelSpec, with_label: bool) -> DataFrame:
    """Assemble ``features`` (and ``label``) in the scaled space of each series.

    Scaled values go to separate columns, so the input columns stay unchanged.
    """
    exprs = {f"_x_{m}": F.col(m) / F.col("_s") for m in MONEY_COLUMNS}
    exprs["_x_order_count"] = F.col("order_count").cast("double") / F.col("_c")
    exprs["_x_t"] = F.col("t").cast("double")
    if with_label:
        exprs["label"] = F.col("revenue") / F.col("_s")
    prepared = rows.withColumns(exprs)
    assembler = VectorAssembler(inputCols=[f"_x_{c}" for c in spec.features], outputCol="features")
    return assembler.transform(prepared).drop(*exprs.keys() - {"label"})


class MinimumNormModel:
    """Least squares with too few rows for a unique fit: the one with the smallest coefficients.

    Fitted on centred features, so the intercept is free. Holds at most one row
    more than there are features.
    """

    def __init__(self, rows: Sequence) -> None:
        x = np.array([r["features"].toArray() for r in rows])
        y = np.array([r["label"] for r in rows])
        self.weights = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=None)[0] if len(rows) else np.zeros(0)
        self.constant = float(y.mean() - x.mean(0) @ self.weights) if len(rows) else 0.0

    def save(self, path: str) -> None:
        fitted = [([float(w) for w in self.weights], self.constant)]
        SparkSession.builder.getOrCreate().createDataFrame(fitted, "weights array<double>, constant double").coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, path: str) -> MinimumNormModel:
        model = cls([])
        weights, model.constant = SparkSession.builder.getOrCreate().read.parquet(path).first()
        model.weights = np.array(weights)
        return model

    def transform(self, rows: DataFrame) -> DataFrame:
        values = vector_to_array("features")
        terms = (values[i] * float(w) for i, w in enumerate(self.weights))
        return rows.withColumn("prediction", sum(terms, F.lit(self.constant)))


def fit_model(spec: ModelSpec, rows: DataFrame, keys: Sequence[str]):
    assembled = scaled_features(rows, spec, with_label=True).select("features", "label").cache()
    try:
        size = assembled.count()
        if spec.name == "LinearRegression" and size <= len(spec.features) + 1:
            return MinimumNormModel(assembled.collect())
        # The normal equations of a linear fit take any number of rows in one pass.
        pooled = assembled
        if keys and size > POOLED_TRAINING_ROWS and spec.name != "LinearRegression":
            order = F.xxhash64(F.col("features").cast("string"), "label")
            pooled = assembled.orderBy(order).limit(POOLED_TRAINING_ROWS)
        if keys and size > WHOLE_TREE_ROWS and spec.name == "RandomForest":
            forest = spec.make()
            return fit_forest(pooled, forest.getNumTrees(), forest.getMaxDepth(), forest.getSeed())
        if pooled is not assembled:
            return spec.make().fit(pooled)
        parts = max(1, -(-size // TRAIN_ROWS_PER_PARTITION))
        data = assembled.repartition(parts).cache() if parts != assembled.rdd.getNumPartitions() else assembled
        try:
            return spec.make().fit(data)
        finally:
            if data is not assembled:
                data.unpersist()
    finally:
        assembled.unpersist()


MODEL_TYPES = {
    m.__name__: m
    for m in (LinearRegressionModel, RandomForestRegressionModel, GBTRegressionModel, MinimumNormModel, GrownForestModel)
}


def save_model(model, folder: str) -> str:
    """Store a fitted model in a new folder below ``folder``, named for its type; returns its path."""
    path = f"{folder.rstrip('/')}/{type(model).__name__}"
    model.save(path)
    return path


def load_model(path: str):
    """A stored model; it predicts what the fitted one did."""
    return MODEL_TYPES[path.rstrip("/").rsplit("/", 1)[1]].load(path)


def fit_all(jobs: Sequence[tuple[ModelSpec, DataFrame]], keys: Sequence[str]) -> list:
    """Fit several (model, rows) pairs at once.

    Each fit is a chain of small Spark jobs; submitting them from separate
    driver threads lets their tasks share the executors (as MLlib's own
    cross-validation does with ``parallelism``).
    """
    if len(jobs) <= 1:
        return [fit_model(spec, rows, keys) for spec, rows in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        return list(pool.map(lambda job: fit_model(job[0], job[1], keys), jobs))


def predict_revenue(model, spec: ModelSpec, rows: DataFrame) -> DataFrame:
    """Add ``prediction`` on the original scale (unclamped)."""
    assembled = scaled_features(rows, spec, with_label=False)
    raw_cols = rows.columns
    out = model.transform(assembled)
    return out.select(*raw_cols, (F.col("prediction") * F.col("_s")).alias("prediction"))


# ---------------------------------------------------------------- backtest


def with_train_mean(split: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``train_mean``: each series' mean revenue over its training rows."""
    is_train = F.col("split") == "train"
    return split.withColumn(
        "train_mean", F.avg(F.when(is_train, F.col("revenue"))).over(Window.partitionBy(*keys))
    )


def backtest_frame(
    features: DataFrame, keys: Sequence[str] = (), horizon: int = 3, min_rows: int = 7
) -> DataFrame:
    """Feature rows of usable series with ``split`` and ``train_mean``."""
    usable = series_with_enough_rows(features, keys, min_rows)
    return with_train_mean(holdout_split(usable, horizon, keys), keys)


def backtest(
    features: DataFrame,
    keys: Sequence[str] = (),
    models: Sequence[ModelSpec] | None = None,
    horizon: int = 3,
    min_rows: int = 7,
) -> DataFrame:
    """Test-month predictions of every model.

    Columns: keys, model, year_month, actual, predicted, train_mean.
    """
    models = list(models) if models is not None else default_models()
    frame = backtest_frame(features, keys, horizon, min_rows)
    scaled = cut_lineage(with_series_scale(frame, keys, F.col("split") == "train"))
    train = scaled.where(F.col("split") == "train")
    test = scaled.where(F.col("split") == "test")
    parts = []
    if train.limit(1).count() > 0:
        for spec, model in zip(models, fit_all([(m, train) for m in models], keys)):
            parts.append(
                predict_revenue(model, spec, test).select(
                    *keys, F.lit(spec.name).alias("model"), "year_month",
                    F.col("revenue").alias("actual"), F.col("prediction").alias("predicted"),
                    "train_mean",
                )
            )
    if not parts:
        schema = ", ".join([*(f"{k} string" for k in keys), "model string", "year_month string",
                            "actual double", "predicted double", "train_mean double"])
        return features.sparkSession.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def baseline_errors(frame: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per series: train and test row counts, training mean and the mean-baseline MAE.

    ``frame`` is the output of ``backtest_frame``. The global series always
    yields one row (null mean and error when nothing trains).
    """
    is_train = F.col("split") == "train"
    return frame.groupBy(*keys).agg(
        F.count_if(is_train).alias("train_rows"),
        F.count_if(~is_train).alias("test_rows"),
        F.max("train_mean").alias("train_mean"),
        F.avg(F.when(~is_train, F.abs(F.col("revenue") - F.col("train_mean")))).alias("baseline_mae"),
    )


def score_predictions(preds: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """MAE, RMSE, baseline MAE and improvement per (keys, model).

    ``preds`` carries actual, predicted and the series' train_mean per test row.
    """
    err = F.col("actual") - F.col("predicted")
    scored = preds.groupBy(*keys, "model").agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(F.col("actual") - F.col("train_mean"))).alias("baseline_mae"),
    )
    return scored.withColumn(
        "pct_improvement",
        F.try_divide(F.col("baseline_mae") - F.col("mae"), F.col("baseline_mae")) * 100.0,
    ).select(*keys, "model", "mae", "rmse", "baseline_mae", "pct_improvement")


def compare_models(
    features: DataFrame,
    keys: Sequence[str] = (),
    models: Sequence[ModelSpec] | None = None,
    horizon: int = 3,
    min_rows: int = 7,
) -> DataFrame:
    """Model metrics per series: keys, model, mae, rmse, baseline_mae, pct_improvement."""
    return score_predictions(backtest(features, keys, models, horizon, min_rows), keys)


def best_models(metrics: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Lowest MAE per series; ties go to the earlier model in ``MODEL_ORDER``."""
    order = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model"))
    ranked = metrics.withColumn("_order", order)
    return ranked.groupBy(*keys).agg(
        F.min_by("model", F.struct("mae", "_order")).alias("model"),
        F.min_by("mae", F.struct("mae", "_order")).alias("mae"),
    ).where(F.col("model").isNotNull())


def leaderboard(metrics: DataFrame) -> DataFrame:
    """Models ranked by MAE (1 = best; ties by ``MODEL_ORDER``)."""
    order = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model"))
    w = Window.orderBy(F.col("mae").asc_nulls_last(), order)
    return metrics.select(
        F.row_number().over(w).cast("int").alias("rank"), "model", "mae", "pct_improvement"
    )


# ---------------------------------------------------------------- forecasting


def forecast_state(features: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per series: last month, last t and the last three revenues and order counts (oldest first)."""
    latest_first = Window.partitionBy(*keys).orderBy(F.col("year_month").desc())
    tail = features.withColumn("_pos", F.row_number().over(latest_first)).where(F.col("_pos") <= 3)
    hist = F.sort_array(F.collect_list(F.struct("year_month", "revenue", "order_count")))
    return tail.groupBy(*keys).agg(
        F.max("year_month").alias("last_month"),
        F.max("t").alias("last_t"),
        hist.alias("_hist"),
    ).select(
        *keys, "last_month", "last_t",
        F.transform("_hist", lambda h: h["revenue"]).alias("revs"),
        F.transform("_hist", lambda h: h["order_count"]).alias("counts"),
    ).where(F.col("last_month").isNotNull())


def step_features(state: DataFrame) -> DataFrame:
    """The next month's feature row from a forecast state (as the first forecast step needs)."""
    revs, counts = F.col("revs"), F.col("counts")
    n = F.size(revs)
    lag1 = F.element_at(revs, -1)
    lag2 = F.when(n >= 2, F.element_at(revs, -2)).otherwise(lag1)
    lag3 = F.when(n >= 3, F.element_at(revs, -3)).otherwise(lag1)
    total = F.aggregate(F.reverse(revs), F.lit(0.0), lambda acc, v: acc + v)
    count_total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, v: acc + v)
    return state.withColumns(
        {
            "year_month": month_after("last_month", 1),
            "t": (F.col("last_t") + 1).cast("bigint"),
            "lag1": lag1,
            "lag2": lag2,
            "lag3": lag3,
            "rolling3": total / n,
            "order_count": F.floor(count_total / F.size(counts)).cast("bigint"),
        }
    )


def advance_state(stepped: DataFrame, revenue: Column) -> DataFrame:
    """Append the step's revenue and order count to the history (last three kept)."""
    return stepped.withColumns(
        {
            "revenue": revenue,
            "last_month": F.col("year_month"),
            "last_t": F.col("t"),
            "revs": F.slice(F.concat("revs", F.array(revenue)), -3, 3),
            "counts": F.slice(F.concat("counts", F.array(F.col("order_count"))), -3, 3),
        }
    )


def recursive_forecast(
    state: DataFrame,
    predict: Callable[[DataFrame], DataFrame],
    horizon: int = 3,
) -> DataFrame:
    """Roll a forecast forward ``horizon`` months.

    ``predict`` adds ``prediction`` to a frame of step feature rows. Each
    prediction is floored at 0 and fed back as history. Returns one row per
    series and step with the step's features and ``revenue``.
    """
    steps = []
    current = state
    for step in range(1, horizon + 1):
        features = step_features(current)
        predicted = predict(features)
        advanced = advance_state(predicted, F.greatest(F.col("prediction"), F.lit(0.0)))
        advanced = advanced.withColumn("step", F.lit(step)).drop("prediction")
        steps.append(advanced)
        current = advanced.select(*state.columns)
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out


def forecast_series(
    features: DataFrame,
    keys: Sequence[str] = (),
    models: Sequence[ModelSpec] | None = None,
    horizon: int = 3,
    min_rows: int = 7,
    metrics: DataFrame | None = None,
    model_dir: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Backtest, choose, refit and forecast every series.

    With ``model_dir``, the refitted models are stored there, one folder for each
    chosen type, and the forecast is made with the stored models.

    Returns ``(forecast, metrics)``. ``forecast`` holds keys, year_month,
    revenue and type: one 'actual' row per feature row of a series that has
    metrics, then ``horizon`` 'forecast' rows.
    """
    models = list(models) if models is not None else default_models()
    if metrics is None:
        metrics = compare_models(features, keys, models, horizon, min_rows)
    metrics = cut_lineage(metrics)
    winners = cut_lineage(best_models(metrics, keys))
    chosen = [r["model"] for r in winners.select("model").distinct().collect()]
    by_name = {m.name: m for m in models}
    usable = series_with_enough_rows(features, keys, min_rows)
    plans = []
    for name in sorted(chosen, key=MODEL_ORDER.index):
        picked = winners.where(F.col("model") == name).select(*keys)
        series = usable.join(picked, list(keys), "left_semi") if keys else usable
        plans.append((by_name[name], series, cut_lineage(with_series_scale(series, keys))))
    fitted = fit_all([(spec, scaled) for spec, _series, scaled in plans], keys)
    if model_dir is not None:
        fitted = [load_model(save_model(model, model_dir)) for model in fitted]
    forecasts = []
    for (spec, series, scaled), model in zip(plans, fitted):
        scales = scaled.groupBy(*keys).agg(F.first("_s").alias("_s"), F.first("_c").alias("_c"))
        state = forecast_state(series, keys)
        state = state.join(scales, list(keys), "inner") if keys else state.withColumns(
            {"_s": F.lit(1.0), "_c": F.lit(1.0)}
        )
        future = recursive_forecast(state, lambda df, m=model, s=spec: predict_revenue(m, s, df), horizon)
        forecasts.append(future.select(*keys, "year_month", "revenue", F.lit("forecast").alias("type")))
    if keys:
        actual_series = usable.join(winners.select(*keys), list(keys), "left_semi")
    else:
        actual_series = usable if chosen else usable.limit(0)
    out = actual_series.select(*keys, "year_month", "revenue", F.lit("actual").alias("type"))
    for f in forecasts:
        out = out.unionByName(f)
    return out, metrics
