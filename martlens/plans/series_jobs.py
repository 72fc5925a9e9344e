"""Jobs over monthly revenue series: roll-ups, lag features, holdout and stand-ins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.operators import models as model_ops
from martlens.operators import reports as report_ops
from martlens.operators import series as series_ops
from martlens.plans.common import FACT_ROWS_CTE, sql_money_sum
from martlens.plans.fact_jobs import clean_fact
from martlens.session import cut_lineage

# ------------------------------------------------------------------ roll-ups


def _monthly_sql(keys: Sequence[str] = (), where: str = "TRUE") -> str:
    k = "".join(f"{c}, " for c in keys)
    return (
        FACT_ROWS_CTE
        + f"""
SELECT {k}year_month, {sql_money_sum('revenue')} AS revenue,
       count(DISTINCT order_id) AS order_count
FROM fact WHERE {where} GROUP BY {k}year_month
"""
    )


MONTHLY_REVENUE_SQL = _monthly_sql()
MONTHLY_REVENUE_BY_STATE_SQL = _monthly_sql(["customer_state"], "customer_state IS NOT NULL")
MONTHLY_REVENUE_BY_CATEGORY_SQL = _monthly_sql(
    ["product_category_name_english"], "product_category_name_english IS NOT NULL"
)
MONTHLY_REVENUE_BY_SELLER_SQL = _monthly_sql(["seller_id"])


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and distinct orders per purchase month."""
    return series_ops.monthly_revenue(clean_fact(spark, source_dir))


def monthly_revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and distinct orders per (buyer state, month); null states left out."""
    fact = clean_fact(spark, source_dir).where(F.col("customer_state").isNotNull())
    return series_ops.monthly_revenue(fact, ["customer_state"])


def monthly_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and distinct orders per (English category, month); uncategorised rows left out."""
    fact = clean_fact(spark, source_dir).where(F.col("product_category_name_english").isNotNull())
    return series_ops.monthly_revenue(fact, ["product_category_name_english"])


def monthly_revenue_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and distinct orders per (seller, month); one seller may hold a large share."""
    return series_ops.monthly_revenue(clean_fact(spark, source_dir), ["seller_id"])


def approx_monthly_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact monthly revenue with a HyperLogLog++ distinct-order estimate (1% rsd)."""
    return series_ops.approx_monthly_revenue(clean_fact(spark, source_dir), rsd=0.01)


# ------------------------------------------------------------------ features

_TRIMMED_CTE = f""",
monthly AS (
    SELECT year_month, {sql_money_sum('revenue')} AS revenue,
           count(DISTINCT order_id) AS order_count
    FROM fact GROUP BY year_month
),
trimmed AS (
    SELECT m.* FROM monthly m,
           (SELECT median(revenue) AS med, max(year_month) AS last FROM monthly) s
    WHERE NOT (m.year_month = s.last AND m.revenue < s.med * 0.2)
),
lagged AS (
    SELECT year_month, revenue, order_count,
           CAST(row_number() OVER w - 1 AS BIGINT) AS t,
           lag(revenue, 1) OVER w AS lag1, lag(revenue, 2) OVER w AS lag2,
           lag(revenue, 3) OVER w AS lag3,
           (lag(revenue, 1) OVER w + lag(revenue, 2) OVER w + lag(revenue, 3) OVER w) / 3.0
               AS rolling3
    FROM trimmed WINDOW w AS (ORDER BY year_month)
),
features AS (SELECT * FROM lagged WHERE lag3 IS NOT NULL),
split AS (
    SELECT *, CASE WHEN row_number() OVER (ORDER BY year_month DESC) <= 3
                   THEN 'test' ELSE 'train' END AS split
    FROM features
)"""

FEATURES_CTE = FACT_ROWS_CTE + _TRIMMED_CTE

DROP_INCOMPLETE_TAIL_SQL = FEATURES_CTE + "\nSELECT year_month, revenue, order_count FROM trimmed\n"
SERIES_LAGS_SQL = FEATURES_CTE + "\nSELECT * FROM lagged\n"
MONTHLY_FEATURES_SQL = FEATURES_CTE + "\nSELECT * FROM features\n"
HOLDOUT_SPLIT_SQL = FEATURES_CTE + "\nSELECT * FROM split\n"

BASELINE_MAE_SQL = (
    FEATURES_CTE
    + """,
mean AS (SELECT avg(revenue) FILTER (WHERE split = 'train') AS train_mean FROM split)
SELECT count(*) FILTER (WHERE split = 'train') AS train_rows,
       count(*) FILTER (WHERE split = 'test') AS test_rows,
       max(mean.train_mean) AS train_mean,
       avg(abs(revenue - mean.train_mean)) FILTER (WHERE split = 'test') AS baseline_mae
FROM split, mean
"""
)

SCORE_LAG1_SQL = (
    FEATURES_CTE
    + """,
mean AS (SELECT avg(revenue) FILTER (WHERE split = 'train') AS train_mean FROM split),
scored AS (
    SELECT avg(abs(revenue - lag1)) AS mae, sqrt(avg((revenue - lag1) * (revenue - lag1))) AS rmse,
           avg(abs(revenue - mean.train_mean)) AS baseline_mae
    FROM split, mean WHERE split = 'test'
)
SELECT 'lag1' AS model, mae, rmse, baseline_mae,
       CASE WHEN baseline_mae <> 0 THEN (baseline_mae - mae) / baseline_mae * 100 END
           AS pct_improvement
FROM scored
"""
)

MONTHLY_FEATURES_BY_STATE_SQL = (
    FACT_ROWS_CTE
    + f""",
monthly AS (
    SELECT customer_state, year_month, {sql_money_sum('revenue')} AS revenue,
           count(DISTINCT order_id) AS order_count
    FROM fact WHERE customer_state IS NOT NULL GROUP BY customer_state, year_month
),
trimmed AS (
    SELECT m.* FROM monthly m JOIN (
        SELECT customer_state, median(revenue) AS med, max(year_month) AS last
        FROM monthly GROUP BY customer_state) s USING (customer_state)
    WHERE NOT (m.year_month = s.last AND m.revenue < s.med * 0.2)
),
lagged AS (
    SELECT customer_state, year_month, revenue, order_count,
           CAST(row_number() OVER w - 1 AS BIGINT) AS t,
           lag(revenue, 1) OVER w AS lag1, lag(revenue, 2) OVER w AS lag2,
           lag(revenue, 3) OVER w AS lag3,
           (lag(revenue, 1) OVER w + lag(revenue, 2) OVER w + lag(revenue, 3) OVER w) / 3.0
               AS rolling3
    FROM trimmed WINDOW w AS (PARTITION BY customer_state ORDER BY year_month)
)
SELECT * FROM lagged WHERE lag3 IS NOT NULL
"""
)


def feature_rows(spark: SparkSession, source_dir: str, keys: Sequence[str] = ()) -> DataFrame:
    """Lagged monthly feature rows per series of ``keys`` (rows with a null key left out)."""
    fact = clean_fact(spark, source_dir)
    for k in keys:
        fact = fact.where(F.col(k).isNotNull())
    return series_ops.monthly_features(fact, keys)


def drop_incomplete_tail(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly series with an incomplete last month removed."""
    monthly = series_ops.monthly_revenue(clean_fact(spark, source_dir))
    return series_ops.drop_incomplete_tail(monthly)


def series_lags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every remaining month with t, three lags and rolling3 (warm-up rows kept)."""
    monthly = series_ops.monthly_revenue(clean_fact(spark, source_dir))
    return series_ops.with_lags(series_ops.drop_incomplete_tail(monthly)).select(*series_ops.SERIES_COLUMNS)


def monthly_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lagged monthly feature rows of the global series."""
    return feature_rows(spark, source_dir)


def monthly_features_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lagged monthly feature rows of every buyer state's own series."""
    return feature_rows(spark, source_dir, ["customer_state"])


def holdout_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature months with split 'train' or 'test' (the last three)."""
    return series_ops.holdout_split(feature_rows(spark, source_dir))


def baseline_mae(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train/test sizes, training mean and the error of always predicting it."""
    frame = model_ops.with_train_mean(series_ops.holdout_split(feature_rows(spark, source_dir)))
    return model_ops.baseline_errors(frame)


def score_lag1_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest measures for the stand-in predictor 'revenue = lag1'."""
    frame = model_ops.with_train_mean(series_ops.holdout_split(feature_rows(spark, source_dir)))
    preds = frame.where(F.col("split") == "test").select(
        F.lit("lag1").alias("model"), "year_month", F.col("revenue").alias("actual"),
        F.col("lag1").alias("predicted"), "train_mean",
    )
    return model_ops.score_predictions(preds)


# ------------------------------------------------------------------ forecast stand-ins


def _step_sql(prev: str, name: str, step: int) -> str:
    """One recursive step in SQL with the stand-in predictor (the step's rolling3)."""
    return f""",
{name}_f AS (
    SELECT strftime(CAST(last_month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') AS year_month,
           last_t + 1 AS t, revs, counts,
           revs[len(revs)] AS lag1,
           CASE WHEN len(revs) >= 2 THEN revs[len(revs) - 1] ELSE revs[len(revs)] END AS lag2,
           CASE WHEN len(revs) >= 3 THEN revs[len(revs) - 2] ELSE revs[len(revs)] END AS lag3,
           (revs[len(revs)] + coalesce(revs[len(revs) - 1], 0.0) * (len(revs) >= 2)::INT
             + coalesce(revs[len(revs) - 2], 0.0) * (len(revs) >= 3)::INT) / len(revs) AS rolling3,
           CAST(list_sum(counts) // len(counts) AS BIGINT) AS order_count
    FROM {prev}
),
{name} AS (
    SELECT {step} AS step, year_month, t, lag1, lag2, lag3, rolling3, order_count,
           greatest(rolling3, 0.0) AS revenue,
           year_month AS last_month, t AS last_t,
           list_append(revs, greatest(rolling3, 0.0))[-3:] AS revs,
           list_append(counts, order_count)[-3:] AS counts
    FROM {name}_f
)"""


STUB_FORECAST_CTE = (
    FEATURES_CTE
    + """,
tail3 AS (SELECT * FROM features ORDER BY year_month DESC LIMIT 3),
state0 AS (
    SELECT max(year_month) AS last_month, max(t) AS last_t,
           list(revenue ORDER BY year_month) AS revs,
           list(order_count ORDER BY year_month) AS counts
    FROM tail3 HAVING count(*) > 0
)"""
    + _step_sql("state0", "s1", 1)
    + _step_sql("s1", "s2", 2)
    + _step_sql("s2", "s3", 3)
    + """,
stub AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3)"""
)

NEXT_FEATURES_SQL = (
    STUB_FORECAST_CTE
    + "\nSELECT year_month, t, lag1, lag2, lag3, rolling3, order_count FROM s1_f\n"
)
RECURSIVE_FORECAST_STUB_SQL = (
    STUB_FORECAST_CTE
    + "\nSELECT step, year_month, t, lag1, lag2, lag3, rolling3, order_count, revenue FROM stub\n"
)
ACTUALS_AND_FORECAST_STUB_SQL = (
    STUB_FORECAST_CTE
    + """
SELECT year_month, revenue, 'actual' AS type FROM features
UNION ALL
SELECT year_month, revenue, 'forecast' AS type FROM stub
"""
)
FORECAST_BRIDGE_STUB_SQL = (
    STUB_FORECAST_CTE
    + """
SELECT * FROM (SELECT year_month, revenue, 'actual' AS type FROM features
               ORDER BY year_month DESC LIMIT 1)
UNION ALL
SELECT year_month, revenue, 'forecast' AS type FROM stub
"""
)


def _rolling3_predictor(df: DataFrame) -> DataFrame:
    return df.withColumn("prediction", F.col("rolling3"))


def next_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature row of the month after the last feature month."""
    state = model_ops.forecast_state(feature_rows(spark, source_dir))
    return model_ops.step_features(state).select(
        "year_month", "t", "lag1", "lag2", "lag3", "rolling3", "order_count"
    )


def _stub_steps(features: DataFrame) -> DataFrame:
    state = model_ops.forecast_state(features)
    return model_ops.recursive_forecast(state, _rolling3_predictor, horizon=3)


def recursive_forecast_stub(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three recursive steps with the stand-in predictor 'the step's rolling3'."""
    steps = _stub_steps(feature_rows(spark, source_dir))
    return steps.select(
        F.col("step").cast("int").alias("step"), "year_month", "t", "lag1", "lag2", "lag3",
        "rolling3", "order_count", "revenue",
    )


def actuals_and_forecast_stub(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual feature months followed by the stand-in forecast months."""
    features = cut_lineage(feature_rows(spark, source_dir))
    return report_ops.actuals_and_forecast(features, _stub_steps(features))


def forecast_bridge_stub(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last actual month followed by the stand-in forecast months (chart data)."""
    features = cut_lineage(feature_rows(spark, source_dir))
    return report_ops.forecast_bridge(report_ops.actuals_and_forecast(features, _stub_steps(features)))
