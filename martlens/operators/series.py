"""Monthly revenue series and their lag features.

Every operator takes ``keys``: the columns naming a series (a buyer state, a
category, a seller). ``keys=()`` is the single global series. Windows are
always partitioned by ``keys`` and run on monthly rows, never on item rows, so
a partition holds at most one series' months.

Lags count rows, not calendar months: a month without sales is skipped, not
filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.functions import money_sum

FEATURE_COLUMNS: tuple[str, ...] = ("t", "lag1", "lag2", "lag3", "rolling3", "order_count")
SERIES_COLUMNS: tuple[str, ...] = (
    "year_month", "revenue", "order_count", "t", "lag1", "lag2", "lag3", "rolling3",
)


def _in_order(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("year_month")


def monthly_revenue(fact: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Revenue and distinct orders per (keys, month); absent months get no row.

    The revenue sum is combined map-side, and the distinct count is planned
    as a pre-aggregation on (keys, month, order) before the final count, so a
    key holding a large share of all rows never lands whole in one task.
    """
    return fact.groupBy(*keys, "year_month").agg(
        money_sum("revenue").alias("revenue"),
        F.count_distinct("order_id").alias("order_count"),
    )


def approx_monthly_revenue(
    fact: DataFrame, keys: Sequence[str] = (), rsd: float = 0.01
) -> DataFrame:
    """Exact revenue with a HyperLogLog++ estimate of distinct orders.

    ``rsd`` is the relative standard deviation of the estimate; memory per
    group is fixed, so no pre-aggregation on order ids is needed.
    """
    return fact.groupBy(*keys, "year_month").agg(
        money_sum("revenue").alias("revenue"),
        F.greatest(F.approx_count_distinct("order_id", rsd), F.lit(1)).alias("order_count"),
    )


def drop_incomplete_tail(monthly: DataFrame, ratio: float = 0.2, keys: Sequence[str] = ()) -> DataFrame:
    """Drop a series' last month when its revenue is strictly under ``ratio`` x median.

    The median covers all of the series' months, the last included (the mean
    of the two middle values for an even count). The rule runs once.
    """
    whole = Window.partitionBy(*keys)
    return (
        monthly.withColumn("_median", F.median("revenue").over(whole))
        .withColumn("_last", F.max("year_month").over(whole))
        .where(~((F.col("year_month") == F.col("_last")) & (F.col("revenue") < F.col("_median") * ratio)))
        .drop("_median", "_last")
    )


def with_time_index(monthly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``t``: the 0-based position of each month within its series."""
    return monthly.withColumn("t", (F.row_number().over(_in_order(keys)) - 1).cast("bigint"))


def with_lag_columns(monthly: DataFrame, lags: Sequence[int] = (1, 2, 3), keys: Sequence[str] = ()) -> DataFrame:
    """Add ``lag<n>``: the revenue ``n`` rows earlier (null where there is none)."""
    w = _in_order(keys)
    return monthly.withColumns({f"lag{n}": F.lag("revenue", n).over(w) for n in lags})


def with_trailing_mean(monthly: DataFrame) -> DataFrame:
    """Add ``rolling3``: the mean of the three previous revenues, null until all three exist."""
    return monthly.withColumn("rolling3", (F.col("lag1") + F.col("lag2") + F.col("lag3")) / 3.0)


def with_lags(monthly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``t`` (0-based position), ``lag1..lag3`` and their mean ``rolling3``."""
    indexed = with_time_index(monthly, keys)
    return with_trailing_mean(with_lag_columns(indexed, (1, 2, 3), keys))


def drop_warmup(lagged: DataFrame) -> DataFrame:
    """Drop rows that lack a lag (the first three of each series)."""
    return lagged.where(F.col("lag3").isNotNull())


def monthly_features(fact: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Monthly series -> incomplete tail dropped -> lags -> warm-up rows dropped."""
    monthly = monthly_revenue(fact, keys)
    trimmed = drop_incomplete_tail(monthly, keys=keys)
    return drop_warmup(with_lags(trimmed, keys)).select(*keys, *SERIES_COLUMNS)


def holdout_split(features: DataFrame, horizon: int = 3, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``split``: the last ``horizon`` rows of each series are 'test', the rest 'train'."""
    latest_first = Window.partitionBy(*keys).orderBy(F.col("year_month").desc())
    return features.withColumn(
        "split", F.when(F.row_number().over(latest_first) <= horizon, "test").otherwise("train")
    )


def series_with_enough_rows(features: DataFrame, keys: Sequence[str], min_rows: int = 7) -> DataFrame:
    """Keep only series with at least ``min_rows`` feature rows."""
    return features.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys))).where(
        F.col("_rows") >= min_rows
    ).drop("_rows")
