"""Reporting views over the fact table, the anomaly rows and the forecast.

Each view is one aggregation (grouping sets where a view needs a total beside
its per-state rows) followed at most by a ranking window over small results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlens.functions import money_sum

ALL_STATES = "ALL"


def slice_state(df: DataFrame, state: str = ALL_STATES) -> DataFrame:
    """Rows of one buyer state (exact text); ``ALL`` keeps every row, null states included."""
    return df if state == ALL_STATES else df.where(F.col("customer_state") == F.lit(state))


def _kpi_columns(revenue: Column, orders: Column, items: Column) -> list[Column]:
    return [
        revenue.alias("total_revenue"),
        orders.alias("orders"),
        items.alias("items"),
        F.try_divide(revenue, orders).alias("avg_order_value"),
        F.try_divide(revenue, items).alias("avg_item_value"),
    ]


def kpis(fact: DataFrame) -> DataFrame:
    """Total revenue, distinct orders, item rows and both averages (one row)."""
    totals = fact.agg(
        money_sum("revenue").alias("r"),
        F.count_distinct("order_id").alias("o"),
        F.count(F.lit(1)).alias("i"),
    )
    return totals.select(*_kpi_columns(F.col("r"), F.col("o"), F.col("i")))


def kpis_by_state(fact: DataFrame) -> DataFrame:
    """The KPIs for 'ALL' and for every non-null buyer state, in one grouping-sets pass."""
    grouped = fact.rollup("customer_state").agg(
        money_sum("revenue").alias("r"),
        F.count_distinct("order_id").alias("o"),
        F.count(F.lit(1)).alias("i"),
        F.grouping("customer_state").alias("g"),
    )
    kept = grouped.where((F.col("g") == 1) | F.col("customer_state").isNotNull())
    state = F.when(F.col("g") == 1, F.lit(ALL_STATES)).otherwise(F.col("customer_state"))
    return kept.select(state.alias("state"), *_kpi_columns(F.col("r"), F.col("o"), F.col("i")))


def anomaly_rate(flagged_rows: DataFrame, fact: DataFrame) -> DataFrame:
    """Anomaly rows, fact rows and their percentage (null when there are no fact rows)."""
    flagged = flagged_rows.agg(F.count(F.lit(1)).alias("flagged_rows"))
    total = fact.agg(F.count(F.lit(1)).alias("total_rows"))
    f = flagged.first()["flagged_rows"]
    t = total.first()["total_rows"]
    pct = f / t * 100 if t else None
    return fact.sparkSession.createDataFrame(
        [(f, t, pct)], "flagged_rows bigint, total_rows bigint, pct double"
    )


def flag_rate(flagged: DataFrame, flag: Column) -> DataFrame:
    """Rows where ``flag`` holds, all rows and their percentage, in one pass."""
    counted = flagged.agg(
        F.count_if(flag).alias("flagged_rows"), F.count(F.lit(1)).alias("total_rows")
    )
    return counted.select(
        "flagged_rows", "total_rows",
        (F.try_divide(F.col("flagged_rows"), F.col("total_rows")) * 100.0).alias("pct"),
    )


def anomalies_by_category(anomalies: DataFrame) -> DataFrame:
    """Anomaly rows per English category; rows without one are left out."""
    return (
        anomalies.where(F.col("product_category_name_english").isNotNull())
        .groupBy("product_category_name_english")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def anomaly_states(anomalies: DataFrame) -> DataFrame:
    """Sorted distinct non-null buyer states with at least one anomaly row."""
    return (
        anomalies.where(F.col("customer_state").isNotNull())
        .select("customer_state")
        .distinct()
        .orderBy("customer_state")
    )


def top_categories_by_state(anomalies: DataFrame, k: int = 10) -> DataFrame:
    """Per slice ('ALL' and each non-null state) the ``k`` English categories with most rows.

    Ties break by category ascending; ``rank`` is 1..k.
    """
    named = anomalies.where(F.col("product_category_name_english").isNotNull())
    cat = "product_category_name_english"
    grouped = named.groupingSets([["customer_state", cat], [cat]], "customer_state", cat).agg(
        F.count(F.lit(1)).alias("count"), F.grouping("customer_state").alias("g")
    )
    kept = grouped.where((F.col("g") == 1) | F.col("customer_state").isNotNull())
    state = F.when(F.col("g") == 1, F.lit(ALL_STATES)).otherwise(F.col("customer_state"))
    slices = kept.select(state.alias("state"), cat, "count")
    w = Window.partitionBy("state").orderBy(F.col("count").desc(), F.col("product_category_name_english"))
    return (
        slices.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("state", "rank", "product_category_name_english", "count")
    )


def actuals_and_forecast(features: DataFrame, future: DataFrame, keys=()) -> DataFrame:
    """Feature months tagged 'actual' followed by forecast months tagged 'forecast'."""
    actual = features.select(*keys, "year_month", "revenue", F.lit("actual").alias("type"))
    ahead = future.select(*keys, "year_month", "revenue", F.lit("forecast").alias("type"))
    return actual.unionByName(ahead)


def forecast_part(series: DataFrame, kind: str) -> DataFrame:
    """The 'actual' or the 'forecast' rows of a tagged series."""
    return series.where(F.col("type") == F.lit(kind))


def forecast_bridge(series: DataFrame, keys=()) -> DataFrame:
    """Per series: the latest actual row followed by the forecast rows (chart data)."""
    actual = forecast_part(series, "actual")
    last = actual.groupBy(*keys).agg(
        F.max("year_month").alias("year_month"),
        F.max_by("revenue", "year_month").alias("revenue"),
    ).where(F.col("year_month").isNotNull()).withColumn("type", F.lit("actual"))
    ahead = forecast_part(series, "forecast")
    if keys:
        ahead = ahead.join(last.select(*keys), list(keys), "left_semi")
    return last.select(*keys, "year_month", "revenue", "type").unionByName(
        ahead.select(*keys, "year_month", "revenue", "type")
    )
