"""Jobs that build, inspect and store the item-level fact table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martlens.operators import fact as fact_ops
from martlens.operators.outliers import above, quantile_threshold
from martlens.operators.quantiles import DEFAULT_ACCURACY, approx_quantiles
from martlens.plans.common import (
    FACT_COLUMNS_SQL,
    FACT_ROWS_CTE,
    JOINED_ROWS_CTE,
    fact_inputs,
    sql_interpolated_quantile,
    sql_money_sum,
    sql_nan_to_null,
    sql_timestamp,
)
from martlens.session import work_path
from martlens.sources.csv import export_csv
from martlens.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

FACT_SCHEMA = (
    "order_id string, customer_id string, order_status string, "
    "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
    "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
    "order_estimated_delivery_date timestamp_ntz, order_item_id int, product_id string, "
    "seller_id string, shipping_limit_date string, price double, freight_value double, "
    "total_payment double, customer_state string, customer_city string, "
    "product_category_name string, product_category_name_english string, revenue double, "
    "order_date date, year_month string, price_outlier boolean"
)


def clean_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean fact rows without ``price_outlier`` (lazy)."""
    return fact_ops.build_clean_fact(fact_inputs(spark, source_dir))


# ------------------------------------------------------------------ joined rows

JOINED_ROWS_SQL = "WITH " + JOINED_ROWS_CTE + "\nSELECT * FROM joined"


def join_order_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five left joins, one row per order item, before any cleaning."""
    return fact_ops.join_order_tables(fact_inputs(spark, source_dir))


PAYMENT_TOTALS_SQL = f"""
SELECT order_id, {sql_money_sum(sql_nan_to_null('payment_value'))} AS total_payment
FROM order_payments GROUP BY order_id
"""


def payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total payment per order."""
    return fact_ops.payment_totals(read_table(spark, source_dir, "order_payments", ["order_id", "payment_value"]))


ORDER_TIMESTAMPS_SQL = f"""
SELECT order_id,
       {sql_timestamp('order_purchase_timestamp')} AS order_purchase_timestamp,
       {sql_timestamp('order_approved_at')} AS order_approved_at,
       {sql_timestamp('order_delivered_carrier_date')} AS order_delivered_carrier_date,
       {sql_timestamp('order_delivered_customer_date')} AS order_delivered_customer_date,
       {sql_timestamp('order_estimated_delivery_date')} AS order_estimated_delivery_date
FROM purchase_orders
"""


def parse_order_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids with the five order dates parsed into timestamps."""
    orders = read_table(spark, source_dir, "purchase_orders")
    return fact_ops.parse_order_timestamps(orders).select("order_id", *fact_ops.ORDER_DATE_COLUMNS)


REJECTED_ROWS_SQL = (
    "WITH "
    + JOINED_ROWS_CTE
    + f""",
tested AS (
    SELECT order_id, order_item_id, order_status,
           CASE WHEN ({sql_timestamp('order_purchase_timestamp')}) IS NULL THEN 'purchase_time'
                WHEN ({sql_nan_to_null('price')}) IS NULL THEN 'price'
                WHEN order_status IS NULL
                  OR order_status NOT IN ('delivered', 'shipped', 'invoiced') THEN 'status'
           END AS reason
    FROM joined
)
SELECT order_id, order_item_id, order_status, reason FROM tested WHERE reason IS NOT NULL
"""
)


def rejected_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Joined rows that cleaning removes, with the first reason each fails."""
    return fact_ops.rejected_rows(fact_ops.join_order_tables(fact_inputs(spark, source_dir)))


# ------------------------------------------------------------------ the fact table

FACT_ORDERS_SQL = (
    FACT_ROWS_CTE
    + f"""
SELECT {FACT_COLUMNS_SQL},
       coalesce(price > {sql_interpolated_quantile(0.999)}, false) AS price_outlier
FROM fact
"""
)


# Rows per task and written fact file (about 100 MB shuffled).
FACT_ROWS_PER_FILE = 500_000


def by_month(fact: DataFrame, rows: int) -> DataFrame:
    """Rows dealt by range of (month, order) before a write that is partitioned by month.

    Each task then holds neighbouring months or a part of one, so a month becomes a
    few files instead of one small file per task. There are more tasks with more rows,
    never larger ones.
    """
    return fact.repartitionByRange(max(1, -(-rows // FACT_ROWS_PER_FILE)), "year_month", "order_id")


@dataclass
class FactBuild:
    """A stored fact table and the row counts of its build."""

    fact: DataFrame
    path: str
    joined_rows: int
    clean_rows: int
    csv_path: str | None


def store_fact_table(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    out_dir: str,
    csv_dir: str | None = None,
    outlier_quantile: float = 0.999,
) -> FactBuild:
    """Build the fact table, write it partitioned by ``year_month``, export CSV.

    The clean rows are persisted once: the price-quantile passes and the write
    reread them. The joined and kept row counts are observed during the first
    pass over the data rather than by separate counting jobs. The returned
    DataFrame reads the written table back, so consumers do not carry the
    join lineage.
    """
    seen_joined = Observation("joined")
    seen_clean = Observation("clean")
    joined = fact_ops.join_order_tables(tables).observe(seen_joined, F.count(F.lit(1)).alias("rows"))
    clean = fact_ops.clean_fact(joined).observe(seen_clean, F.count(F.lit(1)).alias("rows"))
    clean = clean.persist()
    try:
        threshold = quantile_threshold(clean, "price", outlier_quantile)
        flagged = clean.withColumn("price_outlier", above("price", threshold))
        laid_out = by_month(flagged, seen_clean.get["rows"])
        path = write_table(laid_out, out_dir, "fact_orders", partition_by=["year_month"])
        stored = read_fact_table(spark, path)
        csv_path = None
        if csv_dir is not None:
            csv_path = export_csv(stored, csv_dir)
        joined_rows = seen_joined.get["rows"]
        clean_rows = seen_clean.get["rows"]
    finally:
        clean.unpersist()
    log.info("fact table: %d joined rows, %d clean rows -> %s", joined_rows, clean_rows, path)
    return FactBuild(stored, path, joined_rows, clean_rows, csv_path)


def read_fact_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored fact table with its declared column order and types."""
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(FACT_SCHEMA)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def build_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the fact table in a fresh work folder; return the stored rows."""
    out = work_path(spark, "fact")
    return store_fact_table(spark, fact_inputs(spark, source_dir), out, csv_dir=f"{out}/fact_orders_csv").fact


def price_threshold(fact: DataFrame, q: float = 0.999) -> float | None:
    """The exact ``q`` price quantile of ``fact``.

    Only the price column is persisted for the quantile passes, and it is
    released afterwards; the fact rows themselves stay lazy.
    """
    prices = fact.select("price").persist()
    try:
        return quantile_threshold(prices, "price", q)
    finally:
        prices.unpersist()


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact rows with ``price_outlier`` (lazy; not written)."""
    clean = clean_fact(spark, source_dir)
    return clean.withColumn("price_outlier", above("price", price_threshold(clean)))


FACT_ROWS_FOR_STATE_SQL = (
    FACT_ROWS_CTE
    + f"""
SELECT {FACT_COLUMNS_SQL},
       coalesce(price > {sql_interpolated_quantile(0.999)}, false) AS price_outlier
FROM fact WHERE customer_state = 'SP'
"""
)


def fact_rows_for_state(spark: SparkSession, source_dir: str, state: str = "SP") -> DataFrame:
    """Fact rows of one buyer state ('ALL' for every row)."""
    from martlens.operators.reports import slice_state

    return slice_state(fact_orders(spark, source_dir), state)


# ------------------------------------------------------------------ price quantile

PRICE_QUANTILE_FLAG_SQL = (
    FACT_ROWS_CTE
    + f""",
cut AS (SELECT {sql_interpolated_quantile(0.999)} AS threshold)
SELECT cut.threshold,
       count(*) FILTER (WHERE fact.price > cut.threshold) AS flagged_rows,
       count(*) AS total_rows
FROM fact, cut GROUP BY cut.threshold
"""
)


def price_quantile_flag(spark: SparkSession, source_dir: str, q: float = 0.999) -> DataFrame:
    """The exact ``q`` price quantile and the items priced strictly above it."""
    prices = clean_fact(spark, source_dir).select("price").persist()
    try:
        threshold = quantile_threshold(prices, "price", q)
        return _threshold_counts(prices, threshold)
    finally:
        prices.unpersist()


def _threshold_counts(prices: DataFrame, threshold: float | None) -> DataFrame:
    """One row: threshold, rows strictly above it, all rows (computed now)."""
    counted = prices.agg(
        F.count_if(above("price", threshold)).alias("flagged_rows"), F.count(F.lit(1)).alias("total_rows")
    ).first()
    return prices.sparkSession.createDataFrame(
        [(threshold, counted["flagged_rows"], counted["total_rows"])],
        "threshold double, flagged_rows bigint, total_rows bigint",
    )


def approx_price_quantile_flag(
    spark: SparkSession, source_dir: str, q: float = 0.999, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """A sketch-based ``q`` price quantile (rank error <= n / accuracy) and the items above it."""
    prices = clean_fact(spark, source_dir).select("price").persist()
    try:
        (threshold,) = approx_quantiles(prices, "price", [q], accuracy)
        return _threshold_counts(prices, threshold)
    finally:
        prices.unpersist()
