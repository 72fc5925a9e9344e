"""Shared pieces of the jobs: table loading and SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlens.sources.tables import load_tables

FACT_INPUTS: tuple[str, ...] = (
    "purchase_orders", "order_items", "order_payments", "buyers", "catalog_products",
    "category_names",
)


def fact_inputs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Lazy scans of the six tables the fact table is built from."""
    return load_tables(spark, source_dir, FACT_INPUTS)


def sql_timestamp(col: str) -> str:
    """DuckDB spelling of the order-date parsing rule (see ``functions.dates``)."""
    return (
        f"CASE WHEN regexp_full_match(trim({col}), "
        r"'\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?') "
        f"THEN TRY_CAST(trim({col}) AS TIMESTAMP) END"
    )


def sql_nan_to_null(col: str) -> str:
    return f"CASE WHEN NOT isnan({col}) THEN {col} END"


def sql_money_sum(expr: str) -> str:
    """Exact sum of a two-decimal money expression, as in ``functions.money_sum``."""
    return f"(sum(CAST(floor(({expr}) * 100 + 0.5) AS BIGINT)) / 100.0)"


ORDER_COLUMNS_SQL = (
    "o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at, "
    "o.order_delivered_carrier_date, o.order_delivered_customer_date, "
    "o.order_estimated_delivery_date"
)

# Raw joined rows (before cleaning) as the view ``joined``.
JOINED_ROWS_CTE = f"""
payment_totals AS (
    SELECT order_id, {sql_money_sum(sql_nan_to_null('payment_value'))} AS total_payment
    FROM order_payments GROUP BY order_id
),
product_categories AS (
    SELECT p.product_id, p.product_category_name, n.product_category_name_english
    FROM catalog_products p
    LEFT JOIN category_names n ON p.product_category_name = n.product_category_name
),
joined AS (
    SELECT {ORDER_COLUMNS_SQL}, i.order_item_id, i.product_id, i.seller_id,
           i.shipping_limit_date, i.price, i.freight_value, pt.total_payment,
           b.customer_state, b.customer_city, pc.product_category_name,
           pc.product_category_name_english
    FROM purchase_orders o
    LEFT JOIN order_items i ON o.order_id = i.order_id
    LEFT JOIN payment_totals pt ON o.order_id = pt.order_id
    LEFT JOIN buyers b ON o.customer_id = b.customer_id
    LEFT JOIN product_categories pc ON i.product_id = pc.product_id
)"""

# Clean fact rows (no price_outlier) as the view ``fact``.
FACT_ROWS_CTE = (
    "WITH "
    + JOINED_ROWS_CTE
    + f""",
parsed AS (
    SELECT order_id, customer_id, order_status,
           {sql_timestamp('order_purchase_timestamp')} AS order_purchase_timestamp,
           {sql_timestamp('order_approved_at')} AS order_approved_at,
           {sql_timestamp('order_delivered_carrier_date')} AS order_delivered_carrier_date,
           {sql_timestamp('order_delivered_customer_date')} AS order_delivered_customer_date,
           {sql_timestamp('order_estimated_delivery_date')} AS order_estimated_delivery_date,
           order_item_id, product_id, seller_id, shipping_limit_date,
           {sql_nan_to_null('price')} AS price,
           {sql_nan_to_null('freight_value')} AS freight_value,
           total_payment, customer_state, customer_city, product_category_name,
           product_category_name_english
    FROM joined
),
fact AS (
    SELECT *, price + coalesce(freight_value, 0.0) AS revenue,
           CAST(order_purchase_timestamp AS DATE) AS order_date,
           strftime(order_purchase_timestamp, '%Y-%m') AS year_month
    FROM parsed
    WHERE order_purchase_timestamp IS NOT NULL AND price IS NOT NULL
      AND order_status IN ('delivered', 'shipped', 'invoiced')
)"""
)

FACT_COLUMNS_SQL = (
    "order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, "
    "order_delivered_carrier_date, order_delivered_customer_date, "
    "order_estimated_delivery_date, order_item_id, product_id, seller_id, "
    "shipping_limit_date, price, freight_value, total_payment, customer_state, "
    "customer_city, product_category_name, product_category_name_english, revenue, "
    "order_date, year_month"
)


def sql_interpolated_quantile(q: float, source: str = "fact", col: str = "price") -> str:
    """A scalar subquery: the linearly interpolated ``q`` quantile of ``col``."""
    return f"""(
    SELECT lo.v + (pos.p - floor(pos.p)) * (hi.v - lo.v)
    FROM (SELECT CAST({q} AS DOUBLE) * (count({col}) - 1) AS p FROM {source}) pos,
         (SELECT {col} AS v, row_number() OVER (ORDER BY {col}) - 1 AS r
            FROM {source} WHERE {col} IS NOT NULL) lo,
         (SELECT {col} AS v, row_number() OVER (ORDER BY {col}) - 1 AS r
            FROM {source} WHERE {col} IS NOT NULL) hi
    WHERE lo.r = CAST(floor(pos.p) AS BIGINT) AND hi.r = CAST(ceil(pos.p) AS BIGINT)
)"""
