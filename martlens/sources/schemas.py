"""Declared schemas of the nine raw marketplace tables.

Values arrive as the shop exports them: dates are text, nothing is trimmed,
and keys are strings. Reading with these schemas (instead of inferring) keeps
zip codes such as ``01037`` as text and makes every load reproducible.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW_SCHEMAS: dict[str, str] = {
    "purchase_orders": (
        "order_id STRING, customer_id STRING, order_status STRING, "
        "order_purchase_timestamp STRING, order_approved_at STRING, "
        "order_delivered_carrier_date STRING, order_delivered_customer_date STRING, "
        "order_estimated_delivery_date STRING"
    ),
    "order_items": (
        "order_id STRING, order_item_id INT, product_id STRING, seller_id STRING, "
        "shipping_limit_date STRING, price DOUBLE, freight_value DOUBLE"
    ),
    "order_payments": (
        "order_id STRING, payment_sequential INT, payment_type STRING, "
        "payment_installments INT, payment_value DOUBLE"
    ),
    "order_reviews": (
        "review_id STRING, order_id STRING, review_score INT, review_comment_title STRING, "
        "review_comment_message STRING, review_creation_date STRING, "
        "review_answer_timestamp STRING"
    ),
    "buyers": (
        "customer_id STRING, customer_unique_id STRING, customer_zip_code_prefix STRING, "
        "customer_city STRING, customer_state STRING"
    ),
    "catalog_products": (
        "product_id STRING, product_category_name STRING, product_name_lenght INT, "
        "product_description_lenght INT, product_photos_qty INT, product_weight_g INT, "
        "product_length_cm INT, product_height_cm INT, product_width_cm INT"
    ),
    "merchants": (
        "seller_id STRING, seller_zip_code_prefix STRING, seller_city STRING, "
        "seller_state STRING"
    ),
    "zip_geo": (
        "geolocation_zip_code_prefix STRING, geolocation_lat DOUBLE, "
        "geolocation_lng DOUBLE, geolocation_city STRING, geolocation_state STRING"
    ),
    "category_names": "product_category_name STRING, product_category_name_english STRING",
}

# The fixed list of raw tables, in ingest order.
RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Columns the fact build reads from each table; a load that lacks one fails early.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "purchase_orders": ("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    "order_items": ("order_id", "product_id", "price", "freight_value"),
    "order_payments": ("order_id", "payment_value"),
    "order_reviews": ("review_id", "order_id"),
    "buyers": ("customer_id", "customer_state", "customer_city"),
    "catalog_products": ("product_id", "product_category_name"),
    "merchants": ("seller_id",),
    "zip_geo": ("geolocation_zip_code_prefix",),
    "category_names": ("product_category_name", "product_category_name_english"),
}

# The five order lifecycle dates, parsed into timestamps by the fact build.
ORDER_DATE_COLUMNS: tuple[str, ...] = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def raw_schema(name: str) -> StructType:
    """The declared ``StructType`` of a raw table."""
    return StructType.fromDDL(RAW_SCHEMAS[name])


def check_required(name: str, columns: list[str]) -> None:
    """Raise ``ValueError`` when a table lacks a column the pipeline reads."""
    missing = [c for c in REQUIRED_COLUMNS.get(name, ()) if c not in columns]
    if missing:
        raise ValueError(f"table {name!r} lacks required columns {missing}")
