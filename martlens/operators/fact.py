"""Item-level fact table: joins, date parsing and cleaning.

The fact table has one row per order item. It is built with five left
equi-joins in a fixed order and then cleaned:

    purchase_orders  -left-  order_items        on order_id
                     -left-  payment totals     on order_id
                     -left-  buyers             on customer_id
                     -left-  catalog_products   on product_id
                     -left-  category_names     on product_category_name

Join semantics: matching is exact text, null keys never match, repeated rows
on either side multiply rows, orders without items keep one row, items naming
no order vanish.

Plan notes. Buyers are joined at order grain, before the items
multiply the rows, so the wide item-grain rows are never shuffled on
``customer_id``. The item and payment joins then share the ``order_id``
partitioning (payment totals are aggregated per order before the join, with
a map-side partial aggregate). The order of left joins does not change the
result: each join's key comes from the order or item side. The product
lookup is joined to its category names first, at product grain, so the
item-grain product join happens once. No join carries a broadcast hint:
adaptive execution measures each side at run time and broadcasts only sides
under ``spark.sql.autoBroadcastJoinThreshold`` (the category list always is);
larger sides are sort-merge joined, and adaptive skew handling splits the
partition of a hot product (one product can hold a large share of all items).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions import money_sum, nan_to_null, parse_timestamp
from martlens.sources.schemas import ORDER_DATE_COLUMNS

KEPT_STATUSES: tuple[str, ...] = ("delivered", "shipped", "invoiced")

# A join key with more left rows than this is split over several tasks.
HOT_KEY_ROWS = 2_000_000

FACT_COLUMNS: tuple[str, ...] = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date", "order_item_id", "product_id", "seller_id",
    "shipping_limit_date", "price", "freight_value", "total_payment", "customer_state",
    "customer_city", "product_category_name", "product_category_name_english",
    "revenue", "order_date", "year_month",
)


def payment_totals(payments: DataFrame) -> DataFrame:
    """One row per order: ``total_payment``, the exact sum of its payments.

    Repeated rows count each time; null and NaN values are skipped, and an
    order with no usable value gets a null total.
    """
    return payments.groupBy("order_id").agg(money_sum("payment_value").alias("total_payment"))


def product_categories(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Product id with its source-language and English category (product grain)."""
    names = category_names.select("product_category_name", "product_category_name_english")
    return products.select("product_id", "product_category_name").join(
        names, "product_category_name", "left"
    ).select("product_id", "product_category_name", "product_category_name_english")


def adaptive_skew_split(spark) -> bool:
    """True when adaptive execution will split skewed join partitions itself."""
    conf = spark.conf
    return (
        conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
        and conf.get("spark.sql.adaptive.skewJoin.enabled", "true").lower() == "true"
    )


def hot_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Keys with at least ``min_rows`` rows and how many parts each is split into.

    Counting is a map-side combined aggregate; the result holds at most
    ``rows / min_rows`` keys, which bounds what is later broadcast.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") >= min_rows)
    return counts.select(key, F.ceil(F.col("_rows") / F.lit(min_rows)).cast("int").alias("_parts"))


def left_join_split_hot(
    left: DataFrame, right: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """``left`` left-joined to ``right`` on ``key``, spreading hot keys over several tasks.

    Left rows of a hot key get a salt from a content hash (stable if a task
    is retried), and that key's right rows are repeated once per salt. Other
    keys join with salt 0. The result equals the plain left join.
    """
    hot = F.broadcast(hot_keys(left, key, min_rows))
    salted_left = left.join(hot, key, "left").withColumn(
        "_salt",
        F.when(F.col("_parts").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.col("_parts"))
        ),
    ).drop("_parts")
    salted_right = right.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_parts").isNull(), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.col("_parts") - 1)
            )
        ),
    ).drop("_parts")
    return salted_left.join(salted_right, [key, "_salt"], "left").drop("_salt")


def join_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Item rows with their product categories.

    One product can hold a large share of all items. Adaptive execution
    splits such a partition when its skew handling is on (Spark's default);
    otherwise the hot products are salted explicitly.
    """
    if adaptive_skew_split(df.sparkSession):
        return df.join(products, "product_id", "left")
    return left_join_split_hot(df, products, "product_id", min_rows=HOT_KEY_ROWS)


def join_order_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The raw joined rows, before any cleaning; dates stay text, NaN stays NaN."""
    orders = tables["purchase_orders"]
    items = tables["order_items"]
    totals = payment_totals(tables["order_payments"])
    buyers = tables["buyers"].select("customer_id", "customer_state", "customer_city")
    products = product_categories(tables["catalog_products"], tables["category_names"])
    item_cols = [c for c in items.columns if c != "order_id"]
    joined = join_products(
        orders.join(buyers, "customer_id", "left")
        .join(items, "order_id", "left")
        .join(totals, "order_id", "left"),
        products,
    )
    return joined.select(
        *orders.columns, *item_cols, "total_payment", "customer_state", "customer_city",
        "product_category_name", "product_category_name_english",
    )


def parse_order_timestamps(df: DataFrame, columns=ORDER_DATE_COLUMNS) -> DataFrame:
    """Order date texts become ``timestamp_ntz``; absent columns are skipped."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_timestamp(c) for c in present})


def null_nan_money(df: DataFrame, columns=("price", "freight_value")) -> DataFrame:
    """NaN money values become null."""
    return df.withColumns({c: nan_to_null(c) for c in columns if c in df.columns})


def require_values(df: DataFrame, cols=("order_purchase_timestamp", "price")) -> DataFrame:
    """Keep rows where every column in ``cols`` has a value.

    Written as ``isNotNull`` predicates (not ``dropna``) so the optimizer can
    turn the item join into an inner join.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def keep_statuses(df: DataFrame, statuses=KEPT_STATUSES) -> DataFrame:
    """Keep rows whose ``order_status`` is exactly one of ``statuses`` (null fails).

    The predicate reaches the order scan as a pushed filter.
    """
    return df.where(F.col("order_status").isin(*statuses))


def with_revenue(df: DataFrame) -> DataFrame:
    """``revenue`` = price + freight, missing freight counting as 0 (freight itself stays null)."""
    return df.withColumn("revenue", F.col("price") + F.coalesce(F.col("freight_value"), F.lit(0.0)))


def with_calendar(df: DataFrame, ts: str = "order_purchase_timestamp") -> DataFrame:
    """``order_date`` and ``year_month`` (``yyyy-MM``) of the purchase."""
    return df.withColumns({"order_date": F.to_date(ts), "year_month": F.date_format(ts, "yyyy-MM")})


def clean_rows(joined: DataFrame) -> DataFrame:
    """Parse, filter and derive on whichever of the joined columns are present."""
    return (
        joined.transform(parse_order_timestamps)
        .transform(null_nan_money)
        .transform(require_values)
        .transform(keep_statuses)
        .transform(with_revenue)
        .transform(with_calendar)
    )


def clean_fact(joined: DataFrame) -> DataFrame:
    """The fact rows without the price-outlier flag."""
    return clean_rows(joined).select(*FACT_COLUMNS)


def build_clean_fact(tables: dict[str, DataFrame]) -> DataFrame:
    """Join and clean the raw tables (lazy; no price-outlier flag)."""
    return clean_fact(join_order_tables(tables))


def rejected_rows(joined: DataFrame) -> DataFrame:
    """Joined rows that cleaning removes, each with the first test it fails.

    Tests in order: ``purchase_time`` (no readable purchase timestamp),
    ``price`` (null or NaN; orders without items fail here), ``status``
    (not exactly delivered, shipped or invoiced).
    """
    ts = parse_timestamp("order_purchase_timestamp")
    price = nan_to_null("price")
    reason = (
        F.when(ts.isNull(), F.lit("purchase_time"))
        .when(price.isNull(), F.lit("price"))
        .when(~F.coalesce(F.col("order_status").isin(*KEPT_STATUSES), F.lit(False)), F.lit("status"))
    )
    return (
        joined.select("order_id", "order_item_id", "order_status", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
