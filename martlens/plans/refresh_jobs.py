"""Jobs that bring stored results up to date without rebuilding them whole.

New items or payments touch only the months in which their orders were purchased.
``refresh_months`` rebuilds those months of the stored fact table and replaces
their partitions. The quantiles behind the price flag and the price fences come
from ``price_counts``, a stored table of how often each price occurs in each
month: it is refreshed month by month too, so no unchanged month is read again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlens.functions import parse_timestamp
from martlens.operators import fact as fact_ops
from martlens.operators.outliers import above
from martlens.operators.quantiles import counted_quantiles
from martlens.plans.common import FACT_ROWS_CTE
from martlens.plans.fact_jobs import by_month, clean_fact, read_fact_table
from martlens.session import cut_lineage, work_path
from martlens.sources.tables import is_stored, replace_partitions, stored_path, write_table

log = logging.getLogger(__name__)


def price_counts(fact: DataFrame) -> DataFrame:
    """How many items have each price in each month (year_month, price, n)."""
    return fact.groupBy("year_month", "price").agg(F.count(F.lit(1)).alias("n"))


def _store_price_counts(counts: DataFrame, store_dir: str) -> str:
    return write_table(counts.repartition("year_month"), store_dir, "price_counts", ["year_month"])


def _read_price_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("price double, n long, year_month string").parquet(path)


def refresh_months(
    spark: SparkSession, tables: dict[str, DataFrame], store_dir: str, changed_orders: DataFrame, quantile: float = 0.999
) -> list[str]:
    """Rebuild the months of the stored fact table in which the changed orders were purchased.

    ``tables`` are the raw tables with old and new rows, ``changed_orders`` has the
    order_id of every new row. Partitions of other months are not written. In the
    touched months, price_outlier follows the quantile over the whole table as it
    is afterwards. Repeating a refresh, also one that was interrupted, gives the
    same table. Returns the touched months.
    """
    orders = tables["purchase_orders"]
    month = F.date_format(parse_timestamp("order_purchase_timestamp"), "yyyy-MM")
    changed = orders.join(changed_orders.select("order_id"), "order_id", "left_semi")
    # One value per calendar month, however many orders there are.
    months = sorted(r[0] for r in changed.select(month).distinct().collect() if r[0])
    path = stored_path(spark, store_dir, "fact_orders")
    if not months:
        return months
    touched = tables | {"purchase_orders": orders.where(month.isin(months))}
    rows = cut_lineage(fact_ops.build_clean_fact(touched))

    if not is_stored(spark, store_dir, "price_counts"):
        _store_price_counts(price_counts(read_fact_table(spark, path)), store_dir)
    counts_path = stored_path(spark, store_dir, "price_counts")
    fresh = price_counts(rows)
    unchanged = _read_price_counts(spark, counts_path).where(~F.col("year_month").isin(months))
    found = counted_quantiles(unchanged.unionByName(fresh), "price", [quantile]).first()
    threshold = found["quantiles"][0] if found else None
    replace_partitions(
        by_month(rows.withColumn("price_outlier", above("price", threshold)), rows.count()), path, ["year_month"]
    )
    replace_partitions(fresh.repartition("year_month"), counts_path, ["year_month"])
    log.info("refreshed months %s of %s", ", ".join(months), path)
    return months


def fence_history(counts: DataFrame, k: float = 4.5, quantile: float = 0.999) -> DataFrame:
    """The price fences as they stood at the end of each month, and what they flag.

    ``counts`` are price counts per month. Each month's quartiles cover that month and
    all earlier ones. flagged_then are the month's items outside its own fences,
    flagged_now those outside the fences of the last month.
    """
    # One value per calendar month, however many items there are.
    months = sorted(r[0] for r in counts.select("year_month").distinct().collect())
    later = F.filter(F.lit(months).cast("array<string>"), lambda m: m >= F.col("year_month"))
    upto = counts.select(F.explode(later).alias("until"), "price", "n").groupBy("until", "price").agg(F.sum("n").alias("n"))
    q = counted_quantiles(upto, "price", [0.25, 0.75, quantile], ["until"]).select(
        F.col("until").alias("year_month"), *[F.col("quantiles")[i].alias(c) for i, c in enumerate(("q1", "q3", "cutoff"))]
    )
    fences = q.withColumns({"lower": F.expr(f"q1 - {k} * (q3 - q1)"), "upper": F.expr(f"q3 + {k} * (q3 - q1)")})
    last = Window.orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    fences = fences.withColumns({"last_lower": F.last("lower").over(last), "last_upper": F.last("upper").over(last)})
    outside = lambda lower, upper: F.coalesce(F.sum(F.when(F.expr(f"price < {lower} OR price > {upper}"), F.col("n"))), F.lit(0))
    flagged = counts.join(fences, "year_month").groupBy("year_month").agg(
        F.sum("n").alias("items"),
        outside("lower", "upper").alias("flagged_then"),
        outside("last_lower", "last_upper").alias("flagged_now"),
    )
    return fences.join(flagged, "year_month").select(
        "year_month", "items", "q1", "q3", "lower", "upper", "cutoff", "flagged_then", "flagged_now"
    )


PRICE_FENCE_HISTORY_SQL = (
    FACT_ROWS_CTE
    + """,
months AS (SELECT DISTINCT year_month FROM fact),
fences AS (
    SELECT m.year_month, quantile_cont(f.price, 0.25) AS q1, quantile_cont(f.price, 0.75) AS q3,
           quantile_cont(f.price, 0.999) AS cutoff
    FROM months m JOIN fact f ON f.year_month <= m.year_month GROUP BY m.year_month
),
limits AS (SELECT *, q1 - 4.5 * (q3 - q1) AS lower, q3 + 4.5 * (q3 - q1) AS upper FROM fences),
latest AS (SELECT lower AS last_lower, upper AS last_upper FROM limits ORDER BY year_month DESC LIMIT 1)
SELECT year_month, count(*) AS items, any_value(q1) AS q1, any_value(q3) AS q3, any_value(lower) AS lower,
       any_value(upper) AS upper, any_value(cutoff) AS cutoff,
       count(*) FILTER (WHERE price < lower OR price > upper) AS flagged_then,
       count(*) FILTER (WHERE price < last_lower OR price > last_upper) AS flagged_now
FROM fact JOIN limits USING (year_month), latest GROUP BY year_month
"""
)


def price_fence_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact price fences at every month end, with the items flagged then and now.

    The last month arrives after the others: only its own items are counted then.
    """
    prices = cut_lineage(clean_fact(spark, source_dir).select("year_month", "price"))
    last = prices.agg(F.max("year_month")).first()[0]
    path = _store_price_counts(price_counts(prices.where(F.col("year_month") < last)), work_path(spark, "prices"))
    replace_partitions(price_counts(prices.where(F.col("year_month") == last)).coalesce(1), path, ["year_month"])
    return fence_history(_read_price_counts(spark, path))
