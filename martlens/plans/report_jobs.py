"""Headline figures and the row audit of a run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.operators import fact as fact_ops
from martlens.operators import reports as report_ops
from martlens.operators import series as series_ops
from martlens.plans.common import FACT_ROWS_CTE, sql_money_sum
from martlens.plans.fact_jobs import clean_fact
from martlens.plans.series_jobs import FEATURES_CTE
from martlens.sources.schemas import RAW_TABLES
from martlens.sources.tables import load_tables

_KPI_SELECT = f"""
    {sql_money_sum('revenue')} AS total_revenue,
    count(DISTINCT order_id) AS orders,
    count(*) AS items,
    CASE WHEN count(DISTINCT order_id) > 0
         THEN {sql_money_sum('revenue')} / count(DISTINCT order_id) END AS avg_order_value,
    CASE WHEN count(*) > 0 THEN {sql_money_sum('revenue')} / count(*) END AS avg_item_value"""

KPIS_SQL = FACT_ROWS_CTE + f"\nSELECT {_KPI_SELECT}\nFROM fact\n"

KPIS_BY_STATE_SQL = (
    FACT_ROWS_CTE
    + f"""
SELECT 'ALL' AS state, {_KPI_SELECT} FROM fact
UNION ALL
SELECT customer_state AS state, {_KPI_SELECT}
FROM fact WHERE customer_state IS NOT NULL GROUP BY customer_state
"""
)


def kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total revenue, distinct orders, item rows and both averages."""
    return report_ops.kpis(clean_fact(spark, source_dir))


def kpis_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The KPIs for ALL and for each buyer state."""
    return report_ops.kpis_by_state(clean_fact(spark, source_dir))


ROW_AUDIT_SQL = (
    FEATURES_CTE
    + "\n"
    + "\nUNION ALL\n".join(f"SELECT '{t}' AS stage, count(*) AS rows FROM {t}" for t in RAW_TABLES)
    + """
UNION ALL SELECT 'joined', count(*) FROM joined
UNION ALL SELECT 'clean', count(*) FROM fact
UNION ALL SELECT 'months', count(*) FROM monthly
UNION ALL SELECT 'feature_months', count(*) FROM features
"""
)


def row_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows at each stage: raw tables, joined, clean, months and feature months.

    All counts are one-row aggregates unioned into a single job. The joined rows
    are persisted for it, with only the columns that cleaning judges and the
    monthly series needs, and released once the counts are in.
    """
    tables = load_tables(spark, source_dir, RAW_TABLES)
    needed = ("order_id", "order_status", "order_purchase_timestamp", "price", "freight_value")
    joined = fact_ops.join_order_tables(tables).select(*needed).persist()
    clean = fact_ops.clean_rows(joined)
    monthly = series_ops.monthly_revenue(clean)
    features = series_ops.drop_warmup(series_ops.with_lags(series_ops.drop_incomplete_tail(monthly)))
    stages = [(name, tables[name]) for name in RAW_TABLES] + [
        ("joined", joined), ("clean", clean), ("months", monthly), ("feature_months", features),
    ]
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("stage"), "rows") for n, df in stages]
    try:
        rows = reduce(DataFrame.unionByName, counts).collect()
    finally:
        joined.unpersist()
    return spark.createDataFrame([(r["stage"], r["rows"]) for r in rows], "stage string, rows bigint")
