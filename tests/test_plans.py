"""Physical plan checks: pruning and pushdown reach the scans; no row-at-a-time UDFs."""

from __future__ import annotations

from pyspark.sql import functions as F

from martlens.plans import fact_jobs, report_jobs, series_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, mid_dir):
    plan = _plan(series_jobs.monthly_revenue(spark, mid_dir))
    items_scan = [line for line in plan.splitlines() if "order_items" in line and "FileScan" in line][0]
    # monthly revenue needs order_id, product_id, price and freight_value from the items table
    assert "seller_id" not in items_scan and "shipping_limit_date" not in items_scan
    reviews = [line for line in plan.splitlines() if "buyers" in line and "FileScan" in line][0]
    assert "customer_zip_code_prefix" not in reviews


def test_status_filter_reaches_the_order_scan(spark, mid_dir):
    plan = _plan(report_jobs.kpis(spark, mid_dir))
    orders_scan = [line for line in plan.splitlines() if "purchase_orders" in line and "FileScan" in line][0]
    assert "PushedFilters" in orders_scan and "order_status" in orders_scan.split("PushedFilters")[1]


def test_fact_plan_has_no_python_and_joins_by_key(spark, mid_dir):
    plan = _plan(fact_jobs.clean_fact(spark, mid_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_series_windows_run_on_monthly_rows(spark, mid_dir):
    df = series_jobs.monthly_features_by_state(spark, mid_dir)
    plan = _plan(df)
    assert "Window" in plan and "customer_state" in plan
    assert df.where(F.col("t") < 3).count() == 0


def test_seller_rollup_pre_aggregates_before_shuffling(spark, mid_dir):
    plan = _plan(series_jobs.monthly_revenue_by_seller(spark, mid_dir))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # The first shuffle spreads a hot seller's rows by order; only partial
    # results are shuffled on (seller, month).
    assert any("order_id" in line and "seller_id" in line for line in exchanges)
    partial = [line for line in plan.splitlines() if "partial_sum" in line or "partial_count" in line]
    assert partial
