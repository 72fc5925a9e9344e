"""Reporting views: top categories, states, rates and the forecast bridge."""

from __future__ import annotations

from martlens.operators import reports as report_ops

ANOMALY_DDL = "customer_state string, product_category_name_english string"


def test_top_categories_keep_ten_with_name_tiebreak(spark):
    rows = []
    for i in range(12):
        rows += [("SP", f"cat{i:02d}")] * (20 - i if i < 9 else 11)
    rows += [("SP", None)] * 50 + [(None, "cat00")] * 3
    df = spark.createDataFrame(rows, ANOMALY_DDL)
    top = report_ops.top_categories_by_state(df).collect()
    sp = sorted((r["rank"], r["product_category_name_english"], r["count"]) for r in top if r["state"] == "SP")
    assert len(sp) == 10
    assert sp[9] == (10, "cat09", 11)  # cat09..cat11 tie at 11; the name decides
    all_rows = {r["product_category_name_english"]: r["count"] for r in top if r["state"] == "ALL"}
    assert all_rows["cat00"] == 23  # the null state counts in ALL
    assert None not in all_rows
    assert {r["state"] for r in top} == {"SP", "ALL"}


def test_anomaly_states_sorted_without_null(spark):
    df = spark.createDataFrame([("SP", "a"), (None, "a"), ("BA", "b"), ("SP", "c")], ANOMALY_DDL)
    assert [r[0] for r in report_ops.anomaly_states(df).collect()] == ["BA", "SP"]


def test_slice_state(spark):
    df = spark.createDataFrame([("SP", "a"), (None, "a"), ("sp", "b")], ANOMALY_DDL)
    assert report_ops.slice_state(df, "SP").count() == 1
    assert report_ops.slice_state(df, "ALL").count() == 3
    assert report_ops.slice_state(df, "XX").count() == 0


def test_flag_rate_handles_empty_input(spark):
    from pyspark.sql import functions as F

    empty = spark.createDataFrame([], "f boolean")
    row = report_ops.flag_rate(empty, F.col("f")).first()
    assert (row["flagged_rows"], row["total_rows"], row["pct"]) == (0, 0, None)


def test_forecast_bridge(spark):
    series = spark.createDataFrame(
        [("2017-01", 1.0, "actual"), ("2017-02", 2.0, "actual"), ("2017-03", 3.0, "forecast"),
         ("2017-04", 4.0, "forecast")],
        "year_month string, revenue double, type string",
    )
    got = sorted(tuple(r) for r in report_ops.forecast_bridge(series).collect())
    assert got == [("2017-02", 2.0, "actual"), ("2017-03", 3.0, "forecast"), ("2017-04", 4.0, "forecast")]
