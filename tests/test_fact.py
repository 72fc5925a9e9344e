"""The fact table on hand-made rows: joins, parsing, cleaning, derived columns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlens.plans import fact_jobs, report_jobs, series_jobs
from tests.conftest import canonical, write_tables
from tests.fixtures import marketplace_tables


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("shop")), marketplace_tables())


def test_join_keeps_itemless_orders_and_drops_orphan_items(spark, shop):
    joined = fact_jobs.join_order_tables(spark, shop)
    rows = joined.collect()
    assert len(rows) == 8  # o1 twice, o2..o7 once each (o5 has no items), o8 vanishes
    assert {r["order_id"] for r in rows} == {"o1", "o2", "o3", "o4", "o5", "o6", "o7"}
    o5 = [r for r in rows if r["order_id"] == "o5"][0]
    assert o5["order_item_id"] is None and o5["price"] is None
    # every item row of an order repeats the order's payment total
    assert {r["total_payment"] for r in rows if r["order_id"] == "o1"} == {160.0}


def test_clean_fact_rows(spark, shop):
    fact = fact_jobs.fact_orders(spark, shop).orderBy("order_id", "order_item_id").collect()
    got = [
        (r["order_id"], r["price"], r["revenue"], r["total_payment"], r["customer_state"],
         r["product_category_name_english"], r["year_month"], r["price_outlier"])
        for r in fact
    ]
    assert got == [
        ("o1", 100.0, 110.0, 160.0, "SP", "toys", "2017-01", True),
        ("o1", 50.0, 50.0, 160.0, "SP", None, "2017-01", False),
        ("o2", 20.0, 25.0, 25.0, "RJ", "toys", "2017-01", False),
        ("o6", 10.0, 12.0, None, None, None, "2017-03", False),
    ]
    assert fact[1]["freight_value"] is None  # missing freight stays null
    assert fact[0]["order_date"] == dt.date(2017, 1, 15)
    assert fact[0]["order_purchase_timestamp"] == dt.datetime(2017, 1, 15, 10, 0)


def test_rejected_rows_carry_first_reason(spark, shop):
    rejected = {(r["order_id"], r["reason"]) for r in fact_jobs.rejected_fact_rows(spark, shop).collect()}
    assert rejected == {("o3", "status"), ("o4", "purchase_time"), ("o5", "price"), ("o7", "status")}
    joined = fact_jobs.join_order_tables(spark, shop).count()
    kept = fact_jobs.clean_fact(spark, shop).count()
    assert joined == kept + len(rejected)


def test_kpis_and_months(spark, shop):
    k = report_jobs.kpis(spark, shop).first()
    assert k["total_revenue"] == 197.0 and k["orders"] == 3 and k["items"] == 4
    assert k["avg_order_value"] == pytest.approx(65.6667, abs=1e-4)
    assert k["avg_item_value"] == pytest.approx(49.25)
    months = {(r["year_month"], r["revenue"], r["order_count"]) for r in series_jobs.monthly_revenue(spark, shop).collect()}
    assert months == {("2017-01", 185.0, 2), ("2017-03", 12.0, 1)}


def test_price_quantile_flag_matches_fact_flag(spark, shop):
    row = fact_jobs.price_quantile_flag(spark, shop).first()
    assert row["threshold"] == pytest.approx(99.85)
    assert row["flagged_rows"] == 1 and row["total_rows"] == 4


def test_kpis_by_state_all_row_includes_null_states(spark, shop):
    rows = {r["state"]: r for r in report_jobs.kpis_by_state(spark, shop).collect()}
    assert set(rows) == {"ALL", "SP", "RJ"}
    assert rows["ALL"]["items"] == 4 and rows["SP"]["items"] == 2 and rows["RJ"]["items"] == 1


def test_null_keys_never_match_and_repeats_multiply(spark, tmp_path):
    tables = marketplace_tables()
    orders = tables["purchase_orders"][0] + [tables["purchase_orders"][0][0]]  # o1 sent twice
    tables["purchase_orders"] = (orders, tables["purchase_orders"][1])
    items = tables["order_items"][0] + [("o2", 2, "p9", "s1", "2017-02-01 00:00:00", 5.0, 1.0)]
    tables["order_items"] = (items, tables["order_items"][1])
    products = tables["catalog_products"][0] + [("p9", None, None, None, None, None, None, None, None)]
    tables["catalog_products"] = (products, tables["catalog_products"][1])
    names = [("cat_a", "toys"), ("cat_a", "toys_again")]  # a repeated key on the right
    tables["category_names"] = (names, tables["category_names"][1])
    folder = write_tables(spark, str(tmp_path), tables)
    fact = fact_jobs.clean_fact(spark, folder)
    # o1 twice x (p1 matches two English names + p2) and the null-category p9 matches nothing
    assert fact.where(F.col("order_id") == "o1").count() == 2 * 3
    p9 = fact.where(F.col("product_id") == "p9").collect()
    assert len(p9) == 1 and p9[0]["product_category_name_english"] is None


def test_hot_key_split_equals_plain_join(spark):
    from martlens.operators.fact import left_join_split_hot

    left = spark.createDataFrame(
        [(i, "hot" if i % 3 else f"k{i}") for i in range(300)] + [(999, None)], "id int, product_id string"
    )
    right = spark.createDataFrame([("hot", "A"), ("k3", "B"), ("k3", "C"), ("zz", "D")], "product_id string, cat string")
    plain = left.join(right, "product_id", "left")
    split = left_join_split_hot(left, right, "product_id", min_rows=50)
    assert canonical(split.collect()) == canonical(plain.collect())


def test_fact_is_the_same_without_adaptive_skew_handling(spark, shop):
    expected = canonical(fact_jobs.join_order_tables(spark, shop).collect())
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        assert canonical(fact_jobs.join_order_tables(spark, shop).collect()) == expected
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def test_written_months_are_dealt_in_bounded_parts(spark):
    """However many items one month has, no task of the write takes most of them."""
    rows = 1_600_000
    fact = spark.range(rows).selectExpr("if(id % 10 = 0, '2018-01', '2018-02') year_month", "cast(id as string) order_id")
    dealt = fact_jobs.by_month(fact, rows).groupBy(F.spark_partition_id().alias("part")).agg(
        F.count("*").alias("rows"), F.count_distinct("year_month").alias("months")
    ).collect()
    assert sum(r["rows"] for r in dealt) == rows and max(r["rows"] for r in dealt) < 700_000
    assert sum(r["months"] for r in dealt) <= len(dealt) + 1
