"""Refreshed months of the fact table, quantiles from value counts and anomaly flags on a stream."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from martlens.operators.outliers import iqr_fences
from martlens.operators.quantiles import counted_quantiles, exact_quantiles
from martlens.plans import fact_jobs, refresh_jobs
from martlens.plans.common import fact_inputs
from martlens.sources.tables import stored_path
from tests.conftest import canonical


def _files(path: str) -> dict[str, int]:
    found = (os.path.join(folder, f) for folder, _, files in os.walk(path) for f in files if f.startswith("part-"))
    return {f: os.stat(f).st_mtime_ns for f in found}


def test_a_refresh_writes_only_touched_months(spark, small_dir, scratch):
    tables = fact_inputs(spark, small_dir)
    late = "shipping_limit_date LIKE '2018-03-1%'"
    changed = tables["order_items"].where(late).select("order_id")
    before = tables | {"order_items": tables["order_items"].where(f"NOT {late}")}
    path = fact_jobs.store_fact_table(spark, before, scratch).path
    files = _files(path)
    months = refresh_jobs.refresh_months(spark, tables, scratch, changed)
    whole = fact_jobs.clean_fact(spark, small_dir)
    got = fact_jobs.read_fact_table(spark, path)
    assert 0 < len(months) < 5
    assert canonical(got.drop("price_outlier").collect()) == canonical(whole.collect())
    rows = canonical(got.collect())
    untouched = {f: t for f, t in files.items() if not any(f"year_month={m}" in f for m in months)}
    assert untouched and untouched.items() <= _files(path).items()

    again = refresh_jobs.refresh_months(spark, tables, scratch, changed)
    assert again == months and canonical(fact_jobs.read_fact_table(spark, path).collect()) == rows
    counts = spark.read.parquet(stored_path(spark, scratch, "price_counts"))
    assert canonical(counts.select("year_month", "price", "n").collect()) == canonical(
        whole.groupBy("year_month", "price").count().collect()
    )
    assert refresh_jobs.refresh_months(spark, tables, scratch, changed.limit(0)) == []


def test_quantiles_of_counts_equal_those_of_values(spark):
    values = [(k, float(v % 7) if k else float(v)) for k in (0, 1) for v in range(50)] + [(2, 3.5), (3, None)]
    df = spark.createDataFrame(values, "k int, x double")
    counts = df.groupBy("k", "x").agg(F.count(F.lit(1)).alias("n"))
    probs = [0.0, 0.25, 0.5, 0.999, 1.0]
    got = {r["k"]: r["quantiles"] for r in counted_quantiles(counts, "x", probs, ["k"]).collect()}
    assert got == {k: exact_quantiles(df.where(f"k = {k}"), "x", probs)[0] for k in (0, 1, 2)}


def test_last_fences_are_those_of_all_rows(spark, small_dir):
    last = refresh_jobs.price_fence_history(spark, small_dir).orderBy(F.desc("year_month")).first()
    fences = iqr_fences(fact_jobs.clean_fact(spark, small_dir))
    assert (last["q1"], last["q3"], last["lower"], last["upper"]) == (fences.q1, fences.q3, fences.lower, fences.upper)
