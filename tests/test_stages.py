"""The table store's versions, and stages started by themselves."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martlens.__main__ import main
from martlens.plans import anomaly_jobs, fact_jobs, model_jobs, pipeline
from martlens.sources.csv import export_csv
from martlens.sources.ingest import ingest, profile_columns, reload
from martlens.sources.schemas import RAW_TABLES
from martlens.sources.tables import read_table, stored_path, write_table
from tests.conftest import write_tables
from tests.fixtures import marketplace_tables


def _rows(df) -> list:
    return sorted(df.collect(), key=str)


def test_a_failed_write_leaves_the_table_as_it_was(spark, scratch):
    good = spark.range(5).withColumn("x", F.col("id") * 2)
    write_table(good, scratch, "numbers")
    with pytest.raises(PySparkException):
        write_table(good.withColumn("x", F.expr("1 / (3 - id)")), scratch, "numbers")
    assert _rows(read_table(spark, scratch, "numbers")) == _rows(good)
    write_table(good.limit(2), scratch, "numbers")
    assert read_table(spark, scratch, "numbers").count() == 2


def _csv_delivery(spark, folder: str) -> dict:
    """Made-up CSV exports: columns reversed, after one that no schema declares."""
    tables = marketplace_tables()
    for name, (rows, ddl) in tables.items():
        df = spark.createDataFrame(rows, ddl)
        export_csv(df.select(F.lit(name).alias("note"), *reversed(df.columns)), f"{folder}/shop-{name}")
    return tables


def _add_line(spark, folder: str, line: str) -> None:
    header = spark.read.text(folder).first()[0]
    spark.createDataFrame([(f"{header}\n{line}",)], "value string").coalesce(1).write.mode("append").text(folder)


def test_a_faulty_file_keeps_its_table_and_stops_no_other(spark, scratch):
    tables = _csv_delivery(spark, f"{scratch}/first")
    files = {t: f"shop-{t}" for t in tables}
    ingest(spark, f"{scratch}/first", f"{scratch}/store", files, "csv")
    before = {t: _rows(read_table(spark, f"{scratch}/store", t)) for t in tables}

    _csv_delivery(spark, f"{scratch}/second")
    _add_line(spark, f"{scratch}/second/shop-order_items", "order_items,1.0,abc,2017-01-01,s1,p1,1,o1")
    _add_line(spark, f"{scratch}/second/shop-order_reviews", 'order_reviews,2017-01-01,2017-01-01,"breaks off')
    buyers = spark.createDataFrame(*tables["buyers"]).drop("customer_state")
    export_csv(buyers, f"{scratch}/second/shop-buyers")
    merchants = spark.createDataFrame(*tables["merchants"])
    export_csv(merchants.limit(1), f"{scratch}/second/shop-merchants")
    for _ in range(2):
        report = {r["table"]: r for r in reload(spark, f"{scratch}/second", f"{scratch}/store", files).collect()}
        assert {t for t, r in report.items() if r["status"] == "kept"} == {"order_items", "order_reviews", "buyers"}
        assert all(bool(r["reason"]) == (r["status"] == "kept") for r in report.values())
        assert "abc" in report["order_items"]["reason"] and "breaks off" in report["order_reviews"]["reason"]
        assert report["merchants"]["rows"] == 1 and report["buyers"]["rows"] == len(before["buyers"])
        for t in ("order_items", "order_reviews", "buyers", "purchase_orders"):
            assert _rows(read_table(spark, f"{scratch}/store", t)) == before[t]


def test_profile_counts_values_of_every_column(spark):
    rows = [("a", 0.0, None), ("A", -0.0, None), ("", float("nan"), None), (None, float("nan"), None), ("a", 1.5, None)]
    got = profile_columns(spark.createDataFrame(rows, "text string, `odd.name` double, nothing int")).collect()
    assert {tuple(r) for r in got} == {("text", 5, 4, 3), ("odd.name", 5, 5, 3), ("nothing", 5, 0, 0)}
    assert profile_columns(spark.createDataFrame([], "x int")).count() == 0


def test_every_stage_runs_alone(spark, small_dir, scratch):
    with pytest.raises(FileNotFoundError, match="purchase_orders"):
        pipeline.run_stage(spark, "clean", scratch)
    with pytest.raises(FileNotFoundError, match="fact_orders"):
        pipeline.run_stage(spark, "anomaly", scratch)
    reports = {}
    for stage in pipeline.STAGE_INPUTS:
        done = pipeline.run_stage(spark, stage, scratch, small_dir if stage == "ingest" else None)
        reports |= {(r["stage"], r["result"]): r["rows"] for r in done.collect()}
    assert {t for s, t in reports if s == "ingest"} == set(RAW_TABLES)
    assert reports["clean", "fact_orders"] == fact_jobs.clean_fact(spark, small_dir).count()
    assert reports["anomaly", "anomalies"] == anomaly_jobs.detect_anomalies(spark, small_dir).count()
    assert reports["forecast", "model_metrics"] == 3
    store = f"{scratch}/store"
    expected = model_jobs.forecast_revenue(spark, small_dir)
    assert _rows(read_table(spark, store, "forecast").select("year_month", "type")) == _rows(expected.select("year_month", "type"))

    others = {t: stored_path(spark, store, t) for t in (*RAW_TABLES, "fact_orders", "forecast", "model_metrics")}
    before = _rows(read_table(spark, store, "anomalies"))
    pipeline.run_stage(spark, "anomaly", scratch)
    assert _rows(read_table(spark, store, "anomalies")) == before
    assert {t: stored_path(spark, store, t) for t in others} == others


def test_a_stage_starts_from_the_command_line(spark, scratch, capsys, monkeypatch):
    source = write_tables(spark, f"{scratch}/shop", marketplace_tables())
    main(["stage", "ingest", f"{scratch}/run", "--source", source])
    main(["stage", "clean", f"{scratch}/run"])
    assert "fact_orders" in capsys.readouterr().out
    assert read_table(spark, f"{scratch}/run/store", "fact_orders").count() > 0
