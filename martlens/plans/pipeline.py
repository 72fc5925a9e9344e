"""The four stages of a run, together or each by itself, and the reporting views over their results.

``ingest`` stores the raw tables, ``clean`` builds the fact table from them,
``anomaly`` flags unusual items of the stored fact table, and ``forecast`` predicts
revenue from it. Every stage reads only what earlier stages stored, checks that it
is there before it replaces anything, and replaces its own results alone. So
``run_stage`` can repeat any stage after a change of its rules, without repeating
the ones before it; ``run_pipeline`` runs all four in order.

Results are stored tables, and the four that reports are made of (``fact_orders``,
``anomalies``, ``forecast`` and ``model_metrics``) are also exported as headed CSV.
``dashboard_views`` rereads those exports and derives every reporting view.
"""

from __future__ import annotations

import functools
import logging
import time
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.operators import models as model_ops
from martlens.operators import reports as report_ops
from martlens.operators import series as series_ops
from martlens.plans.anomaly_jobs import ANOMALY_REPORT_SCHEMA, run_detection
from martlens.plans.common import FACT_INPUTS
from martlens.plans.fact_jobs import FACT_SCHEMA, read_fact_table, store_fact_table
from martlens.session import cut_lineage, work_path
from martlens.sources.csv import export_csv, read_csv
from martlens.sources.ingest import default_manifest, ingest
from martlens.sources.tables import load_tables, require_tables, stored_path, write_table

log = logging.getLogger(__name__)

RESULT_SCHEMAS: dict[str, str] = {
    "fact_orders": FACT_SCHEMA,
    "anomalies": ANOMALY_REPORT_SCHEMA,
    "forecast": "year_month string, revenue double, type string",
    "model_metrics": "model string, mae double, rmse double, baseline_mae double, pct_improvement double",
}


# The stages in order, with the stored tables each one reads.
STAGE_INPUTS: dict[str, tuple[str, ...]] = {
    "ingest": (), "clean": FACT_INPUTS, "anomaly": ("fact_orders",), "forecast": ("fact_orders",),
}
STAGE_REPORT_SCHEMA = "stage string, result string, rows bigint"


@dataclass
class PipelineRun:
    results_dir: str
    store_dir: str
    stages: list[tuple[str, str, int | None, float]] = field(default_factory=list)

    def report(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            self.stages, "stage string, output string, rows bigint, seconds double"
        )


def run_stage(
    spark: SparkSession,
    stage: str,
    out_dir: str,
    source_dir: str | None = None,
    fmt: str = "parquet",
    manifest: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run one stage on what ``out_dir`` holds; returns stage, result and rows per result written.

    Only ``ingest`` reads ``source_dir``; ``manifest`` gives the file name of each
    raw table where it is not ``<table>.<fmt>``. A raw table whose file is missing
    keeps its stored version and has no row. A missing stored input raises
    ``FileNotFoundError`` before anything is written.
    """
    if stage not in STAGE_INPUTS:
        raise ValueError(f"unknown stage {stage!r}; stages are {', '.join(STAGE_INPUTS)}")
    store, results = f"{out_dir.rstrip('/')}/store", f"{out_dir.rstrip('/')}/results"
    require_tables(spark, store, STAGE_INPUTS[stage])
    if stage == "ingest":
        if source_dir is None:
            raise ValueError("the ingest stage needs the folder of raw files")
        loaded = ingest(spark, source_dir, store, default_manifest(fmt) | dict(manifest or {}), fmt)
        rows = {r["table"]: r["rows"] for r in loaded.collect() if r["status"] == "loaded"}
    elif stage == "clean":
        tables = load_tables(spark, store, FACT_INPUTS)
        build = store_fact_table(spark, tables, store, csv_dir=f"{results}/fact_orders")
        rows = {"fact_orders": build.clean_rows}
    else:
        fact = read_fact_table(spark, stored_path(spark, store, "fact_orders"))
        if stage == "anomaly":
            written = {"anomalies": run_detection(fact).anomalies}
        else:
            forecast, metrics = model_ops.forecast_series(cut_lineage(series_ops.monthly_features(fact)))
            written = {"forecast": forecast.coalesce(1), "model_metrics": metrics.coalesce(1)}
        rows = {}
        for name, df in written.items():
            stored = spark.read.schema(df.schema).parquet(write_table(df, store, name))
            export_csv(stored, f"{results}/{name}", single_file=stage == "forecast")
            rows[name] = stored.count()
    for name, n in rows.items():
        log.info("stage %s: %s, %d rows", stage, name, n)
    return spark.createDataFrame([(stage, name, n) for name, n in rows.items()], STAGE_REPORT_SCHEMA)


def run_pipeline(
    spark: SparkSession, source_dir: str, out_dir: str, fmt: str = "parquet", manifest: Mapping[str, str] | None = None
) -> PipelineRun:
    """Run the four stages in order; their results lie under ``out_dir``.

    ``manifest`` gives the file name of each raw table where it is not ``<table>.<fmt>``.
    """
    run = PipelineRun(results_dir=f"{out_dir}/results", store_dir=f"{out_dir}/store")
    for stage in STAGE_INPUTS:
        start = time.time()
        rows = run_stage(spark, stage, out_dir, source_dir, fmt, manifest).collect()
        run.stages.append((stage, ", ".join(r["result"] for r in rows), sum(r["rows"] for r in rows), time.time() - start))
    return run


def read_results(spark: SparkSession, results_dir: str) -> dict[str, DataFrame]:
    """The four exported results, read with their declared schemas."""
    return {
        name: read_csv(spark, f"{results_dir}/{name}", schema)
        for name, schema in RESULT_SCHEMAS.items()
    }


def kpi_cards(results: dict[str, DataFrame]) -> DataFrame:
    """Card labels and display values: revenue, orders, average values, anomalies."""
    fact = results["fact_orders"]
    k = report_ops.kpis(fact)
    flagged = results["anomalies"].agg(F.count(F.lit(1)).alias("flagged"))
    totals = k.first()
    flagged_rows = flagged.first()["flagged"]
    pct = flagged_rows / totals["items"] * 100 if totals["items"] else None
    cards = [
        ("Total revenue", totals["total_revenue"], f"{totals['total_revenue'] or 0:,.0f}"),
        ("Total orders", float(totals["orders"]), f"{totals['orders']:,}"),
        ("Average order value", totals["avg_order_value"], f"{totals['avg_order_value'] or 0:,.2f}"),
        ("Average item value", totals["avg_item_value"], f"{totals['avg_item_value'] or 0:,.2f}"),
        ("Anomalies flagged", float(flagged_rows), f"{flagged_rows:,} ({(pct or 0):.1f}%)"),
    ]
    return fact.sparkSession.createDataFrame(cards, "card string, value double, display string")


def dashboard_views(spark: SparkSession, results_dir: str) -> dict[str, DataFrame]:
    """Every reporting view derived from the four results."""
    results = read_results(spark, results_dir)
    anomalies = results["anomalies"]
    return {
        "kpi_cards": kpi_cards(results),
        "kpis_by_state": report_ops.kpis_by_state(results["fact_orders"]),
        "forecast_actuals": report_ops.forecast_part(results["forecast"], "actual"),
        "forecast_bridge": report_ops.forecast_bridge(results["forecast"]),
        "model_chart": model_ops.leaderboard(results["model_metrics"]),
        "anomaly_states": report_ops.anomaly_states(anomalies),
        "top_anomaly_categories": report_ops.top_categories_by_state(anomalies),
    }


def run_all_stages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every stage into a fresh work folder; one report row per stage."""
    run = run_pipeline(spark, source_dir, work_path(spark, "run"))
    return run.report(spark)


def run_stages_alone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start every stage by itself on a fresh folder; one row per result written."""
    out = work_path(spark, "stages")
    reports = [run_stage(spark, stage, out, source_dir if stage == "ingest" else None) for stage in STAGE_INPUTS]
    return functools.reduce(DataFrame.unionAll, reports)


def refresh_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the stages, reload the four results and derive the views; returns the KPI cards."""
    run = run_pipeline(spark, source_dir, work_path(spark, "run"))
    views = dashboard_views(spark, run.results_dir)
    for name, view in views.items():
        log.info("view %s: %d rows", name, view.count())
    return views["kpi_cards"]
