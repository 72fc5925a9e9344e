"""Jobs that move tables between files, the table store and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlens.plans.fact_jobs import FACT_SCHEMA, fact_orders
from martlens.session import work_path
from martlens.sources.csv import export_csv, read_csv
from martlens.sources.ingest import ingest
from martlens.sources.schemas import raw_schema
from martlens.sources.tables import read_table


def ingest_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the nine raw tables into a fresh table store; report rows per table."""
    return ingest(spark, source_dir, work_path(spark, "store"))


def csv_round_trip_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the review table as headed CSV and read it back with its declared schema.

    Messages hold quotes, commas, emoji, CR/LF line breaks and edge spaces;
    the dialect of ``sources.csv`` keeps every value, and null apart from ''.
    """
    reviews = read_table(spark, source_dir, "order_reviews")
    path = export_csv(reviews, work_path(spark, "order_reviews_csv"))
    return read_csv(spark, path, raw_schema("order_reviews"), multiline=True)


def export_results_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the fact rows as headed CSV (twice: the second replaces the first) and reload them."""
    fact = fact_orders(spark, source_dir)
    path = work_path(spark, "fact_orders_csv")
    export_csv(fact, path)
    export_csv(fact, path)
    return read_csv(spark, path, FACT_SCHEMA)
