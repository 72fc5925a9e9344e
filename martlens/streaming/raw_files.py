"""Continuous ingest: append every landed raw file to its stored table exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlens.sources.csv import csv_stream
from martlens.sources.schemas import check_required, raw_schema


def raw_file_stream(spark: SparkSession, table: str, landing_dir: str, fmt: str = "parquet") -> DataFrame:
    """A file stream over ``landing_dir`` with the table's declared schema."""
    schema = raw_schema(table)
    check_required(table, schema.fieldNames())
    if fmt == "csv":
        return csv_stream(spark, landing_dir, schema)
    return spark.readStream.schema(schema).format(fmt).load(landing_dir)


def start_raw_ingest(
    spark: SparkSession,
    table: str,
    landing_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending ``landing_dir``'s files to ``store_dir/<table>``.

    The checkpoint records which files were committed, so a restart resumes
    after the last committed file and a file is never appended twice. With
    ``available_now`` the query processes what has landed and stops.
    """
    stream = raw_file_stream(spark, table, landing_dir, fmt)
    writer = (
        stream.writeStream.format("parquet")
        .option("path", f"{store_dir.rstrip('/')}/{table}")
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{table}")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.queryName(f"ingest_{table}").start()


def stored_rows(spark: SparkSession, store_dir: str, tables) -> DataFrame:
    """Rows per stored table (table, rows), read through each sink's commit log."""
    counts = [
        spark.read.parquet(f"{store_dir.rstrip('/')}/{t}")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("table"), "rows")
        for t in tables
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
