"""Monthly revenue, distinct orders and KPIs kept current over the fact sink.

The fact sink is read as a file stream, so this runs as its own restartable
query downstream of the fact stream. Each micro-batch is summed to one row per
order and month and written to its own folder ``<out>/batch_id=<n>``; a
replayed batch rewrites the same folder, so every fact row counts exactly once.
Readers add the batches up. ``merge_batches`` writes the sum of all batches so far
as one folder ``<out>/upto=<n>``; from the moment it is complete, readers take it in
place of the batches it covers, so each row counts once during a merge as well.
Covered folders are not read any more and may be removed. Revenue, items and distinct orders thus always come
from the same committed rows, whenever they are read, and the query holds no
state that grows with the number of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlens.functions import money_sum
from martlens.sources.tables import find_folders
from martlens.streaming.fact_stream import fact_stream_schema

ORDER_TOTALS_SCHEMA = "year_month string, order_id string, revenue double, items bigint"


def start_order_totals(
    spark: SparkSession, fact_dir: str, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the query that writes each batch's totals per order and month to ``out_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("year_month", "order_id").agg(
            money_sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("items")
        )
        totals.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}")

    rows = spark.readStream.schema(fact_stream_schema()).parquet(fact_dir)
    writer = (
        rows.select("year_month", "order_id", "revenue")
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.queryName("order_totals").start()


def _current_folders(spark: SparkSession, out_dir: str) -> tuple[list[str], int]:
    """The folders that hold every batch once (the newest merge and later batches), and the last batch."""

    def complete(name: str) -> dict[int, str]:
        found = find_folders(spark, f"{out_dir.rstrip('/')}/{name}=*")
        return {int(path.rsplit("=", 1)[1]): path for path, done in found if done}

    merges, batches = complete("upto"), complete("batch_id")
    covered = max(merges, default=-1)
    later = {n: path for n, path in batches.items() if n > covered}
    return [*([merges[covered]] if merges else []), *later.values()], max(later, default=covered)


def merge_batches(spark: SparkSession, out_dir: str) -> None:
    """Add up all batches written so far in one folder; the roll-up query may go on meanwhile."""
    folders, last = _current_folders(spark, out_dir)
    if len(folders) > 1:
        _order_totals(spark, folders, "year_month").write.parquet(f"{out_dir.rstrip('/')}/upto={last}")


def _order_totals(spark: SparkSession, folders: list[str], *keys: str) -> DataFrame:
    """One row per order (and ``keys``) over all batches, as an order's rows may come in several."""
    batches = spark.read.schema(ORDER_TOTALS_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], ORDER_TOTALS_SCHEMA)
    return batches.groupBy(*keys, "order_id").agg(money_sum("revenue").alias("revenue"), F.sum("items").alias("items"))


def read_monthly_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """year_month, revenue and order_count of all rows that have arrived."""
    return _order_totals(spark, _current_folders(spark, out_dir)[0], "year_month").groupBy("year_month").agg(
        money_sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("order_count")
    )


def read_kpis(spark: SparkSession, out_dir: str) -> DataFrame:
    """The KPI row of all rows that have arrived."""
    totals = _order_totals(spark, _current_folders(spark, out_dir)[0]).agg(
        money_sum("revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("items"), F.lit(0)).alias("items"),
    )
    return totals.select(
        "*",
        F.try_divide("total_revenue", "orders").alias("avg_order_value"),
        F.try_divide("total_revenue", "items").alias("avg_item_value"),
    )
