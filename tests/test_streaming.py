"""Streaming fact table and roll-ups on hand-made landings with restarts."""

from __future__ import annotations

import glob
import os
import shutil
from martlens.sources.schemas import RAW_SCHEMAS
from martlens.streaming import raw_files
from tests.fixtures import ITEMS


def _land(spark, rows, table, folder, name):
    """Write rows as one Parquet file straight into the watched folder."""
    os.makedirs(folder, exist_ok=True)
    staged = f"{folder}_staged/{name}"
    spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1).write.parquet(staged)
    for part in glob.glob(f"{staged}/part-*.parquet"):
        shutil.copy(part, f"{folder}/{name}-{os.path.basename(part)}")


def test_raw_file_ingest_appends_each_file_once(spark, scratch):
    landing, store, ck = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ck"
    _land(spark, ITEMS[:3], "order_items", landing, "a")
    raw_files.start_raw_ingest(spark, "order_items", landing, store, ck).awaitTermination()
    _land(spark, ITEMS[3:], "order_items", landing, "b")
    raw_files.start_raw_ingest(spark, "order_items", landing, store, ck).awaitTermination()
    raw_files.start_raw_ingest(spark, "order_items", landing, store, ck).awaitTermination()
    counts = raw_files.stored_rows(spark, store, ["order_items"]).first()
    assert counts["rows"] == len(ITEMS)
