"""CSV dialect, exports and the batch ingest."""

from __future__ import annotations

import os

import pytest

from martlens.plans import io_jobs
from martlens.sources.csv import export_csv, read_csv
from martlens.sources.ingest import ingest
from martlens.sources.schemas import RAW_TABLES, raw_schema
from martlens.sources.tables import read_table
from tests.conftest import data_dir, write_tables
from tests.fixtures import marketplace_tables

# Made-up review texts exercising the CSV dialect.
AWKWARD = [
    ("r1", "o1", 5, "  Ótimo  ", 'He said "fine", then left\r\nsecond line\nthird 😀 ', "2017-01-01 00:00:00", "2017-01-02 00:00:00"),
    ("r2", "o2", None, None, "", "2017-01-01 00:00:00", "2017-01-02 00:00:00"),
    ("r3", "o3", 1, "", None, "2017-01-01 00:00:00", "2017-01-02 00:00:00"),
    ("r4", "o4", 3, "x", "a" * 25000 + ",", "2017-01-01 00:00:00", "2017-01-02 00:00:00"),
]


def test_csv_round_trip_keeps_every_value(spark, scratch):
    df = spark.createDataFrame(AWKWARD, raw_schema("order_reviews"))
    path = export_csv(df, f"{scratch}/reviews")
    back = read_csv(spark, path, raw_schema("order_reviews"), multiline=True)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_reader_handles_a_byte_order_mark_and_quoting(spark, scratch):
    text = '﻿a,b,c\n1,"x\ny",""\n2,"say ""hi""",\n'
    os.makedirs(f"{scratch}/bom")
    with open(f"{scratch}/bom/f.csv", "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = read_csv(spark, f"{scratch}/bom", "a int, b string, c string", multiline=True).orderBy("a").collect()
    assert [tuple(r) for r in rows] == [(1, "x\ny", ""), (2, 'say "hi"', None)]


def test_review_round_trip_on_the_odd_tables(spark):
    odd = data_dir("odd")
    back = io_jobs.csv_round_trip_reviews(spark, odd)
    orig = read_table(spark, odd, "order_reviews")
    assert back.count() == orig.count()
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_export_replaces_earlier_export(spark, scratch):
    df = spark.createDataFrame([(1, True), (2, None)], "a int, b boolean")
    export_csv(df, f"{scratch}/out")
    export_csv(df, f"{scratch}/out")
    assert read_csv(spark, f"{scratch}/out", "a int, b boolean").count() == 2


def test_ingest_skips_missing_files_and_reruns_cleanly(spark, scratch):
    tables = marketplace_tables()
    del tables["order_reviews"]
    src = write_tables(spark, f"{scratch}/src", tables)
    store = f"{scratch}/store"
    first = ingest(spark, src, store, tables=RAW_TABLES[:3]).collect()
    assert [r["table"] for r in first] == list(RAW_TABLES[:3])
    report = {r["table"]: (r["status"], r["rows"]) for r in ingest(spark, src, store).collect()}
    again = {r["table"]: (r["status"], r["rows"]) for r in ingest(spark, src, store).collect()}
    assert report == again
    assert report["order_reviews"] == ("skipped", None)
    assert report["order_items"] == ("loaded", len(tables["order_items"][0]))
    stored = read_table(spark, store, "order_items")
    original = read_table(spark, src, "order_items")
    assert stored.exceptAll(original).count() == 0 and original.exceptAll(stored).count() == 0


def test_ingest_rejects_tables_without_required_columns(spark, scratch):
    spark.createDataFrame([("x",)], "order_id string").write.parquet(f"{scratch}/bad/order_items.parquet")
    with pytest.raises(ValueError):
        ingest(spark, f"{scratch}/bad", f"{scratch}/store", tables=["order_items"])
