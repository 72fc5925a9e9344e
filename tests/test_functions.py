"""Column helpers: timestamp parsing, money sums, month arithmetic."""

from __future__ import annotations

import datetime as dt


from martlens.functions import money_sum, month_after, nan_to_null, parse_timestamp


def test_parse_timestamp_reads_each_value_on_its_own(spark):
    cases = [
        ("2017-01-15 10:00:00", dt.datetime(2017, 1, 15, 10)),
        ("  2017-01-15 10:00:00  ", dt.datetime(2017, 1, 15, 10)),
        ("2017-01-15T10:00:00", dt.datetime(2017, 1, 15, 10)),
        ("2017-01-15 10:00:00.000000", dt.datetime(2017, 1, 15, 10)),
        ("2017-01-15", dt.datetime(2017, 1, 15)),
        ("2017-02-30 10:00:00", None),
        ("2017-13-01 08:00:00", None),
        ("13/05/2017 14:02", None),
        ("0000-00-00 00:00:00", None),
        ("n/a", None),
        ("NULL", None),
        ("", None),
        ("   ", None),
        (None, None),
        ("2017-01-15 10:00", None),
        ("2017-01-15 24:00:00", None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = [r["ts"] for r in df.select(parse_timestamp("s").alias("ts")).collect()]
    assert got == [c[1] for c in cases]


def test_money_sum_is_exact_and_skips_nan_and_null(spark):
    values = [0.1] * 10 + [float("nan"), None, 1e6 + 0.07]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert df.agg(money_sum("x")).first()[0] == 1000001.07
    empty = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    assert empty.agg(money_sum("x")).first()[0] is None


def test_nan_to_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,), (None,)], "x double")
    assert [r[0] for r in df.select(nan_to_null("x")).collect()] == [None, 1.5, None]


def test_month_after_rolls_over_the_year(spark):
    df = spark.createDataFrame([("2017-11",), ("2017-12",)], "ym string")
    got = df.select(month_after("ym", 1).alias("a"), month_after("ym", 3).alias("b")).collect()
    assert [(r["a"], r["b"]) for r in got] == [("2017-12", "2018-02"), ("2018-01", "2018-03")]
