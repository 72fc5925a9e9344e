"""Each job with reference SQL returns what DuckDB returns on the same tables."""

from __future__ import annotations

import pytest

from martlens.plans import (
    fact_jobs,
)
from tests.conftest import canonical, duck_rows


def test_salted_product_join_matches_reference_sql(spark, monkeypatch):
    import os

    from martlens.operators import fact as fact_ops

    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    # A low threshold makes the busiest products "hot" so their rows are salted.
    monkeypatch.setattr(fact_ops, "HOT_KEY_ROWS", 100)
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        df = fact_jobs.join_order_tables(spark, path)
        assert "_salt" in df._jdf.queryExecution().optimizedPlan().toString()
        _columns, expected = duck_rows(path, fact_jobs.JOINED_ROWS_SQL)
        assert canonical(df.collect()) == canonical(expected)
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
