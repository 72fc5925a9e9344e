"""Numeric expressions: NaN handling and exact money sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; Spark orders NaN above every number otherwise."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def null_as_zero(c: str | Column) -> Column:
    """Null and NaN become 0.0 (model features)."""
    return F.coalesce(nan_to_null(c), F.lit(0.0))


def money_sum(c: str | Column) -> Column:
    """Sum of a money column in whole cents, returned as a double.

    Money values carry two decimals. Summing integer cents makes the total
    independent of row order and partitioning (a double sum is not), and a
    bigint sum stays on the fast code-generated path. Null and NaN values are
    skipped; the sum is null when no value is left.
    """
    cents = F.floor(nan_to_null(c) * 100 + F.lit(0.5)).cast("bigint")
    return F.sum(cents) / F.lit(100.0)
