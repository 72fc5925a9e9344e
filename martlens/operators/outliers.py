"""Price fences, the price-quantile flag and the anomaly report.

Thresholds are computed once as exact (or, on request, sketch-based)
quantiles and enter the row-level plan as literals: no join back and no
cross join against a one-row aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.functions import null_as_zero
from martlens.operators.quantiles import DEFAULT_ACCURACY, approx_quantiles, exact_quantiles

ANOMALY_FEATURES: tuple[str, ...] = ("price", "freight_value", "revenue")

ANOMALY_REPORT_COLUMNS: tuple[str, ...] = (
    "order_id", "order_date", "price", "freight_value", "revenue", "customer_state",
    "product_category_name_english", "iqr_price_flag", "iso_anomaly",
)


@dataclass(frozen=True)
class Fences:
    """Quartile fences ``[q1 - k*iqr, q3 + k*iqr]`` of a column."""

    q1: float | None
    q3: float | None
    k: float

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None else self.q3 - self.q1

    @property
    def lower(self) -> float | None:
        return None if self.q1 is None else self.q1 - self.k * self.iqr

    @property
    def upper(self) -> float | None:
        return None if self.q1 is None else self.q3 + self.k * self.iqr

    def outside(self, col: str | Column) -> Column:
        """True strictly outside the fences; never null (null values give false)."""
        if self.q1 is None:
            return F.lit(False)
        c = F.col(col) if isinstance(col, str) else col
        return F.coalesce((c < F.lit(self.lower)) | (c > F.lit(self.upper)), F.lit(False))


def iqr_fences(df: DataFrame, col: str = "price", k: float = 4.5) -> Fences:
    """Exact, interpolated quartile fences of ``col``."""
    (q1, q3), _n = exact_quantiles(df, col, [0.25, 0.75])
    return Fences(q1, q3, k)


def approx_iqr_fences(
    df: DataFrame, col: str = "price", k: float = 4.5, accuracy: int = DEFAULT_ACCURACY
) -> Fences:
    """Quartile fences from a bounded-rank-error sketch (rank error <= n / accuracy)."""
    q1, q3 = approx_quantiles(df, col, [0.25, 0.75], accuracy)
    return Fences(q1, q3, k)


def iqr_flag(df: DataFrame, col: str = "price", k: float = 4.5, name: str = "iqr_price_flag") -> DataFrame:
    """Add ``name``: ``col`` strictly outside its exact ``k``-IQR quartile fences."""
    return df.withColumn(name, iqr_fences(df, col, k).outside(col))


def quantile_threshold(df: DataFrame, col: str = "price", q: float = 0.999) -> float | None:
    """Exact, interpolated ``q`` quantile of ``col``."""
    (value,), _n = exact_quantiles(df, col, [q])
    return value


def above(col: str, threshold: float | None) -> Column:
    """True strictly above ``threshold``; never null."""
    if threshold is None:
        return F.lit(False)
    return F.coalesce(F.col(col) > F.lit(threshold), F.lit(False))


def anomaly_features(fact: DataFrame, keep: tuple[str, ...] = ("order_id", "order_item_id")) -> DataFrame:
    """The unscaled model features, null and NaN as 0, beside the ``keep`` columns."""
    return fact.select(*keep, *[null_as_zero(c).alias(c) for c in ANOMALY_FEATURES])


def combine_flags(flagged: DataFrame, flags=("iqr_price_flag", "iso_anomaly")) -> DataFrame:
    """Add ``is_anomaly``: any of the (never null) detector flags."""
    cond = F.lit(False)
    for f in flags:
        cond = cond | F.coalesce(F.col(f), F.lit(False))
    return flagged.withColumn("is_anomaly", cond)


def anomaly_rows(flagged: DataFrame) -> DataFrame:
    """Rows flagged by either detector, with the report columns; repeats kept."""
    return combine_flags(flagged).where(F.col("is_anomaly")).select(*ANOMALY_REPORT_COLUMNS)
