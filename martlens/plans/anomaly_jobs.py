"""Jobs that flag unusual order items and report on them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.operators import isolation_forest as forest_ops
from martlens.operators import outliers as outlier_ops
from martlens.operators import reports as report_ops
from martlens.plans.common import FACT_ROWS_CTE, sql_interpolated_quantile
from martlens.plans.fact_jobs import clean_fact
from martlens.session import cut_lineage, work_path
from martlens.sources.csv import export_csv
from martlens.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

# ------------------------------------------------------------------ the price fence

FENCES_CTE = (
    FACT_ROWS_CTE
    + f""",
quartiles AS (
    SELECT {sql_interpolated_quantile(0.25)} AS q1, {sql_interpolated_quantile(0.75)} AS q3
),
fences AS (
    SELECT q1, q3, q3 - q1 AS iqr, q1 - 4.5 * (q3 - q1) AS lower, q3 + 4.5 * (q3 - q1) AS upper
    FROM quartiles
),
flagged AS (
    SELECT fact.*, coalesce(fact.price < fences.lower OR fact.price > fences.upper, false)
               AS iqr_price_flag
    FROM fact, fences
)"""
)

IQR_FENCES_SQL = (
    FENCES_CTE
    + """
SELECT q1, q3, iqr, lower, upper,
       (SELECT count(*) FROM flagged WHERE iqr_price_flag) AS flagged_rows,
       (SELECT count(*) FROM fact) AS total_rows
FROM fences
"""
)
IQR_PRICE_FLAG_SQL = FENCES_CTE + "\nSELECT order_id, order_item_id, price, iqr_price_flag FROM flagged\n"
ANOMALY_ROWS_FENCE_ONLY_SQL = (
    FENCES_CTE
    + """
SELECT order_id, order_date, price, freight_value, revenue, customer_state,
       product_category_name_english, iqr_price_flag, false AS iso_anomaly
FROM flagged WHERE iqr_price_flag
"""
)
ANOMALY_RATE_FENCE_ONLY_SQL = (
    FENCES_CTE
    + """
SELECT count(*) FILTER (WHERE iqr_price_flag) AS flagged_rows, count(*) AS total_rows,
       CASE WHEN count(*) > 0
            THEN count(*) FILTER (WHERE iqr_price_flag) / count(*) * 100 END AS pct
FROM flagged
"""
)
ANOMALIES_BY_CATEGORY_SQL = (
    FENCES_CTE
    + """
SELECT product_category_name_english, count(*) AS count FROM flagged
WHERE iqr_price_flag AND product_category_name_english IS NOT NULL
GROUP BY product_category_name_english
"""
)
ANOMALY_STATES_SQL = (
    FENCES_CTE
    + """
SELECT DISTINCT customer_state FROM flagged
WHERE iqr_price_flag AND customer_state IS NOT NULL ORDER BY customer_state
"""
)
TOP_ANOMALY_CATEGORIES_BY_STATE_SQL = (
    FENCES_CTE
    + """,
counted AS (
    SELECT 'ALL' AS state, product_category_name_english, count(*) AS count FROM flagged
    WHERE iqr_price_flag AND product_category_name_english IS NOT NULL
    GROUP BY product_category_name_english
    UNION ALL
    SELECT customer_state, product_category_name_english, count(*) FROM flagged
    WHERE iqr_price_flag AND product_category_name_english IS NOT NULL
      AND customer_state IS NOT NULL
    GROUP BY customer_state, product_category_name_english
),
ranked AS (
    SELECT state, CAST(row_number() OVER (PARTITION BY state
               ORDER BY count DESC, product_category_name_english) AS INT) AS rank,
           product_category_name_english, count
    FROM counted
)
SELECT * FROM ranked WHERE rank <= 10
"""
)
ANOMALY_FEATURES_SQL = (
    FACT_ROWS_CTE
    + """
SELECT order_id, order_item_id, coalesce(price, 0.0) AS price,
       coalesce(freight_value, 0.0) AS freight_value, coalesce(revenue, 0.0) AS revenue
FROM fact
"""
)


def _fence_report(prices: DataFrame, fences: outlier_ops.Fences, columns: tuple[str, ...]) -> DataFrame:
    """One row with the fence values and flag counts (computed now)."""
    counted = prices.agg(
        F.count_if(fences.outside("price")).alias("flagged_rows"), F.count(F.lit(1)).alias("total_rows")
    ).first()
    values = {
        "q1": fences.q1, "q3": fences.q3, "iqr": fences.iqr, "lower": fences.lower,
        "upper": fences.upper, "flagged_rows": counted["flagged_rows"], "total_rows": counted["total_rows"],
    }
    types = {c: ("bigint" if c.endswith("_rows") else "double") for c in columns}
    return prices.sparkSession.createDataFrame(
        [tuple(values[c] for c in columns)], ", ".join(f"{c} {types[c]}" for c in columns)
    )


def iqr_fences(spark: SparkSession, source_dir: str, k: float = 4.5) -> DataFrame:
    """Exact quartiles of price, the fences and the rows outside them."""
    prices = clean_fact(spark, source_dir).select("price").persist()
    try:
        fences = outlier_ops.iqr_fences(prices, "price", k)
        return _fence_report(prices, fences, ("q1", "q3", "iqr", "lower", "upper", "flagged_rows", "total_rows"))
    finally:
        prices.unpersist()


def approx_iqr_fences(spark: SparkSession, source_dir: str, k: float = 4.5) -> DataFrame:
    """Sketch-based quartile fences (rank error <= 0.0001 n) and the rows outside them."""
    prices = clean_fact(spark, source_dir).select("price").persist()
    try:
        fences = outlier_ops.approx_iqr_fences(prices, "price", k)
        return _fence_report(prices, fences, ("q1", "q3", "lower", "upper", "flagged_rows"))
    finally:
        prices.unpersist()


def _fenced(spark: SparkSession, source_dir: str, k: float = 4.5) -> DataFrame:
    """Fact rows with ``iqr_price_flag``; only prices are persisted for the quartile passes."""
    fact = clean_fact(spark, source_dir)
    prices = fact.select("price").persist()
    try:
        fences = outlier_ops.iqr_fences(prices, "price", k)
    finally:
        prices.unpersist()
    return fact.withColumn("iqr_price_flag", fences.outside("price"))


def iqr_price_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact row with its price-fence flag."""
    return _fenced(spark, source_dir).select("order_id", "order_item_id", "price", "iqr_price_flag")


def _fence_only_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return outlier_ops.anomaly_rows(_fenced(spark, source_dir).withColumn("iso_anomaly", F.lit(False)))


def anomaly_rows_fence_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """The anomaly report with the forest flag off, exported as headed CSV and reread."""
    rows = _fence_only_anomalies(spark, source_dir)
    path = export_csv(rows, work_path(spark, "anomalies_fence_only"))
    from martlens.sources.csv import read_csv

    return read_csv(spark, path, ANOMALY_REPORT_SCHEMA)


def anomaly_rate_fence_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fence-flagged rows out of all fact rows, as a percentage."""
    return report_ops.flag_rate(_fenced(spark, source_dir), F.col("iqr_price_flag"))


def anomalies_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fence-flagged rows per English category."""
    return report_ops.anomalies_by_category(_fence_only_anomalies(spark, source_dir))


def anomaly_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted buyer states with at least one fence-flagged row."""
    return report_ops.anomaly_states(_fence_only_anomalies(spark, source_dir))


def top_anomaly_categories_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten English categories by fence-flagged rows, per state and for ALL."""
    return report_ops.top_categories_by_state(_fence_only_anomalies(spark, source_dir))


def anomaly_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three forest features of every fact row (null and NaN as 0)."""
    return outlier_ops.anomaly_features(clean_fact(spark, source_dir))


# ------------------------------------------------------------------ the isolation forest

ANOMALY_REPORT_SCHEMA = (
    "order_id string, order_date date, price double, freight_value double, revenue double, "
    "customer_state string, product_category_name_english string, iqr_price_flag boolean, "
    "iso_anomaly boolean"
)


ITEM_KEY = ("order_id", "order_item_id")
# The report's columns that are copied from the fact row.
ANOMALY_REPORT_SOURCES = tuple(
    c for c in outlier_ops.ANOMALY_REPORT_COLUMNS if c not in ("iqr_price_flag", "iso_anomaly")
)


def fit_isolation_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The forest's node table: 100 trees grown on 256-row samples, seed 42."""
    features = cut_lineage(outlier_ops.anomaly_features(clean_fact(spark, source_dir), keep=ITEM_KEY))
    return forest_ops.grow_forest(features, outlier_ops.ANOMALY_FEATURES, keys=ITEM_KEY)


@dataclass(frozen=True)
class Detector:
    """Both detectors as fitted on some fact rows: price fences, forest and the forest's cut-off score."""

    fences: outlier_ops.Fences
    nodes: pd.DataFrame  # the forest's node table
    cutoff: float | None

    def score(self, rows: DataFrame) -> DataFrame:
        model = forest_ops.IsolationForestModel.from_nodes(self.nodes, outlier_ops.ANOMALY_FEATURES)
        return forest_ops.score_rows(rows, model)

    def flag(self, scored: DataFrame) -> DataFrame:
        """Add ``iqr_price_flag`` and ``iso_anomaly`` to scored rows; never null."""
        return scored.withColumns(
            {
                "iqr_price_flag": self.fences.outside("price"),
                "iso_anomaly": outlier_ops.above("anomaly_score", self.cutoff),
            }
        )

    def save(self, spark: SparkSession, store_dir: str) -> None:
        """Store the detector as two small tables."""
        limits = [(self.fences.q1, self.fences.q3, self.fences.k, self.cutoff)]
        write_table(spark.createDataFrame(self.nodes, forest_ops.NODE_SCHEMA).coalesce(1), store_dir, "anomaly_forest")
        write_table(
            spark.createDataFrame(limits, "q1 double, q3 double, k double, cutoff double").coalesce(1),
            store_dir, "anomaly_limits",
        )

    @classmethod
    def load(cls, spark: SparkSession, store_dir: str) -> Detector:
        q1, q3, k, cutoff = read_table(spark, store_dir, "anomaly_limits").first()
        return cls(outlier_ops.Fences(q1, q3, k), read_table(spark, store_dir, "anomaly_forest").toPandas(), cutoff)


def fit_detector(fact: DataFrame, keep: Sequence[str] = ITEM_KEY, k: float = 4.5) -> tuple[Detector, DataFrame]:
    """Fit both detectors on ``fact``; returns them and the fact rows with their scores (stored)."""
    columns = list(dict.fromkeys([*keep, *ITEM_KEY, *outlier_ops.ANOMALY_FEATURES]))
    base = fact.select(*columns).persist()
    try:
        fences = outlier_ops.iqr_fences(base, "price", k)
        features = outlier_ops.anomaly_features(base, keep=ITEM_KEY)
        nodes = forest_ops.grow_forest(features, outlier_ops.ANOMALY_FEATURES, keys=ITEM_KEY).toPandas()
        scored = cut_lineage(Detector(fences, nodes, None).score(base))
    finally:
        base.unpersist()
    return Detector(fences, nodes, forest_ops.score_cutoff(scored)), scored


def isolation_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Anomaly score of every fact row and the flag on the most isolated 1%."""
    detector, scored = fit_detector(clean_fact(spark, source_dir))
    return detector.flag(scored).select("order_id", "order_item_id", "anomaly_score", "iso_anomaly")


@dataclass
class AnomalyRun:
    """Flags of every fact row, the report rows and the flagged share."""

    flagged: DataFrame  # every fact row with iqr_price_flag, anomaly_score, iso_anomaly
    anomalies: DataFrame  # the report rows
    flagged_rows: int
    total_rows: int
    csv_path: str | None

    @property
    def pct(self) -> float | None:
        return self.flagged_rows / self.total_rows * 100 if self.total_rows else None


def run_detection(fact: DataFrame, csv_dir: str | None = None, k: float = 4.5) -> AnomalyRun:
    """Fence and forest flags on ``fact``, the report rows and their CSV export.

    Both detectors are fitted on, and applied to, the whole fact table. Flags
    are added as columns of the scored rows: no join back to the fact table.
    """
    detector, scored = fit_detector(fact, ANOMALY_REPORT_SOURCES, k)
    flagged = detector.flag(scored)
    anomalies = outlier_ops.anomaly_rows(flagged)
    rate = report_ops.flag_rate(flagged, F.col("iqr_price_flag") | F.col("iso_anomaly")).first()
    csv_path = export_csv(anomalies, csv_dir) if csv_dir else None
    run = AnomalyRun(flagged, anomalies, rate["flagged_rows"], rate["total_rows"], csv_path)
    log.info("anomalies: %d / %d rows (%s%%)", run.flagged_rows, run.total_rows, run.pct)
    return run


def detect_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows flagged by the price fence or the isolation forest (exported as CSV)."""
    return run_detection(clean_fact(spark, source_dir), work_path(spark, "anomalies")).anomalies


def anomaly_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows flagged by either detector out of all fact rows, as a percentage."""
    run = run_detection(clean_fact(spark, source_dir))
    return spark.createDataFrame(
        [(run.flagged_rows, run.total_rows, run.pct)], "flagged_rows bigint, total_rows bigint, pct double"
    )


def top_anomaly_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten English categories by anomaly rows (both detectors), per state and for ALL."""
    return report_ops.top_categories_by_state(run_detection(clean_fact(spark, source_dir)).anomalies)
