"""Batch ingest of the raw marketplace tables into a table store.

Each table named in the manifest is read from its file with the declared
schema, checked for the columns the pipeline needs, and stored under the
store folder, replacing that table's earlier version; values are stored as
read (no trimming, parsing, deduplication or filtering). A table whose file is
absent is skipped and its earlier stored version, if any, stays. Because every
table is replaced whole, a rerun after a stop at any point leaves the same
store as one clean run. ``reload`` goes on past faulty files as well: it keeps
the stored version of their tables and reports what is wrong with them.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from martlens.sources.csv import read_csv
from martlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES, check_required, raw_schema
from martlens.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

REPORT_SCHEMA = "table string, status string, rows bigint"

# Tables whose exports carry free text with line breaks inside quoted values.
MULTILINE_CSV_TABLES = frozenset({"order_reviews"})


def default_manifest(fmt: str = "parquet") -> dict[str, str]:
    """Table name -> file name under the source folder."""
    return {t: f"{t}.{fmt}" for t in RAW_TABLES}


def read_source(spark: SparkSession, path: str, table: str, fmt: str) -> DataFrame:
    """Read one raw file with its table's declared schema; columns beyond it are kept."""
    if fmt == "csv":
        df = read_csv(spark, path, raw_schema(table), multiline=table in MULTILINE_CSV_TABLES)
    else:
        df = spark.read.parquet(path)
        check_required(table, df.columns)
        types = {f.name: f.dataType for f in raw_schema(table)}
        extra = [df[f"`{c}`"] for c in df.columns if c not in types]
        df = df.select(*[df[c].cast(types[c]).alias(c) for c in types if c in df.columns], *extra)
    check_required(table, df.columns)
    return df


def _is_missing(err: AnalysisException) -> bool:
    return (err.getCondition() or "") == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def _store(df: DataFrame, store_dir: str, table: str) -> int:
    """Replace one stored table; returns its number of rows."""
    seen = Observation(f"ingest_{table}")
    write_table(df.observe(seen, F.count(F.lit(1)).alias("rows")), store_dir, table)
    return seen.get["rows"]


def ingest(
    spark: SparkSession,
    source_dir: str,
    store_dir: str,
    manifest: Mapping[str, str] | None = None,
    fmt: str = "parquet",
    tables: Iterable[str] | None = None,
) -> DataFrame:
    """Load the manifest's tables into ``store_dir``; report (table, status, rows).

    ``tables`` restricts the run to some tables (all by default); the report
    always lists the tables of the run in manifest order.
    """
    manifest = dict(manifest or default_manifest(fmt))
    wanted = list(tables) if tables is not None else list(manifest)
    report = []
    for table in wanted:
        if table not in RAW_SCHEMAS:
            raise ValueError(f"unknown raw table {table!r}")
        path = f"{source_dir.rstrip('/')}/{manifest[table]}"
        try:
            df = read_source(spark, path, table, fmt)
        except AnalysisException as err:
            if not _is_missing(err):
                raise
            log.warning("skip %s: %s not found", table, path)
            report.append((table, "skipped", None))
            continue
        rows = _store(df, store_dir, table)
        log.info("loaded %s: %d rows", table, rows)
        report.append((table, "loaded", rows))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def reload(
    spark: SparkSession, source_dir: str, store_dir: str, manifest: Mapping[str, str] | None = None, fmt: str = "csv"
) -> DataFrame:
    """Load a delivery over the stored tables; a faulty or missing file leaves its table as it is.

    Returns table, status ('replaced' or 'kept'), rows (of the table as it is now
    stored, null without one) and reason (why the file was rejected).
    """
    report = []
    for table, name in dict(manifest or default_manifest(fmt)).items():
        try:
            df = read_source(spark, f"{source_dir.rstrip('/')}/{name}", table, fmt)
            report.append((table, "replaced", _store(df, store_dir, table), None))
        except (PySparkException, Py4JJavaError, ValueError) as err:
            reason = _reason(err)
            log.warning("kept %s: %s", table, reason)
            report.append((table, "kept", _stored_rows(spark, store_dir, table), reason))
    return spark.createDataFrame(report, REPORT_SCHEMA + ", reason string")


def _reason(err: Exception) -> str:
    """The innermost cause that an error names, else its first line."""
    lines = [line.strip() for line in str(err).splitlines() if line.strip()]
    causes = [line.removeprefix("Caused by: ") for line in lines if line.startswith("Caused by: ")]
    return (causes or lines)[-1 if causes else 0]


def _stored_rows(spark: SparkSession, store_dir: str, table: str) -> int | None:
    try:
        return read_table(spark, store_dir, table).count()
    except AnalysisException as err:
        if not _is_missing(err):
            raise
        return None


def profile_columns(df: DataFrame) -> DataFrame:
    """How full and how varied each column is: column, rows, filled and distinct_values.

    Every value becomes a row of (column, text), which is counted per value and
    then per column, so one shuffle serves all columns and a frequent value is
    combined before it. Negative zero equals zero, and NaN is one value.
    """
    texts = []
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (FloatType, DoubleType)):
            value = value + F.lit(0.0)
        texts.append(F.struct(F.lit(field.name).alias("column"), value.cast("string").alias("value")))
    values = df.select(F.explode(F.array(*texts)).alias("cell")).groupBy("cell.column", "cell.value")
    filled = F.col("value").isNotNull()
    return values.agg(F.count(F.lit(1)).alias("n")).groupBy("column").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("filled"),
        F.count_if(filled).alias("distinct_values"),
    )
