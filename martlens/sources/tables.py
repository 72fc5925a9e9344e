"""Reading and writing stored tables.

A table is either a Parquet file or folder ``<dir>/<name>.parquet`` or, once this
module has written it, a folder ``<dir>/<name>/`` of versions. Each write adds the
next version beside the earlier ones, and readers take the newest version that
was written to its end. A write that fails at any point therefore leaves the
table as it was, and readers of an earlier version are not disturbed. Earlier
versions stay until their owner removes them.

Reads always apply the declared schema's column names and order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from martlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES, check_required, raw_schema


def table_path(directory: str, name: str) -> str:
    return f"{directory.rstrip('/')}/{name}.parquet"


def find_folders(spark: SparkSession, pattern: str) -> list[tuple[str, bool]]:
    """The folders that match a path pattern, in order of name, and whether each was written to its end."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    found = sorted(f.getPath().toString() for f in files.globStatus(path) or ())
    marker = lambda folder: spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return [(folder, files.exists(marker(folder))) for folder in found]


def _versions(spark: SparkSession, directory: str, name: str) -> list[tuple[str, bool]]:
    return find_folders(spark, f"{directory.rstrip('/')}/{name}/version-*")


def stored_path(spark: SparkSession, directory: str, name: str) -> str:
    """Where the table's rows lie: its newest complete version, else ``<name>.parquet``."""
    complete = [path for path, done in _versions(spark, directory, name) if done]
    return complete[-1] if complete else table_path(directory, name)


def is_stored(spark: SparkSession, directory: str, name: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(stored_path(spark, directory, name))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path)


def require_tables(spark: SparkSession, directory: str, names: Iterable[str]) -> None:
    """Raise ``FileNotFoundError`` when a table is not stored in ``directory``."""
    missing = [name for name in names if not is_stored(spark, directory, name)]
    if missing:
        raise FileNotFoundError(f"tables not stored in {directory}: {', '.join(missing)}")


def read_table(
    spark: SparkSession, directory: str, name: str, columns: Iterable[str] | str | None = None
) -> DataFrame:
    """Scan one stored table, projected to ``columns`` when given.

    Raw tables are cast to their declared types by name, so a file whose
    physical types differ (say, ``INT64`` for ``order_item_id``) still yields
    the declared schema. The projection reaches the Parquet reader as its
    ``ReadSchema``.
    """
    df = spark.read.parquet(stored_path(spark, directory, name))
    if name in RAW_SCHEMAS:
        check_required(name, df.columns)
        types = {f.name: f.dataType for f in raw_schema(name)}
        wanted = list(types) if columns is None else df.columns if columns == "*" else list(columns)
        return df.select(
            *[df[f"`{c}`"].cast(types[c]).alias(c) if c in types else df[f"`{c}`"] for c in wanted]
        )
    return df.select(*columns) if columns is not None else df


def load_tables(
    spark: SparkSession, directory: str, names: Iterable[str] = RAW_TABLES
) -> dict[str, DataFrame]:
    """Lazy scans of several stored tables, keyed by table name."""
    return {n: read_table(spark, directory, n) for n in names}


def write_table(df: DataFrame, directory: str, name: str, partition_by: Iterable[str] = ()) -> str:
    """Replace a stored table with ``df``: write its next version and return that version's path."""
    versions = _versions(df.sparkSession, directory, name)
    last = int(versions[-1][0].rsplit("-", 1)[1]) if versions else 0
    path = f"{directory.rstrip('/')}/{name}/version-{last + 1:08d}"
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
    return path


def replace_partitions(df: DataFrame, path: str, partition_by: Iterable[str]) -> None:
    """Replace the partitions that ``df`` has rows for; files of all others stay untouched.

    New files are moved in only after all of them are written, so a failing
    ``df`` changes nothing.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)
