"""Headed CSV files: the dialect of raw exports and of exported results.

Dialect: comma separated, double-quote quoting with doubled quotes inside
values, an unquoted empty field is null and a quoted empty field (``""``) is
the empty string. Leading and trailing spaces are data and are kept in both
directions. Values may hold line breaks (LF or CRLF) inside quotes; such files
must be read with ``multiline=True``, which makes each file one task, so it is
set per table rather than globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Stand-in the reader gives a quoted empty field, so it is not taken for null;
# string columns turn it back into ''.
_QUOTED_EMPTY = "\u0000\u0001quoted-empty\u0001\u0000"

_DIALECT = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read headed CSV with the declared ``schema`` (inferred only when none is given).

    Columns are found by the names in the header, whatever their order. Declared
    columns that the file lacks are left out; columns that are not declared are
    read as text and follow the declared ones.
    """
    reader = spark.read.options(**_DIALECT).option("multiLine", str(multiline).lower()).option("mode", mode)
    reader = reader.option("emptyValue", _QUOTED_EMPTY)
    if schema is None:
        reader = reader.option("inferSchema", "true")
        return restore_empty(reader.csv(path))
    declared = {f.name: f for f in (schema if isinstance(schema, StructType) else StructType.fromDDL(schema))}
    header = spark.read.options(**_DIALECT).option("multiLine", str(multiline).lower()).csv(path).columns
    df = restore_empty(reader.schema(StructType([declared.get(c, StructField(c, StringType())) for c in header])).csv(path))
    return df.select(*(f"`{c}`" for c in [*(c for c in declared if c in header), *(c for c in header if c not in declared)]))


def csv_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Files of this dialect as they land in ``path``; a header other than the schema's names is an error."""
    reader = spark.readStream.options(**_DIALECT).option("multiLine", "true").option("enforceSchema", "false")
    return restore_empty(reader.option("emptyValue", _QUOTED_EMPTY).schema(schema).csv(path))


def restore_empty(df: DataFrame) -> DataFrame:
    """Turn the reader's stand-in for a quoted empty field back into an empty text."""
    return df.select(
        *[
            F.when(F.col(f.name) == F.lit(_QUOTED_EMPTY), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as headed CSV into the folder ``path``, replacing its contents.

    Booleans are written as true or false and nulls as empty fields. The write
    stays parallel (one file per task); ``single_file`` coalesces to one task
    and is meant only for small results.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .options(**_DIALECT)
        .option("quoteAll", "false")
        .csv(path)
    )
    return path
