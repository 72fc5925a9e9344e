"""Small helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martlens.session import work_path


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared work folder and read it back.

    This cuts the lineage (a lost executor costs no recomputation), prunes
    columns on every later read and gives Spark the table's true size, so that
    it broadcasts the table only below the session's broadcast threshold.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
