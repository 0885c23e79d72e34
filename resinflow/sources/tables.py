"""Reading the raw Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Filters and projections applied later are pushed into the Parquet scan.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
