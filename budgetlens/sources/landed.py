"""Read landed parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from budgetlens import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with the declared schema of ``name``."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_ad_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ad_rows")
