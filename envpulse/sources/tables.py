"""Reading the input tables of a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from envpulse.config import configure
from envpulse.schemas import INPUT_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema (nothing is inferred)."""
    configure(spark)
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(folder, name))
