"""NDJSON drop files of flat events (one file per drop)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpulse.config import configure
from envpulse.sources.log_tree import number_lines


def read_drop_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Physical lines of NDJSON drops as ``(drop_file, line_no, text)``.

    ``drop_file`` is the file name; ``line_no`` the 1-based physical line,
    blank lines included.  Parse them with
    :func:`envpulse.operators.events.read_flat_events`.
    """
    configure(spark)
    raw = spark.read.text(paths)
    lines = raw.select(F.col("_metadata.file_path").alias("file_uri"),
                       F.col("_metadata.file_name").alias("drop_file"),
                       F.col("_metadata.file_block_start").alias("block_start"),
                       F.monotonically_increasing_id().alias("row_id"),
                       F.col("value").alias("text"))
    return number_lines(lines, "file_uri", raw).select("drop_file", "line_no", "text")
