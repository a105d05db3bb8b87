"""Environment spec files (``- [channel::]name[constraint]`` lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_spec_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Spec lines of text files as ``(spec_file, line_no, text)``.

    A missing file raises.  Line numbers are physical and 1-based.
    """
    from envpulse.sources.log_tree import number_lines

    raw = spark.read.text(paths)
    lines = raw.select(F.col("_metadata.file_path").alias("file_uri"),
                       F.col("_metadata.file_block_start").alias("block_start"),
                       F.monotonically_increasing_id().alias("row_id"),
                       F.col("value").alias("text"))
    numbered = number_lines(lines, "file_uri", raw)
    return numbered.select(F.col("file_uri").alias("spec_file"), "line_no", "text")
