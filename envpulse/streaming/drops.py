"""NDJSON drops as a stream: one file per drop, read in arrival order."""

from __future__ import annotations

import time
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpulse.config import configure
from envpulse.operators.events import read_flat_events
from envpulse.operators.sessions import valid_events, with_session_key

#: Lines that one written file of a drop holds at most.
LINES_PER_FILE = 1_000_000


def read_drop_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 50) -> DataFrame:
    """Lines of the drop files landing in ``folder``: ``(drop_file, text)``.

    Spark's file source takes new files oldest first (by modification
    time), ``max_files_per_trigger`` at a time; each file is a drop, named
    by its file name.  Lines of a drop carry no line number.
    """
    configure(spark)
    return (spark.readStream.schema("value string")
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .text(folder)
            .select(F.col("_metadata.file_name").alias("drop_file"), F.col("value").alias("text")))


def write_drops(lines: DataFrame, folder: str) -> int:
    """Write drop lines ``(drop_file, line_no, text, arrived_at)`` as text, a folder ``drop_file=<name>`` for each drop.

    Streams take files by their time, so the new files' times are set in the
    order in which the drops arrived, those of one moment by name.  They lie one
    millisecond apart: a stream passes over files much older than its newest.
    A long drop becomes several files, so that no task writes all of it.
    Returns the number of new files.
    """
    spark, part = lines.sparkSession, F.floor(F.col("line_no") / LINES_PER_FILE)
    arrived = lines.groupBy("drop_file").agg(F.min("arrived_at").alias("at")).orderBy("at", "drop_file").select("drop_file").collect()
    rank = {row[0]: k for k, row in enumerate(arrived)}
    earlier = set(_written_files(spark, folder))
    (lines.withColumn("part", part).repartition("drop_file", "part").sortWithinPartitions("drop_file", "part", "line_no")
     .select("drop_file", "text").write.mode("append").partitionBy("drop_file").text(folder))
    written = [path for path in _written_files(spark, folder) if path not in earlier]
    name = lambda path: unquote(path.rsplit("/", 2)[1].removeprefix("drop_file="))
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    files = path_of(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    start = int(time.time() * 1000)
    for k, path in enumerate(sorted(written, key=lambda path: (rank[name(path)], path))):
        files.setTimes(path_of(path), start + k, -1)
    return len(written)


def _written_files(spark: SparkSession, folder: str) -> list[str]:
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/drop_file=*/part-*")
    return [s.getPath().toString() for s in pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []]


def read_written_drops(spark: SparkSession, folder: str, max_files_per_trigger: int = 50) -> DataFrame:
    """The drops of :func:`write_drops` as a stream of ``(drop_file, text)``."""
    configure(spark)
    return (spark.readStream.schema("value string, drop_file string").option("maxFilesPerTrigger", max_files_per_trigger)
            .text(folder).select("drop_file", F.col("value").alias("text")))


def stream_sessions(lines: DataFrame) -> DataFrame:
    """Valid keyed events of a drop-line stream: event_hash, event_time, env_name, user_id."""
    keyed = with_session_key(valid_events(read_flat_events(lines)))
    return keyed.select("event_hash", F.col("day").cast("timestamp").alias("event_time"),
                        "env_name", "user_id", "source_file", "packages", "drop_file")
