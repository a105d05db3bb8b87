"""The dump stage: a log tree flattened to NDJSON flat events, with scan counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpulse.operators.events import BAD, BLANK, EVENT, classify_lines, flatten_log_events
from envpulse.schemas import FLAT_EVENT
from envpulse.sources.log_tree import LogTree


def write_events(events: DataFrame, path: str) -> None:
    """Write flat events as NDJSON: keys sorted, nulls explicit.

    Each dump is a numbered folder below ``path``.  Readers take the newest
    complete one, so a new dump replaces the earlier without deleting it.
    """
    number = max([0, *_dumps(events.sparkSession, path)]) + 1
    (events.select(*sorted(FLAT_EVENT.fieldNames()))
     .write.mode("errorifexists").option("ignoreNullFields", False).json(f"{path}/dump-{number:06d}"))


def _dumps(spark: SparkSession, path: str, complete: bool = False) -> list[int]:
    """Numbers of the dumps below ``path``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/dump-*" + "/_SUCCESS" * complete)
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    names = [(f.getPath().getParent() if complete else f.getPath()).getName() for f in found]
    return [int(name.removeprefix("dump-")) for name in names]


def latest_dump(spark: SparkSession, path: str) -> str:
    """The folder of the newest complete dump below ``path``."""
    numbers = _dumps(spark, path, complete=True)
    if not numbers:
        raise FileNotFoundError(f"no dump below {path}")
    return f"{path}/dump-{max(numbers):06d}"


def read_written_events(spark, path: str) -> DataFrame:
    """Read a dump back with the flat-event schema."""
    return spark.read.schema(FLAT_EVENT).json(latest_dump(spark, path)).select(*FLAT_EVENT.fieldNames())


def dump_log_tree(tree: LogTree, path: str | None = None, max_files: int = 0) -> DataFrame:
    """Flat events of the (optionally capped) tree; written to ``path`` when given."""
    events = flatten_log_events(tree.first_files(max_files).scan())
    if path is not None:
        write_events(events, path)
    return events


def scan_stats(tree: LogTree, max_files: int = 0) -> DataFrame:
    """One row: files scanned (empty ones included), events and bad lines.

    Blank lines count nowhere.  One pass over the lines gives both counts.
    """
    tree = tree.first_files(max_files)
    kinds = (classify_lines(tree.scan(), "value")
             .agg(F.count_if(F.col("line_kind") == EVENT).alias("events"),
                  F.count_if(F.col("line_kind") == BAD).alias("bad_lines")))
    files = tree.files().agg(F.count(F.lit(1)).alias("files"))
    return files.crossJoin(kinds).select("files", "events", "bad_lines")


def file_quality_report(tree: LogTree) -> DataFrame:
    """Per scanned file: physical, blank, malformed and parsed line counts."""
    per_file = (classify_lines(tree.scan(), "value")
                .groupBy("source_file")
                .agg(F.count(F.lit(1)).alias("n_lines"),
                     F.count_if(F.col("line_kind") == BLANK).alias("blank_lines"),
                     F.count_if(F.col("line_kind") == BAD).alias("bad_lines"),
                     F.count_if(F.col("line_kind") == EVENT).alias("events")))
    zero = F.lit(0).cast("long")
    return (tree.files().join(per_file, "source_file", "left")
            .select("source_file", "env_name", "path_user",
                    *[F.coalesce(c, zero).alias(c) for c in ("n_lines", "blank_lines", "bad_lines", "events")]))
