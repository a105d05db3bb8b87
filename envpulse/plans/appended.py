"""Ingest a log tree again and again, reading only the lines added since."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from envpulse.operators.events import flatten_log_events
from envpulse.operators.packages import Allowlist
from envpulse.plans.ingest import UploadResult, upload_events
from envpulse.sources.log_tree import LogTree
from envpulse.sources.monthly import MonthlyTable
from envpulse.sources.store import Store

#: Up to so many files, their progress is sent to the lines.
FILES_BROADCAST_LIMIT = 1_000_000
PROGRESS = StructType().add("path", StringType()).add("n_lines", LongType())


def ingest_appended_lines(store: Store, tree: LogTree, allowlist: Allowlist, progress_path: str,
                          run_at: dt.datetime | None = None) -> tuple[int, UploadResult]:
    """Ingest the lines that no earlier run has seen; returns their number and the upload.

    ``progress_path`` remembers how many lines of each file are done.  It is
    written after the upload: a run that was stopped reads its lines again, which
    adds nothing twice.  Lines that come in during a run wait for the next, and a
    file that became shorter is read from its start.
    """
    progress = MonthlyTable(store.spark, progress_path, PROGRESS)
    now = tree.line_counts().select("path", "n_lines")
    before = progress.read().withColumnRenamed("n_lines", "done")
    done = F.when(F.col("done") <= F.col("n_lines"), F.col("done")).otherwise(F.lit(0))
    spans = now.join(before, "path", "left").withColumn("done", done).checkpoint()
    grown = spans.where("n_lines > done")
    n_files, read = grown.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("n_lines") - F.col("done")), F.lit(0))).first()
    # The lines stay where they are, however unequal their files.
    spans_of = F.broadcast(grown) if n_files <= FILES_BROADCAST_LIMIT else grown
    lines = tree.lines.join(spans_of, "path").where(F.col("line_no").between(F.col("done") + 1, F.col("n_lines"))).select(*tree.lines.columns)
    events = flatten_log_events(LogTree(tree.listing, lines, tree.root).scan())
    upload = upload_events(store, events, ["source_file", "source_line"], allowlist, tree.root, run_at)
    progress.replace(spans.select("path", "n_lines", F.lit("all").alias("month")))
    return int(read), upload
