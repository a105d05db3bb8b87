"""Named streaming jobs over a folder of tables.

Each writes the drops of ``dump_lines`` to a fresh folder in the shared work
folder, runs a streaming job over them until all are consumed, in a few
micro-batches, and returns what its sink holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from envpulse.config import new_work_dir
from envpulse.plans import jobs
from envpulse.sources.tables import read_table
from envpulse.streaming.dedupe import dedupe_stream, write_sessions
from envpulse.streaming.drops import read_written_drops, write_drops
from envpulse.streaming.ingest import ingest_stream
from envpulse.streaming.usage import read_latest_usage, stream_usage_daily, write_usage

#: A micro-batch takes seconds however small it is, as it saves the state of every partition.  So a
#: backlog of many files is consumed in larger batches, not in more.
FILES_PER_BATCH, MOST_BATCHES = 5, 8
#: Each batch of an ingest is an upload of some tens of Spark jobs.
MOST_UPLOADS = 4
#: Drops of this size have a partition of their own in each shuffle and in the kept state.
BYTES_PER_PARTITION = 64 << 20


def _staged(spark: SparkSession, folder: str, most_batches: int = MOST_BATCHES) -> tuple[str, DataFrame]:
    """A new work folder and the drops as a stream."""
    work = new_work_dir(spark, "stream")
    n_files = write_drops(read_table(spark, folder, "dump_lines"), f"{work}/drops")
    return work, read_written_drops(spark, f"{work}/drops", max(FILES_PER_BATCH, -(-n_files // most_batches)))


def _consume(spark: SparkSession, work: str, start: Callable[[], StreamingQuery]) -> None:
    """Run a stream over the drops of ``work`` to its end, with as many partitions as cores, or more for large drops.

    A stream keeps the number of shuffle partitions that it starts with, and every
    batch saves files for each of them, however few rows they hold.  Small drops
    count with little more than their size, so that tasks get equal shares.
    """
    drops = spark._jvm.org.apache.hadoop.fs.Path(f"{work}/drops")
    size = drops.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(drops).getLength()
    settings = {"spark.sql.shuffle.partitions": max(spark.sparkContext.defaultParallelism, -(-size // BYTES_PER_PARTITION)),
                "spark.sql.files.openCostInBytes": 64 << 10}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        start().awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def ingest_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Session rows the streaming ingest appends to a store over all batches."""
    work, drops = _staged(spark, folder, MOST_UPLOADS)
    store = jobs.fresh_store(spark, folder)
    base = store.sessions()
    allowed = jobs.allowlist(spark, folder)
    _consume(spark, work, lambda: ingest_stream(store, drops, f"{work}/ckpt", allowed))
    return (store.sessions().join(base.select("event_hash"), "event_hash", "left_anti")
            .select(*jobs.SESSION_COLUMNS))


def dedupe_stream_job(spark: SparkSession, folder: str, watermark: str | None = None) -> DataFrame:
    """Each user-day session of the drops, emitted once across batches."""
    work, drops = _staged(spark, folder)
    _consume(spark, work, lambda: write_sessions(dedupe_stream(drops, watermark), f"{work}/sessions", f"{work}/ckpt"))
    return spark.read.parquet(f"{work}/sessions")


def stream_watermarked_dedupe_job(spark: SparkSession, folder: str) -> DataFrame:
    """As dedupe_stream_job with a 30-day watermark: events older than it are dropped."""
    return dedupe_stream_job(spark, folder, watermark="30 days")


def stream_usage_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """The daily rollup after every drop has been consumed."""
    work, drops = _staged(spark, folder)
    _consume(spark, work, lambda: write_usage(stream_usage_daily(drops), f"{work}/usage", f"{work}/ckpt"))
    return read_latest_usage(spark, f"{work}/usage")
