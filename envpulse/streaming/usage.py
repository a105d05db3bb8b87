"""Daily sessions and unique users per environment, kept current as drops arrive.

Sessions are deduplicated by key in keyed state, then counted per (day,
env).  Within one day and environment every user has exactly one session
key, so distinct users equal distinct sessions and the second distinct
count comes for free.  Late events update old days; a restart resumes from
the checkpoint without double counting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from envpulse.streaming.drops import stream_sessions


def stream_usage_daily(lines: DataFrame) -> DataFrame:
    """Running (period_start, env_name, sessions, unique_users) of a drop-line stream."""
    sessions = stream_sessions(lines).select("event_hash", "event_time", "env_name").dropDuplicates(["event_hash"])
    return (sessions.groupBy(F.to_date("event_time").alias("period_start"), "env_name")
            .agg(F.count(F.lit(1)).alias("sessions"))
            .withColumn("unique_users", F.col("sessions")))


def write_usage(usage: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Keep the full current rollup below ``path``, one complete snapshot per batch.

    Each batch writes ``<path>/snapshot-<batch id>-<random>``; nothing is
    overwritten or deleted, and a replayed batch simply writes another
    snapshot.  :func:`read_latest_usage` reads the newest finished one.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{path}/snapshot-{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    return (usage.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(publish).trigger(availableNow=True).start())


def read_latest_usage(spark: SparkSession, path: str) -> DataFrame:
    """The newest finished snapshot written by :func:`write_usage`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    finished = sorted(st.getPath().toString() for st in fs.listStatus(jvm_path)
                      if st.getPath().getName().startswith("snapshot-")
                      and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))
    if not finished:
        raise FileNotFoundError(f"no finished usage snapshot below {path}")
    return spark.read.parquet(finished[-1])
