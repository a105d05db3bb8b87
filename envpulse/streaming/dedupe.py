"""Emit each user-day session once across all micro-batches.

Without a watermark the keyed state keeps every session key ever seen, so a
key arriving again in a later batch, however late, is never emitted twice;
the state grows with the number of user-days (one small row each).  With a
watermark the state is bounded, at the price of dropping events dated
before it: an explicit, lossy choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from envpulse.streaming.drops import stream_sessions

SESSION_COLUMNS = ["event_hash", "event_time", "env_name", "user_id"]


def dedupe_stream(lines: DataFrame, watermark: str | None = None) -> DataFrame:
    """The session rows of a drop-line stream, each key once.

    ``watermark`` (for example ``"30 days"``) bounds the state by event
    time; events older than the watermark are dropped.
    """
    sessions = stream_sessions(lines).select(*SESSION_COLUMNS)
    if watermark is None:
        return sessions.dropDuplicates(["event_hash"])
    return sessions.withWatermark("event_time", watermark).dropDuplicates(["event_hash", "event_time"])


def write_sessions(sessions: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append emitted sessions to Parquet at ``path`` (exactly once via the checkpoint)."""
    writer = (sessions.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
